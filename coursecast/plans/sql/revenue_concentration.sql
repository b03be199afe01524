WITH r AS (SELECT CourseID, CAST(round(CourseRevenue * 100) AS BIGINT) AS units FROM {course_facts} f),
o AS (SELECT *, row_number() OVER w AS revenue_rank, sum(units) OVER w AS running, sum(units) OVER () AS total, count(*) OVER () AS n
      FROM r WINDOW w AS (ORDER BY units DESC, CourseID ROWS UNBOUNDED PRECEDING))
SELECT CourseID, revenue_rank, units / 100.0 AS Revenue, running / 100.0 AS CumulativeRevenue,
       running / nullif(total, 0) AS revenue_share, revenue_rank / n AS course_share
FROM o
