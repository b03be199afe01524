SELECT nullif(upper(regexp_replace(l.Country, '^\s+|\s+$', '', 'g')), '') AS Country,
       count(*) AS Enrollments,
       coalesce(sum(CAST(round(e.Amount * 100) AS BIGINT)), 0) / 100.0 AS Revenue,
       count(DISTINCT e.UserID) AS Learners
FROM enrollments e LEFT JOIN learners l ON e.UserID = l.UserID
GROUP BY 1
