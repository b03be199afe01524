WITH c AS (SELECT DISTINCT * FROM courses),
used AS (
  SELECT 'CourseCategory' AS col, nullif(trim(CourseCategory, E' \t\r\n'), '') AS v FROM c
  UNION ALL SELECT 'CourseType', nullif(trim(CourseType, E' \t\r\n'), '') FROM c
  UNION ALL SELECT 'CourseLevel', nullif(trim(CourseLevel, E' \t\r\n'), '') FROM c),
best AS (
  SELECT col, lower(v) AS folded, v FROM used WHERE v IS NOT NULL GROUP BY col, lower(v), v
  QUALIFY row_number() OVER (PARTITION BY col, lower(v) ORDER BY count(*) DESC, v) = 1)
SELECT c.CourseID, nullif(trim(c.CourseName, E' \t\r\n'), '') AS CourseName, a.v AS CourseCategory, t.v AS CourseType,
       l.v AS CourseLevel, c.CoursePrice, c.CourseDuration, c.CourseRating
FROM c
LEFT JOIN best a ON a.col = 'CourseCategory' AND a.folded = lower(trim(c.CourseCategory, E' \t\r\n'))
LEFT JOIN best t ON t.col = 'CourseType' AND t.folded = lower(trim(c.CourseType, E' \t\r\n'))
LEFT JOIN best l ON l.col = 'CourseLevel' AND l.folded = lower(trim(c.CourseLevel, E' \t\r\n'))
