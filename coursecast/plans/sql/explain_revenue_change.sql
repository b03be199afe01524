WITH sold AS (
  SELECT DISTINCT TransactionID, CourseID, year(TransactionDate) AS y, Amount FROM enrollments
  WHERE CourseID IS NOT NULL AND Amount IS NOT NULL AND year(TransactionDate) IN (2024, 2025)
), totals AS (
  SELECT CourseID, coalesce(sum(Amount) FILTER (y = 2024), 0) AS r0, coalesce(sum(Amount) FILTER (y = 2025), 0) AS r1,
         count(*) FILTER (y = 2024) AS n0, count(*) FILTER (y = 2025) AS n1
  FROM sold GROUP BY CourseID
)
SELECT CourseCategory, round(sum(r0), 2) AS Revenue2024, round(sum(r1), 2) AS Revenue2025,
       round(sum(CASE WHEN n0 > 0 AND n1 > 0 THEN (n1 - n0) * r0 / n0 ELSE 0 END), 2) AS VolumeEffect,
       round(sum(CASE WHEN n0 > 0 AND n1 > 0 THEN (r1 / n1 - r0 / n0) * n1 ELSE 0 END), 2) AS PriceEffect,
       round(sum(CASE WHEN n0 = 0 THEN r1 ELSE 0 END), 2) AS NewCourses, round(sum(CASE WHEN n1 = 0 THEN -r0 ELSE 0 END), 2) AS LostCourses
FROM totals LEFT JOIN {conform_course_catalog} c USING (CourseID)
GROUP BY CourseCategory
