-- Revenue and selling courses per catalog category over all pairings.
SELECT c.CourseCategory, CAST(COALESCE(SUM(e.Amount), 0) AS DOUBLE) AS CategoryRevenue,
       CAST(COUNT(DISTINCT e.CourseID) AS BIGINT) AS Courses
FROM enrollments e JOIN courses c ON e.CourseID = c.CourseID
WHERE c.CourseCategory IS NOT NULL
GROUP BY 1
