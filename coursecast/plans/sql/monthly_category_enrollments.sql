-- Dated paired rows, revenue and selling courses per category and month.
SELECT c.CourseCategory, CAST(last_day(e.TransactionDate) AS DATE) AS MonthEnd,
       CAST(COUNT(*) AS BIGINT) AS Enrollments,
       CAST(COALESCE(SUM(e.Amount), 0) AS DOUBLE) AS Revenue,
       CAST(COUNT(DISTINCT e.CourseID) AS BIGINT) AS Courses
FROM enrollments e
LEFT JOIN courses c ON e.CourseID = c.CourseID
LEFT JOIN teachers t ON e.TeacherID = t.TeacherID
WHERE e.CourseID IS NOT NULL AND e.TransactionDate IS NOT NULL AND c.CourseCategory IS NOT NULL
GROUP BY 1, 2
