-- Paired enrollment rows per course and calendar month.
SELECT e.CourseID, CAST(last_day(e.TransactionDate) AS DATE) AS MonthEnd,
       CAST(COUNT(*) AS BIGINT) AS Enrollments
FROM enrollments e
LEFT JOIN courses c ON e.CourseID = c.CourseID
LEFT JOIN teachers t ON e.TeacherID = t.TeacherID
WHERE e.CourseID IS NOT NULL AND e.TransactionDate IS NOT NULL
GROUP BY 1, 2
