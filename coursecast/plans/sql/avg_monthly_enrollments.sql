-- Mean paired rows per active month per course.
WITH m AS (
    SELECT e.CourseID, last_day(e.TransactionDate) AS MonthEnd, COUNT(*) AS n
    FROM enrollments e
    LEFT JOIN courses c ON e.CourseID = c.CourseID
    LEFT JOIN teachers t ON e.TeacherID = t.TeacherID
    WHERE e.CourseID IS NOT NULL AND e.TransactionDate IS NOT NULL
    GROUP BY 1, 2
)
SELECT CourseID, AVG(n) AS MonthlyEnrollments, CAST(COUNT(*) AS BIGINT) AS ActiveMonths
FROM m GROUP BY CourseID
