-- Revenue, mean paid amount and paid-enrollment count per course; each
-- enrollment counts once per catalog row of its course.
SELECT e.CourseID,
       CAST(COALESCE(SUM(e.Amount), 0) AS DOUBLE) AS CourseRevenue,
       AVG(e.Amount) AS AvgRevenuePerEnrollment,
       CAST(COUNT(e.Amount) AS BIGINT) AS EnrollmentCount
FROM enrollments e
LEFT JOIN courses c ON e.CourseID = c.CourseID
WHERE e.CourseID IS NOT NULL
GROUP BY e.CourseID
