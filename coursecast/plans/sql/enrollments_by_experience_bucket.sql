-- Demand and revenue per teacher experience bucket over all pairings.
WITH p AS (
    SELECT e.CourseID, e.TeacherID, e.Amount, t.TeacherID AS matched,
           CASE WHEN t.YearsOfExperience > 0 AND t.YearsOfExperience <= 2 THEN 'Junior'
                WHEN t.YearsOfExperience > 2 AND t.YearsOfExperience <= 5 THEN 'Mid'
                WHEN t.YearsOfExperience > 5 AND t.YearsOfExperience <= 10 THEN 'Senior'
                WHEN t.YearsOfExperience > 10 AND t.YearsOfExperience <= 20 THEN 'Expert' END AS ExperienceBucket
    FROM enrollments e
    LEFT JOIN courses c ON e.CourseID = c.CourseID
    LEFT JOIN teachers t ON e.TeacherID = t.TeacherID
)
SELECT ExperienceBucket, CAST(COUNT(*) AS BIGINT) AS Enrollments,
       CAST(COUNT(Amount) AS BIGINT) AS PaidEnrollments,
       CAST(COALESCE(SUM(Amount), 0) AS DOUBLE) AS Revenue,
       CAST(COUNT(DISTINCT CourseID) AS BIGINT) AS Courses,
       CAST(COUNT(DISTINCT matched) AS BIGINT) AS Teachers
FROM p GROUP BY 1
