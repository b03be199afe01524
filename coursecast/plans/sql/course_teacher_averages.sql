-- Transaction-weighted teacher means per course over all pairings, no fill.
SELECT e.CourseID,
       AVG(t.TeacherRating) AS AvgTeacherRating,
       AVG(t.YearsOfExperience) AS AvgExperience,
       CAST(COUNT(t.TeacherID) AS BIGINT) AS TeacherRows
FROM enrollments e
LEFT JOIN courses c ON e.CourseID = c.CourseID
LEFT JOIN teachers t ON e.TeacherID = t.TeacherID
WHERE e.CourseID IS NOT NULL
GROUP BY e.CourseID
