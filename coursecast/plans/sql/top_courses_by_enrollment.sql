-- Ten most-enrolled courses with their catalog names.
WITH top AS (
    SELECT CourseID, EnrollmentCount,
           ROW_NUMBER() OVER (ORDER BY EnrollmentCount DESC, CourseID) AS rank
    FROM {course_facts} f
), names AS (SELECT CourseID, ANY_VALUE(CourseName) AS CourseName FROM courses GROUP BY 1)
SELECT CAST(t.rank AS BIGINT) AS rank, t.CourseID, n.CourseName, t.EnrollmentCount
FROM top t LEFT JOIN names n ON t.CourseID = n.CourseID WHERE t.rank <= 10
