-- Mean enrollments per category, ranked from lowest.
WITH g AS (
    SELECT CourseCategory, AVG(EnrollmentCount) AS mean_enrollment, CAST(COUNT(*) AS BIGINT) AS courses
    FROM {course_facts} f WHERE CourseCategory IS NOT NULL GROUP BY 1
)
SELECT *, CAST(ROW_NUMBER() OVER (ORDER BY mean_enrollment, CourseCategory) AS BIGINT) AS rank FROM g
