-- Mean revenue and mean enrollments per category.
SELECT CourseCategory, AVG(CourseRevenue) AS mean_revenue, AVG(EnrollmentCount) AS mean_enrollment
FROM {course_facts} f WHERE CourseCategory IS NOT NULL GROUP BY 1
