-- Courses, mean demand, mean and total revenue per price band.
SELECT PriceBand, CAST(COUNT(*) AS BIGINT) AS courses, AVG(EnrollmentCount) AS mean_enrollment,
       AVG(CourseRevenue) AS mean_revenue, SUM(CourseRevenue) AS total_revenue
FROM {course_facts} f GROUP BY 1
