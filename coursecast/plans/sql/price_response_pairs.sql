-- Price, enrollments and revenue of every priced course.
SELECT CourseID, CoursePrice, EnrollmentCount, CourseRevenue FROM {course_facts} f
WHERE CoursePrice IS NOT NULL
