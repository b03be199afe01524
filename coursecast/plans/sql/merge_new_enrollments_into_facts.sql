-- A merge must equal the rebuild over all rows.
SELECT CourseID, CourseRevenue, EnrollmentCount, AvgTeacherRating, AvgExperience, CategoryRevenue,
       MonthlyEnrollments
FROM {course_facts} f
