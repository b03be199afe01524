-- Distinct course types, categories and levels among sold courses.
SELECT DISTINCT 'CourseType' AS field, CourseType AS value FROM {course_facts} a WHERE CourseType IS NOT NULL
UNION ALL
SELECT DISTINCT 'CourseCategory', CourseCategory FROM {course_facts} b WHERE CourseCategory IS NOT NULL
UNION ALL
SELECT DISTINCT 'CourseLevel', CourseLevel FROM {course_facts} c WHERE CourseLevel IS NOT NULL
