SELECT * FROM {course_facts} ORDER BY CourseID LIMIT 5
