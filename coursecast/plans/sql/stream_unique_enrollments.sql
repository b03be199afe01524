SELECT DISTINCT * FROM enrollments
