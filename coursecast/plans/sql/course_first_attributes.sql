-- Catalog attributes of each sold course (any non-null value among its rows).
WITH sold AS (SELECT DISTINCT CourseID FROM enrollments WHERE CourseID IS NOT NULL)
SELECT s.CourseID,
       ANY_VALUE(c.CourseName) AS CourseName, ANY_VALUE(c.CourseCategory) AS CourseCategory,
       ANY_VALUE(c.CourseType) AS CourseType, ANY_VALUE(c.CourseLevel) AS CourseLevel,
       ANY_VALUE(c.CoursePrice) AS CoursePrice, ANY_VALUE(c.CourseDuration) AS CourseDuration,
       ANY_VALUE(c.CourseRating) AS CourseRating
FROM sold s LEFT JOIN courses c ON s.CourseID = c.CourseID
GROUP BY s.CourseID
