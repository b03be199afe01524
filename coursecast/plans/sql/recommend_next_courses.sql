WITH taken AS (
  SELECT DISTINCT UserID, CourseID FROM enrollments WHERE UserID IS NOT NULL AND CourseID IS NOT NULL
), listed AS (
  SELECT t.UserID, c.OtherCourseID, c.CourseID, c.overlap FROM taken t JOIN {courses_taken_together} c ON t.CourseID = c.CourseID
  WHERE c.OtherCourseID IN (SELECT CourseID FROM courses)
), scored AS (
  SELECT UserID, OtherCourseID AS CourseID, sum(overlap) AS score, first(CourseID ORDER BY overlap DESC, CourseID) AS BecauseOf
  FROM listed GROUP BY ALL
)
SELECT UserID, row_number() OVER (PARTITION BY UserID ORDER BY round(score, 9) DESC, CourseID) AS rank, CourseID, score, BecauseOf
FROM scored ANTI JOIN taken USING (UserID, CourseID)
QUALIFY rank <= 5
