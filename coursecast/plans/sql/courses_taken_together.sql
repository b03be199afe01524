WITH taken AS (
  SELECT DISTINCT UserID, CourseID FROM enrollments WHERE UserID IS NOT NULL AND CourseID IS NOT NULL
), sizes AS (
  SELECT CourseID, count(*) AS learners FROM taken GROUP BY CourseID
), shared AS (
  SELECT a.CourseID, b.CourseID AS OtherCourseID, count(*) AS Learners
  FROM taken a JOIN taken b ON a.UserID = b.UserID AND a.CourseID <> b.CourseID
  GROUP BY ALL
), scored AS (
  SELECT shared.*, shared.Learners / (x.learners + y.learners - shared.Learners)::DOUBLE AS overlap
  FROM shared JOIN sizes x ON shared.CourseID = x.CourseID JOIN sizes y ON shared.OtherCourseID = y.CourseID
)
SELECT CourseID, row_number() OVER (PARTITION BY CourseID ORDER BY overlap DESC, Learners DESC, OtherCourseID) AS rank,
       OtherCourseID, Learners, overlap
FROM scored
QUALIFY rank <= 10
