-- Per-course facts computed the join-first way: every enrollment paired with
-- every catalog row and teacher row of its keys, then grouped per course.
WITH paired AS (
    SELECT e.CourseID, e.TransactionDate, e.Amount,
           c.CoursePrice, c.CourseDuration, c.CourseRating, c.CourseCategory,
           c.CourseType, c.CourseLevel, t.TeacherRating, t.YearsOfExperience
    FROM enrollments e
    LEFT JOIN courses c ON e.CourseID = c.CourseID
    LEFT JOIN teachers t ON e.TeacherID = t.TeacherID
    WHERE e.CourseID IS NOT NULL
),
per_course AS (
    SELECT CourseID,
           COALESCE(SUM(Amount), 0) AS CourseRevenue,
           AVG(Amount) AS AvgRevenuePerEnrollment,
           COUNT(Amount) AS EnrollmentCount,
           ANY_VALUE(CoursePrice) AS CoursePrice,
           ANY_VALUE(CourseDuration) AS CourseDuration,
           ANY_VALUE(CourseRating) AS CourseRating,
           ANY_VALUE(CourseCategory) AS CourseCategory,
           ANY_VALUE(CourseType) AS CourseType,
           ANY_VALUE(CourseLevel) AS CourseLevel,
           AVG(TeacherRating) AS AvgTeacherRating,
           AVG(YearsOfExperience) AS AvgExperience
    FROM paired
    GROUP BY CourseID
),
per_month AS (
    SELECT CourseID, last_day(TransactionDate) AS MonthEnd, COUNT(*) AS n
    FROM paired
    WHERE TransactionDate IS NOT NULL
    GROUP BY 1, 2
),
monthly AS (
    SELECT CourseID, AVG(n) AS MonthlyEnrollments FROM per_month GROUP BY 1
),
filled AS (
    SELECT AVG(AvgTeacherRating) AS r, AVG(AvgExperience) AS x FROM per_course
),
category AS (
    SELECT CourseCategory, SUM(CourseRevenue) AS CategoryRevenue
    FROM per_course WHERE CourseCategory IS NOT NULL GROUP BY 1
)
SELECT p.CourseID,
       CAST(p.CourseRevenue AS DOUBLE) AS CourseRevenue,
       p.AvgRevenuePerEnrollment,
       CAST(p.EnrollmentCount AS BIGINT) AS EnrollmentCount,
       p.CoursePrice, p.CourseDuration, p.CourseRating,
       p.CourseCategory, p.CourseType, p.CourseLevel,
       CAST(CASE p.CourseLevel WHEN 'Beginner' THEN 1 WHEN 'Intermediate' THEN 2
            WHEN 'Advanced' THEN 3 END AS BIGINT) AS CourseLevelEncoded,
       CASE WHEN p.CoursePrice > -1 AND p.CoursePrice <= 50 THEN 'Low'
            WHEN p.CoursePrice > 50 AND p.CoursePrice <= 150 THEN 'Medium'
            WHEN p.CoursePrice > 150 AND p.CoursePrice <= 500 THEN 'High'
            ELSE 'Medium' END AS PriceBand,
       CASE WHEN p.CourseDuration > 0 AND p.CourseDuration <= 15 THEN 'Short'
            WHEN p.CourseDuration > 15 AND p.CourseDuration <= 35 THEN 'Medium'
            WHEN p.CourseDuration > 35 AND p.CourseDuration <= 60 THEN 'Long'
            ELSE 'Medium' END AS DurationBucket,
       CASE WHEN p.CourseRating > 0 AND p.CourseRating <= 3 THEN 'Poor'
            WHEN p.CourseRating > 3 AND p.CourseRating <= 4 THEN 'Average'
            WHEN p.CourseRating > 4 AND p.CourseRating <= 4.5 THEN 'Good'
            WHEN p.CourseRating > 4.5 AND p.CourseRating <= 5 THEN 'Excellent'
            ELSE 'Average' END AS RatingTier,
       COALESCE(p.AvgTeacherRating, f.r) AS AvgTeacherRating,
       COALESCE(p.AvgExperience, f.x) AS AvgExperience,
       CAST(k.CategoryRevenue AS DOUBLE) AS CategoryRevenue,
       m.MonthlyEnrollments
FROM per_course p
CROSS JOIN filled f
LEFT JOIN category k ON p.CourseCategory = k.CourseCategory
LEFT JOIN monthly m ON p.CourseID = m.CourseID
