-- Typed scenario feature rows: lenient number parsing, the Free rule, derived bands.
WITH p AS (
    SELECT scenario_id,
           CASE WHEN isfinite(TRY_CAST(trim(CoursePrice) AS DOUBLE)) THEN TRY_CAST(trim(CoursePrice) AS DOUBLE) ELSE 0 END AS price,
           CASE WHEN isfinite(TRY_CAST(trim(CourseDuration) AS DOUBLE)) THEN TRY_CAST(trim(CourseDuration) AS DOUBLE) ELSE 0 END AS CourseDuration,
           CASE WHEN isfinite(TRY_CAST(trim(CourseRating) AS DOUBLE)) THEN TRY_CAST(trim(CourseRating) AS DOUBLE) ELSE 0 END AS CourseRating,
           CASE WHEN isfinite(TRY_CAST(trim(TeacherRating) AS DOUBLE)) THEN TRY_CAST(trim(TeacherRating) AS DOUBLE) ELSE 0 END AS AvgTeacherRating,
           CASE WHEN isfinite(TRY_CAST(trim(YearsOfExperience) AS DOUBLE)) THEN TRY_CAST(trim(YearsOfExperience) AS DOUBLE) ELSE 0 END AS AvgExperience,
           COALESCE(CourseCategory, 'None') AS CourseCategory,
           COALESCE(CourseType, 'None') AS CourseType,
           COALESCE(CourseLevel, 'None') AS CourseLevel
    FROM scenarios
), t AS (
    SELECT *, CASE WHEN CourseType = 'Free' THEN 0.0 ELSE COALESCE(price, 0.0) END AS CoursePrice FROM p
)
SELECT scenario_id, CoursePrice, CourseDuration, CourseRating,
       CAST(CASE CourseLevel WHEN 'Beginner' THEN 1 WHEN 'Intermediate' THEN 2 WHEN 'Advanced' THEN 3 ELSE 0 END AS BIGINT) AS CourseLevelEncoded,
       AvgTeacherRating, AvgExperience, CourseCategory, CourseType, CourseLevel,
       CASE WHEN CoursePrice > -1 AND CoursePrice <= 50 THEN 'Low'
            WHEN CoursePrice > 50 AND CoursePrice <= 150 THEN 'Medium'
            WHEN CoursePrice > 150 AND CoursePrice <= 500 THEN 'High' ELSE 'Medium' END AS PriceBand,
       CASE WHEN CourseDuration > 0 AND CourseDuration <= 15 THEN 'Short'
            WHEN CourseDuration > 15 AND CourseDuration <= 35 THEN 'Medium'
            WHEN CourseDuration > 35 AND CourseDuration <= 60 THEN 'Long' ELSE 'Medium' END AS DurationBucket,
       CASE WHEN CourseRating > 0 AND CourseRating <= 3 THEN 'Poor'
            WHEN CourseRating > 3 AND CourseRating <= 4 THEN 'Average'
            WHEN CourseRating > 4 AND CourseRating <= 4.5 THEN 'Good'
            WHEN CourseRating > 4.5 AND CourseRating <= 5 THEN 'Excellent' ELSE 'Average' END AS RatingTier
FROM t
