-- Key, twelve features and both targets of facts with complete numeric features.
SELECT CourseID, CoursePrice, CourseDuration, CourseRating, CourseLevelEncoded, AvgTeacherRating,
       AvgExperience, CourseCategory, CourseType, CourseLevel, PriceBand, DurationBucket, RatingTier,
       EnrollmentCount, CourseRevenue
FROM {course_facts} f
WHERE CoursePrice IS NOT NULL AND CourseDuration IS NOT NULL AND CourseRating IS NOT NULL
  AND CourseLevelEncoded IS NOT NULL AND AvgTeacherRating IS NOT NULL AND AvgExperience IS NOT NULL
