SELECT CourseCategory, count(*) AS courses,
       CASE WHEN count(DISTINCT CoursePrice) < 2 THEN NULL WHEN count(DISTINCT EnrollmentCount) < 2 THEN 0
            ELSE covar_pop(ln(EnrollmentCount), ln(CoursePrice)) / var_pop(ln(CoursePrice)) END AS elasticity,
       CASE WHEN count(DISTINCT CoursePrice) >= 2 AND count(DISTINCT EnrollmentCount) >= 2
            THEN corr(ln(EnrollmentCount), ln(CoursePrice)) ** 2 END AS r2
FROM {course_facts} f
WHERE CourseCategory IS NOT NULL AND CoursePrice > 0 AND EnrollmentCount > 0
GROUP BY CourseCategory
