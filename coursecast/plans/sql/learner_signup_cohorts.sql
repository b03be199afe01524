WITH l AS (SELECT UserID, last_day(SignupDate) AS SignupMonth FROM learners WHERE SignupDate IS NOT NULL),
n AS (SELECT SignupMonth, count(*) AS CohortLearners FROM l GROUP BY SignupMonth)
SELECT l.SignupMonth, date_diff('month', l.SignupMonth, last_day(e.TransactionDate)) AS MonthsSinceSignup,
       any_value(n.CohortLearners) AS CohortLearners, count(DISTINCT e.UserID) AS ActiveLearners, count(*) AS Enrollments,
       coalesce(sum(CAST(round(e.Amount * 100) AS BIGINT)), 0) / 100.0 AS Revenue,
       count(DISTINCT e.UserID) / any_value(n.CohortLearners) AS ActiveShare
FROM enrollments e JOIN l ON e.UserID = l.UserID JOIN n ON n.SignupMonth = l.SignupMonth
WHERE e.TransactionDate IS NOT NULL
GROUP BY 1, 2
