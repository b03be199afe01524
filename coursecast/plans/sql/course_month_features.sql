WITH t AS (
  SELECT DISTINCT TransactionID, CourseID, TransactionDate, RecordedAt, Amount FROM enrollments
  WHERE CourseID IS NOT NULL AND TransactionDate IS NOT NULL
), months AS (
  SELECT unnest(generate_series(DATE '2023-01-01', DATE '2025-12-01', INTERVAL 1 MONTH)) AS m
)
SELECT t.CourseID, last_day(m)::DATE AS MonthEnd, count(*) AS EnrollmentsToDate, coalesce(sum(Amount), 0)::DOUBLE AS RevenueToDate,
       count(*) FILTER (TransactionDate >= m) AS MonthEnrollments,
       count(*) FILTER (TransactionDate >= m - INTERVAL 2 MONTH) AS QuarterEnrollments,
       datediff('month', min(TransactionDate), m) AS MonthsOnSale,
       CASE WHEN m < DATE '2025-12-01' THEN coalesce(any_value(later.n), 0) END AS NextMonthEnrollments
FROM t JOIN months ON TransactionDate < m + INTERVAL 1 MONTH AND RecordedAt < m + INTERVAL 1 MONTH
LEFT JOIN (SELECT CourseID, date_trunc('month', TransactionDate) AS month, count(*) AS n FROM t GROUP BY ALL) later
  ON later.CourseID = t.CourseID AND later.month = m + INTERVAL 1 MONTH
GROUP BY t.CourseID, m
