-- Rows failing each validation check of the raw ledger.
WITH ck AS (SELECT DISTINCT CourseID FROM courses), tk AS (SELECT DISTINCT TeacherID FROM teachers),
f AS (
    SELECT e.*, ck.CourseID AS known_course, tk.TeacherID AS known_teacher,
           ROW_NUMBER() OVER (PARTITION BY e.TransactionID ORDER BY e.RecordedAt) AS delivery
    FROM enrollments e
    LEFT JOIN ck ON e.CourseID = ck.CourseID
    LEFT JOIN tk ON e.TeacherID = tk.TeacherID
), c AS (
    SELECT COUNT(*) AS n,
           COUNT(*) FILTER (WHERE CourseID IS NULL) AS null_course,
           COUNT(*) FILTER (WHERE CourseID IS NOT NULL AND known_course IS NULL) AS unknown_course,
           COUNT(*) FILTER (WHERE TeacherID IS NULL) AS null_teacher,
           COUNT(*) FILTER (WHERE TeacherID IS NOT NULL AND known_teacher IS NULL) AS unknown_teacher,
           COUNT(*) FILTER (WHERE TransactionDate IS NULL) AS null_date,
           COUNT(*) FILTER (WHERE Amount IS NULL) AS null_amount,
           COUNT(*) FILTER (WHERE Amount < 0) AS negative_amount,
           COUNT(*) FILTER (WHERE RecordedAt > TransactionDate + INTERVAL 1 DAY) AS late_arrival,
           COUNT(*) FILTER (WHERE delivery > 1) AS repeated_delivery
    FROM f
)
SELECT check_name, CAST(failing AS BIGINT) AS failing, failing / n AS share
FROM c UNPIVOT (failing FOR check_name IN (null_course, unknown_course, null_teacher, unknown_teacher,
                                           null_date, null_amount, negative_amount, late_arrival,
                                           repeated_delivery))
