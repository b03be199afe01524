"""Validation of raw tables: per-check failure counts and a quarantine of failing rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def row_checks() -> dict[str, Column]:
    """The condition under which an enrollment fails each check that needs no other enrollment.

    ``_course_known`` and ``_teacher_known`` must be set where the ID is in the catalog or the teacher list.
    """
    return {
        "null_course": F.col("CourseID").isNull(),
        "unknown_course": F.col("CourseID").isNotNull() & F.col("_course_known").isNull(),
        "null_teacher": F.col("TeacherID").isNull(),
        "unknown_teacher": F.col("TeacherID").isNotNull() & F.col("_teacher_known").isNull(),
        "null_date": F.col("TransactionDate").isNull(),
        "null_amount": F.col("Amount").isNull(),
        "negative_amount": F.coalesce(F.col("Amount") < 0, F.lit(False)),
        "late_arrival": F.coalesce(F.col("RecordedAt") > F.col("TransactionDate") + F.expr("INTERVAL 1 DAY"), F.lit(False)),
    }


REPEATED = "repeated_delivery"


def with_known_ids(enrollments: DataFrame, course_keys: DataFrame, teacher_keys: DataFrame) -> DataFrame:
    """Add ``_course_known`` and ``_teacher_known``; the key tables hold each ID once, so the joins cannot fan out."""
    courses = course_keys.select(F.col("CourseID").alias("_ck")).withColumn("_course_known", F.lit(True))
    teachers = teacher_keys.select(F.col("TeacherID").alias("_tk")).withColumn("_teacher_known", F.lit(True))
    return (enrollments.join(courses, enrollments["CourseID"] == F.col("_ck"), "left")
            .join(teachers, enrollments["TeacherID"] == F.col("_tk"), "left").drop("_ck", "_tk"))


def enrollment_check_flags(enrollments: DataFrame, course_keys: DataFrame,
                           teacher_keys: DataFrame) -> tuple[DataFrame, list[str]]:
    """Enrollments with one boolean column per check (True = fails), and the check names.

    Stored key tables let Spark split the hot course.  Repeated deliveries are
    numbered within their TransactionID (a handful of rows each) in arrival order.
    """
    arrival = Window.partitionBy("TransactionID").orderBy("RecordedAt", "TransactionDate", "UserID",
                                                          "CourseID", "TeacherID", "Amount")
    flagged = with_known_ids(enrollments, course_keys, teacher_keys).withColumn("_delivery", F.row_number().over(arrival))
    checks = row_checks() | {REPEATED: F.col("_delivery") > 1}
    out = flagged.select(*[F.col(c) for c in enrollments.columns],
                         *[cond.alias(name) for name, cond in checks.items()])
    return out, list(checks)


def quality_report(failing: DataFrame, checks: list[str], rows: int) -> DataFrame:
    """(check_name, failing, share) from the quarantined rows and the number of ``rows`` checked."""
    agg = failing.agg(F.lit(rows).alias("_rows"), *[F.count_if(F.array_contains("failed_checks", c)).alias(c) for c in checks])
    structs = [F.struct(F.lit(c).alias("check_name"), F.col(c).alias("failing"),
                        F.try_divide(F.col(c).cast("double"), F.col("_rows").cast("double")).alias("share"))
               for c in checks]
    return agg.select(F.inline(F.array(*structs)))


def quarantine_rows(flagged: DataFrame, checks: list[str], columns: list[str]) -> DataFrame:
    """Failing rows with the names of the checks they fail (input rows stay untouched)."""
    reasons = F.filter(F.array(*[F.when(F.col(c), F.lit(c)) for c in checks]), lambda x: x.isNotNull())
    return (flagged.select(*columns, reasons.alias("failed_checks"))
            .where(F.size("failed_checks") > 0))


def table_validation(name: str, df: DataFrame) -> DataFrame:
    """Rows, NULL first-column keys, repeated rows (all columns, NULLs equal) and distinct keys."""
    key = df.columns[0]
    distinct_rows = df.distinct().agg(F.count(F.lit(1)).alias("_distinct"))
    basic = df.agg(F.count(F.lit(1)).alias("Rows"), F.count_if(F.col(key).isNull()).alias("KeyNulls"),
                   F.count_distinct(F.col(key)).alias("DistinctKeys"))
    return (basic.crossJoin(distinct_rows)
            .select(F.lit(name).alias("table_name"), "Rows", "KeyNulls",
                    (F.col("Rows") - F.col("_distinct")).alias("RepeatedRows"), "DistinctKeys"))
