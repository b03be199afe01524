"""Declared schemas of the platform's raw tables and of the derived tables.

Raw tables are never read with inferred types: a changed upstream type must fail
the read rather than silently change a computation.
"""

from __future__ import annotations

from pyspark.sql.types import (DoubleType, LongType, StringType, StructField,
                               StructType, TimestampNTZType)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


S, D, L, TS = StringType(), DoubleType(), LongType(), TimestampNTZType()

COURSES = _schema(
    ("CourseID", S), ("CourseName", S), ("CourseCategory", S), ("CourseType", S),
    ("CourseLevel", S), ("CoursePrice", D), ("CourseDuration", D), ("CourseRating", D),
)

TEACHERS = _schema(("TeacherID", S), ("TeacherRating", D), ("YearsOfExperience", D))

LEARNERS = _schema(("UserID", S), ("SignupDate", TS), ("Country", S), ("Age", L))

ENROLLMENTS = _schema(
    ("TransactionID", L), ("UserID", S), ("CourseID", S), ("TeacherID", S),
    ("TransactionDate", TS), ("Amount", D), ("RecordedAt", TS),
)

# Planners type every what-if input as free text; typing happens in the job.
SCENARIOS = _schema(
    ("scenario_id", L), ("CoursePrice", S), ("CourseDuration", S), ("CourseRating", S),
    ("CourseCategory", S), ("CourseType", S), ("CourseLevel", S),
    ("TeacherRating", S), ("YearsOfExperience", S),
)

RAW_SCHEMAS = {
    "courses": COURSES,
    "teachers": TEACHERS,
    "learners": LEARNERS,
    "enrollments": ENROLLMENTS,
    "scenarios": SCENARIOS,
}

# The per-course fact table written by the preparation job, in column order.
COURSE_FACTS = _schema(
    ("CourseID", S), ("CourseRevenue", D), ("AvgRevenuePerEnrollment", D),
    ("EnrollmentCount", L), ("CoursePrice", D), ("CourseDuration", D), ("CourseRating", D),
    ("CourseCategory", S), ("CourseType", S), ("CourseLevel", S), ("CourseLevelEncoded", L),
    ("PriceBand", S), ("DurationBucket", S), ("RatingTier", S), ("AvgTeacherRating", D),
    ("AvgExperience", D), ("CategoryRevenue", D), ("MonthlyEnrollments", D),
)

FACT_COLUMNS = [f.name for f in COURSE_FACTS.fields]
