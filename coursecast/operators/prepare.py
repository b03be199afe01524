"""Preparation: from raw enrollments, courses and teachers to per-course facts.

Semantics follow the platform's original left-join-first recipe: each enrollment
is paired with *every* catalog row of its CourseID and every teacher row of its
TeacherID (an unmatched side gives one row of NULLs), so a catalog or teacher row
delivered twice counts the enrollment twice.  NULL keys never match.

Execution is arranged for very large ledgers:

* the catalog and the teacher list are collapsed to distinct rows with a
  ``copies`` count, which turns the fan-out of repeated rows into a weight;
* enrollments are aggregated *before* any join, per (course, teacher, month), so
  the joins see at most one row per such group instead of one per enrollment,
  and the hot course (a large share of all rows) is pre-combined map-side;
* money is summed as whole cents in 64-bit integers (exact, order independent);
* the category total is a small ``groupBy`` joined back (AQE broadcasts it after
  measuring it), not a window, which would put a whole category in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coursecast.functions import bins
from coursecast.functions.numbers import money_units, units_to_money
from coursecast.sources.schemas import FACT_COLUMNS

COURSE_ATTRIBUTES = ["CourseName", "CourseCategory", "CourseType", "CourseLevel",
                     "CoursePrice", "CourseDuration", "CourseRating"]
TEACHER_ATTRIBUTES = ["TeacherRating", "YearsOfExperience"]


def with_copies(df: DataFrame, key: str) -> DataFrame:
    """Distinct rows of ``df`` with ``copies`` = how often each was delivered.

    The result is hash-partitioned on ``key`` so a later join on ``key`` with
    another table partitioned the same way needs no further shuffle.
    """
    return (df.repartition(key)
              .groupBy(*df.columns)
              .agg(F.count(F.lit(1)).alias("copies")))


def enriched_enrollments(enrollments: DataFrame, course_dim: DataFrame, teacher_dim: DataFrame) -> DataFrame:
    """One wide row per (enrollment, catalog row, teacher row) pairing.

    Adds the per-row derived features: level code, price band, duration bucket,
    rating tier, experience bucket (no fills), revenue per enrollment and value
    score.  Repeated catalog or teacher rows repeat the enrollment, as in the
    join-first recipe; it is expanded from the collapsed dimensions
    (``course_dimension``, ``teacher_dimension``) with ``explode(array_repeat)`` so that the join itself stays one-to-one.
    """
    joined = (enrollments
              .join(course_dim.withColumnRenamed("copies", "_course_copies"), "CourseID", "left")
              .join(teacher_dim.withColumnRenamed("copies", "_teacher_copies"), "TeacherID", "left"))
    fan_out = (F.coalesce(F.col("_course_copies"), F.lit(1))
               * F.coalesce(F.col("_teacher_copies"), F.lit(1))).cast("int")
    expanded = joined.select("*", F.explode(F.array_repeat(F.lit(True), fan_out)).alias("_copy"))
    return expanded.select(
        *[F.col(c) for c in enrollments.columns],
        *[F.col(c) for c in COURSE_ATTRIBUTES],
        *[F.col(c) for c in TEACHER_ATTRIBUTES],
        bins.level_code(F.col("CourseLevel")).alias("CourseLevelEncoded"),
        bins.price_band(F.col("CoursePrice")).alias("PriceBand"),
        bins.duration_bucket(F.col("CourseDuration")).alias("DurationBucket"),
        bins.rating_tier(F.col("CourseRating")).alias("RatingTier"),
        bins.experience_bucket(F.col("YearsOfExperience")).alias("ExperienceBucket"),
        F.col("Amount").alias("RevenuePerEnrollment"),
        bins.value_score(F.col("CourseRating"), F.col("CoursePrice")).alias("ValueScore"),
    )


def course_teacher_month_totals(enrollments: DataFrame, teachers: DataFrame) -> DataFrame:
    """Pre-aggregated, teacher-weighted ledger per (CourseID, MonthEnd).

    Rows with a NULL CourseID are dropped (they belong to no course).  MonthEnd
    is NULL for undated rows, which still count toward revenue.  Every measure is
    already multiplied by the number of copies of the matched teacher row.
    """
    ledger = (enrollments
              .where(F.col("CourseID").isNotNull())
              .groupBy("CourseID", "TeacherID", F.last_day("TransactionDate").alias("MonthEnd"))
              .agg(F.count(F.lit(1)).alias("rows"),
                   F.sum(money_units(F.col("Amount"))).alias("amount_units"),
                   F.count("Amount").alias("amount_n")))
    return weighted_month_totals(ledger, teachers)


def weighted_month_totals(ledger: DataFrame, teachers: DataFrame) -> DataFrame:
    """Totals per (CourseID, MonthEnd) of ledger sums or single rows, each weighted by its teacher's copies."""
    paired = ledger.join(teacher_dimension(teachers), "TeacherID", "left")
    w = F.coalesce(F.col("copies"), F.lit(1))
    weighted_rows = F.col("rows") * w
    return (paired.groupBy("CourseID", "MonthEnd")
            .agg(F.sum(weighted_rows).alias("rows"),
                 F.sum(F.col("amount_units") * w).alias("amount_units"),
                 F.sum(F.col("amount_n") * w).alias("amount_n"),
                 F.sum(weighted_rows * F.col("TeacherRating")).alias("rating_sum"),
                 F.sum(F.when(F.col("TeacherRating").isNotNull(), weighted_rows)).alias("rating_n"),
                 F.sum(weighted_rows * F.col("YearsOfExperience")).alias("experience_sum"),
                 F.sum(F.when(F.col("YearsOfExperience").isNotNull(), weighted_rows)).alias("experience_n"),
                 F.sum(F.when(F.col("copies").isNotNull(), weighted_rows)).alias("teacher_rows")))


def course_totals(month_totals: DataFrame) -> DataFrame:
    """Roll the monthly totals up to one row per course (still teacher-weighted only)."""
    return (month_totals.groupBy("CourseID")
            .agg(F.sum("rows").alias("rows"),
                 F.sum("amount_units").alias("amount_units"),
                 F.sum("amount_n").alias("amount_n"),
                 F.sum("rating_sum").alias("rating_sum"),
                 F.sum("rating_n").alias("rating_n"),
                 F.sum("experience_sum").alias("experience_sum"),
                 F.sum("experience_n").alias("experience_n"),
                 F.sum("teacher_rows").alias("teacher_rows"),
                 F.avg(F.when(F.col("MonthEnd").isNotNull(), F.col("rows"))).alias("monthly_rows"),
                 F.count("MonthEnd").alias("active_months")))


def course_dimension(courses: DataFrame, attributes: list[str] | None = None) -> DataFrame:
    """Distinct catalog rows keyed by CourseID with their delivery count.

    Only ``attributes`` are carried (all catalog attributes by default), so
    a job that does not need the long course names never shuffles them.
    """
    cols = COURSE_ATTRIBUTES if attributes is None else attributes
    return with_copies(courses.select("CourseID", *cols), "CourseID")


def teacher_dimension(teachers: DataFrame) -> DataFrame:
    """Distinct teacher rows keyed by TeacherID with their delivery count."""
    return with_copies(teachers.select("TeacherID", *TEACHER_ATTRIBUTES), "TeacherID")


def _course_copies() -> Column:
    return F.coalesce(F.col("copies"), F.lit(1))


def course_sales_from_totals(totals: DataFrame, course_dim: DataFrame) -> DataFrame:
    m = _course_copies()
    units = F.coalesce(F.col("amount_units"), F.lit(0)) * m
    return (totals.join(course_dim.select("CourseID", "copies"), "CourseID", "left")
            .select("CourseID",
                    units_to_money(units).alias("CourseRevenue"),
                    F.try_divide(units_to_money(F.col("amount_units")), F.col("amount_n")).alias("AvgRevenuePerEnrollment"),
                    (F.col("amount_n") * m).alias("EnrollmentCount")))


def course_money(enrollments: DataFrame) -> DataFrame:
    """Paid cents and paid enrollments per course, without the catalog."""
    return (enrollments.where(F.col("CourseID").isNotNull())
            .groupBy("CourseID")
            .agg(F.sum(money_units(F.col("Amount"))).alias("amount_units"),
                 F.count("Amount").alias("amount_n")))


def course_sales(enrollments: DataFrame, courses: DataFrame) -> DataFrame:
    """Revenue, mean paid amount and paid-enrollment count per course."""
    return course_sales_from_totals(course_money(enrollments), course_dimension(courses, []))


def teacher_averages_from_totals(totals: DataFrame) -> DataFrame:
    return totals.select(
        "CourseID",
        F.try_divide(F.col("rating_sum"), F.col("rating_n")).alias("AvgTeacherRating"),
        F.try_divide(F.col("experience_sum"), F.col("experience_n")).alias("AvgExperience"),
        F.coalesce(F.col("teacher_rows"), F.lit(0)).alias("TeacherRows"))


def course_teacher_averages(enrollments: DataFrame, courses: DataFrame,
                            teachers: DataFrame) -> DataFrame:
    """Transaction-weighted teacher rating and experience per course, before any fill.

    Repeated catalog rows multiply every pairing of a course equally, so they
    cancel out of the means but count in ``TeacherRows``.
    """
    totals = course_totals(course_teacher_month_totals(enrollments, teachers))
    m = _course_copies()
    return (teacher_averages_from_totals(totals)
            .join(course_dimension(courses, []), "CourseID", "left")
            .select("CourseID", "AvgTeacherRating", "AvgExperience",
                    (F.col("TeacherRows") * m).alias("TeacherRows")))


def monthly_course_enrollments(enrollments: DataFrame, courses: DataFrame,
                               teachers: DataFrame) -> DataFrame:
    """Enrollment rows per course and calendar month (MonthEnd = the month's last day)."""
    return monthly_enrollments_from_totals(course_teacher_month_totals(enrollments, teachers), courses)


def monthly_enrollments_from_totals(month_totals: DataFrame, courses: DataFrame) -> DataFrame:
    return (month_totals.where(F.col("MonthEnd").isNotNull())
            .join(course_dimension(courses, []), "CourseID", "left")
            .select("CourseID", "MonthEnd", (F.col("rows") * _course_copies()).alias("Enrollments")))


def avg_monthly_enrollments(enrollments: DataFrame, courses: DataFrame,
                            teachers: DataFrame) -> DataFrame:
    """Mean rows per active month per course, and how many months were active."""
    totals = course_totals(course_teacher_month_totals(enrollments, teachers))
    return (totals.where(F.col("active_months") > 0)
            .join(course_dimension(courses, []), "CourseID", "left")
            .select("CourseID",
                    (F.col("monthly_rows") * _course_copies()).alias("MonthlyEnrollments"),
                    F.col("active_months").alias("ActiveMonths")))


def course_first_attributes(enrollments: DataFrame, courses: DataFrame) -> DataFrame:
    """Per sold course, the catalog attributes found for its CourseID (NULLs if unknown).

    Catalog rows sharing a CourseID are copies, so the collapsed catalog holds
    one row per key; the distinct sold keys (one small shuffle of keys) are
    left-joined to it, hash aggregation throughout.
    """
    sold = enrollments.where(F.col("CourseID").isNotNull()).select("CourseID").distinct()
    return (sold.join(course_dimension(courses), "CourseID", "left")
            .select("CourseID", *COURSE_ATTRIBUTES))


def course_facts(enrollments: DataFrame, courses: DataFrame, teachers: DataFrame) -> DataFrame:
    """The per-course fact table: one row per sold (non-null) CourseID, 18 columns.

    Revenue and counts are multiplied by the catalog copies of the course; the
    band columns are filled (Medium, Medium, Average); missing teacher means are
    filled with the mean over courses; the category total covers courses with an
    equal, non-null category; monthly demand is the mean over active months.
    """
    return course_facts_from_state(course_teacher_month_totals(enrollments, teachers), courses)


def course_facts_from_state(month_totals: DataFrame, courses: DataFrame) -> DataFrame:
    """Facts from the additive (CourseID, MonthEnd) ledger state and the catalog."""
    return completed_facts(own_facts(month_totals, courses))


def own_facts(month_totals: DataFrame, courses: DataFrame) -> DataFrame:
    """What a course's facts say without looking at other courses, with its revenue in cents and its joined rows."""
    totals = course_totals(month_totals)
    course_dim = course_dimension(courses, [c for c in COURSE_ATTRIBUTES if c != "CourseName"])
    m = _course_copies()
    units = F.coalesce(F.col("amount_units"), F.lit(0)) * m
    return (totals.join(course_dim, "CourseID", "left")
            .select(
                "CourseID",
                (F.col("rows") * m).alias("joined_rows"),
                units.alias("revenue_units"),
                F.try_divide(units_to_money(F.col("amount_units")), F.col("amount_n")).alias("AvgRevenuePerEnrollment"),
                (F.coalesce(F.col("amount_n"), F.lit(0)) * m).alias("EnrollmentCount"),
                "CoursePrice", "CourseDuration", "CourseRating",
                "CourseCategory", "CourseType", "CourseLevel",
                bins.level_code(F.col("CourseLevel")).alias("CourseLevelEncoded"),
                bins.price_band(F.col("CoursePrice"), bins.PRICE_FILL).alias("PriceBand"),
                bins.duration_bucket(F.col("CourseDuration"), bins.DURATION_FILL).alias("DurationBucket"),
                bins.rating_tier(F.col("CourseRating"), bins.RATING_FILL).alias("RatingTier"),
                F.try_divide(F.col("rating_sum"), F.col("rating_n")).alias("AvgTeacherRating"),
                F.try_divide(F.col("experience_sum"), F.col("experience_n")).alias("AvgExperience"),
                (F.col("monthly_rows") * m).alias("MonthlyEnrollments")))


def completed_facts(facts: DataFrame) -> DataFrame:
    """Add what depends on all courses: category totals, and mean teacher values where a course has none."""
    category_units = (facts.where(F.col("CourseCategory").isNotNull())
                      .groupBy("CourseCategory")
                      .agg(F.sum("revenue_units").alias("category_units")))
    # One-row aggregate: its size is bounded, so the cross join is a broadcast.
    teacher_means = facts.agg(F.avg("AvgTeacherRating").alias("_fill_rating"),
                              F.avg("AvgExperience").alias("_fill_experience"))
    out = (facts.join(category_units, "CourseCategory", "left")
           .crossJoin(F.broadcast(teacher_means))
           .withColumn("CourseRevenue", units_to_money(F.col("revenue_units")))
           .withColumn("CategoryRevenue", units_to_money(F.col("category_units")))
           .withColumn("AvgTeacherRating", F.coalesce("AvgTeacherRating", "_fill_rating"))
           .withColumn("AvgExperience", F.coalesce("AvgExperience", "_fill_experience")))
    return out.select(*FACT_COLUMNS)


def course_category_revenue(facts: DataFrame) -> DataFrame:
    return facts.select("CourseID", "CourseCategory", "CourseRevenue", "CategoryRevenue")


def learner_country_demand(enrollments: DataFrame, learners: DataFrame) -> DataFrame:
    """Enrollments, revenue and learners per country, spelled in upper case without surrounding white space.

    A NULL, blank or unknown country is the one row with a NULL Country.  The
    ledger is added up by learner first, so a busy learner is one row of the join.
    """
    by_learner = (enrollments.groupBy("UserID")
                  .agg(F.count(F.lit(1)).alias("rows"), F.sum(money_units(F.col("Amount"))).alias("units")))
    plain = F.upper(F.regexp_replace("Country", r"^\s+|\s+$", ""))
    homes = learners.select("UserID", F.when(plain != "", plain).alias("Country"))
    return (by_learner.join(homes, "UserID", "left").groupBy("Country")
            .agg(F.sum("rows").alias("Enrollments"),
                 units_to_money(F.coalesce(F.sum("units"), F.lit(0))).alias("Revenue"),
                 F.count("UserID").alias("Learners")))


def teacher_facts(enrollments: DataFrame, courses: DataFrame, teachers: DataFrame) -> DataFrame:
    """One row per teacher who taught an enrollment: demand, revenue, courses and mean course rating.

    Every repeated catalog or teacher row counts its enrollments again, as in
    the course facts.  Unknown teachers and courses are kept; nothing is filled.
    """
    ledger = (enrollments.where(F.col("TeacherID").isNotNull()).groupBy("TeacherID", "CourseID")
              .agg(F.count(F.lit(1)).alias("rows"), F.count("Amount").alias("paid"),
                   F.sum(money_units(F.col("Amount"))).alias("units")))
    known = course_dimension(courses, ["CourseRating"])
    rows = F.col("rows") * _course_copies()
    rated = F.when(F.col("CourseRating").isNotNull(), rows)
    totals = (ledger.join(known, "CourseID", "left").groupBy("TeacherID")
              .agg(F.sum(rows).alias("rows"), F.sum(F.col("paid") * _course_copies()).alias("paid"),
                   F.sum(F.col("units") * _course_copies()).alias("units"), F.count("CourseID").alias("Courses"),
                   F.try_divide(F.sum(rated * F.col("CourseRating")), F.sum(rated)).alias("AvgCourseRating")))
    return totals.join(teacher_dimension(teachers), "TeacherID", "left").select(
        "TeacherID", "TeacherRating", "YearsOfExperience",
        (F.col("rows") * _course_copies()).alias("Enrollments"), (F.col("paid") * _course_copies()).alias("PaidEnrollments"),
        units_to_money(F.coalesce("units", F.lit(0)) * _course_copies()).alias("TeacherRevenue"), "Courses", "AvgCourseRating")
