"""Course and learner histories for models that look ahead: only what was known at the time counts."""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coursecast.functions.numbers import money_units, units_to_money


def transactions(enrollments: DataFrame, *columns: str) -> DataFrame:
    """Every transaction once, however often it was delivered."""
    return enrollments.select("TransactionID", *columns).dropDuplicates(["TransactionID"])


def _month(date: Column) -> Column:
    return F.year(date) * 12 + F.month(date) - 1


def course_month_features(enrollments: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """What was known about each course at the end of each month from ``first`` to ``last``, and the next month's enrollments.

    A transaction is known from the month in which it has both happened and been
    recorded.  A course has a row for every month since its first known
    transaction; ``NextMonthEnrollments`` counts later arrivals too, and is NULL
    for the last month.
    """
    low, high = (d.year * 12 + d.month - 1 for d in (first, last))
    made, known = F.col("_made"), F.greatest("_made", "_recorded", F.lit(low))
    ledger = (transactions(enrollments, "CourseID", "TransactionDate", "Amount", "RecordedAt")
              .where(F.col("CourseID").isNotNull() & F.col("TransactionDate").isNotNull())
              .groupBy("CourseID", _month(F.col("TransactionDate")).alias("_made"), _month(F.col("RecordedAt")).alias("_recorded"))
              .agg(F.count("*").alias("_n"), F.sum(money_units(F.col("Amount"))).alias("_units")).withColumn("_known", known))

    def change(month: Column, total=0, units=0, own=0, quarter=0, following=0) -> Column:
        values = dict(zip(_CHANGES, (total, units, own, quarter, following), strict=True))
        return F.struct(month.cast("int").alias("_month"), *[(v if isinstance(v, Column) else F.lit(v)).cast("bigint").alias(k) for k, v in values.items()],
                        F.when(F.lit(isinstance(total, Column)), made).cast("int").alias("_since"))

    # Each group of transactions changes a few months; running sums over a course's months give the rest.
    n, recent = F.col("_n"), F.when(F.col("_known") <= made + 2, F.col("_n")).otherwise(0)
    changes = ledger.select("CourseID", F.inline(F.array(
        change(F.col("_known"), n, F.coalesce("_units", F.lit(0)), F.when(F.col("_known") == made, n).otherwise(0), recent),
        change(F.greatest(made + 3, F.lit(low)), quarter=-recent), change(made - 1, following=n))))
    months = (ledger.groupBy("CourseID").agg(F.min("_known").alias("_from")).where(F.col("_from") <= high)
              .select("CourseID", F.explode(F.sequence("_from", F.lit(high))).alias("_month")))
    summed = changes.groupBy("CourseID", "_month").agg(*[F.sum(c).alias(c) for c in _CHANGES], F.min("_since").alias("_since"))
    upto = Window.partitionBy("CourseID").orderBy("_month")
    running = months.join(summed, ["CourseID", "_month"], "left").select(
        "CourseID", "_month", F.sum("_total").over(upto).alias("EnrollmentsToDate"), F.sum("_amount").over(upto).alias("_amount"),
        F.coalesce("_own", F.lit(0)).alias("MonthEnrollments"), F.sum("_quarter").over(upto).alias("QuarterEnrollments"),
        (F.col("_month") - F.min("_since").over(upto)).cast("bigint").alias("MonthsOnSale"), F.coalesce("_following", F.lit(0)).alias("_next"))
    month_end = F.last_day(F.make_date(F.floor(F.col("_month") / 12).cast("int"), F.col("_month") % 12 + 1, F.lit(1)))
    return running.select("CourseID", month_end.alias("MonthEnd"), "EnrollmentsToDate", units_to_money(F.col("_amount")).alias("RevenueToDate"),
                          "MonthEnrollments", "QuarterEnrollments", "MonthsOnSale", F.when(F.col("_month") < high, F.col("_next")).alias("NextMonthEnrollments"))


_CHANGES = ("_total", "_amount", "_own", "_quarter", "_following")
RECENT_DAYS = (30, 90, 180, 365)


def learner_habits(past: DataFrame, day: dt.date) -> DataFrame:
    """How often and how lately each learner enrolled before ``day``."""
    age = F.date_diff(F.lit(day), F.to_date("TransactionDate")).cast("double")
    habits = past.groupBy("UserID").agg(
        F.count("*").alias("PastEnrollments"), F.min(age).alias("_last"), F.max(age).alias("_first"),
        *[F.count_if(age <= days).alias(f"_in{days}") for days in RECENT_DAYS])
    rate = F.col("PastEnrollments") / (F.col("_first") + 30)
    return habits.select("UserID", "PastEnrollments", F.log1p("PastEnrollments").alias("_many"), F.log1p("_last").alias("_since_last"),
                         F.log1p("_first").alias("_since_first"), F.log(rate).alias("_rate"),
                         *[F.log1p(f"_in{days}").alias(f"_in{days}") for days in RECENT_DAYS])


def returning_learners(enrollments: DataFrame, quarter: dt.date) -> DataFrame:
    """Chance that each known learner enrolls in the three months from ``quarter`` on, and whether it happened.

    The model learns from the quarter before: habits up to its start against who
    came back in it.  Only transactions dated and recorded before ``quarter``
    play a part.  With one outcome only, its share is everyone's chance.
    """
    def quarters_on(n: int) -> dt.date:
        months = quarter.year * 12 + quarter.month - 1 + 3 * n
        return dt.date(months // 12, months % 12 + 1, 1)

    ledger = transactions(enrollments, "UserID", "TransactionDate", "RecordedAt").where(
        F.col("UserID").isNotNull() & F.col("TransactionDate").isNotNull())

    def known(day: dt.date) -> Column:
        return (F.col("TransactionDate") < F.lit(day)) & (F.col("RecordedAt") < F.lit(day))

    def with_outcome(start: dt.date, end: dt.date, rows: DataFrame) -> DataFrame:
        back = rows.where((F.col("TransactionDate") >= F.lit(start)) & (F.col("TransactionDate") < F.lit(end))).select("UserID").distinct()
        return learner_habits(rows.where(known(start)), start).join(back.withColumn("_back", F.lit(1.0)), "UserID", "left").fillna(0.0, ["_back"])

    lessons = with_outcome(quarters_on(-1), quarter, ledger.where(known(quarter)))
    current = with_outcome(quarter, quarters_on(1), ledger)
    features = [c for c in lessons.columns if c.startswith("_") and c != "_back"]
    share, least, most = lessons.agg(F.avg("_back"), F.min("_back"), F.max("_back")).first()
    if least == most:  # also if there is no lesson
        chance = F.lit(float(share or 0.0))
        return current.select("UserID", "PastEnrollments", chance.alias("return_probability"), (F.col("_back") > 0).alias("returned"))
    steps = [VectorAssembler(inputCols=features, outputCol="_vector"), StandardScaler(inputCol="_vector", outputCol="_scaled", withMean=True),
             LogisticRegression(featuresCol="_scaled", labelCol="_back", probabilityCol="_chance", regParam=1e-3)]
    scored = Pipeline(stages=steps).fit(lessons).transform(current)
    return scored.select("UserID", "PastEnrollments", F.round(vector_to_array("_chance")[1], 9).alias("return_probability"),
                         (F.col("_back") > 0).alias("returned"))
