"""What-if scenarios: typing planner input, scoring with saved models, price
sweeps and the best price on a grid, for any number of scenarios at once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coursecast.functions import bins
from coursecast.functions.numbers import parse_number_text, truncate_toward_zero
from coursecast.operators.features import CATEGORICAL_FEATURES, FEATURES, encoded_columns
from coursecast.operators.profile import grouped_quantiles

SCENARIO_KEY = "scenario_id"
# Text that marks a derived feature as not computed (the original form's behaviour).
UNKNOWN = "Unknown"
# Price grid of the revenue sweep: GRID_POINTS even prices from GRID_LOW to GRID_HIGH.
GRID_LOW, GRID_HIGH, GRID_POINTS = 10.0, 500.0, 30


def build_scenarios(raw: DataFrame, derive: bool = True) -> DataFrame:
    """Typed, model-ready feature rows from planners' text input.

    Numbers are parsed leniently (junk -> 0); a course typed exactly ``Free``
    costs 0.  With ``derive`` the teacher inputs feed the teacher averages and
    the level code and bands are computed (with the fact table's fills);
    without it they are left as the original form left them: zeros and
    ``Unknown``.
    """
    price = parse_number_text(F.col("CoursePrice"))
    price = F.when(F.col("CourseType") == F.lit("Free"), F.lit(0.0)).otherwise(price)
    typed = raw.select(
        SCENARIO_KEY,
        price.alias("CoursePrice"),
        parse_number_text(F.col("CourseDuration")).alias("CourseDuration"),
        parse_number_text(F.col("CourseRating")).alias("CourseRating"),
        parse_number_text(F.col("TeacherRating")).alias("_teacher_rating"),
        parse_number_text(F.col("YearsOfExperience")).alias("_experience"),
        *[F.coalesce(F.col(c), F.lit("None")).alias(c)
          for c in ("CourseCategory", "CourseType", "CourseLevel")])
    if derive:
        derived = [
            bins.level_code(F.col("CourseLevel"), default=0).alias("CourseLevelEncoded"),
            F.col("_teacher_rating").alias("AvgTeacherRating"),
            F.col("_experience").alias("AvgExperience"),
            bins.price_band(F.col("CoursePrice"), bins.PRICE_FILL).alias("PriceBand"),
            bins.duration_bucket(F.col("CourseDuration"), bins.DURATION_FILL).alias("DurationBucket"),
            bins.rating_tier(F.col("CourseRating"), bins.RATING_FILL).alias("RatingTier")]
    else:
        derived = [F.lit(0).cast("long").alias("CourseLevelEncoded"),
                   F.lit(0.0).alias("AvgTeacherRating"), F.lit(0.0).alias("AvgExperience"),
                   F.lit(UNKNOWN).alias("PriceBand"), F.lit(UNKNOWN).alias("DurationBucket"),
                   F.lit(UNKNOWN).alias("RatingTier")]
    out = typed.select("*", *derived)
    return out.select(SCENARIO_KEY, "CoursePrice", "CourseDuration", "CourseRating",
                      "CourseLevelEncoded", "AvgTeacherRating", "AvgExperience",
                      "CourseCategory", "CourseType", "CourseLevel",
                      "PriceBand", "DurationBucket", "RatingTier")


def align_features(df: DataFrame, keys: Sequence[str], features: Sequence[str]) -> DataFrame:
    """Keys plus exactly ``features`` in order; a missing feature is ``Unknown`` text
    (categorical) or 0.0 (numeric)."""
    present = set(df.columns)
    cols = [F.col(k) for k in keys]
    for f in features:
        if f in present:
            cols.append(F.col(f))
        elif f in CATEGORICAL_FEATURES:
            cols.append(F.lit(UNKNOWN).alias(f))
        else:
            cols.append(F.lit(0.0).alias(f))
    return df.select(*cols)


def predict(model: PipelineModel, df: DataFrame, features: Sequence[str], out_col: str) -> DataFrame:
    """All columns of ``df`` plus ``out_col``, the model's prediction on ``features``.

    The model sees only its own feature list; its helper columns are dropped so
    a second model can score the same rows without a join.
    """
    keep = df.columns
    scored = model.transform(align_features(df, keep, [f for f in features if f not in keep]))
    return scored.select(*keep, F.col("prediction").alias(out_col))


def score_scenarios(features: DataFrame, enrollment_model: PipelineModel, enrollment_features: Sequence[str],
                    revenue_model: PipelineModel, revenue_features: Sequence[str]) -> DataFrame:
    """Predicted enrollments and revenue per scenario, truncated toward zero.

    Revenue is 0 whenever the typed price is 0, even for a Paid course.
    """
    base = features
    scored = predict(enrollment_model, base, enrollment_features, "_enroll")
    scored = predict(revenue_model, scored, revenue_features, "_revenue")
    return scored.select(
        SCENARIO_KEY,
        truncate_toward_zero(F.col("_enroll")).alias("predicted_enrollment"),
        F.when(F.col("CoursePrice") == 0, F.lit(0).cast("long"))
        .otherwise(truncate_toward_zero(F.col("_revenue"))).alias("predicted_revenue"))


def price_grid(spark: SparkSession, low: float = GRID_LOW, high: float = GRID_HIGH,
               points: int = GRID_POINTS) -> DataFrame:
    """(step, price): ``points`` even prices, the first exactly ``low``, the last exactly ``high``."""
    step = (high - low) / (points - 1)
    return spark.range(points).select(
        F.col("id").alias("step"),
        F.when(F.col("id") == points - 1, F.lit(high))
        .otherwise(F.col("id").cast("double") * F.lit(step) + F.lit(low)).alias("price"))


def scenario_price_grid(features: DataFrame, grid: DataFrame, key: str = SCENARIO_KEY) -> DataFrame:
    """Every scenario at every grid price, with PriceBand re-banded at that price.

    The grid has a fixed handful of rows, so it is broadcast.  Scenarios often
    lie in one small file, but scoring them at every price is much work, so they
    are dealt out by ``key`` to several tasks a core first.
    """
    tasks = 4 * features.sparkSession.sparkContext.defaultParallelism
    crossed = features.repartition(tasks, key).crossJoin(F.broadcast(grid))
    cols = []
    for c in features.columns:
        if c == "CoursePrice":
            cols.append(F.col("price").alias("CoursePrice"))
        elif c == "PriceBand":
            cols.append(bins.price_band(F.col("price"), bins.PRICE_FILL).alias("PriceBand"))
        else:
            cols.append(F.col(c))
    return crossed.select(*cols, "step")


def sweep_prices(grid_rows: DataFrame, revenue_model: PipelineModel, revenue_features: Sequence[str],
                 key: str = SCENARIO_KEY) -> DataFrame:
    """(key, step, price, predicted_revenue) over the grid; untruncated, no zero-price rule."""
    scored = predict(revenue_model, grid_rows, revenue_features, "predicted_revenue")
    return scored.select(key, "step", F.col("CoursePrice").alias("price"), "predicted_revenue")


def best_price(sweep: DataFrame, key: str = SCENARIO_KEY) -> DataFrame:
    """Per key: the grid price with the highest predicted revenue (lowest price on ties)."""
    best = (sweep.groupBy(key)
            .agg(F.max_by("price", F.struct(F.col("predicted_revenue"), -F.col("price"))).alias("best_price"),
                 F.max("predicted_revenue").alias("max_revenue")))
    return best.select(key, "best_price", "max_revenue",
                       truncate_toward_zero(F.col("best_price")).alias("shown_price"),
                       truncate_toward_zero(F.col("max_revenue")).alias("shown_revenue"),
                       F.col("best_price").isin(GRID_LOW, GRID_HIGH).alias("at_boundary"))


__all__ = ["build_scenarios", "align_features", "predict", "score_scenarios", "price_grid",
           "scenario_price_grid", "sweep_prices", "best_price", "FEATURES"]


def peer_benchmark(rows: DataFrame, facts: DataFrame) -> DataFrame:
    """Beside each scenario, the demand and revenue of sold courses with the same category, level and price band.

    Text must match exactly, and a course without a category or level is nobody's
    peer.  ``best_peer`` earns most (to the cent; ties go to the lowest CourseID).
    Without peers the count is 0 and the rest NULL.
    """
    alike = ["CourseCategory", "CourseLevel", "PriceBand"]
    best = F.min_by("CourseID", F.struct(-F.round("CourseRevenue", 2), F.col("CourseID")))
    peers = facts.dropna(subset=alike).groupBy(*alike).agg(
        F.count("*").alias("peer_courses"), F.avg("EnrollmentCount").alias("mean_enrollment"),
        F.avg("CourseRevenue").alias("mean_revenue"), best.alias("best_peer"))
    return rows.select(SCENARIO_KEY, *alike).join(peers, alike, "left").select(
        SCENARIO_KEY, F.coalesce("peer_courses", F.lit(0)).alias("peer_courses"), "mean_enrollment", "mean_revenue", "best_peer")


def prediction_ranges(rows: DataFrame, scores: DataFrame, tested: DataFrame, facts: DataFrame) -> DataFrame:
    """Low and high ends around each scenario's predictions, as wide as the errors on test courses of its price band.

    ``tested`` has the saved models' predictions for test courses.  The margin is
    the smallest error that at least nine tenths of n + 1 courses stay within, or
    the largest one, and NULL for a band without test courses.  Free courses say
    nothing about revenue, and a free scenario's revenue is 0 for certain.
    """
    errors = tested.join(facts.select("CourseID", "PriceBand", "CoursePrice"), "CourseID").where(
        (F.col("target") != "CourseRevenue") | ~F.coalesce(F.col("CoursePrice") == 0, F.lit(False))).select(
        F.concat_ws("/", "target", "PriceBand").alias("_band"), F.abs(F.col("label") - F.col("prediction")).alias("_error"))
    # Nine tenths of n + 1, rounded up in whole numbers, as a rank from 0.
    margins = grouped_quantiles(errors, "_band", "_error", [lambda n: F.least(F.floor((9 * n + 18) / 10), n) - 1])

    def margin(target: str) -> DataFrame:
        return F.broadcast(margins.where(F.col("_band").startswith(target)).select(  # a row per price band
            F.substring_index("_band", "/", -1).alias("PriceBand"), F.col("q")[0].alias(f"_{target}")))

    ranged = (rows.select(SCENARIO_KEY, "PriceBand", "CoursePrice").join(scores, SCENARIO_KEY)
              .join(margin("EnrollmentCount"), "PriceBand", "left").join(margin("CourseRevenue"), "PriceBand", "left"))

    def end(sign: int, prediction: str, width: str) -> Column:
        return F.col(prediction) + sign * F.col(width)

    def money(sign: int) -> Column:
        return F.when(F.col("CoursePrice") == 0, 0.0).otherwise(end(sign, "predicted_revenue", "_CourseRevenue"))

    return ranged.select(SCENARIO_KEY, end(-1, "predicted_enrollment", "_EnrollmentCount").alias("enrollment_low"),
                         end(1, "predicted_enrollment", "_EnrollmentCount").alias("enrollment_high"),
                         money(-1).alias("revenue_low"), money(1).alias("revenue_high"))
