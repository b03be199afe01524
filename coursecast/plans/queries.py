"""Named queries over a data folder: each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` holds the platform tables as ``<name>.parquet``.  Queries built on
the course facts share one materialised copy of them per session and folder,
and queries that use trained models share one model store (trained on first
use); both live under the session's checkpoint root, which also cuts the
lineage so a lost executor only recomputes from that copy.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coursecast.functions import bins
from coursecast.operators import prepare, profile, quality, refresh, scenarios
from coursecast.operators.features import (FEATURES, KEY, NUMERIC_FEATURES, TARGETS,
                                           encoded_feature_matrix, holdout_split,
                                           model_training_data)
from coursecast.plans import fits
from coursecast.plans.training import (ensure_models, load_winners, model_dir_for,
                                       train_demand_revenue_models)
from coursecast.session import new_work_dir, output_dir
from coursecast.sources import files
from coursecast.sources.model_store import load_bundle, save_bundle
from coursecast.sources.schemas import COURSE_FACTS, FACT_COLUMNS
from coursecast.sources.tables import read_core, read_table

log = logging.getLogger("coursecast")

_FACTS: dict[tuple[str, str, str], str] = {}
_MODELS: dict[tuple[str, str, str], dict] = {}


def _session_key(spark: SparkSession, data_dir: str) -> tuple[str, str, str]:
    return spark.sparkContext.applicationId, data_dir.rstrip("/"), files.content_mark(spark, data_dir)


def stored(spark: SparkSession, rows: DataFrame, path: str) -> DataFrame:
    rows.write.mode("overwrite").parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The course facts of ``data_dir``, computed once per session and state of its files, and stored as Parquet.

    The monthly totals are stored first, so that the ledger is read once.
    """
    key = _session_key(spark, data_dir)
    if key not in _FACTS:
        path = new_work_dir(spark, "course-facts")
        enrollments, courses, teachers = read_core(spark, data_dir)
        totals = stored(spark, prepare.course_teacher_month_totals(enrollments, teachers), f"{path}/monthly_totals")
        prepare.course_facts_from_state(totals, courses).write.mode("overwrite").parquet(f"{path}/facts")
        _FACTS[key] = f"{path}/facts"
    return spark.read.schema(COURSE_FACTS).parquet(_FACTS[key])


def winners(spark: SparkSession, data_dir: str) -> dict:
    """The two saved winning models of ``data_dir`` (trained on first use), loaded once."""
    key = _session_key(spark, data_dir)
    if key not in _MODELS:
        root = ensure_models(spark, data_dir, lambda: facts(spark, data_dir))
        _MODELS[key] = load_winners(spark, root)
    return _MODELS[key]


# ---------------------------------------------------------------- preparation

def prepare_course_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flagship job: facts per sold course, written as headed CSV in place of the earlier output."""
    enrollments, courses, teachers = read_core(spark, data_dir)
    state = stored(spark, prepare.course_teacher_month_totals(enrollments, teachers), new_work_dir(spark, "ledger-state"))
    own = stored(spark, prepare.own_facts(state, courses), new_work_dir(spark, "own-facts"))
    joined_rows, rows = own.agg(F.sum("joined_rows"), F.count("*")).first()
    written = files.replace_csv(spark, prepare.completed_facts(own), output_dir(spark, "course-facts-csv", data_dir))
    log.info("joined enrollments: %s rows x %s columns; course facts: %s rows x %s columns",
             joined_rows, len(enrollments.columns) + 9, rows, len(written.columns))
    return written


def enriched_enrollments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wide enrollment rows; the collapsed dimensions are stored first, so that Spark can split the hot course's join."""
    enrollments, courses, teachers = read_core(spark, data_dir)
    out = new_work_dir(spark, "enriched")
    return prepare.enriched_enrollments(
        enrollments, stored(spark, prepare.course_dimension(courses), f"{out}/courses"),
        stored(spark, prepare.teacher_dimension(teachers), f"{out}/teachers"))


def learner_country_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepare.learner_country_demand(read_table(spark, data_dir, "enrollments"), read_table(spark, data_dir, "learners"))


def teacher_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepare.teacher_facts(*read_core(spark, data_dir))


def preview_course_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five course facts with the lowest CourseID, in order."""
    return facts(spark, data_dir).orderBy("CourseID").limit(5)


def course_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepare.course_sales(read_table(spark, data_dir, "enrollments"),
                                read_table(spark, data_dir, "courses"))


def course_teacher_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepare.course_teacher_averages(*read_core(spark, data_dir))


def monthly_course_enrollments(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepare.monthly_course_enrollments(*read_core(spark, data_dir))


def avg_monthly_enrollments(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepare.avg_monthly_enrollments(*read_core(spark, data_dir))


def course_category_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepare.course_category_revenue(facts(spark, data_dir))


def course_first_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepare.course_first_attributes(read_table(spark, data_dir, "enrollments"),
                                           read_table(spark, data_dir, "courses"))


def monthly_category_enrollments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dated enrollment rows, revenue and selling courses per category and month."""
    enrollments, courses, teachers = read_core(spark, data_dir)
    months = prepare.course_teacher_month_totals(enrollments, teachers).where(F.col("MonthEnd").isNotNull())
    dim = prepare.course_dimension(courses, ["CourseCategory"])
    m = F.coalesce(F.col("copies"), F.lit(1))
    # (CourseID, MonthEnd) is unique in the monthly totals, so counting rows per
    # (category, month) counts distinct courses.
    return (months.join(dim, "CourseID", "left")
            .where(F.col("CourseCategory").isNotNull())
            .groupBy("CourseCategory", "MonthEnd")
            .agg(F.sum(F.col("rows") * m).alias("Enrollments"),
                 (F.coalesce(F.sum(F.col("amount_units") * m), F.lit(0)).cast("double") / 100.0).alias("Revenue"),
                 F.count(F.lit(1)).alias("Courses")))


def enrollments_by_experience_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Demand and revenue per teacher experience bucket (NULL bucket included)."""
    enrollments, courses, teachers = read_core(spark, data_dir)
    ledger = (enrollments.groupBy("CourseID", "TeacherID")
              .agg(F.count(F.lit(1)).alias("rows"),
                   F.sum(F.round(F.col("Amount") * 100).cast("long")).alias("units"),
                   F.count("Amount").alias("paid")))
    teacher_dim = prepare.with_copies(teachers.select("TeacherID", "YearsOfExperience"), "TeacherID")
    course_dim = prepare.course_dimension(courses, []).withColumnRenamed("copies", "ccopies")
    w = F.coalesce(F.col("copies"), F.lit(1)) * F.coalesce(F.col("ccopies"), F.lit(1))
    paired = (ledger.join(teacher_dim, "TeacherID", "left").join(course_dim, "CourseID", "left")
              .withColumn("ExperienceBucket", bins.experience_bucket(F.col("YearsOfExperience"))))
    return (paired.groupBy("ExperienceBucket")
            .agg(F.sum(F.col("rows") * w).alias("Enrollments"),
                 F.coalesce(F.sum(F.col("paid") * w), F.lit(0)).alias("PaidEnrollments"),
                 (F.coalesce(F.sum(F.col("units") * w), F.lit(0)).cast("double") / 100.0).alias("Revenue"),
                 F.count_distinct("CourseID").alias("Courses"),
                 F.count_distinct(F.when(F.col("copies").isNotNull(), F.col("TeacherID"))).alias("Teachers")))


def land_raw_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the four raw tables as typed Parquet in place of earlier ones, and report validation counts."""
    reports = []
    for name in ("courses", "teachers", "learners", "enrollments"):
        landed = files.replace_table(spark, read_table(spark, data_dir, name), output_dir(spark, f"landed-{name}", data_dir))
        reports.append(quality.table_validation(name, landed))
    result = reports[0]
    for r in reports[1:]:
        result = result.unionByName(r)
    return result


def reload_course_facts_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Facts written as headed CSV and read back with the declared schema."""
    return files.replace_csv(spark, facts(spark, data_dir), output_dir(spark, "reloaded-facts-csv", data_dir))


def enrollment_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failure counts per check; failing rows go to a quarantine table, input untouched."""
    enrollments, courses, teachers = read_core(spark, data_dir)
    out = new_work_dir(spark, "quality")
    flagged, checks = quality.enrollment_check_flags(
        enrollments, stored(spark, courses.select("CourseID").distinct(), f"{out}/courses"),
        stored(spark, teachers.select("TeacherID").distinct(), f"{out}/teachers"))
    failing = stored(spark, quality.quarantine_rows(flagged, checks, enrollments.columns), f"{out}/quarantine")
    return quality.quality_report(failing, checks, enrollments.count())


REFRESH_CUTOFF = "2025-07-01 00:00:00"


def merge_new_enrollments_into_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the facts over rows recorded before the cutoff, then merge the later rows into them by CourseID.

    A rerun on the same files finds both batches merged and changes nothing.
    """
    enrollments, courses, teachers = read_core(spark, data_dir)
    cutoff = F.to_timestamp_ntz(F.lit(REFRESH_CUTOFF))
    table = output_dir(spark, f"merged-facts-{files.content_mark(spark, data_dir)}", data_dir)
    for number, batch in enumerate((enrollments.where(F.col("RecordedAt") < cutoff), enrollments.where(F.col("RecordedAt") >= cutoff))):
        refresh.merge_enrollments(spark, table, batch, courses, teachers, "ledger", number)
    return refresh.stored_facts(spark, table).select("CourseID", "CourseRevenue", "EnrollmentCount", "AvgTeacherRating",
                                                     "AvgExperience", "CategoryRevenue", "MonthlyEnrollments")


# ---------------------------------------------------------------- exploration

def facts_table_info(spark, data_dir):
    return profile.table_info(facts(spark, data_dir))


def facts_describe(spark, data_dir):
    return profile.describe(facts(spark, data_dir), exact=True)


def facts_describe_approx(spark, data_dir):
    return profile.describe(facts(spark, data_dir), exact=False)


def facts_null_counts(spark, data_dir):
    return profile.null_counts(facts(spark, data_dir))


def enrollment_histogram(spark, data_dir):
    return profile.histogram(facts(spark, data_dir), "EnrollmentCount")


def revenue_histogram(spark, data_dir):
    return profile.histogram(facts(spark, data_dir), "CourseRevenue")


def revenue_histogram_approx(spark, data_dir):
    return profile.histogram(facts(spark, data_dir), "CourseRevenue", exact=False)


def enrollment_density(spark, data_dir):
    return profile.kde_curve(facts(spark, data_dir), "EnrollmentCount")


def revenue_density(spark, data_dir):
    return profile.kde_curve(facts(spark, data_dir), "CourseRevenue")


def category_mean_enrollment(spark, data_dir):
    return profile.category_mean(facts(spark, data_dir), "CourseCategory", "EnrollmentCount", "mean_enrollment")


def category_mean_revenue(spark, data_dir):
    return profile.category_mean(facts(spark, data_dir), "CourseCategory", "CourseRevenue", "mean_revenue")


def price_response_pairs(spark, data_dir):
    return (facts(spark, data_dir).where(F.col("CoursePrice").isNotNull())
            .select("CourseID", "CoursePrice", "EnrollmentCount", "CourseRevenue"))


def price_response_sample(spark, data_dir):
    return profile.sample_by_key(price_response_pairs(spark, data_dir), "CourseID", 0.1, seed=42)


def enrollment_box_by_rating_tier(spark, data_dir):
    return profile.box_stats(facts(spark, data_dir), "RatingTier", "EnrollmentCount")


def enrollment_box_by_level(spark, data_dir):
    return profile.box_stats(facts(spark, data_dir), "CourseLevel", "EnrollmentCount")


def enrollment_box_approx(spark, data_dir):
    return profile.box_stats(facts(spark, data_dir), "RatingTier", "EnrollmentCount", exact=False)


def monthly_enrollment_quantiles_approx(spark, data_dir):
    rows = facts(spark, data_dir).where(F.col("MonthlyEnrollments").isNotNull() & F.col("CourseCategory").isNotNull())
    q = F.percentile_approx("MonthlyEnrollments", [0.25, 0.5, 0.75], profile.APPROX_ACCURACY)
    return (rows.groupBy("CourseCategory").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
            .select("CourseCategory", "n", F.col("q")[0].alias("q1"), F.col("q")[1].alias("median"),
                    F.col("q")[2].alias("q3")))


def facts_correlation_matrix(spark, data_dir):
    return profile.correlation_matrix(facts(spark, data_dir))


def _with_course_names(spark, data_dir, top: DataFrame) -> DataFrame:
    # ``top`` has at most k rows: only their catalog rows are read with names.
    courses = read_table(spark, data_dir, "courses").join(F.broadcast(top.select("CourseID")), "CourseID", "left_semi")
    return top.join(prepare.course_dimension(courses, ["CourseName"]).drop("copies"), "CourseID", "left")


def top_courses_by_revenue(spark, data_dir):
    top = profile.top_k(facts(spark, data_dir).select("CourseID", "CourseRevenue"), "CourseRevenue", "CourseID", 10)
    return _with_course_names(spark, data_dir, top).select("rank", "CourseID", "CourseName", "CourseRevenue")


def top_courses_by_enrollment(spark, data_dir):
    top = profile.top_k(facts(spark, data_dir).select("CourseID", "EnrollmentCount"), "EnrollmentCount", "CourseID", 10)
    return _with_course_names(spark, data_dir, top).select("rank", "CourseID", "CourseName", "EnrollmentCount")


def category_comparison(spark, data_dir):
    return (facts(spark, data_dir).where(F.col("CourseCategory").isNotNull()).groupBy("CourseCategory")
            .agg(F.avg("CourseRevenue").alias("mean_revenue"),
                 F.avg(F.col("EnrollmentCount").cast("double")).alias("mean_enrollment")))


def scenario_input_domains(spark, data_dir):
    return profile.distinct_values(facts(spark, data_dir), ["CourseType", "CourseCategory", "CourseLevel"])


def price_band_summary(spark, data_dir):
    return (facts(spark, data_dir).groupBy("PriceBand")
            .agg(F.count(F.lit(1)).alias("courses"),
                 F.avg(F.col("EnrollmentCount").cast("double")).alias("mean_enrollment"),
                 F.avg("CourseRevenue").alias("mean_revenue"),
                 F.sum("CourseRevenue").alias("total_revenue")))


def explore_course_facts(spark, data_dir):
    """Whole exploration job: every profile table, stored under one run folder.

    Returns an index of the produced tables with their row counts.
    """
    out = new_work_dir(spark, "explore")
    parts = {
        "table_info": facts_table_info, "describe": facts_describe, "null_counts": facts_null_counts,
        "enrollment_histogram": enrollment_histogram, "revenue_histogram": revenue_histogram,
        "enrollment_density": enrollment_density, "revenue_density": revenue_density,
        "category_mean_enrollment": category_mean_enrollment,
        "category_mean_revenue": category_mean_revenue, "price_response_pairs": price_response_pairs,
        "enrollment_box_by_rating_tier": enrollment_box_by_rating_tier,
        "enrollment_box_by_level": enrollment_box_by_level,
        "correlation_matrix": facts_correlation_matrix,
        "top_courses_by_revenue": top_courses_by_revenue,
        "top_courses_by_enrollment": top_courses_by_enrollment,
    }
    rows = []
    for name, fn in parts.items():
        fn(spark, data_dir).write.mode("overwrite").parquet(f"{out}/{name}")
        rows.append((name, f"{out}/{name}", spark.read.parquet(f"{out}/{name}").count()))
    return spark.createDataFrame(rows, "table_name string, path string, rows long")


# ---------------------------------------------------------------- features and models

def model_training_data_query(spark, data_dir):
    return model_training_data(facts(spark, data_dir))


def holdout_split_query(spark, data_dir):
    return holdout_split(model_training_data(facts(spark, data_dir)))


def encoded_feature_matrix_query(spark, data_dir):
    return encoded_feature_matrix(model_training_data(facts(spark, data_dir)))


def linear_fit(spark, data_dir):
    return fits.full_data_fits(spark, model_training_data(facts(spark, data_dir)), "Linear")


def ridge_fit(spark, data_dir):
    return fits.full_data_fits(spark, model_training_data(facts(spark, data_dir)), "Ridge")


def lasso_fit(spark, data_dir):
    return fits.full_data_fits(spark, model_training_data(facts(spark, data_dir)), "Lasso")


def random_forest_fit(spark, data_dir):
    return fits.full_data_fits(spark, model_training_data(facts(spark, data_dir)), "RandomForest")


def gradient_boosting_fit(spark, data_dir):
    return fits.full_data_fits(spark, model_training_data(facts(spark, data_dir)), "GradientBoosting")


def train_demand_revenue_models_query(spark, data_dir):
    """Fit, score and save; the result is the ten-row leaderboard."""
    root = model_dir_for(spark, data_dir)
    result = train_demand_revenue_models(spark, facts(spark, data_dir), root)
    _MODELS.pop(_session_key(spark, data_dir), None)
    return result.leaderboard


def holdout_predictions(spark, data_dir):
    root = ensure_models(spark, data_dir, lambda: facts(spark, data_dir))
    return spark.read.parquet(f"{root}/holdout_predictions")


def feature_importance(spark, data_dir):
    return fits.importance_table(spark, winners(spark, data_dir))


def explain_revenue_model(spark, data_dir):
    """Load the saved revenue model and report its twenty most important slots."""
    root = ensure_models(spark, data_dir, lambda: facts(spark, data_dir))
    bundle = load_bundle(spark, root, "CourseRevenue")
    table = fits.importance_table(spark, {"CourseRevenue": bundle})
    return table.where(F.col("rank") <= 20).select("rank", "model", "feature_name", "importance")


def model_save_load_round_trip(spark, data_dir):
    """Predictions of both winners before and after a save and load of each bundle."""
    models = winners(spark, data_dir)
    training = model_training_data(facts(spark, data_dir))
    store = new_work_dir(spark, "model-round-trip")
    parts = []
    for target, bundle in models.items():
        save_bundle(spark, store, bundle)
        again = load_bundle(spark, store, target)
        before = scenarios.predict(bundle.model, training.select(KEY, *bundle.features), bundle.features,
                                   "_in_memory")
        after = scenarios.predict(again.model, before, again.features, "reloaded_prediction")
        after = after.withColumnRenamed("_in_memory", "prediction")
        parts.append(after.select(F.lit(target).alias("target"), KEY,
                                  F.lit(again.model_name).alias("model_name"),
                                  F.lit(",".join(again.features)).alias("features"),
                                  "prediction", "reloaded_prediction"))
    return parts[0].unionByName(parts[1])


def course_prediction_residuals(spark, data_dir):
    models = winners(spark, data_dir)
    training = model_training_data(facts(spark, data_dir))
    e, r = models["EnrollmentCount"], models["CourseRevenue"]
    scored = scenarios.predict(e.model, training, e.features, "predicted_enrollment")
    scored = scenarios.predict(r.model, scored, r.features, "predicted_revenue")
    split = holdout_split(training)
    return (scored.join(split, KEY)
            .select(KEY, F.col("EnrollmentCount").alias("actual_enrollment"), "predicted_enrollment",
                    (F.col("EnrollmentCount") - F.col("predicted_enrollment")).alias("enrollment_residual"),
                    F.col("CourseRevenue").alias("actual_revenue"), "predicted_revenue",
                    (F.col("CourseRevenue") - F.col("predicted_revenue")).alias("revenue_residual"),
                    "is_test"))


# ---------------------------------------------------------------- scenarios and pricing

def build_scenarios_query(spark, data_dir):
    return scenarios.build_scenarios(read_table(spark, data_dir, "scenarios"))


def _score(spark, data_dir, derive: bool) -> DataFrame:
    models = winners(spark, data_dir)
    e, r = models["EnrollmentCount"], models["CourseRevenue"]
    rows = scenarios.build_scenarios(read_table(spark, data_dir, "scenarios"), derive=derive)
    return scenarios.score_scenarios(rows, e.model, e.features, r.model, r.features)


def score_course_scenarios(spark, data_dir):
    return _score(spark, data_dir, derive=True)


def score_scenarios_reference_mode(spark, data_dir):
    return _score(spark, data_dir, derive=False)


def scenario_price_grid(spark, data_dir):
    rows = scenarios.build_scenarios(read_table(spark, data_dir, "scenarios"))
    grid = scenarios.scenario_price_grid(rows, scenarios.price_grid(spark))
    return grid.select("scenario_id", "step", "CoursePrice", "PriceBand", "CourseType")


def sweep_scenario_prices(spark, data_dir):
    r = winners(spark, data_dir)["CourseRevenue"]
    rows = scenarios.build_scenarios(read_table(spark, data_dir, "scenarios"))
    grid = scenarios.scenario_price_grid(rows, scenarios.price_grid(spark))
    return scenarios.sweep_prices(grid, r.model, r.features)


def recommend_optimal_price(spark, data_dir):
    return scenarios.best_price(sweep_scenario_prices(spark, data_dir))


def plan_scenarios(spark, data_dir):
    """Scores and best grid price per scenario, written as one result table in place of the earlier one."""
    plan = score_course_scenarios(spark, data_dir).join(recommend_optimal_price(spark, data_dir), "scenario_id").select(
        "scenario_id", "predicted_enrollment", "predicted_revenue", "best_price", "max_revenue", "at_boundary")
    return files.replace_table(spark, plan, output_dir(spark, "scenario-plan", data_dir))


def catalog_repricing_uplift(spark, data_dir):
    """Every sold course priced now and at its best grid price under the revenue winner."""
    r = winners(spark, data_dir)["CourseRevenue"]
    training = model_training_data(facts(spark, data_dir)).select(KEY, *FEATURES)
    current = scenarios.predict(r.model, training, r.features, "current_revenue")
    grid = scenarios.scenario_price_grid(training, scenarios.price_grid(spark), KEY)
    best = scenarios.best_price(scenarios.sweep_prices(grid, r.model, r.features, key=KEY), key=KEY)
    return (current.join(best, KEY)
            .select(KEY, "CoursePrice", "current_revenue", "best_price", "max_revenue",
                    (F.col("max_revenue") - F.col("current_revenue")).alias("uplift"), "at_boundary"))


def category_repricing_summary(spark, data_dir):
    uplift = catalog_repricing_uplift(spark, data_dir)
    training = model_training_data(facts(spark, data_dir)).select(KEY, "CourseCategory")
    return (uplift.join(training, KEY).groupBy("CourseCategory")
            .agg(F.count(F.lit(1)).alias("courses"),
                 F.sum("current_revenue").alias("current_revenue"),
                 F.sum("max_revenue").alias("best_revenue"),
                 F.count_if(F.col("best_price") > F.col("CoursePrice")).alias("raise_price"),
                 F.count_if(F.col("at_boundary")).alias("at_boundary"))
            .select("CourseCategory", "courses", "current_revenue", "best_revenue",
                    (F.col("best_revenue") - F.col("current_revenue")).alias("uplift"),
                    "raise_price", "at_boundary"))


