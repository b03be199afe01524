"""Training, saving, loading, explaining and replacing models on the smallest tables."""

import pytest
from pyspark.sql import functions as F

from coursecast.operators.features import FEATURES, KEY, TARGETS
from coursecast.operators.profile import null_counts, table_info
from coursecast.plans import queries
from coursecast.sources.model_store import ModelBundle, bundle_exists, load_bundle, save_bundle


def test_leaderboard_follows_from_the_holdout_predictions(spark, small_dir):
    rows = queries.holdout_predictions(spark, small_dir).toPandas()
    board = spark.read.parquet(queries.ensure_models(spark, small_dir, None) + "/leaderboard").toPandas()
    assert len(board) == 10
    for (target, model), part in rows.groupby(["target", "model"]):
        error = part["label"] - part["prediction"]
        line = board[(board["target"] == target) & (board["model"] == model)].iloc[0]
        assert line["mae"] == pytest.approx(error.abs().mean()) and line["rmse"] == pytest.approx((error ** 2).mean() ** 0.5)
        assert line["r2"] == pytest.approx(1 - (error ** 2).sum() / ((part["label"] - part["label"].mean()) ** 2).sum())
    for target, part in board.groupby("target"):
        allowed = part[(part["r2"] < 0.999) | (target != "EnrollmentCount")]
        assert list(part[part["selected"]]["model"]) == [allowed.sort_values(["rmse", "position"]).iloc[0]["model"]]
        assert queries.winners(spark, small_dir)[target].model_name == part[part["selected"]]["model"].item()


def test_a_saved_model_comes_back_with_its_name_features_and_predictions(spark, small_dir, tmp_path):
    model = queries.winners(spark, small_dir)["CourseRevenue"]
    store = str(tmp_path / "store")
    assert not bundle_exists(spark, store, "CourseRevenue")
    save_bundle(spark, store, ModelBundle(model.model, "named", "CourseRevenue", ["b", "a"], model.slots, None))
    again = load_bundle(spark, store, "CourseRevenue")
    assert (again.model_name, again.target, again.features, again.slots, again.importances) == ("named", "CourseRevenue", ["b", "a"], model.slots, None)
    rows = queries.model_training_data_query(spark, small_dir)
    predictions = [sorted(m.transform(rows).select(KEY, "prediction").collect()) for m in (model.model, again.model)]
    assert predictions[0] == predictions[1]


def test_importances_are_ranked_and_the_revenue_model_shows_twenty(spark, small_dir):
    table = queries.feature_importance(spark, small_dir).toPandas()
    for target, bundle in queries.winners(spark, small_dir).items():
        part = table[table["target"] == target].sort_values("rank")
        want = sorted(zip(bundle.importances, bundle.slots, strict=True), key=lambda p: (-p[0], p[1]))
        assert list(zip(part["importance"], part["feature_name"], strict=True)) == want
        assert list(part["rank"]) == list(range(1, len(want) + 1)) and set(part["model"]) == {bundle.model_name}
    top = queries.explain_revenue_model(spark, small_dir).toPandas().sort_values("rank")
    revenue = table[(table["target"] == "CourseRevenue") & (table["rank"] <= 20)].sort_values("rank")
    assert len(top) == min(20, len(queries.winners(spark, small_dir)["CourseRevenue"].slots))
    assert list(top["feature_name"]) == list(revenue["feature_name"])


def test_a_price_sweep_predicts_each_grid_row(spark, small_dir):
    swept = queries.sweep_scenario_prices(spark, small_dir).toPandas()
    model = queries.winners(spark, small_dir)["CourseRevenue"].model
    rows = queries.build_scenarios_query(spark, small_dir)
    price = float(swept[swept["step"] == 7]["price"].iloc[0])
    band = "Low" if price <= 50 else "Medium" if price <= 150 else "High"
    direct = model.transform(rows.withColumn("CoursePrice", F.lit(price)).withColumn("PriceBand", F.lit(band))).select("scenario_id", "prediction")
    want = dict(direct.collect())
    got = dict(swept[swept["step"] == 7][["scenario_id", "predicted_revenue"]].to_numpy())
    assert got == pytest.approx(want) and len(swept) == 30 * len(want)


def test_missing_features_get_neutral_values(spark):
    from coursecast.operators.scenarios import align_features

    row = align_features(spark.createDataFrame([(1, 5.0)], "scenario_id bigint, CoursePrice double"), ["scenario_id"], FEATURES).first()
    assert row.asDict() == {"scenario_id": 1, "CoursePrice": 5.0} | {f: 0.0 for f in FEATURES[1:6]} | {f: "Unknown" for f in FEATURES[6:]}


def test_boosting_is_repeatable_and_better_than_the_mean(spark, small_dir):
    first, second = (sorted(queries.gradient_boosting_fit(spark, small_dir).collect()) for _ in range(2))
    assert first == second
    truth = {r[KEY]: r for r in queries.model_training_data_query(spark, small_dir).collect()}
    for target in TARGETS:
        values = [float(r[target]) for r in truth.values()]
        mean = sum(values) / len(values)
        error = sum((r["prediction"] - truth[r[KEY]][target]) ** 2 for r in first if r["target"] == target)
        assert error <= sum((v - mean) ** 2 for v in values)


def test_table_info_and_missing_values(spark):
    df = spark.createDataFrame([(1, "", None), (2, None, float("nan")), (None, "x", 1.5)], "a bigint, b string, c double")
    assert [tuple(r) for r in table_info(df).orderBy("position").collect()] == [
        (1, "a", "BIGINT", 2, 3), (2, "b", "STRING", 2, 3), (3, "c", "DOUBLE", 2, 3)]
    assert dict(null_counts(df).collect()) == {"a": 1, "b": 1, "c": 2}


def test_revenue_per_enrollment_is_the_amount_paid(spark, small_dir):
    rows = queries.enriched_enrollments(spark, small_dir)
    assert rows.where("NOT (RevenuePerEnrollment <=> Amount)").count() == 0 and rows.where("RevenuePerEnrollment > 0").count() > 0
