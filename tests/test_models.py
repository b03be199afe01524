"""Encoding, split and linear fits against NumPy closed forms on a small built table."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.functions import vector_to_array

from coursecast.operators.features import (CATEGORICAL_FEATURES, NUMERIC_FEATURES, fit_encoder,
                                           holdout_split, slot_names)
from coursecast.operators.models import fit_linear_models, in_fixed_order, lasso_from_gram, regression_metrics, select_winners


def _training(spark, n=120, seed=3):
    rng = np.random.default_rng(seed)
    cats = ["Design", "Data", "Music", None]
    rows = []
    for i in range(n):
        price = float(rng.choice([0.0, 49.0, 120.0, 300.0])) + float(rng.integers(0, 5))
        rows.append((f"CR{i:05d}", price, float(rng.uniform(1, 60)), float(rng.uniform(1, 5)),
                     int(rng.integers(1, 4)), float(rng.uniform(3, 5)), 7.0,
                     cats[i % 4], "Free" if price == 0 else "Paid", ["Beginner", "Advanced"][i % 2],
                     "Low" if price <= 50 else "High", "Short", "Good",
                     int(100 + 3 * price + rng.normal() * 20), float(price * 40 + rng.normal() * 500)))
    schema = ("CourseID string, CoursePrice double, CourseDuration double, CourseRating double, "
              "CourseLevelEncoded long, AvgTeacherRating double, AvgExperience double, CourseCategory string, "
              "CourseType string, CourseLevel string, PriceBand string, DurationBucket string, RatingTier string, "
              "EnrollmentCount long, CourseRevenue double")
    return spark.createDataFrame(rows, schema)


def _design(spark, df):
    enc = fit_encoder(df)
    pdf = enc.transform(df).select("CourseID", vector_to_array("features").alias("x"),
                                   "EnrollmentCount", "CourseRevenue").toPandas()
    return enc, np.stack(pdf["x"].to_numpy()), pdf


def test_encoding_slots_scaling_and_unseen_levels(spark):
    df = _training(spark)
    enc, x, pdf = _design(spark, df)
    names = slot_names(enc)
    assert names[:6] == NUMERIC_FEATURES
    assert names[6:10] == ["CourseCategory_Data", "CourseCategory_Design", "CourseCategory_Music", "CourseCategory_None"]
    raw = df.toPandas()
    z = (raw["CoursePrice"] - raw["CoursePrice"].mean()) / raw["CoursePrice"].std(ddof=0)
    assert np.allclose(x[:, 0], z.to_numpy())
    assert np.allclose(x[:, 6], 0.0 + (x[:, 6] == 1))  # one-hot slots are 0/1
    assert np.allclose(x[:, 5], 0.0)  # a constant column keeps scale 1 and centres to 0
    unseen = spark.createDataFrame([("CRX", 10.0, 5.0, 4.0, 2, 4.0, 7.0, "Cooking", "Paid", "Expert", "Low", "Long",
                                     "Poor", 1, 1.0)], df.schema)
    v = enc.transform(unseen).select(vector_to_array("features")).first()[0]
    assert sum(v[6:10]) == 0 and len(v) == len(names)


def test_holdout_split_exact_and_stable(spark):
    df = spark.range(997).selectExpr("concat('CR', cast(id as string)) as CourseID")
    a = {r[0]: r[1] for r in holdout_split(df).collect()}
    b = {r[0]: r[1] for r in holdout_split(df.repartition(13)).collect()}
    c = {r[0]: r[1] for r in holdout_split(df, seed=7).collect()}
    assert a == b and len(a) == 997 and sum(a.values()) == math.ceil(0.2 * 997) and a != c


def test_ridge_and_linear_match_closed_forms(spark):
    df = _training(spark)
    enc, x, pdf = _design(spark, df)
    encoded = enc.transform(df)
    indexer = next(s for s in enc.stages if s.__class__.__name__ == "StringIndexerModel")
    fits = fit_linear_models(encoded, ["EnrollmentCount", "CourseRevenue"], NUMERIC_FEATURES,
                             CATEGORICAL_FEATURES, [len(lv) for lv in indexer.labelsArray])
    ones = np.column_stack([np.ones(len(x)), x])
    for target in ["EnrollmentCount", "CourseRevenue"]:
        y = pdf[target].to_numpy(dtype=float)
        xc, yc = x - x.mean(0), y - y.mean()
        w = np.linalg.solve(xc.T @ xc + 1.0 * np.eye(x.shape[1]), xc.T @ yc)
        assert np.allclose(fits[("Ridge", target)].coefficients, w, rtol=1e-9, atol=1e-9)
        projection = ones @ np.linalg.lstsq(ones, y, rcond=None)[0]
        got = fits[("Linear", target)].transform(encoded).select("prediction").toPandas()["prediction"].to_numpy()
        assert np.allclose(got, projection, rtol=1e-7, atol=1e-7 * np.abs(y).max())


@pytest.mark.parametrize("target", ["EnrollmentCount", "CourseRevenue"])
def test_lasso_satisfies_optimality(spark, target):
    df = _training(spark)
    enc, x, pdf = _design(spark, df)
    indexer = next(s for s in enc.stages if s.__class__.__name__ == "StringIndexerModel")
    encoded = enc.transform(df)
    fits = fit_linear_models(encoded, [target], NUMERIC_FEATURES, CATEGORICAL_FEATURES,
                             [len(lv) for lv in indexer.labelsArray], names=("Lasso",))
    fit = fits[("Lasso", target)]
    y = pdf[target].to_numpy(dtype=float)
    w, b, n = np.array(fit.coefficients), fit.intercept, len(y)
    grad = x.T @ (y - b - x @ w) / n
    active = w != 0
    assert np.allclose(grad[active], 0.1 * np.sign(w[active]), atol=1e-6 * max(1, np.abs(y).max()))
    assert np.all(np.abs(grad[~active]) <= 0.1 + 1e-6 * max(1, np.abs(y).max()))
    pred = fit.transform(encoded).select("prediction").toPandas()["prediction"].to_numpy()
    assert np.allclose(pred, b + x @ w)


def test_metrics_and_winner_selection(spark):
    preds = spark.createDataFrame([("t", "m", 1.0, 1.5), ("t", "m", 3.0, 2.0), ("t", "m", 5.0, 5.0)],
                                  "target string, model string, label double, prediction double")
    r = regression_metrics(preds, "label", "prediction", ["target", "model"]).first()
    e = np.array([-0.5, 1.0, 0.0])
    assert math.isclose(r["mae"], np.abs(e).mean()) and math.isclose(r["rmse"], math.sqrt((e ** 2).mean()))
    assert math.isclose(r["r2"], 1 - (e ** 2).sum() / 8.0)
    board = spark.createDataFrame(pd.DataFrame({
        "target": ["EnrollmentCount"] * 3 + ["CourseRevenue"] * 2,
        "model": ["Linear", "Ridge", "Lasso", "Linear", "Ridge"], "position": [1, 2, 3, 1, 2],
        "rmse": [1.0, 1.0, 0.5, 2.0, 2.0], "r2": [0.5, 0.5, 0.9995, 0.1, 0.1], "mae": [0.0] * 5}))
    chosen = {(r["target"], r["model"]) for r in select_winners(board).where("selected").collect()}
    assert chosen == {("EnrollmentCount", "Linear"), ("CourseRevenue", "Linear")}


def test_lasso_settles_with_fewer_rows_than_slots():
    rng = np.random.default_rng(3)
    level = rng.integers(0, 12, 18)
    x = np.column_stack([rng.normal(size=(18, 9)), np.eye(12)[level], np.eye(4)[level % 4]])
    y = 1000 * x[:, 0] + 300 * level + rng.normal(size=18)
    z = np.column_stack([np.ones(18), x, y])
    intercept, w = lasso_from_gram(z.T @ z, 1 + x.shape[1], x.shape[1], 0.1)
    pull = (x - x.mean(axis=0)).T @ (y - intercept - x @ w) / 18
    assert np.all(np.abs(pull) <= 0.1 + 1e-5)
    assert np.allclose(pull[w != 0], 0.1 * np.sign(w[w != 0]), atol=1e-5)


def test_boosting_spreads_a_large_catalog_over_tasks(spark):
    """Its hundreds of jobs wait for the largest task, so that one must not hold the whole catalog."""
    courses = spark.range(120_000).selectExpr("concat('CR', id) AS CourseID")
    sizes = in_fixed_order(courses, "GradientBoosting", "CourseID").rdd.mapPartitions(lambda rows: [sum(1 for _ in rows)]).collect()
    assert sum(sizes) == 120_000 and max(sizes) < 60_000
