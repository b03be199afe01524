"""Training job: fit five regressors per target on the training split, score the
holdout, select and save one winner per target.

The encoding is fitted once on the training rows and the encoded vectors are
persisted, so the ten fits share one pass of preprocessing.  The two targets'
models are separate fits, so the saved enrollment winner predicts enrollments.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass
from multiprocessing.pool import ThreadPool

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coursecast.operators.features import (CATEGORICAL_FEATURES, FEATURES, KEY, NUMERIC_FEATURES,
                                           TARGETS, fit_encoder, holdout_split,
                                           model_training_data, slot_names)
from coursecast.operators.models import (LINEAR_MODELS, MODEL_NAMES, LinearFit, fit_linear_models, importance_of, in_fixed_order,
                                         make_estimator, regression_metrics, select_winners)
from coursecast.session import checkpoint_root
from coursecast.sources.files import content_mark
from coursecast.sources.model_store import ModelBundle, bundle_exists, load_bundle, save_bundle


class NoQualifyingModel(RuntimeError):
    """No enrollment model scored below the leakage ceiling on the holdout."""


@dataclass
class TrainingResult:
    leaderboard: DataFrame
    predictions: DataFrame
    bundles: dict[str, ModelBundle]
    model_dir: str


def train_demand_revenue_models(spark: SparkSession, facts: DataFrame, model_dir: str) -> TrainingResult:
    """Fit, score, select and save; returns the leaderboard, holdout predictions and winners."""
    training = model_training_data(facts)
    data = training.join(holdout_split(training), KEY)
    staged = f"{model_dir}/_training_rows"
    in_fixed_order(data, "RandomForest", KEY).write.mode("overwrite").parquet(staged)
    data = spark.read.parquet(staged)
    train = data.where(~F.col("is_test"))
    test = data.where(F.col("is_test"))
    encoder = fit_encoder(train)
    slots = slot_names(encoder)
    keep = [KEY, *TARGETS, "features", *[f"{c}__z" for c in NUMERIC_FEATURES],
            *[f"{c}__idx" for c in CATEGORICAL_FEATURES]]
    enc_train = encoder.transform(train).select(*keep).persist(StorageLevel.MEMORY_AND_DISK)
    enc_test = encoder.transform(test).select(*keep).persist(StorageLevel.MEMORY_AND_DISK)
    fitted: dict[tuple[str, str], object] = {}
    parts = []
    indexer = next(st for st in encoder.stages if st.__class__.__name__ == "StringIndexerModel")
    levels = [len(lv) for lv in indexer.labelsArray]
    try:
        linear = fit_linear_models(enc_train, TARGETS, NUMERIC_FEATURES, CATEGORICAL_FEATURES, levels)
        trees = [(target, name) for target in TARGETS for name in MODEL_NAMES if name not in LINEAR_MODELS]
        ordered = {name: in_fixed_order(enc_train, name, KEY).persist() for name in {name for _, name in trees}}
        # Each tree fit is a chain of small jobs, so they run side by side.
        with ThreadPool(len(trees)) as pool:
            models = pool.starmap(lambda target, name: make_estimator(name, ordered[name], target).fit(ordered[name]), trees)
        fitted = dict(zip(trees, models, strict=True)) | {(target, name): model for (name, target), model in linear.items()}
        for rows in ordered.values():
            rows.unpersist()
        for target in TARGETS:
            for name in MODEL_NAMES:
                model = fitted[(target, name)]
                parts.append(model.transform(enc_test).select(
                    F.lit(target).alias("target"), F.lit(name).alias("model"), KEY,
                    F.col(target).cast("double").alias("label"), F.col("prediction")))
        predictions = parts[0]
        for p in parts[1:]:
            predictions = predictions.unionByName(p)
        predictions.write.mode("overwrite").parquet(f"{model_dir}/holdout_predictions")
    finally:
        enc_train.unpersist()
        enc_test.unpersist()
    predictions = spark.read.parquet(f"{model_dir}/holdout_predictions")
    positions = spark.createDataFrame([(n, i + 1) for i, n in enumerate(MODEL_NAMES)],
                                      "model string, position long")
    board = select_winners(regression_metrics(predictions, "label", "prediction", ["target", "model"])
                           .join(positions, "model"))
    board = board.select("target", "model", "position", "mae", "rmse", "r2", "selected")
    board.write.mode("overwrite").parquet(f"{model_dir}/leaderboard")
    board = spark.read.parquet(f"{model_dir}/leaderboard")
    # Ten rows at most: the winners' names are read on the driver.
    winners = {r["target"]: r["model"] for r in board.where("selected").collect()}
    if "EnrollmentCount" not in winners:
        raise NoQualifyingModel("no enrollment model reached r2 < 0.999 on the holdout; "
                                "check the features for target leakage")
    bundles = {}
    for target, name in winners.items():
        model = fitted[(target, name)]
        last = model.stage if isinstance(model, LinearFit) else model
        pipeline = PipelineModel(stages=list(encoder.stages) + [last])
        bundle = ModelBundle(pipeline, name, target, list(FEATURES), slots,
                             importance_of(name, model))
        save_bundle(spark, model_dir, bundle)
        bundles[target] = bundle
    return TrainingResult(board, predictions, bundles, model_dir)


def model_dir_for(spark: SparkSession, data_dir: str) -> str:
    """The model store of a data folder's present files under the session's checkpoint root."""
    tag = hashlib.sha1(f"{data_dir.rstrip('/')} {content_mark(spark, data_dir)}".encode()).hexdigest()[:16]
    return f"{checkpoint_root(spark)}/models-{tag}"


def ensure_models(spark: SparkSession, data_dir: str, facts_fn) -> str:
    """Model store for ``data_dir``; trains (via ``facts_fn()``) only if nothing is saved yet."""
    root = model_dir_for(spark, data_dir)
    if not all(bundle_exists(spark, root, t) for t in TARGETS):
        train_demand_revenue_models(spark, facts_fn(), root)
    return root


def load_winners(spark: SparkSession, root: str) -> dict[str, ModelBundle]:
    return {t: load_bundle(spark, root, t) for t in TARGETS}
