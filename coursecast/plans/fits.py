"""Full-data model fits and importance tables, reported as plain rows."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coursecast.operators.features import (CATEGORICAL_FEATURES, KEY, NUMERIC_FEATURES, TARGETS,
                                           fit_encoder)
from coursecast.operators.models import LINEAR_MODELS, fit_linear_models, importance_of, in_fixed_order, make_estimator


def full_data_fits(spark: SparkSession, training: DataFrame, name: str) -> DataFrame:
    """Fitted values of candidate ``name`` for both targets, encoding fitted on all rows.

    Ridge rows also carry ``coefficient_sum`` = sum of |w| of that target's fit.
    """
    training = in_fixed_order(training, "RandomForest", KEY)
    encoder = fit_encoder(training)
    keep = [KEY, *TARGETS, "features", *[f"{c}__z" for c in NUMERIC_FEATURES],
            *[f"{c}__idx" for c in CATEGORICAL_FEATURES]]
    enc = encoder.transform(training).select(*keep).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        if name in LINEAR_MODELS:
            indexer = next(st for st in encoder.stages if st.__class__.__name__ == "StringIndexerModel")
            fitted = fit_linear_models(enc, TARGETS, NUMERIC_FEATURES, CATEGORICAL_FEATURES,
                                       [len(lv) for lv in indexer.labelsArray], names=(name,))
            models = {t: fitted[(name, t)] for t in TARGETS}
        else:
            models = {t: make_estimator(name, enc, t).fit(in_fixed_order(enc, name, KEY)) for t in TARGETS}
        parts = []
        for target in TARGETS:
            cols = [F.lit(target).alias("target"), KEY, F.col("prediction")]
            if name == "Ridge":
                cols.append(F.lit(float(sum(importance_of(name, models[target])))).alias("coefficient_sum"))
            parts.append(models[target].transform(enc).select(*cols))
        out = parts[0].unionByName(parts[1])
        path = f"{_scratch(spark)}/{name}"
        out.write.mode("overwrite").parquet(path)
    finally:
        enc.unpersist()
    return spark.read.parquet(path)


def _scratch(spark: SparkSession) -> str:
    from coursecast.session import new_work_dir
    return new_work_dir(spark, "fits")


def importance_table(spark: SparkSession, bundles: dict) -> DataFrame:
    """(target, model, rank, feature_name, importance) for each saved winner.

    Tree models report impurity importances normalised to 1, linear models the
    absolute coefficient of each standardized or one-hot slot.
    """
    rows = []
    for target, bundle in bundles.items():
        values = bundle.importances
        if values is None:
            values = importance_of(bundle.model_name, bundle.estimator)
        ranked = sorted(zip(bundle.slots, values), key=lambda p: (-p[1], p[0]))
        rows += [(target, bundle.model_name, i + 1, f, float(v)) for i, (f, v) in enumerate(ranked)]
    return spark.createDataFrame(rows, "target string, model string, rank long, feature_name string, "
                                       "importance double")
