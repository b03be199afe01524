"""Saved models that give way only to better ones.

The store names, per target, the folder of the model in force.  Both targets
change in one step, so whoever loads a model meets a complete one, also after a
retraining that died halfway.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coursecast.operators.features import KEY, TARGETS
from coursecast.operators.scenarios import predict
from coursecast.sources.model_store import ModelBundle, load_bundle
from coursecast.sources.versions import Version, VersionedTable

_RESULT = ("target string, old_model string, new_model string, scored_courses bigint, old_rmse double, new_rmse double, "
           "replaced boolean")


def saved_model(spark: SparkSession, store: str, target: str) -> ModelBundle:
    """The model in force."""
    return load_bundle(spark, VersionedTable(spark, store).current().parts[target], target)


def _compare(spark: SparkSession, target: str, old_dir: str, new_dir: str) -> tuple:
    """Both models on the courses that neither was trained on."""
    old, new = load_bundle(spark, old_dir, target), load_bundle(spark, new_dir, target)
    known = spark.read.parquet(f"{old_dir}/_training_rows").where("NOT is_test").select(KEY)
    unseen = spark.read.parquet(f"{new_dir}/_training_rows").where("is_test").join(known, KEY, "left_anti")
    scored = predict(new.model, predict(old.model, unseen, old.features, "_old"), new.features, "_new")
    errors = [F.sqrt(F.avg((F.col(p) - F.col(target)) ** 2)) for p in ("_old", "_new")]
    n, old_rmse, new_rmse = scored.agg(F.count("*"), *errors).first()
    return target, old.model_name, new.model_name, n, old_rmse, new_rmse, n > 0 and new_rmse < old_rmse


def refresh_models(spark: SparkSession, store: str, trained: str) -> DataFrame | None:
    """Put the winners that a training left in ``trained`` in force where they predict unseen courses better.

    Each target is decided on its own, by the root mean squared error over test
    courses of the new training that the old model did not learn from.  Without
    such courses the old model stays.  The first models are taken as they are,
    and there is nothing to report.
    """
    table = VersionedTable(spark, store)
    if not table.current().parts:
        table.change(lambda _: Version(parts=dict.fromkeys(TARGETS, trained)))
        return None
    now = table.current()
    decisions = [_compare(spark, target, now.parts[target], trained) for target in TARGETS]
    parts = {target: trained if replaced else now.parts[target] for target, *_, replaced in decisions}
    if parts != now.parts and not table.publish(Version(now.number + 1, parts)):
        return refresh_models(spark, store, trained)  # others changed the models meanwhile
    return spark.createDataFrame(decisions, _RESULT)
