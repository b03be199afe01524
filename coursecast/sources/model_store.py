"""Saving and loading model bundles: a fitted ``PipelineModel`` (encoding stages
plus the estimator) and a one-row manifest with the model's name, target and
ordered feature list.  Both are written with Spark, so the store can live on any
file system the cluster uses.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import SparkSession
from pyspark.sql.utils import AnalysisException


# Manifest of a saved model: its name, target, ordered input features, the
# names of its encoded slots and the importance of each slot.
MANIFEST_SCHEMA = ("model_name string, target string, features array<string>, "
                   "slots array<string>, importances array<double>")


@dataclass
class ModelBundle:
    model: PipelineModel
    model_name: str
    target: str
    features: list[str]
    slots: list[str]
    importances: list[float] | None = None

    @property
    def estimator(self):
        return self.model.stages[-1]


def bundle_path(root: str, target: str) -> str:
    return f"{root.rstrip('/')}/{target}"


def save_bundle(spark: SparkSession, root: str, bundle: ModelBundle) -> str:
    path = bundle_path(root, bundle.target)
    bundle.model.write().overwrite().save(f"{path}/pipeline")
    manifest = spark.createDataFrame(
        [(bundle.model_name, bundle.target, bundle.features, bundle.slots, bundle.importances)],
        MANIFEST_SCHEMA)
    manifest.coalesce(1).write.mode("overwrite").json(f"{path}/manifest")
    return path


def load_bundle(spark: SparkSession, root: str, target: str) -> ModelBundle:
    path = bundle_path(root, target)
    row = spark.read.schema(MANIFEST_SCHEMA).json(f"{path}/manifest").first()
    if row is None:
        raise FileNotFoundError(f"no model manifest under {path}")
    return ModelBundle(PipelineModel.load(f"{path}/pipeline"), row["model_name"], row["target"],
                       list(row["features"]), list(row["slots"]),
                       list(row["importances"]) if row["importances"] is not None else None)


def bundle_exists(spark: SparkSession, root: str, target: str) -> bool:
    try:
        return spark.read.schema("model_name string").json(
            f"{bundle_path(root, target)}/manifest").limit(1).count() == 1
    except AnalysisException:
        return False
