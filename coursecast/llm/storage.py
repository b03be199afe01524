"""Intermediate tables in the session's shared work folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from coursecast.session import new_work_dir


def stored(spark: SparkSession, rows: DataFrame, purpose: str) -> DataFrame:
    """Write ``rows`` once and read them back, so that later steps neither repeat the work nor depend on executors' disks."""
    path = new_work_dir(spark, purpose)
    rows.write.mode("overwrite").option("compression", "zstd").parquet(path)
    return spark.read.schema(rows.schema).parquet(path)
