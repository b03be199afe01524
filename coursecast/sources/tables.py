"""Reading the platform's raw tables with declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StructType

from coursecast.functions.numbers import nan_to_null
from coursecast.sources.schemas import RAW_SCHEMAS


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def nan_as_null(df: DataFrame) -> DataFrame:
    """Replace NaN with NULL in every floating column (one projection, no shuffle)."""
    floating = {f.name for f in df.schema.fields if isinstance(f.dataType, (DoubleType, FloatType))}
    if not floating:
        return df
    return df.select(*[nan_to_null(F.col(c)).alias(c) if c in floating else F.col(c)
                       for c in df.columns])


def read_declared(spark: SparkSession, path: str, schema: StructType, fmt: str = "parquet") -> DataFrame:
    """Read ``path`` with ``schema`` (never inferred); NaN in floating columns reads as NULL."""
    return nan_as_null(spark.read.schema(schema).format(fmt).load(path))


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One raw platform table (courses, teachers, learners, enrollments, scenarios)."""
    return read_declared(spark, table_path(data_dir, name), RAW_SCHEMAS[name])


def read_core(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The three tables preparation reads: enrollments, courses, teachers."""
    return (read_table(spark, data_dir, "enrollments"),
            read_table(spark, data_dir, "courses"),
            read_table(spark, data_dir, "teachers"))
