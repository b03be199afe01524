"""File hand-offs: headed CSV for the course facts and landed typed tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from coursecast.sources.schemas import COURSE_FACTS
from coursecast.sources.tables import table_path
from coursecast.sources.versions import VersionedTable

# NULL is written as the conventional \N marker so that it stays distinct from
# an empty string (written as a quoted "").  A string that starts with a
# backslash is written with one more, so that the text \N stays a text.
NULL_MARKER = "\\N"

# CSV options that keep every string intact on a round trip: RFC 4180 quote
# doubling, no white-space trimming, records may span lines.
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": NULL_MARKER,
    "encoding": "UTF-8",
    "lineSep": "\n",
}


def _with_strings(df: DataFrame, change) -> DataFrame:
    return df.select(*[change(F.col(f"`{f.name}`")).alias(f.name) if f.dataType == StringType() else F.col(f"`{f.name}`")
                       for f in df.schema.fields])


def write_csv(df: DataFrame, path: str) -> None:
    """Write headed CSV to a new folder of part files."""
    escaped = _with_strings(df, lambda c: F.when(c.startswith("\\"), F.concat(F.lit("\\"), c)).otherwise(c))
    escaped.write.options(**CSV_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType = COURSE_FACTS) -> DataFrame:
    """Read headed CSV written by ``write_csv`` with a declared schema."""
    rows = spark.read.schema(schema).options(**CSV_OPTIONS).option("mode", "FAILFAST").csv(path)
    return _with_strings(rows, lambda c: F.when(c.startswith("\\"), F.substr(c, F.lit(2))).otherwise(c))


def replace_csv(spark: SparkSession, rows: DataFrame, path: str) -> DataFrame:
    """Store ``rows`` as headed CSV in place of what an earlier run left at ``path``, and read them back."""
    return read_csv(spark, VersionedTable(spark, path).replace(rows, write_csv).parts["all"], rows.schema)


def replace_table(spark: SparkSession, rows: DataFrame, path: str) -> DataFrame:
    """Store ``rows`` as Parquet in place of what an earlier run left at ``path``, and read them back."""
    table = VersionedTable(spark, path)
    return table.read(table.replace(rows))


def content_mark(spark: SparkSession, data_dir: str, tables: Sequence[str] = ("enrollments", "courses", "teachers")) -> str:
    """A mark that changes when a Parquet file of one of the tables is added, removed or rewritten.

    Reads names, sizes and times only.
    """
    listed = (spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", "*.parquet")
              .load([table_path(data_dir, name) for name in tables]).select(F.xxhash64("path", "length", "modificationTime").alias("mark")))
    row = listed.agg(F.count("*"), F.bit_xor("mark")).first()
    return f"{row[0]}-{row[1]}"
