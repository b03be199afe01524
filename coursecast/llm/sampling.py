"""Bounded, reproducible samples of labelled rows for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def bounded_sample(rows: DataFrame, stratum: str, key: Column, per_stratum: int) -> DataFrame:
    """At most ``per_stratum`` rows of each stratum, chosen by a hash of ``key``.

    Every stratum is dealt into ``per_stratum`` cells and the row with the
    smallest hash of each cell stays, so the choice is a pre-aggregated minimum
    of one number: no sort, and no group gathered in one place.  Rows whose
    stratum is NULL are left out.
    """
    rows = rows.where(F.col(stratum).isNotNull()).withColumn("_rank", F.xxhash64(key, F.lit(1)))
    chosen = (rows.groupBy(stratum, F.pmod(F.xxhash64(key), F.lit(per_stratum)).alias("_cell"))
              .agg(F.min("_rank").alias("_rank")).select("_rank").distinct())
    return rows.join(F.broadcast(chosen), "_rank", "left_semi")  # at most per_stratum numbers a stratum
