"""Profiling of a table: shape, summaries, distributions, correlations, rankings.

Charts of the exploration step are re-expressed as the tables behind them.
Every operator is one or two aggregation passes; per-row work stays in JVM
expressions.  Where a quantity must be known before the second pass (histogram
edges, box fences) it is a one-row aggregate cross-joined back, which is a
broadcast of a single row.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, NumericType

# Relative rank error of approximate quantiles is 1/APPROX_ACCURACY.
APPROX_ACCURACY = 10000
# Slices into which exact quantiles cut a group's values.
SLICES = 256


def numeric_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, NumericType)]


def _unpivot_rows(df: DataFrame, names: Sequence[str], fields: Sequence[str],
                  label: str) -> DataFrame:
    """Turn a one-row frame with columns ``{name}__{field}`` into one row per name."""
    structs = [F.struct(F.lit(n).alias(label), *[F.col(f"{n}__{f}").alias(f) for f in fields])
               for n in names]
    return df.select(F.inline(F.array(*structs)))


def table_info(df: DataFrame) -> DataFrame:
    """Position, name, SQL type and non-null count of every column, with the row count."""
    cols = df.columns
    agg = df.agg(F.count(F.lit(1)).alias("_rows"),
                 *[F.count(F.col(c)).alias(f"_nn{i}") for i, c in enumerate(cols)])
    structs = [F.struct(F.lit(i + 1).cast("long").alias("position"),
                        F.lit(c).alias("column_name"),
                        F.lit(df.schema[c].dataType.simpleString().upper()).alias("data_type"),
                        F.col(f"_nn{i}").alias("non_null"),
                        F.col("_rows").alias("row_count"))
               for i, c in enumerate(cols)]
    return agg.select(F.inline(F.array(*structs)))


def null_counts(df: DataFrame) -> DataFrame:
    """Missing values per column: NULL, or NaN in a floating column (one pass)."""
    def missing(c: str) -> Column:
        cond = F.col(c).isNull()
        if isinstance(df.schema[c].dataType, (DoubleType, FloatType)):
            cond = cond | F.isnan(F.col(c))
        return F.count_if(cond).alias(c)
    agg = df.agg(*[missing(c) for c in df.columns])
    structs = [F.struct(F.lit(c).alias("column_name"), F.col(f"`{c}`").alias("missing"))
               for c in df.columns]
    return agg.select(F.inline(F.array(*structs)))


def grouped_quantiles(rows: DataFrame, group: str, value: str, probabilities: Sequence[float | Callable[[Column], Column]],
                      exact: bool = True) -> DataFrame:
    """``group`` and ``q``, the quantiles of the non-null ``value`` in each non-null group.

    Exact ones interpolate linearly between order statistics; instead of a
    probability, a function of the group's row count may give a rank from 0.  Approximate
    quantiles cut each group's distinct values into even slices, the row counts
    of the slices tell which of them hold the wanted ranks, and only those are
    sorted: no task sees a whole group.  The cuts decide the balance of the
    work, never the result.
    """
    rows = rows.where(F.col(group).isNotNull() & F.col(value).isNotNull()).select(group, F.col(value).alias("_x"))
    if not exact:
        return rows.groupBy(group).agg(F.percentile_approx("_x", list(probabilities), APPROX_ACCURACY).alias("q"))
    cuts = rows.groupBy(group).agg(
        F.percentile_approx("_x", [i / SLICES for i in range(1, SLICES)], APPROX_ACCURACY).alias("_cuts"))
    sliced = (rows.groupBy(group, "_x").agg(F.count(F.lit(1)).alias("_times")).join(cuts, group)
              .withColumn("_slice", F.size(F.filter("_cuts", lambda cut: cut < F.col("_x")))).drop("_cuts"))
    # The windows over slices see at most SLICES rows of a group.
    slices = (sliced.groupBy(group, "_slice").agg(F.sum("_times").alias("_rows"))
              .withColumn("_upto", F.sum("_rows").over(Window.partitionBy(group).orderBy("_slice")))
              .withColumn("_n", F.sum("_rows").over(Window.partitionBy(group))))
    places = F.array(*[F.struct(F.lit(i).alias("i"), (p(F.col("_n")).cast("double") if callable(p) else F.lit(float(p)) * (F.col("_n") - 1)).alias("place"))
                       for i, p in enumerate(probabilities)])
    wanted = (slices.select("*", F.inline(places))
              .select("*", F.explode(F.array_distinct(F.array(F.floor("place"), F.ceil("place")))).alias("_rank"))
              .where((F.col("_rank") < F.col("_upto")) & (F.col("_rank") >= F.col("_upto") - F.col("_rows")))
              .select(group, "_slice", "i", "place", "_rank", (F.col("_upto") - F.col("_rows")).alias("_before")))
    inside = Window.partitionBy(group, "_slice").orderBy("_x")
    ranked = (sliced.join(wanted.select(group, "_slice").distinct(), [group, "_slice"], "left_semi")
              .withColumn("_last", F.sum("_times").over(inside)))
    place_inside = F.col("_rank") - F.col("_before")
    found = (ranked.join(wanted, [group, "_slice"])
             .where((place_inside < F.col("_last")) & (place_inside >= F.col("_last") - F.col("_times")))
             .groupBy(group, "i", "place").agg(F.min("_x").alias("_low"), F.max("_x").alias("_high")))
    part = F.col("place") - F.floor("place")
    between = F.when(F.col("_low") == F.col("_high"), F.col("_low")).otherwise(
        (1 - part) * F.col("_low") + part * F.col("_high"))
    in_order = F.array_sort(F.collect_list(F.struct("i", between.alias("x"))))
    return found.groupBy(group).agg(F.transform(in_order, lambda entry: entry["x"]).alias("q"))


def _column_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``column_name`` and ``x`` for every value of the columns."""
    return df.select(F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("x"))
                                        for c in columns])))


def describe(df: DataFrame, columns: Sequence[str] | None = None, exact: bool = True) -> DataFrame:
    """count, mean, sample std, min, quartiles, max of each numeric column, in table order.

    ``exact`` quartiles interpolate linearly between order statistics; otherwise
    they are observed values within 1/APPROX_ACCURACY of the exact rank.
    """
    cols = list(columns) if columns is not None else numeric_columns(df)
    aggs = []
    for c in cols:
        x = F.col(c).cast("double")
        aggs += [F.count(x).alias(f"{c}__count"), F.avg(x).alias(f"{c}__mean"),
                 F.stddev_samp(x).alias(f"{c}__std"), F.min(x).alias(f"{c}__min"), F.max(x).alias(f"{c}__max")]
    plain = _unpivot_rows(df.agg(*aggs), cols, ["count", "mean", "std", "min", "max"], "column_name")
    quartiles = grouped_quantiles(_column_values(df, cols), "column_name", "x", [0.25, 0.5, 0.75], exact)
    return (plain.join(quartiles, "column_name", "left")
            .select("column_name", "count", "mean", "std", "min", F.col("q")[0].alias("q25"),
                    F.col("q")[1].alias("q50"), F.col("q")[2].alias("q75"), "max"))


def _auto_bin_stats(df: DataFrame, column: str, exact: bool) -> DataFrame:
    """One row: n, lo, hi, bins and bin width of the automatic equal-width histogram.

    width = min(max(2*IQR*n^(-1/3), range/(2*sqrt(n))), range/(log2(n)+1)),
    bins = ceil(range/width); a zero range gives a single bin [lo-0.5, lo+0.5].
    """
    x = F.col(column).cast("double")
    stats = df.where(x.isNotNull()).agg(
        F.count(x).alias("n"), F.min(x).alias("lo"), F.max(x).alias("hi"))
    # Both sides are one row.
    stats = stats.crossJoin(F.broadcast(
        grouped_quantiles(_column_values(df, [column]), "column_name", "x", [0.25, 0.75], exact).select("q")))
    rng = F.col("hi") - F.col("lo")
    n = F.col("n").cast("double")
    fd = F.greatest(F.lit(2.0) * (F.col("q")[1] - F.col("q")[0]) * F.pow(n, F.lit(-1.0 / 3.0)),
                    rng / (F.lit(2.0) * F.sqrt(n)))
    sturges = rng / (F.log2(n) + F.lit(1.0))
    width = F.least(fd, sturges)
    bins = F.when(rng > 0, F.ceil(F.try_divide(rng, width))).otherwise(F.lit(1)).cast("long")
    spread = F.col("hi") > F.col("lo")
    return (stats.where(F.col("n") > 0)
            .select("n", bins.alias("bins"),
                    F.when(spread, F.col("lo")).otherwise(F.col("lo") - 0.5).alias("lo"),
                    F.when(spread, F.col("hi")).otherwise(F.col("hi") + 0.5).alias("hi"),
                    F.when(spread, rng / bins).otherwise(F.lit(1.0)).alias("step")))


def _edge(lo: Column, step: Column, bins: Column, hi: Column, i: Column) -> Column:
    """Edge i (0..bins) of an equal-width grid; the last edge is exactly hi."""
    return F.when(i >= bins, hi).otherwise(lo + i.cast("double") * step)


def histogram(df: DataFrame, column: str, exact: bool = True) -> DataFrame:
    """Equal-width histogram with an automatically chosen bin count; empty bins included.

    Bin i (1-based) is [edge(i-1), edge(i)), the last one closed.  Counts come
    from one aggregation pass grouped by bin; the bin list itself is generated
    from the one-row statistics.
    """
    x = F.col(column).cast("double")
    st = _auto_bin_stats(df, column, exact)
    lo, step, bins, hi = F.col("lo"), F.col("step"), F.col("bins"), F.col("hi")
    guess = F.least(F.greatest(F.floor((x - lo) / step), F.lit(0)), bins - 1).cast("long")
    # Correct the guess against the exact edges, as floating division can land
    # one bin off near an edge.
    below = x < _edge(lo, step, bins, hi, guess)
    above = (x >= _edge(lo, step, bins, hi, guess + 1)) & (guess != bins - 1)
    idx = F.when(below, guess - 1).when(above, guess + 1).otherwise(guess)
    # ``st`` is a single row, so the cross join is a one-row broadcast.
    counts = (df.where(x.isNotNull())
              .crossJoin(F.broadcast(st))
              .select((idx + 1).alias("bin"))
              .groupBy("bin").agg(F.count(F.lit(1)).alias("count")))
    grid = st.select(lo, step, bins, hi, F.explode(F.sequence(F.lit(1).cast("long"), bins)).alias("bin"))
    grid = grid.select("bin",
                       _edge(lo, step, bins, hi, F.col("bin") - 1).alias("lower"),
                       _edge(lo, step, bins, hi, F.col("bin")).alias("upper"))
    return (grid.join(counts, "bin", "left")
            .select("bin", "lower", "upper", F.coalesce(F.col("count"), F.lit(0)).alias("count")))


def kde_curve(df: DataFrame, column: str, points: int = 200, exact: bool = True) -> DataFrame:
    """Gaussian kernel density on ``points`` even steps from min to max, on the count scale.

    Bandwidth is Scott's rule, sample std * n^(-1/5); values are density * n *
    (histogram bin width).  The column is first reduced to (value, multiplicity),
    so the kernel sum costs distinct values x points, then cross-joined with
    the broadcast grid of ``points`` rows.  Constant data or n < 2 gives no rows.
    """
    x = F.col(column).cast("double")
    values = df.select(x.alias("x")).where(F.col("x").isNotNull())
    bin_width = _auto_bin_stats(df, column, exact).select(F.col("step").alias("bin_width"))
    stats = (values.agg(F.count("x").alias("n"), F.min("x").alias("lo"), F.max("x").alias("hi"),
                        F.stddev_samp("x").alias("sd"))
             .where((F.col("n") >= 2) & (F.col("hi") > F.col("lo")) & (F.col("sd") > 0))
             .crossJoin(F.broadcast(bin_width))
             .withColumn("h", F.col("sd") * F.pow(F.col("n").cast("double"), F.lit(-0.2))))
    grid = stats.select("*", F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("step"))
    grid = grid.select(
        F.col("step").cast("long").alias("step"), "h", "n", "bin_width",
        F.when(F.col("step") == points - 1, F.col("hi"))
        .otherwise(F.col("lo") + F.col("step") * ((F.col("hi") - F.col("lo")) / F.lit(points - 1)))
        .alias("point"))
    weighted = values.groupBy("x").agg(F.count(F.lit(1)).alias("w"))
    z = (F.col("point") - F.col("x")) / F.col("h")
    kernel = F.col("w") * F.exp(F.lit(-0.5) * z * z) / F.lit(math.sqrt(2.0 * math.pi))
    # The grid has ``points`` rows: a bounded broadcast.
    return (weighted.crossJoin(F.broadcast(grid))
            .groupBy("step", "point", "h", "n", "bin_width")
            .agg(F.sum(kernel).alias("ksum"))
            .select("step", "point",
                    (F.col("ksum") / (F.col("n") * F.col("h")) * F.col("n") * F.col("bin_width"))
                    .alias("value")))


def category_mean(df: DataFrame, group: str, metric: str, name: str) -> DataFrame:
    """Mean of ``metric`` per non-null ``group`` with course counts, ranked ascending.

    The ranking window has no partition key, but it runs over the per-group
    aggregate (one row per category), never over the fact rows.
    """
    agg = (df.where(F.col(group).isNotNull()).groupBy(group)
           .agg(F.avg(F.col(metric).cast("double")).alias(name), F.count(F.lit(1)).alias("courses")))
    w = Window.orderBy(F.asc_nulls_last(name), F.col(group))
    return agg.withColumn("rank", F.row_number().over(w).cast("long"))


def box_stats(df: DataFrame, group: str, value: str, exact: bool = True) -> DataFrame:
    """Box-plot statistics of ``value`` per non-null ``group``.

    Quartiles per group first; the fences are joined back to the rows (one row
    per group, broadcast by AQE) and the whiskers (furthest observed values
    inside the fences) and outlier counts follow in a second aggregation.
    """
    v = F.col(value).cast("double")
    rows = df.where(F.col(group).isNotNull() & v.isNotNull()).select(F.col(group), v.alias("v"))
    quart = (rows.groupBy(group).agg(F.count(F.lit(1)).alias("n"))
             .join(grouped_quantiles(rows, group, "v", [0.25, 0.5, 0.75], exact), group)
             .select(group, "n", F.col("q")[0].alias("q1"), F.col("q")[1].alias("median"),
                     F.col("q")[2].alias("q3")))
    iqr = F.col("q3") - F.col("q1")
    fenced = quart.withColumn("lo_fence", F.col("q1") - 1.5 * iqr).withColumn("hi_fence", F.col("q3") + 1.5 * iqr)
    whiskers = (rows.join(fenced.select(group, "lo_fence", "hi_fence"), group)
                .groupBy(group)
                .agg(F.min(F.when(F.col("v") >= F.col("lo_fence"), F.col("v"))).alias("whisker_low"),
                     F.max(F.when(F.col("v") <= F.col("hi_fence"), F.col("v"))).alias("whisker_high"),
                     F.count_if((F.col("v") < F.col("lo_fence")) | (F.col("v") > F.col("hi_fence")))
                     .alias("outliers")))
    # Whiskers are the extreme observed values inside the fences, so a value is
    # outside the whiskers exactly when it is outside the fences.
    return (fenced.join(whiskers, group)
            .select(group, "n", "q1", "median", "q3", "whisker_low", "whisker_high", "outliers"))


def correlation_matrix(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Pearson r for every ordered pair of numeric columns, in long form.

    Each pair uses the rows where both values are present; r is NULL with fewer
    than two such rows or no spread on them.  After a pass for the means, one
    pass multiplies centred values and presence masks as matrices; every task
    returns one row per pair.
    """
    cols = list(columns) if columns is not None else numeric_columns(df)
    values = df.select(*[F.col(c).cast("double").alias(f"_{i}") for i, c in enumerate(cols)])
    means = values.agg(*[F.avg(c).alias(c) for c in values.columns]).first()
    centre = np.array([0.0 if m is None else m for m in means])

    def products(batches):
        sums = np.zeros((4, len(centre), len(centre)))
        for batch in batches:
            x = np.column_stack([c.to_numpy(zero_copy_only=False).astype(float) for c in batch.columns]) - centre
            there = (~np.isnan(x)).astype(float)
            x = np.nan_to_num(x)
            sums += np.array([there.T @ there, x.T @ there, (x * x).T @ there, x.T @ x])
        a, b = np.indices(sums.shape[1:]).reshape(2, -1)
        yield pa.RecordBatch.from_arrays([pa.array(v) for v in (a, b, *sums.reshape(4, -1))],
                                         names=["a", "b", "n", "x", "xx", "xy"])

    sums = (values.mapInArrow(products, "a long, b long, n double, x double, xx double, xy double")
            .groupBy("a", "b").agg(*[F.sum(c).alias(c) for c in ("n", "x", "xx", "xy")]))
    turned = sums.select(F.col("a").alias("b"), F.col("b").alias("a"), F.col("x").alias("y"), F.col("xx").alias("yy"))
    spread_x = F.col("xx") - F.try_divide(F.col("x") * F.col("x"), F.col("n"))
    spread_y = F.col("yy") - F.try_divide(F.col("y") * F.col("y"), F.col("n"))
    shared = F.col("xy") - F.try_divide(F.col("x") * F.col("y"), F.col("n"))
    # Rounding leaves equal values a spread of about 1e-16 of their squares.
    spread = (F.col("n") >= 2) & (spread_x > 1e-12 * F.col("xx")) & (spread_y > 1e-12 * F.col("yy"))
    r = F.when(F.col("a") == F.col("b"), F.lit(1.0)).otherwise(
        F.greatest(F.lit(-1.0), F.least(F.lit(1.0), F.try_divide(shared, F.sqrt(spread_x) * F.sqrt(spread_y)))))
    names = F.array(*[F.lit(c) for c in cols])
    return sums.join(turned, ["a", "b"]).select(
        names[F.col("a").cast("int")].alias("col_a"), names[F.col("b").cast("int")].alias("col_b"), F.when(spread, r).alias("r"))


def top_k(df: DataFrame, metric: str, key: str, k: int = 10) -> DataFrame:
    """The k rows with the largest ``metric`` (ties by ``key``), ranked 1..k.

    ``orderBy(...).limit(k)`` plans as TakeOrderedAndProject: each task keeps its
    own k best and only k rows per task reach the final merge.
    """
    top = df.orderBy(F.desc_nulls_last(metric), F.asc(key)).limit(k)
    w = Window.orderBy(F.desc_nulls_last(metric), F.asc(key))
    return top.withColumn("rank", F.row_number().over(w).cast("long"))


def distinct_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """(field, value) for every distinct non-null value of each listed column."""
    stacked = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("field"), F.col(c).cast("string").alias("value")) for c in columns
    ])).alias("s")).select("s.field", "s.value")
    return stacked.where(F.col("value").isNotNull()).distinct()


def sample_by_key(df: DataFrame, key: str, fraction: float, seed: int = 42) -> DataFrame:
    """Keep each row with probability ``fraction``, decided by a hash of (seed, key).

    Unlike ``DataFrame.sample`` the choice does not depend on partitioning or
    row order, so reruns keep exactly the same rows.
    """
    u = F.xxhash64(F.lit(seed), F.col(key)).bitwiseAND(F.lit((1 << 53) - 1)).cast("double") / float(1 << 53)
    return df.where(u < F.lit(fraction))
