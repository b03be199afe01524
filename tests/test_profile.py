"""Profiling operators against NumPy/pandas brute force on small hand-made columns."""

import math

import numpy as np
import pandas as pd

from coursecast.operators import profile

VALUES = [3.0, 1.0, 4.0, 1.0, 5.0, 9.0, 2.0, 6.0, 5.0, 3.0, 5.0, 100.0, None]


def _df(spark, values=VALUES):
    return spark.createDataFrame([(i, v, None if v is None else v * 2 + (i % 3)) for i, v in enumerate(values)],
                                 "k long, x double, y double")


def test_describe_matches_pandas(spark):
    got = {r["column_name"]: r for r in profile.describe(_df(spark), ["x", "y"]).collect()}
    pdf = _df(spark).toPandas()
    for c in ["x", "y"]:
        s = pdf[c].dropna()
        assert got[c]["count"] == len(s)
        assert math.isclose(got[c]["mean"], s.mean())
        assert math.isclose(got[c]["std"], s.std(ddof=1))
        for q, name in [(0.25, "q25"), (0.5, "q50"), (0.75, "q75")]:
            assert math.isclose(got[c][name], s.quantile(q))


def test_exact_quantiles_never_gather_a_group(spark):
    rng = np.random.default_rng(5)
    values = {"even": rng.normal(size=3000), "tied": rng.integers(0, 4, 3000).astype(float), "one": np.array([2.5])}
    df = spark.createDataFrame([(g, float(v)) for g, vs in values.items() for v in vs] + [("none", None), (None, 1.0)],
                               "g string, v double")
    wanted = [0.0, 0.25, 0.5, 0.9, 1.0]
    quantiles = profile.grouped_quantiles(df, "g", "v", wanted)
    got = {r["g"]: r["q"] for r in quantiles.collect()}
    assert set(got) == set(values)
    for g, vs in values.items():
        assert np.allclose(got[g], np.quantile(vs, wanted), rtol=1e-12)
    assert "percentile(" not in quantiles._jdf.queryExecution().toString()


def test_histogram_matches_numpy_auto_rule(spark):
    x = np.array([v for v in VALUES if v is not None])
    n, lo, hi = len(x), x.min(), x.max()
    iqr = np.percentile(x, 75) - np.percentile(x, 25)
    width = min(max(2 * iqr * n ** (-1 / 3), (hi - lo) / (2 * math.sqrt(n))), (hi - lo) / (math.log2(n) + 1))
    bins = math.ceil((hi - lo) / width)
    counts, edges = np.histogram(x, bins=bins, range=(lo, hi))
    got = profile.histogram(_df(spark), "x").orderBy("bin").collect()
    assert [r["count"] for r in got] == counts.tolist()
    assert np.allclose([r["lower"] for r in got], edges[:-1]) and got[-1]["upper"] == hi


def test_histogram_constant_column(spark):
    got = profile.histogram(_df(spark, [7.0, 7.0, None]), "x").collect()
    assert [(r["bin"], r["lower"], r["upper"], r["count"]) for r in got] == [(1, 6.5, 7.5, 2)]


def test_kde_matches_direct_sum(spark):
    x = np.array([v for v in VALUES if v is not None])
    n = len(x)
    h = x.std(ddof=1) * n ** (-0.2)
    got = profile.kde_curve(_df(spark), "x").orderBy("step").collect()
    width = profile.histogram(_df(spark), "x").first()["upper"] - profile.histogram(_df(spark), "x").first()["lower"]
    assert len(got) == 200
    for r in got[::37]:
        dens = np.exp(-0.5 * ((r["point"] - x) / h) ** 2).sum() / (n * h * math.sqrt(2 * math.pi))
        assert math.isclose(r["value"], dens * n * width, rel_tol=1e-9)
    assert profile.kde_curve(_df(spark, [2.0, 2.0]), "x").count() == 0


def test_box_stats(spark):
    df = spark.createDataFrame([("a", float(v)) for v in [1, 2, 3, 4, 5, 6, 7, 8, 100]] + [("b", 5.0), (None, 1.0)],
                               "g string, v double")
    got = {r["g"]: r for r in profile.box_stats(df, "g", "v").collect()}
    s = pd.Series([1, 2, 3, 4, 5, 6, 7, 8, 100], dtype=float)
    q1, q3 = s.quantile(0.25), s.quantile(0.75)
    assert got["a"]["q1"] == q1 and got["a"]["q3"] == q3 and got["a"]["median"] == 5.0
    assert got["a"]["whisker_low"] == 1.0 and got["a"]["whisker_high"] == 8.0 and got["a"]["outliers"] == 1
    assert got["b"]["n"] == 1 and got["b"]["outliers"] == 0 and set(got) == {"a", "b"}


def test_correlation_pairs_and_constant(spark):
    df = spark.createDataFrame([(1.0, 2.0, 5.0), (2.0, 4.5, 5.0), (3.0, 5.5, 5.0), (None, 1.0, 5.0), (4.0, 9.0, 5.0)],
                               "a double, b double, c double")
    got = {(r["col_a"], r["col_b"]): r["r"] for r in profile.correlation_matrix(df).collect()}
    assert len(got) == 9
    expect = np.corrcoef([1, 2, 3, 4], [2.0, 4.5, 5.5, 9.0])[0, 1]
    assert math.isclose(got[("a", "b")], expect) and got[("a", "b")] == got[("b", "a")]
    assert got[("a", "a")] == 1.0 and got[("c", "c")] is None and got[("a", "c")] is None


def test_sample_by_key_is_stable(spark):
    df = spark.range(20000).selectExpr("cast(id as string) as k")
    a = {r[0] for r in profile.sample_by_key(df, "k", 0.1).collect()}
    b = {r[0] for r in profile.sample_by_key(df.repartition(7), "k", 0.1).collect()}
    assert a == b and abs(len(a) - 2000) < 4 * math.sqrt(0.09 * 20000) + 1


def test_top_k_ties_by_key(spark):
    df = spark.createDataFrame([("c", 5.0), ("a", 5.0), ("b", 9.0), ("d", 1.0)], "k string, m double")
    got = [(r["rank"], r["k"]) for r in profile.top_k(df, "m", "k", 3).orderBy("rank").collect()]
    assert got == [(1, "b"), (2, "a"), (3, "c")]
