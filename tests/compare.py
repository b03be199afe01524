"""Helpers for comparing Spark results with DuckDB reference SQL."""

from __future__ import annotations

import math

import duckdb
import pandas as pd

TABLES = ("courses", "teachers", "learners", "enrollments", "scenarios")


def duckdb_result(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if hasattr(v, "item"):
        v = v.item()
    if isinstance(v, pd.Timestamp):
        return v.date() if v == v.normalize() else v.to_pydatetime()
    return v


def rows_of(pdf: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in pdf[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return out


def _close(a, b, rel: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=rel)
    if hasattr(a, "isoformat") and hasattr(b, "isoformat"):
        return str(a)[:10] == str(b)[:10] if len(str(a)) <= 10 or len(str(b)) <= 10 else a == b
    return a == b


def assert_same_rows(spark_pdf: pd.DataFrame, ref_pdf: pd.DataFrame, rel: float = 1e-9) -> None:
    """Same columns and the same multiset of rows, numbers within ``rel``."""
    assert list(spark_pdf.columns) == list(ref_pdf.columns), (list(spark_pdf.columns), list(ref_pdf.columns))
    cols = list(spark_pdf.columns)
    def key(r):
        return tuple((x is None, str(x)) for x in r)
    left = sorted(rows_of(spark_pdf, cols), key=key)
    right = sorted(rows_of(ref_pdf, cols), key=key)
    assert len(left) == len(right), (len(left), len(right))
    for a, b in zip(left, right):
        assert all(_close(x, y, rel) for x, y in zip(a, b)), (a, b)
