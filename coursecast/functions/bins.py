"""Right-closed binning and the catalog's band definitions.

Every band is a set of ``(lo, hi]`` intervals.  A value on the lowest edge, out
of range or NULL falls in no interval; callers either keep that NULL or apply a
fill label.  Spark's ``Bucketizer`` closes intervals on the left, so the bands
are expressed as ``CASE WHEN`` chains instead, which also stay inside
whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Band edges and labels of the course platform.
PRICE_EDGES = (-1.0, 50.0, 150.0, 500.0)
PRICE_LABELS = ("Low", "Medium", "High")
DURATION_EDGES = (0.0, 15.0, 35.0, 60.0)
DURATION_LABELS = ("Short", "Medium", "Long")
RATING_EDGES = (0.0, 3.0, 4.0, 4.5, 5.0)
RATING_LABELS = ("Poor", "Average", "Good", "Excellent")
EXPERIENCE_EDGES = (0.0, 2.0, 5.0, 10.0, 20.0)
EXPERIENCE_LABELS = ("Junior", "Mid", "Senior", "Expert")

# Labels used when a band value is missing or out of range in the fact table.
PRICE_FILL = "Medium"
DURATION_FILL = "Medium"
RATING_FILL = "Average"

# Ordinal code of each course level; any other text has no code.
LEVEL_CODES = {"Beginner": 1, "Intermediate": 2, "Advanced": 3}


def bin_right_closed(col: Column, edges: Sequence[float], labels: Sequence[str],
                     fill: str | None = None) -> Column:
    """Label of the ``(edges[i], edges[i+1]]`` interval holding ``col``.

    Values outside every interval (or NULL) give ``fill`` (NULL when not given).
    """
    if len(edges) != len(labels) + 1:
        raise ValueError("need exactly one more edge than labels")
    expr = None
    for lo, hi, label in zip(edges[:-1], edges[1:], labels):
        cond = (col > F.lit(lo)) & (col <= F.lit(hi))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(fill)) if fill is not None else expr


def price_band(price: Column, fill: str | None = None) -> Column:
    return bin_right_closed(price, PRICE_EDGES, PRICE_LABELS, fill)


def duration_bucket(hours: Column, fill: str | None = None) -> Column:
    return bin_right_closed(hours, DURATION_EDGES, DURATION_LABELS, fill)


def rating_tier(rating: Column, fill: str | None = None) -> Column:
    return bin_right_closed(rating, RATING_EDGES, RATING_LABELS, fill)


def experience_bucket(years: Column, fill: str | None = None) -> Column:
    return bin_right_closed(years, EXPERIENCE_EDGES, EXPERIENCE_LABELS, fill)


def level_code(level: Column, default: int | None = None) -> Column:
    """Ordinal code of an exactly spelled course level, else ``default``."""
    expr = None
    for name, code in LEVEL_CODES.items():
        cond = level == F.lit(name)
        expr = F.when(cond, F.lit(code)) if expr is None else expr.when(cond, F.lit(code))
    out = expr.otherwise(F.lit(default)) if default is not None else expr
    return out.cast("long")


def value_score(rating: Column, price: Column) -> Column:
    """Rating per unit of price: ``rating / (price + 1)``; NULL when the divisor is 0."""
    return F.try_divide(rating, price + F.lit(1.0))
