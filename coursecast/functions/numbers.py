"""Numeric column expressions: NaN handling, text parsing, exact money sums, truncation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Number of decimals money amounts carry in the ledger (cents).  Money is summed
# as whole units of 10**-MONEY_SCALE in 64-bit integers, which is exact and does
# not depend on partitioning or summation order.
MONEY_SCALE = 2


# Decimal or exponent notation.  A cast alone would also take "12d", "5f" and "0x1p3".
PLAIN_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def nan_to_null(col: Column) -> Column:
    """Floating NaN becomes NULL, so that comparisons and aggregates skip it."""
    return F.when(~F.isnan(col), col)


def parse_number_text(col: Column) -> Column:
    """Parse planner-typed numeric text; blank, junk, null or non-finite text gives 0.0.

    Accepts surrounding white space and plain decimal or exponent notation
    (``120``, `` 75.5 ``, ``1.200000e+02``).  Thousands separators and words
    (``1,200``, ``n/a``, ``--``) are junk.
    """
    plain = F.trim(F.regexp_replace(col, r"^\s+|\s+$", ""))
    value = F.when(plain.rlike(PLAIN_NUMBER), plain.try_cast("double"))
    finite = value.isNotNull() & ~F.isnan(value) & (F.abs(value) != F.lit(float("inf")))
    return F.when(finite, value).otherwise(F.lit(0.0))


def money_units(amount: Column, scale: int = MONEY_SCALE) -> Column:
    """An amount as a whole number of its smallest unit (cents by default); NULL beyond 64 bits."""
    return F.round(amount * F.lit(10 ** scale)).try_cast("long")


def units_to_money(units: Column, scale: int = MONEY_SCALE) -> Column:
    return units.cast("double") / F.lit(float(10 ** scale))


def truncate_toward_zero(col: Column) -> Column:
    """Cut a double toward zero into a BIGINT (3.9 -> 3, -3.9 -> -3); NULL where none fits."""
    return col.try_cast("long")
