"""Small column expressions: 0/1 flags, ratio changes, NaN handling, rounding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def flag(condition: Column) -> Column:
    """1 when ``condition`` is true, else 0; a null condition gives 0."""
    return F.when(condition, F.lit(1)).otherwise(F.lit(0))


def nan_to_null(c: Column) -> Column:
    """Turn NaN into null so that comparisons and aggregates skip it."""
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c)


def ratio_change(current: Column, previous: Column) -> Column:
    """``current / previous - 1`` with spreadsheet-style division by zero.

    Null when either side is null.  When ``previous`` is 0 the result is
    +Infinity for a positive ``current``, -Infinity for a negative one and null
    for 0 / 0.
    """
    cur = current.cast("double")
    prev = previous.cast("double")
    return (F.when(cur.isNull() | prev.isNull(), F.lit(None).cast("double"))
            .when(prev != 0, cur / prev - F.lit(1.0))
            .when(cur > 0, F.lit(float("inf")))
            .when(cur < 0, F.lit(float("-inf")))
            .otherwise(F.lit(None).cast("double")))


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """``numerator / denominator``, null when the denominator is 0 or null."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def round_half_even(c: Column, digits: int | None = 2) -> Column:
    """Banker's rounding to ``digits`` places; ``digits=None`` keeps full precision."""
    if digits is None:
        return c
    return F.bround(c, digits)


def sign_label(value: Column, negative: str = "down", other: str = "up") -> Column:
    """``negative`` when value < 0, ``other`` when value >= 0, null when undefined."""
    return F.when(value < 0, F.lit(negative)).when(value >= 0, F.lit(other))
