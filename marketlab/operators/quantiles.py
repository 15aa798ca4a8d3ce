"""Exact and approximate quantiles per group.

Exact quantiles interpolate linearly between order statistics: with n sorted
values x_0..x_{n-1} and h = (n - 1) * q, the result is
x_floor(h) + (h - floor(h)) * (x_ceil(h) - x_floor(h)).

The exact operator works on a value histogram (distinct value, count) so the
map side pre-aggregates repeated values before any shuffle; a series of integer
counts collapses to a few dozen rows however long it is.

A series of more than ``SORTED_ROWS`` values is never sorted.  Radix selection
narrows it down first: each value's place between the smallest and largest value
is a digit, the counts per digit merge map-side, and they tell which digit holds
a wanted order statistic and how many values lie below.  The values with that
digit have a narrower range, whose digits are counted next, until few are left.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlab.session import cut_lineage

#: Values of one group that a task may sort, and digits that a range is split into.
SORTED_ROWS, DIGITS = 1 << 20, 4096
_LARGEST = 1.7976931348623157e308


def value_histogram(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Rows ``(*keys, value, n)``: how often each non-null value occurs in each group."""
    return (df.where(F.col(value_col).isNotNull())
            .groupBy(*keys, F.col(value_col).alias("value"))
            .agg(F.count(F.lit(1)).alias("n")))


def quantiles_from_histogram(hist: DataFrame, keys: Sequence[str], probs: dict[str, float],
                             value_col: str = "value", count_col: str = "n") -> DataFrame:
    """Exact interpolated quantiles from a ``(keys, value, count)`` histogram.

    Returns one row per group with ``n_values`` (total count) and one double
    column per entry of ``probs`` (output name -> probability).
    """
    keys = list(keys)
    running = Window.partitionBy(*keys).orderBy(value_col).rowsBetween(Window.unboundedPreceding, 0)
    whole = Window.partitionBy(*keys)
    ranked = (hist
              .withColumn("__end", F.sum(count_col).over(running))
              .withColumn("__total", F.sum(count_col).over(whole)))
    ranked = ranked.withColumn("__start", F.col("__end") - F.col(count_col))
    aggs = [F.max("__total").cast("long").alias("n_values")]
    for name, q in probs.items():
        h = (F.col("__total") - 1).cast("double") * F.lit(float(q))
        lo, hi = F.floor(h), F.ceil(h)
        aggs += [
            F.max(F.when((F.col("__start") <= lo) & (lo < F.col("__end")), F.col(value_col))).alias(f"__{name}_lo"),
            F.max(F.when((F.col("__start") <= hi) & (hi < F.col("__end")), F.col(value_col))).alias(f"__{name}_hi"),
            F.max(h - lo).alias(f"__{name}_frac"),
        ]
    out = ranked.groupBy(*keys).agg(*aggs)
    for name in probs:
        lo_v = F.col(f"__{name}_lo").cast("double")
        hi_v = F.col(f"__{name}_hi").cast("double")
        out = out.withColumn(name, lo_v + F.col(f"__{name}_frac") * (hi_v - lo_v))
        out = out.drop(f"__{name}_lo", f"__{name}_hi", f"__{name}_frac")
    return out


def _digit(value: Column, low: Column, high: Column, digits: int) -> Column:
    """The value's place in its range; never falls as values rise, and sets both ends apart.

    Ranges that span orders of magnitude are split evenly by magnitude, others by value.
    """
    finite = lambda c: F.greatest(F.least(c, F.lit(_LARGEST)), F.lit(-_LARGEST))
    # The logarithm of the smallest positive double is above -745.
    magnitude = lambda c: F.coalesce(F.signum(c) * (F.log(F.abs(finite(c))) + F.lit(745.0)), F.lit(0.0))
    share = lambda scale: F.coalesce(F.try_divide(scale(value) - scale(low), scale(high) - scale(low)), F.lit(0.0))
    near = (F.signum(low) == F.signum(high)) & (F.least(F.abs(low), F.abs(high)) * 16 > F.greatest(F.abs(low), F.abs(high)))
    inner = F.floor(F.when(near, share(lambda c: finite(c) / 16)).otherwise(share(magnitude)) * F.lit(float(digits - 2)))
    return (F.when(value == low, F.lit(0)).when(value == high, F.lit(digits - 1))
            .otherwise(F.least(inner, F.lit(digits - 3)) + F.lit(1)))


def order_statistics(values: DataFrame, keys: Sequence[str], wanted: DataFrame,
                     sorted_rows: int = SORTED_ROWS, digits: int = DIGITS) -> DataFrame:
    """Rows ``(*keys, rank, value)``: the values at the wanted ranks of each group, by radix selection.

    ``values`` has non-null doubles in ``value``.  ``wanted`` has the columns ``rank`` (from 0) and
    ``n``, ``low`` and ``high``: the group's count, minimum and maximum.  Each step reads ``values``
    once; two or three steps narrow a billion smooth values down to a few.
    """
    keys = list(keys)
    bucket = [*keys, "before"]  # the number of smaller values names a bucket within its group
    state = wanted.select(*keys, "rank", F.lit(0).cast("long").alias("before"), "n", "low", "high")

    def members(open_buckets: DataFrame) -> DataFrame:
        ranges = open_buckets.select(*bucket, "low", "high").distinct()
        return values.join(ranges, keys).where(F.col("value").between(F.col("low"), F.col("high")))

    def narrowed(open_buckets: DataFrame, counts: DataFrame) -> DataFrame:
        """Move each rank on to the part of its bucket that holds it."""
        below = Window.partitionBy(*bucket).orderBy("low").rowsBetween(Window.unboundedPreceding, 0)
        parts = counts.withColumn("start", F.col("before") + F.sum("n").over(below) - F.col("n"))
        return (open_buckets.select(*bucket, "rank").join(parts, bucket)
                .where((F.col("start") <= F.col("rank")) & (F.col("rank") < F.col("start") + F.col("n")))
                .select(*keys, "rank", F.col("start").alias("before"), "n", "low", "high"))

    while True:
        state = cut_lineage(state)
        wide = state.where((F.col("n") > sorted_rows) & (F.col("low") != F.col("high")))
        if wide.isEmpty():
            break
        digit = _digit(F.col("value"), F.col("low"), F.col("high"), digits)
        counts = members(wide).groupBy(*bucket, digit.alias("digit")).agg(
            F.count(F.lit(1)).alias("n"), F.min("value").alias("low"), F.max("value").alias("high"))
        state = state.where((F.col("n") <= sorted_rows) | (F.col("low") == F.col("high"))).unionByName(narrowed(wide, counts))

    few = state.where(F.col("low") != F.col("high"))
    counts = members(few).groupBy(*bucket, F.col("value").alias("low")).agg(F.count(F.lit(1)).alias("n")).withColumn("high", F.col("low"))
    return (state.where(F.col("low") == F.col("high")).unionByName(narrowed(few, counts))
            .select(*keys, "rank", F.col("low").alias("value")))


def exact_quantiles(df: DataFrame, keys: Sequence[str], value_col: str, probs: dict[str, float],
                    sorted_rows: int = SORTED_ROWS, digits: int = DIGITS) -> DataFrame:
    """Exact interpolated quantiles of ``value_col`` per group of ``keys``, with the count ``n_values``.

    Groups of more than ``sorted_rows`` values go through radix selection, others are sorted.
    """
    keys = list(keys)
    values = df.select(*keys, F.col(value_col).cast("double").alias("value")).where("value is not null")
    large = cut_lineage(values.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"), F.min("value").alias("low"), F.max("value").alias("high")).where(F.col("n") > sorted_rows).dropna(subset=keys))
    if large.isEmpty():
        return quantiles_from_histogram(value_histogram(df, keys, value_col), keys, probs)

    values = cut_lineage(values)
    place = {name: (F.col("n") - 1).cast("double") * F.lit(float(q)) for name, q in probs.items()}
    ranks = F.array_distinct(F.array(*[side(h) for h in place.values() for side in (F.floor, F.ceil)]))
    found = order_statistics(values, keys, large.withColumn("rank", F.explode(ranks)), sorted_rows, digits)
    at = F.map_from_entries(F.collect_list(F.struct("rank", "value")))
    found = large.select(*keys, "n").join(found.groupBy(*keys).agg(at.alias("at")), keys)
    low, high = ({name: F.col("at")[side(h)] for name, h in place.items()} for side in (F.floor, F.ceil))
    found = found.select(*keys, F.col("n").alias("n_values"), *[
        (low[name] + (h - F.floor(h)) * (high[name] - low[name])).alias(name) for name, h in place.items()])
    others = values.join(large, keys, "left_anti")
    return quantiles_from_histogram(value_histogram(others, keys, "value"), keys, probs).unionByName(found)


def approx_quantiles(df: DataFrame, keys: Sequence[str], value_col: str,
                     probs: dict[str, float], accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles with a mergeable sketch (rank error about n / accuracy).

    Each returned value is a value of the column.  The sketch is combined map-side,
    so a very large group costs no more shuffle than a small one.
    """
    names = list(probs)
    arr = F.percentile_approx(F.col(value_col), [float(probs[n]) for n in names], accuracy)
    out = df.where(F.col(value_col).isNotNull()).groupBy(*keys).agg(arr.alias("__q"))
    for idx, name in enumerate(names):
        out = out.withColumn(name, F.col("__q")[idx].cast("double"))
    return out.drop("__q")
