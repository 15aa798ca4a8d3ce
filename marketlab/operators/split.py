"""Seeded, exact-size train/test splits that do not depend on partitioning.

Each row gets a 64-bit hash of (seed, row id).  The test part is the ``m``
rows with the smallest (hash, id); ``m`` is exact (for example ceil(n * f)).
Finding the m-th smallest hash never sorts the whole table in one task: the
hash is cut into 16-bit digits and each level counts rows per digit (at most
65,536 small counts reach the driver), narrowing the boundary to one digit
bucket; after three levels the boundary bucket holds about n / 2^48 rows, which
are ranked directly.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_H = "__split_hash"
_LEVELS = 3
_DIGIT_BITS = 16


def _digit(level: int) -> Column:
    shift = 64 - _DIGIT_BITS * (level + 1)
    return F.shiftrightunsigned(F.col(_H), shift).bitwiseAND(F.lit((1 << _DIGIT_BITS) - 1))


def _unsigned_order(c: Column) -> Column:
    """Order a signed 64-bit hash as an unsigned number (flip the sign bit)."""
    return F.col(_H).bitwiseXOR(F.lit(-(1 << 63)))


def with_split(df: DataFrame, id_col: str, test_fraction: float, seed: int = 42,
               out_col: str = "split") -> DataFrame:
    """Add ``out_col`` = 'test' for exactly ceil(n * test_fraction) rows, else 'train'.

    ``id_col`` must identify rows uniquely.  The same seed and rows always give
    the same split.
    """
    hashed = df.withColumn(_H, F.xxhash64(F.lit(seed), F.col(id_col)))
    n = hashed.count()
    m = math.ceil(n * test_fraction - 1e-9)
    if m <= 0:
        return hashed.withColumn(out_col, F.lit("train")).drop(_H)
    if m >= n:
        return hashed.withColumn(out_col, F.lit("test")).drop(_H)
    prefix: list[int] = []
    remaining = m
    scope = hashed
    for level in range(_LEVELS):
        counts = dict(scope.groupBy(_digit(level).alias("d")).count().collect())
        running = 0
        for d in sorted(counts):
            if running + counts[d] >= remaining:
                prefix.append(d)
                remaining -= running
                break
            running += counts[d]
        scope = scope.where(_digit(level) == prefix[-1])
    # Rows inside the final bucket: rank the few of them by (hash, id).
    boundary = (scope.select(id_col, _H)
                .withColumn("__r", F.row_number().over(Window.orderBy(_unsigned_order(F.col(_H)), id_col)))
                .where(F.col("__r") <= remaining)
                .select(id_col, F.lit(True).alias("__in_boundary")))
    below = F.lit(False)
    same = F.lit(True)
    for level, d in enumerate(prefix):
        below = below | (same & (_digit(level) < F.lit(d)))
        same = same & (_digit(level) == F.lit(d))
    marked = hashed.join(F.broadcast(boundary), id_col, "left")
    is_test = below | (same & F.coalesce(F.col("__in_boundary"), F.lit(False)))
    return (marked.withColumn(out_col, F.when(is_test, F.lit("test")).otherwise(F.lit("train")))
            .drop(_H, "__in_boundary"))
