"""Row positions and row-count windows that stay parallel on one very long series.

A window partitioned only by the series key sorts a whole series in one task.
When one series holds a large share of all rows, that task becomes the whole
job.  These operators split every series into fixed-size buckets instead:

* :func:`with_ordinal` numbers rows 0, 1, 2, ... per series in two phases: row
  counts per bucket of the order value (a small table) give each bucket an
  offset, and a window per (series, bucket) numbers the rows inside it.
* :func:`rolling_sum` buckets rows by ordinal and copies the last few rows of
  each bucket into the next one ("ghost" rows), so a row-count window per
  (series, bucket) sees every row it needs.  The copies are dropped afterwards.
* :func:`previous_value` buckets rows by the order value; the first row of a
  bucket takes its value from a small table of each bucket's last row.

No task ever holds more than ``bucket_size`` (+ the look-back) rows of a series.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKET = 1 << 16

_BUCKET = "__bucket"
_GHOST = "__ghost"


def with_ordinal(df: DataFrame, keys: Sequence[str], order_col: str,
                 out_col: str = "ordinal", bucket_size: int = DEFAULT_BUCKET) -> DataFrame:
    """Add a gapless 0-based position of each row within ``keys`` ordered by ``order_col``.

    ``order_col`` must be integral and unique within a series (for example a
    message sequence number).  Rows are bucketed by ``order_col // bucket_size``.
    """
    keys = list(keys)
    bucket = F.floor(F.col(order_col) / F.lit(bucket_size)).cast("long")
    tagged = df.withColumn(_BUCKET, bucket)
    counts = tagged.groupBy(*keys, _BUCKET).agg(F.count(F.lit(1)).alias("__n"))
    before = Window.partitionBy(*keys).orderBy(_BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*keys, _BUCKET,
                            F.coalesce(F.sum("__n").over(before), F.lit(0)).cast("long").alias("__offset"))
    inner = Window.partitionBy(*keys, _BUCKET).orderBy(order_col)
    return (tagged.join(offsets, [*keys, _BUCKET], "inner")
            .withColumn(out_col, (F.col("__offset") + F.row_number().over(inner) - 1).cast("long"))
            .drop(_BUCKET, "__offset"))


def _with_ghosts(df: DataFrame, keys: Sequence[str], ordinal_col: str, carry: Sequence[str],
                 lookback: int, bucket_size: int) -> DataFrame:
    if bucket_size <= lookback:
        raise ValueError("bucket_size must exceed the look-back")
    bucket = F.floor(F.col(ordinal_col) / F.lit(bucket_size)).cast("long")
    base = df.withColumn(_BUCKET, bucket).withColumn(_GHOST, F.lit(False))
    ghosts = (base.where(F.col(ordinal_col) % F.lit(bucket_size) >= F.lit(bucket_size - lookback))
              .select(*keys, ordinal_col, *carry,
                      (F.col(_BUCKET) + 1).alias(_BUCKET), F.lit(True).alias(_GHOST)))
    return base.unionByName(ghosts, allowMissingColumns=True)


def rolling_sum(df: DataFrame, keys: Sequence[str], ordinal_col: str, value_col: str,
                rows: int, out_col: str, bucket_size: int = DEFAULT_BUCKET) -> DataFrame:
    """Sum ``value_col`` over each row and the ``rows - 1`` rows before it in its series.

    Rows near the start of a series sum over the rows that exist.  The result is
    the same as ``sum(value).over(partitionBy(keys).orderBy(ordinal)
    .rowsBetween(-(rows - 1), 0))`` but no task sorts a whole series.
    """
    keys = list(keys)
    lookback = rows - 1
    framed = _with_ghosts(df, keys, ordinal_col, [value_col], lookback, bucket_size)
    w = Window.partitionBy(*keys, _BUCKET).orderBy(ordinal_col).rowsBetween(-lookback, 0)
    return (framed.withColumn(out_col, F.sum(value_col).over(w))
            .where(~F.col(_GHOST)).drop(_BUCKET, _GHOST))


def previous_value(df: DataFrame, keys: Sequence[str], order_col: str, value_col: str,
                   out_col: str, bucket_size: int = DEFAULT_BUCKET) -> DataFrame:
    """Value of ``value_col`` on the previous row of the series (null on the first row).

    ``order_col`` must be integral and unique within a series, but may have gaps.
    """
    keys = list(keys)
    framed = df.withColumn(_BUCKET, F.floor(F.col(order_col) / F.lit(bucket_size)).cast("long"))
    before = Window.partitionBy(*keys).orderBy(_BUCKET)
    carried = (framed.groupBy(*keys, _BUCKET).agg(F.max_by(value_col, order_col).alias("__last"))
               .select(*keys, _BUCKET, F.lag("__last").over(before).alias("__carried")))
    w = Window.partitionBy(*keys, _BUCKET).orderBy(order_col)
    return (framed.withColumn("__first", F.row_number().over(w) == 1).withColumn(out_col, F.lag(value_col).over(w))
            .join(carried, [*keys, _BUCKET])
            .withColumn(out_col, F.when(F.col("__first"), F.col("__carried")).otherwise(F.col(out_col)))
            .drop(_BUCKET, "__first", "__carried"))
