"""Descriptive statistics per group, all built from mergeable SQL aggregates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlab.operators.quantiles import approx_quantiles, exact_quantiles


def pearson(x: str, y: str) -> Column:
    """Pearson correlation over rows where both are non-null; null for a constant column.

    Uses the centred sums of squares (``regr_sxy / sqrt(regr_sxx * regr_syy)``),
    which never divide by zero under ANSI mode.
    """
    sxy = F.regr_sxy(F.col(y), F.col(x))
    sxx = F.regr_sxx(F.col(y), F.col(x))
    syy = F.regr_syy(F.col(y), F.col(x))
    return F.try_divide(sxy, F.sqrt(sxx * syy))


def correlation_matrix(df: DataFrame, keys: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Rows ``(*keys, col_a, col_b, r)`` for every ordered pair, diagonal included."""
    keys, columns = list(keys), list(columns)
    pairs = [(a, b) for i, a in enumerate(columns) for b in columns[i:]]
    aggs = [pearson(a, b).alias(f"__r_{a}__{b}") for a, b in pairs]
    wide = df.groupBy(*keys).agg(*aggs)
    entries = []
    for a in columns:
        for b in columns:
            i, j = columns.index(a), columns.index(b)
            name = f"__r_{a}__{b}" if i <= j else f"__r_{b}__{a}"
            entries.append(F.struct(F.lit(a).alias("col_a"), F.lit(b).alias("col_b"), F.col(name).alias("r")))
    return wide.select(*keys, F.explode(F.array(*entries)).alias("__e")).select(*keys, "__e.*")


def _long(df: DataFrame, keys: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Unpivot ``columns`` into ``(column_name, value)`` rows."""
    return df.unpivot(list(keys), list(columns), "column_name", "value")


def describe_columns(df: DataFrame, keys: Sequence[str], columns: Sequence[str],
                     approximate: bool = False, accuracy: int = 10000) -> DataFrame:
    """Per group and column: n, mean, sd (sample), min, p25, p50, p75, max.

    Quartiles are exact (linear interpolation) unless ``approximate`` is set, in
    which case a mergeable sketch gives values of the column within about
    ``n / accuracy`` ranks.
    """
    keys = list(keys)
    long = _long(df.select(*keys, *[F.col(c).cast("double") for c in columns]), keys, columns)
    gkeys = [*keys, "column_name"]
    moments = (long.where(F.col("value").isNotNull()).groupBy(*gkeys)
               .agg(F.count(F.lit(1)).alias("n"), F.avg("value").alias("mean"),
                    F.stddev_samp("value").alias("sd"),
                    F.min("value").alias("min"), F.max("value").alias("max")))
    probs = {"p25": 0.25, "p50": 0.5, "p75": 0.75}
    if approximate:
        qs = approx_quantiles(long, gkeys, "value", probs, accuracy)
    else:
        qs = exact_quantiles(long, gkeys, "value", probs).drop("n_values")
    return (moments.join(qs, gkeys, "inner")
            .select(*gkeys, "n", "mean", "sd", "min", "p25", "p50", "p75", "max"))


def missing_counts(df: DataFrame, keys: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Per group and column: row count and count of nulls (a row even when 0)."""
    keys = list(keys)
    aggs = [F.count(F.lit(1)).alias("n_rows")]
    aggs += [F.count_if(F.col(c).isNull()).alias(f"__m_{c}") for c in columns]
    wide = df.groupBy(*keys).agg(*aggs)
    entries = [F.struct(F.lit(c).alias("column_name"), F.col(f"__m_{c}").cast("long").alias("n_missing"))
               for c in columns]
    return (wide.select(*keys, F.col("n_rows").cast("long").alias("n_rows"),
                        F.explode(F.array(*entries)).alias("__e"))
            .select(*keys, "__e.column_name", "n_rows", "__e.n_missing"))


def standardize(df: DataFrame, keys: Sequence[str], columns: Sequence[str],
                fit: DataFrame | None = None, suffix: str = "") -> DataFrame:
    """Z-score ``columns`` with the population deviation; a zero deviation counts as 1.

    Statistics come from ``fit`` (default ``df`` itself) per group of ``keys``;
    an empty ``keys`` scales over all rows.  Output columns are ``c + suffix``.
    """
    keys = list(keys)
    source = fit if fit is not None else df
    aggs = []
    for c in columns:
        aggs += [F.avg(c).alias(f"__mean_{c}"), F.stddev_pop(c).alias(f"__sd_{c}")]
    if not keys:
        # Whole-table scaling: the statistics are a handful of numbers, so they
        # travel as literals rather than as a joined table.
        row = source.agg(*aggs).collect()[0]
        out = df
        for c in columns:
            mean, sd = row[f"__mean_{c}"], row[f"__sd_{c}"]
            scale = 1.0 if sd is None or sd == 0 else float(sd)
            out = out.withColumn(c + suffix, (F.col(c) - F.lit(mean)) / F.lit(scale))
        return out
    stats = source.groupBy(*keys).agg(*aggs)
    joined = df.join(stats, keys, "inner")
    for c in columns:
        sd = F.col(f"__sd_{c}")
        scale = F.when(sd.isNull() | (sd == 0), F.lit(1.0)).otherwise(sd)
        joined = joined.withColumn(c + suffix, (F.col(c) - F.col(f"__mean_{c}")) / scale)
    return joined.drop(*[f"__mean_{c}" for c in columns], *[f"__sd_{c}" for c in columns])
