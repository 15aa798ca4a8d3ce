"""Bootstrap bands around least-squares lines of many groups at once.

A bootstrap fits the line again to rows drawn with replacement.  Instead of drawing rows, every
row gets a random weight for every draw, Poisson with mean 1, which has the same effect on a
fitted line and needs no knowledge of the other rows.  So all draws come from one pass: parts of
a group add up their weighted sums, and the sums of the parts add up to those of the group.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PART_ROWS = 1024
SUMS = ["w", "x", "y", "xx", "xy"]


def _weighted_sums(keys: list[str], draws: int, seed: int):
    """Per draw: weighted sums over the rows of one part, and the range of ``x`` that was drawn."""
    def run(table: pa.Table) -> pa.Table:
        rows = table.sort_by([("x", "ascending"), ("y", "ascending")])
        x, y = rows.column("x").to_numpy(), rows.column("y").to_numpy()
        weights = np.random.default_rng([seed, rows.column("part_seed")[0].as_py()]).poisson(1.0, (len(x), draws))
        drawn = weights > 0
        columns = {k: pa.array([rows.column(k)[0].as_py()] * draws, rows.schema.field(k).type) for k in keys}
        columns |= {"draw": np.arange(draws, dtype="i4")}
        columns |= dict(zip(SUMS, np.stack([np.ones(len(x)), x, y, x * x, x * y]) @ weights))
        columns |= {"least": np.where(drawn, x[:, None], np.inf).min(axis=0), "most": np.where(drawn, x[:, None], -np.inf).max(axis=0)}
        return pa.table(columns)
    return run


def _band(keys: list[str], points: int, tails: tuple[float, float]):
    """The line and the quantiles of its draws on the group's grid."""
    def run(table: pa.Table) -> pa.Table:
        w, x, y, xx, xy = (table.column(c).to_numpy() for c in SUMS)
        one = {c: table.column(c)[0].as_py() for c in [*keys, "n", "low", "high", "mean_x", "mean_y", "slope"]}
        grid = one["low"] + (one["high"] - one["low"]) * np.arange(points) / (points - 1)
        slope = (xy - x * y / w) / (xx - x * x / w)
        lines = y / w + slope * (grid[:, None] - one["mean_x"] - x / w)
        lower, upper = np.quantile(lines, tails, axis=1) + one["mean_y"]
        columns = {k: pa.array([one[k]] * points, table.schema.field(k).type) for k in keys}
        return pa.table(columns | {"point": np.arange(points, dtype="i4"), "n": np.full(points, one["n"]), "x": grid,
                                   "fit": one["mean_y"] + one["slope"] * (grid - one["mean_x"]), "lower": lower, "upper": upper})
    return run


def trend_band(rows: DataFrame, keys: Sequence[str], x: str, y: str, points: int = 100, level: float = 0.95,
               draws: int = 2000, seed: int = 42, part_rows: int = PART_ROWS) -> DataFrame:
    """``keys, point, n, x, fit, lower, upper``: the line of ``y`` on ``x`` per group with its bootstrap band.

    The grid has ``points`` even steps from the group's smallest to its largest ``x``.  Rows without
    ``x`` or ``y`` are left out, as are groups with a single value of ``x`` and draws that have only one.
    """
    keys = list(keys)
    rows = rows.select(*keys, F.col(x).alias("x"), F.col(y).alias("y")).where("x is not null and y is not null")
    lines = rows.groupBy(*keys).agg(
        F.count("*").alias("n"), F.min("x").alias("low"), F.max("x").alias("high"), F.avg("x").alias("mean_x"), F.avg("y").alias("mean_y"),
        F.regr_slope("y", "x").alias("slope")).where("low < high")
    parts = (rows.join(lines, keys).withColumn("part", F.pmod(F.xxhash64(F.lit(seed), "x", "y"), F.ceil(F.col("n") / part_rows)))
             .select(*keys, "part", F.pmod(F.xxhash64(*keys, "part"), F.lit(1 << 62)).alias("part_seed"),
                     (F.col("x") - F.col("mean_x")).alias("x"), (F.col("y") - F.col("mean_y")).alias("y")))
    kept = [f"{f.name} {f.dataType.simpleString()}" for f in rows.schema if f.name in keys]
    sums = (parts.groupBy(*keys, "part").applyInArrow(_weighted_sums(keys, draws, seed), ", ".join(
                [*kept, "draw int", *[f"{c} double" for c in SUMS], "least double", "most double"]))
            .groupBy(*keys, "draw").agg(*[F.sum(c).alias(c) for c in SUMS], F.min("least").alias("least"), F.max("most").alias("most")).where("least < most"))
    tails = ((1 - level) / 2, (1 + level) / 2)
    return sums.join(lines, keys).groupBy(*keys).applyInArrow(_band(keys, points, tails), ", ".join(
        [*kept, "point int", "n long", "x double", "fit double", "lower double", "upper double"]))
