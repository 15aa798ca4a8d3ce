"""Each calendar year's best set of stocks by risk minus return, straight from daily bars.

A set's risk is the variance of its summed daily returns, so a change of the set can be priced
from that one series and the returns of the stocks that change; no matrix over all stocks exists.

Sets are improved until no change of one or two stocks lowers the cost.  Stocks are dealt into
tiles, and every pair of tiles is searched by a task of its own against the same current set.
The stocks of the best changes found, with others that are close to a change, are few; they are
improved together until nothing is left to gain among them.  Then all pairs are searched again.

For years with up to ``PROVED`` stocks the set is then proved best by branch and bound.  Partial
choices form a frontier that all tasks share: a task follows one for some ``STEPS`` and hands the
rest back, and all go on from the lowest cost that any of them has found.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlab.plans.bars import clean_bars, with_adjusted_return
from marketlab.session import cut_lineage, temporary_cuts
from marketlab.sources.sinks import store_table
from marketlab.sources.tables import read_table

TILE, PROVED, STEPS = 1024, 40, 2000
#: Stocks of a year that are improved together, and changes that a pair of tiles puts forward.
ACTIVE, PUT_FORWARD = 512, 8
#: Smaller gains than this don't count, so that rounding can't keep a search going.
LEAST_GAIN = 2e-13


def yearly_returns(bars: DataFrame) -> DataFrame:
    """``year, symbol, n_returns, mean_ret, n_days, returns``; the days are those on which any stock has a return."""
    rows = with_adjusted_return(clean_bars(bars)).where("adj_ret is not null and abs(adj_ret) < double('infinity')").withColumn("year", F.year("date"))
    days = rows.groupBy("year").agg(F.count_distinct("date").alias("n_days"))
    stocks = rows.groupBy("year", "symbol").agg(F.count("*").alias("n_returns"), F.sum("adj_ret").alias("sum"), F.array_sort(F.collect_list(
        F.struct(F.dayofyear("date").alias("day"), F.col("adj_ret").alias("ret")))).alias("returns"))
    return stocks.join(days, "year").select("year", "symbol", "n_returns", (F.col("sum") / F.col("n_days")).alias("mean_ret"), "n_days", "returns")


def _series(column: list) -> np.ndarray:
    """Returns by day of the year; days without one stand at 0."""
    out = np.zeros((len(column), 367))
    for row, cells in zip(out, column):
        row[[c["day"] for c in cells or []]] = [c["ret"] for c in cells or []]
    return out


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    """``_series`` of a whole column of many stocks."""
    column = column.combine_chunks()
    cells, length = column.flatten(), pc.fill_null(pc.list_value_length(column), 0).to_numpy(zero_copy_only=False)
    out = np.zeros((len(column), 367))
    out[np.repeat(np.arange(len(column)), length), cells.field("day").to_numpy()] = cells.field("ret").to_numpy()
    return out


def _costs(returns: np.ndarray, n_days: int, lam: float) -> tuple[np.ndarray, np.ndarray]:
    """Means and covariances times ``lam``."""
    mean = returns.sum(axis=1) / n_days
    return mean, lam * (returns @ returns.T - n_days * np.outer(mean, mean)) / max(n_days - 1, 1)


def _prices(rows: pa.Table, lam: float) -> tuple[np.ndarray, ...]:
    """For each stock 1 to take it in or -1 to leave it out, its mean, its covariance with the set, and those among the stocks."""
    returns, total, n_days = _matrix(rows.column("returns")), _matrix(rows.column("total").slice(0, 1))[0], rows.column("n_days")[0].as_py()
    mean, cov = _costs(returns, n_days, lam)
    with_set = lam * (returns @ total - mean * total.sum()) / max(n_days - 1, 1)
    return 1.0 - 2 * rows.column("chosen").to_numpy(), mean, with_set, cov


def _changes(side: np.ndarray, mean: np.ndarray, with_set: np.ndarray, cov: np.ndarray) -> np.ndarray:
    """What every change of two stocks adds to the cost; on the diagonal, of one."""
    single = side * (2 * with_set - mean) + np.diag(cov)
    double = single[:, None] + single + 2 * np.outer(side, side) * cov
    np.fill_diagonal(double, single)
    return double


def _search(lam: float, count: int, near: int):
    """The stocks of the best ``count`` changes in a pair of tiles, and ``near`` stocks whose own change costs least."""
    def run(table: pa.Table) -> pa.Table:
        rows = table.sort_by("symbol")
        year, symbols = rows.column("year")[0].as_py(), rows.column("symbol").to_pylist()
        added = _changes(*_prices(rows, lam))
        single = np.diag(added)
        found = {int(i): (0, float(single[i])) for i in np.argsort(single, kind="stable")[:near]}
        lower = np.argwhere(np.triu(added < -LEAST_GAIN))
        order = np.argsort(added[tuple(lower.T)], kind="stable")[:count]
        for i, j in lower[order[::-1]]:
            found[int(i)] = found[int(j)] = (1, float(added[i, j]))
        return pa.table({"year": pa.array([year] * len(found), pa.int32()), "symbol": pa.array([symbols[i] for i in found], pa.string()),
                         "gains": pa.array([g for g, _ in found.values()], pa.int32()), "added": pa.array([a for _, a in found.values()], pa.float64())})
    return run


def _improve(lam: float):
    """Best changes of one or two of the given stocks, one after another until none is left."""
    def run(table: pa.Table) -> pa.Table:
        rows = table.sort_by("symbol")
        year, symbols = rows.column("year")[0].as_py(), rows.column("symbol").to_pylist()
        side, mean, with_set, cov = _prices(rows, lam)
        start = side.copy()
        while True:
            added = _changes(side, mean, with_set, cov)
            i, j = np.unravel_index(added.argmin(), added.shape)
            if added[i, j] > -LEAST_GAIN:
                break
            for k in {i, j}:
                with_set += side[k] * cov[k]
                side[k] = -side[k]
        changed = [symbol for symbol, a, b in zip(symbols, start, side) if a != b]
        return pa.table({"year": pa.array([year] * len(changed), pa.int32()), "symbol": pa.array(changed, pa.string())})
    return run


def improved_sets(stocks: DataFrame, lam: float, tile: int, active: int = ACTIVE) -> DataFrame:
    """``year, symbol, chosen`` such that no change of one or two stocks lowers a year's cost."""
    tiles = stocks.groupBy("year").agg(F.ceil(F.count("*") / tile).alias("tiles"))
    dealt = cut_lineage(stocks.join(tiles, "year").withColumn("tile", F.expr("pmod(xxhash64(symbol), tiles)")))
    chosen = cut_lineage(stocks.select("year", "symbol", F.lit(0).alias("chosen")))
    open_years = tiles.select("year")
    best_first = Window.partitionBy("year").orderBy(F.desc("gains"), "added", "symbol")
    while True:
        now = dealt.join(open_years, "year", "left_semi").join(chosen, ["year", "symbol"])
        total = (now.where("chosen = 1").select("year", F.inline("returns")).groupBy("year", "day").agg(F.sum("ret").alias("ret"))
                 .groupBy("year").agg(F.collect_list(F.struct("day", "ret")).alias("total")))
        now = now.join(total, "year", "left").select("year", "symbol", "chosen", "n_days", "returns", "total", "tiles", "tile")
        pairs = now.withColumn("at", F.explode(F.expr("transform(sequence(0, tiles - 1), t -> struct(least(t, tile) as tile_a, greatest(t, tile) as tile_b))")))
        found = (pairs.select("*", "at.*").drop("at", "tile", "tiles").groupBy("year", "tile_a", "tile_b")
                 .applyInArrow(_search(lam, PUT_FORWARD, active), "year int, symbol string, gains int, added double")
                 .groupBy("year", "symbol").agg(F.max("gains").alias("gains"), F.min("added").alias("added")))
        found = cut_lineage(found.withColumn("place", F.row_number().over(best_first)).where(F.col("place") <= active))
        open_years = found.where("gains = 1").select("year").distinct()
        if open_years.isEmpty():
            return chosen
        together = now.join(open_years, "year", "left_semi").join(found.select("year", "symbol"), ["year", "symbol"], "left_semi")
        flips = cut_lineage(together.drop("tile", "tiles").groupBy("year").applyInArrow(_improve(lam), "year int, symbol string").withColumn("flip", F.lit(1)))
        chosen = cut_lineage(chosen.join(flips, ["year", "symbol"], "left").select("year", "symbol", F.expr("if(flip = 1, 1 - chosen, chosen)").alias("chosen")))
        open_years = flips.select("year").distinct()  # a gain that is only rounding changes nothing


def least_cost(mean: np.ndarray, cov: np.ndarray, ease: float, free: np.ndarray, taken: np.ndarray) -> tuple[float, np.ndarray]:
    """A bound from below on the cost of ``taken`` with any of the ``free`` stocks, and how far each is wanted.

    For whole choices x * x = x, so the smallest eigenvalue (``ease``) of the covariances moves from
    the squares to the linear part.  What is left is convex, and its tangent at any point is a bound.
    """
    inner = cov[np.ix_(free, free)] - ease * np.eye(len(free))
    slope = ease - mean[free] + 2 * cov[np.ix_(free, taken)].sum(axis=1)
    want = np.zeros(len(free))
    pull = slope.copy()  # the gradient at ``want``
    for _ in range(12):
        for i in range(len(free)):
            step = min(max(want[i] - pull[i] / max(2 * inner[i, i], 1e-300), 0.0), 1.0) - want[i]
            if step:
                want[i] += step
                pull += 2 * step * inner[i]
    fixed = cov[np.ix_(taken, taken)].sum() - mean[taken].sum()
    return fixed + want @ inner @ want + slope @ want + np.where(pull > 0, -pull * want, pull * (1 - want)).sum(), want


def _follow(lam: float, steps: int):
    """Branch and bound below each partial choice; masks have a bit for each stock in order of its symbol."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (r for batch in batches for r in batch.to_pylist()):
            mean, cov = _costs(_series(row["stocks"]), row["n_days"], lam)
            n, best, best_mask = len(mean), row["cost"], row["mask"]
            ease = max(float(np.linalg.eigvalsh(cov)[0]) * (1 - 1e-9) - 1e-18, 0.0)
            bits = lambda mask: np.array([i for i in range(n) if mask >> i & 1], int)
            pending = [(row["taken"], row["left_out"])]
            for _ in range(steps):
                if not pending:
                    break
                taken, left_out = pending.pop()
                free = bits(~(taken | left_out) & ((1 << n) - 1))
                bound, want = least_cost(mean, cov, ease, free, bits(taken))
                whole = bits(taken | sum(1 << int(i) for i in free[want > 0.5]))
                cost = cov[np.ix_(whole, whole)].sum() - mean[whole].sum()
                if cost < best - LEAST_GAIN:
                    best, best_mask = float(cost), sum(1 << int(i) for i in whole)
                if len(free) and bound < best - LEAST_GAIN:
                    i = 1 << int(free[np.abs(want - 0.5).argmin()])
                    pending += [(taken | i, left_out), (taken, left_out | i)]
            found = [(row["year"], best, best_mask, None, None)] + [(row["year"], None, None, a, b) for a, b in pending]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*found), [pa.int32(), pa.float64(), *[pa.int64()] * 3])],
                                             ["year", "cost", "mask", "taken", "left_out"])
    return run


def proved_sets(stocks: DataFrame, lam: float, steps: int = STEPS) -> DataFrame:
    """``year, symbol, chosen`` of least cost; years have 62 stocks at most."""
    years = cut_lineage(stocks.groupBy("year").agg(F.first("n_days").alias("n_days"), F.array_sort(F.collect_list(F.struct("symbol", "returns"))).alias("s"))
                        .select("year", "n_days", F.col("s.returns").alias("stocks"), F.col("s.symbol").alias("symbols")))
    nothing = F.lit(0).cast("long")
    best = years.select("year", F.lit(0.0).alias("cost"), nothing.alias("mask"))
    frontier = years.select("year", nothing.alias("taken"), nothing.alias("left_out"))
    while not frontier.isEmpty():
        given = frontier.join(best, "year").join(years.select("year", "n_days", "stocks"), "year").repartition("taken", "left_out")
        found = cut_lineage(given.mapInArrow(_follow(lam, steps), "year int, cost double, mask long, taken long, left_out long"))
        best = cut_lineage(best.unionByName(found.where("mask is not null").select("year", "cost", "mask")).groupBy("year").agg(
            F.min("cost").alias("cost"), F.min_by("mask", F.struct("cost", "mask")).alias("mask")))
        frontier = found.where("taken is not null").select("year", "taken", "left_out")
    return years.join(best.select("year", F.col("mask").alias("least")), "year").select("year", "least", F.posexplode("symbols").alias("i", "symbol")).select(
        "year", "symbol", F.expr("cast(shiftright(least, i) & 1 as int)").alias("chosen"))


@temporary_cuts()
def yearly_portfolios_frame(bars: DataFrame, out_dir: str | None = None, lam: float = 1.0, tile: int = TILE, proved: int = PROVED) -> DataFrame:
    """``year, symbol, n_returns, mean_ret, chosen``; stores them, and every year's cost as ``yearly_portfolio_costs``.

    A stock counts in years in which it has a return; on days without one it stands at 0.
    """
    stocks = cut_lineage(yearly_returns(bars))
    few = F.col("n") <= proved
    sizes = cut_lineage(stocks.groupBy("year").agg(F.count("*").alias("n")))
    small = stocks.join(sizes.where(few), "year", "left_semi")
    large = stocks.join(sizes.where(~few), "year", "left_semi")
    chosen = cut_lineage(improved_sets(large, lam, tile).unionByName(proved_sets(small, lam)))
    result = store_table(stocks.join(chosen, ["year", "symbol"]).select("year", "symbol", "n_returns", "mean_ret", "chosen"), "yearly_portfolios", None, out_dir)
    picked = stocks.join(chosen.where("chosen = 1"), ["year", "symbol"])
    risk = (picked.select("year", "n_days", F.inline("returns")).groupBy("year", "n_days", "day").agg(F.sum("ret").alias("r")).groupBy("year", "n_days").agg(
        F.sum(F.col("r") * F.col("r")).alias("squares"), F.sum("r").alias("sum")))
    mean = F.col("sum") / F.col("n_days")
    cost = lam * (F.col("squares") - F.col("n_days") * mean * mean) / F.greatest(F.col("n_days") - 1, F.lit(1)) - mean
    store_table(sizes.join(risk, "year", "left").select("year", F.col("n").alias("n_stocks"), F.coalesce(cost, F.lit(0.0)).alias("cost")), "yearly_portfolio_costs", None, out_dir)
    return result


def yearly_portfolios(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Choose the stocks of every year in the stored daily bars."""
    return yearly_portfolios_frame(read_table(spark, tables_dir, "daily_bars"), out_dir)
