"""Daily-bar jobs: clean bars, daily returns, panic days and price history.

Raw bars may repeat exactly and may be restated: the same (symbol, date) with
other values.  A *clean bar* is a (symbol, date) with exactly one distinct row;
restated pairs are quarantined with all their rows.  Per-symbol windows are
safe here: a symbol has at most one clean bar per calendar day, so a series
never outgrows one task however many symbols there are.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlab.functions.columns import flag, ratio_change, safe_ratio
from marketlab.session import cut_lineage, temporary_cuts
from marketlab.sources.sinks import merge_into, read_stored, store_table
from marketlab.sources.tables import read_table

BAR_KEY = ["symbol", "date"]
BAR_COLUMNS = ["symbol", "date", "close", "adj_close", "volume"]
PANIC_RETURN = -0.02
PANIC_VOLUME = 0.10


def split_bars(bars: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean bars, quarantined rows of restated pairs).

    One aggregation per (symbol, date) gathers the set of distinct rows; exact
    repeats collapse map-side before the shuffle.
    """
    grouped = (bars.groupBy(*BAR_KEY)
               .agg(F.collect_set(F.struct("close", "adj_close", "volume")).alias("__rows")))
    clean = (grouped.where(F.size("__rows") == 1)
             .select(*BAR_KEY, F.col("__rows")[0].alias("__r"))
             .select(*BAR_KEY, "__r.close", "__r.adj_close", "__r.volume"))
    conflicts = (grouped.where(F.size("__rows") > 1)
                 .select(*BAR_KEY, F.explode("__rows").alias("__r"))
                 .select(*BAR_KEY, "__r.close", "__r.adj_close", "__r.volume"))
    return clean, conflicts


def clean_bars(bars: DataFrame) -> DataFrame:
    """One row per (symbol, date) that has exactly one distinct bar."""
    return split_bars(bars)[0]


def with_returns(clean: DataFrame) -> DataFrame:
    """Add ``ret``, ``adj_ret`` and ``volume_change`` against the symbol's previous clean bar.

    x / 0 gives +/-Infinity by the sign of x and 0 / 0 gives null.
    """
    w = Window.partitionBy("symbol").orderBy("date")
    return (clean
            .withColumn("ret", ratio_change(F.col("close"), F.lag("close").over(w)))
            .withColumn("adj_ret", ratio_change(F.col("adj_close"), F.lag("adj_close").over(w)))
            .withColumn("volume_change", ratio_change(F.col("volume"), F.lag("volume").over(w))))


def with_adjusted_return(clean: DataFrame) -> DataFrame:
    """Add ``adj_ret`` = adj_close / previous adj_close - 1, null when undefined or the previous is 0."""
    w = Window.partitionBy("symbol").orderBy("date")
    return clean.withColumn("adj_ret", safe_ratio(F.col("adj_close"), F.lag("adj_close").over(w)) - F.lit(1.0))


def panic_flags(returns: DataFrame, ret_below: float = PANIC_RETURN,
                volume_above: float = PANIC_VOLUME) -> DataFrame:
    """Drop rows missing close, volume, ret or volume_change; add ``panic_day``."""
    kept = returns.where(F.col("close").isNotNull() & F.col("volume").isNotNull()
                         & F.col("ret").isNotNull() & F.col("volume_change").isNotNull())
    return kept.withColumn("panic_day", flag((F.col("ret") < F.lit(ret_below))
                                             & (F.col("volume_change") > F.lit(volume_above))))


# ---------------------------------------------------------------- jobs

def load_daily_bars(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merge raw bars into the stored tables by (symbol, date); return the clean bars among them."""
    raw = read_table(spark, tables_dir, "daily_bars")
    merge_daily_bars(spark, raw, out_dir)
    return clean_bars(raw).select(*BAR_COLUMNS)


@temporary_cuts()
def merge_daily_bars(spark: SparkSession, batch: DataFrame, out_dir: str | None = None, name: str = "daily_bars",
                     partition_by: str = "symbol") -> None:
    """Merge a new batch of raw bars into the stored tables by (symbol, date).

    ``<name>_raw`` keeps every distinct row seen so far.  For each
    (symbol, date) the batch touches, its full history is re-split: a pair with
    one distinct row is upserted into ``name``; a pair that now has two or
    more distinct rows leaves ``name`` and is written to ``<name>_quarantine``.
    Raw and quarantined rows are partitioned by year, so they have few files however
    many symbols there are, and the clean bars by ``symbol`` or ``year``.  Only the
    partitions that the batch touches are rewritten.
    """
    raw_batch = batch.select(*BAR_COLUMNS, F.year("date").alias("year")).distinct()
    stored_raw = read_stored(spark, f"{name}_raw", out_dir, raw_batch.schema)
    touched = raw_batch.select(*BAR_KEY).distinct()
    history = raw_batch if stored_raw is None else (
        stored_raw.join(touched, BAR_KEY, "left_semi").select(*raw_batch.columns).unionByName(raw_batch).distinct())
    history = cut_lineage(history)
    clean, conflicts = (rows.withColumn("year", F.year("date")) for rows in split_bars(history))
    conflicts = cut_lineage(conflicts)  # few rows, which two tables need
    merge_into(history, f"{name}_raw", ["year", *BAR_KEY], ["year"], out_dir)
    merge_into(conflicts, f"{name}_quarantine", ["year", *BAR_KEY], ["year"], out_dir)
    if partition_by == "symbol":
        clean, key = clean.drop("year"), BAR_KEY
    else:
        key = ["year", *BAR_KEY]
    merge_into(clean, name, key, [partition_by], out_dir, deletes=conflicts.select(*key))


def daily_returns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily return, adjusted return and volume change per symbol from clean bars."""
    returns = with_returns(clean_bars(read_table(spark, tables_dir, "daily_bars")))
    return returns.select("symbol", "date", "close", "volume", "ret", "adj_ret", "volume_change")


def panic_days_frame(bars: DataFrame, ret_below: float = PANIC_RETURN,
                     volume_above: float = PANIC_VOLUME) -> DataFrame:
    """Days falling more than 2% on more than 10% higher volume, flagged per symbol."""
    flagged = panic_flags(with_returns(clean_bars(bars)), ret_below, volume_above)
    return flagged.select("symbol", "date", "ret", "volume_change", "panic_day")


def panic_days(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Flag candidate panic-selling days and store the flagged-days table."""
    flagged = panic_days_frame(read_table(spark, tables_dir, "daily_bars"))
    return store_table(flagged, "panic_days", ["symbol"], out_dir).select(
        "symbol", "date", "ret", "volume_change", "panic_day")


def panic_day_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Panic days per symbol and calendar year, with their share of trading days."""
    flagged = panic_days_frame(read_table(spark, tables_dir, "daily_bars"))
    return (flagged.groupBy("symbol", F.year("date").alias("year"))
            .agg(F.count(F.lit(1)).alias("n_days"), F.sum("panic_day").cast("long").alias("n_panic"))
            .withColumn("panic_share", F.col("n_panic") / F.col("n_days")))


def price_history_frame(bars: DataFrame, symbol: str | None = None,
                        start: dt.date = dt.date(2028, 1, 1), end: dt.date = dt.date(2032, 1, 1)) -> DataFrame:
    """Clean bars of one symbol in ``[start, end)`` with ``adj_ret`` from the whole history.

    With no ``symbol``, the symbol with most clean bars (ties: smallest) is used;
    it is found by an aggregate and joined, never gathered on the driver.
    """
    clean = clean_bars(bars)
    if symbol is None:
        per_symbol = clean.groupBy("symbol").agg(F.count(F.lit(1)).alias("__n"))
        top = per_symbol.orderBy(F.desc("__n"), "symbol").limit(1).select("symbol")
        series = clean.join(top, "symbol", "left_semi")
    else:
        series = clean.where(F.col("symbol") == F.lit(symbol))
    returns = with_adjusted_return(series)
    return (returns.where((F.col("date") >= F.lit(start)) & (F.col("date") < F.lit(end)))
            .select("symbol", "date", "adj_close", "volume", "adj_ret"))


def price_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean daily bars of the most-traded symbol over 2028-2031 with adjusted returns."""
    return price_history_frame(read_table(spark, tables_dir, "daily_bars"))
