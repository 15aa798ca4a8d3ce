"""Quarterly-filing jobs: parse submissions and study prices before each filing.

A submission is one whole text file stored under
``<SYMBOL>/10-Q/<ACCESSION>/full-submission.txt``.  Parsing pulls the filed
date, the form type and the diluted EPS out of the text during the scan; only
the small parsed record moves through shuffles, never the document.

The event study pairs every kept filing with the symbol's clean daily bars in a
short calendar window before it.  Windows are a handful of days, so each filing
is expanded into one row per window day and joined to the bars on
(symbol, date): an equi-join that scales with filings x window length, rather
than a range join that compares every filing with every bar of its symbol.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlab.functions.columns import round_half_even, safe_ratio, sign_label
from marketlab.functions.filings import (QUARTERLY_FORM_DIR, SUBMISSION_FILE, diluted_eps, filing_date,
                                         form_type, path_part, strip_replacement_chars)
from marketlab.plans.bars import clean_bars, with_adjusted_return
from marketlab.sources.sinks import merge_into, store_table
from marketlab.sources.tables import read_table

FILING_KEY = ["symbol", "accession_no"]
FILING_COLUMNS = ["symbol", "accession_no", "filing_date", "form_type", "eps"]
STATS_WINDOW_DAYS = 14
MOVE_WINDOW_DAYS = 15
LATEST_LIMIT = 5
STUDY_DAYS = 15


# ---------------------------------------------------------------- parsing

def parse_submissions(docs: DataFrame) -> DataFrame:
    """Parse ``(path, content)`` rows of submission files into one record per file.

    Returns ``path, symbol, accession_no, is_candidate, filing_date, form_type,
    eps`` with repeated files (same path) counted once.  ``is_candidate`` marks
    files stored as ``<symbol>/10-Q/<accession>/full-submission.txt``.  The text
    is parsed before deduplication so that only the parsed record is shuffled.
    """
    text = strip_replacement_chars(F.col("content"))
    parsed = docs.select(
        "path",
        path_part(F.col("path"), 4).alias("symbol"),
        path_part(F.col("path"), 2).alias("accession_no"),
        ((path_part(F.col("path"), 3) == QUARTERLY_FORM_DIR)
         & (path_part(F.col("path"), 1) == SUBMISSION_FILE)
         & (F.size(F.split(F.col("path"), "/")) >= 4)).alias("is_candidate"),
        filing_date(text).alias("filing_date"),
        form_type(text).alias("form_type"),
        diluted_eps(text).alias("eps"),
    )
    return parsed.dropDuplicates(["path"])


def split_filings(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(kept filings, quarantined candidate files with ``reason``)."""
    return split_parsed(parse_submissions(docs))


def split_parsed(parsed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``split_filings`` for submissions that are parsed already."""
    cand = parsed.where(F.col("is_candidate"))
    reason = (F.when(F.col("filing_date").isNull() & F.col("form_type").isNull(), F.lit("no_date_no_form"))
              .when(F.col("filing_date").isNull(), F.lit("no_date"))
              .when(F.col("form_type").isNull(), F.lit("no_form")))
    checked = cand.withColumn("reason", reason)
    kept = checked.where(F.col("reason").isNull()).select(*FILING_COLUMNS)
    bad = checked.where(F.col("reason").isNotNull()).select("path", "symbol", "accession_no", "reason")
    return kept, bad


def kept_filings(docs: DataFrame) -> DataFrame:
    """One row per quarterly filing with both a filed date and the 10-Q form line."""
    return split_filings(docs)[0]


def filing_metadata(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Parse every stored submission; quarantine unparseable files; upsert the filing table."""
    kept, bad = split_filings(read_table(spark, tables_dir, "filing_docs"))
    store_table(bad, "filings_quarantine", None, out_dir)
    merge_into(kept, "filings", FILING_KEY, ["symbol"], out_dir)
    return kept


def filing_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per symbol: candidate files and how many lack a date, lack the form, are kept, carry EPS."""
    cand = parse_submissions(read_table(spark, tables_dir, "filing_docs")).where(F.col("is_candidate"))
    kept = F.col("filing_date").isNotNull() & F.col("form_type").isNotNull()
    return (cand.groupBy("symbol")
            .agg(F.count(F.lit(1)).alias("n_files"),
                 F.count_if(F.col("filing_date").isNull()).alias("n_no_date"),
                 F.count_if(F.col("form_type").isNull()).alias("n_no_form"),
                 F.count_if(kept).alias("n_kept"),
                 F.count_if(kept & F.col("eps").isNotNull()).alias("n_eps")))


def latest_filings_frame(filings: DataFrame, limit: int = LATEST_LIMIT) -> DataFrame:
    """Each symbol's ``limit`` most recent filings, newest first (ties: accession number)."""
    w = Window.partitionBy("symbol").orderBy(F.desc("filing_date"), F.asc("accession_no"))
    return (filings.withColumn("rank", F.row_number().over(w).cast("int"))
            .where(F.col("rank") <= limit)
            .select("symbol", "rank", "accession_no", "filing_date", "eps"))


def latest_filings(spark: SparkSession, tables_dir: str, limit: int = LATEST_LIMIT) -> DataFrame:
    """Most recent quarterly filings per symbol, up to ``limit`` each."""
    return latest_filings_frame(kept_filings(read_table(spark, tables_dir, "filing_docs")), limit)


# ---------------------------------------------------------------- event windows

def window_bars(filings: DataFrame, bars: DataFrame, days_before: int, days_after_end: int = 1,
                how: str = "inner") -> DataFrame:
    """Pair each filing with the bars dated ``filing_date - days_before`` .. ``filing_date - days_after_end``.

    Adds ``window_start``, ``window_end`` and the bar columns (prefixed ``bar_``
    for ``date``).  With ``how='left'`` a filing with no bars keeps one row with
    null bar columns.
    """
    windows = (filings
               .withColumn("window_start", F.date_sub("filing_date", days_before))
               .withColumn("window_end", F.date_sub("filing_date", days_after_end)))
    days = windows.select(*FILING_KEY, F.explode(F.sequence("window_start", "window_end")).alias("bar_date"))
    bar_cols = [c for c in bars.columns if c not in ("symbol", "date")]
    hits = days.join(bars.withColumnRenamed("date", "bar_date"), ["symbol", "bar_date"], "inner")
    hits = hits.select(*FILING_KEY, "bar_date", *bar_cols)
    return windows.join(hits, FILING_KEY, how)


def _first_last(value: str) -> tuple:
    return (F.min_by(F.col(value), F.col("bar_date")).alias(f"first_{value}"),
            F.max_by(F.col(value), F.col("bar_date")).alias(f"last_{value}"))


def pre_event_statistics_frame(filings: DataFrame, raw_bars: DataFrame,
                               days_before: int = STATS_WINDOW_DAYS, digits: int | None = 2) -> DataFrame:
    """Per filing with window bars: count, cumulative and mean daily adjusted return, mean volume."""
    bars = with_adjusted_return(clean_bars(raw_bars)).select("symbol", "date", "adj_close", "adj_ret", "volume")
    joined = window_bars(filings, bars, days_before)
    first, last = _first_last("adj_close")
    stats = (joined.groupBy(*FILING_KEY, "filing_date", "window_start", "window_end")
             .agg(F.count(F.lit(1)).alias("days_in_window"), first, last,
                  F.avg("adj_ret").alias("__mean_ret"), F.avg("volume").alias("__mean_volume")))
    return stats.select(
        *FILING_KEY, "filing_date",
        F.col("window_start").alias("pre_window_start"), F.col("window_end").alias("pre_window_end"),
        F.col("days_in_window").cast("long"),
        round_half_even(F.lit(100.0) * (safe_ratio(F.col("last_adj_close"), F.col("first_adj_close")) - 1),
                        digits).alias("cumulative_return_pct"),
        round_half_even(F.lit(100.0) * F.col("__mean_ret"), digits).alias("avg_daily_return_pct"),
        round_half_even(F.col("__mean_volume"), digits).alias("avg_volume"))


def pre_event_statistics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Adjusted return and volume over the 14 days before each quarterly filing."""
    return pre_event_statistics_frame(kept_filings(read_table(spark, tables_dir, "filing_docs")),
                                      read_table(spark, tables_dir, "daily_bars"))


def pre_event_move_frame(filings: DataFrame, raw_bars: DataFrame, days_before: int = MOVE_WINDOW_DAYS,
                         digits: int | None = 2) -> DataFrame:
    """Per filing: net adjusted move over the window, its direction and the filed EPS.

    Every filing keeps a row; an empty window gives ``days_in_window`` 0 and a
    null move and direction.
    """
    bars = clean_bars(raw_bars).select("symbol", "date", "adj_close")
    joined = window_bars(filings, bars, days_before, how="left")
    first, last = _first_last("adj_close")
    agg = (joined.groupBy(*FILING_KEY, "filing_date", "eps", "window_start", "window_end")
           .agg(F.count("bar_date").alias("days_in_window"), first, last))
    move = safe_ratio(F.col("last_adj_close"), F.col("first_adj_close")) - 1
    return (agg.withColumn("__m", move)
            .select(*FILING_KEY, "filing_date",
                    F.col("window_start").alias("start_date"), F.col("window_end").alias("end_date"),
                    F.col("days_in_window").cast("long"),
                    round_half_even(F.lit(100.0) * F.col("__m"), digits).alias("net_move_pct"),
                    sign_label(F.col("__m")).alias("direction"),
                    F.col("eps").alias("eps_diluted")))


def pre_event_move(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Net adjusted price move over the 15 days before each filing, newest filing first."""
    moves = pre_event_move_frame(kept_filings(read_table(spark, tables_dir, "filing_docs")),
                                 read_table(spark, tables_dir, "daily_bars"))
    return moves.orderBy(F.desc("filing_date"), "symbol", "accession_no")


def eps_sign(eps: Column) -> Column:
    """``negative``, ``nonnegative`` or, without EPS, ``unknown``."""
    return F.when(eps < 0, F.lit("negative")).when(eps >= 0, F.lit("nonnegative")).otherwise(F.lit("unknown"))


def pre_move_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per symbol and EPS sign: filings preceded by up and down moves and the mean move."""
    moves = pre_event_move_frame(kept_filings(read_table(spark, tables_dir, "filing_docs")),
                                 read_table(spark, tables_dir, "daily_bars"))
    return (moves.withColumn("eps_sign", eps_sign(F.col("eps_diluted")))
            .groupBy("symbol", "eps_sign")
            .agg(F.count(F.lit(1)).alias("n_filings"),
                 F.count_if(F.col("direction") == "up").alias("n_up"),
                 F.count_if(F.col("direction") == "down").alias("n_down"),
                 F.count_if(F.col("days_in_window") == 0).alias("n_empty"),
                 F.avg("net_move_pct").alias("mean_move_pct")))


def eps_change_after_move_frame(moves: DataFrame) -> DataFrame:
    """Each filing's EPS against the symbol's previous one, and whether the price move foresaw it."""
    in_order = Window.partitionBy("symbol").orderBy("filing_date", "accession_no")
    eps, previous, direction = F.col("eps"), F.col("previous_eps"), F.col("direction")
    foreseen = F.when(direction.isNotNull() & (eps != previous), ((direction == "up") == (eps > previous)).cast("int"))
    return (moves.where(F.col("eps_diluted").isNotNull()).withColumnRenamed("eps_diluted", "eps")
            .withColumn("previous_eps", F.lag("eps").over(in_order))
            .where(previous.isNotNull())
            .select(*FILING_KEY, "filing_date", "eps", "previous_eps", (eps - previous).alias("eps_change"),
                    "net_move_pct", "direction", foreseen.alias("foreseen")))


def eps_change_after_move(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether the price move before each quarterly filing foresaw its change in EPS."""
    return eps_change_after_move_frame(
        pre_event_move_frame(kept_filings(read_table(spark, tables_dir, "filing_docs")),
                             read_table(spark, tables_dir, "daily_bars")))


def abnormal_returns(raw_bars: DataFrame) -> DataFrame:
    """``symbol, date, nth, abnormal``: each clean bar's number and its return above the mean of all symbols that day."""
    returns = with_adjusted_return(clean_bars(raw_bars))
    finite = F.when(F.abs("adj_ret") < float("inf"), F.col("adj_ret"))
    bars = returns.select("symbol", "date", finite.alias("adj_ret"),
                          F.row_number().over(Window.partitionBy("symbol").orderBy("date")).alias("nth"))
    market = bars.groupBy("date").agg(F.avg("adj_ret").alias("market"))
    return bars.join(market, "date").select("symbol", "date", "nth", (F.col("adj_ret") - F.col("market")).alias("abnormal"))


def filing_event_study_frame(filings: DataFrame, raw_bars: DataFrame, days: int = STUDY_DAYS) -> DataFrame:
    """Mean abnormal return on each trading day around filings, by the sign of their EPS.

    Day 0 is the symbol's first clean bar on or after the filing date.  It is found by one
    sort of each symbol's bars and filings together; the days around it are then looked up by
    number, so no filing is compared with all bars of its symbol.
    """
    bars = abnormal_returns(raw_bars)
    both = bars.select("symbol", "date", "nth", F.lit(None).cast("string").alias("eps_sign")).unionByName(
        filings.select("symbol", F.col("filing_date").alias("date"), F.lit(None).cast("int").alias("nth"),
                       eps_sign(F.col("eps")).alias("eps_sign")))
    onward = Window.partitionBy("symbol").orderBy("date").rangeBetween(Window.currentRow, Window.unboundedFollowing)
    wanted = (both.withColumn("day_0", F.min("nth").over(onward))
              .where(F.col("eps_sign").isNotNull() & F.col("day_0").isNotNull())
              .select("symbol", "eps_sign", "day_0", F.explode(F.sequence(F.lit(-days), F.lit(days))).alias("day"))
              .withColumn("nth", F.col("day_0") + F.col("day")))
    n, mean, deviation = F.col("n_filings"), F.col("mean_abnormal"), F.col("deviation")
    so_far = Window.partitionBy("eps_sign").orderBy("day")
    return (wanted.join(bars.where(F.col("abnormal").isNotNull()), ["symbol", "nth"])
            .groupBy("eps_sign", "day")
            .agg(F.count("abnormal").alias("n_filings"), F.avg("abnormal").alias("mean_abnormal"),
                 F.stddev_samp("abnormal").alias("deviation"))
            .select("eps_sign", "day", "n_filings", "mean_abnormal", F.sum(mean).over(so_far).alias("cum_abnormal"),
                    F.when(deviation > 0, mean / (deviation / F.sqrt(n))).alias("t_stat")))


def filing_event_study(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether prices move before quarterly reports or after them: market-adjusted returns around filings."""
    return filing_event_study_frame(kept_filings(read_table(spark, tables_dir, "filing_docs")),
                                    read_table(spark, tables_dir, "daily_bars"))


def filings_without_prices_frame(filings: DataFrame, raw_bars: DataFrame,
                                 days_before: int = MOVE_WINDOW_DAYS) -> DataFrame:
    """Kept filings with no clean bar in the window, and whether the symbol has any bar at all."""
    bars = clean_bars(raw_bars).select("symbol", "date")
    covered = window_bars(filings, bars, days_before).select(*FILING_KEY).distinct()
    symbols = bars.select("symbol").distinct().withColumn("has_any_bars", F.lit(True))
    return (filings.join(covered, FILING_KEY, "left_anti")
            .join(symbols, "symbol", "left")
            .select(*FILING_KEY, "filing_date", F.coalesce(F.col("has_any_bars"), F.lit(False)).alias("has_any_bars")))


def filings_without_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Filings whose symbol has no clean bar in the 15 days before the filing."""
    return filings_without_prices_frame(kept_filings(read_table(spark, tables_dir, "filing_docs")),
                                        read_table(spark, tables_dir, "daily_bars"))
