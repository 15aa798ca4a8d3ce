"""Order-book jobs: cancellation bursts (possible spoofing) and book regimes.

Inputs are the order-event feed (``order_messages``) and ten-level book
snapshots (``book_snapshots``), one series per (symbol, session_date) ordered
by ``seq``.  An *aligned row* is an event that has a snapshot at the same seq.

* A cancellation burst is measured per aligned row as the number of full
  cancellations (event type 3) among it and the 49 aligned rows before it.
* Rows whose count is strictly above the series' 0.95 quantile (linear
  interpolation) are flagged as potential spoofing.
* Book regimes are three k-means clusters per series on the z-scored best bid,
  best ask, their sizes and the cancellation count.

Series can be very long and very uneven (one symbol may carry a large share of
all messages), so every per-series window runs on fixed-size buckets
(:mod:`marketlab.operators.positional`) and per-series statistics come from
mergeable aggregates or small histograms.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlab.functions.columns import flag
from marketlab.operators.kmeans import grouped_kmeans
from marketlab.operators.positional import DEFAULT_BUCKET, previous_value, rolling_sum, with_ordinal
from marketlab.operators.quantiles import quantiles_from_histogram, value_histogram
from marketlab.operators.silhouette import euclidean_silhouettes
from marketlab.operators.stats import correlation_matrix, standardize
from marketlab.session import cut_lineage, stored_result, temporary_cuts
from marketlab.sources.sinks import store_table, with_reason
from marketlab.sources.tables import read_table

SERIES = ["symbol", "session_date"]
EVENT_KEY = [*SERIES, "seq"]
EVENT_COLUMNS = ["symbol", "session_date", "seq", "time_s", "event_type", "order_id", "size",
                 "price", "direction", "recv_ts"]
LEVELS = 10
SNAPSHOT_COLUMNS = [*EVENT_KEY] + [f"{side}_{field}_{i}" for i in range(1, LEVELS + 1)
                                   for side, field in (("ask", "price"), ("ask", "size"),
                                                       ("bid", "price"), ("bid", "size"))]
LEVEL1 = ["ask_price_1", "ask_size_1", "bid_price_1", "bid_size_1"]
FEATURES = ["bid_price_1", "ask_price_1", "bid_size_1", "ask_size_1", "cancellation_count"]

# Event codes of the message feed: 1 new order, 2 partial cancel, 3 full delete,
# 4 visible execution, 5 hidden execution, 6 cross trade, 7 trading halt.
FULL_CANCEL = 3
HALT = 7
NEW_ORDER, PARTIAL_CANCEL, EXECUTION, HIDDEN_EXECUTION = 1, 2, 4, 5
# An empty book level has this price, negative on the bid side.
EMPTY_PRICE = 9999999999
BURST_ROWS = 50
BURST_QUANTILE = 0.95


# ---------------------------------------------------------------- building blocks

def distinct_events(messages: DataFrame) -> DataFrame:
    """One row per (symbol, session_date, seq); repeated feed rows are exact copies."""
    return messages.dropDuplicates(EVENT_KEY)


def distinct_snapshots(snapshots: DataFrame) -> DataFrame:
    """One snapshot per (symbol, session_date, seq); repeats are exact copies."""
    return snapshots.dropDuplicates(EVENT_KEY)


def align_events(messages: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Events that have a snapshot at the same position, with the snapshot columns."""
    return distinct_events(messages).join(distinct_snapshots(snapshots), EVENT_KEY, "inner")


def with_cancellation_counts(aligned: DataFrame, rows: int = BURST_ROWS, codes: tuple[int, ...] = (FULL_CANCEL,),
                             bucket_size: int = DEFAULT_BUCKET) -> DataFrame:
    """Add ``is_cancellation``, ``ordinal`` and ``cancellation_count`` (over ``rows`` aligned rows).

    The aligned rows are stored once: numbering and the bucketed window read
    them several times, and the alignment is a join of the two largest tables.
    Callers project ``aligned`` to the columns they need first.
    """
    flagged = cut_lineage(aligned.withColumn("is_cancellation", flag(F.col("event_type").isin(*codes))))
    numbered = with_ordinal(flagged, SERIES, "seq", "ordinal", bucket_size)
    counted = rolling_sum(numbered, SERIES, "ordinal", "is_cancellation", rows, "cancellation_count", bucket_size)
    return counted.withColumn("cancellation_count", F.col("cancellation_count").cast("long"))


def burst_summary(counted: DataFrame, q: float = BURST_QUANTILE) -> DataFrame:
    """Per series: ``n_events``, interpolated ``threshold`` and ``n_flagged`` (count > threshold).

    Works on the histogram of counts, which has at most ``rows + 1`` values per series;
    it is stored once because the threshold and the flag totals both read it.
    """
    hist = cut_lineage(value_histogram(counted, SERIES, "cancellation_count"))
    thresholds = quantiles_from_histogram(hist, SERIES, {"threshold": q}).withColumnRenamed("n_values", "n_events")
    flagged = (hist.join(thresholds.select(*SERIES, "threshold"), SERIES, "inner")
               .where(F.col("value") > F.col("threshold"))
               .groupBy(*SERIES).agg(F.sum("n").alias("n_flagged")))
    return (thresholds.join(flagged, SERIES, "left")
            .select(*SERIES, F.col("n_events").cast("long"), "threshold",
                    F.coalesce(F.col("n_flagged"), F.lit(0)).cast("long").alias("n_flagged")))


def flag_bursts(counted: DataFrame, q: float = BURST_QUANTILE) -> DataFrame:
    """Add ``spoofing_threshold`` and ``potential_spoofing`` to counted rows."""
    thresholds = burst_summary(counted, q).select(*SERIES, F.col("threshold").alias("spoofing_threshold"))
    return (counted.join(thresholds, SERIES, "inner")
            .withColumn("potential_spoofing", flag(F.col("cancellation_count") > F.col("spoofing_threshold"))))


def with_completeness(rows: DataFrame, columns: list[str]) -> DataFrame:
    """Add ``complete``: true when every one of ``columns`` is present."""
    return rows.withColumn("complete", reduce(Column.__and__, [F.col(c).isNotNull() for c in columns]))


def align_narrow(messages: DataFrame, snapshots: DataFrame, event_columns: list[str], levels: list[str]) -> DataFrame:
    """Aligned rows with these columns and ``complete``: true when every event and snapshot column is present.

    Rows are narrowed before they are deduplicated and joined, so the many book levels are never shuffled.
    """
    events = with_completeness(messages, EVENT_COLUMNS).select(*EVENT_KEY, *event_columns, F.col("complete").alias("__event"))
    books = with_completeness(snapshots, SNAPSHOT_COLUMNS).select(*EVENT_KEY, *levels, F.col("complete").alias("__book"))
    return align_events(events, books).withColumn("complete", F.col("__event") & F.col("__book")).drop("__event", "__book")


def kept_aligned_rows(counted: DataFrame) -> DataFrame:
    """Aligned rows with every event and snapshot column present."""
    return counted.where(F.col("complete")).drop("complete")


# Columns the correlation and regime jobs need from an aligned row.
FEATURE_INPUT = [*EVENT_KEY, "event_type", "time_s", "complete", *LEVEL1]


def narrow_aligned(messages: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Aligned rows reduced to the clustering inputs and the completeness flag."""
    return align_narrow(messages, snapshots, ["event_type", "time_s"], LEVEL1).select(*FEATURE_INPUT)


def with_bid_moves(kept: DataFrame, bucket_size: int = DEFAULT_BUCKET) -> DataFrame:
    """Add ``bid_change``, ``bid_sd`` and ``large_price_movement`` over kept rows.

    The previous-row window and the deviation both read the kept rows, so callers
    project them to the needed columns and store them first.
    """
    moved = previous_value(kept, SERIES, "seq", "bid_price_1", "__prev_bid", bucket_size)
    sd = kept.groupBy(*SERIES).agg(F.stddev_samp(F.col("bid_price_1").cast("double")).alias("bid_sd"))
    return (moved.withColumn("bid_change", F.col("bid_price_1") - F.col("__prev_bid"))
            .drop("__prev_bid")
            .join(sd, SERIES, "inner")
            .withColumn("large_price_movement",
                        flag(F.abs(F.col("bid_change")).cast("double") > F.lit(2.0) * F.col("bid_sd"))))


def _load(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, tables_dir, "order_messages"), read_table(spark, tables_dir, "book_snapshots")


# ---------------------------------------------------------------- burst screen

def spoofing_screen_frame(messages: DataFrame, snapshots: DataFrame, rows: int = BURST_ROWS,
                          q: float = BURST_QUANTILE, bucket_size: int = DEFAULT_BUCKET) -> DataFrame:
    """Per aligned row: cancellation flag, rolling count, series threshold and spoofing flag."""
    aligned = align_events(messages, snapshots).select(*EVENT_KEY, "event_type")
    counted = cut_lineage(with_cancellation_counts(aligned, rows, bucket_size=bucket_size))
    return (flag_bursts(counted, q)
            .select(*EVENT_KEY, "event_type", "is_cancellation", "cancellation_count",
                    "spoofing_threshold", "potential_spoofing"))


@temporary_cuts()
def spoofing_screen(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Flag order events inside unusually dense cancellation bursts; stored by session_date."""
    messages, snapshots = _load(spark, tables_dir)
    screened = spoofing_screen_frame(messages, snapshots)
    return store_table(screened, "spoofing_screen", ["session_date"], out_dir).select(*screened.columns)


def spoofing_summary_frame(messages: DataFrame, snapshots: DataFrame, rows: int = BURST_ROWS,
                           q: float = BURST_QUANTILE, bucket_size: int = DEFAULT_BUCKET) -> DataFrame:
    """Per series: aligned events, burst threshold and the number of flagged events."""
    aligned = align_events(messages, snapshots).select(*EVENT_KEY, "event_type")
    counted = with_cancellation_counts(aligned, rows, bucket_size=bucket_size)
    return burst_summary(counted, q)


@stored_result
def spoofing_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per symbol and session: aligned events, burst threshold and flagged events."""
    return spoofing_summary_frame(*_load(spark, tables_dir))


def spoofing_episodes_frame(messages: DataFrame, snapshots: DataFrame, rows: int = BURST_ROWS,
                            q: float = BURST_QUANTILE, bucket_size: int = DEFAULT_BUCKET) -> DataFrame:
    """Unbroken runs of flagged aligned rows, one row per run, numbered from 1 within a series.

    Within a run, the position among all aligned rows less the position among the flagged
    ones stays the same; it names the run, so no window spans a whole series.
    """
    aligned = align_events(messages, snapshots).select(
        *EVENT_KEY, "event_type", "time_s", "direction", "ask_price_1", "bid_price_1")
    counted = cut_lineage(with_cancellation_counts(aligned, rows, bucket_size=bucket_size))
    flagged = cut_lineage(flag_bursts(counted, q).where(F.col("potential_spoofing") == 1))
    empty = (F.abs("ask_price_1") == EMPTY_PRICE) | (F.abs("bid_price_1") == EMPTY_PRICE)
    mid = F.when(~empty, (F.col("ask_price_1") + F.col("bid_price_1")) / F.lit(2.0))
    cancels = {name: (F.col("is_cancellation") == 1) & (F.col("direction") == side)
               for name, side in (("n_buy_cancels", 1), ("n_sell_cancels", -1))}
    runs = (with_ordinal(flagged, SERIES, "ordinal", "flagged_ordinal", bucket_size)
            .groupBy(*SERIES, (F.col("ordinal") - F.col("flagged_ordinal")).alias("run"))
            .agg(F.min("seq").alias("first_seq"), F.max("seq").alias("last_seq"),
                 F.min_by("time_s", "seq").alias("start_time_s"), F.max_by("time_s", "seq").alias("end_time_s"),
                 F.count(F.lit(1)).alias("n_events"), *[F.count_if(c).alias(name) for name, c in cancels.items()],
                 (F.max_by(mid, "seq") - F.min_by(mid, "seq")).alias("mid_change")))
    return (with_ordinal(cut_lineage(runs), SERIES, "first_seq", "episode", bucket_size)
            .select(*SERIES, (F.col("episode") + 1).cast("int").alias("episode"), "first_seq", "last_seq",
                    "start_time_s", "end_time_s", "n_events", *cancels, "mid_change"))


@temporary_cuts()
def spoofing_episodes(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every burst of suspected spoofing with its time span, cancelling side and price move."""
    episodes = spoofing_episodes_frame(*_load(spark, tables_dir))
    return store_table(episodes, "spoofing_episodes", ["session_date"], out_dir).select(*episodes.columns)


def burst_threshold_approx_frame(messages: DataFrame, snapshots: DataFrame, rows: int = BURST_ROWS,
                                 q: float = BURST_QUANTILE, accuracy: int = 1000) -> DataFrame:
    """Per series: exact ``n_events`` and a sketch-based 0.95 quantile of the burst count."""
    aligned = align_events(messages, snapshots).select(*EVENT_KEY, "event_type")
    counted = with_cancellation_counts(aligned, rows)
    # Counts are never null, so the sketch and the row count come from one aggregate.
    return (counted.groupBy(*SERIES)
            .agg(F.count(F.lit(1)).alias("n_events"),
                 F.percentile_approx("cancellation_count", float(q), accuracy).cast("double")
                 .alias("approx_threshold")))


@stored_result
def burst_threshold_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate burst thresholds per session for feeds too large for exact quantiles."""
    return burst_threshold_approx_frame(*_load(spark, tables_dir))


# ---------------------------------------------------------------- bid moves and correlation

def large_price_moves_frame(messages: DataFrame, snapshots: DataFrame,
                            bucket_size: int = DEFAULT_BUCKET) -> DataFrame:
    """Kept aligned rows with the best-bid change, its series deviation and the large-move flag."""
    kept = kept_aligned_rows(align_narrow(messages, snapshots, [], ["bid_price_1"]))
    return (with_bid_moves(cut_lineage(kept), bucket_size)
            .select(*EVENT_KEY, "bid_price_1", "bid_change", "bid_sd", "large_price_movement"))


def large_price_moves(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flag best-bid jumps larger than twice the session's deviation of the best bid."""
    return large_price_moves_frame(*_load(spark, tables_dir))


def book_feature_correlation_frame(messages: DataFrame, snapshots: DataFrame, rows: int = BURST_ROWS) -> DataFrame:
    """Pearson correlation of every pair of clustering features per series (25 rows each)."""
    kept = kept_aligned_rows(with_cancellation_counts(narrow_aligned(messages, snapshots), rows))
    feats = kept.select(*SERIES, *[F.col(f).cast("double").alias(f) for f in FEATURES])
    return correlation_matrix(feats, SERIES, FEATURES)


@stored_result
def book_feature_correlation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Correlation between the order-book clustering features, per session."""
    return book_feature_correlation_frame(*_load(spark, tables_dir))


# ---------------------------------------------------------------- regimes

@dataclass
class BookRegimes:
    """Fitted book regimes: one row per kept aligned row, and the cluster centres."""

    rows: DataFrame
    centers: DataFrame
    passes: int


def fit_book_regimes(messages: DataFrame, snapshots: DataFrame, k: int = 3, seed: int = 42,
                     rows: int = BURST_ROWS, q: float = BURST_QUANTILE,
                     bucket_size: int = DEFAULT_BUCKET) -> BookRegimes:
    """Cluster each series' kept rows into ``k`` regimes on z-scored best quotes and burst count.

    Clusters are numbered by ascending centre of the z-scored cancellation count,
    so a higher number means a burstier regime.
    """
    # The counted rows feed the thresholds, the flags and the bid moves; they are
    # materialised once so the alignment and windows are not recomputed per use.
    counted = cut_lineage(with_cancellation_counts(narrow_aligned(messages, snapshots), rows,
                                                   bucket_size=bucket_size))
    flagged = flag_bursts(counted, q)
    kept = cut_lineage(kept_aligned_rows(flagged).select(*EVENT_KEY, "time_s", "potential_spoofing", *FEATURES))
    features = [F.col(f).cast("double").alias(f) for f in FEATURES]
    base = with_bid_moves(kept, bucket_size).select(*EVENT_KEY, "time_s", "potential_spoofing", "large_price_movement", *features)
    zcols = [f"z_{f}" for f in FEATURES]
    scaled = standardize(base, SERIES, FEATURES, fit=kept.select(*SERIES, *features), suffix="__z")
    for f in FEATURES:
        scaled = scaled.withColumnRenamed(f + "__z", f"z_{f}")
    fit = grouped_kmeans(scaled, SERIES, zcols, k=k, seed=seed, id_cols=EVENT_KEY,
                         order_by=["z_cancellation_count", "z_bid_price_1", "z_ask_price_1", "z_bid_size_1", "z_ask_size_1"])
    out = fit.assigned.withColumn("cancellation_count", F.col("cancellation_count").cast("long"))
    return BookRegimes(rows=out, centers=fit.centers, passes=fit.passes)


REGIME_COLUMNS = [*EVENT_KEY, "cancellation_count", "potential_spoofing", "large_price_movement", "cluster"]


def cluster_flag_totals(regime_rows: DataFrame) -> DataFrame:
    """Per series and regime: rows, potential-spoofing flags and large bid-move flags."""
    return (regime_rows.groupBy(*SERIES, "cluster")
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.sum("potential_spoofing").cast("long").alias("n_spoofing"),
                 F.sum("large_price_movement").cast("long").alias("n_large_moves")))


def cluster_count_correlation(regime_rows: DataFrame) -> DataFrame:
    """Per series: Pearson correlation of the regime's rank with the cancellation count.

    Regimes are ranked by their mean cancellation count; equal means share a rank.
    """
    sums = regime_rows.groupBy(*SERIES, "cluster").agg(
        F.count(F.lit(1)).cast("double").alias("n"), F.avg("cancellation_count").alias("mean"),
        F.sum(F.col("cancellation_count").cast("double") * F.col("cancellation_count")).alias("squares"))
    rank = (F.dense_rank().over(Window.partitionBy(*SERIES).orderBy("mean")) - 1).cast("double")
    n, x, y = F.col("n"), F.col("rank"), F.col("mean")
    total = sums.withColumn("rank", rank).groupBy(*SERIES).agg(
        F.sum(n).alias("n"), F.sum(n * x).alias("x"), F.sum(n * y).alias("y"), F.sum(n * x * x).alias("xx"),
        F.sum("squares").alias("yy"), F.sum(n * x * y).alias("xy"))
    spread = (F.col("n") * F.col("xx") - F.col("x") * F.col("x"), F.col("n") * F.col("yy") - F.col("y") * F.col("y"))
    r = (F.col("n") * F.col("xy") - F.col("x") * F.col("y")) / F.sqrt(spread[0] * spread[1])
    return total.select(*SERIES, F.col("n").cast("long").alias("n_rows"),
                        F.when((spread[0] > 0) & (spread[1] > 0), r).alias("r"))


@stored_result
def book_cluster_correlation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per session: whether the book regimes separate calm from cancel-heavy trading."""
    return cluster_count_correlation(fit_book_regimes(*_load(spark, tables_dir)).rows)


def quotes_by_cluster(regime_rows: DataFrame, bins: int = 10) -> DataFrame:
    """Joint counts of best bid and ask per regime; all regimes of a series share its bins."""
    prices = {"bid": F.col("bid_price_1"), "ask": F.col("ask_price_1")}
    counts = regime_rows.groupBy(*SERIES, "cluster", *[p.cast("double").alias(c) for c, p in prices.items()]).agg(
        F.count(F.lit(1)).alias("n"))
    ranges = counts.groupBy(*SERIES).agg(*[f(c).alias(f"{c}_{k}") for c in prices for k, f in (("min", F.min), ("max", F.max))])
    out = counts.join(ranges, SERIES)
    for c in prices:
        low, width = F.col(f"{c}_min"), F.col(f"{c}_max") - F.col(f"{c}_min")
        place = F.floor(F.lit(bins) * (F.col(c) - low) / width)
        out = out.withColumn(f"bin_{c}", F.when(width == 0, F.lit(0)).otherwise(F.least(place, F.lit(bins - 1))).cast("int"))
        out = out.withColumn(f"{c}_from", low + F.col(f"bin_{c}") * width / F.lit(bins))
    return out.groupBy(*SERIES, "cluster", "bin_bid", "bin_ask", "bid_from", "ask_from").agg(F.sum("n").alias("n"))


@stored_result
def book_quotes_by_cluster(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Binned best quotes within each book regime per session."""
    return quotes_by_cluster(fit_book_regimes(*_load(spark, tables_dir)).rows)


def regime_silhouettes(regime_rows: DataFrame) -> DataFrame:
    """Per series: mean silhouette of the regimes on the z-scored features."""
    return euclidean_silhouettes(regime_rows, SERIES, [f"z_{f}" for f in FEATURES])


def regime_timeline(regime_rows: DataFrame, bucket_seconds: float = 300.0) -> DataFrame:
    """Per series, time bucket and regime: rows and their share of the bucket's rows."""
    bucket = (F.floor(F.col("time_s") / F.lit(bucket_seconds)) * F.lit(bucket_seconds)).cast("double")
    counts = (regime_rows.withColumn("bucket_start_s", bucket)
              .groupBy(*SERIES, "bucket_start_s", "cluster").agg(F.count(F.lit(1)).alias("n_rows")))
    totals = counts.groupBy(*SERIES, "bucket_start_s").agg(F.sum("n_rows").alias("__total"))
    return (counts.join(totals, [*SERIES, "bucket_start_s"], "inner")
            .withColumn("share", F.col("n_rows") / F.col("__total"))
            .drop("__total"))


@temporary_cuts()
def book_regimes(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Cluster each session's book rows into regimes and store the rows and their reports.

    Stored tables: ``book_regimes`` (rows), ``book_cluster_flags`` (per-regime
    totals), ``book_cluster_correlation`` (regime number vs. cancellation count)
    and ``book_silhouette`` (per-session separation).
    """
    fit = fit_book_regimes(*_load(spark, tables_dir))
    stored = store_table(fit.rows, "book_regimes_detail", ["session_date"], out_dir)
    store_table(cluster_flag_totals(stored), "book_cluster_flags", None, out_dir)
    store_table(cluster_count_correlation(stored), "book_cluster_correlation", None, out_dir)
    store_table(regime_silhouettes(stored), "book_silhouette", None, out_dir)
    return stored.select(*REGIME_COLUMNS)


@stored_result
def book_cluster_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per session and regime: totals of potential-spoofing and large bid-move flags."""
    return cluster_flag_totals(fit_book_regimes(*_load(spark, tables_dir)).rows)


@stored_result
def book_silhouette(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per session: how well the three book regimes separate (silhouette scores)."""
    return regime_silhouettes(fit_book_regimes(*_load(spark, tables_dir)).rows)


@stored_result
def cluster_timeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Presence of each book regime per five-minute bucket of session time."""
    return regime_timeline(fit_book_regimes(*_load(spark, tables_dir)).rows)


# ---------------------------------------------------------------- order outcomes

def order_outcomes_frame(messages: DataFrame) -> DataFrame:
    """One row per order: sizes entered, cancelled and executed, its lifetime and how it ended.

    An order entered before the first message of its session has no entry time.
    """
    kinds = (NEW_ORDER, PARTIAL_CANCEL, FULL_CANCEL, EXECUTION)
    events = distinct_events(messages.where(F.col("event_type").isin(*kinds))
                             .select(*EVENT_KEY, "order_id", "event_type", "time_s", "size"))
    kind = F.col("event_type")

    def total(*codes: int) -> Column:
        return F.coalesce(F.sum(F.when(kind.isin(*codes), F.col("size"))), F.lit(0)).cast("long")

    entered = kind == NEW_ORDER
    outcome = (F.when(F.count_if(kind == EXECUTION) > 0, F.lit("executed"))
               .when(F.count_if(kind == FULL_CANCEL) > 0, F.lit("cancelled")).otherwise(F.lit("open")))
    orders = events.groupBy(*SERIES, "order_id").agg(
        total(NEW_ORDER).alias("entered_size"), total(PARTIAL_CANCEL, FULL_CANCEL).alias("cancelled_size"),
        total(EXECUTION).alias("executed_size"),
        F.min_by(F.when(entered, F.col("time_s")), F.when(entered, F.col("seq"))).alias("entry_time_s"),
        F.max_by("time_s", "seq").alias("last_time_s"), outcome.alias("outcome"))
    return orders.select(*SERIES, "order_id", "entered_size", "cancelled_size", "executed_size", "entry_time_s",
                         (F.col("last_time_s") - F.col("entry_time_s")).alias("lifetime_s"), "outcome")


def order_outcomes(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Follow every order of a session from entry to execution or cancellation."""
    orders = order_outcomes_frame(read_table(spark, tables_dir, "order_messages"))
    return store_table(orders, "order_outcomes", ["session_date"], out_dir).select(*orders.columns)


def order_withdrawals_frame(messages: DataFrame, bucket: int = DEFAULT_BUCKET) -> DataFrame:
    """Each order deleted untraded, with the last trade of the other side while it stood in the book.

    A session is dealt into buckets of ``bucket`` positions.  Trades are looked up within a
    bucket first; the last one before it comes from a table of one row per bucket, so no task
    sorts a whole session.  An order entered before the session's first message may have met
    any earlier trade.
    """
    kind, seq, direction = F.col("event_type"), F.col("seq"), F.col("direction")
    events = distinct_events(messages.where(kind.isin(NEW_ORDER, FULL_CANCEL, EXECUTION, HIDDEN_EXECUTION))
                             .select(*EVENT_KEY, "order_id", "event_type", "time_s", "direction"))
    withdrawn = (events.where(kind != HIDDEN_EXECUTION).groupBy(*SERIES, "order_id")
                 .agg(F.max(F.when(kind == FULL_CANCEL, F.struct("seq", "time_s", "direction"))).alias("end"),
                      F.min(F.when(kind == NEW_ORDER, seq)).alias("entry_seq"), F.count_if(kind == EXECUTION).alias("trades"))
                 .where((F.col("trades") == 0) & F.col("end").isNotNull())
                 .select(*SERIES, "order_id", "entry_seq", "end.*"))
    trade = F.struct("seq", "time_s")
    trades = events.where(kind.isin(EXECUTION, HIDDEN_EXECUTION)).select(
        *EVENT_KEY, F.when(direction == 1, trade).alias("buy"), F.when(direction == -1, trade).alias("sell"))
    rows = withdrawn.unionByName(trades, allowMissingColumns=True).withColumn("bucket", F.floor(seq / bucket))

    before = Window.partitionBy(*SERIES).orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    carried = (rows.groupBy(*SERIES, "bucket").agg(F.max("buy").alias("buy"), F.max("sell").alias("sell"))
               .select(*SERIES, "bucket", F.max("buy").over(before).alias("earlier_buy"), F.max("sell").over(before).alias("earlier_sell")))
    inside = Window.partitionBy(*SERIES, "bucket").orderBy("seq").rowsBetween(Window.unboundedPreceding, -1)
    last = (rows.withColumn("buy", F.max("buy").over(inside)).withColumn("sell", F.max("sell").over(inside))
            .where(F.col("order_id").isNotNull()).join(carried, [*SERIES, "bucket"])
            .withColumn("trade", F.when(direction == 1, F.coalesce("sell", "earlier_sell"))
                        .when(direction == -1, F.coalesce("buy", "earlier_buy"))))
    met = F.when(F.col("entry_seq").isNull() | (F.col("trade.seq") > F.col("entry_seq")), F.col("trade"))
    return last.withColumn("trade", met).select(
        *SERIES, "order_id", "direction", seq.alias("withdrawn_seq"), F.col("trade.seq").alias("trade_seq"),
        (F.col("time_s") - F.col("trade.time_s")).alias("since_trade_s"))


def order_withdrawals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders withdrawn untraded beside the trade that they may have lured: the trace that spoofing leaves."""
    return order_withdrawals_frame(read_table(spark, tables_dir, "order_messages"))


# ---------------------------------------------------------------- ingest

def message_validity(messages: DataFrame) -> DataFrame:
    """Add ``reason`` (null for a valid row) following the message-format rules."""
    et, price, size = F.col("event_type"), F.col("price"), F.col("size")
    return with_reason(messages, [
        ("bad_event_type", et.isNull() | ~et.between(1, 7)),
        ("bad_direction", F.col("direction").isNull() | ~F.col("direction").isin(1, -1)),
        ("bad_size", size.isNull() | (size <= 0)),
        ("bad_price", price.isNull() | ~((price > 0) | ((et == HALT) & (price == -1)))),
    ])


def split_messages(messages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean events, quarantined rows with ``reason``), both with exact repeats removed."""
    checked = message_validity(distinct_events(messages))
    clean = checked.where(F.col("reason").isNull()).drop("reason")
    return clean, checked.where(F.col("reason").isNotNull())


def load_order_messages(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Ingest order events: deduplicate, quarantine malformed rows, store by session_date."""
    clean, bad = split_messages(read_table(spark, tables_dir, "order_messages"))
    store_table(bad, "order_messages_quarantine", None, out_dir)
    return store_table(clean.select(*EVENT_COLUMNS), "order_messages", ["session_date"], out_dir).select(*EVENT_COLUMNS)


def load_book_snapshots(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Ingest ten-level snapshots: deduplicate and store all columns by session_date."""
    snaps = distinct_snapshots(read_table(spark, tables_dir, "book_snapshots")).select(*SNAPSHOT_COLUMNS)
    stored = store_table(snaps, "book_snapshots", ["session_date"], out_dir)
    return stored.select(*EVENT_KEY, *LEVEL1)
