"""Incremental (Structured Streaming) versions of the ingest and screening jobs.

Every stream reads files as they land in a folder, with a declared schema, and
handles each micro-batch in ``foreachBatch`` by *merging* into stored tables
by key.  Merges are idempotent, so a micro-batch that is replayed after a
failure or restart changes nothing, and the stream's checkpoint records which
files are done.  No stream keeps unbounded in-memory state: late input (news
fetched weeks late, bars restated, order events arriving long after later
ones) is absorbed by re-deriving only the keys it touches from the stored
tables.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlab.plans import bars as bars_plan
from marketlab.plans import filings as filings_plan
from marketlab.plans import news as news_plan
from marketlab.plans import orderbook as book_plan
from marketlab.session import checkpoint_dir, cut_lineage, join_path, temporary_cuts
from marketlab.sources.sinks import in_partitions, merge_into, partitions_of, read_stored
from marketlab.sources.tables import SCHEMAS

PANIC_SCHEMA = "symbol string, date date, ret double, volume_change double, panic_day int"
FILING_SCHEMA = "symbol string, accession_no string, filing_date date, form_type string, eps double"
FILING_SHARDS = 16


def run_until_caught_up(stream: DataFrame, handle: Callable[[DataFrame, int], None], checkpoint: str,
                        name: str) -> None:
    """Process every file available now in micro-batches, then stop."""
    query = (stream.writeStream.queryName(name)
             .foreachBatch(handle)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()


def _checkpoint_location(spark: SparkSession, name: str, checkpoint: str | None) -> str:
    return checkpoint or join_path(checkpoint_dir(spark), "streams", name)


# ---------------------------------------------------------------- news headlines

def maintain_headlines(spark: SparkSession, source_dir: str, out_dir: str | None = None,
                       checkpoint: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    """Keep the headline table current while stored news responses land in ``source_dir``.

    Responses are Parquet files of the payload schema.  Each micro-batch is
    parsed into headline rows that are upserted by (payload_id,
    article_index); failed or unparseable responses are upserted into the
    quarantine by payload_id.  No day is ever closed: a response fetched weeks
    late simply adds its headlines.  Both tables are partitioned by month, so a
    batch rewrites the months it has news of and no others.
    """
    reader = spark.readStream.schema(SCHEMAS["news_payloads"])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    stream = reader.parquet(source_dir)

    @temporary_cuts()
    def handle(batch: DataFrame, batch_id: int) -> None:
        good, bad = news_plan.split_payloads(batch)
        good = cut_lineage(good.withColumn("month", F.date_format("date", "yyyyMM").cast("int")))
        merge_into(good, "headlines_stream", ["month", *news_plan.HEADLINE_KEY], ["month"], out_dir)
        bad = bad.withColumn("month", F.date_format("fetched_at", "yyyyMM").cast("int"))
        merge_into(bad, "headlines_stream_quarantine", ["month", "payload_id"], ["month"], out_dir)

    run_until_caught_up(stream, handle, _checkpoint_location(spark, "headlines", checkpoint), "headlines")
    table = read_stored(spark, "headlines_stream", out_dir)
    if table is None:
        return spark.createDataFrame([], "payload_id bigint, article_index int, date date, headline string")
    return table.select("payload_id", "article_index", "date", "headline")


# ---------------------------------------------------------------- panic days

PANIC_COLUMNS = ["symbol", "date", "ret", "volume_change", "panic_day"]
PANIC_KEY = ["year", "symbol", "date"]


def maintain_panic_days(spark: SparkSession, source_dir: str, out_dir: str | None = None,
                        checkpoint: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    """Keep panic-day flags current while daily bars land in ``source_dir`` in any order.

    Each micro-batch is merged into the raw and clean bar tables (a restated
    (symbol, date) leaves the clean table); then the flags of every symbol the
    batch touched are re-derived from its clean history and those that changed are
    upserted, so a late bar also fixes the flag of the bar after it.  A batch has bars
    of most symbols, but of few years, so these tables are partitioned by year.
    """
    reader = spark.readStream.schema(SCHEMAS["daily_bars"])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    stream = reader.parquet(source_dir)

    @temporary_cuts()
    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = cut_lineage(batch)
        touched = cut_lineage(batch.select("symbol").distinct())
        bars_plan.merge_daily_bars(spark, batch, out_dir, "daily_bars_stream", "year")
        clean = read_stored(spark, "daily_bars_stream", out_dir, SCHEMAS["daily_bars"], ["year"])
        history = clean.join(touched, "symbol", "left_semi")
        flags = bars_plan.panic_flags(bars_plan.with_returns(history))
        fresh = flags.select(*PANIC_COLUMNS, F.year("date").alias("year"))
        stored = read_stored(spark, "panic_days_stream", out_dir, fresh.schema, ["year"])
        deletes = None
        if stored is not None:
            known = stored.join(touched, "symbol", "left_semi")
            now, before = (rows.select(*PANIC_KEY, F.struct("ret", "volume_change", "panic_day").alias(name))
                           for rows, name in ((fresh, "now"), (known, "before")))
            # Both are read once; few flags differ.
            changed = cut_lineage(now.join(before, PANIC_KEY, "full").where(~F.col("now").eqNullSafe(F.col("before"))))
            deletes = changed.where("now is null").select(*PANIC_KEY)
            fresh = changed.where("now is not null").select(*PANIC_KEY, "now.*")
        merge_into(fresh, "panic_days_stream", PANIC_KEY, ["year"], out_dir, deletes=deletes)

    run_until_caught_up(stream, handle, _checkpoint_location(spark, "panic_days", checkpoint), "panic_days")
    table = read_stored(spark, "panic_days_stream", out_dir, PANIC_SCHEMA, ["year"])
    if table is None:
        return spark.createDataFrame([], PANIC_SCHEMA)
    return table.select(*PANIC_COLUMNS)


# ---------------------------------------------------------------- filings

def read_submission_stream(spark: SparkSession, root: str, files_per_batch: int | None = None) -> DataFrame:
    """Whole submission files under ``root`` (``<SYMBOL>/<FORM>/<ACCESSION>/<FILE>``) as they land."""
    reader = spark.readStream.option("recursiveFileLookup", "true")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return (reader.text(root, wholetext=True)
            .select(F.col("_metadata.file_path").alias("path"), F.col("value").alias("content")))


def maintain_filings(spark: SparkSession, root: str, out_dir: str | None = None,
                     checkpoint: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    """Parse submissions as they land and upsert the filing table by (symbol, accession_no).

    Files without a filed date or form line are upserted into the quarantine by
    path.  A file that arrives twice is merged twice to the same row.  Symbols share
    ``FILING_SHARDS`` partitions, so a batch rewrites few files however many it has.
    """
    stream = read_submission_stream(spark, root, files_per_batch)

    @temporary_cuts()
    def handle(batch: DataFrame, batch_id: int) -> None:
        # Every file is read and parsed once.
        parsed = cut_lineage(filings_plan.parse_submissions(batch))
        kept, bad = (rows.withColumn("shard", F.pmod(F.xxhash64("symbol"), F.lit(FILING_SHARDS)).cast("int"))
                     for rows in filings_plan.split_parsed(parsed))
        # A submission may land in several folders of one batch.
        kept = cut_lineage(kept.dropDuplicates(filings_plan.FILING_KEY))
        merge_into(kept, "filings_stream", ["shard", *filings_plan.FILING_KEY], ["shard"], out_dir)
        merge_into(bad, "filings_stream_quarantine", ["shard", "symbol", "path"], ["shard"], out_dir)

    run_until_caught_up(stream, handle, _checkpoint_location(spark, "filings", checkpoint), "filings")
    table = read_stored(spark, "filings_stream", out_dir, FILING_SCHEMA)
    if table is None:
        return spark.createDataFrame([], FILING_SCHEMA)
    return table.select(*filings_plan.FILING_COLUMNS)


# ---------------------------------------------------------------- spoofing summary

SUMMARY_COLUMNS = ["symbol", "session_date", "n_events", "threshold", "n_flagged"]


def maintain_spoofing_summary(spark: SparkSession, events_dir: str, snapshots_dir: str,
                              out_dir: str | None = None, checkpoint: str | None = None,
                              files_per_batch: int | None = None) -> DataFrame:
    """Keep per-session spoofing counts current while events and snapshots land.

    Both feeds are read as one stream (rows tagged by kind).  Each micro-batch
    upserts events and snapshots into stored tables keyed by (symbol,
    session_date, seq), then recomputes the summary of each touched session
    from the stored rows, so a late row is placed by ``seq``, never by arrival.
    """
    def reader(schema: str, path: str) -> DataFrame:
        r = spark.readStream.schema(schema)
        if files_per_batch:
            r = r.option("maxFilesPerTrigger", files_per_batch)
        return r.parquet(path)

    events = reader(SCHEMAS["order_messages"], events_dir)
    snaps = reader(SCHEMAS["book_snapshots"], snapshots_dir)
    event_struct = F.struct(*book_plan.EVENT_COLUMNS[3:])
    snap_struct = F.struct(*book_plan.SNAPSHOT_COLUMNS[3:])
    tagged = (events.select(F.lit("event").alias("kind"), *book_plan.EVENT_KEY, event_struct.alias("event"))
              .unionByName(snaps.select(F.lit("snapshot").alias("kind"), *book_plan.EVENT_KEY,
                                        snap_struct.alias("snapshot")), allowMissingColumns=True))

    @temporary_cuts()
    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = cut_lineage(batch)
        new_events = (batch.where(F.col("kind") == "event")
                      .select(*book_plan.EVENT_KEY, "event.*").dropDuplicates(book_plan.EVENT_KEY))
        new_snaps = (batch.where(F.col("kind") == "snapshot")
                     .select(*book_plan.EVENT_KEY, "snapshot.*").dropDuplicates(book_plan.EVENT_KEY))
        merge_into(new_events, "order_events_stream", book_plan.EVENT_KEY, ["session_date"], out_dir)
        merge_into(new_snaps, "book_snapshots_stream", book_plan.EVENT_KEY, ["session_date"], out_dir)
        stored = [read_stored(spark, "order_events_stream", out_dir, new_events.schema),
                  read_stored(spark, "book_snapshots_stream", out_dir, new_snaps.schema)]
        if any(rows is None for rows in stored):
            return
        touched = cut_lineage(batch.select(*book_plan.SERIES).distinct())
        dates = partitions_of(touched, ["session_date"])
        ev, sn = (in_partitions(rows, dates, ["session_date"]).join(touched, book_plan.SERIES, "left_semi")
                  for rows in stored)
        summary = cut_lineage(book_plan.spoofing_summary_frame(ev, sn))
        merge_into(summary, "spoofing_summary_stream", book_plan.SERIES, ["session_date"], out_dir)

    run_until_caught_up(tagged, handle, _checkpoint_location(spark, "spoofing", checkpoint), "spoofing")
    table = read_stored(spark, "spoofing_summary_stream", out_dir)
    if table is None:
        return spark.createDataFrame([], "symbol string, session_date date, n_events bigint, threshold double, "
                                         "n_flagged bigint")
    return table.select(*SUMMARY_COLUMNS)


