"""News jobs: flatten stored search responses into headlines, search, count and score them.

Stored responses (``news_payloads``) hold one JSON body per request.  Bodies
are parsed with a declared schema on the executors; each article becomes a row
``payload_id, article_index, query, date, headline``.  Sentiment is computed
with SQL expressions over token arrays and a broadcast word lexicon (a small,
fixed table), then averaged per day and joined to daily market moves to train a
forest that predicts negative-news days.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlab.functions.columns import flag
from marketlab.functions.sentiment import (AFTER_BUT, BEFORE_BUT, NEGATION_FACTOR, DEGREE_DOWN, DEGREE_UP,
                                           CAPS_STEP, degree_scalar, exclamation_boost, is_capitals, is_negation,
                                           mixed_case, normalise, tokens)
from marketlab.operators.metrics import classification_report
from marketlab.operators.split import with_split
from marketlab.plans.bars import panic_days_frame
from marketlab.session import cut_lineage, temporary_cuts
from marketlab.sources.sinks import store_table
from marketlab.sources.tables import read_table

ARTICLE_SCHEMA = ("articles array<struct<url:string,title:string,seendate:string,domain:string,"
                  "language:string,sourcecountry:string>>")
HEADLINE_KEY = ["payload_id", "article_index"]
HEADLINE_COLUMNS = ["payload_id", "article_index", "query", "date", "headline"]
SEENDATE_PATTERN = r"^\d{8}T\d{6}Z$"
NEGATIVE_DAY = -0.2
FARTHEST = 1e300
SEARCH_KEYWORD = "market"
SEARCH_FROM = dt.date(2028, 1, 1)
SEARCH_TO = dt.date(2031, 12, 31)


# ---------------------------------------------------------------- parsing

def split_payloads(payloads: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(headline rows, quarantined payloads with ``reason``).

    A payload is usable when its status is 200 and its body is a JSON object;
    an object without an ``articles`` list simply has no headlines.  Repeated
    payloads (same ``payload_id``) count once.
    """
    distinct = payloads.dropDuplicates(["payload_id"])
    # Inside an array and inside an object, text after the body is a syntax error.
    in_array = F.json_array_length(F.concat(F.lit("["), F.col("body"), F.lit("]")))
    in_object = F.json_object_keys(F.concat(F.lit('{"v":'), F.col("body"), F.lit("}")))
    is_object = F.coalesce(F.json_object_keys(F.col("body")).isNotNull() & (in_array == 1) & (F.size(in_object) == 1), F.lit(False))
    reason = (F.when(F.col("status") != 200, F.lit("status"))
              .when(~is_object, F.lit("unparseable")))
    checked = distinct.withColumn("reason", reason)
    bad = checked.where(F.col("reason").isNotNull()).select("payload_id", "query", "status", "fetched_at", "body", "reason")
    good = checked.where(F.col("reason").isNull())
    return headlines_from_payloads(good), bad


def headlines_from_payloads(good: DataFrame) -> DataFrame:
    """One row per article with a well-formed ``seendate``; ``article_index`` is its list position."""
    parsed = good.select("payload_id", "query", F.from_json("body", ARTICLE_SCHEMA)["articles"].alias("a"))
    articles = parsed.select("payload_id", "query", F.posexplode("a").alias("article_index", "art"))
    seen = F.col("art.seendate")
    when = F.try_to_timestamp(F.when(seen.rlike(SEENDATE_PATTERN), seen), F.lit("yyyyMMdd'T'HHmmss'Z'"))
    ok = when.isNotNull()
    return (articles.where(ok)
            .select("payload_id", F.col("article_index").cast("int"), "query",
                    F.try_to_date(F.substring(seen, 1, 8), "yyyyMMdd").alias("date"),
                    F.coalesce(F.col("art.title"), F.lit("")).alias("headline")))


def headlines(payloads: DataFrame) -> DataFrame:
    return split_payloads(payloads)[0]


def _headlines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return headlines(read_table(spark, tables_dir, "news_payloads"))


def news_headlines(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Flatten stored responses into the headline table; quarantine failed or unparseable ones."""
    good, bad = split_payloads(read_table(spark, tables_dir, "news_payloads"))
    store_table(bad, "news_payloads_quarantine", None, out_dir)
    return store_table(good.select(*HEADLINE_COLUMNS), "headlines", None, out_dir).select(*HEADLINE_COLUMNS)


def search_headlines(heads: DataFrame, keyword: str = SEARCH_KEYWORD, start: dt.date = SEARCH_FROM,
                     end: dt.date = SEARCH_TO) -> DataFrame:
    """Headlines dated in [start, end] that contain ``keyword``, ignoring case."""
    hit = F.lower(F.col("headline")).contains(keyword.lower()) if keyword else F.lit(True)
    return (heads.where(F.col("date").between(F.lit(start), F.lit(end)) & hit)
            .select("payload_id", "article_index", "date", "headline"))


def news_search(spark: SparkSession, tables_dir: str, keyword: str = SEARCH_KEYWORD,
                start: dt.date = SEARCH_FROM, end: dt.date = SEARCH_TO) -> DataFrame:
    """Find headlines mentioning a keyword within a range of days."""
    return search_headlines(_headlines(spark, tables_dir), keyword, start, end)


def news_volume_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Headlines, requests and empty headlines per search keyword and day."""
    blank = F.regexp_replace(F.col("headline"), r"^\s+|\s+$", "") == ""
    return (_headlines(spark, tables_dir).groupBy("query", "date")
            .agg(F.count(F.lit(1)).alias("n_headlines"), F.count_distinct("payload_id").alias("n_payloads"),
                 F.count_if(blank).alias("n_empty")))


def words_on_panic_days(heads: DataFrame, flagged: DataFrame) -> DataFrame:
    """How much panic selling there was on the days whose headlines used a word.

    ``flagged`` has ``date`` and ``panic_day`` per stock.  ``lift`` compares the word's days with all
    days that have headlines; it is null if those had no panic selling.
    """
    share = flagged.groupBy("date").agg(F.avg(F.col("panic_day")).alias("share"))
    dated = heads.join(share, "date")
    usual = dated.select("date", "share").distinct().agg(F.avg("share")).first()[0]
    words = F.array_distinct(F.transform(F.regexp_extract_all("headline", F.lit(r"\p{L}+"), F.lit(0)), F.lower))
    return (dated.select("date", "share", F.explode(words).alias("word"))
            .groupBy("word", "date").agg(F.count("*").alias("n"), F.first("share").alias("share"))
            .groupBy("word").agg(F.sum("n").alias("n_headlines"), F.count("*").alias("n_days"), F.avg("share").alias("panic_share"))
            .withColumn("lift", F.col("panic_share") / F.lit(usual or None).cast("double")))


def panic_search_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every headline word with the panic selling of its days, to find better search keywords."""
    return words_on_panic_days(_headlines(spark, tables_dir), panic_days_frame(read_table(spark, tables_dir, "daily_bars")))


# ---------------------------------------------------------------- sentiment

def score_headlines(heads: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Add ``sentiment`` in [-1, 1] to every headline (0 for a headline with no scored word).

    Tokens are exploded with their three predecessors, matched to the
    broadcast lexicon, adjusted by the rules in
    :mod:`marketlab.functions.sentiment`, and summed per headline.
    """
    toks = tokens(F.col("headline"))
    lowered = F.transform(toks, F.lower)
    prepared = heads.select(
        *HEADLINE_COLUMNS,
        toks.alias("__toks"),
        mixed_case(toks).alias("__mixed"),
        (F.array_position(lowered, "but") - 1).alias("__but"),
        exclamation_boost(F.col("headline")).alias("__excl"))
    per_token = F.transform("__toks", lambda t, i: F.struct(
        t.alias("tok"), i.alias("pos"),
        F.get(F.col("__toks"), i - 1).alias("p1"),
        F.get(F.col("__toks"), i - 2).alias("p2"),
        F.get(F.col("__toks"), i - 3).alias("p3")))
    carried = ["query", "date", "headline", "__mixed", "__but", "__excl"]
    exploded = (prepared.select(*HEADLINE_KEY, *carried, F.explode_outer(per_token).alias("t"))
                .select(*HEADLINE_KEY, *carried, "t.*"))
    lex = F.broadcast(lexicon.select(F.col("token").alias("__lt"), F.col("valence").alias("__v")))
    joined = exploded.join(lex, F.lower(F.col("tok")) == F.col("__lt"), "left")
    low = F.lower(F.col("tok"))
    degree_word = low.isin(*DEGREE_UP) | low.isin(*DEGREE_DOWN)
    v = F.when(~degree_word, F.col("__v"))
    caps = F.col("__mixed")
    v = F.when(caps & is_capitals(F.col("tok")),
               v + F.when(v > 0, F.lit(CAPS_STEP)).otherwise(F.lit(-CAPS_STEP))).otherwise(v)
    v = (v + degree_scalar(F.col("p1"), v, caps) + F.lit(0.95) * degree_scalar(F.col("p2"), v, caps)
         + F.lit(0.9) * degree_scalar(F.col("p3"), v, caps))
    n_neg = sum((F.coalesce(is_negation(F.lower(F.col(p))), F.lit(False)).cast("int") for p in ("p1", "p2", "p3")),
                F.lit(0))
    v = v * F.pow(F.lit(NEGATION_FACTOR), n_neg)
    but = F.col("__but")
    v = v * (F.when(but < 0, F.lit(1.0)).when(F.col("pos") < but, F.lit(BEFORE_BUT))
             .when(F.col("pos") > but, F.lit(AFTER_BUT)).otherwise(F.lit(1.0)))
    sums = (joined.select(*HEADLINE_KEY, "query", "date", "headline", "__excl", v.alias("__val"))
            .groupBy(*HEADLINE_COLUMNS, "__excl")
            .agg(F.coalesce(F.sum("__val"), F.lit(0.0)).alias("__s")))
    s = F.col("__s")
    total = (F.when(s > 0, s + F.col("__excl")).when(s < 0, s - F.col("__excl")).otherwise(s))
    return sums.select(*HEADLINE_COLUMNS, normalise(total).alias("sentiment"))


def headline_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sentiment score of every headline."""
    return score_headlines(_headlines(spark, tables_dir), read_table(spark, tables_dir, "lexicon"))


def daily_sentiment(scored: DataFrame, threshold: float = NEGATIVE_DAY) -> DataFrame:
    """Per day: headlines, mean sentiment and ``negative_news`` (mean below ``threshold``)."""
    return (scored.groupBy("date")
            .agg(F.count(F.lit(1)).alias("n_headlines"), F.avg("sentiment").alias("avg_sentiment"))
            .withColumn("negative_news", flag(F.col("avg_sentiment") < F.lit(threshold))))


def daily_news_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean headline sentiment per day and the negative-news flag."""
    return daily_sentiment(headline_sentiment(spark, tables_dir))


# ---------------------------------------------------------------- panic and news model

def panic_news_features(bars: DataFrame, daily: DataFrame) -> DataFrame:
    """Panic-day rows (return, volume change) joined with that day's negative-news flag.

    Changes from zero are infinite; trees only need an order, so they become ``FARTHEST``.
    """
    bounded = {c: F.least(F.greatest(F.col(c), F.lit(-FARTHEST)), F.lit(FARTHEST)) for c in ("ret", "volume_change")}
    return panic_days_frame(bars).withColumns(bounded).join(daily.select("date", "negative_news"), "date", "inner")


def returns_by_news_flag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each panic-day row beside the sentiment and negative-news flag of its date."""
    daily = daily_news_sentiment(spark, tables_dir).select("date", "avg_sentiment", "negative_news")
    return panic_days_frame(read_table(spark, tables_dir, "daily_bars")).join(daily, "date").select(
        "symbol", "date", "ret", "volume_change", "panic_day", "avg_sentiment", "negative_news")


def market_days(stock_days: DataFrame, news_days: DataFrame) -> DataFrame:
    """Per date with stock days: how many fell in panic, the mean finite return, and the day's news."""
    infinite = F.abs("ret") == F.lit(float("inf"))
    days = stock_days.groupBy("date").agg(
        F.count(F.lit(1)).alias("n_symbols"), F.sum("panic_day").cast("long").alias("n_panic"),
        F.avg(F.when(~infinite & ~F.isnan("ret"), F.col("ret"))).alias("mean_ret"))
    return days.join(news_days, "date", "left").select(
        "date", "n_symbols", "n_panic", (F.col("n_panic") / F.col("n_symbols")).alias("panic_share"), "mean_ret",
        F.coalesce("n_headlines", F.lit(0)).cast("long").alias("n_headlines"), "avg_sentiment", "negative_news")


def market_news_days(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per trading day: how widely stocks sold off in panic and how negative the news was."""
    days = market_days(panic_days_frame(read_table(spark, tables_dir, "daily_bars")),
                       daily_news_sentiment(spark, tables_dir))
    return store_table(days, "market_news_days", None, out_dir)


@temporary_cuts()
def panic_news_model(spark: SparkSession, tables_dir: str, test_fraction: float = 0.2, seed: int = 42,
                     trees: int = 100, max_depth: int = 10, out_dir: str | None = None) -> DataFrame:
    """Predict negative-news days from return and volume change; return the per-class report.

    Trees grow to ``max_depth`` levels.
    """
    daily = daily_news_sentiment(spark, tables_dir)
    rows = panic_news_features(read_table(spark, tables_dir, "daily_bars"), daily)
    rows = rows.withColumn("__id", F.concat_ws("|", F.col("symbol"), F.col("date").cast("string")))
    split = cut_lineage(with_split(cut_lineage(rows), "__id", test_fraction, seed))
    assembler = VectorAssembler(inputCols=["ret", "volume_change"], outputCol="features")
    train = assembler.transform(split.where(F.col("split") == "train"))
    test = assembler.transform(split.where(F.col("split") == "test"))
    forest = RandomForestClassifier(featuresCol="features", labelCol="label", numTrees=trees, seed=seed,
                                    maxDepth=max_depth, featureSubsetStrategy="sqrt")
    model = forest.fit(train.withColumn("label", F.col("negative_news").cast("double")))
    predictions = (model.transform(test)
                   .select("symbol", "date", F.col("negative_news").alias("label"),
                           F.col("prediction").cast("int").alias("prediction")))
    stored = store_table(predictions, "panic_news_predictions", None, out_dir)
    return classification_report(stored)
