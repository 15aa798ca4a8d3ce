"""Keyword search in stored headlines through an index of letter trigrams.

A headline can hold a keyword only if it has every run of three characters that the keyword has.
The index lists the headlines of each such run, by month and in order of the run, so a search
reads the lists of the keyword's runs in the months asked for, and then only the headlines on all
of these lists.  New and corrected headlines are merged into the months they belong to.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlab.plans.news import HEADLINE_KEY, SEARCH_FROM, SEARCH_KEYWORD, SEARCH_TO, headlines, search_headlines
from marketlab.sources.sinks import merge_into, read_stored
from marketlab.sources.tables import read_table

HEADLINES, INDEX = "indexed_headlines", "headline_trigrams"
ROW_SCHEMA = "payload_id bigint, article_index int, date date, headline string, month date"
INDEX_SCHEMA = "payload_id bigint, article_index int, gram string, month date"


def _month(date: Column) -> Column:
    return F.trunc(date, "month")


def trigram_rows(heads: DataFrame) -> DataFrame:
    """``payload_id, article_index, month, gram`` for every distinct run of three characters, in lower case."""
    text = F.lower("headline")
    grams = F.transform(F.sequence(F.lit(1), F.char_length(text) - 2), lambda at: F.substring(text, at, F.lit(3)))
    return heads.where(F.char_length(text) >= 3).select(*HEADLINE_KEY, _month(F.col("date")).alias("month"), F.explode(F.array_distinct(grams)).alias("gram"))


def add_headlines(heads: DataFrame, out_dir: str | None = None) -> None:
    """Store headlines and index them; those with a known key take the place of the stored ones.

    A headline keeps its month: a correction may change its text, not its date.
    """
    rows = heads.select(*HEADLINE_KEY, "date", "headline", _month(F.col("date")).alias("month"))
    # A new text may be too short for the index, so the lists of its old text go by key.
    merge_into(trigram_rows(heads).select(*HEADLINE_KEY, "gram", "month"), INDEX, ["month", *HEADLINE_KEY], ["month"], out_dir,
               deletes=rows.where(F.char_length("headline") < 3).select("month", *HEADLINE_KEY), order=["gram"])
    merge_into(rows, HEADLINES, ["month", *HEADLINE_KEY], ["month"], out_dir)


def search_index(spark: SparkSession, keyword: str = SEARCH_KEYWORD, start: dt.date = SEARCH_FROM, end: dt.date = SEARCH_TO,
                 out_dir: str | None = None) -> DataFrame:
    """The stored headlines dated in [start, end] that contain ``keyword``, ignoring case.

    Keywords of fewer than three characters have no list; all headlines of these months are read for them.
    """
    months = F.col("month").between(_month(F.lit(start)), _month(F.lit(end)))
    stored = read_stored(spark, HEADLINES, out_dir, ROW_SCHEMA)
    rows = (stored if stored is not None else spark.createDataFrame([], ROW_SCHEMA)).where(months)
    grams = sorted({keyword.lower()[i:i + 3] for i in range(len(keyword.lower()) - 2)})
    if grams and stored is not None:
        lists = read_stored(spark, INDEX, out_dir, INDEX_SCHEMA)
        listed = (lists.where(months & F.col("gram").isin(grams)).groupBy("month", *HEADLINE_KEY).agg(F.count("*").alias("n"))
                  .where(F.col("n") == len(grams)).drop("n"))
        rows = rows.join(listed, ["month", *HEADLINE_KEY], "left_semi")
    return search_headlines(rows, keyword, start, end)


def indexed_news_search(spark: SparkSession, tables_dir: str, keyword: str = SEARCH_KEYWORD, start: dt.date = SEARCH_FROM,
                        end: dt.date = SEARCH_TO, out_dir: str | None = None) -> DataFrame:
    """Bring the index up to date with the stored responses, then search it."""
    add_headlines(headlines(read_table(spark, tables_dir, "news_payloads")), out_dir)
    return search_index(spark, keyword, start, end, out_dir)
