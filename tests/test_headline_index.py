"""Searches through the trigram index give the rows of a plain search, also after merges."""

import datetime as dt

import pytest

from marketlab.plans.headline_index import add_headlines, indexed_news_search, search_index
from marketlab.plans.news import headlines, search_headlines
from marketlab.sources.tables import read_table

SCHEMA = "payload_id long, article_index int, date date, headline string"


def found(rows):
    return sorted(tuple(r) for r in rows.collect())


def test_merged_headlines_are_found_by_their_new_text(spark, out_dir):
    # Made-up headlines.
    day = lambda m, d: dt.date(2030, m, d)
    first = [(1, 0, day(1, 5), "Markets fall"), (1, 1, day(1, 31), "ÉCLAT of the market"), (2, 0, day(2, 1), "marke t"), (3, 0, day(3, 9), ""), (4, 0, day(3, 9), "market")]
    second = [(1, 0, day(1, 5), "Bonds rise"), (4, 0, day(3, 9), "ma"), (5, 0, day(4, 2), "aaaa market aaaa")]
    assert found(search_index(spark, "market", out_dir=out_dir)) == []
    add_headlines(spark.createDataFrame(first, SCHEMA), out_dir)
    assert [r[:2] for r in found(search_index(spark, "MARKET", out_dir=out_dir))] == [(1, 0), (1, 1), (4, 0)]
    add_headlines(spark.createDataFrame(second, SCHEMA), out_dir)
    now = spark.createDataFrame([r for r in first if r[:2] not in {s[:2] for s in second}] + second, SCHEMA)
    for keyword in ("market", "Éclat", "rise", "fall", "aaaaa", "a", "ma", "", "zzz", "t of"):
        assert found(search_index(spark, keyword, day(1, 10), day(4, 2), out_dir)) == found(search_headlines(now, keyword, day(1, 10), day(4, 2))), keyword


@pytest.mark.parametrize("keyword", ["market", "on"])
def test_stored_responses(spark, odd, out_dir, keyword):
    expected = search_headlines(headlines(read_table(spark, odd, "news_payloads")), keyword)
    assert found(indexed_news_search(spark, odd, keyword, out_dir=out_dir)) == found(expected)
