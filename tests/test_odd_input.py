"""Single bad rows and unusual tables: a job skips them and goes on.  All rows are made up."""

import datetime as dt
import json
import math
import os
import random
import tracemalloc

import pyarrow as pa
from pyspark.sql import functions as F

from marketlab.functions.sentiment import is_negation
from marketlab.operators.kmeans import grouped_kmeans
from marketlab.operators.silhouette import _chunk_scores, euclidean_silhouettes
from marketlab.plans import bars, filings, news, orderbook
from marketlab.sources.sinks import read_stored, store_table
from marketlab.streaming import incremental

BARS = "symbol string, date date, close double, adj_close double, volume long"


def test_clean_bars_and_tickers_of_digits(spark, out_dir):
    tables = os.path.join(out_dir, "tables")
    rows = [("0700", dt.date(2030, 1, d), 1.0 + d, 1.0, 10) for d in (1, 2, 3)]
    spark.createDataFrame(rows, BARS).write.parquet(f"{tables}/daily_bars.parquet")
    got = bars.load_daily_bars(spark, tables, out_dir)
    assert {r.symbol for r in got.collect()} == {"0700"} and got.count() == 3
    assert read_stored(spark, "daily_bars_quarantine", out_dir, BARS).count() == 0


def test_empty_partitioned_table_keeps_its_schema(spark, out_dir):
    empty = spark.createDataFrame([], BARS)
    assert sorted(store_table(empty, "none", ["symbol"], out_dir).dtypes) == sorted(empty.dtypes)


def test_short_paths_are_skipped(spark):
    text = "FILED AS OF DATE:\t20300105\nFORM TYPE:\t10-Q\n"
    docs = spark.createDataFrame([("full-submission.txt", text), ("x/full-submission.txt", text),
                                  ("submissions/AAAA/10-Q/0001/full-submission.txt", text)], "path string, content string")
    assert [r.symbol for r in filings.kept_filings(docs).collect()] == ["AAAA"]


def payloads(spark, bodies):
    return spark.createDataFrame([(i, "q", dt.datetime(2030, 1, 1), 200, b) for i, b in enumerate(bodies)],
                                 "payload_id long, query string, fetched_at timestamp, status int, body string")


def test_impossible_dates_and_stray_text(spark):
    article = lambda seen: json.dumps({"articles": [{"seendate": seen, "title": "t"}]})
    good = article("20300105T000000Z")
    bodies = [good, article("20301345T000000Z"), article("20300230T250000Z"), good + " more", good + "}", good + "]", "[]", "", "{}"]
    heads, bad = news.split_payloads(payloads(spark, bodies))
    assert [(r.payload_id, r.date) for r in heads.collect()] == [(0, dt.date(2030, 1, 5))]
    assert {r.payload_id: r.body for r in bad.collect()} == {i: bodies[i] for i in (3, 4, 5, 6, 7)}


def test_curly_apostrophes_negate(spark):
    words = spark.createDataFrame([("didn’t",), ("didn't",), ("did",)], "w string")
    assert [r.n for r in words.select(is_negation(F.col("w")).alias("n")).collect()] == [True, True, False]


def test_infinite_changes_stay_in_the_model(spark):
    rows = [("A", dt.date(2030, 1, 1), 2.0, 2.0, 0), ("A", dt.date(2030, 1, 2), 1.0, 1.0, 5), ("A", dt.date(2030, 1, 3), 1.0, 1.0, 6)]
    daily = spark.createDataFrame([(dt.date(2030, 1, d), 1) for d in (1, 2, 3)], "date date, negative_news int")
    got = {r.date.day: r.volume_change for r in news.panic_news_features(spark.createDataFrame(rows, BARS), daily).collect()}
    assert got[2] == news.FARTHEST and math.isclose(got[3], 0.2)


def test_first_batch_of_restated_bars_only(spark, out_dir):
    source = os.path.join(out_dir, "source")
    day = dt.date(2030, 1, 1)
    spark.createDataFrame([("0001", day, 1.0, 1.0, 1), ("0001", day, 2.0, 2.0, 1)], BARS).write.parquet(source)
    run = lambda: incremental.maintain_panic_days(spark, source, os.path.join(out_dir, "t"), os.path.join(out_dir, "c"), 1)
    assert run().count() == 0
    spark.createDataFrame([("0001", dt.date(2030, 2, d), float(d), 1.0, d) for d in (1, 2)], BARS).coalesce(1).write.mode("append").parquet(source)
    assert [(r.symbol, r.date.day) for r in run().collect()] == [("0001", 2)]


def test_many_symbols_share_the_partitions_of_streamed_flags(spark, out_dir):
    source, tables = os.path.join(out_dir, "source"), os.path.join(out_dir, "t")
    rows = [(f"S{i}", dt.date(2030, 1, d), 10.0 - d, 1.0, d) for i in range(20) for d in (1, 2)]
    spark.createDataFrame(rows, BARS).write.parquet(source)
    got = incremental.maintain_panic_days(spark, source, tables, os.path.join(out_dir, "c"))
    assert {(r.symbol, r.date.day, r.panic_day) for r in got.collect()} == {(f"S{i}", 2, 1) for i in range(20)}
    for name in os.listdir(tables):
        assert {f for f in os.listdir(os.path.join(tables, name)) if "=" in f} <= {"year=2030"}


def test_filing_twice_in_one_batch(spark, out_dir):
    for folder in ("a", "b"):
        path = os.path.join(out_dir, "files", folder, "0005", "10-Q", "77")
        os.makedirs(path)
        with open(os.path.join(path, "full-submission.txt"), "w") as f:
            f.write("FILED AS OF DATE:\t20300105\nFORM TYPE:\t10-Q\n")
    got = incremental.maintain_filings(spark, os.path.join(out_dir, "files"), os.path.join(out_dir, "t"), os.path.join(out_dir, "c"))
    assert [(r.symbol, r.accession_no) for r in got.collect()] == [("0005", "77")]


def clustered(n, seed):
    random.seed(seed)
    return [("s", i, i % 3 if i else 5, random.gauss(i % 3 * 2, 1), random.gauss(0, 1)) for i in range(n)]


def test_euclidean_silhouette(spark):
    rows = clustered(400, 1)
    def score(row):
        by = {}
        for other in rows:
            if other is not row:
                by.setdefault(other[2], []).append(math.dist(row[3:], other[3:]))
        if row[2] not in by:
            return 0.0
        a, b = sum(by[row[2]]) / len(by[row[2]]), min(sum(v) / len(v) for c, v in by.items() if c != row[2])
        return (b - a) / max(a, b)
    exact = sum(map(score, rows)) / len(rows)
    frame = spark.createDataFrame(rows + [("one", i, 0, 1.0, float(i)) for i in range(3)], "g string, id long, cluster int, x double, y double")
    whole = {r.g: r for r in euclidean_silhouettes(frame, ["g"], ["x", "y"], chunk_rows=50).collect()}
    assert math.isclose(whole["s"].silhouette, exact, abs_tol=1e-9) and whole["s"].n_rows == 400 and whole["one"].silhouette is None
    part = {r.g: r for r in euclidean_silhouettes(frame, ["g"], ["x", "y"], references=60).collect()}
    assert abs(part["s"].silhouette - exact) < 0.03


def test_large_chunks_of_points_are_scored_in_little_memory():
    rows = clustered(20_000, 5)
    points = pa.table({"g": [r[0] for r in rows], "cluster": [r[2] for r in rows], "x": [r[3] for r in rows], "y": [r[4] for r in rows]})
    known = {c: [list(r[3:]) for r in rows if r[2] == c][:1500] for c in range(3)}
    references = pa.table({"cluster": list(known), "size": [7000] * 3, "x": list(known.values())})
    tracemalloc.start()
    got = _chunk_scores(["g"], ["x", "y"])(points, references).to_pylist()
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert got[0]["n"] == 20_000 and got[0]["clusters"] == 3 and peak < 150e6


def test_groups_need_different_numbers_of_passes(spark):
    random.seed(3)
    rows = [("quick", i, float(i % 3 * 100)) for i in range(30)] + [("slow", i, random.random()) for i in range(900)]
    found = grouped_kmeans(spark.createDataFrame(rows, "g string, id long, x double"), ["g"], ["x"]).assigned.collect()
    assert len(found) == len(rows)
    for g in ("quick", "slow"):
        means = {}
        for r in found:
            if r.g == g:
                means.setdefault(r.cluster, []).append(r.x)
        means = {c: sum(v) / len(v) for c, v in means.items()}
        assert all(abs(r.x - means[r.cluster]) <= min(abs(r.x - m) for m in means.values()) + 1e-12 for r in found if r.g == g)


def test_dealing_a_group_into_parts_changes_no_cluster(spark):
    random.seed(4)
    points = spark.createDataFrame([("g", i, random.random(), random.random()) for i in range(300)],
                                   "g string, id long, x double, y double")
    whole, parts = ({r.id: r.cluster for r in grouped_kmeans(points, ["g"], ["x", "y"], id_cols=["id"], order_by=["x", "y"],
                                                             part_rows=n).assigned.collect()} for n in (1000, 7))
    assert len(whole) == 300 and whole == parts


def test_regime_correlation_and_quotes(spark):
    rows = [("S", dt.date(2031, 1, 1), c, n, bid, 10) for c, n, bid in ((2, 1, 0), (2, 1, 5), (0, 4, 10), (1, 9, 10))]
    frame = spark.createDataFrame(rows, "symbol string, session_date date, cluster int, cancellation_count long, bid_price_1 long, ask_price_1 long")
    assert math.isclose(orderbook.cluster_count_correlation(frame).first().r, 0.991457, abs_tol=1e-6)
    got = {(r.cluster, r.bin_bid, r.bin_ask, r.bid_from, r.n) for r in orderbook.quotes_by_cluster(frame).collect()}
    assert got == {(2, 0, 0, 0.0, 1), (2, 5, 0, 5.0, 1), (0, 9, 0, 9.0, 1), (1, 9, 0, 9.0, 1)}
