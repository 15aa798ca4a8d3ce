"""Operators on small rows built here, with odd cases, checked against direct calculations."""

import datetime as dt
import math
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from marketlab.operators.metrics import classification_report
from marketlab.operators.positional import previous_value, rolling_sum, with_ordinal
from marketlab.operators.quantiles import approx_quantiles, exact_quantiles
from marketlab.operators.silhouette import mean_silhouettes
from marketlab.operators.split import with_split
from marketlab.operators.stats import correlation_matrix, describe_columns, standardize
from marketlab.operators.kmeans import grouped_kmeans
from marketlab.plans import bars, orderbook, portfolio
from marketlab.sources.tables import read_table


def test_exact_quantile_interpolates(spark):
    df = spark.createDataFrame([("a", v) for v in [0, 1, 2, 3, 2, 1]] + [("b", 7)], "k string, v long")
    out = {r["k"]: r["q"] for r in exact_quantiles(df, ["k"], "v", {"q": 0.95}).collect()}
    assert out["a"] == pytest.approx(2.75)
    assert out["b"] == 7.0


def test_quartiles_match_linear_interpolation(spark):
    df = spark.createDataFrame([("w", float(v)) for v in [1, 2, 3, 4]], "w string, x double")
    row = describe_columns(df, ["w"], ["x"]).collect()[0]
    assert (row["p25"], row["p50"], row["p75"]) == pytest.approx((1.75, 2.5, 3.25))
    assert row["sd"] == pytest.approx(math.sqrt(5 / 3))


def test_approx_quantile_is_a_present_value(spark):
    values = [float(i % 97) for i in range(1000)]
    df = spark.createDataFrame([("g", v) for v in values], "g string, v double")
    q = approx_quantiles(df, ["g"], "v", {"q": 0.95}, accuracy=1000).collect()[0]["q"]
    assert q in set(values)
    share = sum(v <= q for v in values) / len(values)
    assert 0.94 <= share <= 0.96


@pytest.mark.parametrize("bucket", [3, 5, 64])
def test_rolling_sum_and_lag_match_plain_windows(spark, bucket):
    rnd = random.Random(7)
    rows = []
    for key in ("A", "B"):
        seqs = rnd.sample(range(1000), 40 if key == "A" else 7)
        rows += [(key, s, rnd.randint(0, 1)) for s in seqs]
    df = spark.createDataFrame(rows, "k string, seq long, flag int")
    numbered = with_ordinal(df, ["k"], "seq", "ord", bucket_size=bucket)
    summed = rolling_sum(numbered, ["k"], "ord", "flag", 3, "roll", bucket_size=bucket)
    lagged = previous_value(summed, ["k"], "ord", "flag", "prev", bucket_size=bucket)
    w = Window.partitionBy("k").orderBy("seq")
    expected = (df.withColumn("ord", F.row_number().over(w) - 1)
                .withColumn("roll", F.sum("flag").over(w.rowsBetween(-2, 0)))
                .withColumn("prev", F.lag("flag").over(w)))
    got = sorted(tuple(r) for r in lagged.select("k", "seq", "ord", "roll", "prev").collect())
    want = sorted(tuple(r) for r in expected.select("k", "seq", "ord", "roll", "prev").collect())
    assert got == want


def test_previous_values_cross_buckets_and_gaps(spark):
    rows = [("a", 1, 10), ("a", 2, None), ("a", 9, 30), ("a", 25, 40), ("a", 26, 50), ("b", 25, 7)]
    df = spark.createDataFrame(rows, "k string, seq long, v long")
    got = {(r["k"], r["seq"]): r["prev"] for r in previous_value(df, ["k"], "seq", "v", "prev", bucket_size=3).collect()}
    assert got == {("a", 1): None, ("a", 2): 10, ("a", 9): None, ("a", 25): 30, ("a", 26): 40, ("b", 25): None}


def test_deep_book_levels_are_read_but_never_shuffled(spark, odd):
    tables = [read_table(spark, odd, name) for name in ("order_messages", "book_snapshots")]
    plan = orderbook.narrow_aligned(*tables)._jdf.queryExecution().optimizedPlan().toString()
    shuffled = [line for line in plan.splitlines() if "Aggregate" in line or "Join" in line]
    assert "ask_price_10" in plan and shuffled and not any("ask_price_10" in line for line in shuffled)


def test_panic_example_and_zero_volume(spark):
    # Made-up bars: closes 100, 97, 97, 94 with volumes 1000, 1200, 0, 500.
    rows = [("XX", dt.date(2030, 1, d), c, c, v) for d, c, v in
            [(1, 100.0, 1000), (2, 97.0, 1200), (3, 97.0, 0), (4, 94.0, 500)]]
    rows.append(("YY", dt.date(2030, 1, 1), 10.0, 10.0, 5))
    rows.append(("YY", dt.date(2030, 1, 2), 11.0, 11.0, 5))
    rows.append(("YY", dt.date(2030, 1, 2), 12.0, 12.0, 5))  # a restated bar
    df = spark.createDataFrame(rows, "symbol string, date date, close double, adj_close double, volume bigint")
    got = sorted((r["symbol"], r["date"].day, r["panic_day"], r["volume_change"])
                 for r in bars.panic_days_frame(df).collect())
    assert [g[2] for g in got if g[0] == "XX"] == [1, 0, 1]
    assert [g[3] for g in got if g[0] == "XX"][2] == math.inf
    assert [g for g in got if g[0] == "YY"] == []


def test_classification_report_example(spark):
    df = spark.createDataFrame(list(zip([1, 1, 0, 0, 0], [1, 0, 0, 0, 1])), "label int, prediction int")
    rows = {r["metric_row"]: r for r in classification_report(df).collect()}
    assert rows["0"]["f1"] == pytest.approx(2 / 3)
    assert rows["1"]["f1"] == pytest.approx(0.5)
    assert rows["accuracy"]["f1"] == pytest.approx(0.6)
    assert rows["accuracy"]["precision"] is None
    assert rows["macro avg"]["support"] == 5


def test_classification_report_zero_division(spark):
    df = spark.createDataFrame([(0, 0), (0, 0)], "label int, prediction int")
    rows = {r["metric_row"]: r for r in classification_report(df).collect()}
    assert rows["1"]["precision"] == 0.0 and rows["1"]["f1"] == 0.0 and rows["1"]["support"] == 0


def test_standardize_population_deviation(spark):
    df = spark.createDataFrame([(i, float(v), 3.0) for i, v in enumerate([0, 1, 4, 5])], "id int, x double, c double")
    out = sorted(standardize(df, [], ["x", "c"], suffix="_z").select("id", "x_z", "c_z").collect())
    assert out[0]["x_z"] == pytest.approx(-2.5 / 2.0615528)
    assert all(r["c_z"] == 0.0 for r in out)


def test_correlation_of_constant_is_null(spark):
    df = spark.createDataFrame([("g", 1.0, 2.0, float(i)) for i in range(5)], "g string, a double, b double, c double")
    rows = {(r["col_a"], r["col_b"]): r["r"] for r in correlation_matrix(df, ["g"], ["a", "b", "c"]).collect()}
    assert rows[("a", "c")] is None and rows[("c", "c")] == pytest.approx(1.0)


def test_large_move_example(spark):
    # Made-up session: nine best bids of 100, then 110.
    n = 10
    bids = [100] * 9 + [110]
    msgs = spark.createDataFrame(
        [("ABCD", dt.date(2031, 1, 2), i, 34200.0 + i, 1, i + 1, 10, 100, 1, dt.datetime(2031, 1, 2, 9, 30))
         for i in range(n)], ", ".join(f"{c} {t}" for c, t in zip(
            orderbook.EVENT_COLUMNS,
            ["string", "date", "bigint", "double", "int", "bigint", "bigint", "bigint", "int", "timestamp"])))
    levels = [c for c in orderbook.SNAPSHOT_COLUMNS[3:]]
    snaps = spark.createDataFrame(
        [("ABCD", dt.date(2031, 1, 2), i, *[bids[i] if c == "bid_price_1" else 5 for c in levels]) for i in range(n)],
        ", ".join(["symbol string", "session_date date", "seq bigint"] + [f"{c} bigint" for c in levels]))
    out = sorted(orderbook.large_price_moves_frame(msgs, snaps).collect(), key=lambda r: r["seq"])
    assert out[-1]["bid_sd"] == pytest.approx(3.162278, rel=1e-6)
    assert [r["large_price_movement"] for r in out] == [0] * 9 + [1]


def test_best_portfolios_example(spark):
    mu = [0.10, 0.20, 0.15, 0.05]
    cov = [[.05, .01, 0, 0], [.01, .06, .02, .01], [0, .02, .05, .02], [0, .01, .02, .04]]
    assets = spark.createDataFrame([(1, i, m) for i, m in enumerate(mu)], "problem_id long, i int, mu double")
    cells = spark.createDataFrame([(1, i, j, float(cov[i][j])) for i in range(4) for j in range(4)],
                                  "problem_id long, i int, j int, cov double")
    top = portfolio.top_masks(portfolio.scored_masks(assets, cells), 3)
    got = [(r["bits"], round(r["cost"], 6)) for r in
           top.select("rank", portfolio.mask_bits(F.col("mask"), F.col("n")).alias("bits"), "cost")
           .orderBy("rank").collect()]
    assert got == [("1110", -0.23), ("0110", -0.2), ("1111", -0.18)]


def test_portfolio_validation_statuses(spark):
    assets = spark.createDataFrame([(1, 0, .1), (1, 1, .2), (2, 0, .1), (2, 2, .1), (3, 0, .1), (3, 1, .1),
                                    (4, 0, .1), (4, 1, .1)], "problem_id long, i int, mu double")
    full = [(i, j) for i in range(2) for j in range(2)]
    cells = ([(1, i, j, 0.01) for i, j in full] + [(3, 0, 0, .01), (3, 0, 1, .01), (3, 1, 1, .01)]
             + [(4, i, j, 0.01 if (i, j) != (0, 1) else 0.02) for i, j in full] + [(5, 0, 0, .01)])
    cov = spark.createDataFrame(cells, "problem_id long, i int, j int, cov double")
    got = {r["problem_id"]: r["status"] for r in portfolio.problem_status(assets, cov).collect()}
    assert got == {1: "ok", 2: "bad_assets", 3: "missing_cell", 4: "asymmetric", 5: "bad_assets"}


@pytest.mark.parametrize("parts", [1, 5])
def test_split_is_exact_and_stable(spark, parts):
    df = spark.range(0, 1001).withColumnRenamed("id", "row_id").repartition(parts)
    out = with_split(df, "row_id", 0.3, seed=42)
    test_ids = sorted(r["row_id"] for r in out.where("split = 'test'").collect())
    assert len(test_ids) == math.ceil(1001 * 0.3)
    again = with_split(spark.range(0, 1001).withColumnRenamed("id", "row_id").repartition(3), "row_id", 0.3, 42)
    assert test_ids == sorted(r["row_id"] for r in again.where("split = 'test'").collect())
    assert out.count() == 1001


def test_kmeans_recovers_planted_groups(spark):
    rnd = random.Random(3)
    rows = []
    for g in ("s1", "s2"):
        for c, (cx, cy) in enumerate([(0, 0), (10, 10), (0, 10)]):
            rows += [(g, f"{g}-{c}-{i}", cx + rnd.gauss(0, .5), cy + rnd.gauss(0, .5), c) for i in range(30)]
    df = spark.createDataFrame(rows, "g string, id string, x double, y double, truth int")
    fit = grouped_kmeans(df, ["g"], ["x", "y"], k=3, seed=42, id_cols=["id"])
    pairs = fit.assigned.groupBy("g", "truth").agg(F.count_distinct("cluster").alias("n")).collect()
    assert all(r["n"] == 1 for r in pairs)
    clusters = fit.assigned.groupBy("g").agg(F.count_distinct("cluster").alias("n")).collect()
    assert all(r["n"] == 3 for r in clusters)


def test_squared_silhouette_matches_brute_force(spark):
    rnd = random.Random(5)
    pts = [(f"p{i}", rnd.random() + (3 if i % 3 == 0 else 0), rnd.random(), i % 3 == 0) for i in range(30)]
    df = spark.createDataFrame([("g", p, x, y, int(c)) for p, x, y, c in pts],
                               "g string, id string, x double, y double, cluster int")
    got = mean_silhouettes(df, ["g"], ["x", "y"]).collect()[0]["silhouette_squared"]

    def d2(a, b):
        return (a[1] - b[1]) ** 2 + (a[2] - b[2]) ** 2

    scores = []
    for p in pts:
        own = [q for q in pts if q[3] == p[3] and q is not p]
        other = [q for q in pts if q[3] != p[3]]
        a = sum(d2(p, q) for q in own) / len(own)
        b = sum(d2(p, q) for q in other) / len(other)
        scores.append((b - a) / max(a, b))
    assert got == pytest.approx(sum(scores) / len(scores))


def test_empty_input_keeps_schema(spark):
    empty = spark.createDataFrame([], "symbol string, date date, close double, adj_close double, volume bigint")
    out = bars.panic_days_frame(empty)
    assert out.columns == ["symbol", "date", "ret", "volume_change", "panic_day"]
    assert out.count() == 0
