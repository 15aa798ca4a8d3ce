"""Results that plain SQL does not state: worked by hand on small made-up rows, or held to a quality bound."""

import datetime as dt
import math

import numpy as np
import pytest

from marketlab.plans import bars, filings, labelled, news, orderbook, series
from marketlab.sources.sinks import read_stored
from marketlab.sources.tables import SCHEMAS, read_table


def test_linear_classifier_beats_the_usual_label(spark, sf001, out_dir):
    rows = labelled.binary_classifier(spark, sf001, out_dir).toPandas()
    right = (rows.prediction == rows.label).mean()
    assert right >= 0.75 and right > max(rows.label.mean(), 1 - rows.label.mean())
    assert ((rows.probability >= 0.5) == (rows.prediction == 1)).all()
    assert read_stored(spark, "linear_classifier_accuracy", out_dir).first().accuracy == pytest.approx(right)

    losses = [r.mean_log_loss for r in read_stored(spark, "linear_classifier_loss", out_dir).orderBy("iteration").collect()]
    assert losses[0] <= math.log(2) + 1e-9 and losses[-1] < 0.9 * losses[0]
    assert all(b <= a + 1e-12 for a, b in zip(losses, losses[1:]))


def test_forest_classifier_beats_the_usual_label(spark, sf001, out_dir):
    rows = labelled.forest_classifier(spark, sf001, out_dir).toPandas()
    right = (rows.prediction == rows.label).mean()
    assert right >= 0.75 and right > max(rows.label.mean(), 1 - rows.label.mean())


def test_daily_sentiment_averages_all_headlines_of_a_day(spark):
    one, two = dt.date(2030, 1, 1), dt.date(2030, 1, 2)
    scored = spark.createDataFrame([(one, -0.5), (one, 0.1), (two, 0.5), (two, 0.0)], "date date, sentiment double")
    got = {r.date: (r.n_headlines, round(r.avg_sentiment, 9), r.negative_news) for r in news.daily_sentiment(scored, -0.1).collect()}
    assert got == {one: (2, -0.2, 1), two: (2, 0.25, 0)}


def test_flags_by_regime(spark):
    day = dt.date(2030, 1, 1)
    rows = [("AAAA", day, 0, 1, 0), ("AAAA", day, 0, 1, 1), ("AAAA", day, 2, 0, 1), ("BBBB", day, 0, 0, 0)]
    regimes = spark.createDataFrame(rows, "symbol string, session_date date, cluster int, potential_spoofing int, large_price_movement int")
    got = sorted(tuple(r) for r in orderbook.cluster_flag_totals(regimes).collect())
    assert got == [("AAAA", day, 0, 2, 2, 1), ("AAAA", day, 2, 1, 0, 1), ("BBBB", day, 0, 1, 0, 0)]


def test_trend_by_regime_is_the_least_squares_line(spark):
    x, y = [0.0, 1.0, 2.0, 4.0], [1.0, 2.5, 5.5, 8.0]
    rows = [("w", 0, a, b) for a, b in zip(x, y)] + [("w", 0, None, 3.0), ("w", 1, 1.0, 2.0)]
    got = {r.cluster: r for r in series.trend_by_cluster(
        spark.createDataFrame(rows, "workbook string, cluster int, oni_change double, price double")).collect()}
    design = np.column_stack([np.ones(4), x])
    (intercept, slope), (squares,), *_ = np.linalg.lstsq(design, np.array(y), rcond=None)
    errors = np.sqrt(np.diag(np.linalg.inv(design.T @ design)) * squares / 2)
    assert got[0].n == 4
    assert (got[0].intercept, got[0].slope) == pytest.approx((intercept, slope))
    assert (got[0].se_intercept, got[0].se_slope) == pytest.approx(tuple(errors))
    assert got[0].r2 == pytest.approx(1 - squares / np.var(y) / 4)
    assert got[1].n == 1 and got[1].se_slope is None


def test_sketched_thresholds_are_near_the_exact_ones(spark, sf001):
    exact = {(r.symbol, r.session_date): r for r in orderbook.spoofing_summary(spark, sf001).collect()}
    sketched = orderbook.burst_threshold_approx(spark, sf001).collect()
    assert len(sketched) == len(exact)
    for r in sketched:
        known = exact[r.symbol, r.session_date]
        assert r.n_events == known.n_events and abs(r.approx_threshold - known.threshold) <= 1


def test_density_of_each_regime_sums_to_one(spark):
    rows = [("w", c, *[float(c * 10 + i + k) for k in range(len(series.VALUES))]) for c in (0, 1) for i in range(30)]
    schema = "workbook string, cluster int, " + ", ".join(f"{v} double" for v in series.VALUES)
    got = series.density_by_cluster(spark.createDataFrame(rows, schema)).toPandas()
    x, density = [c for c in got.columns if c not in ("workbook", "cluster", "column_name", "grid_index")][-2:]
    groups = got.groupby(["cluster", "column_name"])
    assert len(groups) == 2 * len(series.VALUES)
    for _, g in groups:
        g = g.sort_values(x)
        area = np.trapezoid(g[density], g[x])
        assert 0.85 < area < 1.01, (area, list(got.columns))


def test_timeline_gives_each_regime_its_share_of_a_bucket(spark):
    day = dt.date(2030, 1, 1)
    rows = [("AAAA", day, t, c) for t, c in [(0.0, 0), (299.9, 0), (10.0, 1), (20.0, 0), (300.0, 1)]]
    got = orderbook.regime_timeline(spark.createDataFrame(rows, "symbol string, session_date date, time_s double, cluster int"))
    assert sorted((r.bucket_start_s, r.cluster, r.n_rows, r.share) for r in got.collect()) == [
        (0.0, 0, 3, 0.75), (0.0, 1, 1, 0.25), (300.0, 1, 1, 1.0)]


def test_market_days_keep_days_without_news(spark):
    one, two, three = (dt.date(2030, 1, d) for d in (1, 2, 3))
    stocks = spark.createDataFrame([("AAAA", one, -0.03, 1), ("BBBB", one, math.inf, 0), ("CCCC", one, 0.01, 0),
                                    ("AAAA", two, -math.inf, 1)], "symbol string, date date, ret double, panic_day int")
    daily = spark.createDataFrame([(one, 5, -0.4, 1), (three, 2, 0.1, 0)],
                                  "date date, n_headlines long, avg_sentiment double, negative_news int")
    got = {r.date: tuple(r)[1:] for r in news.market_days(stocks, daily).collect()}
    assert got == {one: (3, 1, pytest.approx(1 / 3), pytest.approx(-0.01), 5, -0.4, 1),
                   two: (1, 1, 1.0, None, 0, None, None)}


def test_news_model_keeps_changes_from_zero_volume(spark):
    days = [dt.date(2030, 1, d) for d in (1, 2, 3)]
    columns = "symbol string, date date, open double, high double, low double, close double, adj_close double, volume long"
    raw = spark.createDataFrame([("AAAA", d, 9.0, 9.0, 9.0, 9.0 + i, 9.0 + i, v) for i, (d, v) in enumerate(zip(days, (5, 0, 7)))], columns)
    daily = spark.createDataFrame([(d, 1) for d in days], "date date, negative_news int")
    changes = {r.date: r.volume_change for r in news.panic_news_features(raw, daily).collect()}
    assert changes[days[1]] == -1.0 and math.isfinite(changes[days[2]]) and changes[days[2]] > 1e6


def test_news_model_reports_on_every_held_out_row(spark, odd, out_dir):
    daily = news.daily_news_sentiment(spark, odd)
    n = news.panic_news_features(read_table(spark, odd, "daily_bars"), daily).count()
    report = {r.metric_row: r for r in news.panic_news_model(spark, odd, trees=5, out_dir=out_dir).collect()}
    rows = read_stored(spark, "panic_news_predictions", out_dir).toPandas()
    assert len(rows) == report["accuracy"].support == math.ceil(0.2 * n)
    assert report["accuracy"].f1 == pytest.approx((rows.prediction == rows.label).mean())
    assert report["1"].support == rows.label.sum()
    found = ((rows.prediction == 1) & (rows.label == 1)).sum()
    assert report["1"].recall == pytest.approx(found / max(rows.label.sum(), 1))


def test_ingested_bars_are_the_same_when_run_again(spark, odd, out_dir):
    once, again = (sorted(map(str, bars.load_daily_bars(spark, odd, out_dir).collect())) for _ in range(2))
    stored = read_stored(spark, "daily_bars", out_dir, SCHEMAS["daily_bars"], ["symbol"])
    assert once == again == sorted(map(str, stored.select(*bars.BAR_COLUMNS).collect()))


def test_sketched_summary_is_near_the_exact_one(spark, sf001):
    exact, sketched = (sorted(map(tuple, f(spark, sf001).collect()), key=lambda r: r[:2])
                       for f in (series.series_summary, series.series_summary_approx))
    assert [r[:2] for r in exact] == [r[:2] for r in sketched]
    for one, other in zip(exact, sketched):
        spread = max(v for v in one[2:] if v is not None) - min(v for v in one[2:] if v is not None)
        assert all(a == b or abs(a - b) <= 0.05 * spread for a, b in zip(one[2:], other[2:]))


@pytest.mark.parametrize("bucket", [2, 1000])
def test_withdrawn_orders_meet_the_last_trade_of_the_other_side(spark, bucket):
    day = dt.date(2031, 1, 2)
    # Order 7 stands from 3 to 8; 8 was there before the session; 9 comes after the last trade; 5 is executed.
    events = [(2, 5, 4, -1), (3, 7, 1, 1), (5, 0, 5, -1), (6, 5, 4, 1), (8, 7, 3, 1), (9, 8, 3, -1), (10, 9, 1, 1), (12, 9, 3, 1)]
    rows = [("AAAA", day, seq, 100.0 + seq, kind, order, side) for seq, order, kind, side in events]
    frame = spark.createDataFrame(rows + rows[:5], "symbol string, session_date date, seq long, time_s double, event_type int, order_id long, direction int")
    got = {r.order_id: tuple(r)[3:] for r in orderbook.order_withdrawals_frame(frame, bucket).collect()}
    assert got == {7: (1, 8, 5, 3.0), 8: (-1, 9, 6, 3.0), 9: (1, 12, None, None)}


def test_event_study_follows_returns_above_the_market(spark):
    days = [dt.date(2030, 1, d) for d in (1, 2, 3, 6)]
    closes = {"AAAA": (100.0, 110.0, 110.0, 132.0), "BBBB": (100.0, 100.0, 110.0, 110.0)}
    raw = spark.createDataFrame([(s, d, c, c, 5) for s, values in closes.items() for d, c in zip(days, values)],
                                "symbol string, date date, close double, adj_close double, volume long")
    # The first report comes out on a day without trading, the second after the last bar.
    reports = spark.createDataFrame([("AAAA", "1", dt.date(2030, 1, 4), "10-Q", -0.5), ("BBBB", "2", dt.date(2030, 2, 1), "10-Q", 1.0)],
                                    "symbol string, accession_no string, filing_date date, form_type string, eps double")
    got = {(r.eps_sign, r.day): tuple(r)[2:] for r in filings.filing_event_study_frame(reports, raw, 2).collect()}
    assert got == {("negative", -2): (1, pytest.approx(0.05), pytest.approx(0.05), None),
                   ("negative", -1): (1, pytest.approx(-0.05), pytest.approx(0, abs=1e-12), None),
                   ("negative", 0): (1, pytest.approx(0.1), pytest.approx(0.1), None)}
