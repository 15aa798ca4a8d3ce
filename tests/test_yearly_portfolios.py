"""Yearly sets of stocks against all sets, and against all changes of two stocks where there are too many sets."""

import datetime as dt

import numpy as np
import pytest
from pyspark.errors import PySparkException

from marketlab.plans import yearly_portfolios
from marketlab.plans.portfolio import MAX_ASSETS, enumerate_masks
from marketlab.plans.yearly_portfolios import yearly_portfolios_frame

SCHEMA = "symbol string, date date, close double, adj_close double, volume long"


def bars(seed, stocks, days, year, market=0.004):
    """Made-up bars with a common market move; each price follows from the returns before it."""
    some = np.random.default_rng(seed)
    returns = some.normal(0.0004, 0.02, (stocks, days)) + some.normal(0, market, days)
    returns[some.random((stocks, days)) < 0.02] = 0
    prices = 50 * np.cumprod(np.c_[np.ones(stocks), 1 + returns], axis=1)
    return [(f"S{i:03}", dt.date(year, 1, 1) + dt.timedelta(days=d), None, float(p), 1) for i in range(stocks) for d, p in enumerate(prices[i]) if (i, d) != (0, 3)]


def problem(rows):
    """Returns per stock and day of one year, as the prices give them."""
    days = sorted({r[1] for r in rows})
    out = {}
    for symbol in sorted({r[0] for r in rows}):
        own = sorted((r[1], r[3]) for r in rows if r[0] == symbol)
        out[symbol] = np.zeros(len(days))
        for (_, before), (day, price) in zip(own, own[1:]):
            out[symbol][days.index(day)] = price / before - 1
    returns = np.stack(list(out.values()))[:, 1:]
    return list(out), returns.mean(axis=1), np.atleast_2d(np.cov(returns))


def chosen_of(got, year, names):
    picked = {r.symbol: r.chosen for r in got if r.year == year}
    assert sorted(picked) == names
    return np.array([picked[n] for n in names], float)


def test_small_years_equal_exhaustive_search(spark, out_dir):
    given = {2030: bars(1, 11, 60, 2030), 2031: bars(2, 12, 200, 2031, market=0.02), 2033: bars(3, 1, 2, 2033)}
    # Names differ by year, so that no return reaches from one year into the next.
    rows = [(f"{y}{s}", *rest) for y, part in given.items() for s, *rest in part]
    got = yearly_portfolios_frame(spark.createDataFrame(rows, SCHEMA), out_dir).collect()
    costs = {r.year: r.cost for r in spark.read.parquet(out_dir + "/yearly_portfolio_costs").collect()}
    for year in (2030, 2031):
        names, mean, cov = problem([r for r in rows if r[1].year == year])
        sets = (np.arange(1 << len(names))[:, None] >> np.arange(len(names)) & 1).astype(float)
        least = ((sets @ cov) * sets).sum(axis=1) - sets @ mean
        x = chosen_of(got, year, names)
        assert x.any() and abs(x @ cov @ x - mean @ x - least.min()) < 1e-12 and abs(costs[year] - least.min()) < 1e-12
        assert np.allclose([r.mean_ret for r in sorted(got) if r.year == year], mean)


def test_forty_stocks_and_tiles(spark, out_dir):
    rows = bars(5, 40, 250, 2030)
    names, mean, cov = problem(rows)
    costs = []
    for proved, tile in ((40, 256), (0, 256), (0, 15)):
        x = chosen_of(yearly_portfolios_frame(spark.createDataFrame(rows, SCHEMA), f"{out_dir}/{proved}-{tile}", tile=tile, proved=proved).collect(), 2030, names)
        side = 1 - 2 * x
        single = side * (2 * cov @ x - mean) + np.diag(cov)
        double = single[:, None] + single + 2 * np.outer(side, side) * cov
        np.fill_diagonal(double, single)
        assert double.min() > -1e-12
        costs.append(x @ cov @ x - mean @ x)
    assert costs[0] <= min(costs) + 1e-12


def test_many_tiles_need_few_searches(spark, out_dir, monkeypatch):
    stored, cut = [], yearly_portfolios.cut_lineage
    monkeypatch.setattr(yearly_portfolios, "cut_lineage", lambda df: stored.append(df) or cut(df))
    stocks = yearly_portfolios.yearly_returns(spark.createDataFrame(bars(7, 60, 60, 2030), SCHEMA))
    assert yearly_portfolios.improved_sets(stocks, 1.0, 12).count() == 60
    assert len(stored) <= 11


def test_no_bars_and_too_many_assets(spark, out_dir):
    assert yearly_portfolios_frame(spark.createDataFrame([], SCHEMA), out_dir).isEmpty()
    with pytest.raises(PySparkException, match="more than"):
        enumerate_masks(spark.createDataFrame([(1, MAX_ASSETS + 1)], "problem_id long, n int")).select("mask").collect()
