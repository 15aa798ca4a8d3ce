"""Trend bands against lines fitted to rows that are really drawn with replacement."""

import numpy as np

from marketlab.operators.bootstrap import trend_band


def test_band_matches_drawn_rows(spark):
    some = np.random.default_rng(8)
    groups = {}
    for name, n, noise in (("a", 40, 1.0), ("b", 600, 30.0), ("skewed", 150, 3.0)):
        x = some.exponential(2, n) + 100 if name == "skewed" else some.normal(50, 9, n)
        groups[name] = (x, 3 * x - 7 + noise * some.standard_normal(n) * (1 + (name == "skewed") * (x - 100)))
    rows = [(k, float(a), float(b)) for k, (x, y) in groups.items() for a, b in zip(x, y)]
    rows += [("one value", 1.0, 2.0), ("one value", 1.0, 3.0), ("two rows", 1.0, 2.0), ("two rows", 2.0, 5.0), ("a", None, 1.0), ("a", 2.0, None)]
    got = trend_band(spark.createDataFrame(rows, "k string, v double, w double"), ["k"], "v", "w", points=20, part_rows=100).toPandas()
    assert set(got["k"]) == {*groups, "two rows"} and (got["lower"] <= got["upper"]).all()
    for name, (x, y) in groups.items():
        band = got[got["k"] == name].sort_values("point")
        assert (band["n"] == len(x)).all() and np.allclose(band["x"], np.linspace(x.min(), x.max(), 20))
        slope, shift = np.polyfit(x, y, 1)
        assert np.allclose(band["fit"], shift + slope * band["x"])
        drawn = some.integers(0, len(x), (8000, len(x)))
        dx, dy = x[drawn] - x.mean(), y[drawn]
        slopes = ((dx - dx.mean(1, keepdims=True)) * dy).sum(1) / ((dx - dx.mean(1, keepdims=True)) ** 2).sum(1)
        lines = dy.mean(1) + slopes * (band["x"].to_numpy()[:, None] - x.mean() - dx.mean(1))
        lower, upper = np.quantile(lines, (0.025, 0.975), axis=1)
        assert (np.abs(band["lower"] - lower) < 0.15 * (upper - lower)).all() and (np.abs(band["upper"] - upper) < 0.15 * (upper - lower)).all()
