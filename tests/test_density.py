"""Kernel densities against the plain sum over all values; binned pairs and lags on hand-worked rows."""

import datetime as dt

import numpy as np

from marketlab.plans.series import kernel_density, lead_lag, pair_distribution


def test_density_equals_the_plain_sum(spark):
    some = np.random.default_rng(4)
    groups = {"even": some.random(500), "outlier": np.append(some.normal(5, 0.1, 900), 4000.0), "two": np.array([1.0, 2.0]),
              "repeated": some.integers(0, 4, 300).astype(float), "large": some.normal(1e9, 2, 400)}
    rows = [(k, float(v)) for k, values in groups.items() for v in values] + [("same", 3.0)] * 4 + [("one", 1.0), ("even", None)]
    got = kernel_density(spark.createDataFrame(rows, "k string, v double"), ["k"], "v").toPandas()
    assert set(got["k"]) == set(groups) and len(got) == 200 * len(groups)
    for k, values in groups.items():
        found = got[got["k"] == k].sort_values("grid_index")
        h = values.std(ddof=1) * len(values) ** -0.2
        grid = np.linspace(values.min() - 3 * h, values.max() + 3 * h, 200)
        exact = np.exp(-((grid[:, None] - values) / h) ** 2 / 2).mean(axis=1) / (h * np.sqrt(2 * np.pi))
        scale = 1 / (h * np.sqrt(2 * np.pi))
        assert np.allclose(found["grid_value"], grid, rtol=1e-12) and np.abs(found["density"] - exact).max() < (1e-6 if k == "large" else 1e-9) * scale


def test_regimes_share_the_bins_of_their_workbook(spark):
    rows = [("w", 0, 0.0, 0.0, 5.0), ("w", 0, 9.9, 0.0, 5.0), ("w", 1, 10.0, 1.0, 5.0), ("w", 1, 10.0, 1.0, 5.0)]
    frame = spark.createDataFrame(rows, "workbook string, cluster int, oni_change double, cons double, price double")
    got = {(r.cluster, r.bin_x, r.bin_y): r.n for r in pair_distribution(frame, ["workbook"], within=["cluster"]).where("col_x = 'oni_change' and col_y = 'cons'").collect()}
    assert got == {(0, 0, 0): 1, (0, 9, 0): 1, (1, 9, 9): 2}


def test_lag_of_a_series_that_follows_the_index(spark):
    index = [3.0, 1.0, 4.0, 1.5, 9.0, 2.0, 6.0, 5.0]
    day = lambda month: dt.date(2030 + month // 12, month % 12 + 1, 1 + month % 28)
    rows = [("w", "ONI", day(10 + i), v) for i, v in enumerate(index)] + [("w", "PRICES", day(12 + i), -2 * v) for i, v in enumerate(index)]
    rows += [("w", "CONSUMPTION", day(10), 7.0), ("w", "CONSUMPTION", day(11), float("nan")), ("w", "PRICES", None, 1.0), rows[0]]
    got = {(r.column_name, r.lag): (r.n, r.r, r.peak) for r in lead_lag(spark.createDataFrame(rows, "workbook string, sheet string, date date, value double")).collect()}
    assert got["cons", 0] == (1, None, 0) and ("cons", 1) not in got
    assert got["price", 2][0] == 8 and abs(got["price", 2][1] + 1) < 1e-12 and [lag for (_, lag), v in got.items() if v[2]] == [2]
