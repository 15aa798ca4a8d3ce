"""Radix selection of quantiles against sorted values."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from marketlab.operators.quantiles import _digit, exact_quantiles

PROBS = {"p00": 0.0, "p25": 0.25, "p50": 0.5, "p95": 0.95, "p100": 1.0}


def series(seed):
    some = np.random.default_rng(seed)
    return {"even": some.random(3001), "wide": np.exp(some.normal(0, 60, 2500)), "repeated": some.integers(0, 3, 4000) / 7,
            "constant": np.full(900, -2.5), "signed": some.normal(0, 1e-300, 1500), "short": some.random(40), "one": np.array([4.0]),
            "huge": np.concatenate([some.normal(0, 1, 1000), [1.7e308, -1.7e308]])}


@pytest.mark.parametrize("sorted_rows, digits", [(60, 64), (500, 4096)])
def test_same_values_as_sorting(spark, sorted_rows, digits):
    given = series(sorted_rows)
    rows = [(name, float(v)) for name, values in given.items() for v in values] + [("short", None), ("none", None)]
    got = exact_quantiles(spark.createDataFrame(rows, "name string, x double"), ["name"], "x", PROBS, sorted_rows, digits).collect()
    assert sorted(r["name"] for r in got) == sorted(given)
    for r in got:
        values = np.sort(given[r["name"]])
        assert r["n_values"] == len(values)
        for p, q in PROBS.items():
            h = (len(values) - 1) * q
            low, high = values[int(np.floor(h))], values[int(np.ceil(h))]
            assert r[p] == low + (h - np.floor(h)) * (high - low), (r["name"], p)


def test_digits_keep_the_order_of_odd_values(spark):
    values = [float("-inf"), -1.7976931348623157e308, -1.0, -5e-324, 0.0, 5e-324, 1.0, 1.7976931348623157e308, float("inf"), float("nan")]
    rows = [(i, j, k, values[i], values[j], values[k]) for i in range(10) for k in range(i, 10) for j in range(i, k + 1)]
    found = (spark.createDataFrame(rows, "i int, j int, k int, low double, value double, high double")
             .withColumn("digit", _digit(F.col("value"), F.col("low"), F.col("high"), 8)).orderBy("i", "k", "j").collect())
    for a, b in zip(found, found[1:]):
        if (a.i, a.k) == (b.i, b.k):
            assert 0 <= a.digit <= b.digit <= 7
        assert (a.digit == 0) == (a.i == a.j) and (a.digit == 7) == (a.j == a.k != a.i)
