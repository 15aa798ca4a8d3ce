"""Regime jobs end at a k-means fixed point: every row is nearest to the mean of its own cluster.

Checked by brute force in pandas over the small tables with nulls, repeated rows and repeated keys.
"""

import numpy as np
import pandas as pd

from marketlab.operators.kmeans import grouped_kmeans
from marketlab.plans import orderbook, series
from marketlab.sources.tables import read_table


def _assert_fixed_point(pdf: pd.DataFrame, keys: list[str], features: list[str]) -> None:
    assert len(pdf) > 0
    for _, group in pdf.groupby(keys):
        x = group[features].to_numpy(dtype=float)
        labels = group["cluster"].to_numpy()
        assert set(labels) <= {0, 1, 2}
        means = {c: x[labels == c].mean(axis=0) for c in np.unique(labels)}
        d2 = np.stack([((x - m) ** 2).sum(axis=1) for m in means.values()], axis=1)
        own = np.array([((row - means[c]) ** 2).sum() for row, c in zip(x, labels)])
        assert np.all(own <= d2.min(axis=1) + 1e-9)


def _zscores(pdf: pd.DataFrame, keys: list[str], features: list[str]) -> pd.DataFrame:
    out = pdf.copy()
    for f in features:
        g = out.groupby(keys)[f]
        sd = g.transform(lambda s: s.std(ddof=0))
        out[f"z_{f}"] = (out[f] - g.transform("mean")) / sd.where(sd != 0, 1.0)
    return out


def test_series_regimes_reach_a_fixed_point(spark, odd):
    got = series.series_regimes(spark, odd).toPandas()
    features = ["oni_change", "cons", "price"]
    z = _zscores(got, ["workbook"], features)
    _assert_fixed_point(z, ["workbook"], [f"z_{f}" for f in features])


def test_book_regimes_reach_a_fixed_point(spark, odd):
    fit = orderbook.fit_book_regimes(read_table(spark, odd, "order_messages"),
                                     read_table(spark, odd, "book_snapshots"))
    pdf = fit.rows.select(*orderbook.SERIES, "cluster", *[f"z_{f}" for f in orderbook.FEATURES]).toPandas()
    _assert_fixed_point(pdf, orderbook.SERIES, [f"z_{f}" for f in orderbook.FEATURES])


def test_coresets_leave_few_passes_over_all_points(spark):
    some = np.random.default_rng(2)
    groups = {"near": some.normal(0, 0.5, (6000, 2)) + np.array([(0, 0), (3, 3), (0, 4)])[np.arange(6000) % 3],
              "far": some.normal(0, 0.5, (6000, 2)) + np.where(np.arange(6000)[:, None] % 300, (0, 0), (90, 90)),
              "same": np.ones((50, 2)), "one": np.zeros((1, 2))}
    rows = [(name, i, float(x), float(y)) for name, values in groups.items() for i, (x, y) in enumerate(values)]
    points = spark.createDataFrame(rows, "g string, id long, x double, y double")
    fit = grouped_kmeans(points, ["g"], ["x", "y"], id_cols=["id"], order_by=["x", "y"], coreset_rows=300, border_rows=600)
    got = fit.assigned.toPandas()
    assert len(got) == len(rows) and fit.passes <= 6
    _assert_fixed_point(got, ["g"], ["x", "y"])
    assert got[got["g"].isin(["same", "one"])]["cluster"].eq(0).all()
