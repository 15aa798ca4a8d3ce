"""Cluster separation scores computed in one pass per point.

The textbook silhouette averages the distance from each point to every other
point, which is quadratic in the group size.  Both scores here need only each
cluster's size, mean and mean squared norm, so they cost one aggregate and one
pass over the points whatever the group size:

* ``centroid_silhouette`` (the "simplified silhouette"): Euclidean distance a to
  the point's own cluster mean and b to the nearest other mean.
* ``squared_silhouette``: the exact silhouette with squared Euclidean distance
  (the definition MLlib's ClusteringEvaluator uses).  Mean squared distances to
  a cluster decompose as |x|^2 - 2 x.mu + mean(|y|^2), so it is exact.

A point in a singleton cluster scores 0; a group with one cluster gets null.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlab.session import cut_lineage

#: Points whose distances to the references are in memory at once; few enough for a processor's cache.
SLICE_ROWS = 128


def cluster_moments(assigned: DataFrame, keys: Sequence[str], features: Sequence[str]) -> DataFrame:
    """Per (group, cluster): size, mean of each feature and mean squared norm."""
    norm = sum((F.col(f) * F.col(f) for f in features[1:]), F.col(features[0]) * F.col(features[0]))
    return (assigned.groupBy(*keys, "cluster")
            .agg(F.count(F.lit(1)).alias("size"),
                 *[F.avg(f).alias(f"mu_{f}") for f in features],
                 F.avg(norm).alias("mean_sq_norm")))


def point_silhouettes(assigned: DataFrame, keys: Sequence[str], features: Sequence[str]) -> DataFrame:
    """Per point: ``s_centroid`` and ``s_squared`` silhouette values (see module doc)."""
    keys = list(keys)
    moments = cluster_moments(assigned, keys, features)
    packed = moments.groupBy(*keys).agg(
        F.collect_list(F.struct("cluster", "size", "mean_sq_norm",
                                F.array(*[F.col(f"mu_{f}") for f in features]).alias("mu"))).alias("__cl"))
    x = F.array(*[F.col(f) for f in features])
    xnorm = sum((F.col(f) * F.col(f) for f in features[1:]), F.col(features[0]) * F.col(features[0]))

    def dot(a, b):
        return F.aggregate(F.zip_with(a, b, lambda u, v: u * v), F.lit(0.0), lambda acc, t: acc + t)

    def euclid(a, b):
        diff2 = F.zip_with(a, b, lambda u, v: (u - v) * (u - v))
        return F.sqrt(F.aggregate(diff2, F.lit(0.0), lambda acc, t: acc + t))

    withc = assigned.join(packed, keys, "inner").withColumn("__x", x).withColumn("__xn", xnorm)
    own = F.filter("__cl", lambda c: c["cluster"] == F.col("cluster"))[0]
    others = F.filter("__cl", lambda c: c["cluster"] != F.col("cluster"))
    a_cent = euclid(F.col("__x"), own["mu"])
    b_cent = F.array_min(F.transform(others, lambda c: euclid(F.col("__x"), c["mu"])))

    def sq_to(c):
        return F.col("__xn") - 2 * dot(F.col("__x"), c["mu"]) + c["mean_sq_norm"]

    a_sq = F.try_divide(own["size"] * sq_to(own), own["size"] - 1)
    b_sq = F.array_min(F.transform(others, sq_to))

    def score(a, b):
        return (F.when(F.size(others) == 0, F.lit(None).cast("double"))
                .when(own["size"] <= 1, F.lit(0.0))
                .otherwise(F.coalesce(F.try_divide(b - a, F.greatest(a, b)), F.lit(0.0))))

    return (withc.withColumn("s_centroid", score(a_cent, b_cent))
            .withColumn("s_squared", score(F.greatest(a_sq, F.lit(0.0)), F.greatest(b_sq, F.lit(0.0))))
            .drop("__cl", "__x", "__xn"))


def mean_silhouettes(assigned: DataFrame, keys: Sequence[str], features: Sequence[str]) -> DataFrame:
    """Per group: rows, clusters, mean centroid silhouette and mean squared silhouette."""
    per_point = point_silhouettes(assigned, keys, features)
    return (per_point.groupBy(*keys)
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.count_distinct("cluster").cast("int").alias("n_clusters"),
                 F.avg("s_centroid").alias("silhouette_centroid"),
                 F.avg("s_squared").alias("silhouette_squared")))


def _mean_distances(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """For each row of ``x``, its mean Euclidean distance to the rows of ``y``."""
    centre = y.mean(axis=0)
    x, y = x - centre, y - centre  # small numbers, so that near points keep their distance
    # (|x|^2, 1, x) times (1, |y|^2, -2y) is the squared distance.
    left = np.column_stack([(x ** 2).sum(axis=1), np.ones(len(x)), x])
    right = np.vstack([np.ones(len(y)), (y ** 2).sum(axis=1), -2 * y.T])
    means = np.empty(len(x))
    for at in range(0, len(x), SLICE_ROWS):
        away = left[at:at + SLICE_ROWS] @ right
        np.sqrt(np.maximum(away, 0.0, out=away), out=away)
        means[at:at + SLICE_ROWS] = away.mean(axis=1)
    return means


def _chunk_scores(keys: list[str], features: list[str]):
    """For a chunk of points and the references of its group: the sum of the points' scores, their number and that of clusters."""
    def run(points: pa.Table, references: pa.Table) -> pa.Table:
        points = points.combine_chunks()
        x, own = np.stack([points.column(f).to_numpy() for f in features], axis=1), points.column("cluster").to_numpy()
        known = {c: (size, row.values.flatten().to_numpy().reshape(-1, len(features))) for c, size, row in zip(
            references.column("cluster").to_pylist(), references.column("size").to_pylist(), references.column("x"))}
        total = 0.0
        # Mean distances to each cluster, its own points included.
        means = {c: _mean_distances(x, y) for c, (_, y) in known.items()}
        for c, (size, _) in known.items():
            mine = own == c
            if size > 1 and len(known) > 1 and mine.any():
                a = means[c][mine] * size / (size - 1)
                b = np.min([m[mine] for d, m in means.items() if d != c], axis=0)
                top = np.maximum(a, b)
                total += np.divide(b - a, top, out=np.zeros(len(a)), where=top > 0).sum()
        some = slice(0, min(len(x), 1))  # by chance a chunk may have no points
        return pa.table({key: points.column(key)[some] for key in keys} | {
            "total": pa.array([float(total)][some], pa.float64()), "n": pa.array([len(x)][some], pa.int64()), "clusters": pa.array([len(known)][some], pa.int64())})
    return run


def euclidean_silhouettes(assigned: DataFrame, keys: Sequence[str], features: Sequence[str],
                          references: int = 1500, chunk_rows: int = 20_000) -> DataFrame:
    """Per group: ``n_rows`` and the mean Euclidean ``silhouette`` over all its points.

    Every point is scored.  Its mean distances are taken to about ``references`` points of
    each cluster, chosen by hash, so the work grows with the points, not with their pairs.
    For clusters up to that size the result is exact; for larger ones the mean over a group
    is within about 0.01 of it.  A task holds one chunk of points at a time.
    """
    keys, features = list(keys), list(features)
    order = F.xxhash64(*assigned.columns)
    rows = cut_lineage(assigned.select(*keys, "cluster", *features, order.alias("order")))
    sizes = cut_lineage(rows.groupBy(*keys, "cluster").agg(F.count(F.lit(1)).alias("size")))
    share = F.lit(float(references)) / F.col("size")
    chosen = (rows.join(sizes, [*keys, "cluster"])
              .where((share >= 1) | (F.pmod("order", F.lit(1 << 30)) < share * F.lit(float(1 << 30)))))
    packed = cut_lineage(chosen.groupBy(*keys, "cluster", "size").agg(F.collect_list(F.array(*features)).alias("x")))
    totals = sizes.groupBy(*keys).agg(F.ceil(F.sum("size") / chunk_rows).alias("chunks"))
    chunks = rows.join(totals, keys).withColumn("chunk", F.pmod(F.xxhash64("order"), F.col("chunks"))).drop("order", "chunks")
    for_each = packed.join(totals, keys).withColumn("chunk", F.explode(F.sequence(F.lit(0).cast("long"), F.col("chunks") - 1))).drop("chunks")
    types = ", ".join(f"{k} {dict(rows.dtypes)[k]}" for k in keys)
    scores = (chunks.groupBy(*keys, "chunk").cogroup(for_each.groupBy(*keys, "chunk"))
              .applyInArrow(_chunk_scores(keys, features), f"{types}, total double, n long, clusters long"))
    return scores.groupBy(*keys).agg(F.sum("n").alias("n_rows"),
                                     F.when(F.max("clusters") > 1, F.sum("total") / F.sum("n")).alias("silhouette"))
