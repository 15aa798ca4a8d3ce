"""K-means clustering of many groups at once, written as DataFrame jobs.

MLlib fits one model per DataFrame; regimes here are fitted per series (per
session, per workbook), and there may be millions of series, so the
algorithm runs on all groups together:

* **Initialisation** clusters a small weighted sample of each group, its coreset.  A point is
  drawn by a seeded hash with a chance that grows with its squared distance from the group's
  mean, and counts for as many points as it stands for, so distant clusters are not missed.
  A coreset has about ``CORESET_ROWS`` points however large its group is; k-means++ and Lloyd
  steps run on it in memory, and the best of a few starts gives the centres.
* **Lloyd steps** need few passes over all points.  While no centre moves farther than some reach,
  a point whose nearest centre is nearer than the second by more than twice that keeps its
  cluster.  A pass adds such points up per cluster and hands on only those near a border between
  clusters, about ``BORDER_ROWS`` per group.  With these sums the steps go on in memory until no
  point changes its cluster, which is then true of all points, or a centre leaves its reach; such
  groups take another pass.  In the end every point is nearest to the mean of its own cluster.

A group may hold a large share of all points, so its points are dealt into parts of about
``PART_ROWS`` rows, and its centres are joined to each part: no task reads a whole group.

Ties go to the cluster found first.  A cluster that loses all its points is
dropped, so a group with fewer than ``k`` distinct points gets fewer clusters.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlab.session import cut_lineage, temporary_cuts

PART_ROWS, CORESET_ROWS, BORDER_ROWS = 1 << 20, 4000, 50_000


@dataclass
class KMeansResult:
    """Assigned points (with ``cluster``), centres (one row per group) and passes over all points."""

    assigned: DataFrame
    centers: DataFrame
    passes: int


def _centre(c: int, f: str) -> str:
    return f"__c{c}_{f}"


def _sq_dist(features: Sequence[str], c: int) -> Column:
    gaps = [F.col(f) - F.col(_centre(c, f)) for f in features]
    return reduce(Column.__add__, [g * g for g in gaps])


def _with_distances(points: DataFrame, features: Sequence[str], k: int) -> DataFrame:
    """Add ``__away``: the squared distances to all centres, null for missing ones."""
    return points.withColumn("__away", F.array(*[_sq_dist(features, c) for c in range(k)]))


def _nearest() -> Column:
    return F.array_position("__away", F.array_min("__away")) - 1


def _sq_distances(columns: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Squared distances, a row for each centre; ``columns`` has a row for each feature."""
    away = np.zeros((len(centres), columns.shape[1]))
    for values, at in zip(columns, centres.T):
        gap = values - at[:, None]
        away += gap * gap
    return away


def cluster_coreset(x: np.ndarray, weight: np.ndarray, k: int, seed: int, starts: int = 4) -> np.ndarray:
    """Centres of weighted points; fewer than ``k`` if there are fewer distinct points."""
    draw, best, columns = np.random.default_rng(seed), None, np.ascontiguousarray(x.T)
    for _ in range(starts):
        centres = x[draw.choice(len(x), p=weight / weight.sum())][None]
        while len(centres) < k and (away := weight * _sq_distances(columns, centres).min(axis=0)).any():
            centres = np.vstack([centres, x[draw.choice(len(x), p=away / away.sum())]])
        own, away = None, _sq_distances(columns, centres)
        while own is None or (away.argmin(axis=0) != own).any():
            own = away.argmin(axis=0)
            used = np.flatnonzero(np.bincount(own))
            own = np.searchsorted(used, own)
            shares = weight * (own == np.arange(len(used))[:, None])
            centres = shares @ x / shares.sum(axis=1, keepdims=True)
            away = _sq_distances(columns, centres)
        cost = (weight * away.min(axis=0)).sum()
        if best is None or cost < best[0]:
            best = cost, centres
    return best[1]


def _state(table: pa.Table, keys: list[str], features: list[str], centres: np.ndarray, **more) -> pa.Table:
    """One row for a group; centres that are missing are null."""
    found = {_centre(c, f): pa.array([None if np.isnan(row[i]) else row[i]], pa.float64()) for c, row in enumerate(centres) for i, f in enumerate(features)}
    return pa.table({key: table.column(key).slice(0, 1) for key in keys} | found | {name: [value] for name, value in more.items()})


def _first_centres(keys: list[str], features: list[str], k: int, seed: int, border_rows: int):
    """Centres of a coreset, and how far they may move for about ``border_rows`` points to be in doubt."""
    def run(table: pa.Table) -> pa.Table:
        rows = table.sort_by("__order")
        x, weight = np.stack([rows.column(f).to_numpy() for f in features], axis=1), rows.column("__weight").to_numpy()
        centres = np.full((k, len(features)), np.nan)
        found = cluster_coreset(x, weight, k, seed)
        centres[:len(found)] = found
        reach = np.inf
        if weight.sum() > border_rows and len(found) > 1:
            near = np.sort(np.sqrt(_sq_distances(x.T, found)), axis=0)
            margin = near[1] - near[0]
            order = np.argsort(margin)
            reach = max(margin[order][np.searchsorted(np.cumsum(weight[order]), border_rows)] / 2, 1e-6 * near[0].mean(), 1e-12)
        return _state(rows, keys, features, centres, __reach=float(reach))
    return run


def _settle(keys: list[str], features: list[str], k: int):
    """Lloyd steps on the sums of settled points and the points near borders."""
    def run(table: pa.Table) -> pa.Table:
        matrix = lambda names: np.stack([table.column(c).to_numpy().astype("f8") for c in names], axis=1)
        n, sums = table.column("__rows").to_numpy(), matrix([f"__sum_{f}" for f in features])
        given = np.array([[table.column(_centre(c, f))[0].as_py() for f in features] for c in range(k)], "f8")
        reach = table.column("__reach")[0].as_py()
        settled = np.array(table.column("__own").is_valid())
        own = table.column("__own").fill_null(0).to_numpy().copy()
        points = np.ascontiguousarray(matrix([f"__at_{f}" for f in features])[~settled].T)

        def nearest(centres: np.ndarray) -> np.ndarray:
            away = _sq_distances(points, centres)
            return np.where(np.isnan(away), np.inf, away).argmin(axis=0)

        centres, own[~settled] = given, nearest(given)
        while True:
            rows = np.bincount(own, n, k)
            total = np.stack([np.bincount(own, column, k) for column in sums.T], axis=1)
            centres = np.where(rows[:, None] > 0, total / np.maximum(rows, 1)[:, None], np.nan)
            if np.nanmax(np.sqrt(((centres - given) ** 2).sum(axis=1))) > reach:
                return _state(table, keys, features, centres, __done=False)
            now = nearest(centres)
            if (now == own[~settled]).all():
                return _state(table, keys, features, centres, __done=True)
            own[~settled] = now
    return run


def _for_each_part(centers: DataFrame) -> DataFrame:
    """The centres of a group once for each part of its points."""
    return centers.withColumn("__part", F.explode(F.sequence(F.lit(0), F.col("__parts") - 1))).drop("__parts")


def _in_order(features: Sequence[str], k: int, order_by: Sequence[str]) -> Column:
    """The clusters that have points, in ascending order of their centres' ``order_by``."""
    centres = F.array(*[F.struct(*[F.col(_centre(c, f)).alias(f) for f in order_by], F.lit(c).alias("c"),
                                 F.col(_centre(c, features[0])).isNotNull().alias("used")) for c in range(k)])
    return F.transform(F.array_sort(F.filter(centres, lambda x: x["used"])), lambda x: x["c"])


def grouped_kmeans(points: DataFrame, keys: Sequence[str], features: Sequence[str], k: int = 3,
                   seed: int = 42, id_cols: Sequence[str] | None = None, order_by: Sequence[str] = (),
                   part_rows: int = PART_ROWS, coreset_rows: int = CORESET_ROWS, border_rows: int = BORDER_ROWS) -> KMeansResult:
    """Cluster ``points`` into up to ``k`` clusters separately within each group of ``keys``.

    ``features`` must be non-null doubles (already scaled as wanted).
    ``id_cols`` identify a row for the seeded draws (default: every column), so
    the result does not depend on partitioning.  Clusters are numbered from 0 in
    ascending order of their centres' ``order_by`` features.
    """
    keys, features = list(keys), list(features)
    id_cols = list(id_cols) if id_cols else list(points.columns)
    by_part = [*keys, "__part"]

    def row_hash(salt: int) -> Column:
        return F.xxhash64(F.lit(seed), F.lit(salt), *id_cols)

    def uniform(salt: int) -> Column:
        return (F.pmod(row_hash(salt), F.lit(1 << 52)).cast("double") + F.lit(0.5)) / F.lit(float(1 << 52))

    with temporary_cuts() as keep:
        given = cut_lineage(points)
        n = F.count(F.lit(1))
        groups = cut_lineage(given.groupBy(*keys).agg(
            F.ceil(n / F.lit(part_rows)).cast("int").alias("__parts"), n.alias("__n"), *[F.avg(f).alias(_centre(0, f)) for f in features],
            (n * sum(F.var_pop(f) for f in features)).alias("__spread")))
        pts = given.join(groups, keys)
        share = F.lit(1.0) / F.col("__n") + F.coalesce(F.try_divide(_sq_dist(features, 0), F.col("__spread")), F.lit(0.0))
        chance = F.least(F.lit(1.0), share * F.lit(coreset_rows / 2))
        schema = ", ".join([*[f"`{f.name}` {f.dataType.simpleString()}" for f in given.schema if f.name in keys],
                            *[f"`{_centre(c, f)}` double" for c in range(k) for f in features]])
        first = (pts.where(uniform(0) < chance).select(*keys, *features, (1 / chance).alias("__weight"), row_hash(1).alias("__order"))
                 .groupBy(*keys).applyInArrow(_first_centres(keys, features, k, seed, border_rows), schema + ", __reach double"))
        state = cut_lineage(groups.select(*keys, "__parts").join(first, keys))
        pts = keep(pts.withColumn("__part", F.pmod(row_hash(k), F.col("__parts")).cast("int")).select(*given.columns, "__part"))

        away = F.sort_array(F.array_compact("__away"))
        settled = F.coalesce(F.sqrt(F.get(away, F.lit(1))) - F.sqrt(F.get(away, F.lit(0))) > 2 * F.col("__reach"), F.lit(False))
        passes, finished, columns = 0, [], state.columns
        while not state.isEmpty():
            passes += 1
            near = _with_distances(pts.join(_for_each_part(state), by_part), features, k).withColumn("__settled", settled)
            # Settled points meet in one row per cluster, the others only with their equals.
            sums = near.groupBy(*keys, F.when(F.col("__settled"), _nearest()).cast("long").alias("__own"),
                                *[F.when(~F.col("__settled"), F.col(f)).alias(f"__at_{f}") for f in features]).agg(
                F.count(F.lit(1)).alias("__rows"), *[F.sum(f).alias(f"__sum_{f}") for f in features])
            moved = sums.join(state.drop("__parts"), keys).groupBy(*keys).applyInArrow(_settle(keys, features, k), schema + ", __done boolean")
            moved = cut_lineage(moved.join(state.select(*keys, "__parts", "__reach"), keys))
            finished.append(moved.where("__done").select(*columns))
            state = moved.where("not __done").select(*columns)

        found = reduce(DataFrame.unionByName, finished) if finished else state
        found = keep(found.withColumn("__order", _in_order(features, k, order_by)))

    place = F.array_position("__order", _nearest().cast("int")) - 1
    assigned = (_with_distances(pts.join(_for_each_part(found), by_part), features, k).withColumn("cluster", place.cast("int"))
                .drop("__part", "__order", "__reach", "__away", *[_centre(c, f) for c in range(k) for f in features]))
    return KMeansResult(assigned=assigned, centers=found.drop("__parts", "__order", "__reach"), passes=passes)
