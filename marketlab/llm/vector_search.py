"""Exact top-k search by inner product, as tiled matrix products.

Vectors are packed into shards and queries into tiles, both of a fixed number of rows.
Every tile meets every shard of its dimension; each pair is one matrix product inside a
task, of which only the best ``k`` per query leave it.  The partial lists are merged as a
tree of bounded fan-in, so no task sees more than ``MERGED`` lists of a query.

Components are turned into ``floor(scale * x)``; scores are exact integers.  Ties go to the
smaller id, and a vector is no answer to its own id.

Defined results for odd input: vectors that are null, empty or hold a null or non-finite
component take no part; vectors of other dimensions are not compared; of rows that repeat
an id one is used; a query with fewer than ``k`` others returns them all.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlab.session import cut_lineage
from marketlab.sources.tables import read_table

#: Rows of a query tile and of a shard of vectors; partial lists that one merge takes.
TILE_ROWS, SHARD_ROWS, MERGED = 512, 4096, 16


def _integers(vector: Column, scale: int) -> Column:
    return F.transform(vector, lambda x: F.floor(x.cast("double") * F.lit(float(scale))))


def _usable(vector: Column) -> Column:
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    return vector.isNotNull() & (F.size(vector) > 0) & finite


def _packed(vectors: DataFrame, n_blocks: int, name: str) -> DataFrame:
    """Rows dealt to ``n_blocks`` blocks by a hash of their id: one row per block and dimension."""
    return (vectors.groupBy(F.size("v").alias("dim"), F.pmod(F.xxhash64("id"), F.lit(n_blocks)).alias(name))
            .agg(F.sort_array(F.collect_list(F.struct("id", "v"))).alias("rows"))
            .select("dim", name, F.col("rows.id").alias(f"{name}_ids"), F.flatten("rows.v").alias(f"{name}_values")))


def _best(scores: np.ndarray, own: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Columns and rows of the ``k`` best per row, where ``own`` marks pairs that don't count.

    Columns are in order of id, so a tie goes to the smaller column.
    """
    n = scores.shape[1]
    order = np.argsort(-scores, axis=1, kind="stable") if n <= 4 * k else None
    if order is None:
        # The k-th best score (after one pair that may not count) bounds what has to be sorted.
        bound = -np.partition(-scores, k, axis=1)[:, k]
        row, col = np.nonzero(scores >= bound[:, None])
    else:
        row, col = np.repeat(np.arange(len(scores)), n), order.ravel()
    keep = ~own[row, col]
    row, col = row[keep], col[keep]
    rank = np.lexsort((col, -scores[row, col], row))
    row, col = row[rank], col[rank]
    first = np.searchsorted(row, row, side="left")
    keep = np.arange(len(row)) - first < k
    return row[keep], col[keep]


def _multiply(k: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                one = {c: batch.column(c)[i] for c in batch.schema.names}
                dim = one["dim"].as_py()
                ids, others = (one[c].values.to_numpy(zero_copy_only=False) for c in ("tile_ids", "shard_ids"))
                a, b = (one[c].values.to_numpy(zero_copy_only=False).reshape(-1, dim) for c in ("tile_values", "shard_values"))
                # Products in double precision are exact below 2**53; whole numbers take over above.
                exact = float(np.abs(a).max()) * float(np.abs(b).max()) * dim < 2.0 ** 53
                scores = (a.astype("f8") @ b.astype("f8").T).astype("i8") if exact else a @ b.T
                row, col = _best(scores, ids[:, None] == others[None, :], k)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids[row]), pa.array(np.full(len(row), one["shard"].as_py(), "i8")),
                     pa.array(scores[row, col]), pa.array(others[col])], ["query_id", "part", "score", "id"])
    return run


def top_k(vectors: DataFrame, is_query: Column, k: int = 20, scale: int = 64,
          id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` best of all other rows for each query row."""
    usable = cut_lineage(vectors.where(_usable(F.col(vector_col)) & F.col(id_col).isNotNull()).select(
        F.col(id_col).alias("id"), F.coalesce(is_query, F.lit(False)).alias("is_query"),
        _integers(F.col(vector_col), scale).alias("v")).dropDuplicates(["id"]))
    n_rows, n_queries = usable.agg(F.count("*"), F.count_if("is_query")).first()
    n_shards, n_tiles = -(-n_rows // SHARD_ROWS) or 1, -(-n_queries // TILE_ROWS) or 1
    shards = _packed(usable, n_shards, "shard")
    tiles = (_packed(usable.where("is_query"), n_tiles, "tile")
             .withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(n_shards - 1)).cast("array<bigint>"))))
    pairs = tiles.join(shards, ["dim", "shard"]).repartition(F.col("tile"), F.col("shard"))
    parts = pairs.mapInArrow(_multiply(k), "query_id long, part long, score long, id long")

    lists = (parts.groupBy("query_id", "part")
             .agg(F.sort_array(F.collect_list(F.struct((-F.col("score")).alias("cost"), "id"))).alias("best")))
    while n_shards > 1:
        n_shards = -(-n_shards // MERGED)
        lists = (lists.groupBy("query_id", F.floor(F.col("part") / MERGED).alias("part"))
                 .agg(F.slice(F.sort_array(F.flatten(F.collect_list("best"))), 1, k).alias("best")))
    return lists.select("query_id", F.posexplode("best").alias("at", "b")).select(
        "query_id", (F.col("at") + 1).cast("int").alias("rank"), F.col("b.id").alias("vec_id"), (-F.col("b.cost")).alias("score"))


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 best partners of every 20th embedding among all others."""
    return top_k(read_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 20 == 0)
