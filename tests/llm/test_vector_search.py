"""Top-k lists against a brute-force search over small made-up vectors."""

import math
import random

from pyspark.sql import functions as F

from marketlab.llm import vector_search


def brute_force(rows, is_query, k, scale):
    usable = {i: [math.floor(scale * x) for x in v] for i, v in rows
              if v and all(x is not None and math.isfinite(x) for x in v)}
    out = set()
    for q in filter(is_query, usable):
        scored = sorted((-sum(a * b for a, b in zip(usable[q], v)), i) for i, v in usable.items()
                        if i != q and len(v) == len(usable[q]))
        out |= {(q, n, i, -s) for n, (s, i) in enumerate(scored[:k], 1)}
    return out


def test_matches_brute_force_with_many_ties(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "SHARD_ROWS", 16)
    monkeypatch.setattr(vector_search, "TILE_ROWS", 8)
    monkeypatch.setattr(vector_search, "MERGED", 3)
    random.seed(5)
    rows = [(i, [random.choice([-0.5, 0.0, 0.26, 1.0]) for _ in range(4)]) for i in range(300)]
    # Odd vectors: null, empty, null and non-finite components, another dimension, very large values.
    rows += [(400, None), (402, []), (404, [1.0, None, 0.0, 0.0]), (406, [1.0, float("nan"), 0.0, 0.0]),
             (408, [float("inf"), 0.0, 0.0, 0.0]), (410, [1.0, 2.0]), (412, [0.5, 2.0]), (414, [1e7, 1e7, 3.0, 1e7])]
    frame = spark.createDataFrame([(i, v, 0) for i, v in rows], "vec_id long, embedding array<double>, id int")
    got = vector_search.top_k(frame, F.col("vec_id") % 10 == 0, k=7).collect()
    assert {tuple(r) for r in got} == brute_force(rows, lambda i: i % 10 == 0, 7, 64) and len(got) == len(set(got))


def test_empty_table(spark):
    frame = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert vector_search.top_k(frame, F.col("vec_id") % 10 == 0).count() == 0
