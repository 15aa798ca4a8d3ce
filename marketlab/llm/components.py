"""Connected components of a graph of links, each named by its smallest member.

Alternating large-star and small-star steps: every step links the neighbours of a node to
the smallest of them, so paths shorten fast and the links end as stars.  Only minima per
node are gathered; the links themselves stay in joins that can be split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlab.session import cut_lineage


def _star(links: DataFrame, large: bool) -> DataFrame:
    """One step over links ``(a, b)`` with ``a > b``."""
    both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b"))) if large else links
    least = both.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))
    moved = both.join(least, "a")
    if large:
        out = moved.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        out = moved.select(F.col("b").alias("a"), F.col("least").alias("b")).union(least.select("a", F.col("least").alias("b")))
    return out.where("a != b").distinct()


def _are_stars(links: DataFrame) -> bool:
    """Whether every node has one link to a smaller one, or only links to larger ones."""
    ends = links.select(F.explode(F.array(*[F.struct(F.col(c).alias("id"), F.lit(int(c == "a")).alias("up"), F.lit(int(c == "b")).alias("down"))
                                            for c in "ab"])).alias("end")).select("end.*")
    return ends.groupBy("id").agg(F.sum("up").alias("up"), F.max("down").alias("down")).where("up + down > 1").isEmpty()


def components(links: DataFrame) -> DataFrame:
    """``id, component`` for every id of ``links`` (columns ``a`` and ``b``) but the smallest of each component."""
    links = links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    links = cut_lineage(links)
    while not _are_stars(links):
        links = cut_lineage(_star(_star(links, True), False))
    return links.select(F.col("a").alias("id"), F.col("b").alias("component"))
