"""Exact duplicates of texts, with frequent texts taken out before the shuffle.

Two texts are equal when they are identical after all ASCII white space is deleted.
A frequent-items sketch (the mergeable form of Misra-Gries counters) over the text
digests names the digests that many rows may share.  Those are counted exactly, with
partial sums on the map side, and their winners, at most ``frequent`` rows, are
broadcast, so the rows of a text copied millions of times never meet in one task.  All
other digests go through one ordinary shuffle.

Of equal texts the row with the most code points in its original text stays, then the
one with the smallest id.

Defined results for odd input: a null text counts as the empty text; an empty table gives
no rows; rows that repeat an id and text are marked alike, and one of them stays when copies
are dropped; a null id is kept as a value of its own and loses against any other id of equal
length.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlab.llm.marked_rows import split_by_key
from marketlab.session import cut_lineage
from marketlab.sources.tables import read_table

#: Space, tab, line feed, vertical tab, form feed and carriage return.
WHITE_SPACE = " \t\n\x0b\x0c\r"


def text_digest(text: Column) -> Column:
    """SHA-256 in lower-case hex of ``text`` without white space, in UTF-8."""
    return F.sha2(F.translate(F.coalesce(text, F.lit("")), WHITE_SPACE, ""), 256)


def _winners(rows: DataFrame) -> DataFrame:
    """One row per digest: the id that stays and the number of rows; only sums are shuffled."""
    per_length = rows.groupBy("digest", "n_points").agg(F.min("id").alias("id"), F.count("*").alias("n"))
    return per_length.groupBy("digest").agg(F.max_by("id", "n_points").alias("keep_id"), F.sum("n").alias("group_size"))


def exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 frequent: int = 1024, tracked: int = 8192) -> DataFrame:
    """One row per row of ``docs``: ``id, keep_id, group_size, kept, digest``.

    ``tracked`` is the number of counters of the sketch: a digest on more than about
    ``1 / tracked`` of the rows is sure to be seen.  ``frequent`` bounds the broadcast.
    Both only decide which path a digest takes, never the result.
    """
    text = F.col(text_col)
    rows = cut_lineage(docs.select(F.col(id_col).alias("id"), text_digest(text).alias("digest"),
                                   F.char_length(F.coalesce(text, F.lit(""))).alias("n_points")))
    heavy = (rows.agg(F.expr(f"approx_top_k(digest, {int(frequent)}, {int(tracked)})").alias("top"))
             .select(F.explode("top").alias("top")).where("top.count > 1").select(F.col("top.item").alias("digest")))
    winners = cut_lineage(_winners(rows.join(F.broadcast(heavy), "digest", "left_semi")))
    marked = rows.join(F.broadcast(winners), "digest", "left")

    per_text = Window.partitionBy("digest").orderBy(F.desc("n_points"), F.asc_nulls_last("id"))
    whole = per_text.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    ordinary = (marked.where(F.col("group_size").isNull())
                .withColumn("keep_id", F.first("id").over(whole))
                .withColumn("group_size", F.count("*").over(whole)))
    return (marked.where(F.col("group_size").isNotNull()).unionByName(ordinary)
            .select("id", "keep_id", "group_size", F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"), "digest"))


def drop_exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row of each group of equal texts; all columns stay as they are.

    Rows go by id and text, so another text with the same id stays.  Of rows that repeat
    both, one with the longest original text stays.
    """
    marked = (exact_copies(docs, id_col, text_col).groupBy(F.col("id").alias("__id"), F.col("digest").alias("__digest"))
              .agg(F.first("kept").alias("__kept"), F.count("*").alias("__n")).where("not __kept or __n > 1"))
    marked = cut_lineage(marked)
    docs, others = split_by_key(docs, id_col, marked.select("__id"))
    digest = text_digest(F.col(text_col))
    same = F.col(id_col).eqNullSafe(F.col("__id")) & (digest == F.col("__digest"))
    repeated = (docs.join(marked.where("__kept"), same, "left_semi").groupBy(F.col(id_col).alias("__id"), digest.alias("__digest"))
                .agg(F.max_by(F.struct(*docs.columns), F.char_length(F.coalesce(text_col, F.lit("")))).alias("__row")).select("__row.*"))
    return docs.join(marked, same, "left_anti").select(*docs.columns).unionByName(repeated).unionByName(others)


def document_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each row of ``documents``: which document of its group of equal texts stays."""
    return exact_copies(read_table(spark, tables_dir, "documents")).select(
        F.col("id").alias("doc_id"), "keep_id", "group_size", "kept", F.col("digest").alias("text_sha256"))
