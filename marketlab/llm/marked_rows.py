"""Tell most rows that a join would not change from the others, without moving them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlab.session import cut_lineage

#: Words of 64 bits in the table of marks; it is broadcast and has 16 MB at most.
WORDS = 1 << 20


def _place(key: Column) -> tuple[Column, Column]:
    spread = F.xxhash64(key)
    return spread.bitwiseAND(F.lit(WORDS - 1)), F.pmod(F.shiftright(spread, 40), F.lit(64)).cast("int")


def split_by_key(rows: DataFrame, key: str, keys: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``rows`` whose ``key`` may be among ``keys`` (its only column), and those whose key is surely not.

    Only the first part needs a join with what belongs to the keys.  A key of no interest falls into it
    if it shares a bit with another.  With far more keys than bits nearly all rows do, which costs time
    and changes no result.  Null counts as a key.
    """
    word, bit = _place(F.col(keys.columns[0]))
    marks = cut_lineage(keys.groupBy(word.alias("__word")).agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), bit)).alias("__bits")))
    word, bit = _place(F.col(key))
    marked = rows.withColumn("__at", word).join(F.broadcast(marks), F.col("__at") == F.col("__word"), "left")
    found = F.coalesce(F.call_function("shiftright", "__bits", bit).bitwiseAND(F.lit(1)) == 1, F.lit(False))
    return marked.where(found).select(*rows.columns), marked.where(~found).select(*rows.columns)
