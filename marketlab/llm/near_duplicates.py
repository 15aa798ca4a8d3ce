"""Near duplicates: a Jaccard similarity join over word shingles, and its components.

The join is exact.  It uses prefix filtering with adaptive multi-match prefixes: shingles
have one global order, rare ones first, and of two texts as similar as asked for, the first
``size - required + m`` shingles of both must share at least ``m``.  Each text takes the
``m`` for which the estimated cost of reading the shingles' lists and of verifying what they
bring is least; a pair is verified only if it shares the smaller ``m`` of the two.

How frequent a shingle is comes from counters over all texts, of a fixed number
(``COUNTERS``), so the table that tasks receive never grows.  A counter that several
shingles share only worsens the order, not the result.

Texts with equal shingle sets count as one.  So that a large group of similar texts doesn't
bring all its pairs, each shingle's list has a pivot, and texts that share as many of a pivot's
lists as asked for are first compared with it.  A text with more shingles outside the pivot than
it may have outside a similar text must share one of them with it.  Such pairs are left out of
the list and searched by prefixes of the shingles outside the pivot instead, which edited copies
of one text rarely share.  Texts that are already connected are not paired.

Different texts that quote the same passage share its lists too.  To tell them apart before they
are paired, each text has the counts of its shingles by ``SPREAD`` parts of the hash range.  What
one text has more of in any part, the other lacks, so the counts bound the number of common
shingles from above, and no similar pair is lost.

Texts stay where they are: a table of ``MARKS`` bits tells the tasks which ones to verify, and
only the shingle sets of those are shuffled.

Defined results for odd input: a null text counts as empty; a text without words has no
shingles and no links; one with fewer words than a shingle is one shingle; rows that repeat
an id belong to one document only if their texts do; an empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlab.llm.components import components
from marketlab.llm.marked_rows import split_by_key
from marketlab.llm.text_arrays import list_array, mix, shingle_sets
from marketlab.session import cut_lineage, in_small_batches
from marketlab.sources.tables import read_table

#: Counters of shingle frequency, and how many of them travel in one row.
COUNTERS, WIDTH = 1 << 20, 64
#: The largest number of shared prefix shingles that a text may ask for, and the cost of
#: verifying a pair beside that of reading one entry of a list.
MOST_SHARED, VERIFY_COST = 8, 20
#: Bits of the table that marks the texts to verify.
MARKS = 1 << 26
#: Parts of the hash range in which the shingles of a text are counted, each up to 127.
SPREAD = 128


def _count_shingles(n_words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(COUNTERS, "i8")
        for batch in batches:
            for found in shingle_sets(batch.column(0), n_words):
                np.add.at(counts, (found & np.uint64(COUNTERS - 1)).astype("i8"), 1)
        table = counts.reshape(-1, WIDTH)
        rows = np.flatnonzero(table.any(axis=1))
        yield pa.RecordBatch.from_arrays([pa.array(rows), *(pa.array(table[rows, i]) for i in range(WIDTH))],
                                         ["at", *(f"c{i}" for i in range(WIDTH))])
    return run


def shingle_counts(docs: DataFrame, n_words: int) -> np.ndarray:
    """The counters over all texts of column ``text``: ``COUNTERS`` whole numbers."""
    columns = [f"c{i}" for i in range(WIDTH)]
    parts = docs.select("text").mapInArrow(_count_shingles(n_words), ", ".join(f"{c} long" for c in ["at", *columns]))
    total = parts.groupBy("at").agg(*[F.sum(c).alias(c) for c in columns]).toArrow()
    counts = np.zeros((COUNTERS // WIDTH, WIDTH), "i8")
    if total.num_rows:
        counts[total.column("at").to_numpy()] = np.stack([total.column(c).to_numpy() for c in columns], axis=1)
    return counts.ravel()


def _required(size: np.ndarray | int, percent: int):
    """Shingles that a text of ``size`` shares at least with any text similar to it."""
    return (percent * size + 99) // 100


def _prefix(found: np.ndarray, counts: np.ndarray, usual: float, percent: int) -> tuple[int, np.ndarray, int]:
    """``m``, the first shingles of a set in the global order, and how many of the set are rare."""
    load = counts[(found & np.uint64(COUNTERS - 1)).astype("i8")]
    order = np.lexsort((found, load))
    spare = len(found) - _required(len(found), percent)
    shared = np.arange(1, min(MOST_SHARED, len(found) - spare) + 1)
    read = np.cumsum(np.maximum(load[order[:spare + shared[-1]]] - usual, 1))[spare + shared - 1]
    best = int(np.argmin(read + VERIFY_COST * read / shared))
    return int(shared[best]), found[order[:spare + shared[best]]], int((load <= usual + 4 * usual ** 0.5 + 4).sum())


def _signatures(n_words: int, percent: int, table):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = table.value
        usual = float(np.median(counts))
        for batch in batches:
            for rows in (batch.slice(i, 1000) for i in range(0, batch.num_rows, 1000)):
                sizes, one, two, shared, prefixes, rare, spread = [], [], [], [], [], [], []
                for found in shingle_sets(rows.column(1), n_words):
                    sizes.append(len(found))
                    one.append(found.sum(dtype="u8"))
                    two.append(mix(found).sum(dtype="u8"))
                    m, prefix, own = _prefix(found, counts, usual, percent) if len(found) else (0, found, 0)
                    shared.append(m)
                    rare.append(own)
                    prefixes.append(prefix)
                    spread.append(np.minimum(np.bincount((found >> np.uint64(57)).astype("i8"), minlength=SPREAD), 127))
                yield pa.RecordBatch.from_arrays(
                    [rows.column(0), pa.array(sizes, pa.int64()), pa.array(np.array(one, "u8").view("i8")),
                     pa.array(np.array(two, "u8").view("i8")), pa.array(shared, pa.int64()), list_array(prefixes), pa.array(rare, pa.int64()),
                     pa.FixedSizeListArray.from_arrays(pa.array(np.concatenate(spread).astype("i1")), SPREAD).cast(pa.list_(pa.int8()))],
                    ["id", "size", "sum1", "sum2", "shared", "prefix", "rare", "spread"])
    return run


def _marks(ids: DataFrame) -> np.ndarray:
    """``MARKS`` bits, those of ``ids`` set.  Ids that share a bit are only read in vain."""
    word, bit = F.expr(f"shiftright(id & {MARKS - 1}, 6)"), F.expr("shiftleft(1L, cast(id & 63 as int))")
    found = ids.groupBy(word.alias("word")).agg(F.bit_or(bit).alias("bits")).toArrow()
    words = np.zeros(MARKS // 64, "i8")
    words[found.column("word").to_numpy()] = found.column("bits").to_numpy()
    return words


def _sets(n_words: int, table, marks):
    """Whole shingle sets, in the global order, of the marked texts."""
    def marked(ids: pa.Array) -> pa.Array:
        at = ids.to_numpy(zero_copy_only=False) & (MARKS - 1)
        return pa.array((marks.value[at >> 6] >> (at & 63)) & 1 == 1)

    def ordered(found: np.ndarray) -> np.ndarray:
        return found[np.lexsort((found, table.value[(found & np.uint64(COUNTERS - 1)).astype("i8")]))]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(marked(batch.column(0)))
            for rows in (batch.slice(i, 500) for i in range(0, batch.num_rows, 500)):
                yield pa.RecordBatch.from_arrays([rows.column(0), list_array([ordered(found) for found in shingle_sets(rows.column(1), n_words)])],
                                                 ["id", "found"])
    return run


def _similar_sizes(a: str, b: str, percent: int):
    return F.least(a, b) * 100 >= F.greatest(a, b) * percent


def _may_overlap(percent: int):
    """Whether two texts may be similar by what ``a`` has more of than ``b`` in the parts of the hash range."""
    return F.expr(f"""(size_a - aggregate(zip_with(spread_a, spread_b, (x, y) -> greatest(x - y, 0)), 0, (sum, more) -> sum + more)) * {100 + percent}
                      >= (size_a + size_b) * {percent}""")


def _compared(pairs: DataFrame, texts: DataFrame, n_words: int, percent: int, table) -> DataFrame:
    """The pairs ``(a, b)`` with ``linked``, ``n_beyond`` and ``beyond``.

    These are the number of shingles of ``b`` outside ``a`` and the first of them: any text
    that shares some of them with ``b`` and is similar to it shares one of those.
    """
    pairs = cut_lineage(pairs)
    marks = texts.sparkSession.sparkContext.broadcast(_marks(pairs.select(F.col("a").alias("id")).union(pairs.select("b"))))
    sets = cut_lineage(texts.where("id is not null").mapInArrow(_sets(n_words, table, marks), "id long, found array<long>"))
    marks.destroy()
    both = (pairs.join(sets.select(F.col("id").alias("b"), F.col("found").alias("found_b")), "b")
            .join(sets.select(F.col("id").alias("a"), F.col("found").alias("found_a")), "a")
            .withColumn("more", F.array_except("found_b", "found_a")))
    n_beyond, size_a, size_b = F.size("more"), F.size("found_a"), F.size("found_b")
    common = size_b - n_beyond
    spare = F.floor(size_b * (100 - percent) / 100).cast("int")
    return cut_lineage(both.select("a", "b", (common * 100 >= (size_a + size_b - common) * percent).alias("linked"),
                                   n_beyond.alias("n_beyond"), F.slice("more", 1, spare + 1).alias("beyond")))


def _apart(entries: DataFrame, spreads: DataFrame, percent: int) -> DataFrame:
    """Pairs of texts on a list that are not yet connected and share as many lists as asked for.

    ``entries`` has ``list, id, size, shared, component, n_beyond``; the last is null if the text
    was not compared with the list's pivot.  Pairs that must share a shingle outside the pivot
    are left out.  Texts of the component that holds most of a list are not paired with each other.
    """
    main = (entries.groupBy("list", "component").agg(F.count("*").alias("n"))
            .groupBy("list").agg(F.max_by("component", "n").alias("main"), F.count("*").alias("parts")).where("parts > 1"))
    rows = cut_lineage(entries.join(main.select("list", "main"), "list").join(spreads, "id").withColumn("other", F.col("component") != F.col("main")))
    columns = ["id", "size", "shared", "component", "n_beyond", "other", "spread"]
    left, right = (rows.select("list", *[F.col(c).alias(f"{c}_{x}") for c in columns]) for x in "ab")
    outside = " or ".join(f"n_beyond_{x} * {100 + percent} > size_{x} * 100 - size_{y} * {percent}" for x, y in ("ab", "ba"))
    elsewhere = F.expr(f"n_beyond_a is not null and n_beyond_b is not null and ({outside})")
    return (left.where("other_a").join(right, "list")
            .where((F.col("component_a") != F.col("component_b")) & _similar_sizes("size_a", "size_b", percent)
                   & F.expr("not other_b or id_a < id_b") & ~elsewhere & _may_overlap(percent))
            .groupBy(F.least("id_a", "id_b").alias("a"), F.greatest("id_a", "id_b").alias("b"))
            .agg(F.count("*").alias("n"), F.min(F.least("shared_a", "shared_b")).alias("asked")).where("n >= asked").select("a", "b"))


@in_small_batches
def near_duplicates(docs: DataFrame, n_words: int = 5, percent: int = 80,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id, size, component`` per row: the size of its shingle set and the smallest id it is linked to.

    Two texts are linked when the Jaccard similarity of their sets of ``n_words``-word
    shingles is ``percent`` or more; links carry over.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    table = docs.sparkSession.sparkContext.broadcast(shingle_counts(texts, n_words))
    rows = cut_lineage(texts.mapInArrow(_signatures(n_words, percent, table),
                                        "id long, size long, sum1 long, sum2 long, shared long, prefix array<long>, rare long, spread array<tinyint>"))
    filled = rows.where("size > 0")
    classes = filled.groupBy("size", "sum1", "sum2").agg(F.min("id").alias("first"))
    firsts = filled.join(classes.select(F.col("first").alias("id")), "id", "left_semi").dropDuplicates(["id"])

    # The lists of all prefix shingles that at least two texts have, each with a pivot: the
    # text with the fewest shingles of its own, which in a group of edited copies is nearest
    # to what they were copied from.  Equal ones are told apart by their id.
    rank = F.col("rare") * (1 << 40) + F.pmod("id", F.lit(1 << 40))
    entries = firsts.select("id", rank.alias("rank"), F.explode("prefix").alias("shingle"))
    lists = entries.groupBy("shingle").agg(F.count("*").alias("n"), F.min_by("id", "rank").alias("pivot")).where("n > 1")
    entries = cut_lineage(entries.select("id", "shingle").join(lists.select("shingle", "pivot"), "shingle"))
    asks = firsts.select("id", "size", "shared")
    one, other = (asks.select(F.col("id").alias(x), F.col("size").alias(f"size_{x}"), F.col("shared").alias(f"shared_{x}")) for x in "ab")
    stars = (entries.where("id != pivot").groupBy(F.col("pivot").alias("a"), F.col("id").alias("b")).agg(F.count("*").alias("n"))
             .join(other, "b").join(one, "a")
             .where(_similar_sizes("size_a", "size_b", percent) & F.expr("n >= least(shared_a, shared_b)")).select("a", "b"))
    compared = _compared(stars, texts, n_words, percent, table)
    links = compared.where("linked").select("a", "b")

    # Then pairs of texts that are still apart: on the same lists, and on lists of the
    # shingles outside a pivot that both were compared with.
    known = components(links)
    outside = compared.select(F.col("a").alias("pivot"), F.col("b").alias("id"), "n_beyond")
    named = lambda rows: rows.join(known, "id", "left").withColumn("component", F.coalesce("component", "id"))
    entries = named(entries.join(outside, ["pivot", "id"], "left").join(asks, "id")).select(
        F.col("shingle").alias("list"), "id", "size", "shared", "component",
        F.when(F.col("id") == F.col("pivot"), 0).otherwise(F.col("n_beyond")).alias("n_beyond"))
    beyond = (compared.select(F.col("b").alias("id"), F.col("a").alias("pivot"), F.explode("beyond").alias("shingle"))
              .join(firsts.select("id", "size"), "id"))
    beyond = named(beyond).select(F.xxhash64("pivot", "shingle").alias("list"), "id", "size", F.lit(1).cast("long").alias("shared"),
                                  "component", F.lit(None).cast("int").alias("n_beyond"))
    spreads = firsts.select("id", "spread")
    pairs = _apart(entries, spreads, percent).union(_apart(beyond, spreads, percent)).distinct()
    links = links.union(_compared(pairs, texts, n_words, percent, table).where("linked").select("a", "b"))
    table.destroy()

    named = classes.join(components(links).withColumnRenamed("id", "first"), "first", "left")
    return (rows.select("id", "size", "sum1", "sum2").join(named, ["size", "sum1", "sum2"], "left")
            .select("id", "size", F.coalesce("component", "first", "id").alias("component")))


def drop_near_duplicates(docs: DataFrame, n_words: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with the smallest id of each group of near duplicates; all columns stay as they are."""
    dropped = cut_lineage(near_duplicates(docs, n_words, percent).where("id != component")
                          .select(F.col("id").cast(docs.schema["doc_id"].dataType).alias("doc_id")))
    docs, others = split_by_key(docs, "doc_id", dropped)
    return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns).unionByName(others)


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each document its number of 3-word shingles and its group at 90 percent similarity."""
    found = near_duplicates(read_table(spark, tables_dir, "documents"), n_words=3, percent=90)
    return found.select(F.col("id").alias("doc_id"), F.col("size").alias("n_shingles"), F.col("component").alias("component_id"))
