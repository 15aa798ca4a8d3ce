"""How far each source's use of words departs from its language and from the other sources.

Counts of terms are compared as smoothed whole-number shares.  Each source of a language is a
segment tree over the numbered terms, and the trees are hash-consed: subtrees with the same
counts, in whatever source and place, are one shared node.  To compare two sources both trees
are walked together from their roots; a pair of nodes that comes up many times is priced once.
The language as a whole is one more tree.  There every pair of nodes also keeps the largest
excess of a single term below it, and only nodes that can hold one of the largest are opened.

Terms are dealt into blocks of about ``BLOCK`` and sources into tiles of about ``TILE``.  A task
holds the trees of two tiles over one block, however many terms and sources a language has; the
prices of the blocks add up to those of the whole trees.

All arithmetic is exact for languages of up to 9e15 terms.

Defined results for odd input: null text, language and source count as empty strings; a source
without terms takes part with counts of zero; in a language without frequent terms all sources
are 0 apart; a language with one source has no pairs; an empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlab.llm.text_arrays import texts, words
from marketlab.session import cut_lineage
from marketlab.sources.tables import read_table

#: Mean number of terms of a block; nearly all blocks then fit 2048 places.
BLOCK, TILE = 1900, 32
#: Pairs of sources whose trees are walked at the same time.
TOGETHER = 64
#: ASCII characters other than letters; all other characters belong to terms.
NOT_TERMS = np.array([i < 128 and not chr(i).isalpha() for i in range(256)])
SCALE, WEIGHT = 1_000_000_000, 5


def _term_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``lang, source, term, n, n_docs`` from ``lang, source, text``, summed over some texts each."""
    for batch in batches:
        langs, sources = (batch.column(i).dictionary_encode() for i in (0, 1))
        groups = langs.indices.to_numpy().astype("i8") * len(sources.dictionary) + sources.indices.to_numpy()
        for row, data, offsets in texts(batch.column(2)):
            hashes, starts, ends, first = words(data, offsets, NOT_TERMS)
            if not len(hashes):
                continue
            _, example, term = np.unique(hashes, return_index=True, return_inverse=True)
            size = len(example)
            doc = np.repeat(np.arange(len(first) - 1), np.diff(first))
            in_doc, n = np.unique(doc * size + term, return_counts=True)
            found, place = np.unique(groups[row + in_doc // size] * size + in_doc % size, return_inverse=True)
            sample, group = example[found % size], found // size
            lower = np.where((data >= 65) & (data <= 90), data + 32, data).astype("u1").tobytes()
            terms = [lower[a:b].decode("utf-8", "replace") for a, b in zip(starts[sample].tolist(), ends[sample].tolist())]
            yield pa.RecordBatch.from_arrays(
                [langs.dictionary.take(pa.array(group // len(sources.dictionary))), sources.dictionary.take(pa.array(group % len(sources.dictionary))),
                 pa.array(terms, pa.string()), pa.array(np.bincount(place, n).astype("i8")), pa.array(np.bincount(place))],
                ["lang", "source", "term", "n", "n_docs"])


def shares(count: np.ndarray, total: np.ndarray) -> np.ndarray:
    """``1 + floor(SCALE * (count + WEIGHT) / total)``, by long division with three digits at a time."""
    whole, rest = np.divmod(count + WEIGHT, total)
    for _ in range(3):
        more, rest = np.divmod(rest * 1000, total)
        whole = whole * 1000 + more
    return whole + 1


class Forest:
    """Hash-consed segment trees, one for each row of ``counts``; -1 marks places without a term.

    ``levels`` has the two children of every inner node, from the nodes above the leaves to the roots.
    """

    def __init__(self, counts: np.ndarray):
        self.leaves, nodes = np.unique(counts, return_inverse=True)
        nodes, self.levels = nodes.reshape(counts.shape), []
        while nodes.shape[1] > 1:
            known = nodes.max() + 1
            children, above = np.unique(nodes[:, ::2] * known + nodes[:, 1::2], return_inverse=True)
            self.levels.append((children // known, children % known))
            nodes = above.reshape(len(nodes), -1)
        self.roots = nodes[:, 0]

    def walk(self, a: np.ndarray, b: np.ndarray, totals: np.ndarray) -> tuple[np.ndarray, list[tuple]]:
        """How far each tree of ``a`` is from that of ``b``, and the pairs of nodes met.

        The pairs come level by level from the leaves up, as ``(excess, first, second)``: the largest
        excess of ``a`` below each pair, and where its two halves are among the pairs one level down.
        """
        which, left, right, halves = np.arange(len(a)), self.roots[a], self.roots[b], []
        for first, second in reversed(self.levels):
            size = max(first.max(), second.max()) + 1
            pairs, place = np.unique(np.concatenate([(which * size + child[left]) * size + child[right] for child in (first, second)]), return_inverse=True)
            halves.append((place[:len(which)], place[len(which):]))
            which, left, right = pairs // size // size, pairs // size % size, pairs % size
        x, y = self.leaves[left], self.leaves[right]
        gap = np.where(x < 0, 0, shares(x, totals[a[which]]) - shares(y, totals[b[which]]))
        price, excess = np.abs(gap), np.where(x > 0, np.maximum(gap, 0), 0)
        met = [(excess, None, None)]
        for first, second in reversed(halves):
            price, excess = price[first] + price[second], np.maximum(excess[first], excess[second])
            met.append((excess, first, second))
        return price, met


def largest(met: list[tuple], most: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and sizes of the ``most`` largest excesses of the first pair of trees walked, and all their equals."""
    node, place = np.zeros(1, "i8"), np.zeros(1, "i8")
    for excess, first, second in reversed(met):
        found = excess[node]
        open_ = found >= max(1, np.partition(found, -most)[-most] if len(found) > most else 1)
        node, place, found = node[open_], place[open_], found[open_]
        if first is not None:
            node, place = np.concatenate([first[node], second[node]]), np.concatenate([place * 2, place * 2 + 1])
    return place, found


def _compare(most: int):
    """Distances between the sources of two tiles over one block, and each source's most outstanding terms.

    Every row is a tree.  That of the language has the block's terms; it comes where a tile meets itself.
    """
    def run(table: pa.Table) -> pa.Table:
        trees = table.to_pylist()
        lang, tile_a, tile_b = trees[0]["lang"], trees[0]["tile_a"], trees[0]["tile_b"]
        places = trees[0]["places"]
        counts = np.full((len(trees), 1 << max(places - 1, 0).bit_length()), -1)
        counts[:, :places] = 0
        for row, tree in zip(counts, trees):
            row[[c["slot"] for c in tree["cells"] or []]] = [c["n"] for c in tree["cells"] or []]
        forest, totals = Forest(counts), np.array([max(tree["total"], 1) for tree in trees])
        whole = [i for i, tree in enumerate(trees) if tree["source"] is None]
        one, two = ([i for i, tree in enumerate(trees) if tree["tile"] == tile] for tile in (tile_a, tile_b))
        pairs = [(i, j) for i in one for j in two if tile_a != tile_b or i < j]
        rows = []
        for at in range(0, len(pairs), TOGETHER):
            a, b = np.array(pairs[at:at + TOGETHER]).T
            names = [(trees[i]["source"], trees[j]["source"]) for i, j in zip(a, b)]
            for (x, y), price in zip(names, forest.walk(a, b, totals)[0].tolist()):
                rows += [(x, "pair", y, price), (y, "pair", x, price)]
        for i in one if whole else []:
            place, excess = largest(forest.walk(np.array([i]), np.array(whole), totals)[1], most)
            terms = {c["slot"]: c["term"] for c in trees[whole[0]]["cells"] or []}
            rows += [(trees[i]["source"], "term", terms[p], value) for p, value in zip(place.tolist(), excess.tolist())]
        columns = list(zip(*rows)) or [()] * 4
        return pa.table([pa.array([lang] * len(rows), pa.string()), *(pa.array(c, t) for c, t in zip(columns, [pa.string()] * 3 + [pa.int64()]))],
                        ["lang", "source", "part", "item", "value"])
    return run


def divergence(docs: DataFrame, min_docs: int = 30, top: int = 50) -> DataFrame:
    """Compare the ``source`` groups of each ``lang`` by the terms that ``min_docs`` of its documents have.

    Returns ``lang, source, part, item, value, rank``.  Part ``pair`` has the distance to every other
    source: the summed differences of all terms' shares, in units of 1 / ``SCALE``.  Part ``term`` has
    the ``top`` terms that the source uses more than its language does, by that excess.
    """
    text = lambda name: F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name)
    docs = docs.select(text("lang"), text("source"), text("text"))
    counts = cut_lineage(docs.mapInArrow(_term_counts, "lang string, source string, term string, n long, n_docs long")
                         .groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("n_docs").alias("n_docs")))
    sources = cut_lineage(docs.select("lang", "source").distinct())
    terms = counts.groupBy("lang", "term").agg(F.sum("n").alias("n"), F.sum("n_docs").alias("n_docs")).where(F.col("n_docs") >= min_docs)
    terms = cut_lineage(terms.select("lang", "term", "n"))

    # Languages with their number of terms, of blocks and of tiles.
    langs = sources.groupBy("lang").agg(F.ceil(F.count("*") / TILE).alias("tiles")).join(
        terms.groupBy("lang").agg(F.count("*").alias("kept"), F.sum("n").alias("n_lang")), "lang", "left").na.fill(0)
    langs = cut_lineage(langs.withColumn("blocks", F.greatest(F.lit(1), F.ceil(F.col("kept") / BLOCK))))
    in_block = Window.partitionBy("lang", "block")
    terms = cut_lineage(terms.join(langs.select("lang", "blocks"), "lang").withColumn("block", F.expr("pmod(xxhash64(term), blocks)"))
                        .withColumn("slot", F.row_number().over(in_block.orderBy(F.desc("n"), "term")) - 1))
    places = terms.groupBy("lang", "block").agg(F.count("*").cast("int").alias("places"))

    cells = cut_lineage(counts.select("lang", "source", "term", "n").join(terms.select("lang", "term", "block", "slot"), ["lang", "term"])
                        .groupBy("lang", "source", "block").agg(F.sum("n").alias("n"), F.collect_list(F.struct("slot", "n", F.lit(None).cast("string").alias("term"))).alias("cells")))
    totals = cells.groupBy("lang", "source").agg(F.sum("n").alias("n_source"))
    whole = terms.groupBy("lang", "block").agg(F.collect_list(F.struct("slot", "n", "term")).alias("cells")).join(langs, "lang").select(
        "lang", F.lit(None).cast("string").alias("source"), "block", F.col("n_lang").alias("n"), "kept", F.lit(-1).cast("long").alias("tile"),
        F.explode(F.expr("transform(sequence(0, tiles - 1), t -> struct(t as tile_a, t as tile_b))")).alias("at"), "cells")
    trees = (sources.join(langs, "lang").join(totals, ["lang", "source"], "left")
             .withColumn("tile", F.expr("pmod(xxhash64(source), tiles)")).withColumn("block", F.explode(F.expr("sequence(0, blocks - 1)")))
             .join(cells.drop("n"), ["lang", "source", "block"], "left")
             .select("lang", "source", "block", F.coalesce("n_source", F.lit(0)).alias("n"), "kept", "tile",
                     F.explode(F.expr("transform(sequence(0, tiles - 1), t -> struct(least(t, tile) as tile_a, greatest(t, tile) as tile_b))")).alias("at"), "cells"))
    trees = (trees.unionByName(whole).join(places, ["lang", "block"], "left")
             .select("lang", "source", "block", "tile", "at.*", (F.col("n") + WEIGHT * F.col("kept")).alias("total"), F.coalesce("places", F.lit(0)).alias("places"), "cells"))
    found = (trees.groupBy("lang", "block", "tile_a", "tile_b").applyInArrow(_compare(top), "lang string, source string, part string, item string, value long")
             .groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value")))
    rank = F.row_number().over(Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item"))
    return found.withColumn("rank", rank).where((F.col("part") == "pair") | (F.col("rank") <= top))


def document_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The sources of ``documents``, compared within each language."""
    return divergence(read_table(spark, tables_dir, "documents"))
