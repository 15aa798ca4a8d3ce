"""Documents packed into training sequences of a fixed number of tokens: best two fit.

Each document is tokenised, gets an end token, and is cut only if it is longer than a
sequence.  Which lengths go together is planned on the histogram of piece lengths, which
has at most ``capacity`` entries however large the corpus is:

* a sequence starts with the longest length left and is filled greedily with the longest
  that still fits;
* then its smallest piece is replaced by two unpacked pieces that fill the gap it would
  leave more tightly, as long as there are such two;
* the same pattern repeats while its lengths last.

A piece finds its place from its rank among the pieces of its length.  Ranks are counted
in many buckets per length, so a length that a third of all pieces have is spread out.

Defined results for odd input: a null or empty text is a document of the end token alone;
rows that repeat an id are documents of their own; an empty table gives no rows.
"""

from __future__ import annotations

import base64
import json
import os
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlab.session import cut_lineage, in_small_batches
from marketlab.sources.tables import read_table

RANKS_FILE, VOCABULARY_FILE = "byte_bpe_50k.tiktoken", "byte_bpe_50k.json"
#: How the vocabulary splits a text before merging bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
PIECE = "doc_id long, piece int, start long, length long, ids_crc32 long"
#: Pieces per bucket in which ranks are counted, and the fewest buckets.
BUCKET_ROWS, LEAST_BUCKETS = 50_000, 256


class Encoder(dict):
    """Token ids of words, as little-endian 32-bit numbers, worked out once per word.

    A text may be cut before a single space without changing its tokens, because no token
    of this vocabulary has a space elsewhere than at its start.
    """

    def __init__(self, tokenizer_dir: str, most_words: int = 300_000):
        import regex
        import tiktoken

        with open(os.path.join(tokenizer_dir, RANKS_FILE), "rb") as f:
            ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, f)}
        with open(os.path.join(tokenizer_dir, VOCABULARY_FILE), encoding="utf-8") as f:
            control = {token["content"]: token["id"] for token in json.load(f)["added_tokens"]}
        ranks = {token: rank for token, rank in ranks.items() if rank not in control.values()}
        self.encoding = tiktoken.Encoding("byte_bpe", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=control)
        self.white_run = regex.compile(r"\s\s|^\s|\s$")
        self.most_words = most_words

    def plain(self, text: str) -> bytes:
        return np.array(self.encoding.encode(text, allowed_special="all"), "<u4").tobytes()

    def __missing__(self, word: str) -> bytes:
        if len(self) >= self.most_words:
            self.clear()
        ids = self[word] = self.plain(" " + word)
        return ids

    def ids(self, text: str) -> bytes:
        if not text or self.white_run.search(text):
            return self.plain(text)
        first, *rest = text.split(" ")
        return self.plain(first) + b"".join([self[w] for w in rest])


_encoders: dict[str, Encoder] = {}


def _cut(tokenizer_dir: str, capacity: int, end_id: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # One encoder per worker process: its words serve all tasks that run there.
        encoder = _encoders.setdefault(tokenizer_dir, None) or Encoder(tokenizer_dir)
        _encoders[tokenizer_dir] = encoder
        end = np.array([end_id], "<u4").tobytes()
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = encoder.ids(text.as_py() or "") + end
                n = len(ids) // 4
                # Only the first piece may be shorter than a sequence.
                cuts = [0, *range(n % capacity or capacity, n + 1, capacity)]
                rows += [(doc_id, k, a, b - a, zlib.crc32(ids[4 * a:4 * b])) for k, (a, b) in enumerate(zip(cuts, cuts[1:]))]
            columns = list(zip(*rows)) or [[]] * 5
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, pa.int32() if k == 1 else pa.int64()) for k, c in enumerate(columns)],
                ["doc_id", "piece", "start", "length", "ids_crc32"])
    return run


def plan(counts: dict[int, int], capacity: int) -> list[tuple[list[int], int]]:
    """Patterns ``(lengths, repeats)`` that use up ``counts`` pieces per length."""
    left = np.zeros(capacity + 1, "i8")
    for length, n in counts.items():
        left[length] = n
    patterns = []
    while left.any():
        free, lengths, gap = left.copy(), [], capacity
        while gap and (fit := np.flatnonzero(free[1:gap + 1])).size:
            lengths.append(int(fit[-1]) + 1)
            free[lengths[-1]] -= 1
            gap -= lengths[-1]
        while gap:
            smallest = lengths[-1]
            room = smallest + gap
            ones = np.flatnonzero(free[:room])  # length 0 never has pieces
            # The longest free length up to each size, and with it the best partner of each.
            longest = np.maximum.accumulate(np.where(free[:room] > 0, np.arange(room), 0))
            other = longest[room - ones]  if ones.size else ones
            same = (other == ones) & (free[ones] < 2)
            other = np.where(same, longest[np.maximum(ones - 1, 0)], other)
            total = np.where(other > 0, ones + other, 0)
            if not total.size or total.max() <= smallest:
                break
            best = int(total.argmax())
            pair = sorted((int(ones[best]), int(other[best])), reverse=True)
            free[smallest] += 1
            free[pair[0]] -= 1
            free[pair[1]] -= 1
            lengths[-1:] = pair
            gap = room - sum(pair)
            lengths.sort(reverse=True)
        used = Counter(lengths)
        repeats = min(int(left[n]) // k for n, k in used.items())
        for n, k in used.items():
            left[n] -= k * repeats
        patterns.append((lengths, repeats))
    return patterns


def _places(patterns: list[tuple[list[int], int]]) -> dict[str, np.ndarray]:
    """Runs of ranks of a length: their first rank, first sequence and offset, in order."""
    taken: Counter = Counter()
    runs, sequence = [], 0
    for lengths, repeats in patterns:
        offset = 0
        for n in lengths:
            runs.append((n, taken[n], sequence, offset))
            taken[n] += repeats
            offset += n
        sequence += repeats
    table = np.array(sorted(runs), "i8").reshape(-1, 4)
    return dict(zip(("length", "rank", "sequence", "offset"), table.T))


def _place(table):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        runs = table.value
        keys = runs["length"] << 50 | runs["rank"]
        for batch in batches:
            length, rank = (batch.column(c).to_numpy() for c in ("length", "rank"))
            at = np.searchsorted(keys, length << 50 | rank, "right") - 1
            found = [*batch.columns[:-1], pa.array(runs["sequence"][at] + rank - runs["rank"][at]), pa.array(runs["offset"][at])]
            yield pa.RecordBatch.from_arrays(found, [*batch.schema.names[:-1], "sequence_id", "offset"])
    return run


@in_small_batches
def pack(docs: DataFrame, tokenizer_dir: str, capacity: int = 1024, end_id: int = 2,
         id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per piece of a document: where it starts there, and its place in a sequence."""
    spark = docs.sparkSession
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    pieces = cut_lineage(texts.mapInArrow(_cut(tokenizer_dir, capacity, end_id), PIECE))
    counts = {r.length: r.n for r in pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}
    table = spark.sparkContext.broadcast(_places(plan(counts, capacity)))

    n_buckets = max(LEAST_BUCKETS, sum(counts.values()) // BUCKET_ROWS)
    pieces = pieces.withColumn("bucket", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(n_buckets)))
    before = Window.partitionBy("length").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    firsts = (pieces.groupBy("length", "bucket").agg(F.count("*").alias("n"))
              .select("length", "bucket", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first")))
    inside = F.row_number().over(Window.partitionBy("length", "bucket").orderBy("doc_id", "piece"))
    ranked = (pieces.withColumn("inside", inside).join(firsts, ["length", "bucket"])
              .select("doc_id", "piece", "start", "length", "ids_crc32", (F.col("first") + F.col("inside") - 1).alias("rank")))
    return ranked.mapInArrow(_place(table), f"{PIECE}, sequence_id long, offset long")


def sequences(docs: DataFrame, placed: DataFrame, tokenizer_dir: str, end_id: int = 2) -> DataFrame:
    """The packed sequences themselves: ``sequence_id, ids``, for documents of unique ids."""
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(tokenizer_dir)
        for batch in batches:
            ids = [[*np.frombuffer(encoder.ids(t.as_py() or ""), "<u4").tolist(), end_id] for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(ids, pa.list_(pa.int32()))], ["doc_id", "ids"])

    tokens = docs.select("doc_id", "text").mapInArrow(encode, "doc_id long, ids array<int>")
    part = F.struct("offset", F.slice("ids", (F.col("start") + 1).cast("int"), F.col("length").cast("int")).alias("ids"))
    return (placed.join(tokens, "doc_id").groupBy("sequence_id")
            .agg(F.flatten(F.sort_array(F.collect_list(part))["ids"]).alias("ids")))


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into sequences of 1024 tokens."""
    return pack(read_table(spark, tables_dir, "documents"), os.environ["TOKENIZER_DIR"])
