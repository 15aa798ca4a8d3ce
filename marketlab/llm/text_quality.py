"""Text quality from a byte-level convolutional network.

Filters of ``WIDTH`` bytes run over the whole text.  Each filter's strongest response within a
chunk of two ``STEP``s describes the chunk, and chunks overlap by one step.  A layer of hidden
units reads every chunk; a unit's strongest response over all chunks describes the text, and the
units combine into one probability.  As units may also answer to weak filters, the network can
notice what a chunk lacks.

Training is plain NumPy with stochastic gradients on a bounded sample: about ``sample`` labelled
texts of at most ``LONGEST`` bytes.   Scoring reads whole texts.

Defined results for odd input: a null text counts as empty and gets the score of blank space;
without labelled texts every score is 0.5; an empty table gives no rows.
"""

from __future__ import annotations

from dataclasses import dataclass, fields

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlab.llm.text_arrays import texts
from marketlab.sources.tables import read_table

WIDTH, STEP, LONGEST = 5, 128, 6_000
TRAITS, FILTERS, UNITS = 8, 24, 12


@dataclass
class Network:
    """Traits of each byte value, filters over them, hidden units and their weights."""

    traits: np.ndarray
    filters: np.ndarray
    cut: np.ndarray
    units: np.ndarray
    bias: np.ndarray
    weights: np.ndarray
    shift: np.ndarray

    @classmethod
    def start(cls, seed: int) -> Network:
        """Small random weights."""
        some = np.random.default_rng(seed).normal
        return cls(*(some(0, scale, shape).astype("f4") for scale, shape in (
            (0.5, (256, TRAITS)), (0.3, (WIDTH, TRAITS, FILTERS)), (0.1, FILTERS), (0.3, (FILTERS, UNITS)), (0.1, UNITS), (0.3, UNITS), (0, 1))))

    def responses(self, data: np.ndarray) -> np.ndarray:
        """The answer of every filter at every place but the last ``WIDTH - 1``."""
        n = len(data) - WIDTH + 1
        out = np.take(self.traits @ self.filters[0] + self.cut, data[:n], axis=0)
        for k in range(1, WIDTH):
            out += np.take(self.traits @ self.filters[k], data[k:k + n], axis=0)
        return out

    def answers(self, strongest: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Log odds of texts from the strongest responses per step, with the chunks, the units' answers and the best of these."""
        chunk = np.maximum(np.maximum(strongest[:-1], strongest[1:]), 0)
        answer = np.maximum(chunk @ self.units + self.bias, 0)
        answer[first[1:-1] - 1] = -1  # these chunks reach from one text into the next
        best = np.maximum.reduceat(answer, first[:-1], axis=0)
        return best @ self.weights + self.shift, chunk, answer, best

    def scores(self, data: np.ndarray, first: np.ndarray, steps: int = 128) -> np.ndarray:
        """Probabilities of padded texts; responses are held for some ``steps`` at a time."""
        parts = [data[at:at + steps * STEP + WIDTH - 1] for at in range(0, len(data) - WIDTH + 1, steps * STEP)]
        strongest = np.concatenate([self.responses(part).reshape(-1, STEP, FILTERS).max(axis=1) for part in parts])
        return 1 / (1 + np.exp(-self.answers(strongest, first)[0].astype("f8")))


def _padded(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Texts with blank space before each, so that no filter sees two: bytes, where steps begin, and where each text's chunks begin.

    A text of n steps has n - 1 chunks; every text has two steps at least.
    """
    steps = np.maximum(2, -(-(np.diff(offsets) + WIDTH - 1) // STEP))
    first = np.concatenate([[0], np.cumsum(steps)])
    out = np.full(first[-1] * STEP + WIDTH - 1, 32, "u1")
    out[np.arange(len(data)) + np.repeat(first[:-1] * STEP + WIDTH - 1 - offsets[:-1], np.diff(offsets))] = data
    return out, first


def _gradient(net: Network, data: np.ndarray, first: np.ndarray, good: np.ndarray) -> Network:
    """Slope of the mean log loss for each weight.  Only the strongest answers have a part in it."""
    response = net.responses(data)
    odds, chunk, answer, best = net.answers(response.reshape(-1, STEP, FILTERS).max(axis=1), first)
    miss = ((1 / (1 + np.exp(-odds)) - good) / len(good)).astype("f4")
    slopes = Network(*(np.zeros_like(getattr(net, f.name)) for f in fields(net)))
    slopes.weights += miss @ best
    slopes.shift += miss.sum()
    for text, unit in zip(*np.nonzero(best > 0)):
        at = first[text] + int(answer[first[text]:first[text + 1] - 1, unit].argmax())
        slope = miss[text] * net.weights[unit]
        slopes.units[:, unit] += slope * chunk[at]
        slopes.bias[unit] += slope
        live = np.flatnonzero(chunk[at])
        place = at * STEP + response[at * STEP:(at + 2) * STEP, live].argmax(axis=0)
        back = slope * net.units[live, unit]
        slopes.cut[live] += back
        seen = data[place[:, None] + np.arange(WIDTH)]
        slopes.filters[:, :, live] += np.einsum("lkt,l->ktl", net.traits[seen], back)
        np.add.at(slopes.traits, seen, np.einsum("ktl,l->lkt", net.filters[:, :, live], back))
    return slopes


def fit_network(documents: pa.Array, good: np.ndarray, passes: int = 6, batch: int = 32, rate: float = 0.01, seed: int = 1) -> Network:
    """Fit on texts in memory with their labels (Adam, a falling rate)."""
    net, order = Network.start(seed), np.random.default_rng(seed)
    mean, square = (Network(*(np.zeros_like(getattr(net, f.name)) for f in fields(net))) for _ in range(2))
    batches = -(-len(good) // batch)
    for step in range(passes * batches):
        if step % batches == 0:
            shuffled = order.permutation(len(good))
        chosen = shuffled[step % batches * batch:(step % batches + 1) * batch]
        (_, data, offsets), = texts(documents.take(pa.array(chosen)), max_bytes=batch * LONGEST)
        slopes = _gradient(net, *_padded(data, offsets), good[chosen])
        now = rate * (1 - step / (passes * batches))
        for name in (f.name for f in fields(net)):
            slope, m, s = (getattr(x, name) for x in (slopes, mean, square))
            m += 0.1 * (slope - m)
            s += 0.01 * (slope ** 2 - s)
            correct = (1 - 0.99 ** (step + 1)) ** 0.5 / (1 - 0.9 ** (step + 1))
            getattr(net, name)[...] -= now * correct * m / (s ** 0.5 + 1e-7)
    return net


def learn(docs: DataFrame, labels: DataFrame, sample: int = 2000) -> Network | None:
    """Fit on about ``sample`` documents with a label, chosen by a hash of their id."""
    labels = labels.where(F.col("quality").isNotNull()).select(F.col("doc_id").alias("id"), (F.col("quality") == 1).alias("good"))
    n = labels.count()
    some = labels.where(F.pmod(F.xxhash64("id"), F.lit(1 << 30)) < min(1.0, sample / max(n, 1)) * (1 << 30))
    found = (docs.select(F.col("doc_id").alias("id"), F.coalesce("text", F.lit("")).alias("text")).where(F.octet_length("text") <= LONGEST)
             .join(F.broadcast(some), "id").orderBy("id").select("text", "good").toArrow())
    return fit_network(found.column("text").combine_chunks(), found.column("good").to_numpy()) if found.num_rows else None


def quality(text: Column, net: Network | None) -> Column:
    """The probability that each text is of good quality."""
    @F.arrow_udf("double")
    def score(column: pa.Array) -> pa.Array:
        if net is None:
            return pa.array(np.full(len(column), 0.5))
        return pa.array(np.concatenate([net.scores(*_padded(data, offsets)) for _, data, offsets in texts(column)] or [np.zeros(0)]))
    return score(text)


def held_out(doc_id: Column) -> Column:
    """The quarter of documents that nothing is learned from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2


def document_quality(spark: SparkSession, tables_dir: str, least: float = 0.7) -> DataFrame:
    """Quality of every document, learned from the labels of three quarters of them."""
    docs = read_table(spark, tables_dir, "documents")
    net = learn(docs, read_table(spark, tables_dir, "labels").where(~held_out(F.col("doc_id"))))
    return (docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), quality(F.col("text"), net).alias("score"))
            .withColumn("predicted", (F.col("score") >= least).cast("int")))
