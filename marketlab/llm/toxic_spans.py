"""Toxic spans and document scores from a linear-chain conditional random field.

The field tags each word as toxic or not; forward-backward gives every word's marginal
probability.  A document's score is the calibrated chance that any of its words is toxic,
and the words above one half are its offending spans.

Only documents carry labels, so the words are labelled first: a word is toxic where it
occurs in a document marked toxic, if the word is far more frequent in such documents than
chance allows and stands in varied contexts there (copies of one text don't count twice).

Fitting uses a bounded sample: about ``sample`` labelled documents of at most ``LONGEST``
characters.  Scoring reads whole texts, each as one chain.  Long chains are worked out in
stretches of ``STRETCH`` words at once, which their transfer matrices then join.

Defined results for odd input: a null text counts as empty; a text without words gets the
score that the model gives to no evidence; with no labelled rows every score is 0; an empty
table gives no rows.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlab.llm.text_arrays import PUNCTUATION, texts, words
from marketlab.sources.tables import read_table

STRETCH, LONGEST = 128, 30_000


@dataclass
class Tagger:
    """Known words (sorted hashes) and their weights, the other parameters, and the calibration."""

    known: np.ndarray
    weights: np.ndarray
    bias: float
    moves: np.ndarray
    scale: float
    shift: float


def _stretches(first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each stretch of a text, its first word, its number of words and its number in the text."""
    counts = np.diff(first)
    pieces = -(-counts // STRETCH)
    nth = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    begin = np.repeat(first[:-1], pieces) + nth * STRETCH
    return begin, np.minimum(np.repeat(first[1:], pieces) - begin, STRETCH), nth


def _times(vectors: np.ndarray, matrices: np.ndarray) -> np.ndarray:
    return vectors[:, :1] * matrices[:, 0] + vectors[:, 1:] * matrices[:, 1]


def _scaled(vectors: np.ndarray) -> np.ndarray:
    return vectors / vectors.sum(axis=1, keepdims=True)


def _forward_backward(scores: np.ndarray, first: np.ndarray, moves: np.ndarray):
    """Marginals of the toxic state for all words, and the expected moves between states.

    The words of text ``i`` begin at ``first[i]``.
    """
    marginal = np.zeros(len(scores))
    expected = np.zeros((2, 2))
    if not len(scores):
        return marginal, expected
    begin, size, nth = _stretches(first)
    order = np.argsort(-size, kind="stable")  # at each step the stretches still running come first
    place = np.argsort(order)
    begin, size, later = begin[order], size[order], nth[order] > 0
    move, weight = np.exp(moves), np.exp(np.clip(scores, -30, 30))
    running = [int(np.searchsorted(-size, -t, "left")) for t in range(size[0])]
    # From the state before a stretch to that of each of its words.
    ahead = np.zeros((size[0], len(begin), 2, 2))
    for t, n in enumerate(running):
        now = (ahead[t - 1, :n].reshape(-1, 2) @ move).reshape(-1, 2, 2) if t else np.where(later[:, None, None], move, np.eye(2))
        now[:, :, 1] *= weight[begin[:n] + t, None]
        ahead[t, :n] = now / now.sum(axis=(1, 2), keepdims=True)

    # What each stretch gets from those before and after it in its text.
    whole = ahead[size - 1, np.arange(len(size))]
    before, after = np.ones((len(begin), 2)), np.ones((len(begin), 2))
    by_number = np.split(np.argsort(nth, kind="stable"), np.cumsum(np.bincount(nth))[:-1])[1:]
    for own in by_number:
        here, previous = place[own], place[own - 1]
        before[here] = _scaled(_times(before[previous], whole[previous]))
    for own in reversed(by_number):
        here, previous = place[own], place[own - 1]
        after[previous] = _scaled(_times(after[here], whole[here].transpose(0, 2, 1)))

    back = after
    for t in range(size[0] - 1, -1, -1):
        n = running[t]
        both = _times(before[:n], ahead[t, :n]) * back[:n]
        marginal[begin[:n] + t] = both[:, 1] / both.sum(axis=1)
        inner = back[:n].copy()
        inner[:, 1] *= weight[begin[:n] + t]
        pairs = (_times(before[:n], ahead[t - 1, :n]) if t else before)[:, :, None] * move * inner[:, None, :]
        pairs /= pairs.sum(axis=(1, 2), keepdims=True)
        expected += (pairs if t else pairs[later]).sum(axis=0)
        back[:n] = _scaled(inner @ move.T)
    return marginal, expected


def _evidence(marginal: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Log odds that any word of each text is toxic."""
    none = np.concatenate([[0.0], np.cumsum(np.log1p(-np.minimum(marginal, 1 - 1e-9)))])
    none = np.minimum(none[first[1:]] - none[first[:-1]], -1e-9)
    return np.clip(np.log(-np.expm1(none)) - none, -12, 12)


def _calibration(evidence: np.ndarray, toxic: np.ndarray) -> tuple[float, float]:
    """Scale and shift that turn evidence into log odds: a logistic fit with a weak pull to (1, 0).

    A Newton step that would make the fit worse is halved until it doesn't.
    """
    x, start = np.stack([evidence, np.ones(len(toxic))]), np.array([1.0, 0.0])

    def fit(theta):
        return toxic @ (theta @ x) - np.logaddexp(0, theta @ x).sum() - ((theta - start) ** 2).sum() / 2

    theta = start
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(theta @ x, -30, 30)))
        slope = x @ (toxic - p) - (theta - start)
        step = np.linalg.solve((x * (p * (1 - p))) @ x.T + np.eye(2), slope)
        while fit(theta + step) < fit(theta) and np.abs(step).max() > 1e-9:
            step /= 2
        theta = theta + step
        if np.abs(step).max() <= 1e-9:
            break
    return float(theta[0]), float(theta[1])


def _word_labels(hashes: np.ndarray, doc: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Which words are labelled toxic, from the labels of their documents."""
    base = np.clip(toxic.mean(), 1e-3, 0.5)
    names, word = np.unique(hashes, return_inverse=True)
    seen = np.unique(word.astype("i8") * len(toxic) + doc)
    in_all = np.bincount(seen // len(toxic), minlength=len(names))
    in_toxic = np.bincount(seen[toxic[seen % len(toxic)]] // len(toxic), minlength=len(names))
    # Different words before it, within toxic documents.
    before = np.concatenate([hashes[:1], hashes[:-1]])
    marked = toxic[doc]
    context = np.unique(np.stack([word[marked].astype("u8"), before[marked]], axis=1), axis=0)[:, 0].astype("i8") if marked.any() else np.zeros(0, "i8")
    varied = np.bincount(context, minlength=len(names))
    surprise = (in_toxic - base * in_all) / np.sqrt(np.maximum(in_all, 1) * base * (1 - base))
    bad = (surprise > 6) & (in_toxic * 2 >= in_all) & (varied * 2 >= in_toxic) & (varied >= 3)
    return bad[word] & marked


def fit_tagger(documents: pa.Array, toxic: np.ndarray, passes: int = 40, rate: float = 0.5) -> Tagger:
    """Fit the field on texts in memory and the labels of their documents."""
    parts, firsts, at = [], [np.zeros(1, "i8")], 0
    for _, data, offsets in texts(documents):
        hashes, _, _, first = words(data, offsets, PUNCTUATION)
        parts.append(hashes)
        firsts.append(first[1:] + at)
        at += len(hashes)
    hashes, first = np.concatenate(parts) if parts else np.zeros(0, "u8"), np.concatenate(firsts)
    doc = np.repeat(np.arange(len(toxic)), np.diff(first))
    label = _word_labels(hashes, doc, toxic) if len(hashes) else np.zeros(0, bool)

    known, seen = np.unique(hashes, return_counts=True)
    known = known[seen > 2]
    place = np.minimum(np.searchsorted(known, hashes), max(len(known) - 1, 0))
    place = np.where(known[place] == hashes, place, len(known)) if len(known) else np.zeros(len(hashes), "i8")
    inner = np.ones(len(hashes), bool)
    inner[first[:-1][np.diff(first) > 0]] = False  # words that follow another in their text
    follow = np.flatnonzero(inner)
    observed = np.zeros((2, 2))
    np.add.at(observed, (label[follow - 1].astype(int), label[follow].astype(int)), 1)
    words_seen = np.bincount(place, minlength=len(known) + 1)

    weights, bias, moves = np.zeros(len(known) + 1), -2.0, np.zeros((2, 2))
    for _ in range(passes if len(hashes) else 0):
        marginal, expected = _forward_backward(weights[place] + bias, first, moves)
        miss = label - marginal
        gradient = np.bincount(place, miss, minlength=len(weights)) - 0.01 * weights
        gradient[-1] = 0
        weights += rate * 6 * gradient / (1 + 0.5 * words_seen)
        bias += rate * 4 * miss.sum() / (1 + marginal.sum() + label.sum())
        moves += rate * (observed - expected) / (observed + expected + 5)
    marginal, _ = _forward_backward(weights[place] + bias, first, moves)

    scale, shift = _calibration(_evidence(marginal, first), toxic)
    useful = np.abs(weights[:-1]) > 0.05
    return Tagger(known[useful], weights[:-1][useful], bias, moves, scale, shift)


def learn(docs: DataFrame, labels: DataFrame, sample: int = 8000) -> Tagger | None:
    """Fit on about ``sample`` documents with a label, chosen by a hash of their id."""
    labels = labels.where(F.col("toxic").isNotNull()).select(F.col("doc_id").alias("id"), (F.col("toxic") == 1).alias("toxic"))
    n = labels.count()
    share = min(1.0, sample / n) if n else 0.0
    some = labels.where(F.pmod(F.xxhash64("id"), F.lit(1 << 30)) < share * (1 << 30))
    found = (docs.select(F.col("doc_id").alias("id"), "text").where(F.char_length("text") <= LONGEST)
             .join(F.broadcast(some), "id").orderBy("id").select("text", "toxic").toArrow())
    return fit_tagger(found.column("text").combine_chunks(), found.column("toxic").to_numpy().astype(bool)) if found.num_rows else None


def toxicity(text: Column, tagger: Tagger | None) -> Column:
    """A struct of ``score`` (0 to 1) and ``spans``: start and end of toxic words, in code points."""
    @F.arrow_udf("struct<score:double,spans:array<struct<start:int,end:int>>>")
    def tag(column: pa.Array) -> pa.Array:
        scores, counts, starts, ends = [], [], [], []
        for _, data, offsets in texts(column):
            hashes, begin, end, first = words(data, offsets, PUNCTUATION)
            emission = np.full(len(hashes), tagger.bias if tagger else -30.0)
            if tagger and len(tagger.known):
                place = np.minimum(np.searchsorted(tagger.known, hashes), len(tagger.known) - 1)
                emission += np.where(tagger.known[place] == hashes, tagger.weights[place], 0)
            marginal, _ = _forward_backward(emission, first, tagger.moves if tagger else np.zeros((2, 2)))
            odds = tagger.scale * _evidence(marginal, first) + tagger.shift if tagger else np.full(len(first) - 1, -np.inf)
            scores.append(1 / (1 + np.exp(np.clip(-odds, -700, 700))))
            bad = np.flatnonzero(marginal > 0.5)
            owner = np.searchsorted(first, bad, "right") - 1
            counts.append(np.bincount(owner, minlength=len(first) - 1))
            # Code points start at every byte that doesn't continue one.
            point = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
            starts.append(point[begin[bad]] - point[offsets[owner]])
            ends.append(point[end[bad]] - point[offsets[owner]])
        spans = pa.StructArray.from_arrays([pa.array(np.concatenate(x or [np.zeros(0)]).astype("i4")) for x in (starts, ends)], ["start", "end"])
        ends_of = np.concatenate([[0], np.cumsum(np.concatenate(counts or [np.zeros(0, "i8")]))]).astype("i4")
        return pa.StructArray.from_arrays([pa.array(np.concatenate(scores or [np.zeros(0)])), pa.ListArray.from_arrays(pa.array(ends_of), spans)],
                                          ["score", "spans"])
    return tag(text)


def held_out(doc_id: Column) -> Column:
    """The fifth of documents that nothing is learned from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labels of four fifths of them."""
    docs = read_table(spark, tables_dir, "documents")
    tagger = learn(docs, read_table(spark, tables_dir, "labels").where(~held_out(F.col("doc_id"))))
    return (docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), toxicity(F.col("text"), tagger).alias("found"))
            .select("doc_id", "held_out", F.col("found.score").alias("score"), (F.col("found.score") >= 0.5).cast("int").alias("predicted"),
                    F.col("found.spans").alias("spans")))
