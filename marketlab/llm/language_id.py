"""Language identification by the nearest of several centroids per language.

A text is a normalised TF-IDF vector over letter trigrams, whose buckets are hashed.  The
training texts of each language are clustered (k-means on the unit sphere); a text gets the
language of the centroid with the highest cosine.  Each centroid also has a radius, learned
from its own texts: what lies far outside every radius is rejected.

Document frequencies cover all training rows.  The clusters are fitted on a bounded sample:
about ``sample`` texts of each language, chosen by a hash of the text.

Defined results for odd input: a null text or one without any letter is ``und``, with score
0, and rejected; rows without a language teach nothing; with no training rows at all every
text is ``und``; an empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlab.llm.text_arrays import mix
from marketlab.session import in_small_batches
from marketlab.sources.tables import read_table

BUCKETS = 1 << 13
#: Characters of the texts that are turned into vectors together.
SLICE_CHARS = 1 << 17
_letters: list[np.ndarray] = []


@dataclass
class Languages:
    """Centroids of unit length, one column each, with their languages and least cosines."""

    idf: np.ndarray
    centroids: np.ndarray
    names: list[str] = field(default_factory=list)
    least: np.ndarray = field(default_factory=lambda: np.zeros(0))


def _counts(texts: list[str | None]) -> Iterator[np.ndarray]:
    """Trigram counts of each text; all zero if it has no letter."""
    if not _letters:
        _letters.append(np.array([chr(c).isalpha() for c in range(0x110000)]))
    lower = [f" {(t or '').lower()} " for t in texts]
    at = 0
    while at < len(lower):
        end, size = at, 0
        while end < len(lower) and (end == at or size + len(lower[end]) <= SLICE_CHARS):
            size += len(lower[end])
            end += 1
        codes = np.frombuffer("".join(lower[at:end]).encode("utf-32-le", "surrogatepass"), "<u4")
        codes = np.where(_letters[0][codes], codes, 0).astype("u8")
        # Every letter with its neighbours; the spaces around texts keep them apart.
        grams = mix(codes[:-2] << np.uint64(42) | codes[1:-1] << np.uint64(21) | codes[2:]) % np.uint64(BUCKETS)
        grams = np.where(codes[1:-1] > 0, grams, BUCKETS).astype("i8")
        begin = 0
        for text in lower[at:end]:
            yield np.bincount(grams[begin:begin + len(text) - 2], minlength=BUCKETS + 1)[:BUCKETS]
            begin += len(text)
        at = end


def _vectors(texts: list[str | None], idf: np.ndarray) -> np.ndarray:
    table = np.zeros((len(texts), BUCKETS), "f4")
    for row, counts in zip(table, _counts(texts)):
        np.multiply(np.log1p(counts), idf, out=row, casting="unsafe")
    length = np.linalg.norm(table, axis=1, keepdims=True)
    return np.divide(table, length, out=table, where=length > 0)


def _document_frequency(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total, seen = np.zeros(BUCKETS, "i8"), 0
    for batch in batches:
        for at in range(0, batch.num_rows, 256):
            for counts in _counts(batch.column(0).slice(at, 256).to_pylist()):
                total += counts > 0
                seen += 1
    # The last bucket holds the number of texts.
    yield pa.RecordBatch.from_arrays([pa.array(range(BUCKETS + 1)), pa.array([*total.tolist(), seen])], ["bucket", "n"])


def _cluster(idf: np.ndarray, k: int, passes: int = 12):
    def run(rows: pd.DataFrame) -> pd.DataFrame:
        texts = rows.sort_values("order")["text"].tolist()
        vectors = _vectors(texts, idf)
        vectors = vectors[vectors.any(axis=1)]
        if not len(vectors):
            return pd.DataFrame({"lang": [], "centroid": [], "least": []})
        centres = vectors[:1]
        while len(centres) < min(k, len(vectors)):  # the text farthest from all centres so far
            centres = np.vstack([centres, vectors[(vectors @ centres.T).max(axis=1).argmin()]])
        for _ in range(passes):
            own = (vectors @ centres.T).argmax(axis=1)
            sums = np.stack([vectors[own == c].sum(axis=0) if (own == c).any() else centres[c] for c in range(len(centres))])
            centres = sums / np.linalg.norm(sums, axis=1, keepdims=True)
        near = vectors @ centres.T
        own = near.argmax(axis=1)
        least = [float(np.quantile(near[own == c, c], 0.01)) if (own == c).any() else 1.0 for c in range(len(centres))]
        return pd.DataFrame({"lang": rows["lang"].iloc[0], "centroid": list(centres), "least": least})
    return run


@in_small_batches
def fit(labelled: DataFrame, clusters: int = 4, sample: int = 1000, slack: float = 0.25) -> Languages:
    """Learn languages from ``text`` and ``lang``.

    ``slack`` scales a centroid's radius: a text is rejected when its cosine is below that
    share of the cosine which 99 percent of the centroid's own texts reach.
    """
    labelled = labelled.where(F.col("lang").isNotNull() & F.col("text").isNotNull()).select("text", "lang")
    frequency = np.zeros(BUCKETS + 1)
    for r in (labelled.select("text").mapInArrow(_document_frequency, "bucket long, n long")
              .groupBy("bucket").agg(F.sum("n").alias("n")).collect()):
        frequency[r.bucket] = r.n
    idf = np.log((1 + frequency[-1]) / (1 + frequency[:-1])) + 1

    per_language = {r.lang: r.n for r in labelled.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    if not per_language:
        return Languages(idf, np.zeros((BUCKETS, 0)))
    share = F.create_map(*[F.lit(x) for lang, n in per_language.items() for x in (lang, min(1.0, sample / n))])
    order = F.xxhash64("text")
    chosen = labelled.withColumn("order", order).where(
        F.pmod("order", F.lit(1 << 30)) < share[F.col("lang")] * F.lit(float(1 << 30)))
    found = (chosen.groupBy("lang").applyInPandas(_cluster(idf, clusters), "lang string, centroid array<float>, least double")
             .toPandas().sort_values(["lang", "least"]))
    return Languages(idf, np.stack(found["centroid"].tolist()).T if len(found) else np.zeros((BUCKETS, 0)),
                     found["lang"].tolist(), found["least"].to_numpy() * slack)


def language(text: Column, known: Languages) -> Column:
    """A struct of ``lang``, ``score`` (the cosine, 0 to 1) and ``rejected`` for each text."""
    @F.arrow_udf("struct<lang:string,score:double,rejected:boolean>")
    def nearest(column: pa.Array) -> pa.Array:
        names, scores, far = [], [], []
        for at in range(0, len(column), 256):
            vectors = _vectors(column.slice(at, 256).to_pylist(), known.idf)
            cosines = vectors @ known.centroids.astype("f4") if known.names else np.zeros((len(vectors), 1))
            best = cosines.argmax(axis=1)
            some = vectors.any(axis=1) & bool(known.names)
            score = np.clip(cosines[np.arange(len(best)), best], 0, 1)
            names += [known.names[b] if s else "und" for b, s in zip(best, some)]
            scores += np.where(some, score, 0.0).tolist()
            far += (~some | ~(cosines >= known.least).any(axis=1)).tolist() if known.names else [True] * len(best)
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores, pa.float64()), pa.array(far, pa.bool_())],
                                          ["lang", "score", "rejected"])
    return nearest(text)


def held_out(doc_id: Column) -> Column:
    """The quarter of documents that nothing is learned from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2


def drop_unknown_languages(docs: DataFrame) -> DataFrame:
    """``docs`` without texts that are in none of the languages that ``docs`` itself names."""
    known = fit(docs)
    return docs.where(~language(F.col("text"), known)["rejected"])


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The predicted language of every document, learned from three quarters of them."""
    docs = read_table(spark, tables_dir, "documents")
    known = fit(docs.where(~held_out(F.col("doc_id"))))
    return (docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), language(F.col("text"), known).alias("found"))
            .select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"),
                    F.col("found.rejected").alias("rejected")))
