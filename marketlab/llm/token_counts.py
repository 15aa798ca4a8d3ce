"""Token counts of texts without tokenising them: a Viterbi search that keeps counts only.

An Aho-Corasick automaton lists every vocabulary piece in a word.  At each end position the
search keeps the best score and the number of pieces that led there, no path.  Ties follow
the tokenizer's rule: the path whose last piece starts first wins.  A character that no
piece covers is unknown and counts as its UTF-8 bytes where the vocabulary has byte pieces;
otherwise neighbouring unknown characters are one token.

No piece of such a vocabulary has a space after another character, so a text may be cut
before its spaces, and each word is counted once per worker process.

Defined results for odd input: null and empty texts have no tokens; an empty table gives no
rows.
"""

from __future__ import annotations

import re

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlab.llm.unigram import SPACE, Unigram, default_file, load
from marketlab.sources.tables import read_table

#: Words kept per worker process, and the longest one that is kept.
MOST_WORDS, LONGEST_WORD = 400_000, 64


def count_word(word: str, model: Unigram) -> int:
    """Pieces in the best segmentation of ``word``, which has its spaces escaped."""
    n = len(word)
    best, count, unknown = [0.0] + [-1e300] * n, [0] * (n + 1), [False] * (n + 1)
    found, single = model.automaton.iter(word), model.single
    match = next(found, None)
    for end in range(1, n + 1):
        top = -1e300
        # Of one end, the longest match comes first, so a tie keeps the earliest start.
        while match is not None and match[0] == end - 1:
            length, score, _ = match[1]
            start = end - length
            score += best[start]
            if score > top:
                top, pieces = score, count[start] + 1
            match = next(found, None)
        char = word[end - 1]
        if char not in single and best[end - 1] + model.unknown_score > top:
            top = best[end - 1] + model.unknown_score
            pieces = count[end - 1] + (len(char.encode("utf-8", "replace")) if model.byte_ids else not unknown[end - 1])
            unknown[end] = True
        best[end], count[end] = top, pieces
    return count[n]


class Counts(dict):
    """Pieces per word, counted when first asked for."""

    def __init__(self, model: Unigram):
        self.model = model

    def __missing__(self, word: str) -> int:
        n = count_word(SPACE + word.replace(" ", SPACE), self.model)
        if len(word) <= LONGEST_WORD:
            if len(self) >= MOST_WORDS:
                self.clear()
            self[word] = n
        return n

    def text(self, text: str | None) -> int:
        if not text:
            return 0
        words = text.split(" ")
        if "" in words:  # several spaces in a row belong to the word after them
            words = [w[1:] for w in re.findall(" +[^ ]*", " " + text)]
        return sum(map(self.__getitem__, words))


_counts: dict[str, Counts] = {}


def token_count(text: Column, model_file: str) -> Column:
    """The number of tokens of each text."""
    @F.arrow_udf("long")
    def count(column: pa.Array) -> pa.Array:
        if model_file not in _counts:
            _counts[model_file] = Counts(load(model_file))
        known = _counts[model_file]
        return pa.array([known.text(t.as_py()) for t in column], pa.int64())
    return count(text)


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The number of tokens of every document."""
    return read_table(spark, tables_dir, "documents").select("doc_id", token_count(F.col("text"), default_file()).alias("n_tokens"))
