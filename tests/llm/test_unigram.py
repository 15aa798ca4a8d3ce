"""Counts and samples against a published tokenizer library and against all segmentations."""

import math
import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models

from marketlab.llm import token_counts
from marketlab.llm.subword_sampling import Lattices, _words, decoded, document_segmentations, sample_texts, sampled_segmentations
from marketlab.llm.unigram import SPACE, Unigram

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
MODEL = Unigram(FILE)
# Made-up texts with runs of spaces, characters without a piece, and repeated letters.
TEXTS = ["the wandering of things", "  two  spaces ", "a", " ", "aaaaaaaaaaaaaaaaaaaaaa", "日本𓀀𓀁 x𓀀", "Ünder\nline\t\ttab", "x" * 3000,
         "hehehe ininin ererer", "</s> <0x41> <s>"]


def test_counts_match_the_tokenizer(spark):
    random.seed(9)
    texts = TEXTS[:-1] + [" ".join("".join(random.choices("ainterohs", k=random.randint(1, 14))) for _ in range(50)) for _ in range(60)]
    vocabulary = [(p, MODEL.scores.get(i, -1e6)) for i, p in MODEL.pieces.items()]
    reference = Tokenizer(models.Unigram([(p, max(s, MODEL.unknown_score + 10)) for p, s in vocabulary], 0, byte_fallback=True))
    expected = [len(reference.encode(SPACE + t.replace(" ", SPACE)).ids) for t in texts]
    frame = spark.createDataFrame([(i, t) for i, t in enumerate([*texts, "", None])], "n_tokens long, text string")
    got = [r.n for r in frame.orderBy("n_tokens").select(token_counts.token_count(F.col("text"), FILE).alias("n")).collect()]
    assert got == [*expected, 0, 0]


def every_path(text, smoothing):
    """Probabilities of all segmentations of a short text."""
    by_start = {}
    for end, (length, score, i) in MODEL.automaton.iter(text):
        by_start.setdefault(end + 1 - length, []).append((end + 1, i, score * smoothing))

    def paths(at):
        return [((), 0.0)] if at == len(text) else [((i, *rest), s + t) for end, i, s in by_start[at] for rest, t in paths(end)]

    found = dict(paths(0))
    total = math.log(sum(math.exp(s) for s in found.values()))
    return {p: s - total for p, s in found.items()}


def sample_paths(text, k, smoothing, keys):
    """For each key, the samples of ``text`` as ids, log probability and log inclusion probability."""
    counts, ids, chance, inclusion = sample_texts([text] * len(keys), keys, k, MODEL, smoothing)
    rows = iter(zip(ids.to_pylist(), chance, inclusion))
    return [[next(rows) for _ in range(n)] for n in counts]


@pytest.mark.parametrize("word", ["then", "of it"])
def test_samples_follow_the_distribution(word):
    text, k, runs = SPACE + word.replace(" ", SPACE), 3, 4000
    chances = every_path(text, 0.3)
    assert len(chances) > 2 * k
    first, estimate = {}, {}
    for samples in sample_paths(word, k, 0.3, range(runs)):
        assert len({tuple(s[0]) for s in samples}) == k
        first[tuple(samples[0][0])] = first.get(tuple(samples[0][0]), 0) + 1
        for ids, p, inclusion in samples:
            assert math.isclose(p, chances[tuple(ids)], abs_tol=1e-9) and inclusion <= 0
            estimate[tuple(ids)] = estimate.get(tuple(ids), 0) + math.exp(-inclusion) / runs
    for path, p in chances.items():
        # The first sample is an ordinary one; weights by inclusion count every path once.
        assert abs(first.get(path, 0) / runs - math.exp(p)) < 0.03
        if math.exp(p) > 0.02:
            assert abs(estimate[path] - 1) < 0.25
    everything, = sample_paths(word, 10_000, 0.3, ["all"])
    assert {tuple(s[0]) for s in everything} == set(chances) and all(s[2] == 0 for s in everything)


def test_samples_decode_to_their_text_and_repeat_with_their_key(spark):
    frame = spark.createDataFrame([(i, t, "x") for i, t in enumerate([*TEXTS, "", None])], "id long, text string, ids string")
    samples = frame.select("id", "text", F.explode(sampled_segmentations(F.col("text"), F.col("id"), FILE)).alias("s"))
    rows = samples.select("id", "text", "s", decoded(F.col("s.ids"), FILE).alias("back")).collect()
    assert all(r.back == (r.text or "") for r in rows) and {r.id for r in rows} == set(range(len(TEXTS) + 2))
    assert {(r.id, tuple(r.s.ids)) for r in samples.repartition(5).collect()} == {(r.id, tuple(r.s.ids)) for r in rows}
    assert samples.where("false").count() == 0


def test_whole_documents_are_encoded_and_decoded(spark, out_dir):
    texts = dict(enumerate([*TEXTS, "", None, "whole text to its end " * 500]))
    spark.createDataFrame(list(texts.items()), "doc_id long, text string").write.parquet(f"{out_dir}/documents.parquet")
    rows = document_segmentations(spark, out_dir).collect()
    assert {r.doc_id for r in rows} == set(texts) and all(r.decoded == (texts[r.doc_id] or "") for r in rows)
    whole = [r for r in rows if r.doc_id == len(texts) - 1]
    assert sorted(r.sample for r in whole) == [1, 2, 3, 4] and len({tuple(r.ids) for r in whole}) == 4


def test_words_are_cut_before_runs_of_spaces():
    texts = [*TEXTS, "", None, "ends  ", " a"]
    words, different, sizes = _words(texts)
    cut = [re.findall(" +[^ ]*", " " + t) if t else [] for t in texts]
    assert different.take(words).to_pylist() == [w for c in cut for w in c] and list(sizes) == list(map(len, cut))
    assert len(set(different.to_pylist())) == len(different) and not _words([None, ""])[0].size


def test_samples_do_not_depend_on_the_texts_beside_them():
    alone = [sample_paths(t, 4, 0.5, [i])[0] for i, t in enumerate(TEXTS)]
    counts, ids, chance, _ = sample_texts(TEXTS, list(range(len(TEXTS))), 4, MODEL, 0.5)
    assert [s[0] for samples in alone for s in samples] == ids.to_pylist()
    assert [s[1] for samples in alone for s in samples] == list(chance) and [len(s) for s in alone] == list(counts)


def test_paths_are_drawn_by_their_share_starting_from_the_longest_piece():
    _, different, _ = _words(["then", "of", "日x", "aaaa"])
    lattices = Lattices(different, MODEL, 0.5)
    length = {i: len(p) for i, p in MODEL.pieces.items()}
    for at, (lo, hi) in enumerate(zip(lattices.arcs[:-1], lattices.arcs[1:])):
        sizes = [length.get(c, 1) for c in lattices.code[lo:hi].tolist()]
        assert lattices.longest[at] == hi - 1 and sizes == sorted(sizes) and lattices.begin[lo] == 0
        parts = np.diff(np.append(lattices.begin[lo:hi].astype("f8"), 2.0 ** 63)) / 2.0 ** 63
        assert np.allclose(parts, np.exp(lattices.share[lo:hi]), atol=1e-12)


def test_texts_without_words_have_one_empty_sample():
    counts, ids, chance, inclusion = sample_texts(["", None], [1, 2], 4, MODEL, 0.5)
    assert list(counts) == [1, 1] and ids.to_pylist() == [[], []] and list(chance) == [0, 0] and list(inclusion) == [0, 0]
