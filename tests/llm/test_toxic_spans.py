"""Toxic words of made-up documents: marginals by enumeration, held-out accuracy, spans."""

import itertools
import math
import random

import numpy as np
from pyspark.sql import functions as F

from marketlab.llm.toxic_spans import _calibration, _forward_backward, learn, toxicity

BAD = ["grub", "böse", "vile"]  # made-up insults


def made_up(n):
    random.seed(4)
    rows = []
    for i in range(n):
        text = ["".join(random.choices("aeilnorst", k=random.choice([2, 3]))) for _ in range(random.choice([10, 60, 400]))]
        bad = random.random() < 0.2
        for _ in range(random.choice([1, 3]) if bad else 0):
            text.insert(random.randrange(len(text)), random.choice(BAD).upper() if random.random() < 0.2 else random.choice(BAD) + ",")
        rows.append((i, " ".join(text), int(bad), "clash"))
    return rows


def test_marginals_match_all_taggings():
    random.seed(1)
    scores, moves = np.array([random.uniform(-2, 2) for _ in range(6)]), np.array([[0.3, -0.5], [0.1, 0.9]])
    total, toxic = 0.0, np.zeros(5)
    for tags in itertools.product((0, 1), repeat=5):
        weight = math.exp(sum(s for s, t in zip(scores, tags) if t) + sum(moves[a, b] for a, b in zip(tags, tags[1:])))
        total += weight
        toxic += weight * np.array(tags)
    marginal, expected = _forward_backward(scores, np.array([0, 5, 6]), moves)
    assert np.allclose(marginal[:5], toxic / total) and math.isclose(marginal[5], 1 / (1 + math.exp(-scores[5])))
    assert math.isclose(expected.sum(), 4)


def one_chain(scores, moves):
    """Marginals and expected moves of one text, word by word."""
    move, own = np.exp(moves), np.stack([np.ones(len(scores)), np.exp(scores)], axis=1)
    ahead, back = [own[0]], [np.ones(2)]
    for w in own[1:]:
        ahead.append((ahead[-1] / ahead[-1].sum()) @ move * w)
    for w in own[:0:-1]:
        back.insert(0, move @ (w * back[0] / back[0].sum()))
    both = np.array(ahead) * np.array(back)
    pairs = [np.outer(a, w * b) * move for a, w, b in zip(ahead, own[1:], back[1:])]
    return both[:, 1] / both.sum(axis=1), sum((p / p.sum() for p in pairs), np.zeros((2, 2)))


def test_long_texts_are_one_chain():
    draw, moves = np.random.default_rng(3), np.array([[1.5, -2.0], [-1.0, 2.5]])
    sizes = [700, 0, 1, 128, 129, 3, 256, 1500, 0]
    first = np.concatenate([[0], np.cumsum(sizes)])
    scores = draw.normal(0, 2, first[-1])
    marginal, expected = _forward_backward(scores, first, moves)
    alone = [one_chain(scores[a:b], moves) for a, b in itertools.pairwise(first) if b > a]
    assert np.allclose(marginal, np.concatenate([m for m, _ in alone]), atol=1e-12)
    assert np.allclose(expected, sum(e for _, e in alone))


def test_calibration_settles_on_nearly_separate_evidence():
    # Almost all evidence lies at its bounds, where plain Newton steps overshoot.
    evidence = np.array([-12.0] * 5000 + [12.0] * 600 + [-12.0] * 40 + [12.0] * 80)
    toxic = np.array([False] * 5000 + [True] * 600 + [True] * 40 + [False] * 80)
    scale, shift = _calibration(evidence, toxic)
    chance = 1 / (1 + np.exp(-(scale * np.array([-12, 12]) + shift)))
    assert np.allclose(chance, [40 / 5040, 600 / 680], atol=0.01)


def test_held_out_documents_and_spans(spark):
    rows = made_up(700)
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int, score string")
    tagger = learn(table, table.where("doc_id < 500"))
    found = table.where("doc_id >= 500").select("text", "toxic", toxicity(F.col("text"), tagger).alias("f")).collect()
    assert sum((r.f.score >= 0.5) == r.toxic for r in found) >= 0.95 * len(found)
    spans = [r.text[s.start:s.end].lower() for r in found for s in r.f.spans]
    assert spans and sum(s in BAD for s in spans) >= 0.95 * len(spans)


def test_odd_rows(spark):
    odd = spark.createDataFrame([(1, None, 1), (2, "", None), (3, " ?! ", 0), (4, "word " * 30000, 0)], "doc_id long, text string, toxic int")
    for tagger in (None, learn(odd, odd), learn(odd, odd.where("false"))):
        scores = [r.f.score for r in odd.select(toxicity(F.col("text"), tagger).alias("f")).collect()]
        assert len(scores) == 4 and all(0 <= s <= 1 for s in scores)
    assert odd.where("false").select(toxicity(F.col("text"), None).alias("f")).count() == 0
