"""Divergence of made-up sources against exact fractions over plain counts."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from marketlab.llm import source_divergence
from marketlab.llm.source_divergence import Forest, divergence, largest, shares

SCHEMA = "doc_id long, text string, lang string, source string, term string"


def made_up(n, sources, vocabulary):
    random.seed(n)
    words = [random.choice(["Haus", "naïve", "x", "漢字", "don", "é"]) + "abcdefghij"[i % 10] * (i // 10) for i in range(vocabulary)]
    rows = []
    for i in range(n):
        source = f"s{int(random.random() ** 2 * sources)}"
        shift = int(source[1:]) * 3 % 7
        picked = [words[min(int(random.expovariate(0.1)) + shift, vocabulary - 1)] for _ in range(random.choice([0, 3, 40]))]
        rows.append((i, random.choice([" ", ", ", "\n7"]).join(picked), random.choice(["aa", "bb"]), source, "clash"))
    return rows


def expected(rows, min_docs, top):
    counts, in_docs = defaultdict(Counter), defaultdict(Counter)
    for _, text, lang, source, _ in rows:
        found = ["".join(c.lower() if c.isascii() else c for c in t) for t in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")]
        counts[lang or "", source or ""].update(found)
        in_docs[lang or ""].update(set(found))
    out = set()
    for lang in in_docs:
        kept = [t for t, n in in_docs[lang].items() if n >= min_docs]
        groups = {s: c for (of, s), c in counts.items() if of == lang}
        total = Counter()
        for c in groups.values():
            total.update(c)

        def share(c):
            size = sum(c[t] for t in kept) + 5 * len(kept)
            return {t: 1 + 10 ** 9 * (c[t] + 5) // size for t in kept}
        whole, own = share(total), {s: share(c) for s, c in groups.items()}
        for s in groups:
            pairs = sorted((-sum(abs(own[s][t] - own[o][t]) for t in kept), o.encode()) for o in groups if o != s)
            terms = sorted((whole[t] - own[s][t], t.encode()) for t in kept if groups[s][t] and own[s][t] > whole[t])[:top]
            out |= {(lang, s, part, item.decode(), -value, i + 1) for part, found in (("pair", pairs), ("term", terms)) for i, (value, item) in enumerate(found)}
    return out


@pytest.mark.parametrize("block, tile", [(1900, 32), (7, 2)])
def test_equals_plain_counts(spark, monkeypatch, block, tile):
    monkeypatch.setattr(source_divergence, "BLOCK", block)
    monkeypatch.setattr(source_divergence, "TILE", tile)
    rows = made_up(400, 7, 60) + [(900, None, None, None, None), (901, "a a b", None, "lone", None), (902, "", "aa", "without terms", None)]
    got = [tuple(r) for r in divergence(spark.createDataFrame(rows, SCHEMA), min_docs=5, top=4).collect()]
    assert len(got) == len(set(got)) and set(got) == expected(rows, 5, 4)


def test_equal_subtrees_are_one_node():
    forest = Forest(np.array([[1, 2, 1, 2, 0, 0, 0, 0], [0, 0, 0, 0, 1, 2, 1, 2]]))
    assert [len(first) for first, _ in forest.levels] == [2, 2, 2]


def test_largest_has_all_ties():
    counts = np.array([[3, 9, 0, 9, 1, 4, 9, 1], [9, 1, 1, 1, 1, 1, 1, 1]])
    _, met = Forest(counts).walk(np.array([0]), np.array([1]), counts.sum(axis=1) + 40)
    assert sorted(largest(met, 2)[0].tolist()) == [1, 3, 6]


def test_shares_are_exact():
    counts = [0, 1, 12345678901, 8 * 10 ** 15]
    for total in (1, 7, 8 * 10 ** 15 + 5 * 10 ** 6):
        small = [c for c in counts if c + 5 <= total]
        if small:
            assert shares(np.array(small), np.full(len(small), total)).tolist() == [1 + 10 ** 9 * (c + 5) // total for c in small]


def test_empty_table(spark):
    assert divergence(spark.createDataFrame([], SCHEMA)).isEmpty()
