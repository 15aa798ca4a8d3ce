"""Spelling variants of made-up words against a comparison of all pairs."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from marketlab.llm.spelling_variants import spelling_variants, text_words


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a != b and (a[same + 1:] == b[same + 1:] if len(a) == len(b) else a[same:] == b[same + 1:])


def expected(words, min_length, min_count, times):
    counts = {w: n for w, n in Counter(words).items() if len(w) >= min_length and n >= min_count}
    near = {w: [o for o in counts if one_edit(w, o)] for w in counts}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda o: (-counts[o], o), default=None)
        form[w] = best if best and counts[best] >= times * counts[w] else None
    rows = set()
    for w in counts:
        root = w
        while form[root]:
            root = form[root]
        rows.add((w, form[w], root, counts[w], len(near[w]), counts.get(form[w])))
    return rows


def made_up(seed, letters, n):
    """Made-up words with one, two or three random edits of each."""
    random.seed(seed)
    words = []
    for _ in range(n):
        word = "".join(random.choices(letters, k=random.choice([4, 5, 6, 7, 12, 30])))
        count = 160
        while count > 1:
            words += [word] * count
            at = random.randrange(len(word))
            word = random.choice([word[:at] + word[at + 1:], word[:at] + random.choice(letters) + word[at:], word[:at] + random.choice(letters) + word[at + 1:]])
            count //= random.choice([3, 6])
    return words


@pytest.mark.parametrize("letters, n, shortest", [("ab", 12, 4), ("abcé", 60, 4), ("etaoinß", 120, 6), ("aaaab", 30, 5)])
def test_equals_comparison_of_all_pairs(spark, letters, n, shortest):
    words = made_up(len(letters), letters, n)
    got = spelling_variants(spark.createDataFrame([(w,) for w in words], "word string"), shortest, 2, 3)
    rows = [tuple(r) for r in got.collect()]
    assert len(rows) == len(set(rows)) and set(rows) == expected(words, shortest, 2, 3)
    assert any(r[1] and r[1] != r[2] for r in rows)


def test_words_of_odd_texts(spark):
    rows = [(1, "Ein ÄRGER, ärger's\tx-Ray9b", "clash"), (2, None, None), (3, "", None), (3, " 12 ?! 漢字", None), (4, "a" * 200000, None)]
    found = text_words(spark.createDataFrame(rows, "doc_id long, text string, word string"))
    assert [r.word for r in found.where("id = 1").collect()] == ["ein", "Ärger", "ärger", "s", "x", "ray", "b"]
    assert found.where("id in (2, 3)").isEmpty() and found.where("id = 4").select(F.length("word")).first()[0] == 200000


def test_no_words(spark):
    odd = spark.createDataFrame([(None,), ("",), ("two words",), ("漢字漢字漢字",)] * 9, "word string")
    got = spelling_variants(odd)
    assert got.isEmpty() and got.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    with pytest.raises(ValueError):
        spelling_variants(odd, min_length=3)
