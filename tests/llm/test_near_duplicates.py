"""Groups of near duplicates against all pairs of made-up texts compared one by one."""

import random
import re
import tracemalloc

import pyarrow as pa
import pytest

from marketlab.llm.components import components
from marketlab.llm.near_duplicates import drop_near_duplicates, near_duplicates
from marketlab.llm.text_arrays import shingle_sets
from marketlab.session import in_small_batches

SCHEMA = "doc_id long, text string, component long"


def made_up_texts():
    """Chains of edited copies, a large group around one text, shared passages, and odd rows."""
    random.seed(11)
    word = lambda: "".join(random.choice("abcdef") for _ in range(4))
    passage = [word() for _ in range(40)]
    rows = []
    for base in range(6):
        text = [word() for _ in range(random.choice([15, 60, 120]))]
        for _ in range(25):
            rows.append(" ".join(text))
            text = list(text)
            text[random.randrange(len(text))] = word()  # the next text is one edit further away
    centre = [word() for _ in range(80)]
    for _ in range(60):
        edited = list(centre)
        for _ in range(random.choice([0, 1, 1, 2, 3])):
            edited[random.randrange(80)] = word()
        rows.append("  ".join(edited).upper())
    rows += [" ".join(passage + [word() for _ in range(n)]) for n in (0, 1, 2, 3, 5, 8, 10, 30, 60) * 3]
    rows += [None, "", " \n", "one", "ONE", "one two", "one\ttwo", "a b c", "x " * 3000, "x " * 3001, "y" * 30000]
    random.shuffle(rows)
    return [(i * 3, t, None) for i, t in enumerate(rows)]


def brute_force(rows, n_words, percent):
    sets = {}
    for i, text, _ in rows:
        w = re.findall(r"[^\x20\x09-\x0D]+", "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))
        sets[i] = {tuple(w[k:k + n_words]) for k in range(len(w) - n_words + 1)} or ({tuple(w)} if w else set())
    group = {i: i for i in sets}

    def root(i):
        while group[i] != i:
            i = group[i]
        return i

    ids = sorted(sets)
    for a in ids:
        for b in ids:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                x, y = sorted((root(a), root(b)))
                group[y] = x
    return {i: (len(sets[i]), root(i)) for i in ids}


@pytest.mark.parametrize("n_words, percent", [(3, 90), (5, 80)])
def test_groups_match_brute_force(spark, n_words, percent):
    rows = made_up_texts()
    docs = spark.createDataFrame(rows, SCHEMA).repartition(7)
    expected = brute_force(rows, n_words, percent)
    assert {r[0]: (r[1], r[2]) for r in near_duplicates(docs, n_words, percent).collect()} == expected


def test_one_document_of_each_group_stays(spark):
    rows = made_up_texts()[:120]
    docs = spark.createDataFrame(rows, SCHEMA)
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {i for i, (_, c) in brute_force(rows, 5, 80).items() if i == c}


def test_empty_table(spark):
    assert near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0


def test_shingles_of_many_texts_take_little_memory():
    column = pa.array([f"{i} " + "some words of a text " * 150 for i in range(1500)])
    tracemalloc.start()
    assert sum(map(len, shingle_sets(column, 5))) == 1500 * 6  # five runs that repeat, and the first
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 5 * column.nbytes


def test_python_gets_whole_texts_in_small_batches(spark):
    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([batch.nbytes])], ["n"])

    docs = spark.range(3000, numPartitions=1).selectExpr("repeat(cast(id % 10 as string), 5000) as text")
    largest = lambda rows: rows.mapInArrow(sizes, "n long").agg({"n": "max"}).first()[0]
    before = largest(docs)
    assert before > 14e6 and in_small_batches(largest)(docs) < 5e6 and largest(docs) == before


def test_components_of_a_long_path(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(0, 60)] + [(100, 99), (99, 100), (7, 7)], "a long, b long")
    got = {r[0]: r[1] for r in components(links).collect()}
    assert got == {**{i: 0 for i in range(1, 61)}, 100: 99}
