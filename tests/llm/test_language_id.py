"""Languages of made-up texts: held-out accuracy and defined results for odd rows."""

import random

from pyspark.sql import functions as F

from marketlab.llm.language_id import drop_unknown_languages, fit, language

# Syllables of made-up languages; the last two share a script with the first.
SYLLABLES = {"aa": ["ka", "lo", "mi", "ten", "ru"], "bb": ["schü", "berg", "ein", "ung"], "cc": ["eau", "que", "oi", "tré"]}
SCHEMA = "doc_id long, text string, lang string, score string"


def made_up(n):
    random.seed(2)
    rows = []
    for i in range(n):
        lang = random.choice(list(SYLLABLES))
        text = " ".join("".join(random.choices(SYLLABLES[lang], k=3)) for _ in range(random.choice([2, 20, 200])))
        rows.append((i, text, lang, "clash"))
    return rows


def test_held_out_texts_get_their_language(spark):
    known = fit(spark.createDataFrame(made_up(300)[:200], SCHEMA), clusters=3)
    test = spark.createDataFrame(made_up(300)[200:], SCHEMA).select("lang", language(F.col("text"), known).alias("found"))
    rows = test.collect()
    assert sum(r.lang == r.found.lang for r in rows) >= 98 and not any(r.found.rejected for r in rows)


def test_odd_texts(spark):
    known = fit(spark.createDataFrame(made_up(100) + [(900, "x", None, None), (901, None, "aa", None)], SCHEMA))
    odd = spark.createDataFrame([(None,), ("",), ("12 !? 😀",), ("Привет мир",), ("k" * 200000,), ("KALO mi",)], "t string")
    found = [r.f for r in odd.select(language(F.col("t"), known).alias("f")).collect()]
    assert [(f.lang, f.score, f.rejected) for f in found[:3]] == [("und", 0.0, True)] * 3
    assert found[3].rejected and found[3].lang in SYLLABLES and found[5].lang == "aa" and not found[5].rejected
    assert all(0 <= f.score <= 1 for f in found)


def test_nothing_to_learn_from(spark):
    nothing = spark.createDataFrame([], SCHEMA)
    assert drop_unknown_languages(nothing).count() == 0
    docs = spark.createDataFrame([(1, "some text", None, None)], SCHEMA)
    assert docs.select(language(F.col("text"), fit(docs)).alias("f")).first().f.lang == "und"


def test_filter_keeps_columns_and_clean_rows(spark):
    docs = spark.createDataFrame(made_up(100) + [(900, "123 456", "aa", None), (901, None, None, None)], SCHEMA)
    kept = drop_unknown_languages(docs)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == set(range(100))
