"""All stages of the corpus pipeline on made-up documents with copies, secrets and odd rows."""

import random

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, found string"


def made_up():
    random.seed(9)
    prose = lambda syllables, n: " ".join("".join(random.choices(syllables, k=random.choice([1, 2, 3]))) for _ in range(n))
    texts = {i: (prose(["ka", "lo", "mi", "ten", "ru"] if i % 2 else ["schü", "berg", "ein", "ung"], 150), "aa" if i % 2 else "bb") for i in range(40)}
    words = texts[3][0].split()
    texts |= {50: (texts[2][0].replace(" ", "\n", 3), "bb"), 51: (" ".join(words[:75] + ["new"] + words[76:]), "aa"),
              52: (prose(["ka", "lo", "mi"], 90) + " password=Tr0ub4dor&3x kalo mi", "aa"), 60: (None, "aa"), 61: ("", None), 62: ("12 !?", "aa")}
    return [(i, text, lang, None, len(text or ""), "clash") for i, (text, lang) in texts.items()]


def test_every_stage_does_its_part(spark):
    docs, kept = spark.createDataFrame(made_up(), SCHEMA), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        columns = docs.columns
        docs = stage(spark, docs, None).cache()
        assert docs.columns == columns
        kept[name] = {r.doc_id for r in docs.collect()}
    assert kept["language"] == {*range(40), 50, 51, 52}
    assert kept["exact_copies"] == {*range(40), 51, 52} and kept["near_copies"] == {*range(40), 52} == kept["secrets"]
    masked = docs.where("doc_id = 52").first()
    assert "[SECRET]" in masked.text and "Tr0ub" not in masked.text and masked.n_chars == len(masked.text)
    packed = corpus_pipeline.STAGES[-1][1](spark, docs.drop("n_chars"), None).collect()
    assert {r.doc_id for r in packed} == kept["secrets"]


@pytest.mark.parametrize("columns", [["doc_id", "text", "lang"], SCHEMA.replace(",", "").split()[::2]])
def test_whole_run(spark, out_dir, columns):
    some = spark.createDataFrame(made_up(), SCHEMA).select(*columns)
    some.write.parquet(f"{out_dir}/documents.parquet")
    assert corpus_pipeline.run(spark, out_dir).select("doc_id").distinct().count() == 41
    some.where("false").write.parquet(f"{out_dir}/none/documents.parquet")
    assert corpus_pipeline.run(spark, f"{out_dir}/none").isEmpty()
