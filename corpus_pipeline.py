"""A corpus made ready for training: filtered, deduplicated, cleaned of secrets and packed.

Every stage takes ``(spark, docs, tables_dir)`` and returns a DataFrame; all but the last
return the columns of ``docs``.  ``run`` stores each stage's result before the next reads it.

Null and empty texts are in no language, so the first stage drops them.  All stages take an
empty table, repeated rows and further columns, which they leave as they are.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlab.llm import exact_dedup, language_id, near_duplicates, packing, secret_findings
from marketlab.session import cut_lineage
from marketlab.sources.tables import read_table


def known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Texts in none of the corpus's languages, or without a letter, go."""
    return language_id.drop_unknown_languages(docs)


def one_of_equal_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Of texts that differ in white space only, the longest stays."""
    return exact_dedup.drop_exact_copies(docs)


def one_of_similar_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Of texts linked by 80 percent common five-word shingles, one stays."""
    return near_duplicates.drop_near_duplicates(docs)


def without_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Credentials in texts are masked; no document goes.  A column ``n_chars`` is kept right."""
    masked = secret_findings.mask_secrets(docs)
    if "n_chars" in docs.columns:
        masked = masked.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))
    return masked.select(*docs.columns)


def packed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The place of every document, or piece of one, in training sequences of 1024 tokens."""
    return packing.pack(docs, os.environ["TOKENIZER_DIR"])


STAGES = [
    ("language", known_languages),
    ("exact_copies", one_of_equal_texts),
    ("near_copies", one_of_similar_texts),
    ("secrets", without_secrets),
    ("packing", packed),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the table ``documents``."""
    docs = read_table(spark, tables_dir, "documents")
    for _, stage in STAGES:
        docs = cut_lineage(stage(spark, docs, tables_dir))
    return docs
