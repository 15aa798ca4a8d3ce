"""Spelling variants: words one edit apart, each led to the spelling that is far more usual.

Two words are near if exactly one inserted, deleted or replaced character tells them apart.
They are found by pivotal grams.  The bigrams of all words have one order, rare ones first, and
a word's first ``PREFIX`` bigrams in it are its gram prefix.  Two bigrams of the prefix that share
no character are the word's pivots, and one edit leaves at least one of them whole: the first with
all text before it, or the second with all text after it.  So a near word has that text too, and
the bigram in its own prefix if its prefix reaches as far in the order; the word whose prefix ends
first finds the other.  Which two bigrams serve as pivots is chosen word by word: of all pairs, the
one whose lists of other words are shortest, in one pass over the bigrams from left to right.

Words are compared within such lists only, and each pair found is verified.

Defined results for odd input: a null text or word counts as none; words with characters outside
``LETTERS`` are left out, as are short and rare ones; an empty table gives no rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlab.session import cut_lineage

#: Characters of words, as the inside of a bracket expression.
LETTERS = r"A-Za-zÀ-ÿ"
#: Bigrams in a word's gram prefix.  Three are enough for two pivots; more give a better choice.
PREFIX = 5


def text_words(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id, word`` for every run of letters in every text, A to Z in lower case."""
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    found = F.regexp_extract_all(F.translate(text_col, upper, upper.lower()), F.lit(f"[{LETTERS}]+"), F.lit(0))
    return docs.select(F.col(id_col).alias("id"), F.explode(found).alias("word"))


def _prefixes(vocabulary: DataFrame) -> DataFrame:
    """``word, n, reach, at`` for each bigram in a word's prefix; ``at`` is its place from 1.

    ``reach`` is the last bigram of the prefix in the global order.  All places of that bigram
    belong to the prefix.
    """
    starts = F.sequence(F.lit(1), F.char_length("word") - 1)
    grams = vocabulary.select("word", "n", F.explode(starts).alias("at")).withColumn("gram", F.expr("substr(word, at, 2)"))
    # The alphabet bounds this table: it has fewer than 10,000 rows.
    usual = grams.groupBy("gram").agg(F.count("*").alias("words"))
    ranked = grams.join(F.broadcast(usual), "gram").groupBy("word", "n").agg(
        F.array_sort(F.collect_list(F.struct("words", "gram", "at"))).alias("grams"))
    last = F.element_at("grams", F.least(F.lit(PREFIX), F.size("grams")))
    return (ranked.withColumn("reach", F.struct(last["words"].alias("words"), last["gram"].alias("gram")))
            .select("word", "n", "reach", F.explode("grams").alias("g"))
            .where(F.struct("g.words", "g.gram") <= F.col("reach")).select("word", "n", "reach", F.col("g.at").alias("at")))


def _pivots(entries: DataFrame) -> DataFrame:
    """For each word the two texts to look up: up to its first pivot, and from its second on."""
    length = lambda part: F.count("*").over(Window.partitionBy(part))
    earlier = Window.partitionBy("word").orderBy("at").rangeBetween(Window.unboundedPreceding, -2)
    first = F.min(F.struct("n_before", "before")).over(earlier)
    return (entries.withColumn("n_before", length("before")).withColumn("n_after", length("after"))
            .withColumn("first", first).where("first is not null")
            .groupBy("word", "n", "reach").agg(F.min_by(F.struct("first.before", "after"), F.col("first.n_before") + F.col("n_after")).alias("best"))
            .select("word", "n", "reach", "best.before", "best.after"))


def near_words(vocabulary: DataFrame) -> DataFrame:
    """``word, n, other, other_n`` for all near words of ``vocabulary`` (``word, n``; four letters at least)."""
    entries = cut_lineage(_prefixes(vocabulary).withColumn("before", F.expr("left(word, at + 1)")).withColumn("after", F.expr("substr(word, at)")))
    pivots = cut_lineage(_pivots(entries))
    # Bits of the letters that a word has: one edit changes two of them at most.
    bits = F.expr("aggregate(split(word, ''), 0L, (seen, c) -> seen | shiftleft(1L, ascii(c) % 64))")
    pairs = None
    for side in ("before", "after"):
        listed, asking = (rows.select(F.col(side).alias("part"), *[F.col(c).alias(f"{c}_{x}") for c in ("word", "n", "reach")],
                                      F.char_length("word").alias(f"length_{x}"), bits.alias(f"bits_{x}"))
                          for rows, x in ((entries, "b"), (pivots, "a")))
        found = asking.join(listed, "part").where(
            F.expr("abs(length_a - length_b) <= 1 and bit_count(bits_a ^ bits_b) <= 2 and reach_a <= reach_b and levenshtein(word_a, word_b, 1) = 1"))
        pairs = found if pairs is None else pairs.union(found)
    both = [pairs.select(F.col(f"word_{a}").alias("word"), F.col(f"n_{a}").alias("n"), F.col(f"word_{b}").alias("other"), F.col(f"n_{b}").alias("other_n"))
            for a, b in ("ab", "ba")]
    return both[0].union(both[1]).distinct()


def _roots(forms: DataFrame) -> DataFrame:
    """``word, root``: where each word of ``forms`` (``word, form``) ends when forms are followed."""
    roots = forms.select("word", F.col("form").alias("root"), F.lit(True).alias("moved"))
    while True:
        roots = cut_lineage(roots)
        if roots.where("moved").isEmpty():
            return roots.select("word", "root")
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = roots.join(ahead, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved"))


def spelling_variants(words: DataFrame, min_length: int = 6, min_count: int = 5, times: int = 5) -> DataFrame:
    """Group the words of column ``word`` (one row per occurrence) by spelling.

    Returns ``word, form, root, n, n_near, form_n`` for words of ``min_length`` letters or more with
    ``min_count`` occurrences or more.  ``form`` is the most frequent near word, the first in
    code-point order of equals, if it is at least ``times`` as frequent as the word; else null.
    ``root`` is where following forms ends.
    """
    if min_length < 4 or times < 2:
        raise ValueError("words need four letters for two pivots, and a form must be more frequent than its word")
    vocabulary = cut_lineage(words.where(F.char_length("word") >= min_length).groupBy("word").agg(F.count("*").alias("n"))
                             .where((F.col("n") >= min_count) & F.col("word").rlike(f"^[{LETTERS}]+$")))
    best = F.min(F.struct((-F.col("other_n")).alias("n"), "other"))
    near = near_words(vocabulary).groupBy("word", "n").agg(F.count("*").alias("n_near"), best.alias("best"))
    usual = -F.col("best.n") >= times * F.col("n")
    near = cut_lineage(near.select("word", "n_near", F.when(usual, F.col("best.other")).alias("form"), F.when(usual, -F.col("best.n")).alias("form_n")))
    return (vocabulary.join(near, "word", "left").join(_roots(near.where("form is not null")), "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), "form_n"))
