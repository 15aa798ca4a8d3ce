"""Rule-based headline sentiment as Spark SQL expressions.

Scoring follows the five heuristics of Hutto and Gilbert's lexicon-and-rules
sentiment model (ICWSM 2014) on top of a word-valence lexicon:

* a degree word before a sentiment word pushes its valence away from zero
  (by 0.293 for the nearest, 95% and 90% of that for the second and third
  nearest); a degree word scores 0 itself;
* a negation among the three preceding tokens multiplies the valence by -0.74;
* a word in capitals in a headline that mixes cases gains 0.733 in magnitude;
* the first "but" halves the valence before it and adds half after it;
* each "!" (at most four) adds 0.292 to the magnitude of the total.

The total s becomes s / sqrt(s^2 + 15), rounded to four places.  The scores
follow those rules; they are not claimed to reproduce any library exactly.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Degree words that raise the intensity of the next sentiment word.
DEGREE_UP = ["absolutely", "amazingly", "awfully", "completely", "considerably", "decidedly", "deeply",
             "enormously", "entirely", "especially", "exceptionally", "extremely", "fully", "greatly",
             "highly", "hugely", "incredibly", "intensely", "majorly", "more", "most", "particularly",
             "purely", "quite", "really", "remarkably", "so", "substantially", "thoroughly", "totally",
             "tremendously", "unbelievably", "unusually", "utterly", "very"]
# Degree words that lower it.
DEGREE_DOWN = ["almost", "barely", "hardly", "kinda", "less", "little", "marginally", "occasionally",
               "partly", "scarcely", "slightly", "somewhat", "sorta"]
# Negation words (a token ending in "n't" also negates).
NEGATIONS = ["aint", "arent", "cannot", "cant", "couldnt", "darent", "didnt", "doesnt", "dont", "hadnt",
             "hasnt", "havent", "isnt", "mightnt", "mustnt", "neither", "neednt", "never", "no", "none",
             "nope", "nor", "not", "nothing", "nowhere", "oughtnt", "shant", "shouldnt", "wasnt", "werent",
             "without", "wont", "wouldnt", "rarely", "seldom", "despite"]

DEGREE_STEP = 0.293
CAPS_STEP = 0.733
NEGATION_FACTOR = -0.74
BEFORE_BUT = 0.5
AFTER_BUT = 1.5
EXCLAMATION_STEP = 0.292
MAX_EXCLAMATIONS = 4
NORMALISER = 15.0


def tokens(text: Column) -> Column:
    """White-space tokens with surrounding punctuation removed; tokens under two characters dropped."""
    raw = F.split(F.coalesce(text, F.lit("")), r"\s+")
    stripped = F.transform(raw, lambda t: F.regexp_replace(t, r"^[\p{P}\p{S}]+|[\p{P}\p{S}]+$", ""))
    return F.filter(stripped, lambda t: F.length(t) >= 2)


def is_capitals(token: Column) -> Column:
    """True for a token with letters that are all upper case."""
    return (token == F.upper(token)) & (token != F.lower(token))


def mixed_case(toks: Column) -> Column:
    """True when some but not all tokens are in capitals."""
    n_caps = F.size(F.filter(toks, is_capitals))
    return (n_caps > 0) & (n_caps < F.size(toks))


def is_negation(lower_token: Column) -> Column:
    straight = F.translate(lower_token, "\u2019", "'")
    return straight.isin(*NEGATIONS) | straight.endswith("n't")


def degree_scalar(token: Column, valence: Column, caps: Column) -> Column:
    """Signed push of a preceding degree word on a word with ``valence``."""
    low = F.lower(token)
    base = (F.when(low.isin(*DEGREE_UP), F.lit(DEGREE_STEP))
            .when(low.isin(*DEGREE_DOWN), F.lit(-DEGREE_STEP)))
    signed = F.when(valence < 0, -base).otherwise(base)
    capped = F.when(caps & is_capitals(token) & base.isNotNull(),
                    signed + F.when(valence > 0, F.lit(CAPS_STEP)).otherwise(F.lit(-CAPS_STEP)))
    return F.coalesce(capped, signed, F.lit(0.0))


def normalise(total: Column) -> Column:
    """Map a raw total to [-1, 1] and round to four places."""
    return F.round(total / F.sqrt(total * total + F.lit(NORMALISER)), 4)


def exclamation_boost(text: Column) -> Column:
    """Extra magnitude from exclamation marks (capped at four)."""
    n = F.length(text) - F.length(F.regexp_replace(text, "!", ""))
    return F.least(F.coalesce(n, F.lit(0)), F.lit(MAX_EXCLAMATIONS)) * F.lit(EXCLAMATION_STEP)
