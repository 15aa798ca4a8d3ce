"""Column expressions that pull header fields and figures out of submission text.

All patterns run inside the scan stage (JVM regular expressions), so document
text is parsed where it is read and never shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Submission path layout: .../<SYMBOL>/<FORM DIR>/<ACCESSION>/<FILE>.
QUARTERLY_FORM_DIR = "10-Q"
SUBMISSION_FILE = "full-submission.txt"

# Header and XBRL patterns of a quarterly-report submission, all case-insensitive:
# the filed date is eight digits after "FILED AS OF DATE:"; the form line is
# "FORM TYPE:" followed by 10-Q (so 10-Q/A matches too); diluted EPS is the body
# of the first us-gaap:EarningsPerShareDiluted element that carries a quoted id
# attribute and whose whole body is a signed decimal number.
FILED_DATE_PATTERN = r"(?i)FILED AS OF DATE:\s*(\d{8})"
FORM_TYPE_PATTERN = r"(?i)FORM TYPE:\s*10-Q"
DILUTED_EPS_PATTERN = (r"(?i)<us-gaap:EarningsPerShareDiluted\s[^>]*?\bid\s*=\s*(?:\"[^\"]*\"|'[^']*')[^>]*>"
                       r"(-?\d+\.\d+)</us-gaap:EarningsPerShareDiluted>")
REPLACEMENT_CHAR = "�"


def path_part(path: Column, from_end: int) -> Column:
    """The ``from_end``-th part of a '/'-separated path counted from the end (1 = file name); null in shorter paths."""
    return F.try_element_at(F.split(path, "/"), F.lit(-from_end))


def strip_replacement_chars(text: Column) -> Column:
    """Remove U+FFFD, which decoders write in place of undecodable bytes."""
    return F.regexp_replace(text, REPLACEMENT_CHAR, "")


def filing_date(content: Column) -> Column:
    """First 'FILED AS OF DATE:' value as a date; null when absent or not a valid yyyyMMdd."""
    digits = F.regexp_extract(content, FILED_DATE_PATTERN, 1)
    return F.when(digits != "", F.try_to_date(digits, "yyyyMMdd"))


def form_type(content: Column) -> Column:
    """'10-Q' when the form line names a quarterly report (10-Q/A included), else null."""
    return F.when(content.rlike(FORM_TYPE_PATTERN), F.lit("10-Q"))


def diluted_eps(content: Column) -> Column:
    """Body of the first id-bearing diluted-EPS element with a decimal body, as a double."""
    body = F.regexp_extract(content, DILUTED_EPS_PATTERN, 1)
    return F.when(body != "", body.try_cast("double"))
