"""Score columns and parsing of score text as typed by schools."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Subjects in their fixed report order.
SUBJECTS = ("math", "reading", "writing")
# Default pass mark: a score at or above it passes.
PASS_MARK = 60
# Valid score range, inclusive.
SCORE_MIN, SCORE_MAX = 0, 100

# ASCII whitespace trimmed from typed text.
ASCII_WHITESPACE = " \t\n\r\f\u000b"


def score_column(subject: str) -> str:
    return f"{subject}_score"


def trim_ascii(text: Column) -> Column:
    return F.btrim(text, F.lit(ASCII_WHITESPACE))


def parse_score(text: str | Column) -> tuple[Column, Column]:
    """Parse score text into (value INT or NULL, issue kind or NULL).

    ASCII whitespace is trimmed.  NULL, empty or blank text is `missing`.
    An optional sign followed by ASCII digits is a whole number (leading
    zeros allowed); anything else is `unparseable`.  A whole number outside
    0..100 is `out_of_range`.  The value is set only for valid scores.
    One pattern test per value; the number itself comes from a checked
    decimal cast, which is NULL (so out of range) for numbers too long to
    hold.
    """
    t = trim_ascii(F.col(text) if isinstance(text, str) else text)
    missing = t.isNull() | (t == "")
    whole = t.rlike(r"^[+-]?[0-9]+\z")
    in_range = F.coalesce(t.try_cast("decimal(38,0)").between(SCORE_MIN, SCORE_MAX),
                          F.lit(False))
    issue = (F.when(missing, F.lit("missing"))
              .when(~whole, F.lit("unparseable"))
              .when(~in_range, F.lit("out_of_range")))
    value = F.when(~missing & whole & in_range, t.try_cast("decimal(38,0)").cast("int"))
    return value, issue


def score_issue(subject: str, issue: Column) -> Column:
    """`subject:kind` when `issue` is set, else NULL (skipped by concat_ws)."""
    return F.when(issue.isNotNull(), F.concat(F.lit(subject + ":"), issue))
