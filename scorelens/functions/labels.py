"""Cleaning of categorical labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whitespace characters matched by the regular-expression class \s, other than the space.
WHITESPACE_OTHER_THAN_SPACE = ("\t", "\n", "\r", "\f", "\u000b")

# The five categorical student attributes, in table order.
LABELS = ("gender", "student_group", "parent_education", "lunch", "test_prep")


def clean_label(col: str | Column) -> Column:
    """Collapse each whitespace run to one space, trim, lower-case, and turn
    an empty result into NULL.  Idempotent; no spelling is mapped to
    another."""
    c = F.col(col) if isinstance(col, str) else col
    # Most labels hold no run of whitespace and no tab or line break; those
    # skip the pattern replacement and only need the (cheap) trim of spaces.
    needs_collapse = c.contains("  ")
    for ch in WHITESPACE_OTHER_THAN_SPACE:
        needs_collapse = needs_collapse | c.contains(ch)
    collapsed = F.when(needs_collapse, F.regexp_replace(c, r"\s+", " ")).otherwise(c)
    return F.nullif(F.lower(F.trim(collapsed)), F.lit(""))
