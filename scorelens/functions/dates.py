"""Parsing of typed identifiers and dates in upload lines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from scorelens.functions.scores import trim_ascii


def parse_student_ref(text: str | Column) -> Column:
    """Student number from typed text: trimmed, ASCII digits only (leading
    zeros allowed), else NULL.  Numbers beyond BIGINT are NULL."""
    t = trim_ascii(F.col(text) if isinstance(text, str) else text)
    return F.when(t.rlike(r"^[0-9]+\z"), t.try_cast("bigint"))


def parse_sat_on(text: str | Column) -> Column:
    """Date from `YYYY-MM-DD` or `DD/MM/YYYY` text; anything else, including
    impossible dates, is NULL."""
    t = F.col(text) if isinstance(text, str) else text
    iso = t.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z")
    dmy = t.rlike(r"^[0-9]{2}/[0-9]{2}/[0-9]{4}\z")
    return (F.when(iso, F.try_to_date(t, "yyyy-MM-dd"))
             .when(dmy, F.try_to_date(t, "dd/MM/yyyy")))
