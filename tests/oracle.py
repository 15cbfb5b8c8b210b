"""Comparison of a Spark result with the same question answered by DuckDB."""

from __future__ import annotations

import math
import os

import duckdb

TABLES = ["exam_scores", "score_uploads", "program_rosters", "schools", "grade_bands"]


def duck_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return (2, "nan")
        return (1, round(v, 7))
    if v is None:
        return (0, "")
    if hasattr(v, "isoformat"):
        return (1, v.isoformat())
    return (1, v)


def _key(row):
    return tuple(_norm(v) for v in row)


def _close(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        a, b = float(a), float(b)
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return abs(a - b) <= 1e-9 * max(1.0, abs(a), abs(b))
    if hasattr(a, "isoformat") and hasattr(b, "isoformat"):
        return a.isoformat() == b.isoformat()
    return a == b


def assert_same(spark_df, folder: str, sql: str) -> int:
    """Assert the Spark result equals DuckDB's (as bags of rows, column names
    included).  Returns the row count."""
    got_cols = spark_df.columns
    got = [tuple(r) for r in spark_df.collect()]
    want_cols, want = duck_rows(folder, sql)
    assert got_cols == want_cols, (got_cols, want_cols)
    assert len(got) == len(want), (len(got), len(want))
    got.sort(key=_key)
    want.sort(key=_key)
    for g, w in zip(got, want):
        assert len(g) == len(w)
        assert all(_close(a, b) for a, b in zip(g, w)), (g, w)
    return len(got)
