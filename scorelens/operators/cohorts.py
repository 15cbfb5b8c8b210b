"""Set operations on cohorts of students."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def combine_cohorts(left: DataFrame, right: DataFrame, op: str,
                    distinct: bool = True) -> DataFrame:
    """Union, intersection or difference of two cohorts with the same
    columns (aligned by name), as sets (`distinct`) or bags."""
    right = right.select(*left.columns)
    if op == "union":
        out = left.unionByName(right)
        return out.distinct() if distinct else out
    if op == "intersect":
        return left.intersect(right) if distinct else left.intersectAll(right)
    if op == "except":
        return left.subtract(right) if distinct else left.exceptAll(right)
    raise ValueError(f"unknown set operation {op!r}")


def membership(a: DataFrame, b: DataFrame, key: str) -> DataFrame:
    """One row per key in either cohort with in_a and in_b flags.  Both
    cohorts are tagged and reduced in a single aggregation on the key."""
    tagged = (a.select(key, F.lit(True).alias("in_a"), F.lit(False).alias("in_b"))
               .unionByName(b.select(key, F.lit(False).alias("in_a"),
                                     F.lit(True).alias("in_b"))))
    return tagged.groupBy(key).agg(F.bool_or("in_a").alias("in_a"),
                                   F.bool_or("in_b").alias("in_b"))
