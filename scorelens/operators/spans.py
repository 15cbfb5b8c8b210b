"""Joins of rows whose time spans overlap."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorelens.operators.staging import broadcast_if_small


def _micros(time: Column) -> Column:
    return F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), time)


def _listed(df: DataFrame, span: tuple[str, str], on: Sequence[str], days: int, side: str) -> DataFrame:
    """Each row once for every stretch of `days` days that its span touches."""
    width = F.lit(days * 86_400_000_000)
    start, end = (_micros(F.col(c).cast("timestamp_ntz")) for c in span)
    rows = df.select(F.struct(*df.columns).alias(side), *[F.col(c).alias(f"{side}_{i}") for i, c in enumerate(on)],
                     start.alias(f"{side}_start"), end.alias(f"{side}_end"))
    first, last = (F.floor(c / width).cast("long") for c in (F.col(f"{side}_start"), F.col(f"{side}_end") - 1))
    return (rows.where(F.col(f"{side}_start") < F.col(f"{side}_end"))
            .withColumn(f"{side}_stretch", F.explode(F.sequence(first, last))))


def overlap_join(left: DataFrame, right: DataFrame, left_span: tuple[str, str], right_span: tuple[str, str],
                 on: Sequence[str] = (), days: int = 30) -> DataFrame:
    """Every pair of rows with equal `on` whose spans share a moment, as structs
    `left` and `right`.

    A span is two columns of TIMESTAMP_NTZ or DATE: it holds its start and ends
    just before its end.  Empty spans and those with a NULL end overlap nothing,
    and NULL keys match nothing; repeated rows give repeated pairs.

    Spans are listed under the stretches of `days` days that they touch, and
    only rows of one stretch are compared.  A pair is kept in the stretch where
    the later of the two begins, so it comes out once however long both are.
    Choose `days` near the usual length: rows are copied once per stretch."""
    a, b = _listed(left, left_span, on, days, "left"), _listed(right, right_span, on, days, "right")
    alike = F.col("left_stretch") == F.col("right_stretch")
    for i in range(len(on)):
        alike = alike & (F.col(f"left_{i}") == F.col(f"right_{i}"))
    later = F.greatest("left_start", "right_start")
    exact = ((F.col("left_start") < F.col("right_end")) & (F.col("right_start") < F.col("left_end"))
             & (F.floor(later / F.lit(days * 86_400_000_000)) == F.col("left_stretch")))
    return a.join(broadcast_if_small(b), alike & exact).select("left", "right")
