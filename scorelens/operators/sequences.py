"""Ordered neighbours within a key, also where one key holds very many rows.

A window partitioned by the key sorts all of a key's rows in one task.  That is
right for nearly every key.  The few with more rows than a task should sort are
cut into slices of time, each slice is a window of its own, and what it needs
from the slices before it -- one row per slice -- is joined back.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scorelens.operators.staging import broadcast_if_small, stage

# Rows of one key that a single task sorts at most, about.
MAX_KEY_ROWS = 2_000_000

SLICE = "_slice"


def _same(left: Column, right: Column) -> Column:
    return left.eqNullSafe(right)


def sliced(df: DataFrame, key: str, time: str, max_rows: int | None = None,
           counted: DataFrame | None = None) -> tuple[DataFrame, bool]:
    """`df` with the slice of its key's time in which each row lies, and whether
    any key has more than one.

    A slice holds about `max_rows` rows; rows of one moment stay together.
    `counted` is a table that is cheaper to count than `df` and has at least as
    many rows of every key."""
    max_rows = max_rows or MAX_KEY_ROWS
    sizes = (df if counted is None else counted).groupBy(F.col(key).alias("_hot")).agg(F.count("*").alias("_n"))
    hot = stage(sizes.where(F.col("_n") > max_rows))
    largest = hot.agg(F.max("_n")).first()[0]
    if largest is None:
        return df.withColumn(SLICE, F.lit(0)), False
    n = -(-largest // max_rows)
    rows = df.select(key, time).join(broadcast_if_small(hot, materialize=False), _same(F.col(key), F.col("_hot")))
    cuts = rows.groupBy("_hot").agg(
        F.array_distinct(F.percentile_approx(time, [i / n for i in range(1, n)], 100 * n)).alias("_cuts"))
    before = F.size(F.filter("_cuts", lambda cut: cut < F.col(time)))
    out = df.join(broadcast_if_small(cuts), _same(F.col(key), F.col("_hot")), "left")
    return out.withColumn(SLICE, F.when(F.col("_cuts").isNotNull(), before).otherwise(0)).drop("_hot", "_cuts"), True


def _with_earlier(df: DataFrame, key: str, summary: dict[str, Column], earlier: dict[str, Column]) -> DataFrame:
    """Add what the slices before each row's say: `summary` aggregates a slice,
    `earlier` combines the summaries of the slices before one."""
    slices = df.groupBy(F.col(key).alias("_k"), F.col(SLICE).alias("_s")).agg(
        *[c.alias(name) for name, c in summary.items()])
    w = Window.partitionBy("_k").orderBy("_s").rowsBetween(Window.unboundedPreceding, -1)
    seen = slices.select("_k", "_s", *[c.over(w).alias(name) for name, c in earlier.items()]).where("_s > 0")
    return df.join(broadcast_if_small(seen), _same(F.col(key), F.col("_k")) & (F.col(SLICE) == F.col("_s")),
                   "left").drop("_k", "_s")


def sequence_context(df: DataFrame, key: str, order: Sequence[str], carry: Sequence[str] = (),
                     position: str | None = None, max_rows: int | None = None,
                     counted: DataFrame | None = None) -> DataFrame:
    """Add, per row, `prev_<c>` for each column c of `carry` (its value in the
    row just before among rows with the same `key`, ordered by `order`,
    which must make the order total; NULL for a key's first row) and, when
    `position` names a column, the row's 1-based place in its key's order.
    NULL keys form one group.  `order` starts with a time or number; see
    `sliced` for the rest."""
    rows, several = sliced(df, key, order[0], max_rows, counted)
    w = Window.partitionBy(key, SLICE).orderBy(*order)
    values = F.struct(*carry, F.lit(True).alias("_any"))
    previous, place = F.lag(values).over(w), F.row_number().over(w).cast("bigint")
    if several:
        rows = _with_earlier(rows, key, {"_last": F.max_by(values, F.struct(*order)), "_n": F.count("*")},
                             {"_last": F.last("_last"), "_before": F.sum("_n")})
        previous = F.coalesce(previous, F.col("_last"))
        place = place + F.coalesce("_before", F.lit(0))
    out = rows.withColumns({"_prev": previous, **({position: place} if position else {})})
    return out.select(*df.columns, *[F.col(f"_prev.{c}").alias(f"prev_{c}") for c in carry],
                      *([position] if position else []))


def previous_in_sequence(df: DataFrame, key: str, order: Sequence[str], carry: Sequence[str],
                         max_rows: int | None = None, counted: DataFrame | None = None) -> DataFrame:
    """Add `prev_<c>` for each column c of `carry`: its value in the row just
    before this one among rows with the same `key`, ordered by `order`; NULL
    for a key's first row (see sequence_context)."""
    return sequence_context(df, key, order, carry, None, max_rows, counted)


def as_of_join(left: DataFrame, right: DataFrame, on: Sequence[str], left_time: str, right_time: str,
               columns: Sequence[str], max_rows: int | None = None) -> DataFrame:
    """Add to each row of `left` the `columns` of the latest row of `right` with
    the same keys whose time is not after the row's own; NULL without one.

    Of several rows of one time, the one with the largest `columns`, compared in
    order, counts, so repeated rows change nothing.  Rows with a NULL key or
    time match nothing.  Both tables are merged in the order of time and the
    last value seen is carried on; nothing is paired that does not match, and a
    key with very many rows is cut into slices (see `sliced`)."""
    if clash := set(columns) & set(left.columns):
        raise ValueError(f"columns in both tables: {sorted(clash)}")
    kind = right.schema[right_time].dataType
    key = F.struct(*on).alias("_key")
    found = F.struct(*columns)
    marks = right.dropna(subset=[*on, right_time]).groupBy(key, F.col(right_time).alias("_at")).agg(
        F.max(found).alias("_found"))
    rows = left.select(key, F.col(left_time).cast(kind).alias("_at"), F.struct(*left.columns).alias("_row"))
    merged, several = sliced(marks.unionByName(rows, allowMissingColumns=True), "_key", "_at", max_rows)
    order = [F.col("_at"), F.col("_row").isNotNull()]
    w = Window.partitionBy("_key", SLICE).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    latest = F.last("_found", ignorenulls=True).over(w)
    if several:
        last = F.max_by("_found", F.when(F.col("_found").isNotNull(), F.col("_at")))
        merged = _with_earlier(merged, "_key", {"_last": last}, {"_earlier": F.last("_last", ignorenulls=True)})
        latest = F.coalesce(latest, F.col("_earlier"))
    matched = merged.withColumn("_latest", latest).where("_row is not null")
    return matched.select("_row.*", *[F.col(f"_latest.{c}").alias(c) for c in columns])
