"""Joins of sittings with reference lists and with their own group
statistics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorelens.functions.scores import SUBJECTS, score_column
from scorelens.operators.staging import broadcast_if_small


def assign_grades(df: DataFrame, bands: DataFrame, subjects: Sequence[str] = SUBJECTS,
                  scheme: str | Column | None = None) -> DataFrame:
    """Add `<subject>_grade` from half-open bands (scheme, grade, lo, hi):
    the grade whose band in the row's scheme (column `scheme`, by default the
    scheme 'default') has lo <= score < hi, or NULL.

    The bands are spelled out to one row per scheme and whole score, so each
    subject is an equality join.  That list is a small reference table and is
    broadcast after a size check, and no sitting is shuffled; bands must not
    overlap, so no row is repeated."""
    if scheme is None:
        scheme = F.lit("default")
    scheme_col = F.col(scheme) if isinstance(scheme, str) else scheme
    out = df.withColumn("_scheme", scheme_col)
    # A repeated band row would repeat sittings, hence distinct.
    covered = F.when(F.col("lo") < F.col("hi"), F.sequence(F.col("lo"), F.col("hi") - 1))
    b = broadcast_if_small(bands.select("scheme", "grade", F.explode(covered).alias("score")).distinct(),
                           materialize=False)
    for s in subjects:
        sb = b.select(F.col("scheme").alias("_b_scheme"), F.col("grade").alias(f"{s}_grade"),
                      F.col("score").alias("_b_score"))
        cond = (F.col("_scheme") == F.col("_b_scheme")) & (F.col(score_column(s)) == F.col("_b_score"))
        out = out.join(sb, cond, "left").drop("_b_scheme", "_b_score")
    return out.drop("_scheme")


def attach_lookup(df: DataFrame, lookup: DataFrame, on: Sequence[str] | str,
                  how: str = "left", materialize: bool = False) -> DataFrame:
    """Equi-join a lookup that is unique on `on`.  Small lookups are
    broadcast after a size check; larger ones fall back to a shuffle join
    (where adaptive execution splits a skewed key).  Pass `materialize` for
    a lookup derived by an expensive plan, so it is computed once."""
    return df.join(broadcast_if_small(lookup, materialize=materialize), on, how)


def deviation(score: str) -> F.Column:
    """Sample standard deviation, NULL for equal scores.  Merging the partial
    sums of equal scores can leave a tiny deviation that isn't there."""
    return F.when(F.min(score) < F.max(score), F.stddev_samp(score))


def compare_to_group(df: DataFrame, score: str, by: Sequence[str] = ()) -> DataFrame:
    """Add group_mean, delta and z_score of `score` against the mean and
    sample deviation of the row's group (NULL keys form a group).

    The group statistics are one aggregate (map-side partial, so a huge
    group costs one row per task) joined back null-safely; no window spans a
    group's raw rows."""
    stats = df.groupBy(*by).agg(F.avg(score).alias("group_mean"),
                                deviation(score).alias("_sd"))
    if by:
        s = broadcast_if_small(stats.select(*[F.col(k).alias(f"_g_{k}") for k in by],
                                            "group_mean", "_sd"))
        cond = None
        for k in by:
            c = F.col(k).eqNullSafe(F.col(f"_g_{k}"))
            cond = c if cond is None else cond & c
        out = df.join(s, cond, "left").drop(*[f"_g_{k}" for k in by])
    else:
        # One group: its statistics enter as one scalar subquery, computed
        # once and read as constants by every row.
        out = df.withColumn("_g", stats.select(F.struct("group_mean", "_sd")).scalar())
        out = out.withColumns({"group_mean": F.col("_g.group_mean"),
                               "_sd": F.col("_g._sd")}).drop("_g")
    delta = F.col(score) - F.col("group_mean")
    z = F.when(F.col("_sd") != 0, delta / F.col("_sd"))
    return out.withColumns({"delta": delta, "z_score": z}).drop("_sd")


def filter_by_roster(df: DataFrame, roster: DataFrame, on: str | Sequence[str],
                     keep: bool = True) -> DataFrame:
    """Rows of `df` with (keep) or without (not keep) a matching roster row,
    EXISTS semantics: repeated roster rows never repeat a row, and NULL keys
    never match (so they never exclude anything either)."""
    keys = [on] if isinstance(on, str) else list(on)
    r = roster.select(*keys).dropna().distinct()
    return df.join(r, keys, "left_semi" if keep else "left_anti").select(*df.columns)
