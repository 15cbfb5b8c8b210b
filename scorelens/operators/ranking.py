"""Rankings, cumulative distributions and top-k selections.

Attributes have few values and scores have few distinct values, so a window
over the raw rows of a term or school would put a large share of the table
into one task.  Ranks are therefore computed on the score frequency table
(one row per group and distinct score) and joined back; top-k selections
use a per-group limit that Spark applies before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scorelens.operators.staging import broadcast_if_small


def _null_safe_on(left_keys: Sequence[str], right_prefix: str) -> Column | None:
    cond = None
    for k in left_keys:
        c = F.col(k).eqNullSafe(F.col(f"{right_prefix}{k}"))
        cond = c if cond is None else cond & c
    return cond


def score_ranks(df: DataFrame, score: str, by: Sequence[str] = ()) -> DataFrame:
    """(by..., score, n, rank, dense_rank, percent_rank, cume_dist) per
    distinct non-NULL score, highest first, with the SQL window-function
    meanings: rank = 1 + rows scoring higher, dense_rank = 1 + distinct
    higher scores, percent_rank = (rank - 1) / (N - 1) (0 when N = 1),
    cume_dist = rows scoring at least as high / N."""
    freq = (df.where(F.col(score).isNotNull())
              .groupBy(*by, score).agg(F.count("*").alias("n")))
    w = Window.partitionBy(*by).orderBy(F.col(score).desc())
    run = F.sum("n").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    total = F.sum("n").over(Window.partitionBy(*by))
    ranked = freq.select(*by, score, "n", run.alias("_run"), total.alias("_total"),
                         F.row_number().over(w).alias("dense_rank"))
    rank = F.col("_run") - F.col("n") + 1
    return ranked.select(
        *by, score, "n", rank.cast("int").alias("rank"), F.col("dense_rank").cast("int"),
        F.when(F.col("_total") == 1, F.lit(0.0))
         .otherwise((rank - 1) / (F.col("_total") - 1)).alias("percent_rank"),
        (F.col("_run") / F.col("_total")).alias("cume_dist"))


def rank_rows(df: DataFrame, score: str, by: Sequence[str] = ()) -> DataFrame:
    """Add rank, dense_rank, percent_rank and cume_dist of `score` (highest
    first) within each group; NULL scores get NULL ranks.

    Equal to Spark's rank/dense_rank/percent_rank/cume_dist windows over the
    non-NULL rows, but each group's window runs over at most one row per
    distinct score, and the result is broadcast back after a size check."""
    ranks = score_ranks(df, score, by).drop("n")
    ranks = broadcast_if_small(ranks.select(
        *[F.col(k).alias(f"_r_{k}") for k in [*by, score]],
        "rank", "dense_rank", "percent_rank", "cume_dist"))
    cond = _null_safe_on(by, "_r_")
    on_score = F.col(score) == F.col(f"_r_{score}")
    cond = on_score if cond is None else cond & on_score
    return df.join(ranks, cond, "left").drop(*[f"_r_{k}" for k in [*by, score]])


def top_with_ties(df: DataFrame, score: str, k: int, by: Sequence[str] = ()) -> DataFrame:
    """Rows whose `score` ranks in the top k of their group (rank = 1 +
    rows scoring higher), keeping every tie, with their `rank`."""
    ranks = score_ranks(df, score, by).where(F.col("rank") <= k)
    ranks = broadcast_if_small(ranks.select(
        *[F.col(c).alias(f"_r_{c}") for c in [*by, score]], "rank"))
    cond = _null_safe_on(by, "_r_")
    on_score = F.col(score) == F.col(f"_r_{score}")
    cond = on_score if cond is None else cond & on_score
    return df.join(ranks, cond, "inner").drop(*[f"_r_{c}" for c in [*by, score]])


def cumulative_distribution(df: DataFrame, score: str, by: Sequence[str] = (),
                            radius: int = 5) -> DataFrame:
    """Per distinct non-NULL score, ascending: n, running (rows at or
    below), within_<radius> (rows within +-radius points) and gap to the
    next lower distinct score.  Windows run over the frequency table."""
    freq = (df.where(F.col(score).isNotNull())
              .groupBy(*by, score).agg(F.count("*").alias("n")))
    w = Window.partitionBy(*by).orderBy(F.col(score))
    return freq.select(
        *by, F.col(score).alias("score"), "n",
        F.sum("n").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
         .alias("running"),
        F.sum("n").over(w.rangeBetween(-radius, radius)).alias(f"within_{radius}"),
        (F.col(score) - F.lag(score).over(w)).cast("int").alias("gap"))


def top_k(df: DataFrame, order: Sequence[Column], k: int, by: Sequence[str] = (),
          position: str = "position") -> DataFrame:
    """The first `k` rows of each group under `order` (which must end in a
    unique key so the choice is deterministic), numbered 1..k.

    Overall it is a take-ordered (each task keeps its own top k); per group
    a row_number filter that Spark turns into a per-group limit on both sides
    of the shuffle, so each task sends at most k rows per group."""
    if not by:
        top = df.orderBy(*order).limit(k)
        return top.withColumn(position, F.row_number().over(Window.orderBy(*order)))
    w = Window.partitionBy(*by).orderBy(*order)
    return df.withColumn(position, F.row_number().over(w)).where(F.col(position) <= k)


def top_students(df: DataFrame, score: str, k: int, key: str, by: Sequence[str] = (),
                 ascending: bool = False, with_ties: bool = False) -> DataFrame:
    """Best (or, with `ascending`, worst) `k` rows by `score` per group,
    skipping NULL scores.  Ties break on `key` and rows are numbered 1..k in
    `position`; with `with_ties`, every row tied at a kept score stays and
    carries its `rank` instead."""
    scored = df.where(F.col(score).isNotNull())
    if with_ties:
        if ascending:
            flipped = scored.withColumn("_neg", -F.col(score))
            return top_with_ties(flipped, "_neg", k, by).drop("_neg")
        return top_with_ties(scored, score, k, by)
    direction = F.col(score).asc() if ascending else F.col(score).desc()
    return top_k(scored, [direction, F.col(key).asc()], k, by)
