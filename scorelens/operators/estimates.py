"""Approximate aggregates and random sampling."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scorelens.sources.sinks import current_version, write_new_version


def approx_quantiles(df: DataFrame, score: str, probs: Sequence[float],
                     by: Sequence[str] = (), rank_error: float = 0.01) -> DataFrame:
    """Quantiles within `rank_error` (as a fraction of the group's count) per
    group, by Spark's mergeable quantile sketch.  The sketch's accuracy
    parameter is its inverse relative rank error; 1/accuracy is set well
    below the requested error."""
    accuracy = max(100, int(10 / rank_error))
    return df.where(F.col(score).isNotNull()).groupBy(*by).agg(
        F.percentile_approx(score, list(probs), accuracy).alias("_q"))


def approx_distinct(col: str, max_error: float = 0.05) -> Column:
    """Distinct count by a HyperLogLog sketch that counts small sets exactly.
    Its size is chosen for a relative standard deviation below a fifth of
    `max_error`, so an estimate outside the bound is a five-sigma event."""
    size = min(21, max(4, math.ceil(2 * math.log2(5 / max_error))))
    return F.hll_sketch_estimate(F.hll_sketch_agg(col, size))


def frequent_values(df: DataFrame, column: str, share: float, tracked: int = 10_000) -> DataFrame:
    """(`column`, n): the values that hold at least `share` of the rows of `df`, by
    estimated counts.

    Every task sends one sketch of about `tracked` values, however many there
    are.  An estimate is off by at most 4 / `tracked` of all rows; ask for a
    `share` well above that."""
    found = df.agg(F.expr(f"approx_top_k(`{column}`, {math.ceil(1 / share)}, {tracked})").alias("_top"),
                   F.count("*").alias("_all"))
    return (found.select(F.explode("_top").alias("_v"), "_all")
            .where(F.col("_v.count") >= F.lit(share) * F.col("_all"))
            .select(F.col("_v.item").alias(column), F.col("_v.count").alias("n")))


def add_to_summaries(spark: SparkSession, root: str, rows: DataFrame, group: str, member: str,
                     size: int = 17) -> str:
    """Summaries job: add each group's members to its stored summary under `root`
    and commit all summaries as the next version.  Returns its path.

    A summary (theta sketch) holds at most 2 ** `size` hashes, however many
    members there are.  Members that it has seen before change nothing, so rows
    can be added again."""
    new = rows.groupBy(group).agg(F.theta_sketch_agg(member, size).alias("summary"))
    if kept := current_version(spark, root):
        new = (spark.read.parquet(kept).unionByName(new).groupBy(group)
               .agg(F.theta_union_agg("summary", size).alias("summary")))
    return write_new_version(new, root)


def common_members(summaries: DataFrame, group: str) -> DataFrame:
    """(a, b, n_common): for every two groups, a before b, about how many members
    they share, from their summaries alone.  The standard error is 1 / sqrt(2 **
    size) of the members that either has."""
    later = summaries.select(F.sort_array(F.collect_list(group))).scalar()
    pairs = summaries.select(F.col(group).alias("a"), F.col("summary").alias("_a"), later.alias("_all")).select(
        "a", "_a", F.explode(F.filter("_all", lambda b: b > F.col("a"))).alias("b"))
    both = pairs.join(summaries.select(F.col(group).alias("b"), F.col("summary").alias("_b")), "b")
    return both.select("a", "b", F.theta_sketch_estimate(F.theta_intersection("_a", "_b")).alias("n_common"))


def bernoulli_sample(df: DataFrame, key: str, fraction: float, seed: int) -> DataFrame:
    """Rows chosen independently, each with probability `fraction`.

    The draw for a row is a hash of its `key` and the seed mapped to
    [0, 1): the same seed gives the same sample however the input is
    partitioned or ordered, and copies of a row (equal keys) are drawn
    together, so sampling can run before de-duplication."""
    u = (F.xxhash64(F.col(key), F.lit(seed)).bitwiseAND(F.lit((1 << 53) - 1))
         .cast("double") / float(1 << 53))
    return df.where(u < fraction)
