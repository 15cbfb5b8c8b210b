"""Mixing sources to target weights.

Each source is to fill a share of the mix in proportion to its weight, but a
document is repeated at most `max_epochs` times.  Capped water-filling finds
the targets: sources whose share exceeds `max_epochs` times their size are
clamped there, and what they leave is shared among the others by weight until
no source is above its cap.  A source then takes every document as often as
its target holds it whole, and a seeded part of its documents once more.

Everything is DataFrame operations.  No step gathers a source's documents: the
seeded part is found on sums per hash bucket.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scorelens.llm.common import WORD, small_table, write_table

# Hash buckets per source.  Only documents of the one bucket in which a
# source's last repetition ends are taken in part.
BUCKETS = 4096


def word_count(text: Column | str) -> Column:
    """Number of words; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def target_sizes(sources: DataFrame, budget: int, max_epochs: int = 3) -> DataFrame:
    """Add `target` to `sources` (source, source_size, weight).

    Targets sum to `budget`, or to `max_epochs` times all sizes if that is
    less.  A source of size 0 or of weight null or 0 gets 0."""
    weight = F.coalesce("weight", F.lit(0)).cast("double")
    cap = F.col("source_size") * F.lit(float(max_epochs))
    level = 0.0
    while True:
        # Sources that the current level would lift above their cap are
        # clamped; the rest of the budget gives the next, higher level.
        above = cap <= weight * F.lit(level)
        clamped, free = sources.select(
            F.sum(F.when(above, cap)), F.sum(F.when(~above, weight))).first()
        if not free:
            level = float("inf")
            break
        following = (budget - (clamped or 0.0)) / free
        if following <= level:
            break
        level = following
    lifted = F.when(weight > 0, F.least(cap, weight * F.lit(level))).otherwise(0.0)
    return sources.withColumn("target", lifted)


def mix_sources(docs: DataFrame, weights: DataFrame, budget: int | None = None,
                max_epochs: int = 3, seed: int = 0, id_col: str = "doc_id",
                draw_by: str | None = None, keep: Sequence[str] = ()) -> DataFrame:
    """How much of every document the mix takes.

    `docs` has `id_col`, `source` and `text`; `weights` has one row (source,
    weight) per source.  `budget` is the size of the mix in words, by default
    that of `docs`.  Returns one row per document: `id_col`, source, size,
    source_size, target, copies (whole repetitions) and taken (words taken;
    what exceeds copies * size is the beginning of one more repetition), and the
    columns of `docs` named in `keep`.  With those, `docs` is read twice instead
    of being written or shuffled, so it should be a stored table.

    Equal ids are drawn alike, or equal values of the column `draw_by`.  Null and empty texts have size 0 and take 0;
    a null source is a source like any other; a source without a weight takes
    nothing; an empty table gives an empty result.  The draw depends on
    these and `seed` only, never on how rows are partitioned."""
    measured = docs.select(
        F.col(id_col), F.col("source"), *keep, word_count("text").alias("size"),
        F.pmod(F.xxhash64(F.lit(seed), F.col(draw_by or id_col)), F.lit(BUCKETS)).alias("bucket"))
    sized = measured if keep else write_table(measured, "sizes")
    buckets = sized.groupBy("source", "bucket").agg(F.sum("size").alias("bucket_size"))
    buckets = write_table(buckets, "buckets")
    sources = buckets.groupBy("source").agg(F.sum("bucket_size").alias("source_size"))
    named = weights.select(F.col("source").alias("named"), "weight")
    sources = write_table(sources.join(named, F.col("source").eqNullSafe(F.col("named")), "left")
                          .drop("named"), "sources")
    if budget is None:
        budget = sources.select(F.sum("source_size")).first()[0] or 0
    planned = target_sizes(sources, budget, max_epochs)
    planned = planned.select(
        F.col("source").alias("planned"), "source_size", "target",
        F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size")))
        .otherwise(0).cast("long").alias("whole"))
    planned = planned.withColumn("rest", F.col("target") - F.col("whole") * F.col("source_size"))

    # The bucket in which the last repetition ends: at most BUCKETS rows a source.
    before = F.sum("bucket_size").over(
        Window.partitionBy("source").orderBy("bucket")) - F.col("bucket_size")
    ends = (buckets.withColumn("before", before)
            .join(F.broadcast(planned) if sources.count() <= 100_000 else planned,
                  F.col("source").eqNullSafe(F.col("planned")))
            .where((F.col("bucket_size") > 0) & (F.col("before") <= F.col("rest")))
            .groupBy("planned", "source_size", "target", "whole")
            .agg(F.max_by(F.struct("bucket", ((F.col("rest") - F.col("before"))
                                              / F.col("bucket_size")).alias("part")),
                          "bucket").alias("end")))
    ends = small_table(write_table(ends, "ends"))

    part = (F.when(F.col("bucket") < F.col("end.bucket"), F.col("size"))
            .when(F.col("bucket") == F.col("end.bucket"),
                  F.least(F.col("size"), F.round(F.col("size") * F.col("end.part")).cast("long")))
            .otherwise(F.lit(0)))
    mixed = sized.join(ends, F.col("source").eqNullSafe(F.col("planned")), "left")
    taken = F.coalesce(F.col("whole") * F.col("size") + part, F.lit(0)).cast("long")
    return mixed.select(
        F.col(id_col), "source", *keep, "size",
        F.coalesce("source_size", F.lit(0)).cast("long").alias("source_size"),
        F.coalesce("target", F.lit(0.0)).alias("target"),
        F.when(F.col("size") > 0, F.floor(taken / F.col("size"))).otherwise(0)
        .cast("long").alias("copies"),
        taken.alias("taken"))


def cyclic_weights(docs: DataFrame, cycle: tuple[int, ...] = (1, 2, 3)) -> DataFrame:
    """One weight per source: sources in code-point order, null last, take the
    numbers of `cycle` in turn.  Sorts one row per source."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    turn = F.element_at(F.array(*map(F.lit, cycle)), F.pmod(place - 1, F.lit(len(cycle))) + 1)
    return docs.select("source").distinct().select("source", turn.alias("weight"))


def repeat_documents(docs: DataFrame, mixed: DataFrame | None = None, id_col: str = "doc_id") -> DataFrame:
    """The rows of the mix: each document of `docs` as often as `mixed` takes it,
    numbered by `repetition` from 1.  A repetition taken in part keeps its first
    words.

    `mixed` is matched by id, which must be unique.  Leave it out if `docs` are
    rows of `mix_sources` that kept their texts: they are repeated where they
    are, whatever their ids."""
    plan = {"size": "mixed_size", "taken": "mixed_taken"}
    if mixed is None:
        rows = docs.where("taken > 0").withColumnsRenamed(plan)
    else:
        chosen = mixed.where("taken > 0").select(F.col(id_col).alias("mixed_id"), *plan).withColumnsRenamed(plan)
        rows = docs.join(chosen, F.col(id_col) == F.col("mixed_id"))
    times = F.ceil(F.col("mixed_taken") / F.col("mixed_size")).cast("int")
    rows = rows.withColumn("repetition", F.explode(F.sequence(F.lit(1), times)))
    left = (F.col("mixed_taken") - (F.col("repetition") - 1) * F.col("mixed_size")).cast("int")
    cut = F.array_join(F.slice(F.regexp_extract_all(
        "text", F.lit(r"[^\x20\x09-\x0D]+[\x20\x09-\x0D]*"), F.lit(0)), F.lit(1), left), "")
    text = F.when(left >= F.col("mixed_size"), F.col("text")).otherwise(cut)
    return rows.withColumn("text", text).drop("mixed_id", "mixed_size", "mixed_taken")
