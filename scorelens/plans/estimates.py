"""Approximate answers and samples, for questions where an exact pass would
cost more than the answer needs."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorelens.functions.labels import clean_label
from scorelens.operators import estimates
from scorelens.operators.prepare import one_per_sitting, scores_long
from scorelens.plans.common import exam_table, sittings
from scorelens.session import work_dir

SCORES = ["math_score", "reading_score", "writing_score"]


def approx_score_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Quartiles and median of each subject per term, within 1% rank
    error."""
    long = scores_long(sittings(spark, folder, ["term", *SCORES]), ["term"])
    q = estimates.approx_quantiles(long, "score", [0.25, 0.5, 0.75], by=["term", "subject"],
                                   rank_error=0.01)
    return q.select("term", "subject", *[F.col("_q")[i].cast("int").alias(n)
                                         for i, n in enumerate(["q25", "q50", "q75"])])


def approx_distinct_students(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct students per school, within 5%.  No
    de-duplication is needed: copies and repeat sittings add nothing to a
    distinct count, and each task sends one small sketch per school."""
    df = exam_table(spark, folder).select("school_code", "student_id")
    return df.groupBy("school_code").agg(
        estimates.approx_distinct("student_id", 0.05).alias("n_students"))


def approx_top_schools(spark: SparkSession, folder: str) -> DataFrame:
    """Schools holding at least 2% of all sittings, with estimated sitting
    counts.

    Copies are removed on (sitting, school), the only columns shuffled.  A
    frequent-items sketch then counts schools in bounded memory.  A school is
    kept at a share of 1.75%, halfway between the 2% it must reach and the 1.5%
    below which it must be left out."""
    per_sitting = one_per_sitting(exam_table(spark, folder).select("sitting_id", "school_code"))
    return estimates.frequent_values(per_sitting, "school_code", 0.0175).withColumnRenamed("n", "n_sittings")


def approx_common_students(spark: SparkSession, folder: str) -> DataFrame:
    """About how many students any two exam windows have in common, from a
    summary per window that is stored in the shared working folder.  Sittings
    loaded later can be added to it (`operators.estimates.add_to_summaries`)."""
    rows = exam_table(spark, folder).select("term", "student_id")
    path = estimates.add_to_summaries(spark, f"{work_dir(spark)}/term-students-{uuid.uuid4().hex}", rows, "term",
                                      "student_id")
    return estimates.common_members(spark.read.parquet(path), "term").select(
        F.col("a").alias("term_a"), F.col("b").alias("term_b"), "n_common")


def stratified_sample(spark: SparkSession, folder: str, fraction: float = 0.01,
                      seed: int = 20240601) -> DataFrame:
    """A 1% random sample of sittings within each cleaned student group.
    Every sitting is drawn independently with the same chance, which is a
    1% draw within every stratum; the draw is made before de-duplication,
    so only the sample is shuffled."""
    df = exam_table(spark, folder).select(
        "sitting_id", clean_label("student_group").alias("student_group"), *SCORES)
    return one_per_sitting(estimates.bernoulli_sample(df, "sitting_id", fraction, seed))
