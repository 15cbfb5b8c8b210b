"""Laws the reports must satisfy on real data, and independence from how the
input happens to be partitioned."""

import math

from pyspark.sql import functions as F

from scorelens.operators import aggregates as agg
from scorelens.operators import ranking
from scorelens.plans import rankings, sittings as st, summaries
from scorelens.plans.common import sittings


def _same_rows(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_repartitioning_changes_nothing(spark, sf01):
    df = sittings(spark, sf01, ["term", "test_prep", "math_score", "reading_score",
                                "writing_score"], clean=["test_prep"])
    other = df.repartition(7, "math_score").sortWithinPartitions(F.rand(3))
    for op in (lambda d: agg.score_summary(d, by=["test_prep"]),
               lambda d: ranking.rank_rows(d, "math_score", by=["term"]),
               lambda d: ranking.top_k(d, [F.col("math_score").desc(),
                                           F.col("sitting_id").asc()], 3, by=["term"]),
               lambda d: agg.score_quantiles(d, by=["term"])):
        assert _same_rows(op(df), op(other))


def test_distinct_combinations_cover_every_sitting(spark, sf01):
    total = summaries.distinct_values(spark, sf01).agg(F.sum("n_sittings")).first()[0]
    assert total == st.dedupe_exam_scores(spark, sf01).count()


def test_histogram_sums_to_scored_sittings(spark, sf01):
    per_gender = {r.gender: r.n for r in summaries.score_histogram(spark, sf01).groupBy(
        "gender").agg(F.sum("n").alias("n")).collect()}
    scored = {r.gender: r.n for r in sittings(spark, sf01, ["gender", "math_score"],
                                              clean=["gender"]).groupBy("gender").agg(
        F.count("math_score").alias("n")).collect()}
    assert per_gender == {k: v for k, v in scored.items() if v}


def test_running_count_ends_at_scored_sittings(spark, sf01):
    rows = rankings.cumulative_distribution(spark, sf01).orderBy("score").collect()
    scored = sittings(spark, sf01, ["math_score"]).where(F.col("math_score").isNotNull()).count()
    assert rows[-1].running == scored
    assert all(a.running < b.running for a, b in zip(rows, rows[1:]))


def test_grade_shares_per_school_sum_to_one(spark, sf01):
    sums = st.grade_distribution_by_school(spark, sf01).groupBy("school_code").agg(
        F.sum("share").alias("s")).collect()
    assert sums and all(math.isclose(r.s, 1.0) for r in sums)


def test_duplicate_copies_account_for_the_extra_rows(spark, sf01):
    dup = st.duplicate_sittings(spark, sf01)
    extra = dup.agg(F.sum("n_copies") - F.count("*")).first()[0]
    raw = spark.read.parquet(f"{sf01}/exam_scores.parquet")
    assert extra == raw.count() - raw.select("sitting_id").distinct().count()


def test_percentile_norms_never_decrease(spark, sf01):
    rows = summaries.percentile_norms(spark, sf01).collect()
    by_group = {}
    for r in rows:
        by_group.setdefault((r.term, r.subject), []).append((r.percentile, r.score))
    for values in by_group.values():
        scores = [s for _, s in sorted(values)]
        assert len(scores) == 99 and scores == sorted(scores)
