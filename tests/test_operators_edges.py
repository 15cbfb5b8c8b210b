"""Operators on a small hand-built table of edge cases: tied scores, band
boundaries, a zero, missing scores, NULL attributes, a one-row group and a
constant column (reading in group B).  Expected values are worked out by
hand."""

import math

import pytest
from pyspark.sql import functions as F

from scorelens.operators import aggregates as agg
from scorelens.operators import cohorts, joins, ranking
from scorelens.operators.prepare import composite_score, pass_fail, scores_long
from scorelens.sources.sinks import write_report

ROWS = [
    (1, "female", "group A", "college", "standard", "completed", 100, 100, 100),
    (2, "male", "group A", "college", "standard", "none", 100, 90, 80),
    (3, "female", "group A", "high school", "reduced", "none", 60, 60, 60),
    (4, "male", "group B", "high school", "reduced", "none", 59, 70, 90),
    (5, "female", "group B", "master", "standard", "completed", None, 70, 80),
    (6, "male", "group B", None, "standard", "none", 0, 70, None),
    (7, "female", "group C", "bachelor", "standard", "completed", 90, 89, 80),
    (8, "male", None, "college", "reduced", "none", None, None, None),
]
SCHEMA = ("student_id long, gender string, student_group string, parent_education string, "
          "lunch string, test_prep string, math_score int, reading_score int, writing_score int")
BANDS = [("default", "F", 0, 60), ("default", "D", 60, 70), ("default", "C", 70, 80),
         ("default", "B", 80, 90), ("default", "A", 90, 101)]


@pytest.fixture(scope="module")
def edge(spark):
    return spark.createDataFrame(ROWS, SCHEMA)


def _by_id(df, col):
    return {r.student_id: r[col] for r in df.collect()}


def test_pass_fail_three_valued(edge):
    got = _by_id(pass_fail(edge), "passed_all")
    assert got == {1: True, 2: True, 3: True, 4: False, 5: None, 6: False, 7: True, 8: None}


def test_composite_never_treats_missing_as_zero(edge):
    rows = {r.student_id: r for r in composite_score(edge).collect()}
    assert rows[1].total == 300 and rows[1].average == 100.0
    assert rows[5].total is None and rows[5].average is None
    assert (rows[5].best, rows[5].worst) == (80, 70)
    assert (rows[8].best, rows[8].worst) == (None, None)
    assert (rows[6].best, rows[6].worst) == (70, 0)


def test_grades_at_band_boundaries(spark, edge):
    bands = spark.createDataFrame(BANDS, "scheme string, grade string, lo int, hi int")
    got = _by_id(joins.assign_grades(edge, bands, ["math"]), "math_grade")
    assert got == {1: "A", 2: "A", 3: "D", 4: "F", 5: None, 6: "F", 7: "A", 8: None}


def test_lookup_keeps_unmatched_rows(spark, edge):
    lookup = spark.createDataFrame(
        [("high school", 1), ("college", 2), ("bachelor", 3), ("doctorate", 5)],
        "parent_education string, education_level int")
    out = joins.attach_lookup(edge, lookup, "parent_education", "left")
    assert out.count() == len(ROWS)
    assert _by_id(out, "education_level") == {1: 2, 2: 2, 3: 1, 4: 1, 5: None, 6: None,
                                               7: 3, 8: 2}


def test_ranks_with_ties_and_nulls(edge):
    out = ranking.rank_rows(edge, "math_score")
    assert _by_id(out, "rank") == {1: 1, 2: 1, 3: 4, 4: 5, 5: None, 6: 6, 7: 3, 8: None}
    assert _by_id(out, "dense_rank") == {1: 1, 2: 1, 3: 3, 4: 4, 5: None, 6: 5, 7: 2, 8: None}


def test_ranks_take_the_shuffle_path_past_the_broadcast_bound(edge, monkeypatch):
    from scorelens.operators import staging
    monkeypatch.setattr(staging, "BROADCAST_MAX_BYTES", 0)
    monkeypatch.setattr(ranking, "broadcast_if_small",
                        lambda df: staging.broadcast_if_small(df, 0))
    out = ranking.rank_rows(edge, "math_score")
    assert _by_id(out, "rank") == {1: 1, 2: 1, 3: 4, 4: 5, 5: None, 6: 6, 7: 3, 8: None}


def test_group_statistics(edge):
    s = {(r.student_group, r.subject): r
         for r in agg.score_summary(edge, by=["student_group"]).collect()}
    a, b, c, n = (s[("group A", "math")], s[("group B", "math")], s[("group C", "math")],
                  s[(None, "math")])
    assert (a.n_rows, a.n_scored, b.n_rows, b.n_scored, c.n_scored, n.n_rows, n.n_scored) == \
        (3, 3, 3, 2, 1, 1, 0)
    assert math.isclose(a.mean, 86.66666666666667) and math.isclose(a.stddev, 23.094010767585)
    assert b.mean == 29.5 and math.isclose(b.stddev, 41.71930009000631)
    assert c.stddev is None and n.mean is None and n.total is None
    assert s[("group B", "reading")].stddev == 0.0
    rate = {r.student_group: r.pass_rate
            for r in agg.pass_rate(edge, ["math"], by=["student_group"]).collect()}
    assert rate == {"group A": 1.0, "group B": 0.0, "group C": 1.0, None: None}


def test_correlation_is_null_without_variance(edge):
    c = {(r.student_group, r.subject_a, r.subject_b): r.correlation
         for r in agg.subject_correlation(edge, by=["student_group"]).collect()}
    assert math.isclose(c[("group A", "math", "reading")], 0.970725343394151, rel_tol=1e-9)
    assert c[("group B", "math", "reading")] is None
    assert c[("group C", "math", "reading")] is None
    assert c[(None, "math", "reading")] is None


def test_group_shares_sum_to_one(edge):
    shares = agg.group_share(edge, "parent_education", by=["student_group"]).groupBy(
        "student_group").agg(F.sum("share").alias("s")).collect()
    assert all(math.isclose(r.s, 1.0) for r in shares)


def test_histogram_counts_sum_to_valid_scores(edge):
    h = agg.score_histogram(edge, "math_score", 0, 100, 10).collect()
    assert {r.bin: r.n for r in h} == {10: 3, 7: 1, 6: 1, 1: 1}
    assert sum(r.n for r in h) == 6


@pytest.mark.parametrize("mode,sets", [("rollup", None), ("cube", None), ("sets", [["gender"], []])])
def test_subtotals_of_no_rows_have_a_grand_total(edge, mode, sets):
    measures = [F.count("*").alias("n"), F.avg("math_score").alias("mean")]
    out = agg.subtotals(edge.where(F.lit(False)), ["student_group", "gender"], measures, mode, sets)
    assert [tuple(r) for r in out.collect()] == [(None, None, 3, 0, None)]
    assert out.columns == agg.subtotals(edge, ["student_group", "gender"], measures, mode, sets).columns
    none = agg.subtotals(edge.where(F.lit(False)), ["gender"], measures, "sets", [["gender"]])
    assert none.count() == 0


def test_every_subject_has_a_row_without_sittings(edge):
    empty = edge.where(F.lit(False))
    assert sorted(map(tuple, agg.score_quantiles(empty).collect())) == [
        (s, None, None, None) for s in ("math", "reading", "writing")]
    gaps = agg.group_gap(empty, "test_prep", "completed", "none").collect()
    assert sorted(map(tuple, gaps)) == [(s, 0, None, 0, None, None) for s in ("math", "reading", "writing")]


def test_subtotals_tell_null_groups_from_totals(edge):
    rows = agg.subtotals(edge, ["student_group"], [F.count("*").alias("n")], "rollup").collect()
    got = {(r.student_group, r.grouping_id): r.n for r in rows}
    assert got[(None, 0)] == 1 and got[(None, 1)] == 8


def test_crosstab_fills_counts_with_zero(edge):
    out = {r.student_group: r for r in agg.crosstab(
        edge, "student_group", "lunch", ["standard", "reduced"]).collect()}
    assert (out["group C"].standard, out["group C"].reduced) == (1, 0)
    means = {r.lunch: r for r in agg.crosstab(
        edge, "lunch", "test_prep", ["completed", "none"], score="math_score").collect()}
    assert means["reduced"].completed is None


def test_quantiles_interpolate(edge):
    q = {r.subject: r for r in agg.score_quantiles(edge, probs=(0.25, 0.5, 0.75)).collect()}
    # math scores present: 0, 59, 60, 90, 100, 100
    assert (q["math"].q25, q["math"].q50, q["math"].q75) == (59.25, 75.0, 97.5)


def test_cumulative_distribution(edge):
    rows = {r.score: r for r in ranking.cumulative_distribution(edge, "math_score").collect()}
    assert rows[0].gap is None and rows[59].gap == 59
    assert rows[100].running == 6 and rows[60].within_5 == 2
    assert rows[100].n == 2


def test_long_form_keeps_missing_scores(edge):
    long = scores_long(edge, ["student_id"])
    assert long.count() == 3 * len(ROWS)
    assert long.where(F.col("score").isNull()).count() == 5


def test_top_k_with_ties(edge):
    out = ranking.top_with_ties(edge.where(F.col("math_score").isNotNull()), "math_score", 2)
    assert sorted(r.student_id for r in out.collect()) == [1, 2]
    out = ranking.top_with_ties(edge.where(F.col("math_score").isNotNull()), "math_score", 3)
    assert sorted(r.student_id for r in out.collect()) == [1, 2, 7]
    first = ranking.top_k(edge.where(F.col("math_score").isNotNull()),
                          [F.col("math_score").desc(), F.col("student_id").asc()], 2)
    assert [(r.position, r.student_id) for r in first.orderBy("position").collect()] == \
        [(1, 1), (2, 2)]


def test_cohort_operations_as_sets_and_bags(spark):
    a = spark.createDataFrame([(1,), (2,), (2,), (3,)], "student_id long")
    b = spark.createDataFrame([(2,), (4,)], "student_id long")
    ids = lambda df: sorted(r.student_id for r in df.collect())
    assert ids(cohorts.combine_cohorts(a, b, "union")) == [1, 2, 3, 4]
    assert ids(cohorts.combine_cohorts(a, b, "union", distinct=False)) == [1, 2, 2, 2, 3, 4]
    assert ids(cohorts.combine_cohorts(a, b, "intersect")) == [2]
    assert ids(cohorts.combine_cohorts(a, b, "except")) == [1, 3]
    assert ids(cohorts.combine_cohorts(a, b, "except", distinct=False)) == [1, 2, 3]
    m = {r.student_id: (r.in_a, r.in_b) for r in cohorts.membership(a, b, "student_id").collect()}
    assert m == {1: (True, False), 2: (True, True), 3: (True, False), 4: (False, True)}


@pytest.mark.parametrize("fmt", ["csv", "parquet"])
def test_report_round_trip(spark, edge, scratch_dir, fmt):
    from scorelens.sources.tables import load_table
    path = f"{scratch_dir}/report-{fmt}"
    write_report(edge, path, fmt)
    back = load_table(spark, path, fmt, schema=edge.schema)
    assert back.exceptAll(edge).count() == 0 and edge.exceptAll(back).count() == 0
    with pytest.raises(Exception):
        write_report(edge, path, fmt)


def test_compare_to_whole_table(edge):
    out = {r.student_id: r for r in joins.compare_to_group(edge, "math_score").collect()}
    # math scores present: 100, 100, 60, 59, 0, 90 -> mean 68.1666...
    assert math.isclose(out[1].group_mean, 409 / 6)
    assert out[5].z_score is None and out[5].delta is None
    assert math.isclose(out[3].delta, 60 - 409 / 6)


def test_quantiles_of_a_subject_nobody_sat(edge):
    none_sat = edge.withColumn("writing_score", F.lit(None).cast("int"))
    q = {r.subject: r for r in agg.score_quantiles(none_sat, probs=(0.5,)).collect()}
    assert set(q) == {"math", "reading", "writing"} and q["writing"].q50 is None
