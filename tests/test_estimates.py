import math

from pyspark.sql import functions as F

from scorelens.operators import estimates
from scorelens.plans import estimates as p
from scorelens.plans import sql_report
from scorelens.plans.common import exam_table, sittings
from tests.oracle import assert_same


def test_approx_quantiles_within_rank_error(spark, sf01):
    got = p.approx_score_quantiles(spark, sf01).collect()
    df = sittings(spark, sf01, ["term", *p.SCORES]).toPandas()
    assert len(got) == 3 * df.term.nunique()
    for r in got:
        xs = df[df.term == r.term][f"{r.subject}_score"].dropna()
        n = len(xs)
        for prob, x in ((0.25, r.q25), (0.5, r.q50), (0.75, r.q75)):
            assert x in set(xs)
            assert (xs < x).sum() <= (prob + 0.01) * n
            assert (xs <= x).sum() >= (prob - 0.01) * n


def test_approx_distinct_within_five_percent(spark, sf01):
    got = {r.school_code: r.n_students for r in p.approx_distinct_students(spark, sf01).collect()}
    exact = {r.school_code: r.n for r in exam_table(spark, sf01).groupBy("school_code").agg(
        F.countDistinct("student_id").alias("n")).collect()}
    assert got.keys() == exact.keys()
    for k, n in exact.items():
        assert 0.95 * n <= got[k] <= 1.05 * n


def test_top_schools_bounds(spark, odd):
    got = {r.school_code: r.n_sittings for r in p.approx_top_schools(spark, odd).collect()}
    per = exam_table(spark, odd).select("sitting_id", "school_code").distinct().groupBy(
        "school_code").count().toPandas()
    total = per["count"].sum()
    assert got
    for row in per.itertuples():
        share = row.count / total
        if share >= 0.02:
            assert row.school_code in got
        if share < 0.015:
            assert row.school_code not in got
        if row.school_code in got:
            assert abs(got[row.school_code] - row.count) <= 0.005 * total


def test_stratified_sample_sizes_and_seed(spark, sf01):
    sample = p.stratified_sample(spark, sf01)
    strata = sittings(spark, sf01, ["student_group"], clean=["student_group"]).groupBy(
        "student_group").count().collect()
    got = {r.student_group: r["count"] for r in sample.groupBy("student_group").count().collect()}
    f = 0.01
    for r in strata:
        n = r["count"]
        assert abs(got.get(r.student_group, 0) - n * f) <= 4 * math.sqrt(n * f * (1 - f)) + 1
    again = p.stratified_sample(spark, sf01)
    assert sample.exceptAll(again).count() == 0 and again.exceptAll(sample).count() == 0
    assert sample.select("sitting_id").distinct().count() == sample.count() > 0
    other = p.stratified_sample(spark, sf01, seed=7)
    assert other.exceptAll(sample).count() > 0


def test_sql_report_matches_duckdb(spark, sf01):
    assert assert_same(sql_report.run_sql_report(spark, sf01), sf01,
                       sql_report.RUN_SQL_REPORT_SQL) > 0


def test_sql_parameters_are_bound_not_formatted(spark, sf001):
    # A made-up parameter value that looks like a format placeholder.
    out = sql_report.sql_report(
        spark, sf001, "SELECT :label AS label, count(*) AS n FROM schools WHERE region <> :label",
        {"label": "{x}"})
    row = out.collect()[0]
    assert row.label == "{x}" and row.n > 0


def test_frequent_values_among_many(spark):
    # Made-up codes: two common ones among 200,000 rare ones.
    df = spark.range(300_000).select(F.when(F.col("id") % 10 == 0, F.lit("a")).when(F.col("id") % 10 == 1, F.lit("b"))
                                     .otherwise(F.col("id").cast("string")).alias("code")).repartition(7)
    got = {r.code: r.n for r in estimates.frequent_values(df, "code", 0.05, tracked=1000).collect()}
    assert got.keys() == {"a", "b"} and all(abs(n - 30_000) <= 4 * 300 for n in got.values())
    assert estimates.frequent_values(df.limit(0), "code", 0.05).count() == 0


def test_common_students_within_two_percent(spark, sf01):
    exact = {}
    for r in exam_table(spark, sf01).groupBy("term").agg(F.collect_set("student_id").alias("s")).collect():
        exact[r.term] = set(r.s)
    got = {(r.term_a, r.term_b): r.n_common for r in p.approx_common_students(spark, sf01).collect()}
    assert got.keys() == {(a, b) for a in exact for b in exact if a < b}
    for (a, b), n in got.items():
        assert abs(n - len(exact[a] & exact[b])) <= 0.02 * len(exact[a] | exact[b])


def test_summaries_grow_with_later_rows_but_not_with_repeats(spark, scratch_dir):
    rows = spark.range(90_000).select((F.col("id") % 3).cast("string").alias("g"), (F.col("id") % 40_000).alias("m"))
    root = f"{scratch_dir}/summaries"
    for part in (rows.where("m < 20000"), rows.where("m >= 10000"), rows):
        path = estimates.add_to_summaries(spark, root, part, "g", "m", size=12)
    stored = spark.read.parquet(path)
    exact = {r.g: set(r.s) for r in rows.groupBy("g").agg(F.collect_set("m").alias("s")).collect()}
    assert stored.agg(F.max(F.length("summary"))).first()[0] < 9 * 2 ** 13
    for r in estimates.common_members(stored, "g").collect():
        assert abs(r.n_common - len(exact[r.a] & exact[r.b])) <= 5 / 64 * len(exact[r.a] | exact[r.b])
