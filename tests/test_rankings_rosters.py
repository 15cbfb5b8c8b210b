import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from scorelens.operators import ranking
from scorelens.plans import rankings as rk
from scorelens.plans import rosters as ro
from scorelens.plans import students as st
from tests.oracle import assert_same

CASES = [
    (rk.rank_students, rk.RANK_STUDENTS_SQL),
    (rk.cumulative_distribution, rk.CUMULATIVE_DISTRIBUTION_SQL),
    (rk.top_students, rk.TOP_STUDENTS_SQL),
    (rk.top_students_per_school, rk.TOP_STUDENTS_PER_SCHOOL_SQL),
    (rk.top_students_with_ties, rk.TOP_STUDENTS_WITH_TIES_SQL),
    (rk.school_league_table, rk.SCHOOL_LEAGUE_TABLE_SQL),
    (rk.term_over_term_change, rk.TERM_OVER_TERM_CHANGE_SQL),
    (st.student_progress, st.STUDENT_PROGRESS_SQL),
    (st.latest_sitting_per_student, st.LATEST_SITTING_PER_STUDENT_SQL),
    (st.at_risk_students, st.AT_RISK_STUDENTS_SQL),
    (ro.filter_by_roster, ro.FILTER_BY_ROSTER_SQL),
    (ro.exclude_roster, ro.EXCLUDE_ROSTER_SQL),
    (ro.roster_coverage, ro.ROSTER_COVERAGE_SQL),
    (ro.cohort_union, ro.COHORT_UNION_SQL),
    (ro.cohort_intersect, ro.COHORT_INTERSECT_SQL),
    (ro.cohort_except, ro.COHORT_EXCEPT_SQL),
    (ro.program_effect, ro.PROGRAM_EFFECT_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
@pytest.mark.parametrize("data", ["sf01", "odd"])
def test_matches_sql(spark, request, data, query, sql):
    folder = request.getfixturevalue(data)
    assert assert_same(query(spark, folder), folder, sql) > 0


def test_top_students_order(spark, sf01):
    rows = rk.top_students(spark, sf01).orderBy("position").collect()
    assert [r.position for r in rows] == list(range(1, 11))
    keys = [(-r.math_score, r.sitting_id) for r in rows]
    assert keys == sorted(keys)


def test_roster_filters_partition_the_sittings(spark, odd):
    kept = ro.filter_by_roster(spark, odd).select("sitting_id")
    dropped = ro.exclude_roster(spark, odd).select("sitting_id")
    assert kept.intersect(dropped).count() == 0
    total = kept.count() + dropped.count()
    assert total == st.sittings(spark, odd, []).count()


def test_cohort_laws(spark, sf01):
    inter = ro.cohort_intersect(spark, sf01)
    exc = ro.cohort_except(spark, sf01)
    a = ro._high_math(spark, sf01)
    assert inter.count() > 0 and exc.count() > 0
    assert inter.intersect(exc).count() == 0
    assert inter.union(exc).subtract(a).count() == 0 and a.subtract(inter.union(exc)).count() == 0


def test_frequency_ranks_equal_window_functions(spark):
    # Small made-up table with ties, a NULL group and a NULL score.
    rows = [(1, "a", 90), (2, "a", 90), (3, "a", 70), (4, "a", None), (5, "b", 50),
            (6, None, 80), (7, None, 80), (8, None, 60), (9, "a", 100)]
    df = spark.createDataFrame(rows, "id long, g string, s int")
    got = ranking.rank_rows(df, "s", by=["g"]).where(F.col("s").isNotNull())
    w = Window.partitionBy("g").orderBy(F.col("s").desc())
    want = df.where(F.col("s").isNotNull()).select(
        "id", "g", "s", F.rank().over(w).alias("rank"), F.dense_rank().over(w).alias("dense_rank"),
        F.percent_rank().over(w).alias("percent_rank"), F.cume_dist().over(w).alias("cume_dist"))
    cols = ["id", "rank", "dense_rank", "percent_rank", "cume_dist"]
    assert sorted(got.select(*cols).collect()) == sorted(want.select(*cols).collect())
    nulls = ranking.rank_rows(df, "s", by=["g"]).where(F.col("s").isNull()).collect()
    assert len(nulls) == 1 and nulls[0]["rank"] is None
