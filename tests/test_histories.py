"""Reports that join rows by time or by neighbours, and the risk forecast."""

import numpy as np
import pytest

from scorelens.operators.profiles import attribute_profiles, nearest_profiles
from scorelens.operators.sql import run_sql
from scorelens.plans import rosters, schools, students, uploads
from scorelens.plans.common import exam_table
from tests.oracle import assert_same, duck_rows


@pytest.mark.parametrize("data", ["sf01", "odd"])
@pytest.mark.parametrize("report,sql", [
    (rosters.programs_at_sitting, rosters.PROGRAMS_AT_SITTING_SQL),
    (rosters.program_effect, rosters.PROGRAM_EFFECT_SQL),
    (uploads.outdated_scores_in_use, uploads.OUTDATED_SCORES_IN_USE_SQL),
    (students.growth_percentiles, students.GROWTH_PERCENTILES_SQL),
    (schools.similar_schools, schools.SIMILAR_SCHOOLS_SQL)])
def test_matches_sql(spark, request, data, report, sql):
    folder = request.getfixturevalue(data)
    assert assert_same(report(spark, folder), folder, sql) > 0


def test_nearest_profiles_are_the_same_in_any_blocks(spark, sf01):
    profiles = attribute_profiles(exam_table(spark, sf01), "school_code", ["gender", "lunch"])
    whole, cut = nearest_profiles(profiles, "school_code", 3), nearest_profiles(profiles, "school_code", 3, block=7)
    assert sorted(whole.collect()) == sorted(cut.collect())
    assert nearest_profiles(profiles.limit(1), "school_code", 3).count() == 0


def _observations(folder):
    return np.array(duck_rows(folder, """
        WITH s AS (SELECT DISTINCT sitting_id, student_id, term, sat_at, math_score m, reading_score r, writing_score w
                   FROM exam_scores WHERE m IS NOT NULL AND r IS NOT NULL AND w IS NOT NULL)
        SELECT m, r, w, lead(least(m, r, w) < 60) OVER q::INT, lead(term) OVER q = (SELECT max(term) FROM s)
        FROM s WINDOW q AS (PARTITION BY student_id ORDER BY sat_at, sitting_id)
        QUALIFY lead(term) OVER q IS NOT NULL""")[1], dtype=float)


@pytest.mark.parametrize("condition", [
    "math_score > (SELECT avg(math_score) FROM exam_scores)",
    "school_code IN (SELECT school_code FROM schools WHERE region = :region)",
    "EXISTS (SELECT 1 FROM program_rosters r WHERE r.student_id = e.student_id AND r.program = 'tutoring')",
    "math_score = (SELECT max(math_score) FROM exam_scores o WHERE o.term = e.term)"])
def test_sql_subqueries_match_duckdb(spark, sf001, condition):
    from scorelens.plans.sql_report import exam_views
    region = spark.read.parquet(f"{sf001}/schools.parquet").first().region
    query = f"SELECT sitting_id, math_score FROM exam_scores e WHERE {condition}"
    args = {"region": region} if ":region" in condition else {}
    got = run_sql(spark, query, exam_views(spark, sf001), args)
    assert assert_same(got, sf001, query.replace(":region", f"'{region}'")) > 0


def test_sql_leaves_the_callers_views_alone(spark):
    spark.range(3).createOrReplaceTempView("mine")
    got = run_sql(spark, "SELECT count(*) FROM mine JOIN other USING (id)", {"mine": spark.range(10), "other": spark.range(5)})
    assert got.first()[0] == 5 and spark.table("mine").count() == 3
    assert not spark.catalog.tableExists("other")
    spark.catalog.dropTempView("mine")
