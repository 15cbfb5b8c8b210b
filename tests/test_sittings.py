import pytest

from scorelens.operators import prepare
from scorelens.plans import sittings as p
from tests.oracle import assert_same

CASES = [
    (p.composite_score, p.COMPOSITE_SCORE_SQL),
    (p.pass_fail, p.PASS_FAIL_SQL),
    (p.scores_long, p.SCORES_LONG_SQL),
    (p.normalize_labels, p.NORMALIZE_LABELS_SQL),
    (p.dedupe_exam_scores, p.DEDUPE_EXAM_SCORES_SQL),
    (p.select_students, p.SELECT_STUDENTS_SQL),
    (p.late_arrivals, p.LATE_ARRIVALS_SQL),
    (p.duplicate_sittings, p.DUPLICATE_SITTINGS_SQL),
    (p.standardized_scores, p.STANDARDIZED_SCORES_SQL),
    (p.compare_to_group, p.COMPARE_TO_GROUP_SQL),
    (p.assign_grades, p.ASSIGN_GRADES_SQL),
    (p.assign_school_grades, p.ASSIGN_SCHOOL_GRADES_SQL),
    (p.attach_school, p.ATTACH_SCHOOL_SQL),
    (p.grade_distribution_by_school, p.GRADE_DISTRIBUTION_BY_SCHOOL_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
@pytest.mark.parametrize("data", ["sf01", "odd"])
def test_matches_sql(spark, request, data, query, sql):
    folder = request.getfixturevalue(data)
    assert assert_same(query(spark, folder), folder, sql) > 0


def test_row_counts_follow_distinct_sittings(spark, sf01):
    n = p.dedupe_exam_scores(spark, sf01).count()
    assert p.scores_long(spark, sf01).count() == 3 * n
    assert p.attach_school(spark, sf01).count() == n
    assert p.assign_school_grades(spark, sf01).count() == n


def test_normalize_labels_is_idempotent(spark, odd):
    from scorelens.functions.labels import LABELS, clean_label
    once = p.normalize_labels(spark, odd)
    twice = once.select("sitting_id", *[clean_label(c).alias(c) for c in LABELS])
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0


def test_copies_are_compared_only_in_parts_of_bounded_size(spark, sf01, monkeypatch):
    monkeypatch.setattr(prepare, "COMPARED_ROWS", 500)
    plan = p.dedupe_exam_scores(spark, sf01)._jdf.queryExecution().executedPlan().toString()
    above, below = plan.split("Exchange hashpartitioning(sitting_id", 1)
    assert "Aggregate" in above and "Aggregate" not in below
    rows = spark.read.parquet(f"{sf01}/exam_scores.parquet").count()
    assert f", {rows // 500 + 1})" in below.split("\n")[0]
