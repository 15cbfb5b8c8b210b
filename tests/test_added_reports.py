import pytest

from scorelens.plans import rankings, rosters, students, summaries, uploads
from tests.oracle import assert_same

CASES = [
    (students.grade_transitions, students.GRADE_TRANSITIONS_SQL),
    (rankings.school_trend, rankings.SCHOOL_TREND_SQL),
    (uploads.upload_latency, uploads.UPLOAD_LATENCY_SQL),
    (students.repeat_sitter_gain, students.REPEAT_SITTER_GAIN_SQL),
    (rosters.roster_status_summary, rosters.ROSTER_STATUS_SUMMARY_SQL),
    (summaries.gender_gap_by_term, summaries.GENDER_GAP_BY_TERM_SQL),
    (students.school_value_added, students.SCHOOL_VALUE_ADDED_SQL),
    (summaries.prep_effect_stratified, summaries.PREP_EFFECT_STRATIFIED_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
@pytest.mark.parametrize("data", ["sf01", "odd"])
def test_matches_sql(spark, request, data, query, sql):
    folder = request.getfixturevalue(data)
    assert assert_same(query(spark, folder), folder, sql) > 0
