from datetime import datetime

import pytest

from scorelens.plans import releases, sittings, students, uploads
from tests.oracle import assert_same

CASES = [
    (students.cohort_retention, students.COHORT_RETENTION_SQL),
    (sittings.grade_scheme_effect, sittings.GRADE_SCHEME_EFFECT_SQL),
    (releases.open_data_release, releases.OPEN_DATA_RELEASE_SQL),
    (releases.equated_scores, releases.EQUATED_SCORES_SQL),
    (releases.audit_exam_data, releases.AUDIT_EXAM_DATA_SQL),
    (uploads.score_history, uploads.SCORE_HISTORY_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
@pytest.mark.parametrize("data", ["sf01", "odd"])
def test_matches_sql(spark, request, data, query, sql):
    folder = request.getfixturevalue(data)
    rows = assert_same(query(spark, folder), folder, sql)
    assert rows > 0 or (data == "odd" and query is releases.open_data_release)


def test_scores_are_equated_by_rank(spark):
    # The second exam is ten points harder; the third has scores beyond both ends.
    rows = [("T1", x, x, None) for x in (40, 50, 60)] + [("T2", x - 10, x, None) for x in (40, 50, 60)]
    rows += [("T3", x, None, 7) for x in (1, 2, 3, 4, 5, 6, 7, 8)]
    df = spark.createDataFrame(rows, "term string, math_score int, reading_score int, writing_score int")
    got = {(r.term, r.subject, r.score): r.equated for r in releases.conversion_table(df).collect()}
    assert [got["T2", "math", x] for x in (30, 40, 50)] == [40, 50, 60]
    assert all(got["T1", "math", x] == x for x in (40, 50, 60))
    assert got["T3", "math", 1] == 40 and got["T3", "math", 8] == 60
    assert got["T3", "math", 4] == pytest.approx(40 + 10 * (3.5 / 8 - 1 / 6) * 3)
    assert got["T3", "writing", 7] == 7


def test_history_is_the_same_in_any_order_of_files(spark, scratch_dir):
    schema = ("sitting_id long, received_at timestamp_ntz, upload_id string, line_no int, "
              "math_score int, reading_score int, writing_score int")
    jan, feb, mar = (datetime(2024, m, 1) for m in (1, 2, 3))
    files = [[(1, None, None, None, 50, 60, None)],
             [(1, jan, "a", 2, 55, None, None), (2, jan, "a", 3, 70, 70, 70)],
             [(1, feb, "b", 2, 55, 60, None), (None, feb, "b", 3, 1, 1, 1)],
             [(1, mar, "c", 2, 40, None, 9), (1, mar, "c", 3, None, None, None)]]
    want = {(1, 1, 50, 60, None, None, jan), (1, 2, 55, 60, None, jan, mar), (1, 3, 50, 60, None, mar, None),
            (2, 1, 70, 70, 70, jan, None)}
    for n, order in enumerate([(0, 1, 2, 3), (3, 1, 1, 0, 2)]):
        for i in order:
            path = uploads.extend_score_history(spark, f"{scratch_dir}/{n}", spark.createDataFrame(files[i], schema))
        rows = [tuple(r) for r in spark.read.parquet(path).collect()]
        assert len(rows) == len(want) and set(rows) == want
