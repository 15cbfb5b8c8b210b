import pytest

from scorelens.operators import prepare
from scorelens.operators.uploads import distinct_lines
from scorelens.plans import uploads as p
from tests.oracle import assert_same

CASES = [
    (p.load_score_uploads, p.LOAD_SCORE_UPLOADS_SQL),
    (p.validate_scores, p.VALIDATE_SCORES_SQL),
    (p.ingest_score_uploads, p.INGEST_SCORE_UPLOADS_SQL),
    (p.upsert_score_uploads, p.UPSERT_SCORE_UPLOADS_SQL),
    (p.upload_quality_report, p.UPLOAD_QUALITY_REPORT_SQL),
    (p.conflicting_uploads, p.CONFLICTING_UPLOADS_SQL),
    (p.write_partitioned_scores, p.WRITE_PARTITIONED_SCORES_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
@pytest.mark.parametrize("data", ["sf01", "odd"])
def test_matches_sql(spark, request, data, query, sql):
    folder = request.getfixturevalue(data)
    assert assert_same(query(spark, folder), folder, sql) > 0


def test_lines_are_compared_only_after_the_shuffle(spark, sf01, monkeypatch):
    monkeypatch.setattr(prepare, "COMPARED_ROWS", 500)
    lines = distinct_lines(spark.read.parquet(f"{sf01}/score_uploads.parquet"))
    above, below = lines._jdf.queryExecution().executedPlan().toString().split("Exchange hashpartitioning(upload_id", 1)
    assert "Aggregate" in above and "Aggregate" not in below
