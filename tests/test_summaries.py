import pytest

from scorelens.plans import summaries as p
from tests.oracle import assert_same

CASES = [
    (p.score_summary, p.SCORE_SUMMARY_SQL),
    (p.group_share, p.GROUP_SHARE_SQL),
    (p.pass_rate, p.PASS_RATE_SQL),
    (p.score_quantiles, p.SCORE_QUANTILES_SQL),
    (p.score_histogram, p.SCORE_HISTOGRAM_SQL),
    (p.subtotal_rollup, p.SUBTOTAL_ROLLUP_SQL),
    (p.subtotal_cube, p.SUBTOTAL_CUBE_SQL),
    (p.subtotal_grouping_sets, p.SUBTOTAL_GROUPING_SETS_SQL),
    (p.crosstab_counts, p.CROSSTAB_COUNTS_SQL),
    (p.crosstab_means, p.CROSSTAB_MEANS_SQL),
    (p.group_gap, p.GROUP_GAP_SQL),
    (p.subject_correlation, p.SUBJECT_CORRELATION_SQL),
    (p.distinct_values, p.DISTINCT_VALUES_SQL),
    (p.percentile_norms, p.PERCENTILE_NORMS_SQL),
    (p.low_performing_schools, p.LOW_PERFORMING_SCHOOLS_SQL),
    (p.prep_gap_by_school, p.PREP_GAP_BY_SCHOOL_SQL),
    (p.region_rollup, p.REGION_ROLLUP_SQL),
]


MAY_BE_EMPTY = {p.low_performing_schools}


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
@pytest.mark.parametrize("data", ["sf01", "odd"])
def test_matches_sql(spark, request, data, query, sql):
    folder = request.getfixturevalue(data)
    n = assert_same(query(spark, folder), folder, sql)
    # A filter report may legitimately find nothing in a small table.
    assert n > 0 or query in MAY_BE_EMPTY
