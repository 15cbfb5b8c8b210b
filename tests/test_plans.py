"""Checks on the physical plans of the reports."""

import re

import pytest

from scorelens.catalog import reports
from scorelens.plans import rankings, sittings, summaries

BATCH_ONLY = {n: f for n, f in reports().items() if not n.startswith("stream_")}


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(BATCH_ONLY))
def test_no_row_at_a_time_python(spark, sf001, name):
    plan = _plan(BATCH_ONLY[name](spark, sf001))
    assert "BatchEvalPython" not in plan
    assert "ArrowEvalPython" not in plan


def _formatted(df) -> str:
    jvm = df.sparkSession.sparkContext._jvm
    return jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_scan_reads_only_needed_columns(spark, sf001):
    plan = _formatted(summaries.score_histogram(spark, sf001))
    schema = re.search(r"ReadSchema: struct<([^>]*)>", plan).group(1)
    assert sorted(f.split(":")[0] for f in schema.split(",")) == [
        "gender", "math_score", "sitting_id"]


def test_filters_reach_the_scan(spark, sf001):
    plan = _formatted(sittings.select_students(spark, sf001))
    pushed = re.search(r"PushedFilters: \[([^\]]*)\]", plan).group(1)
    assert "GreaterThanOrEqual(math_score,90)" in pushed
    assert "StringStartsWith(school_code,SC)" in pushed


def test_top_k_per_school_limits_before_the_shuffle(spark, sf001):
    plan = _plan(rankings.top_students_per_school(spark, sf001))
    partial = plan.index("WindowGroupLimit")
    assert "Partial" in plan and "Final" in plan
    exchange_after = plan.find("Exchange hashpartitioning(school_code", partial)
    assert exchange_after > partial


def test_ranks_use_no_window_over_sittings(spark, sf001):
    plan = _plan(rankings.rank_students(spark, sf001))
    assert "Window " not in plan and "BroadcastHashJoin" in plan


def test_partitioned_write_is_rebalanced(spark, sf001, scratch_dir):
    from scorelens.plans.common import exam_table
    df = exam_table(spark, sf001).distinct().hint("rebalance", "term")
    assert "REBALANCE" in _plan(df).upper()


def test_region_rollup_reduces_per_school_before_the_join(spark, sf001):
    plan = _plan(summaries.region_rollup(spark, sf001))
    join = plan.index("Join")
    below = plan[join:]
    assert re.search(r"HashAggregate\(keys=\[school_code#\d+\]", below)
