"""Hand-worked rows for clauses that only rare values touch.  All rows are
made up for the tests."""

import datetime as dt
import os

import pytest

from scorelens.functions.dates import parse_sat_on
from scorelens.functions.scores import parse_score
from scorelens.operators.estimates import approx_distinct
from scorelens.operators.joins import compare_to_group


def test_equal_scores_have_no_z_score(spark):
    rows = [("a", 50)] * 22 + [("b", 40), ("b", 60), ("c", None)]
    df = spark.createDataFrame(rows, "g string, score int").repartition(2)
    for row in compare_to_group(df, "score", ["g"]).collect():
        assert (row.z_score is None) == (row.g != "b")
    assert all(r.z_score is None for r in compare_to_group(df.where("g = 'a'"), "score").collect())


def test_a_final_line_terminator_is_no_digit(spark):
    df = spark.createDataFrame([("72\u0085", "2024-01-02\u0085"), ("72", "2024-01-02")], "s string, d string")
    value, issue = parse_score("s")
    rows = df.select(value.alias("v"), issue.alias("i"), parse_sat_on("d").alias("d")).collect()
    assert [tuple(r) for r in rows] == [(None, "unparseable", None), (72, None, dt.date(2024, 1, 2))]


def test_small_groups_are_counted_within_bounds(spark):
    df = spark.range(40_000).selectExpr("id div 10 as school", "id * 7919 as student")
    counts = df.groupBy("school").agg(approx_distinct("student").alias("n"))
    assert counts.where("abs(n - 10) > 0.5").count() == 0
