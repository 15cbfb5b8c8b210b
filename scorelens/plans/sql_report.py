"""SQL reports over the exam tables registered as views."""

from __future__ import annotations

from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from scorelens.operators.sql import run_sql
from scorelens.sources.tables import read_table

TABLE_NAMES = ["exam_scores", "schools", "grade_bands", "program_rosters", "score_uploads"]

# Example report: per region and term, sittings at or above a math mark and
# their mean math and reading, over de-duplicated sittings of known schools.
REGION_TERM_REPORT = """
WITH s AS (SELECT DISTINCT sitting_id, school_code, term, math_score, reading_score
           FROM exam_scores)
SELECT c.region, s.term, count(*) AS n_sittings, avg(s.math_score) AS mean_math,
       avg(s.reading_score) AS mean_reading
FROM s JOIN schools c ON s.school_code = c.school_code
WHERE s.math_score >= :min_math
GROUP BY c.region, s.term
"""


def exam_views(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    return {t: read_table(spark, folder, t) for t in TABLE_NAMES}


def sql_report(spark: SparkSession, folder: str, query: str,
               args: Mapping[str, Any] | None = None) -> DataFrame:
    """Run `query` with `args` over the exam tables of `folder`."""
    return run_sql(spark, query, exam_views(spark, folder), args)


def run_sql_report(spark: SparkSession, folder: str) -> DataFrame:
    """The example region-and-term report with a math mark of 60."""
    return sql_report(spark, folder, REGION_TERM_REPORT, {"min_math": 60})


RUN_SQL_REPORT_SQL = REGION_TERM_REPORT.replace(":min_math", "60")
