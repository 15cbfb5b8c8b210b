"""Table access shared by the reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from scorelens.functions.labels import clean_label
from scorelens.operators.prepare import one_per_sitting
from scorelens.sources.tables import read_table


def exam_table(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "exam_scores")


def sittings(spark: SparkSession, folder: str, columns: Sequence[str],
             clean: Sequence[str] = ()) -> DataFrame:
    """One row per distinct sitting with `columns` (plus sitting_id), the
    `clean` label columns cleaned.  Only these columns are read and
    shuffled.  Copies are identical as stored, so labels are cleaned after
    the de-duplication, in the tasks that follow the shuffle."""
    cols = ["sitting_id", *[c for c in columns if c != "sitting_id"]]
    df = one_per_sitting(exam_table(spark, folder).select(*cols))
    return df.select(*[clean_label(c).alias(c) if c in clean else c for c in cols])


# DuckDB form of the label cleaning, for the reference SQL of the reports.
def sql_clean(col: str) -> str:
    return f"nullif(lower(trim(regexp_replace({col}, '\\s+', ' ', 'g'))), '')"
