"""Every named report, for running by name."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from scorelens.plans import (
    estimates, models, rankings, releases, results, rosters, schools, sittings, sql_report, streams, students,
    summaries, uploads,
)

_MODULES = [summaries, sittings, rankings, students, rosters, uploads, results, releases, models,
            estimates, schools, sql_report, streams]

# Functions of (spark, folder) in the report modules that are not reports.
_HELPERS = {"sittings", "exam_table", "exam_views", "sql_report", "write_and_read_partitioned",
            "ingest_uploads", "upsert_into_table", "conversion_table",
            "extend_score_history", "early_warning_model", "start_school_results",
            "apply_to_school_results", "compact_school_results", "read_school_results", "follow_uploads"}


def reports() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Report name -> function (spark, folder) -> DataFrame."""
    found = {}
    for module in _MODULES:
        for name, fn in vars(module).items():
            if (callable(fn) and not name.startswith("_") and name not in _HELPERS
                    and getattr(fn, "__module__", None) == module.__name__):
                found[name] = fn
    return found
