"""Running caller-supplied SQL over named tables."""

from __future__ import annotations

from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession


def run_sql(spark: SparkSession, query: str, tables: Mapping[str, DataFrame],
            args: Mapping[str, Any] | None = None) -> DataFrame:
    """Run `query` over `tables`, which it can name as views, with named
    parameters bound from `args` (`:name` markers).  Values are bound, never
    formatted into the text, so a literal such as '{x}' is left alone.  The
    views exist only while the query is analysed; temporary views of the same
    names are put back."""
    known = {t.name for t in spark.catalog.listTables() if t.isTemporary}
    before = {name: spark.table(name) for name in tables if name.lower() in known}
    try:
        for name, df in tables.items():
            df.createOrReplaceTempView(name)
        return spark.sql(query, args=dict(args or {}))
    finally:
        for name in tables:
            if name in before:
                before[name].createOrReplaceTempView(name)
            else:
                spark.catalog.dropTempView(name)
