"""Named reports over a folder of exam tables.

Every report is a function `(spark, folder) -> DataFrame` that reads the
tables it needs from `folder` (`<folder>/<table>.parquet`) and returns a lazy
result.  Where a report's answer can be stated in plain SQL, the module holds
that SQL as a constant named after what it computes; the test-suite runs it in
DuckDB over the same tables and compares.
"""
