"""scorelens: exam-score analytics on Apache Spark.

The library reads tables of exam sittings (categorical student attributes and
integer subject scores), raw score uploads, program rosters, schools and grade
bands, and answers descriptive questions about them with Spark DataFrame
operators: cleaning and validation, group summaries, pass rates, quantiles,
grade assignment, rankings, cohort comparisons, subtotals, models and
streaming ingestion.

Layout:
  sources    -- reading and writing tables, declared schemas
  functions  -- Column-expression helpers (label cleaning, score parsing)
  operators  -- reusable DataFrame -> DataFrame operators
  plans      -- named reports over a folder of tables (one function per report)
  streaming  -- Structured Streaming jobs over uploads and sittings
"""

import sys

from pyspark import cloudpickle as _cloudpickle

from scorelens.session import build_session, work_dir

# The few operators that run Python in Spark tasks (model fits, sequence
# walks) ship their functions by value, so executors need not have this
# package installed or on their path.
_cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = ["build_session", "work_dir"]
