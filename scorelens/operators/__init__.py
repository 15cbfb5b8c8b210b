"""Reusable DataFrame operators.  Each takes and returns lazy DataFrames and
builds its plan from Spark's own expressions, so Catalyst prunes columns and
pushes filters into the scans of whatever the caller passes in."""
