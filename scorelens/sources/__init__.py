"""Reading and writing the exam tables."""

from scorelens.sources.tables import (
    SCHEMAS, SchemaMismatch, check_schema, load_table, read_table,
)
from scorelens.sources.sinks import (
    current_version, write_new_version, write_partitioned, write_report,
)

__all__ = [
    "SCHEMAS", "SchemaMismatch", "check_schema", "load_table", "read_table",
    "current_version", "write_new_version", "write_partitioned", "write_report",
]
