"""Declared schemas of the exam tables and readers that enforce them.

Columns always bind by name.  A Parquet source is checked against the declared
schema before any row is read: a missing column, an undeclared column or a
column of another type raises SchemaMismatch.  CSV sources are read with an
explicit schema and `enforceSchema=False`, so Spark checks the header names
instead of binding by position.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_S, _I, _L = T.StringType(), T.IntegerType(), T.LongType()
_TS, _D = T.TimestampNTZType(), T.DateType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "exam_scores": _struct(
        ("sitting_id", _L), ("student_id", _L), ("school_code", _S),
        ("term", _S), ("sat_at", _TS), ("gender", _S), ("student_group", _S),
        ("parent_education", _S), ("lunch", _S), ("test_prep", _S),
        ("math_score", _I), ("reading_score", _I), ("writing_score", _I),
        ("loaded_at", _TS)),
    "score_uploads": _struct(
        ("upload_id", _S), ("line_no", _I), ("received_at", _TS),
        ("sitting_id", _L), ("student_ref", _S), ("school_code", _S),
        ("sat_on", _S), ("gender", _S), ("student_group", _S),
        ("parent_education", _S), ("lunch", _S), ("test_prep", _S),
        ("math_score", _S), ("reading_score", _S), ("writing_score", _S),
        ("comment", _S)),
    "program_rosters": _struct(
        ("program", _S), ("student_id", _L), ("school_code", _S),
        ("enrolled_on", _D), ("status", _S)),
    "schools": _struct(
        ("school_code", _S), ("school_name", _S), ("district", _S),
        ("region", _S), ("school_type", _S), ("capacity", _I),
        ("opened_year", _I), ("grade_scheme", _S)),
    "grade_bands": _struct(
        ("scheme", _S), ("grade", _S), ("lo", _I), ("hi", _I)),
}


class SchemaMismatch(ValueError):
    """A source's columns differ from the declared schema."""


def check_schema(actual: T.StructType, declared: T.StructType,
                 source: str = "source") -> None:
    """Raise SchemaMismatch unless `actual` has exactly the declared columns
    (by name) with the declared types.  Column order is irrelevant."""
    have = {f.name: f.dataType for f in actual.fields}
    want = {f.name: f.dataType for f in declared.fields}
    problems = []
    for name in want:
        if name not in have:
            problems.append(f"missing column {name}")
        elif have[name] != want[name]:
            problems.append(f"column {name} is {have[name].simpleString()},"
                            f" declared {want[name].simpleString()}")
    problems += [f"undeclared column {n}" for n in have if n not in want]
    if problems:
        raise SchemaMismatch(f"{source}: " + "; ".join(problems))


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str,
               check: bool = True) -> DataFrame:
    """Read table `name` (`<folder>/<name>.parquet`), checked against its
    declared schema and returned with the declared column order."""
    df = spark.read.parquet(table_path(folder, name))
    declared = SCHEMAS.get(name)
    if declared is None or not check:
        return df
    check_schema(df.schema, declared, name)
    return df.select(*declared.fieldNames())


def load_table(spark: SparkSession, path: str, fmt: str = "parquet",
               schema: T.StructType | None = None,
               rename: Mapping[str, str] | None = None) -> DataFrame:
    """Read a CSV or Parquet source as a typed table.

    CSV needs `schema`; its header must carry the schema's names (compared
    after `rename` is applied in reverse, so source headers such as
    "math score" can be declared as `math_score`).  Parquet is checked against
    `schema` when one is given.
    """
    rename = dict(rename or {})
    if fmt == "csv":
        if schema is None:
            raise ValueError("a CSV source needs an explicit schema")
        inverse = {new: old for old, new in rename.items()}
        source_schema = T.StructType([
            T.StructField(inverse.get(f.name, f.name), f.dataType, True)
            for f in schema.fields])
        df = spark.read.csv(path, header=True, schema=source_schema,
                            enforceSchema=False, mode="FAILFAST")
        return df.withColumnsRenamed(rename) if rename else df
    if fmt != "parquet":
        raise ValueError(f"unsupported format {fmt!r}")
    df = spark.read.parquet(path)
    if rename:
        df = df.withColumnsRenamed(rename)
    if schema is not None:
        check_schema(df.schema, schema, path)
        df = df.select(*schema.fieldNames())
    return df
