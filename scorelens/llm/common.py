"""Helpers shared by the corpus operators."""

from __future__ import annotations

import pickle
import uuid
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scorelens.session import work_dir

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

# Words are runs of anything but ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"

# Largest table that is copied whole to every task.
BROADCAST_MAX_BYTES = 64 << 20

# Texts are handled in slices of about so many characters, which bounds what a
# Python worker holds; one longer text makes a slice of its own.
SLICE_CHARS = 4 << 20


def write_table(df: DataFrame, name: str) -> DataFrame:
    """Write `df` to a new folder of the shared working folder and read it
    back.  Unlike a checkpoint this computes the rows once; like one it cuts
    the lineage and survives the loss of executors."""
    spark = df.sparkSession
    path = f"{work_dir(spark)}/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def with_row_key(df: DataFrame, name: str) -> DataFrame:
    """`df` with a number for each row in the column `name`.  The rows are
    written, so they keep their numbers."""
    return write_table(df.withColumn(name, F.monotonically_increasing_id()), "keyed")


def small_table(df: DataFrame, max_bytes: int = BROADCAST_MAX_BYTES) -> DataFrame:
    """Mark a written table for broadcast if its rows take at most `max_bytes`
    as JSON text; a larger one is left to a shuffled join."""
    size = df.select(F.sum(F.octet_length(F.to_json(F.struct(*df.columns))) + 16)).first()[0]
    return F.broadcast(df) if (size or 0) <= max_bytes else df


def ascii_lower(text: Column | str) -> Column:
    """Lower-case A-Z and nothing else."""
    return F.translate(text, UPPER, UPPER.lower())


def with_fields(schema: T.StructType, ddl: str) -> T.StructType:
    """`schema` with the fields of `ddl` after its own."""
    return T.StructType([*schema.fields, *T.StructType.fromDDL(ddl).fields])


def hashed_sample(rows: DataFrame, max_rows: int, id_col: str) -> DataFrame:
    """The rows whose ids come first by hash, `max_rows` ids at most.  Only ids
    are sorted; the rows themselves stay where they are until chosen."""
    chosen = (rows.select(F.col(id_col).alias("chosen")).distinct()
              .orderBy(F.xxhash64("chosen"), "chosen").limit(max_rows))
    return rows.join(F.broadcast(chosen), F.col(id_col) == F.col("chosen")).drop("chosen")


def fit_in_task(sample: DataFrame, fit: Callable[[pa.Table], dict]) -> dict:
    """Run `fit` on the rows of a bounded sample in one task, so that training
    takes neither memory nor time of the driver, and return its result."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if rows := list(batches):
            yield pa.RecordBatch.from_arrays([pa.array([pickle.dumps(fit(pa.Table.from_batches(rows)))])], ["model"])
    found = sample.coalesce(1).mapInArrow(run, "model binary").first()
    return pickle.loads(found[0]) if found else fit(sample.limit(0).toArrow())


def text_slices(batches: Iterator[pa.RecordBatch], column: str = "text",
                max_chars: int = SLICE_CHARS) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches so that each slice holds about `max_chars` bytes of
    `column`, or a single row."""
    for batch in batches:
        sizes = pa.compute.fill_null(pa.compute.binary_length(batch[column]), 0).to_pylist()
        start = held = 0
        for i, size in enumerate(sizes):
            if i > start and held + size > max_chars:
                yield batch.slice(start, i - start)
                start, held = i, 0
            held += size
        if len(sizes) > start:
            yield batch.slice(start)
