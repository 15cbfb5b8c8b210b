"""Writing results: plain reports, partitioned folders and versioned tables.

A versioned table is a folder of complete snapshots `v=<n>`; a snapshot
becomes current only once Spark has committed it (its `_SUCCESS` marker is
present), so a reader never sees a half-written merge, and a job that
rewrites a table it is reading from writes a new version instead of
overwriting its own input.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession


def write_report(df: DataFrame, path: str, fmt: str = "parquet",
                 partition_by: Sequence[str] = (), mode: str = "error") -> None:
    """Write `df` as CSV or Parquet.  The default mode fails if `path`
    exists."""
    writer = df.write.mode(mode).format(fmt)
    if fmt == "csv":
        writer = writer.option("header", True)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


def write_partitioned(df: DataFrame, path: str, column: str) -> None:
    """Write Parquet partitioned by `column`, failing if `path` exists.

    A rebalance on the partition column clusters each value's rows into few
    tasks, so files are few and of the advisory size; adaptive execution
    splits a value holding a large share of the rows over several tasks
    instead of writing it from one."""
    (df.hint("rebalance", column).write.mode("error")
       .partitionBy(column).parquet(path))


def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return jpath.getFileSystem(conf), jpath, jvm


def has_data_files(spark: SparkSession, path: str) -> bool:
    """Whether `path` is a folder in which a writer has left Parquet files."""
    fs, jpath, _ = _hadoop_fs(spark, path)
    return fs.exists(jpath) and any(
        s.getPath().getName().endswith(".parquet") for s in fs.listStatus(jpath))


def _versions(spark: SparkSession, root: str,
              committed: bool = True) -> list[int]:
    fs, jroot, jvm = _hadoop_fs(spark, root)
    if not fs.exists(jroot):
        return []
    found = []
    for status in fs.listStatus(jroot):
        name = status.getPath().getName()
        if name.startswith("v=") and name[2:].isdigit():
            marker = jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")
            if not committed or fs.exists(marker):
                found.append(int(name[2:]))
    return sorted(found)


def current_version(spark: SparkSession, root: str) -> str | None:
    """Path of the newest committed snapshot under `root`, or None."""
    versions = _versions(spark, root)
    return f"{root.rstrip('/')}/v={versions[-1]:06d}" if versions else None


def write_new_version(df: DataFrame, root: str) -> str:
    """Commit `df` as the next snapshot under `root` and return its path."""
    spark = df.sparkSession
    # Number past every snapshot folder, committed or not, so an abandoned
    # attempt is never written into.
    versions = _versions(spark, root, committed=False)
    path = f"{root.rstrip('/')}/v={(versions[-1] + 1 if versions else 1):06d}"
    df.write.mode("error").parquet(path)
    return path


def add_increment(spark: SparkSession, root: str, tables: dict[str, DataFrame]) -> None:
    """Add rows to the tables under `root` in one step: readers see the rows of
    all of them, or none if the job stops early.  Earlier files stay as they are.
    One job at a time may add to a root."""
    versions = _versions(spark, root, committed=False)
    step = f"{root.rstrip('/')}/v={(versions[-1] + 1 if versions else 1):06d}"
    for name, df in tables.items():
        df.write.mode("error").parquet(f"{step}/{name}")
    fs, marker, _ = _hadoop_fs(spark, f"{step}/_SUCCESS")
    fs.create(marker, False).close()


def read_increments(spark: SparkSession, root: str, table: str) -> DataFrame:
    """The rows added to `table` under `root`, with the number of their step in
    `v`.  Raises FileNotFoundError if no step is complete."""
    root = root.rstrip("/")
    paths = [f"{root}/v={n:06d}/{table}" for n in _versions(spark, root)]
    if not paths:
        raise FileNotFoundError(f"no complete step under {root}")
    return spark.read.option("basePath", root).parquet(*paths)
