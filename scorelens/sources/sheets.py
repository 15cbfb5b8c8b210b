"""Score sheets: text files of one JSON record per upload line.

A sheet ends with a closing record that gives the number of its lines.  One
whose closing record is missing or gives another number was cut or changed on
its way, and none of its lines is used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from scorelens.sources.tables import SCHEMAS
from scorelens.streaming.common import batch_sink

CLOSING = "lines_in_sheet"

# Times keep their microseconds as text.
_RECORD = ", ".join([*(f"{f.name} {'string' if f.name == 'received_at' else f.dataType.simpleString()}"
                       for f in SCHEMAS["score_uploads"]), f"{CLOSING} bigint"])


class DamagedSheet(ValueError):
    """A sheet's lines are not those that its closing record counts."""


def write_sheets(lines: DataFrame, path: str, sheet: Column) -> None:
    """Write upload lines as sheets, one file for each value of `sheet` in a
    folder of that name.  Fails if `path` exists."""
    columns = SCHEMAS["score_uploads"].fieldNames()
    rows = lines.select(sheet.alias("sheet"), F.lit(False).alias("last"), F.to_json(F.struct(*[
        F.col(c).cast("string").alias(c) if c == "received_at" else F.col(c) for c in columns])).alias("value"))
    closing = rows.groupBy("sheet").agg(F.lit(True).alias("last"), F.to_json(F.struct(
        F.count("*").alias(CLOSING))).alias("value"))
    (rows.unionByName(closing).repartition("sheet").sortWithinPartitions("sheet", "last").drop("last")
     .write.partitionBy("sheet").option("lineSep", "\n").text(path))


def _records(text: DataFrame) -> DataFrame:
    return text.select(F.col("_metadata.file_path").alias("_file"), F.from_json("value", _RECORD).alias("_r"))


def _check(records: DataFrame) -> None:
    """Raise DamagedSheet for the first damaged sheet by name."""
    closing = F.col(f"_r.{CLOSING}")
    sizes = records.groupBy("_file").agg(
        F.count_if(closing.isNull() & F.col("_r.upload_id").isNotNull()).alias("held"), F.max(closing).alias("counted"),
        F.count_if(closing.isNotNull()).alias("n_closing"), F.count("*").alias("n"))
    whole = (F.col("n_closing") == 1) & (F.col("held") == F.col("counted")) & (F.col("n") == F.col("held") + 1)
    if bad := sizes.where(~F.coalesce(whole, F.lit(False))).orderBy("_file").first():
        raise DamagedSheet(f"{bad['_file']} holds {bad.held} lines; its closing record says {bad.counted}")


def _lines(records: DataFrame) -> DataFrame:
    return records.where(F.col(f"_r.{CLOSING}").isNull()).select(
        *[F.col(f"_r.{f.name}").cast(f.dataType).alias(f.name) for f in SCHEMAS["score_uploads"]])


def read_sheets(spark: SparkSession, path: str) -> DataFrame:
    """The lines of all sheets below `path`, as they were written.  Sheets are
    counted first; a damaged one raises DamagedSheet."""
    records = _records(spark.read.option("recursiveFileLookup", True).option("lineSep", "\n").text(path))
    _check(records)
    return _lines(records)


def stream_sheets(spark: SparkSession, path: str, sink: str, checkpoint: str,
                  max_files_per_trigger: int | None = None, once: bool = True) -> StreamingQuery:
    """Append the lines of sheets to the folder `sink` as they appear below
    `path`, tagged with their batch (read them with `streamed_sheets`).  A sheet
    lies in one batch as a whole; a damaged one stops the stream before any line
    of its batch is passed on."""
    reader = spark.readStream.option("recursiveFileLookup", True).option("lineSep", "\n")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)

    def write(records: DataFrame, batch: int) -> None:
        _check(records)
        batch_sink(sink)(_lines(records), batch)

    writer = _records(reader.text(path)).writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if once else writer.trigger(processingTime="10 seconds")).start()


def streamed_sheets(spark: SparkSession, sink: str) -> DataFrame:
    """The lines that `stream_sheets` has passed on.  A batch that ran again after
    a stop left the same lines twice; they count once."""
    return spark.read.parquet(sink).distinct().select(*SCHEMAS["score_uploads"].fieldNames())
