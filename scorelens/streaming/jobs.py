"""The streaming jobs: upload counts and bursts, pass rates per term and over the
last days, late-upload windows, matching of uploads with stored sittings, and
merged-score ingestion."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from scorelens.functions.scores import PASS_MARK, trim_ascii
from scorelens.operators import uploads as up
from scorelens.operators.prepare import scores_long, validate_scores
from scorelens.sources.sinks import write_new_version
from scorelens.streaming.common import (
    as_instant, as_wall_clock, last_batch, latest_rows, read_sink, start, stream_table,
)

SCORES = ["math_score", "reading_score", "writing_score"]


def _day(ts: str) -> F.Column:
    """Midnight starting the calendar day of a wall-clock time."""
    return F.to_date(F.col(ts)).cast("timestamp_ntz")


# --- running upload counts per school and arrival day -----------------------

FILE_COUNTS_SCHEMA = "school string, day_start timestamp_ntz, upload_id string, n bigint"


def upload_counts_stream(spark: SparkSession, folder: str, sink: str, checkpoint: str,
                         max_files_per_trigger: int | None = None,
                         once: bool = True) -> StreamingQuery:
    """Count distinct upload lines per (school, arrival day, file) as files
    stream in.  Repeated lines are dropped by a de-duplication state keyed
    on (upload_id, line_no) -- no watermark, so lines of files that land
    late are still counted -- and the per-file counts are a running
    aggregation whose state holds one row per file."""
    lines = stream_table(spark, folder, "score_uploads", max_files_per_trigger).select(
        F.upper(trim_ascii(F.col("school_code"))).alias("school"),
        _day("received_at").alias("day_start"), "upload_id", "line_no")
    per_file = (lines
                .dropDuplicates(["upload_id", "line_no"])
                .groupBy("school", "day_start", "upload_id").agg(F.count("*").alias("n")))
    return start(per_file, sink, checkpoint, "update", once)


def upload_counts(spark: SparkSession, sink: str) -> DataFrame:
    """Current counts: per school and day, distinct lines and files."""
    files = latest_rows(read_sink(spark, sink, FILE_COUNTS_SCHEMA),
                        ["school", "day_start", "upload_id"])
    return files.groupBy("school", "day_start").agg(
        F.sum("n").cast("bigint").alias("n_lines"), F.count("*").alias("n_files"))


# --- running pass rates per term and subject --------------------------------

PASS_COUNTS_SCHEMA = "term string, subject string, n_scored bigint, n_passed bigint"


def term_pass_rate_stream(spark: SparkSession, folder: str, sink: str, checkpoint: str,
                          max_files_per_trigger: int | None = None,
                          once: bool = True) -> StreamingQuery:
    """Maintain per-term, per-subject pass counts as loaded sittings stream
    in; re-delivered copies are dropped by a de-duplication state keyed on
    sitting_id, across batches."""
    rows = stream_table(spark, folder, "exam_scores", max_files_per_trigger).select(
        "sitting_id", "term", *SCORES)
    long = scores_long(rows.dropDuplicates(["sitting_id"]),
                       ["term"])
    counts = long.groupBy("term", "subject").agg(
        F.count("score").alias("n_scored"),
        F.count(F.when(F.col("score") >= PASS_MARK, True)).alias("n_passed"))
    return start(counts, sink, checkpoint, "update", once)


def term_pass_rate(spark: SparkSession, sink: str) -> DataFrame:
    counts = latest_rows(read_sink(spark, sink, PASS_COUNTS_SCHEMA), ["term", "subject"])
    return counts.withColumn("pass_rate", F.try_divide(F.col("n_passed").cast("double"),
                                                       F.col("n_scored")))


# --- hourly arrival windows with a watermark --------------------------------

WINDOW_SCHEMA = "window_start timestamp_ntz, window_end timestamp_ntz, n_lines bigint"


def late_uploads_stream(spark: SparkSession, folder: str, sink: str, checkpoint: str,
                        lateness: str = "1 day", max_files_per_trigger: int | None = None,
                        once: bool = True) -> StreamingQuery:
    """Count distinct upload lines per hourly arrival window.  The watermark
    trails the latest arrival seen by `lateness`; once it passes a window's end,
    lines for that window are dropped and its state is freed.  Every batch emits
    the counts that it changed, so windows still open are reported too.  Repeated
    lines are dropped within the same watermark.  With these two stateful
    steps Spark drops a line as too late when it is older than the
    watermark of the previous micro-batch (its rule for chained stateful
    operators), so a late file is dropped once the stream has moved on by a
    batch."""
    lines = stream_table(spark, folder, "score_uploads", max_files_per_trigger).select(
        "upload_id", "line_no", as_instant(F.col("received_at")).alias("received_at"))
    counted = (lines
                    .withWatermark("received_at", lateness)
                    .dropDuplicatesWithinWatermark(["upload_id", "line_no"])
                    .groupBy(F.window("received_at", "1 hour").alias("w"))
                    .agg(F.count("*").alias("n_lines"))
                    .select(as_wall_clock(F.col("w.start")).alias("window_start"),
                            as_wall_clock(F.col("w.end")).alias("window_end"),
                            "n_lines"))
    return start(counted, sink, checkpoint, "update", once)


def late_upload_windows(spark: SparkSession, sink: str) -> DataFrame:
    return latest_rows(read_sink(spark, sink, WINDOW_SCHEMA), ["window_start"])


# --- streaming merge of uploads into the stored scores ----------------------

def ingest_stream(spark: SparkSession, folder: str, sink: str, checkpoint: str,
                  max_files_per_trigger: int | None = None, once: bool = True) -> StreamingQuery:
    """Parse upload lines as they arrive and keep, per sitting, the line
    that applies so far (latest received_at, then upload_id, then line_no).
    The choice is a max, so it does not depend on arrival order and
    applying a line twice changes nothing."""
    parsed = up.parse_lines(stream_table(spark, folder, "score_uploads", max_files_per_trigger))
    key = F.struct("received_at", "upload_id", "line_no")
    payload = F.struct(*[c for c in up.PARSED_COLUMNS if c != "sitting_id"])
    best = (parsed.where(F.col("sitting_id").isNotNull())
                  .groupBy("sitting_id").agg(F.max_by(payload, key).alias("_line"))
                  .select("sitting_id", "_line.*"))
    return start(best, sink, checkpoint, "update", once)


def _merged(spark: SparkSession, stored: DataFrame, sink: str) -> DataFrame:
    schema = ("sitting_id bigint, upload_id string, line_no int, received_at timestamp_ntz, "
              "student_id bigint, school_code string, sat_on date, gender string, "
              "student_group string, parent_education string, lunch string, test_prep string, "
              "math_score int, reading_score int, writing_score int, issues string")
    return up.merge_uploads(stored, read_sink(spark, sink, schema).select(*up.PARSED_COLUMNS))


def merged_scores(spark: SparkSession, stored: DataFrame, sink: str) -> DataFrame:
    """The merged score table as of the last processed batch: `stored`
    (one row per sitting) with every sitting's applying line merged in."""
    return _merged(spark, stored, sink).select(*up.MERGED_COLUMNS)


def publish_merged(spark: SparkSession, stored: DataFrame, sink: str, table_root: str) -> str:
    """Commit the merged score table as of the last processed batch as the
    next version of the versioned table under `table_root` (readers of the
    table switch to it only once it is complete), with what later merges need to know.
    Returns its path."""
    return write_new_version(_merged(spark, stored, sink), table_root)


# --- bursts of uploads ------------------------------------------------------

BURST_SCHEMA = ("school string, burst_start timestamp_ntz, burst_end timestamp_ntz, n_lines bigint, "
                "n_files bigint")


def upload_bursts_stream(spark: SparkSession, folder: str, sink: str, checkpoint: str, pause_hours: int = 72,
                         max_files_per_trigger: int | None = None, once: bool = True) -> StreamingQuery:
    """Group each school's upload lines into bursts, parted by pauses of
    `pause_hours` hours or more.

    Bursts are session windows without a watermark, so a line that lands late can
    still extend a burst or join two.  A joined burst replaces others, hence every
    batch writes all bursts; there are few, as a burst holds whole files."""
    received = as_instant(F.col("received_at"))
    lines = stream_table(spark, folder, "score_uploads", max_files_per_trigger).select(
        F.upper(trim_ascii(F.col("school_code"))).alias("school"), "upload_id", "line_no", received.alias("received"))
    # A window ends a pause after its last line, and windows that touch are joined.
    pause = f"{pause_hours * 3_600_000_000 - 1} microseconds"
    bursts = (lines.dropDuplicates(["upload_id", "line_no"])
              .groupBy("school", F.session_window("received", pause))
              .agg(F.min("received").alias("first"), F.max("received").alias("last"), F.count("*").alias("n_lines"),
                   F.size(F.collect_set("upload_id")).cast("bigint").alias("n_files"))
              .select("school", as_wall_clock(F.col("first")).alias("burst_start"),
                      as_wall_clock(F.col("last")).alias("burst_end"), "n_lines", "n_files"))
    return start(bursts, sink, checkpoint, "complete", once)


def upload_bursts(spark: SparkSession, sink: str) -> DataFrame:
    return last_batch(read_sink(spark, sink, BURST_SCHEMA))


# --- pass rates of the last seven days --------------------------------------

ROLLING_SCHEMA = "day date, subject string, n_scored bigint, n_passed bigint"


def rolling_pass_rate_stream(spark: SparkSession, folder: str, sink: str, checkpoint: str, days: int = 7,
                             max_files_per_trigger: int | None = None, once: bool = True) -> StreamingQuery:
    """Keep, for every day and subject, how many scores of the last `days` days
    there are and how many pass.  Each sitting counts once, however late it
    arrives, in the sliding windows of as many days."""
    rows = stream_table(spark, folder, "exam_scores", max_files_per_trigger).select(
        "sitting_id", as_instant(_day("sat_at")).alias("day"), *SCORES)
    counts = (scores_long(rows.dropDuplicates(["sitting_id"]), ["day"])
              .groupBy(F.window("day", f"{days} days", "1 day").alias("w"), "subject")
              .agg(F.count("score").alias("n_scored"), F.count_if(F.col("score") >= PASS_MARK).alias("n_passed")))
    last = F.date_sub(F.to_date(as_wall_clock(F.col("w.end"))), 1)
    return start(counts.select(last.alias("day"), "subject", "n_scored", "n_passed"), sink, checkpoint, "update", once)


def rolling_pass_rate(spark: SparkSession, sink: str) -> DataFrame:
    counts = latest_rows(read_sink(spark, sink, ROLLING_SCHEMA), ["day", "subject"])
    return counts.withColumn("pass_rate", F.try_divide(F.col("n_passed").cast("double"), F.col("n_scored")))


# --- upload lines matched with the stored sittings --------------------------

MATCH_SCHEMA = ("upload_id string, line_no int, sitting_id bigint, received_at timestamp_ntz, "
                "loaded_at timestamp_ntz, n_changed int")


def reconcile_stream(spark: SparkSession, folder: str, sink: str, checkpoint: str, days: int = 30,
                     lateness: str | None = None, max_files_per_trigger: int | None = None,
                     once: bool = True) -> StreamingQuery:
    """Match upload lines with the stored sittings they report, loaded at most
    `days` days before or after, while both tables arrive.

    Every line is released unmatched as it arrives and once more when its sitting
    is there.  Both sides are kept for as long as a match can come: for ever, or,
    where nothing arrives more than `lateness` behind the latest rows, until the
    watermark has passed them by `days` days."""
    parsed = validate_scores(stream_table(spark, folder, "score_uploads", max_files_per_trigger),
                             keep=["upload_id", "line_no", "sitting_id", "received_at"])
    lines = parsed.drop("issues").withColumn("received", as_instant(F.col("received_at")))
    stored = stream_table(spark, folder, "exam_scores", max_files_per_trigger).select(
        F.col("sitting_id").alias("stored_id"), "loaded_at", as_instant(F.col("loaded_at")).alias("loaded"),
        *[F.col(c).alias(f"stored_{c}") for c in SCORES])
    timed = lines
    if lateness:
        timed, stored = lines.withWatermark("received", lateness), stored.withWatermark("loaded", lateness)
    span = F.expr(f"INTERVAL {days} DAYS")
    near = (F.col("loaded") >= F.col("received") - span) & (F.col("loaded") <= F.col("received") + span)
    changed = sum((F.when(F.col(c).isNotNull() & ~F.col(c).eqNullSafe(F.col(f"stored_{c}")), 1).otherwise(0)
                   for c in SCORES), F.lit(0))
    key = ["upload_id", "line_no", "sitting_id", "received_at"]
    matched = timed.join(stored, (F.col("sitting_id") == F.col("stored_id")) & near).select(
        *key, "loaded_at", changed.cast("int").alias("n_changed"))
    waiting = lines.select(*key, F.lit(None).cast("timestamp_ntz").alias("loaded_at"), F.lit(None).cast("int").alias("n_changed"))
    return start(waiting.unionByName(matched), sink, checkpoint, "append", once)


def reconciled_uploads(spark: SparkSession, sink: str) -> DataFrame:
    """One row per line: what it changes in its sitting, or NULLs while there is
    no match."""
    rows = read_sink(spark, sink, MATCH_SCHEMA)
    found = F.max(F.struct("loaded_at", "n_changed")).alias("_found")
    return rows.groupBy("upload_id", "line_no", "sitting_id", "received_at").agg(found).select(
        "upload_id", "line_no", "sitting_id", "received_at", "_found.*")
