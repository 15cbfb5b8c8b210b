"""Yearly results per school, kept current while upload files arrive.

Two tables grow together under one root: `sittings` holds merged sittings and
`results` the counts per school and year.  A file adds the sittings that it
changes and the counts of the schools and years that these belong, or belonged,
to.  The newest row of a sitting, or of a school and year, applies.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from scorelens.functions.scores import PASS_MARK
from scorelens.operators import uploads as up
from scorelens.operators.prepare import one_per_sitting
from scorelens.operators.staging import broadcast_if_small, stage
from scorelens.plans.common import exam_table
from scorelens.plans.uploads import UPSERT_SCORE_UPLOADS_SQL
from scorelens.session import work_dir
from scorelens.sources.sinks import add_increment, read_increments
from scorelens.sources.tables import read_table
from scorelens.streaming.common import start, stream_table

GROUP = ["school_code", "year"]
COUNTS = ["n_sittings", "n_complete", "total", "n_passed"]


def _newest(df: DataFrame, keys: list[str]) -> DataFrame:
    """Per key, the row added last."""
    rest = [c for c in df.columns if c not in [*keys, "v"]]
    return df.groupBy(*keys).agg(F.max_by(F.struct(*rest), "v").alias("_row")).select(*keys, "_row.*")


def _counts(merged: DataFrame, sign: int = 1) -> DataFrame:
    """COUNTS of merged sittings per school and year, times `sign`.  They are
    whole numbers, so adding and taking away sittings leaves no rounding error."""
    math, reading, writing = (F.col(c).cast("bigint") for c in up.SCORES)
    total = math + reading + writing

    def signed(value: Column) -> Column:
        return F.coalesce(F.sum(value), F.lit(0)) * sign

    return merged.groupBy("school_code", F.year("sat_at").alias("year")).agg(
        signed(F.lit(1)).alias("n_sittings"),
        signed(total.isNotNull().cast("int")).alias("n_complete"),
        signed(total).alias("total"),
        signed((total.isNotNull() & (F.least(*up.SCORES) >= PASS_MARK)).cast("int")).alias("n_passed"))


def start_school_results(stored: DataFrame, uploads: DataFrame, root: str) -> None:
    """Write the first results under `root`, from stored exam scores and the raw
    upload lines received so far."""
    merged = stage(up.merge_uploads(one_per_sitting(stored), up.parse_lines(up.distinct_lines(uploads))))
    add_increment(stored.sparkSession, root, {"sittings": merged, "results": _counts(merged)})


def apply_to_school_results(uploads: DataFrame, root: str) -> int:
    """Apply raw upload lines to the results under `root` and return how many
    sittings changed.  Files can come late, in any order and again; lines that
    change nothing add nothing.

    Only the reported sittings are looked up, by one pass over the kept ones
    without a shuffle as long as the reported ids are few enough to broadcast."""
    spark = uploads.sparkSession
    lines = stage(up.applying_lines(up.parse_lines(up.distinct_lines(uploads))))
    ids = broadcast_if_small(lines.select("sitting_id"), materialize=False)
    kept = read_increments(spark, root, "sittings").join(ids, "sitting_id", "left_semi")
    before = stage(_newest(kept, ["sitting_id"]))
    same = before.select(F.col("sitting_id").alias("_id"), F.col("applied").alias("_applied"))
    changed = stage(up.merge_uploads(before, lines).join(
        same, (F.col("sitting_id") == F.col("_id")) & F.col("applied").eqNullSafe(F.col("_applied")), "left_anti"))
    n_changed = changed.count()
    if n_changed:
        replaced = before.join(changed.select("sitting_id"), "sitting_id", "left_semi")
        moves = _counts(changed).unionByName(_counts(replaced, -1)).withColumn("_touched", F.lit(True))
        results = _newest(read_increments(spark, root, "results"), GROUP).withColumn("_touched", F.lit(False))
        redone = (results.unionByName(moves).groupBy(*GROUP)
                  .agg(*[F.sum(c).alias(c) for c in COUNTS], F.bool_or("_touched").alias("_touched"))
                  .where("_touched").drop("_touched"))
        add_increment(spark, root, {"sittings": changed, "results": redone})
    return n_changed


def follow_uploads(spark: SparkSession, folder: str, root: str, checkpoint: str,
                   max_files_per_trigger: int | None = None, once: bool = True) -> StreamingQuery:
    """Apply upload files to the results under `root` as they arrive in `folder`.
    A batch that runs again after a stop changes nothing."""
    def apply(lines: DataFrame, _: int) -> None:
        apply_to_school_results(lines, root)

    lines = stream_table(spark, folder, "score_uploads", max_files_per_trigger)
    return start(lines, apply, checkpoint, once=once)


def compact_school_results(spark: SparkSession, root: str, target: str) -> None:
    """Copy what applies now under `root` to a new root, so that readers no longer
    go through the rows of many files.  Later files go to `target`."""
    add_increment(spark, target, {"sittings": _newest(read_increments(spark, root, "sittings"), ["sitting_id"]),
                                  "results": _newest(read_increments(spark, root, "results"), GROUP)})


def read_school_results(spark: SparkSession, root: str) -> DataFrame:
    """Per school and year with sittings: sittings, complete ones, and the mean
    average, passes and pass rate of the complete ones."""
    found = _newest(read_increments(spark, root, "results"), GROUP).where("n_sittings > 0")
    n = F.col("n_complete")
    return found.select(*GROUP, "n_sittings", "n_complete", F.try_divide("total", n * 3).alias("mean_average"),
                        "n_passed", F.try_divide("n_passed", n).alias("pass_rate"))


def refresh_school_results(spark: SparkSession, folder: str) -> DataFrame:
    """Every school's corrected results per year.  They are written from the
    stored scores and the uploads before the last day with any; the uploads of
    that day are then applied to the written results."""
    uploads = read_table(spark, folder, "score_uploads")
    last_day = uploads.select(F.date_trunc("day", F.max("received_at")).cast("timestamp_ntz")).first()[0]
    late = F.coalesce(F.col("received_at") >= F.lit(last_day).cast("timestamp_ntz"), F.lit(False))
    root = f"{work_dir(spark)}/school-results-{uuid.uuid4().hex}"
    start_school_results(exam_table(spark, folder), uploads.where(~late), root)
    apply_to_school_results(uploads.where(late), root)
    return read_school_results(spark, root)


REFRESH_SCHOOL_RESULTS_SQL = f"""
WITH m AS ({UPSERT_SCORE_UPLOADS_SQL}),
     s AS (SELECT school_code, year(sat_at)::INT AS year, math_score::BIGINT + reading_score + writing_score AS total,
                  least(math_score, reading_score, writing_score) AS worst FROM m)
SELECT school_code, year, count(*)::BIGINT AS n_sittings, count(total)::BIGINT AS n_complete,
       avg(total / 3.0::DOUBLE) AS mean_average,
       count(CASE WHEN total IS NOT NULL AND worst >= {PASS_MARK} THEN 1 END)::BIGINT AS n_passed,
       count(CASE WHEN total IS NOT NULL AND worst >= {PASS_MARK} THEN 1 END) / nullif(count(total), 0)::DOUBLE AS pass_rate
FROM s GROUP BY school_code, year
"""
