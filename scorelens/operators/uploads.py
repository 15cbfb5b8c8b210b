"""Raw score uploads: parsing, quality counts and merging into the stored
exam scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scorelens.functions.dates import parse_sat_on, parse_student_ref
from scorelens.functions.labels import LABELS, clean_label
from scorelens.functions.scores import (
    SUBJECTS, parse_score, score_column, score_issue, trim_ascii,
)
from scorelens.operators.prepare import drop_copies

SCORES = [score_column(s) for s in SUBJECTS]

# Columns of a parsed upload line, in order.
PARSED_COLUMNS = ["upload_id", "line_no", "received_at", "sitting_id", "student_id",
                  "school_code", "sat_on", *LABELS, *SCORES, "issues"]

# Columns of the merged exam-score table, in order.
MERGED_COLUMNS = ["sitting_id", "student_id", "school_code", "term", "sat_at", *LABELS,
                  *SCORES, "updated_at"]

# What a merged table keeps besides, so that later merges don't depend on the
# order of the files: the line applied last, and the values before any line.
MERGE_STATE = ["applied", "loaded"]
_LINE_KEY = "struct<received_at: timestamp_ntz, upload_id: string, line_no: int>"


def distinct_lines(uploads: DataFrame) -> DataFrame:
    """One row per (upload_id, line_no).  Repeated lines are exact copies,
    so a distinct over the kept columns is enough.  The free-text comment,
    which no check reads and which can run to thousands of characters, is
    dropped before the shuffle."""
    return drop_copies(uploads.drop("comment"), "upload_id", "line_no")


def parse_lines(uploads: DataFrame) -> DataFrame:
    """Typed, validated upload lines (see PARSED_COLUMNS).

    Scores follow the score-text rules; the student number must be ASCII
    digits; the school code is trimmed and upper-cased; the date is
    YYYY-MM-DD or DD/MM/YYYY; labels are cleaned.  `issues` lists score
    problems in subject order, then sitting_id:missing,
    student_ref:unparseable and sat_on:unparseable; '' when clean.  Every
    line is kept, whatever its problems."""
    values, kinds = {}, []
    for s in SUBJECTS:
        value, issue = parse_score(score_column(s))
        values[score_column(s)] = value
        kinds.append(score_issue(s, issue))
    student_id = parse_student_ref("student_ref")
    sat_on = parse_sat_on("sat_on")
    kinds += [F.when(F.col("sitting_id").isNull(), F.lit("sitting_id:missing")),
              F.when(student_id.isNull(), F.lit("student_ref:unparseable")),
              F.when(sat_on.isNull(), F.lit("sat_on:unparseable"))]
    return uploads.select(
        "upload_id", "line_no", "received_at", "sitting_id",
        student_id.alias("student_id"),
        F.upper(trim_ascii(F.col("school_code"))).alias("school_code"),
        sat_on.alias("sat_on"),
        *[clean_label(c).alias(c) for c in LABELS],
        *[v.alias(k) for k, v in values.items()],
        F.concat_ws(",", *kinds).alias("issues"))


def score_issue_counts(parsed: DataFrame) -> dict[str, F.Column]:
    """Aggregate expressions counting score problems of each kind."""
    out = {}
    for kind in ("missing", "unparseable", "out_of_range"):
        hits = [F.when(F.col("issues").contains(f"{s}:{kind}"), 1).otherwise(0)
                for s in SUBJECTS]
        out[f"n_{kind}"] = F.sum(hits[0] + hits[1] + hits[2]).cast("bigint")
    return out


def applying_lines(parsed: DataFrame) -> DataFrame:
    """Per sitting_id, the line that applies: latest received_at, then the
    larger upload_id, then the larger line_no.  Lines without a sitting_id
    are ignored.  A max_by aggregation, reduced map-side, so a sitting sent
    many times costs one candidate per task."""
    key = F.struct("received_at", "upload_id", "line_no")
    payload = F.struct(*[c for c in PARSED_COLUMNS if c != "sitting_id"])
    best = (parsed.where(F.col("sitting_id").isNotNull())
                  .groupBy("sitting_id").agg(F.max_by(payload, key).alias("_line")))
    return best.select("sitting_id", "_line.*")


def merge_uploads(stored: DataFrame, lines: DataFrame) -> DataFrame:
    """Merge applying upload lines into stored sittings: MERGED_COLUMNS and
    MERGE_STATE.

    `stored` holds one row per sitting, either as first loaded (`loaded_at`) or
    from a previous merge (`updated_at`, and MERGE_STATE if kept).  `lines`
    holds parsed lines; the applying line per sitting is chosen here.  A loaded
    sitting with a line takes each score and label from the line where the
    line's value is present, and updated_at becomes the line's received_at; one
    without keeps its row with updated_at = loaded_at.  A sitting known only
    from uploads is inserted with the line's student, school, sat_on at
    midnight, and an unknown term.

    MERGE_STATE names the line applied last and holds the values loaded before
    any line.  A later merge ignores lines that aren't newer and applies newer
    ones to the loaded values, so files merged one by one, in any order, give
    what they give together.  One full outer join on sitting_id."""
    values = [*LABELS, *SCORES]
    stamp = "updated_at" if "updated_at" in stored.columns else "loaded_at"
    current = F.struct(*values, F.col(stamp).alias("updated_at"))
    if "applied" not in stored.columns:
        stored = stored.withColumns({"applied": F.lit(None).cast(_LINE_KEY), "loaded": current})
    s = stored.select(*[F.col(c).alias(f"s_{c}") for c in
                        ["sitting_id", "student_id", "school_code", "term", "sat_at", *values,
                         stamp, *MERGE_STATE]])
    line = applying_lines(lines).select(
        *[F.col(c).alias(f"u_{c}") for c in
          ["sitting_id", "student_id", "school_code", "sat_on", "received_at", *values]],
        F.struct("received_at", "upload_id", "line_no").cast(_LINE_KEY).alias("u_applied"))
    j = s.join(line, F.col("s_sitting_id") == F.col("u_sitting_id"), "full_outer")
    newer = F.col("u_sitting_id").isNotNull() & (
        F.col("s_applied").isNull() | (F.col("u_applied") > F.col("s_applied")))
    inserted = newer & F.col("s_loaded").isNull()

    def pick(c: str) -> F.Column:
        return F.when(newer, F.coalesce(f"u_{c}", f"s_loaded.{c}")).otherwise(F.col(f"s_{c}"))

    return j.select(
        F.coalesce("s_sitting_id", "u_sitting_id").alias("sitting_id"),
        F.when(inserted, F.col("u_student_id")).otherwise(F.col("s_student_id")).alias("student_id"),
        F.when(inserted, F.col("u_school_code")).otherwise(F.col("s_school_code")).alias("school_code"),
        F.col("s_term").alias("term"),
        F.when(inserted, F.col("u_sat_on").cast("timestamp_ntz")).otherwise(
            F.col("s_sat_at")).alias("sat_at"),
        *[pick(c).alias(c) for c in values],
        F.when(newer, F.coalesce("u_received_at", "s_loaded.updated_at")).otherwise(
            F.col(f"s_{stamp}")).alias("updated_at"),
        F.when(newer, F.col("u_applied")).otherwise(F.col("s_applied")).alias("applied"),
        F.col("s_loaded").alias("loaded"))


def latest_reports(reports: DataFrame) -> DataFrame:
    """Per sitting and arrival time, the scores that the line with the larger
    upload_id, then line_no, reports.  Stored scores take part as a report
    without an arrival time.  The choice is a max, so reports can be added in
    any order and more than once."""
    best = F.max(F.struct("upload_id", "line_no", *SCORES)).alias("_r")
    return (reports.where(F.col("sitting_id").isNotNull())
            .groupBy("sitting_id", "received_at").agg(best).select("sitting_id", "received_at", "_r.*"))


def score_versions(reports: DataFrame) -> DataFrame:
    """The versions of each sitting's scores, and when each was in force, from
    its `latest_reports`.

    A report's missing scores are those stored first.  A version lasts until a
    report changes a score; one that began with the stored scores has no
    `valid_from`, and the last has no `valid_to`."""
    w = Window.partitionBy("sitting_id").orderBy(F.col("received_at").asc_nulls_first())
    stored = F.first(F.when(F.col("received_at").isNull(), F.struct(*SCORES))).over(w)
    scores = reports.withColumn("_stored", stored).select(
        "sitting_id", "received_at", F.struct(*[
            F.coalesce(c, F.col(f"_stored.{c}")).alias(c) for c in SCORES]).alias("_scores"))
    changed = scores.withColumn("_same", F.lag("_scores").over(w).eqNullSafe(F.col("_scores"))).where("not _same")
    return changed.select(
        "sitting_id", F.row_number().over(w).alias("version"), "_scores.*",
        F.col("received_at").alias("valid_from"), F.lead("received_at").over(w).alias("valid_to"))
