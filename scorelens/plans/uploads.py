"""Ingestion of raw score uploads and maintenance of the stored exam table."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorelens.functions.scores import SUBJECTS
from scorelens.operators import uploads as up
from scorelens.operators.prepare import one_per_sitting, validate_scores as _validate
from scorelens.operators.spans import overlap_join
from scorelens.plans.common import exam_table
from scorelens.session import work_dir
from scorelens.sources.sinks import current_version, write_new_version, write_partitioned
from scorelens.sources.tables import SCHEMAS, check_schema, read_table, table_path

SCORES = ["math_score", "reading_score", "writing_score"]


def load_score_uploads(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored upload line, unchanged, after checking the source against
    the declared upload schema by column name and type (a mismatch raises
    SchemaMismatch before any row is read)."""
    return read_table(spark, folder, "score_uploads")


LOAD_SCORE_UPLOADS_SQL = "SELECT * FROM score_uploads"


def _uploads(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "score_uploads")


def validate_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The three score texts of each distinct upload line parsed into
    integers 0..100, with every problem named."""
    lines = up.distinct_lines(_uploads(spark, folder).select("upload_id", "line_no", *SCORES))
    return _validate(lines, keep=["upload_id", "line_no"])


def _sql_score(c: str) -> tuple[str, str]:
    """DuckDB: (value, issue kind) of score text column `c`."""
    t = f"regexp_replace({c}, '^[ \\t\\n\\r\\f\\v]+|[ \\t\\n\\r\\f\\v]+$', '', 'g')"
    whole = f"regexp_matches({t}, '^[+-]?[0-9]+$')"
    num = f"TRY_CAST({t} AS HUGEINT)"
    ok = f"({whole} AND {num} BETWEEN 0 AND 100)"
    value = f"CASE WHEN {t} <> '' AND {ok} THEN {num}::INT END"
    issue = (f"CASE WHEN {c} IS NULL OR {t} = '' THEN 'missing' "
             f"WHEN NOT {whole} THEN 'unparseable' "
             f"WHEN NOT ({num} BETWEEN 0 AND 100) OR {num} IS NULL THEN 'out_of_range' END")
    return value, issue


def _sql_issues(extra: list[str]) -> str:
    parts = [f"CASE WHEN ({_sql_score(f'{s}_score')[1]}) IS NOT NULL THEN '{s}:' || "
             f"({_sql_score(f'{s}_score')[1]}) END" for s in SUBJECTS]
    return f"concat_ws(',', {', '.join(parts + extra)})"


VALIDATE_SCORES_SQL = f"""
WITH l AS (SELECT DISTINCT upload_id, line_no, math_score, reading_score, writing_score
           FROM score_uploads)
SELECT upload_id, line_no,
       {_sql_score('math_score')[0]} AS math_score,
       {_sql_score('reading_score')[0]} AS reading_score,
       {_sql_score('writing_score')[0]} AS writing_score,
       {_sql_issues([])} AS issues
FROM l
"""


def _parsed_lines(spark: SparkSession, folder: str) -> DataFrame:
    return up.parse_lines(up.distinct_lines(_uploads(spark, folder)))


def ingest_score_uploads(spark: SparkSession, folder: str) -> DataFrame:
    """Raw upload lines as a typed, validated table of score reports: one
    row per distinct line, each problem named in `issues`.  Writes the typed
    table, and one of the lines without a sitting_id, to a new folder of the
    shared working folder and returns the typed table as written."""
    root = f"{work_dir(spark)}/ingested-{uuid.uuid4().hex}"
    return ingest_uploads(spark, table_path(folder, "score_uploads"), f"{root}/typed", f"{root}/rejected")


def _sql_clean(c: str) -> str:
    return f"nullif(lower(trim(regexp_replace({c}, '\\s+', ' ', 'g'))), '')"


_SQL_TRIM = "regexp_replace({c}, '^[ \\t\\n\\r\\f\\v]+|[ \\t\\n\\r\\f\\v]+$', '', 'g')"
_SQL_STUDENT = (f"CASE WHEN regexp_matches({_SQL_TRIM.format(c='student_ref')}, '^[0-9]+$') "
                f"THEN TRY_CAST({_SQL_TRIM.format(c='student_ref')} AS BIGINT) END")
_SQL_SAT_ON = ("CASE WHEN regexp_matches(sat_on, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') "
               "THEN try_strptime(sat_on, '%Y-%m-%d')::DATE "
               "WHEN regexp_matches(sat_on, '^[0-9]{2}/[0-9]{2}/[0-9]{4}$') "
               "THEN try_strptime(sat_on, '%d/%m/%Y')::DATE END")

INGEST_SCORE_UPLOADS_SQL = f"""
WITH l AS (SELECT DISTINCT * FROM score_uploads)
SELECT upload_id, line_no, received_at, sitting_id, {_SQL_STUDENT} AS student_id,
       upper(trim({_SQL_TRIM.format(c='school_code')})) AS school_code, {_SQL_SAT_ON} AS sat_on,
       {_sql_clean('gender')} AS gender, {_sql_clean('student_group')} AS student_group,
       {_sql_clean('parent_education')} AS parent_education, {_sql_clean('lunch')} AS lunch,
       {_sql_clean('test_prep')} AS test_prep,
       {_sql_score('math_score')[0]} AS math_score,
       {_sql_score('reading_score')[0]} AS reading_score,
       {_sql_score('writing_score')[0]} AS writing_score,
       {_sql_issues(["CASE WHEN sitting_id IS NULL THEN 'sitting_id:missing' END",
                     f"CASE WHEN ({_SQL_STUDENT}) IS NULL THEN 'student_ref:unparseable' END",
                     f"CASE WHEN ({_SQL_SAT_ON}) IS NULL THEN 'sat_on:unparseable' END"])} AS issues
FROM l
"""


def ingest_uploads(spark: SparkSession, source: str, typed_path: str,
                   reject_path: str) -> DataFrame:
    """Ingestion job: check `source` (a Parquet upload table) against the
    declared schema, write the typed lines to `typed_path` and the lines
    without a sitting_id to `reject_path` (both Parquet; both must not
    exist).  Returns the typed table as written."""
    raw = spark.read.parquet(source)
    check_schema(raw.schema, SCHEMAS["score_uploads"], source)
    parsed = up.parse_lines(up.distinct_lines(raw.select(*SCHEMAS["score_uploads"].fieldNames())))
    parsed.write.mode("error").parquet(typed_path)
    typed = spark.read.parquet(typed_path)
    typed.where(F.col("sitting_id").isNull()).write.mode("error").parquet(reject_path)
    return typed


def upsert_score_uploads(spark: SparkSession, folder: str) -> DataFrame:
    """The stored exam scores with the latest uploaded version of each
    sitting merged in: corrected sittings updated, new ones inserted.  The
    merged table is committed as the current version of a table in the shared
    working folder and returned as written."""
    stored = one_per_sitting(exam_table(spark, folder))
    merged = up.merge_uploads(stored, _parsed_lines(spark, folder)).select(*up.MERGED_COLUMNS)
    return spark.read.parquet(write_new_version(merged, f"{work_dir(spark)}/merged-{uuid.uuid4().hex}"))


def upsert_into_table(spark: SparkSession, table_root: str, uploads: DataFrame) -> str:
    """Merge job: apply raw upload lines to the versioned exam table under
    `table_root` and commit the result as its next version, which then
    replaces the old one for readers.  Rerunning with the same uploads
    commits an identical version, and upload files can be merged in any order.
    Copies in the stored table are dropped.  Returns the new version's path."""
    current = current_version(spark, table_root)
    if current is None:
        raise FileNotFoundError(f"no committed version under {table_root}")
    stored = one_per_sitting(spark.read.parquet(current))
    lines = up.parse_lines(up.distinct_lines(uploads))
    return write_new_version(up.merge_uploads(stored, lines), table_root)


def upload_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per uploaded file: lines, clean lines, score problems of each kind and
    lines without a sitting."""
    parsed = _parsed_lines(spark, folder)
    return parsed.groupBy("upload_id").agg(
        F.max("received_at").alias("received_at"),
        F.count("*").alias("n_lines"),
        F.count(F.when(F.col("issues") == "", True)).alias("n_clean"),
        *[v.alias(k) for k, v in up.score_issue_counts(parsed).items()],
        F.count(F.when(F.col("sitting_id").isNull(), True)).alias("n_no_sitting"))


UPLOAD_QUALITY_REPORT_SQL = f"""
WITH p AS ({INGEST_SCORE_UPLOADS_SQL})
SELECT upload_id, max(received_at) AS received_at, count(*)::BIGINT AS n_lines,
       count(CASE WHEN issues = '' THEN 1 END)::BIGINT AS n_clean,
       sum((issues LIKE '%math:missing%')::INT + (issues LIKE '%reading:missing%')::INT
           + (issues LIKE '%writing:missing%')::INT)::BIGINT AS n_missing,
       sum((issues LIKE '%math:unparseable%')::INT + (issues LIKE '%reading:unparseable%')::INT
           + (issues LIKE '%writing:unparseable%')::INT)::BIGINT AS n_unparseable,
       sum((issues LIKE '%math:out_of_range%')::INT + (issues LIKE '%reading:out_of_range%')::INT
           + (issues LIKE '%writing:out_of_range%')::INT)::BIGINT AS n_out_of_range,
       count(CASE WHEN sitting_id IS NULL THEN 1 END)::BIGINT AS n_no_sitting
FROM p GROUP BY upload_id
"""


def conflicting_uploads(spark: SparkSession, folder: str) -> DataFrame:
    """Sittings reported in several upload lines whose parsed scores
    disagree.  One de-duplication of the lines, then a reduction per
    (sitting, score set), so the distinct count is a plain count over small
    groups."""
    raw = up.distinct_lines(_uploads(spark, folder).select(
        "upload_id", "line_no", "sitting_id", "received_at", *SCORES))
    parsed = _validate(raw.where(F.col("sitting_id").isNotNull()),
                       keep=["sitting_id", "received_at"])
    sets = parsed.groupBy("sitting_id", *SCORES).agg(
        F.count("*").alias("n"), F.min("received_at").alias("lo"),
        F.max("received_at").alias("hi"))
    out = sets.groupBy("sitting_id").agg(
        F.sum("n").cast("bigint").alias("n_lines"), F.count("*").alias("n_score_sets"),
        F.min("lo").alias("first_received"), F.max("hi").alias("last_received"))
    return out.where(F.col("n_score_sets") >= 2)


CONFLICTING_UPLOADS_SQL = f"""
WITH l AS (SELECT DISTINCT * FROM score_uploads WHERE sitting_id IS NOT NULL),
     p AS (SELECT sitting_id, received_at, {_sql_score('math_score')[0]} AS m,
                  {_sql_score('reading_score')[0]} AS r, {_sql_score('writing_score')[0]} AS w
           FROM l),
     g AS (SELECT sitting_id, m, r, w, count(*) AS n, min(received_at) AS lo,
                  max(received_at) AS hi FROM p GROUP BY ALL)
SELECT sitting_id, sum(n)::BIGINT AS n_lines, count(*)::BIGINT AS n_score_sets,
       min(lo) AS first_received, max(hi) AS last_received
FROM g GROUP BY sitting_id HAVING count(*) >= 2
"""


def write_partitioned_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Write the de-duplicated exam scores as a new Parquet folder
    partitioned by term (under the session's shared working folder) and
    return the folder read back."""
    target = f"{work_dir(spark)}/exam_scores_by_term-{uuid.uuid4().hex}"
    return write_and_read_partitioned(spark, one_per_sitting(exam_table(spark, folder)), target)


def write_and_read_partitioned(spark: SparkSession, df: DataFrame, target: str) -> DataFrame:
    """Write `df` to `target` partitioned by term (failing if it exists) and
    read it back with the declared exam schema and column order."""
    write_partitioned(df, target, "term")
    schema = SCHEMAS["exam_scores"]
    return spark.read.schema(schema).parquet(target).select(*schema.fieldNames())


WRITE_PARTITIONED_SCORES_SQL = "SELECT DISTINCT * FROM exam_scores"

UPSERT_SCORE_UPLOADS_SQL = f"""
WITH s AS (SELECT DISTINCT * FROM exam_scores),
     p AS ({INGEST_SCORE_UPLOADS_SQL}),
     a AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY sitting_id
                          ORDER BY received_at DESC, upload_id DESC, line_no DESC) AS k
                          FROM p WHERE sitting_id IS NOT NULL) WHERE k = 1)
SELECT coalesce(s.sitting_id, a.sitting_id) AS sitting_id,
       CASE WHEN s.sitting_id IS NOT NULL THEN s.student_id ELSE a.student_id END AS student_id,
       CASE WHEN s.sitting_id IS NOT NULL THEN s.school_code ELSE a.school_code END AS school_code,
       s.term,
       CASE WHEN s.sitting_id IS NOT NULL THEN s.sat_at ELSE a.sat_on::TIMESTAMP END AS sat_at,
       coalesce(a.gender, s.gender) AS gender,
       coalesce(a.student_group, s.student_group) AS student_group,
       coalesce(a.parent_education, s.parent_education) AS parent_education,
       coalesce(a.lunch, s.lunch) AS lunch, coalesce(a.test_prep, s.test_prep) AS test_prep,
       coalesce(a.math_score, s.math_score) AS math_score,
       coalesce(a.reading_score, s.reading_score) AS reading_score,
       coalesce(a.writing_score, s.writing_score) AS writing_score,
       coalesce(a.received_at, s.loaded_at) AS updated_at
FROM s FULL OUTER JOIN a ON s.sitting_id = a.sitting_id
"""


def upload_latency(spark: SparkSession, folder: str) -> DataFrame:
    """Per school, how many whole days after a sitting its first upload line
    arrived: the number of sittings reported, and the exact quartiles and
    median of the delay.

    First arrival per sitting is a map-side min over the lines; the join to
    the stored sittings is on sitting_id, and the quantiles come from Spark's
    percentile over a (school, delay) frequency table."""
    first = (_uploads(spark, folder).where(F.col("sitting_id").isNotNull())
             .groupBy("sitting_id").agg(F.min("received_at").alias("first_received")))
    stored = one_per_sitting(exam_table(spark, folder).select("sitting_id", "school_code",
                                                              "sat_at"))
    micros = F.timestamp_diff("MICROSECOND", F.col("sat_at"), F.col("first_received"))
    delays = stored.join(first, "sitting_id").select(
        "school_code", F.floor(micros / F.lit(86_400_000_000)).cast("int").alias("delay_days"))
    freq = delays.groupBy("school_code", "delay_days").agg(F.count("*").alias("n"))
    out = freq.groupBy("school_code").agg(
        F.sum("n").cast("bigint").alias("n_sittings"),
        F.percentile(F.col("delay_days"), [0.25, 0.5, 0.75], F.col("n")).alias("_q"))
    return out.select("school_code", "n_sittings", F.col("_q")[0].alias("q25_days"),
                      F.col("_q")[1].alias("median_days"), F.col("_q")[2].alias("q75_days"))


UPLOAD_LATENCY_SQL = """
WITH f AS (SELECT sitting_id, min(received_at) AS first_received FROM score_uploads
           WHERE sitting_id IS NOT NULL GROUP BY sitting_id),
     s AS (SELECT DISTINCT sitting_id, school_code, sat_at FROM exam_scores),
     d AS (SELECT school_code,
                  floor((epoch_us(first_received) - epoch_us(sat_at)) / 86400000000)::INT AS days
           FROM s JOIN f USING (sitting_id))
SELECT school_code, count(*)::BIGINT AS n_sittings, quantile_cont(days, 0.25) AS q25_days,
       quantile_cont(days, 0.5) AS median_days, quantile_cont(days, 0.75) AS q75_days
FROM d GROUP BY school_code
"""


def extend_score_history(spark: SparkSession, root: str, reports: DataFrame) -> str:
    """History job: add score reports (parsed upload lines, or stored scores
    without an arrival time) to those kept under `root`, and commit the history
    that follows from all of them as its next version.  Files can land late and
    be added again.  Returns the new version's path."""
    columns = ["sitting_id", "received_at", "upload_id", "line_no", *up.SCORES]
    reports = reports.select(*columns)
    kept = current_version(spark, f"{root}/reports")
    if kept:
        reports = spark.read.parquet(kept).select(*columns).unionByName(reports)
    kept = write_new_version(up.latest_reports(reports), f"{root}/reports")
    return write_new_version(up.score_versions(spark.read.parquet(kept)), f"{root}/history")


def score_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every version of each sitting's scores with the time span it was in
    force.  The history is committed to a table in the shared working folder
    and returned as written."""
    stored = one_per_sitting(exam_table(spark, folder).select("sitting_id", *up.SCORES)).select(
        "*", F.lit(None).cast("timestamp_ntz").alias("received_at"),
        F.lit(None).cast("string").alias("upload_id"), F.lit(None).cast("int").alias("line_no"))
    reports = _parsed_lines(spark, folder).select(*stored.columns).unionByName(stored)
    return spark.read.parquet(
        extend_score_history(spark, f"{work_dir(spark)}/history-{uuid.uuid4().hex}", reports))


SCORE_HISTORY_SQL = f"""
WITH p AS ({INGEST_SCORE_UPLOADS_SQL}),
     s AS (SELECT DISTINCT sitting_id, math_score, reading_score, writing_score FROM exam_scores),
     e AS (SELECT * FROM p WHERE sitting_id IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY sitting_id, received_at
                                      ORDER BY upload_id DESC, line_no DESC) = 1),
     v AS (SELECT e.sitting_id, received_at, coalesce(e.math_score, s.math_score) AS math_score,
                  coalesce(e.reading_score, s.reading_score) AS reading_score,
                  coalesce(e.writing_score, s.writing_score) AS writing_score
           FROM e LEFT JOIN s ON e.sitting_id = s.sitting_id
           UNION ALL SELECT sitting_id, NULL, math_score, reading_score, writing_score FROM s),
     c AS (SELECT *, row_number() OVER w > 1 AND math_score IS NOT DISTINCT FROM lag(math_score) OVER w
                  AND reading_score IS NOT DISTINCT FROM lag(reading_score) OVER w
                  AND writing_score IS NOT DISTINCT FROM lag(writing_score) OVER w AS same
           FROM v WINDOW w AS (PARTITION BY sitting_id ORDER BY received_at NULLS FIRST))
SELECT sitting_id, (row_number() OVER w)::INT AS version, math_score, reading_score, writing_score,
       received_at AS valid_from, lead(received_at) OVER w AS valid_to
FROM c WHERE NOT same WINDOW w AS (PARTITION BY sitting_id ORDER BY received_at NULLS FIRST)
"""


def outdated_scores_in_use(spark: SparkSession, folder: str) -> DataFrame:
    """Versions of scores that were in force during an exam window and replaced
    later, with the scores that apply now.  A version that spans several windows
    appears in each.

    Versions and windows meet in an overlap join; a window ends just after its
    latest sitting."""
    versions = score_history(spark, folder)
    stored = one_per_sitting(exam_table(spark, folder).select("sitting_id", "sat_at"))
    now = versions.where("valid_to is null").select(
        "sitting_id", *[F.col(c).alias(c.replace("_score", "_now")) for c in SCORES])
    replaced = (versions.where("valid_to is not null").join(now, "sitting_id").join(stored, "sitting_id", "left")
                .withColumn("_start", F.coalesce("valid_from", "sat_at")).drop("sat_at"))
    after = F.timestamp_add("MICROSECOND", F.lit(1), F.max("sat_at"))
    windows = exam_table(spark, folder).groupBy("term").agg(F.min("sat_at").alias("first"), after.alias("after"))
    found = overlap_join(replaced, windows, ("_start", "valid_to"), ("first", "after"), days=120)
    return found.select("right.term", *[f"left.{c}" for c in [
        "sitting_id", "version", "valid_from", "valid_to", *SCORES, "math_now", "reading_now", "writing_now"]])


OUTDATED_SCORES_IN_USE_SQL = f"""
WITH h AS ({SCORE_HISTORY_SQL}),
     s AS (SELECT DISTINCT sitting_id, sat_at FROM exam_scores),
     n AS (SELECT sitting_id, math_score AS math_now, reading_score AS reading_now,
                  writing_score AS writing_now FROM h WHERE valid_to IS NULL),
     v AS (SELECT h.*, math_now, reading_now, writing_now, coalesce(valid_from, sat_at) AS since
           FROM h JOIN n USING (sitting_id) LEFT JOIN s USING (sitting_id) WHERE valid_to IS NOT NULL),
     t AS (SELECT term, min(sat_at) AS a, max(sat_at) AS b FROM exam_scores GROUP BY term)
SELECT term, sitting_id, version, valid_from, valid_to, math_score, reading_score, writing_score,
       math_now, reading_now, writing_now
FROM v JOIN t ON since < valid_to AND since <= b AND valid_to > a
"""
