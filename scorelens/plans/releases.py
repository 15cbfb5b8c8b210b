"""Exam results prepared for use outside the school network: scores on one
scale, an anonymous table, and the audit that precedes both."""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scorelens.functions.labels import LABELS, clean_label
from scorelens.functions.scores import SCORE_MAX, SCORE_MIN, SUBJECTS, score_column, trim_ascii
from scorelens.operators.joins import attach_lookup
from scorelens.operators.prepare import scores_long
from scorelens.operators.staging import broadcast_if_small
from scorelens.plans.common import exam_table, sittings, sql_clean
from scorelens.session import work_dir
from scorelens.sources.sinks import write_report
from scorelens.sources.tables import read_table

SCORES = [score_column(s) for s in SUBJECTS]

# Fewest students that must share a combination of labels for its release.
MIN_STUDENTS = 10


def _new_path(spark: SparkSession, name: str) -> str:
    return f"{work_dir(spark)}/{name}-{uuid.uuid4().hex}"


def open_data_release(spark: SparkSession, folder: str) -> DataFrame:
    """The exam results without ids, schools and times, for publication: the
    five cleaned labels and three scores of every sitting whose combination of
    labels at least MIN_STUDENTS students share.  Written as CSV with a header
    to a new folder of the shared working folder, and returned."""
    cleaned = [clean_label(c).alias(c) for c in LABELS]
    shared = (exam_table(spark, folder).select("student_id", *cleaned).distinct()
              .groupBy(*LABELS).count().where(F.col("count") >= MIN_STUDENTS))
    shared = broadcast_if_small(shared.select(F.struct(*LABELS).alias("released")))
    df = sittings(spark, folder, [*LABELS, *SCORES], clean=LABELS)
    # As structs, labels that are NULL on both sides are equal.
    out = df.join(shared, F.struct(*LABELS).eqNullSafe(F.col("released")), "left_semi").select(
        *LABELS, *SCORES)
    path = _new_path(spark, "open-data")
    write_report(out, path, "csv")
    return spark.read.schema(out.schema).option("header", True).csv(path)


OPEN_DATA_RELEASE_SQL = f"""
WITH s AS (SELECT DISTINCT sitting_id, student_id,
                  {', '.join(f'{sql_clean(c)} AS {c}' for c in LABELS)}, {', '.join(SCORES)}
           FROM exam_scores),
     k AS (SELECT {', '.join(LABELS)} FROM s GROUP BY ALL HAVING count(DISTINCT student_id) >= {MIN_STUDENTS})
SELECT {', '.join(f's.{c}' for c in LABELS)}, {', '.join(SCORES)}
FROM s JOIN k ON {' AND '.join(f's.{c} IS NOT DISTINCT FROM k.{c}' for c in LABELS)}
"""


def conversion_table(df: DataFrame) -> DataFrame:
    """(term, subject, score, equated): what each score of a term is worth on
    the scale of the subject's first term.

    Scores of two terms are worth the same when they have the same rank in
    their own terms: the share of scores below plus half the share of equal
    ones.  Between the first term's scores the value is interpolated.  All steps
    after the first count work on a row per term, subject and distinct score."""
    freq = (scores_long(df, ["term"]).where(F.col("score").isNotNull())
            .groupBy("term", "subject", "score").agg(F.count("*").alias("n")))
    group = Window.partitionBy("subject", "term")
    upto = F.sum("n").over(group.orderBy("score"))
    ranked = freq.select("subject", "term", "score", (
        (2 * upto - F.col("n")) / (2 * F.sum("n").over(group))).alias("rank"))
    base = ranked.groupBy("subject", "term").agg(
        F.sort_array(F.collect_list(F.struct("rank", "score"))).alias("points"))
    base = base.groupBy("subject").agg(F.min_by("points", "term").alias("points"))
    found = ranked.join(base, "subject").select(
        "*", F.get(F.filter("points", lambda p: p.rank >= F.col("rank")), F.lit(0)).alias("above"),
        F.try_element_at(F.filter("points", lambda p: p.rank <= F.col("rank")), F.lit(-1)).alias("below"))
    share = (F.col("rank") - F.col("below.rank")) / (F.col("above.rank") - F.col("below.rank"))
    equated = (F.when(F.col("above").isNull(), F.col("below.score"))
                .when(F.col("below").isNull() | (F.col("below.rank") == F.col("above.rank")),
                      F.col("above.score"))
                .otherwise(F.col("below.score") + share * (F.col("above.score") - F.col("below.score"))))
    return found.select("term", "subject", "score", equated.cast("double").alias("equated"))


def equated_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Each sitting's scores on the scale of the first exam window, so that
    easier and harder exams can be compared.  The conversion table is written
    to a new folder of the shared working folder and applied from there."""
    df = sittings(spark, folder, ["term", *SCORES])
    path = _new_path(spark, "score-conversion")
    write_report(conversion_table(df), path)
    conversion = spark.read.parquet(path)
    for s in SUBJECTS:
        own = conversion.where(F.col("subject") == s).select(
            "term", F.col("score").alias(score_column(s)), F.col("equated").alias(f"{s}_equated"))
        df = attach_lookup(df, own, ["term", score_column(s)])
    return df.select("sitting_id", "term", *[f"{s}_equated" for s in SUBJECTS])


EQUATED_SCORES_SQL = """
WITH s AS (SELECT DISTINCT sitting_id, term, math_score AS math, reading_score AS reading,
                  writing_score AS writing FROM exam_scores),
     l AS (UNPIVOT s ON math, reading, writing INTO NAME subject VALUE score),
     f AS (SELECT term, subject, score, count(*) AS n FROM l GROUP BY ALL),
     r AS (SELECT term, subject, score,
                  (2 * sum(n) OVER (PARTITION BY subject, term ORDER BY score) - n)
                  / (2 * sum(n) OVER (PARTITION BY subject, term)) AS rank FROM f),
     b AS (SELECT * FROM r QUALIFY term = min(term) OVER (PARTITION BY subject)),
     p AS (SELECT r.term, r.subject, r.score, r.rank,
                  max(b.score) FILTER (b.rank <= r.rank) AS x0, max(b.rank) FILTER (b.rank <= r.rank) AS r0,
                  min(b.score) FILTER (b.rank >= r.rank) AS x1, min(b.rank) FILTER (b.rank >= r.rank) AS r1
           FROM r JOIN b ON r.subject = b.subject GROUP BY ALL),
     e AS (SELECT term, subject, score,
                  CASE WHEN x0 IS NULL THEN x1 WHEN x1 IS NULL OR r0 = r1 THEN x0
                       ELSE x0 + (rank - r0) / (r1 - r0) * (x1 - x0) END::DOUBLE AS equated FROM p)
SELECT sitting_id, s.term, m.equated AS math_equated, r.equated AS reading_equated,
       w.equated AS writing_equated
FROM s LEFT JOIN e m ON m.subject = 'math' AND m.term = s.term AND m.score = s.math
       LEFT JOIN e r ON r.subject = 'reading' AND r.term = s.term AND r.score = s.reading
       LEFT JOIN e w ON w.subject = 'writing' AND w.term = s.term AND w.score = s.writing
"""


def _failing(df: DataFrame, columns: list[str], checks: dict[str, Column]) -> DataFrame:
    """(check_name, row) of each row for which a check isn't true, copies once."""
    names = F.array_compact(F.array(*[
        F.when(~F.coalesce(ok, F.lit(False)), F.lit(name)) for name, ok in checks.items()]))
    return df.select(F.explode(names).alias("check_name"),
                     F.to_json(F.struct(*columns)).alias("row")).distinct()


def _uncovered_schemes(bands: DataFrame) -> DataFrame:
    """(scheme, covered): whether each whole score lies in exactly one band."""
    first, last = F.greatest("lo", F.lit(SCORE_MIN)), F.least(F.col("hi") - 1, F.lit(SCORE_MAX))
    numbers = F.when(first <= last, F.sequence(first, last))
    per_number = (bands.distinct().select("scheme", F.explode_outer(numbers).alias("number"))
                  .groupBy("scheme", "number").agg(F.count("*").alias("n")))
    once = F.count_if(F.col("number").isNotNull() & (F.col("n") == 1))
    return per_number.groupBy("scheme").agg((once == SCORE_MAX - SCORE_MIN + 1).alias("covered"))


def audit_exam_data(spark: SparkSession, folder: str) -> DataFrame:
    """Check the exam tables against each other: per check, how many rows it
    covers and how many fail.  The failing rows are written, as JSON with the
    name of the check, to a new folder of the shared working folder.

    Rows are filtered before copies are dropped, so only failing rows are
    shuffled whole."""
    exams = exam_table(spark, folder)
    uploads, rosters, schools, bands = (read_table(spark, folder, t) for t in (
        "score_uploads", "program_rosters", "schools", "grade_bands"))
    known = schools.select(F.col("school_code").alias("known_code")).distinct()

    def with_known(df: DataFrame, code: Column) -> DataFrame:
        return attach_lookup(df.withColumn("known_code", code), known.withColumn("known", F.lit(True)),
                             "known_code")

    sat = exams.select("student_id").distinct().withColumn("sat", F.lit(True))
    in_range = [F.col(c).isNull() | F.col(c).between(SCORE_MIN, SCORE_MAX) for c in SCORES]
    schemes = bands.select("scheme").distinct().withColumn("has_bands", F.lit(True))
    failing = [
        _failing(with_known(exams, F.col("school_code")), exams.columns, {
            "sitting_school": F.col("known"),
            "sitting_scores": in_range[0] & in_range[1] & in_range[2],
            "sitting_loaded": F.col("loaded_at") >= F.col("sat_at")}),
        _failing(with_known(uploads, F.upper(trim_ascii(F.col("school_code")))), uploads.columns,
                 {"upload_school": F.col("known")}),
        _failing(with_known(rosters.distinct().join(sat, "student_id", "left"), F.col("school_code")),
                 rosters.columns, {"roster_student": F.col("sat"), "roster_school": F.col("known")}),
        _failing(schools.withColumn("scheme", F.coalesce("grade_scheme", F.lit("default")))
                 .join(schemes, "scheme", "left"), schools.columns, {"school_scheme": F.col("has_bands")}),
        _failing(_uncovered_schemes(bands), ["scheme"], {"scheme_bands": F.col("covered")}),
    ]
    path = _new_path(spark, "quarantine")
    write_report(reduce(DataFrame.unionByName, failing), path)
    failed = spark.read.parquet(path).groupBy("check_name").agg(F.count("*").alias("n_failed"))

    covered = None
    for rows, names in (
            (exams.select("sitting_id"), ["sitting_school", "sitting_scores", "sitting_loaded"]),
            (uploads.select("upload_id", "line_no"), ["upload_school"]),
            (rosters, ["roster_student", "roster_school"]),
            (schools, ["school_scheme"]), (bands.select("scheme"), ["scheme_bands"])):
        counted = rows.distinct().agg(F.count("*").alias("n_checked")).select(
            F.explode(F.array(*map(F.lit, names))).alias("check_name"), "n_checked")
        covered = counted if covered is None else covered.unionByName(counted)
    return covered.join(failed, "check_name", "left").select(
        "check_name", "n_checked", F.coalesce("n_failed", F.lit(0)).cast("long").alias("n_failed"))


AUDIT_EXAM_DATA_SQL = """
WITH e AS (SELECT DISTINCT * FROM exam_scores),
     u AS (SELECT DISTINCT upload_id, line_no,
                  upper(regexp_replace(school_code, '^[ \\t\\n\\r\\f\\v]+|[ \\t\\n\\r\\f\\v]+$', '', 'g')) AS code
           FROM score_uploads),
     r AS (SELECT DISTINCT * FROM program_rosters),
     c AS (SELECT DISTINCT * FROM schools),
     b AS (SELECT DISTINCT * FROM grade_bands),
     k AS (SELECT school_code FROM schools),
     checks AS (
       SELECT 'sitting_school' AS check_name, school_code IN (FROM k) AS ok FROM e
       UNION ALL SELECT 'sitting_scores', coalesce(math_score BETWEEN 0 AND 100, true)
         AND coalesce(reading_score BETWEEN 0 AND 100, true)
         AND coalesce(writing_score BETWEEN 0 AND 100, true) FROM e
       UNION ALL SELECT 'sitting_loaded', loaded_at >= sat_at FROM e
       UNION ALL SELECT 'upload_school', code IN (FROM k) FROM u
       UNION ALL SELECT 'roster_student', student_id IS NOT NULL
         AND student_id IN (SELECT student_id FROM e WHERE student_id IS NOT NULL) FROM r
       UNION ALL SELECT 'roster_school', school_code IN (FROM k) FROM r
       UNION ALL SELECT 'school_scheme', coalesce(grade_scheme, 'default') IN (SELECT scheme FROM b) FROM c
       UNION ALL SELECT 'scheme_bands', (SELECT bool_and(1 = (SELECT count(*) FROM b
           WHERE b.scheme = s.scheme AND lo <= n AND n < hi)) FROM range(0, 101) t(n))
         FROM (SELECT DISTINCT scheme FROM b) s)
SELECT check_name, count(*)::BIGINT AS n_checked, count(*) FILTER (ok IS NOT TRUE)::BIGINT AS n_failed
FROM checks GROUP BY check_name
"""
