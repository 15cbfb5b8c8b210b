"""Per-student histories: progress between sittings, latest sitting,
students at risk and grade transitions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scorelens.operators.joins import assign_grades, attach_lookup
from scorelens.operators.prepare import composite_score, scores_long, sitting_fails
from scorelens.operators.ranking import top_k
from scorelens.operators.sequences import previous_in_sequence, sequence_context
from scorelens.plans.common import exam_table, sittings, sql_clean
from scorelens.sources.tables import read_table

SCORES = ["math_score", "reading_score", "writing_score"]


def _students(spark: SparkSession, folder: str) -> DataFrame:
    """The student of every stored row, from a single column."""
    return exam_table(spark, folder).select("student_id")


def student_progress(spark: SparkSession, folder: str) -> DataFrame:
    """For each sitting, the change in the student's average score since the
    student's previous sitting (ordered by sat_at, then sitting_id).  The
    predecessor is found without holding a student's whole history in one
    task, so a student with an outsized number of sittings does not stall
    the job."""
    df = composite_score(sittings(spark, folder, ["student_id", "sat_at", *SCORES])).select(
        "sitting_id", "student_id", "sat_at", "average")
    out = previous_in_sequence(df, "student_id", ["sat_at", "sitting_id"],
                               ["sitting_id", "average"], counted=_students(spark, folder))
    return out.select("sitting_id", "student_id", "sat_at", "average", "prev_sitting_id",
                      (F.col("average") - F.col("prev_average")).alias("change"))


STUDENT_PROGRESS_SQL = """
WITH s AS (SELECT DISTINCT sitting_id, student_id, sat_at, math_score, reading_score,
                  writing_score FROM exam_scores),
     a AS (SELECT sitting_id, student_id, sat_at,
                  (math_score::BIGINT + reading_score + writing_score) / 3.0::DOUBLE AS average
           FROM s)
SELECT sitting_id, student_id, sat_at, average,
       lag(sitting_id) OVER w AS prev_sitting_id, average - lag(average) OVER w AS change
FROM a WINDOW w AS (PARTITION BY student_id ORDER BY sat_at, sitting_id)
"""


def latest_sitting_per_student(spark: SparkSession, folder: str) -> DataFrame:
    """Each student's most recent sitting (latest sat_at, then larger
    sitting_id) with its scores, and the student's number of sittings.

    A single aggregation per student: max_by keeps one candidate per task
    and student before the shuffle."""
    df = sittings(spark, folder, ["student_id", "term", "sat_at", *SCORES])
    latest = F.max_by(F.struct("sitting_id", "term", "sat_at", *SCORES),
                      F.struct("sat_at", "sitting_id"))
    out = df.groupBy("student_id").agg(latest.alias("_l"), F.count("*").alias("n_sittings"))
    return out.select("student_id", "_l.sitting_id", "_l.term", "_l.sat_at",
                      *[f"_l.{c}" for c in SCORES], "n_sittings")


LATEST_SITTING_PER_STUDENT_SQL = """
WITH s AS (SELECT DISTINCT * FROM exam_scores),
     r AS (SELECT *, row_number() OVER (PARTITION BY student_id
                                        ORDER BY sat_at DESC, sitting_id DESC) AS k,
                  count(*) OVER (PARTITION BY student_id) AS n FROM s)
SELECT student_id, sitting_id, term, sat_at, math_score, reading_score, writing_score,
       n::BIGINT AS n_sittings
FROM r WHERE k = 1
"""


def at_risk_students(spark: SparkSession, folder: str) -> DataFrame:
    """Students whose two most recent sittings both failed a subject."""
    df = sittings(spark, folder, ["student_id", "sat_at", *SCORES]).withColumn(
        "fails", sitting_fails())
    counts = df.groupBy("student_id").agg(F.count("*").alias("n_sittings"))
    last_two = top_k(df, [F.col("sat_at").desc(), F.col("sitting_id").desc()], 2,
                     by=["student_id"], position="k")
    pairs = last_two.groupBy("student_id").agg(
        F.max(F.when(F.col("k") == 1, F.col("sitting_id"))).alias("last_sitting_id"),
        F.max(F.when(F.col("k") == 2, F.col("sitting_id"))).alias("prev_sitting_id"),
        F.count("*").alias("_n"), F.bool_and("fails").alias("_both_fail"))
    risky = pairs.where((F.col("_n") == 2) & F.col("_both_fail"))
    return risky.join(counts, "student_id").select(
        "student_id", "last_sitting_id", "prev_sitting_id", "n_sittings")


AT_RISK_STUDENTS_SQL = """
WITH s AS (SELECT DISTINCT sitting_id, student_id, sat_at, math_score, reading_score,
                  writing_score FROM exam_scores),
     f AS (SELECT *, coalesce(math_score < 60, false) OR coalesce(reading_score < 60, false)
                     OR coalesce(writing_score < 60, false) AS fails,
                  row_number() OVER (PARTITION BY student_id ORDER BY sat_at DESC, sitting_id DESC) AS k,
                  count(*) OVER (PARTITION BY student_id) AS n
           FROM s)
SELECT a.student_id, a.sitting_id AS last_sitting_id, b.sitting_id AS prev_sitting_id,
       a.n::BIGINT AS n_sittings
FROM f a JOIN f b ON a.student_id = b.student_id AND a.k = 1 AND b.k = 2
WHERE a.fails AND b.fails
"""


def grade_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """How students' math grades (default bands) move between consecutive
    sittings: per (from_grade, to_grade), the number of consecutive sitting
    pairs of a student with both math scores present, and its share of the
    pairs leaving from_grade.

    The previous sitting comes from the skew-safe sequence operator; grades
    come from the band list broadcast after a size check."""
    df = sittings(spark, folder, ["student_id", "sat_at", "math_score"])
    pairs = previous_in_sequence(df, "student_id", ["sat_at", "sitting_id"], ["math_score"],
                                 counted=_students(spark, folder))
    pairs = pairs.where(F.col("math_score").isNotNull() & F.col("prev_math_score").isNotNull())
    bands = read_table(spark, folder, "grade_bands").where(F.col("scheme") == "default")
    graded = assign_grades(
        pairs.select(F.col("prev_math_score").alias("from_score"),
                     F.col("math_score").alias("to_score")),
        bands, ["from", "to"])
    counts = graded.groupBy(F.col("from_grade"), F.col("to_grade")).agg(
        F.count("*").alias("n_pairs"))
    share = F.col("n_pairs") / F.sum("n_pairs").over(Window.partitionBy("from_grade"))
    return counts.withColumn("share", share)


GRADE_TRANSITIONS_SQL = """
WITH s AS (SELECT DISTINCT sitting_id, student_id, sat_at, math_score FROM exam_scores),
     p AS (SELECT math_score AS to_score,
                  lag(math_score) OVER (PARTITION BY student_id ORDER BY sat_at, sitting_id)
                    AS from_score
           FROM s),
     b AS (SELECT * FROM grade_bands WHERE scheme = 'default'),
     g AS (SELECT (SELECT grade FROM b WHERE from_score >= lo AND from_score < hi) AS from_grade,
                  (SELECT grade FROM b WHERE to_score >= lo AND to_score < hi) AS to_grade
           FROM p WHERE from_score IS NOT NULL AND to_score IS NOT NULL),
     c AS (SELECT from_grade, to_grade, count(*)::BIGINT AS n_pairs FROM g GROUP BY ALL)
SELECT from_grade, to_grade, n_pairs,
       n_pairs / sum(n_pairs) OVER (PARTITION BY from_grade) AS share
FROM c
"""


def repeat_sitter_gain(spark: SparkSession, folder: str) -> DataFrame:
    """Does sitting again pay off?  For sittings with a previous sitting by
    the same student and both averages present, the mean change in average
    score since that previous sitting, by how many sittings came before
    (1, 2, or 3 and more).  Positions and predecessors come from the
    skew-safe sequence operator."""
    df = composite_score(sittings(spark, folder, ["student_id", "sat_at", *SCORES])).select(
        "sitting_id", "student_id", "sat_at", "average")
    seq = sequence_context(df, "student_id", ["sat_at", "sitting_id"], ["average"],
                           position="seq_no", counted=_students(spark, folder))
    pairs = seq.where(F.col("average").isNotNull() & F.col("prev_average").isNotNull())
    bucket = (F.when(F.col("seq_no") >= 4, F.lit("3+"))
               .otherwise((F.col("seq_no") - 1).cast("string")))
    return pairs.groupBy(bucket.alias("previous_sittings")).agg(
        F.count("*").alias("n_pairs"),
        F.avg(F.col("average") - F.col("prev_average")).alias("mean_change"))


REPEAT_SITTER_GAIN_SQL = """
WITH s AS (SELECT DISTINCT sitting_id, student_id, sat_at, math_score, reading_score,
                  writing_score FROM exam_scores),
     a AS (SELECT student_id, sat_at, sitting_id,
                  (math_score::BIGINT + reading_score + writing_score) / 3.0::DOUBLE AS average
           FROM s),
     q AS (SELECT average, lag(average) OVER w AS prev_average, row_number() OVER w AS seq_no
           FROM a WINDOW w AS (PARTITION BY student_id ORDER BY sat_at, sitting_id))
SELECT CASE WHEN seq_no >= 4 THEN '3+' ELSE (seq_no - 1)::VARCHAR END AS previous_sittings,
       count(*)::BIGINT AS n_pairs, avg(average - prev_average)::DOUBLE AS mean_change
FROM q WHERE average IS NOT NULL AND prev_average IS NOT NULL
GROUP BY 1
"""


def school_value_added(spark: SparkSession, folder: str) -> DataFrame:
    """Per school: the mean change in students' average score from their
    previous sitting (anywhere) to a sitting at this school, the number of
    such pairs, and the school's mean change minus the network-wide mean
    change.  Descriptive only.  Pairs come from the skew-safe sequence
    operator; the network mean enters as a scalar subquery."""
    df = composite_score(sittings(spark, folder, ["student_id", "school_code", "sat_at",
                                                  *SCORES])).select(
        "sitting_id", "student_id", "school_code", "sat_at", "average")
    seq = previous_in_sequence(df, "student_id", ["sat_at", "sitting_id"], ["average"],
                               counted=_students(spark, folder))
    pairs = seq.where(F.col("average").isNotNull() & F.col("prev_average").isNotNull()).select(
        "school_code", (F.col("average") - F.col("prev_average")).alias("change"))
    network = pairs.select(F.avg("change")).scalar()
    per_school = pairs.groupBy("school_code").agg(F.count("*").alias("n_pairs"),
                                                  F.avg("change").alias("mean_change"))
    return per_school.withColumn("vs_network", F.col("mean_change") - network)


SCHOOL_VALUE_ADDED_SQL = """
WITH s AS (SELECT DISTINCT sitting_id, student_id, school_code, sat_at, math_score,
                  reading_score, writing_score FROM exam_scores),
     a AS (SELECT *, (math_score::BIGINT + reading_score + writing_score) / 3.0::DOUBLE AS average
           FROM s),
     q AS (SELECT school_code, average,
                  lag(average) OVER (PARTITION BY student_id ORDER BY sat_at, sitting_id) AS prev
           FROM a),
     p AS (SELECT school_code, average - prev AS change FROM q
           WHERE average IS NOT NULL AND prev IS NOT NULL)
SELECT school_code, count(*)::BIGINT AS n_pairs, avg(change)::DOUBLE AS mean_change,
       avg(change) - (SELECT avg(change) FROM p) AS vs_network
FROM p GROUP BY school_code
"""


def cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Per term and student group: how many of the term's students sit again
    in the next exam window.

    A student counts once a term, in the group of the latest sitting in it.
    Sittings are first reduced to a row per student and term, so the window
    over a student holds no more rows than there are terms."""
    df = sittings(spark, folder, ["student_id", "term", "sat_at", "student_group"],
                  clean=["student_group"])
    members = df.groupBy("student_id", "term").agg(
        F.max_by("student_group", F.struct("sat_at", "sitting_id")).alias("student_group"))
    again = F.lead("term").over(Window.partitionBy("student_id").orderBy("term"))
    terms = exam_table(spark, folder).select("term").distinct().select(
        "term", F.lead("term").over(Window.orderBy("term")).alias("next_term"))
    counts = (attach_lookup(members.withColumn("again", again), terms, "term", materialize=True)
              .groupBy("term", "student_group", "next_term")
              .agg(F.count("*").alias("n_students"),
                   F.count_if(F.col("again") == F.col("next_term")).alias("n_seen_again")))
    retained = F.when(F.col("next_term").isNotNull(), F.col("n_seen_again"))
    return counts.select("term", "student_group", "next_term", "n_students",
                         retained.alias("n_retained"),
                         (retained / F.col("n_students")).alias("retention"))


COHORT_RETENTION_SQL = f"""
WITH s AS (SELECT DISTINCT sitting_id, student_id, term, sat_at,
                  {sql_clean('student_group')} AS student_group FROM exam_scores),
     m AS (SELECT student_id, term, student_group FROM s
           QUALIFY row_number() OVER (PARTITION BY student_id, term
                                      ORDER BY sat_at DESC, sitting_id DESC) = 1),
     t AS (SELECT term, lead(term) OVER (ORDER BY term) AS next_term
           FROM (SELECT DISTINCT term FROM s))
SELECT m.term, m.student_group, next_term, count(*)::BIGINT AS n_students,
       CASE WHEN next_term IS NOT NULL THEN count(n.student_id)::BIGINT END AS n_retained,
       CASE WHEN next_term IS NOT NULL THEN count(n.student_id) / count(*) END AS retention
FROM m JOIN t ON m.term = t.term
LEFT JOIN m n ON n.student_id = m.student_id AND n.term = next_term
GROUP BY m.term, m.student_group, next_term
"""


def growth_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """How a student's progress compares with that of the students who started
    from the same score: per sitting and subject, the percentile of the score
    among the sittings of the term with the same previous score.

    Percentiles are worked out on a row per term, subject, previous score and
    score, so a common starting score costs no more than a rare one."""
    def long(rows: DataFrame, columns: list[str]) -> DataFrame:
        return scores_long(rows, columns).where("score is not null").withColumn(
            "_who", F.struct("student_id", "subject"))

    rows = long(sittings(spark, folder, ["student_id", "term", "sat_at", *SCORES]),
                ["sitting_id", "student_id", "term", "sat_at"])
    counted = long(exam_table(spark, folder).select("student_id", *SCORES), ["student_id"])
    pairs = previous_in_sequence(rows, "_who", ["sat_at", "sitting_id"], ["score"], counted=counted)
    pairs = pairs.where("prev_score is not null")
    start = ["term", "subject", "prev_score"]
    counts = pairs.groupBy(*start, "score").agg(F.count("*").alias("_n"))
    group = Window.partitionBy(*start)
    upto = F.sum("_n").over(group.orderBy("score"))
    ranks = counts.withColumns({"n_peers": F.sum("_n").over(group), "_upto": upto}).select(
        *start, "score", "n_peers", (50.0 * (2 * F.col("_upto") - F.col("_n")) / F.col("n_peers")).alias("growth_percentile"))
    return attach_lookup(pairs, ranks, [*start, "score"], materialize=True).select(
        "sitting_id", "subject", "student_id", "term", F.col("prev_score").alias("previous_score"), "score",
        "n_peers", "growth_percentile")


GROWTH_PERCENTILES_SQL = """
WITH s AS (SELECT DISTINCT sitting_id, student_id, term, sat_at, math_score AS math, reading_score AS reading,
                  writing_score AS writing FROM exam_scores),
     l AS (UNPIVOT s ON math, reading, writing INTO NAME subject VALUE score),
     p AS (SELECT *, lag(score) OVER (PARTITION BY student_id, subject ORDER BY sat_at, sitting_id) AS previous_score
           FROM l)
SELECT sitting_id, subject, student_id, term, previous_score, score, count(*) OVER g AS n_peers,
       100 * ((rank() OVER o - 1) + count(*) OVER e / 2) / count(*) OVER g AS growth_percentile
FROM p WHERE previous_score IS NOT NULL
WINDOW g AS (PARTITION BY term, subject, previous_score),
       o AS (PARTITION BY term, subject, previous_score ORDER BY score),
       e AS (PARTITION BY term, subject, previous_score, score)
"""
