"""Reports that combine sittings with support-program rosters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorelens.operators import cohorts, joins
from scorelens.operators.prepare import composite_score
from scorelens.operators.sequences import as_of_join
from scorelens.plans.common import exam_table, sittings
from scorelens.sources.tables import read_table

SCORES = ["math_score", "reading_score", "writing_score"]


def _roster(spark: SparkSession, folder: str, program: str) -> DataFrame:
    return read_table(spark, folder, "program_rosters").where(F.col("program") == program)


def filter_by_roster(spark: SparkSession, folder: str) -> DataFrame:
    """Sittings of students enrolled in the tutoring program."""
    df = sittings(spark, folder, ["student_id", "term", *SCORES])
    return joins.filter_by_roster(df, _roster(spark, folder, "tutoring"), "student_id", True)


FILTER_BY_ROSTER_SQL = """
SELECT DISTINCT sitting_id, student_id, term, math_score, reading_score, writing_score
FROM exam_scores e
WHERE EXISTS (SELECT 1 FROM program_rosters r
              WHERE r.program = 'tutoring' AND r.student_id = e.student_id)
"""


def exclude_roster(spark: SparkSession, folder: str) -> DataFrame:
    """Sittings of students not enrolled in the tutoring program."""
    df = sittings(spark, folder, ["student_id", "term", *SCORES])
    return joins.filter_by_roster(df, _roster(spark, folder, "tutoring"), "student_id", False)


EXCLUDE_ROSTER_SQL = """
SELECT DISTINCT sitting_id, student_id, term, math_score, reading_score, writing_score
FROM exam_scores e
WHERE NOT EXISTS (SELECT 1 FROM program_rosters r
                  WHERE r.program = 'tutoring' AND r.student_id = e.student_id)
"""


def roster_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Per program: enrolled students and the share with at least one
    sitting."""
    enrolled = (read_table(spark, folder, "program_rosters")
                .where(F.col("student_id").isNotNull())
                .select("program", "student_id").distinct())
    sat = exam_table(spark, folder).select("student_id").distinct().withColumn(
        "_sat", F.lit(True))
    joined = enrolled.join(sat, "student_id", "left")
    out = joined.groupBy("program").agg(
        F.count("*").alias("n_students"), F.count("_sat").alias("n_with_sitting"))
    programs = read_table(spark, folder, "program_rosters").select("program").distinct()
    out = programs.join(out, "program", "left").select(
        "program", F.coalesce("n_students", F.lit(0)).alias("n_students"),
        F.coalesce("n_with_sitting", F.lit(0)).alias("n_with_sitting"))
    return out.withColumn("coverage", F.try_divide(F.col("n_with_sitting").cast("double"),
                                                   F.col("n_students")))


ROSTER_COVERAGE_SQL = """
WITH e AS (SELECT DISTINCT program, student_id FROM program_rosters WHERE student_id IS NOT NULL),
     s AS (SELECT DISTINCT student_id FROM exam_scores),
     p AS (SELECT DISTINCT program FROM program_rosters),
     g AS (SELECT e.program, count(*) AS n, count(s.student_id) AS w
           FROM e LEFT JOIN s USING (student_id) GROUP BY e.program)
SELECT p.program, coalesce(g.n, 0)::BIGINT AS n_students, coalesce(g.w, 0)::BIGINT AS n_with_sitting,
       g.w / nullif(g.n, 0)::DOUBLE AS coverage
FROM p LEFT JOIN g USING (program)
"""


def _high_math(spark: SparkSession, folder: str) -> DataFrame:
    return exam_table(spark, folder).where(F.col("math_score") >= 90).select(
        "student_id").distinct()


def _scholarship(spark: SparkSession, folder: str) -> DataFrame:
    return _roster(spark, folder, "scholarship").where(
        F.col("student_id").isNotNull()).select("student_id").distinct()


def cohort_union(spark: SparkSession, folder: str) -> DataFrame:
    """Students who are high math scorers, scholarship enrollees, or both."""
    return cohorts.membership(_high_math(spark, folder), _scholarship(spark, folder),
                              "student_id")


COHORT_UNION_SQL = """
WITH a AS (SELECT DISTINCT student_id FROM exam_scores WHERE math_score >= 90),
     b AS (SELECT DISTINCT student_id FROM program_rosters
           WHERE program = 'scholarship' AND student_id IS NOT NULL)
SELECT coalesce(a.student_id, b.student_id) AS student_id, a.student_id IS NOT NULL AS in_a,
       b.student_id IS NOT NULL AS in_b
FROM a FULL OUTER JOIN b ON a.student_id = b.student_id
"""


def cohort_intersect(spark: SparkSession, folder: str) -> DataFrame:
    """Students who are both high math scorers and scholarship enrollees."""
    return cohorts.combine_cohorts(_high_math(spark, folder), _scholarship(spark, folder),
                                   "intersect")


COHORT_INTERSECT_SQL = """
SELECT student_id FROM exam_scores WHERE math_score >= 90
INTERSECT
SELECT student_id FROM program_rosters WHERE program = 'scholarship' AND student_id IS NOT NULL
"""


def cohort_except(spark: SparkSession, folder: str) -> DataFrame:
    """High math scorers who are not scholarship enrollees."""
    return cohorts.combine_cohorts(_high_math(spark, folder), _scholarship(spark, folder),
                                   "except")


COHORT_EXCEPT_SQL = """
SELECT student_id FROM exam_scores WHERE math_score >= 90
EXCEPT
SELECT student_id FROM program_rosters WHERE program = 'scholarship' AND student_id IS NOT NULL
"""


def program_effect(spark: SparkSession, folder: str) -> DataFrame:
    """Per program, enrolled students' mean sitting average before and after
    their first enrolment.  Descriptive only.

    First enrolment is one aggregate per (program, student); sittings are
    reduced to (student, day, average) before the join on student."""
    first = (read_table(spark, folder, "program_rosters")
             .where(F.col("student_id").isNotNull())
             .groupBy("program", "student_id").agg(F.min("enrolled_on").alias("enrolled")))
    df = composite_score(sittings(spark, folder, ["student_id", "sat_at", *SCORES])).where(
        F.col("average").isNotNull()).select(
        "student_id", F.to_date("sat_at").alias("sat_day"), "average")
    joined = df.join(first, "student_id", "inner")
    before = F.col("sat_day") < F.col("enrolled")
    out = joined.groupBy("program").agg(
        F.count(F.when(before, True)).alias("n_before"),
        F.avg(F.when(before, F.col("average"))).alias("mean_before"),
        F.count(F.when(~before, True)).alias("n_after"),
        F.avg(F.when(~before, F.col("average"))).alias("mean_after"))
    programs = read_table(spark, folder, "program_rosters").select("program").distinct()
    out = programs.join(out, "program", "left").select(
        "program", F.coalesce("n_before", F.lit(0)).alias("n_before"), "mean_before",
        F.coalesce("n_after", F.lit(0)).alias("n_after"), "mean_after")
    return out.withColumn("diff", F.col("mean_after") - F.col("mean_before"))


PROGRAM_EFFECT_SQL = """
WITH f AS (SELECT program, student_id, min(enrolled_on) AS enrolled FROM program_rosters
           WHERE student_id IS NOT NULL GROUP BY ALL),
     s AS (SELECT DISTINCT sitting_id, student_id, sat_at, math_score, reading_score,
                  writing_score FROM exam_scores),
     a AS (SELECT student_id, sat_at::DATE AS d,
                  (math_score::BIGINT + reading_score + writing_score) / 3.0::DOUBLE AS average
           FROM s WHERE math_score IS NOT NULL AND reading_score IS NOT NULL
             AND writing_score IS NOT NULL),
     j AS (SELECT f.program, a.d < f.enrolled AS before, a.average FROM a JOIN f USING (student_id)),
     g AS (SELECT program, count(CASE WHEN before THEN 1 END)::BIGINT AS n_before,
                  avg(CASE WHEN before THEN average END)::DOUBLE AS mean_before,
                  count(CASE WHEN NOT before THEN 1 END)::BIGINT AS n_after,
                  avg(CASE WHEN NOT before THEN average END)::DOUBLE AS mean_after
           FROM j GROUP BY program),
     p AS (SELECT DISTINCT program FROM program_rosters)
SELECT p.program, coalesce(n_before, 0)::BIGINT AS n_before, mean_before,
       coalesce(n_after, 0)::BIGINT AS n_after, mean_after, mean_after - mean_before AS diff
FROM p LEFT JOIN g USING (program)
"""


def roster_status_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per program and enrolment status: distinct enrolled students, how
    many of them have a complete sitting, and the mean sitting average over
    those students' complete sittings.

    Sittings are reduced to one row per student (sum and count of averages)
    before meeting the roster, so the join carries one row per student
    rather than every sitting, and a student with many sittings weighs
    nothing extra on the shuffle."""
    enrolled = (read_table(spark, folder, "program_rosters")
                .where(F.col("student_id").isNotNull())
                .select("program", "status", "student_id").distinct())
    per_student = (composite_score(sittings(spark, folder, ["student_id", *SCORES]))
                   .where(F.col("average").isNotNull())
                   .groupBy("student_id").agg(F.sum("average").alias("_sum"),
                                              F.count("*").alias("_n")))
    joined = enrolled.join(per_student, "student_id", "left")
    return joined.groupBy("program", "status").agg(
        F.count("*").alias("n_students"),
        F.count("_n").alias("n_with_sitting"),
        F.try_divide(F.sum("_sum"), F.sum("_n")).alias("mean_average"))


ROSTER_STATUS_SUMMARY_SQL = """
WITH e AS (SELECT DISTINCT program, status, student_id FROM program_rosters
           WHERE student_id IS NOT NULL),
     s AS (SELECT DISTINCT sitting_id, student_id, math_score, reading_score, writing_score
           FROM exam_scores),
     a AS (SELECT student_id,
                  (math_score::BIGINT + reading_score + writing_score) / 3.0::DOUBLE AS average
           FROM s WHERE math_score IS NOT NULL AND reading_score IS NOT NULL
             AND writing_score IS NOT NULL),
     p AS (SELECT student_id, sum(average) AS t, count(*) AS n FROM a GROUP BY student_id)
SELECT e.program, e.status, count(*)::BIGINT AS n_students, count(p.n)::BIGINT AS n_with_sitting,
       sum(p.t) / sum(p.n) AS mean_average
FROM e LEFT JOIN p USING (student_id)
GROUP BY e.program, e.status
"""


def programs_at_sitting(spark: SparkSession, folder: str) -> DataFrame:
    """For every sitting, the support programs that the student had joined by
    that day, with the latest enrolment and its status; one row with NULLs if
    there is none.

    A student's first enrolment in each program decides which programs count,
    and an as-of join finds the enrolment in force, so no sitting is paired with
    enrolments that don't apply to it."""
    roster = read_table(spark, folder, "program_rosters").where("student_id is not null").select(
        "program", "student_id", "enrolled_on", "status")
    joined = roster.groupBy(F.col("student_id").alias("_student"), "program").agg(
        F.min("enrolled_on").alias("_since"))
    sat = sittings(spark, folder, ["student_id", "sat_at"]).withColumn("_day", F.to_date("sat_at"))
    rows = sat.join(joined, (F.col("student_id") == F.col("_student")) & (F.col("_since") <= F.col("_day")), "left")
    found = as_of_join(rows.select("sitting_id", "program", "student_id", "sat_at", "_day"), roster,
                       ["student_id", "program"], "_day", "enrolled_on", ["enrolled_on", "status"])
    return found.select("sitting_id", "program", "student_id", "sat_at", "enrolled_on", "status",
                        F.date_diff("_day", "enrolled_on").alias("days_since"))


PROGRAMS_AT_SITTING_SQL = """
WITH s AS (SELECT DISTINCT sitting_id, student_id, sat_at FROM exam_scores),
     e AS (SELECT s.sitting_id, r.program, r.enrolled_on, r.status
           FROM s JOIN program_rosters r ON r.student_id = s.student_id AND r.enrolled_on <= s.sat_at::DATE
           QUALIFY row_number() OVER (PARTITION BY s.sitting_id, r.program
                                      ORDER BY r.enrolled_on DESC, r.status DESC) = 1)
SELECT s.sitting_id, program, student_id, sat_at, enrolled_on, status,
       (s.sat_at::DATE - enrolled_on)::INT AS days_since
FROM s LEFT JOIN e ON s.sitting_id = e.sitting_id
"""
