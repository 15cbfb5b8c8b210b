"""Per-sitting reports: cleaned and derived columns, grades, school details,
group comparisons and load-quality listings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scorelens.functions.labels import LABELS, clean_label
from scorelens.functions.scores import SUBJECTS
from scorelens.operators import joins
from scorelens.operators.prepare import (
    composite_score as _composite, one_per_sitting, pass_fail as _pass_fail,
    scores_long as _scores_long,
)
from scorelens.operators.staging import broadcast_if_small, stage
from scorelens.plans.common import exam_table, sittings, sql_clean
from scorelens.sources.tables import SCHEMAS, read_table

SCORES = ["math_score", "reading_score", "writing_score"]
EXAM_COLUMNS = SCHEMAS["exam_scores"].fieldNames()


def composite_score(spark: SparkSession, folder: str) -> DataFrame:
    """Total, equal-weight average, best and worst score of each sitting."""
    df = sittings(spark, folder, SCORES)
    return _composite(df).select("sitting_id", "total", "average", "best", "worst")


COMPOSITE_SCORE_SQL = """
WITH s AS (SELECT DISTINCT sitting_id, math_score, reading_score, writing_score FROM exam_scores)
SELECT sitting_id, (math_score::BIGINT + reading_score + writing_score) AS total,
       (math_score::BIGINT + reading_score + writing_score) / 3.0::DOUBLE AS average,
       greatest(math_score, reading_score, writing_score) AS best,
       least(math_score, reading_score, writing_score) AS worst
FROM s
"""


def pass_fail(spark: SparkSession, folder: str) -> DataFrame:
    """Per-subject pass flags at mark 60 and whether the sitting passed all."""
    df = sittings(spark, folder, SCORES)
    return _pass_fail(df).select("sitting_id", "math_pass", "reading_pass",
                                 "writing_pass", "passed_all")


PASS_FAIL_SQL = """
WITH s AS (SELECT DISTINCT sitting_id, math_score, reading_score, writing_score FROM exam_scores)
SELECT sitting_id, math_score >= 60 AS math_pass, reading_score >= 60 AS reading_pass,
       writing_score >= 60 AS writing_pass,
       (math_score >= 60) AND (reading_score >= 60) AND (writing_score >= 60) AS passed_all
FROM s
"""


def scores_long(spark: SparkSession, folder: str) -> DataFrame:
    """One row per sitting and subject, missing scores kept as NULL."""
    df = sittings(spark, folder, ["student_id", "term", *SCORES])
    return _scores_long(df, ["sitting_id", "student_id", "term"]).select(
        "sitting_id", "subject", "student_id", "term", "score")


SCORES_LONG_SQL = """
WITH s AS (SELECT DISTINCT sitting_id, student_id, term, math_score, reading_score,
                  writing_score FROM exam_scores)
SELECT sitting_id, 'math' AS subject, student_id, term, math_score AS score FROM s
UNION ALL SELECT sitting_id, 'reading', student_id, term, reading_score FROM s
UNION ALL SELECT sitting_id, 'writing', student_id, term, writing_score FROM s
"""


def normalize_labels(spark: SparkSession, folder: str) -> DataFrame:
    """The five categorical labels of each sitting, cleaned."""
    return sittings(spark, folder, list(LABELS), clean=list(LABELS))


NORMALIZE_LABELS_SQL = f"""
SELECT DISTINCT sitting_id, {', '.join(f"{sql_clean(c)} AS {c}" for c in LABELS)}
FROM exam_scores
"""


def dedupe_exam_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The stored exam scores without re-delivered copies: one row per
    sitting, every column as stored."""
    return one_per_sitting(exam_table(spark, folder))


DEDUPE_EXAM_SCORES_SQL = "SELECT DISTINCT * FROM exam_scores"


def select_students(spark: SparkSession, folder: str) -> DataFrame:
    """High scorers in math and reading who completed test preparation, in
    schools whose code starts with SC.  The score and school predicates are
    pushed into the Parquet scan."""
    df = exam_table(spark, folder).where(
        (F.col("math_score") >= 90)
        & F.col("reading_score").between(80, 100)
        & F.col("school_code").startswith("SC")
        & (clean_label("test_prep") == "completed"))
    return one_per_sitting(df.select("sitting_id", "student_id", "school_code", "term", *SCORES))


SELECT_STUDENTS_SQL = f"""
SELECT DISTINCT sitting_id, student_id, school_code, term, math_score, reading_score,
       writing_score
FROM exam_scores
WHERE math_score >= 90 AND reading_score BETWEEN 80 AND 100 AND school_code LIKE 'SC%'
  AND {sql_clean('test_prep')} = 'completed'
"""


def late_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    """Sittings loaded more than 30 whole days after they were sat."""
    micros = F.timestamp_diff("MICROSECOND", F.col("sat_at"), F.col("loaded_at"))
    delay = F.floor(micros / F.lit(86_400_000_000)).cast("int")
    df = exam_table(spark, folder).select(
        "sitting_id", "school_code", "term", "sat_at", "loaded_at", delay.alias("delay_days"))
    return one_per_sitting(df.where(F.col("delay_days") > 30))


LATE_ARRIVALS_SQL = """
WITH s AS (SELECT DISTINCT sitting_id, school_code, term, sat_at, loaded_at FROM exam_scores)
SELECT *, floor((epoch_us(loaded_at) - epoch_us(sat_at)) / 86400000000)::INT AS delay_days
FROM s WHERE floor((epoch_us(loaded_at) - epoch_us(sat_at)) / 86400000000) > 30
"""


def duplicate_sittings(spark: SparkSession, folder: str) -> DataFrame:
    """Sittings stored more than once, with their number of copies."""
    df = exam_table(spark, folder).groupBy("sitting_id", "school_code").agg(
        F.count("*").alias("n_copies"))
    return df.where(F.col("n_copies") >= 2)


DUPLICATE_SITTINGS_SQL = """
SELECT sitting_id, max(school_code) AS school_code, count(*)::BIGINT AS n_copies
FROM exam_scores GROUP BY sitting_id HAVING count(*) >= 2
"""


def standardized_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Each sitting's scores as z-scores against its term's mean and sample
    deviation per subject.

    The per-term statistics are one aggregate (a row per term), broadcast
    back to the sittings after a size check."""
    df = stage(sittings(spark, folder, ["term", *SCORES]))
    stats = df.groupBy("term").agg(
        *[F.avg(f"{s}_score").alias(f"_m_{s}") for s in SUBJECTS],
        *[joins.deviation(f"{s}_score").alias(f"_d_{s}") for s in SUBJECTS])
    stats = broadcast_if_small(stats.withColumnRenamed("term", "_term"))
    out = df.join(stats, df["term"].eqNullSafe(stats["_term"]), "left")
    z = {f"{s}_z": F.when(F.col(f"_d_{s}") != 0,
                          (F.col(f"{s}_score") - F.col(f"_m_{s}")) / F.col(f"_d_{s}"))
         for s in SUBJECTS}
    return out.select("sitting_id", "term", *[v.alias(k) for k, v in z.items()])


STANDARDIZED_SCORES_SQL = """
WITH s AS (SELECT DISTINCT sitting_id, term, math_score, reading_score, writing_score
           FROM exam_scores),
     t AS (SELECT term, avg(math_score) AS mm, stddev_samp(math_score) AS dm,
                  avg(reading_score) AS mr, stddev_samp(reading_score) AS dr,
                  avg(writing_score) AS mw, stddev_samp(writing_score) AS dw
           FROM s GROUP BY term)
SELECT sitting_id, s.term, (math_score - mm) / nullif(dm, 0) AS math_z,
       (reading_score - mr) / nullif(dr, 0) AS reading_z,
       (writing_score - mw) / nullif(dw, 0) AS writing_z
FROM s JOIN t ON s.term IS NOT DISTINCT FROM t.term
"""


def compare_to_group(spark: SparkSession, folder: str) -> DataFrame:
    """Each sitting's math score against the mean and spread of its student
    group."""
    df = stage(sittings(spark, folder, ["student_group", "math_score"], clean=["student_group"]))
    return joins.compare_to_group(df, "math_score", by=["student_group"]).select(
        "sitting_id", "student_group", "math_score", "group_mean", "delta", "z_score")


COMPARE_TO_GROUP_SQL = f"""
WITH s AS (SELECT DISTINCT sitting_id, {sql_clean('student_group')} AS student_group,
                  math_score FROM exam_scores),
     g AS (SELECT student_group, avg(math_score) AS m, stddev_samp(math_score) AS d
           FROM s GROUP BY student_group)
SELECT sitting_id, s.student_group, math_score, g.m AS group_mean,
       math_score - g.m AS delta, (math_score - g.m) / nullif(g.d, 0) AS z_score
FROM s JOIN g ON s.student_group IS NOT DISTINCT FROM g.student_group
"""


def _bands(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "grade_bands")


def assign_grades(spark: SparkSession, folder: str) -> DataFrame:
    """Letter grade per subject from the default grade bands."""
    df = sittings(spark, folder, SCORES)
    bands = _bands(spark, folder).where(F.col("scheme") == "default")
    return joins.assign_grades(df, bands).select(
        "sitting_id", "math_grade", "reading_grade", "writing_grade")


ASSIGN_GRADES_SQL = """
WITH s AS (SELECT DISTINCT sitting_id, math_score, reading_score, writing_score FROM exam_scores),
     b AS (SELECT * FROM grade_bands WHERE scheme = 'default')
SELECT sitting_id,
       (SELECT grade FROM b WHERE math_score >= lo AND math_score < hi) AS math_grade,
       (SELECT grade FROM b WHERE reading_score >= lo AND reading_score < hi) AS reading_grade,
       (SELECT grade FROM b WHERE writing_score >= lo AND writing_score < hi) AS writing_grade
FROM s
"""


def _with_scheme(spark: SparkSession, folder: str, df: DataFrame) -> DataFrame:
    """Add `scheme`: the sitting's school's grade scheme, 'default' when the
    school has none or is unknown."""
    schools = read_table(spark, folder, "schools").select("school_code", "grade_scheme")
    out = joins.attach_lookup(df, schools, "school_code", "left")
    return out.withColumn("scheme", F.coalesce("grade_scheme", F.lit("default"))).drop(
        "grade_scheme")


def assign_school_grades(spark: SparkSession, folder: str) -> DataFrame:
    """Grades per subject under each sitting's own school scheme."""
    df = _with_scheme(spark, folder, sittings(spark, folder, ["school_code", *SCORES]))
    return joins.assign_grades(df, _bands(spark, folder), scheme="scheme").select(
        "sitting_id", "school_code", "scheme", "math_grade", "reading_grade", "writing_grade")


ASSIGN_SCHOOL_GRADES_SQL = """
WITH s AS (SELECT DISTINCT sitting_id, school_code, math_score, reading_score, writing_score
           FROM exam_scores),
     k AS (SELECT s.*, coalesce(c.grade_scheme, 'default') AS scheme
           FROM s LEFT JOIN schools c USING (school_code))
SELECT sitting_id, school_code, scheme,
       (SELECT grade FROM grade_bands b WHERE b.scheme = k.scheme
          AND math_score >= lo AND math_score < hi) AS math_grade,
       (SELECT grade FROM grade_bands b WHERE b.scheme = k.scheme
          AND reading_score >= lo AND reading_score < hi) AS reading_grade,
       (SELECT grade FROM grade_bands b WHERE b.scheme = k.scheme
          AND writing_score >= lo AND writing_score < hi) AS writing_grade
FROM k
"""


def attach_school(spark: SparkSession, folder: str) -> DataFrame:
    """Each sitting with its school's name, district, region and type (NULL
    when the school is unknown)."""
    df = sittings(spark, folder, ["school_code"])
    schools = read_table(spark, folder, "schools").select(
        "school_code", "school_name", "district", "region", "school_type")
    return joins.attach_lookup(df, schools, "school_code", "left").select(
        "sitting_id", "school_code", "school_name", "district", "region", "school_type")


ATTACH_SCHOOL_SQL = """
WITH s AS (SELECT DISTINCT sitting_id, school_code FROM exam_scores)
SELECT sitting_id, school_code, school_name, district, region, school_type
FROM s LEFT JOIN schools USING (school_code)
"""


def grade_distribution_by_school(spark: SparkSession, folder: str) -> DataFrame:
    """Math grades per school under its own scheme, with each grade's share
    of the school's graded sittings.

    Sittings are reduced to a (school, score) frequency table first, so the
    scheme lookup and the band join touch at most one row per school and
    distinct score."""
    df = sittings(spark, folder, ["school_code", "math_score"]).where(
        F.col("math_score").isNotNull())
    freq = df.groupBy("school_code", "math_score").agg(F.count("*").alias("n"))
    freq = _with_scheme(spark, folder, freq)
    graded = joins.assign_grades(freq, _bands(spark, folder), ["math"], scheme="scheme")
    counts = graded.where(F.col("math_grade").isNotNull()).groupBy(
        "school_code", "scheme", F.col("math_grade").alias("grade")).agg(
        F.sum("n").cast("bigint").alias("n"))
    total = F.sum("n").over(Window.partitionBy("school_code"))
    return counts.withColumn("share", F.col("n") / total)


GRADE_DISTRIBUTION_BY_SCHOOL_SQL = """
WITH s AS (SELECT DISTINCT sitting_id, school_code, math_score FROM exam_scores
           WHERE math_score IS NOT NULL),
     k AS (SELECT s.*, coalesce(c.grade_scheme, 'default') AS scheme
           FROM s LEFT JOIN schools c USING (school_code)),
     g AS (SELECT k.school_code, k.scheme, b.grade, count(*)::BIGINT AS n
           FROM k JOIN grade_bands b ON b.scheme = k.scheme
            AND k.math_score >= b.lo AND k.math_score < b.hi
           GROUP BY ALL)
SELECT school_code, scheme, grade, n, n / sum(n) OVER (PARTITION BY school_code) AS share FROM g
"""


def grade_scheme_effect(spark: SparkSession, folder: str) -> DataFrame:
    """Per school with a grade scheme of its own, and term: the share of scores
    that earn the scheme's top grade, and the share that would earn it under the
    default scheme.

    Both top bands are attached to the school list, so each sitting is joined
    once and counted in the same pass."""
    top = _bands(spark, folder).groupBy("scheme").agg(
        F.max_by(F.struct("lo", "hi"), "lo").alias("band"))
    schools = (read_table(spark, folder, "schools")
               .where(F.col("grade_scheme") != "default")
               .select("school_code", F.col("grade_scheme").alias("scheme"))
               .join(top.withColumnRenamed("band", "own"), "scheme", "left")
               .withColumn("default", top.where(F.col("scheme") == "default").select("band").scalar()))
    df = joins.attach_lookup(sittings(spark, folder, ["school_code", "term", *SCORES]), schools,
                             "school_code", "inner", materialize=True)

    def earned(band: str) -> F.Column:
        # NULL, and so skipped by the sum, only if the scheme has no bands.
        lo, hi = F.col(f"{band}.lo"), F.col(f"{band}.hi")
        hits = [F.coalesce((F.col(c) >= lo) & (F.col(c) < hi), F.lit(False)) for c in SCORES]
        return F.when(lo.isNotNull(), sum((h.cast("int") for h in hits), F.lit(0)))

    scored = sum((F.col(c).isNotNull().cast("int") for c in SCORES), F.lit(0))
    counts = df.groupBy("school_code", "term", "scheme").agg(
        F.sum(scored).alias("n_scored"),
        *[F.sum(earned(b)).cast("double").alias(b) for b in ("own", "default")])
    own, default = (F.try_divide(b, F.col("n_scored")) for b in ("own", "default"))
    return counts.select("school_code", "term", "scheme", "n_scored", own.alias("own_share"),
                         default.alias("default_share"), (own - default).alias("diff"))


GRADE_SCHEME_EFFECT_SQL = """
WITH s AS (SELECT DISTINCT sitting_id, school_code, term, math_score, reading_score, writing_score
           FROM exam_scores),
     t AS (SELECT scheme, lo, hi FROM grade_bands
           QUALIFY row_number() OVER (PARTITION BY scheme ORDER BY lo DESC) = 1),
     x AS (SELECT school_code, term, grade_scheme AS scheme,
                  unnest([math_score, reading_score, writing_score]) AS score
           FROM s JOIN schools USING (school_code) WHERE grade_scheme <> 'default'),
     c AS (SELECT school_code, term, x.scheme, count(score)::BIGINT AS n_scored,
                  CASE WHEN count(o.lo) > 0 THEN count(*) FILTER (score >= o.lo AND score < o.hi) END AS own,
                  CASE WHEN count(d.lo) > 0 THEN count(*) FILTER (score >= d.lo AND score < d.hi) END AS dflt
           FROM x LEFT JOIN t o ON o.scheme = x.scheme LEFT JOIN t d ON d.scheme = 'default'
           GROUP BY school_code, term, x.scheme)
SELECT school_code, term, scheme, n_scored, own / nullif(n_scored, 0) AS own_share,
       dflt / nullif(n_scored, 0) AS default_share,
       own / nullif(n_scored, 0) - dflt / nullif(n_scored, 0) AS diff
FROM c
"""
