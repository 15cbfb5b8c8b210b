"""Group summaries of the exam sittings: score statistics, shares, pass
rates, quantiles, histograms, subtotals, cross-tabulations, cohort gaps and
correlations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorelens.functions.labels import LABELS
from scorelens.functions.scores import PASS_MARK, SUBJECTS
from scorelens.operators import aggregates as agg
from scorelens.plans.common import sittings, sql_clean
from scorelens.sources.tables import read_table

SCORES = ["math_score", "reading_score", "writing_score"]

# Parental education levels in their natural order, as cross-tab columns.
EDUCATION_LEVELS = ["some high school", "high school", "some college",
                    "associate degree", "bachelor degree", "master degree"]


def _sql_long(cols: str) -> str:
    """DuckDB: sittings `s` reshaped to one row per subject."""
    return " UNION ALL ".join(
        f"SELECT {cols}, '{s}' AS subject, {s}_score AS score FROM s" for s in SUBJECTS)


def score_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Score statistics per subject for students who did and did not
    complete test preparation (NULL preparation is its own group)."""
    df = sittings(spark, folder, ["test_prep", *SCORES], clean=["test_prep"])
    return agg.score_summary(df, by=["test_prep"])


SCORE_SUMMARY_SQL = f"""
WITH s AS (SELECT DISTINCT sitting_id, {sql_clean('test_prep')} AS test_prep,
                  math_score, reading_score, writing_score FROM exam_scores),
     l AS ({_sql_long('sitting_id, test_prep')})
SELECT test_prep, subject, count(*)::BIGINT AS n_rows, count(score)::BIGINT AS n_scored,
       count(DISTINCT score)::BIGINT AS n_distinct, sum(score)::BIGINT AS total,
       avg(score)::DOUBLE AS mean, min(score) AS lowest, max(score) AS highest,
       stddev_samp(score) AS stddev
FROM l GROUP BY test_prep, subject
"""


def group_share(spark: SparkSession, folder: str) -> DataFrame:
    """Sittings per parental education level within each student group, with
    each level's share of its group."""
    df = sittings(spark, folder, ["student_group", "parent_education"],
                  clean=["student_group", "parent_education"])
    return agg.group_share(df, "parent_education", by=["student_group"])


GROUP_SHARE_SQL = f"""
WITH s AS (SELECT DISTINCT sitting_id, {sql_clean('student_group')} AS student_group,
                  {sql_clean('parent_education')} AS parent_education FROM exam_scores),
     c AS (SELECT student_group, parent_education, count(*)::BIGINT AS n_sittings
           FROM s GROUP BY ALL)
SELECT student_group, parent_education, n_sittings,
       n_sittings / sum(n_sittings) OVER (PARTITION BY student_group) AS share
FROM c
"""


def pass_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Share of sat scores at or above the pass mark, per term and subject."""
    df = sittings(spark, folder, ["term", *SCORES])
    return agg.pass_rate(df, by=["term"], pass_mark=PASS_MARK)


PASS_RATE_SQL = f"""
WITH s AS (SELECT DISTINCT sitting_id, term, math_score, reading_score, writing_score
           FROM exam_scores),
     l AS ({_sql_long('term')})
SELECT term, subject, count(score)::BIGINT AS n_scored,
       count(CASE WHEN score >= 60 THEN 1 END)::BIGINT AS n_passed,
       count(CASE WHEN score >= 60 THEN 1 END) / nullif(count(score), 0)::DOUBLE AS pass_rate
FROM l GROUP BY term, subject
"""


def score_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Exact quartiles and median of each subject over all sittings."""
    df = sittings(spark, folder, SCORES)
    return agg.score_quantiles(df, probs=(0.25, 0.5, 0.75), names=["q25", "q50", "q75"])


SCORE_QUANTILES_SQL = f"""
WITH s AS (SELECT DISTINCT sitting_id, math_score, reading_score, writing_score FROM exam_scores),
     l AS ({_sql_long('sitting_id')})
SELECT subject, quantile_cont(score, 0.25) AS q25, quantile_cont(score, 0.5) AS q50,
       quantile_cont(score, 0.75) AS q75
FROM l GROUP BY subject
"""


def score_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Math scores in ten 10-point bins from 0 to 100, per gender."""
    df = sittings(spark, folder, ["gender", "math_score"], clean=["gender"])
    return agg.score_histogram(df, "math_score", 0, 100, 10, by=["gender"])


SCORE_HISTOGRAM_SQL = f"""
WITH s AS (SELECT DISTINCT sitting_id, {sql_clean('gender')} AS gender, math_score FROM exam_scores),
     b AS (SELECT gender, least(math_score // 10 + 1, 10)::INT AS bin FROM s
           WHERE math_score BETWEEN 0 AND 100)
SELECT gender, bin, ((bin - 1) * 10)::INT AS bin_lo, count(*)::BIGINT AS n FROM b GROUP BY ALL
"""


def subtotal_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Sittings and mean math by term and student group, with per-term
    subtotals and a grand total."""
    df = sittings(spark, folder, ["term", "student_group", "math_score"],
                  clean=["student_group"])
    return agg.subtotals(df, ["term", "student_group"],
                         [F.count("*").alias("n_sittings"),
                          F.avg("math_score").alias("mean_math")], mode="rollup")


SUBTOTAL_ROLLUP_SQL = f"""
WITH s AS (SELECT DISTINCT sitting_id, term, {sql_clean('student_group')} AS student_group,
                  math_score FROM exam_scores)
SELECT term, student_group, grouping(term, student_group)::BIGINT AS grouping_id,
       count(*)::BIGINT AS n_sittings, avg(math_score)::DOUBLE AS mean_math
FROM s GROUP BY ROLLUP (term, student_group)
"""


def subtotal_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Sittings and mean reading for every combination of gender and lunch,
    each alone, and overall."""
    df = sittings(spark, folder, ["gender", "lunch", "reading_score"],
                  clean=["gender", "lunch"])
    return agg.subtotals(df, ["gender", "lunch"],
                         [F.count("*").alias("n_sittings"),
                          F.avg("reading_score").alias("mean_reading")], mode="cube")


SUBTOTAL_CUBE_SQL = f"""
WITH s AS (SELECT DISTINCT sitting_id, {sql_clean('gender')} AS gender,
                  {sql_clean('lunch')} AS lunch, reading_score FROM exam_scores)
SELECT gender, lunch, grouping(gender, lunch)::BIGINT AS grouping_id,
       count(*)::BIGINT AS n_sittings, avg(reading_score)::DOUBLE AS mean_reading
FROM s GROUP BY CUBE (gender, lunch)
"""


def subtotal_grouping_sets(spark: SparkSession, folder: str) -> DataFrame:
    """Sittings and mean writing per term, per school and overall."""
    df = sittings(spark, folder, ["term", "school_code", "writing_score"])
    return agg.subtotals(df, ["term", "school_code"],
                         [F.count("*").alias("n_sittings"),
                          F.avg("writing_score").alias("mean_writing")],
                         mode="sets", sets=[["term"], ["school_code"], []])


SUBTOTAL_GROUPING_SETS_SQL = """
WITH s AS (SELECT DISTINCT sitting_id, term, school_code, writing_score FROM exam_scores)
SELECT term, school_code, grouping(term, school_code)::BIGINT AS grouping_id,
       count(*)::BIGINT AS n_sittings, avg(writing_score)::DOUBLE AS mean_writing
FROM s GROUP BY GROUPING SETS ((term), (school_code), ())
"""


def crosstab_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Sittings by student group (rows) and parental education (columns)."""
    df = sittings(spark, folder, ["student_group", "parent_education"],
                  clean=["student_group", "parent_education"])
    return agg.crosstab(df, "student_group", "parent_education", EDUCATION_LEVELS,
                        names=[v.replace(" ", "_") for v in EDUCATION_LEVELS])


CROSSTAB_COUNTS_SQL = f"""
WITH s AS (SELECT DISTINCT sitting_id, {sql_clean('student_group')} AS student_group,
                  {sql_clean('parent_education')} AS p FROM exam_scores)
SELECT student_group,
       count(CASE WHEN p = 'some high school' THEN 1 END)::BIGINT AS some_high_school,
       count(CASE WHEN p = 'high school' THEN 1 END)::BIGINT AS high_school,
       count(CASE WHEN p = 'some college' THEN 1 END)::BIGINT AS some_college,
       count(CASE WHEN p = 'associate degree' THEN 1 END)::BIGINT AS associate_degree,
       count(CASE WHEN p = 'bachelor degree' THEN 1 END)::BIGINT AS bachelor_degree,
       count(CASE WHEN p = 'master degree' THEN 1 END)::BIGINT AS master_degree
FROM s GROUP BY student_group
"""


def crosstab_means(spark: SparkSession, folder: str) -> DataFrame:
    """Mean math by lunch type (rows) and test preparation (columns)."""
    df = sittings(spark, folder, ["lunch", "test_prep", "math_score"],
                  clean=["lunch", "test_prep"])
    return agg.crosstab(df, "lunch", "test_prep", ["completed", "none"], score="math_score")


CROSSTAB_MEANS_SQL = f"""
WITH s AS (SELECT DISTINCT sitting_id, {sql_clean('lunch')} AS lunch,
                  {sql_clean('test_prep')} AS t, math_score FROM exam_scores)
SELECT lunch, avg(CASE WHEN t = 'completed' THEN math_score END)::DOUBLE AS completed,
       avg(CASE WHEN t = 'none' THEN math_score END)::DOUBLE AS none
FROM s GROUP BY lunch
"""


def group_gap(spark: SparkSession, folder: str) -> DataFrame:
    """Mean scores of test-preparation completers against non-completers,
    per subject."""
    df = sittings(spark, folder, ["test_prep", *SCORES], clean=["test_prep"])
    return agg.group_gap(df, "test_prep", "completed", "none").select(
        "subject", "n_a", "mean_a", "n_b", "mean_b", "gap")


GROUP_GAP_SQL = f"""
WITH s AS (SELECT DISTINCT sitting_id, {sql_clean('test_prep')} AS t,
                  math_score, reading_score, writing_score FROM exam_scores),
     l AS ({_sql_long('sitting_id, t')}),
     g AS (SELECT subject,
                  count(CASE WHEN t = 'completed' THEN score END)::BIGINT AS n_a,
                  avg(CASE WHEN t = 'completed' THEN score END)::DOUBLE AS mean_a,
                  count(CASE WHEN t = 'none' THEN score END)::BIGINT AS n_b,
                  avg(CASE WHEN t = 'none' THEN score END)::DOUBLE AS mean_b
           FROM l GROUP BY subject)
SELECT subject, n_a, mean_a, n_b, mean_b, mean_a - mean_b AS gap FROM g
"""


def subject_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """Pearson correlation of each pair of subjects, per student group."""
    df = sittings(spark, folder, ["student_group", *SCORES], clean=["student_group"])
    return agg.subject_correlation(df, by=["student_group"])


SUBJECT_CORRELATION_SQL = f"""
WITH s AS (SELECT DISTINCT sitting_id, {sql_clean('student_group')} AS student_group,
                  math_score, reading_score, writing_score FROM exam_scores),
     p AS (SELECT student_group, 'math' AS subject_a, 'reading' AS subject_b,
                  math_score AS x, reading_score AS y FROM s
           UNION ALL SELECT student_group, 'math', 'writing', math_score, writing_score FROM s
           UNION ALL SELECT student_group, 'reading', 'writing', reading_score, writing_score FROM s),
     q AS (SELECT * FROM p WHERE x IS NOT NULL AND y IS NOT NULL)
SELECT g.student_group, g.subject_a, g.subject_b, coalesce(q.n, 0)::BIGINT AS n_pairs,
       CASE WHEN q.n >= 2 AND q.vx > 0 AND q.vy > 0 THEN q.r END AS correlation
FROM (SELECT DISTINCT student_group, subject_a, subject_b FROM p) g
LEFT JOIN (SELECT student_group, subject_a, subject_b, count(*) AS n, var_samp(x) AS vx,
                  var_samp(y) AS vy, corr(x, y) AS r
           FROM q GROUP BY ALL) q
  ON g.student_group IS NOT DISTINCT FROM q.student_group
 AND g.subject_a = q.subject_a AND g.subject_b = q.subject_b
"""


def distinct_values(spark: SparkSession, folder: str) -> DataFrame:
    """Every combination of the five cleaned attributes that occurs, with
    its number of sittings."""
    df = sittings(spark, folder, list(LABELS), clean=list(LABELS))
    return df.groupBy(*LABELS).agg(F.count("*").alias("n_sittings"))


DISTINCT_VALUES_SQL = f"""
WITH s AS (SELECT DISTINCT sitting_id, {', '.join(f"{sql_clean(c)} AS {c}" for c in LABELS)}
           FROM exam_scores)
SELECT {', '.join(LABELS)}, count(*)::BIGINT AS n_sittings FROM s GROUP BY ALL
"""


def percentile_norms(spark: SparkSession, folder: str) -> DataFrame:
    """Norm tables: the score at each whole percentile 1..99, per term and
    subject."""
    df = sittings(spark, folder, ["term", *SCORES])
    return agg.percentile_table(df, by=["term"])


PERCENTILE_NORMS_SQL = f"""
WITH s AS (SELECT DISTINCT sitting_id, term, math_score, reading_score, writing_score
           FROM exam_scores),
     l AS ({_sql_long('term')}),
     q AS (SELECT term, subject,
                  quantile_cont(score, [{', '.join(str(k / 100) for k in range(1, 100))}]) AS qs
           FROM l WHERE score IS NOT NULL GROUP BY term, subject)
SELECT term, subject, k::INT AS percentile, qs[k] AS score
FROM q, range(1, 100) t(k)
"""


def low_performing_schools(spark: SparkSession, folder: str) -> DataFrame:
    """Schools with at least 100 sittings whose mean math is below the pass
    mark."""
    df = sittings(spark, folder, ["school_code", "math_score"])
    m = F.col("math_score")
    out = df.groupBy("school_code").agg(
        F.count("*").alias("n_sittings"),
        F.count(m).alias("n_scored"),
        F.avg(m).alias("mean_math"),
        F.try_divide(F.count(F.when(m >= PASS_MARK, True)).cast("double"),
                     F.count(m)).alias("pass_rate"))
    return out.where((F.col("n_sittings") >= 100) & (F.col("mean_math") < PASS_MARK))


LOW_PERFORMING_SCHOOLS_SQL = """
WITH s AS (SELECT DISTINCT sitting_id, school_code, math_score FROM exam_scores),
     g AS (SELECT school_code, count(*)::BIGINT AS n_sittings, count(math_score)::BIGINT AS n_scored,
                  avg(math_score)::DOUBLE AS mean_math,
                  count(CASE WHEN math_score >= 60 THEN 1 END) / nullif(count(math_score), 0)::DOUBLE
                    AS pass_rate
           FROM s GROUP BY school_code)
SELECT * FROM g WHERE n_sittings >= 100 AND mean_math < 60
"""


def prep_gap_by_school(spark: SparkSession, folder: str) -> DataFrame:
    """Per school and subject, mean scores of preparation completers against
    non-completers."""
    df = sittings(spark, folder, ["school_code", "test_prep", *SCORES], clean=["test_prep"])
    return agg.group_gap(df, "test_prep", "completed", "none", by=["school_code"]).select(
        "school_code", "subject", "n_a", "mean_a", "n_b", "mean_b", "gap")


PREP_GAP_BY_SCHOOL_SQL = f"""
WITH s AS (SELECT DISTINCT sitting_id, school_code, {sql_clean('test_prep')} AS t,
                  math_score, reading_score, writing_score FROM exam_scores),
     l AS ({_sql_long('school_code, t')}),
     g AS (SELECT school_code, subject,
                  count(CASE WHEN t = 'completed' THEN score END)::BIGINT AS n_a,
                  avg(CASE WHEN t = 'completed' THEN score END)::DOUBLE AS mean_a,
                  count(CASE WHEN t = 'none' THEN score END)::BIGINT AS n_b,
                  avg(CASE WHEN t = 'none' THEN score END)::DOUBLE AS mean_b
           FROM l GROUP BY school_code, subject)
SELECT school_code, subject, n_a, mean_a, n_b, mean_b, mean_a - mean_b AS gap FROM g
"""


def region_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Sittings and mean math by region and district of known schools, with
    region subtotals and a grand total.

    Sittings are first counted per school (a map-side aggregate, so a school
    holding a large share of rows costs nothing extra); only the per-school
    partial counts meet the school list, which is a small reference table."""
    df = sittings(spark, folder, ["school_code", "math_score"])
    per_school = df.groupBy("school_code").agg(
        F.count("*").alias("n"), F.count("math_score").alias("n_math"),
        F.sum("math_score").alias("sum_math"))
    schools = read_table(spark, folder, "schools").select("school_code", "region", "district")
    joined = per_school.join(schools, "school_code", "inner")
    return agg.subtotals(joined, ["region", "district"],
                         [F.sum("n").cast("bigint").alias("n_sittings"),
                          F.try_divide(F.sum("sum_math").cast("double"),
                                       F.sum("n_math")).alias("mean_math")],
                         mode="rollup")


REGION_ROLLUP_SQL = """
WITH s AS (SELECT DISTINCT sitting_id, school_code, math_score FROM exam_scores),
     j AS (SELECT c.region, c.district, s.math_score FROM s JOIN schools c USING (school_code))
SELECT region, district, grouping(region, district)::BIGINT AS grouping_id,
       count(*)::BIGINT AS n_sittings, avg(math_score)::DOUBLE AS mean_math
FROM j GROUP BY ROLLUP (region, district)
"""


def gender_gap_by_term(spark: SparkSession, folder: str) -> DataFrame:
    """Per term and subject, the mean score of female minus male sittings,
    with both group sizes.  Descriptive only; one aggregation covers both
    groups."""
    df = sittings(spark, folder, ["term", "gender", *SCORES], clean=["gender"])
    return agg.group_gap(df, "gender", "female", "male", by=["term"]).select(
        "term", "subject", F.col("n_a").alias("n_female"), F.col("mean_a").alias("mean_female"),
        F.col("n_b").alias("n_male"), F.col("mean_b").alias("mean_male"), "gap")


GENDER_GAP_BY_TERM_SQL = f"""
WITH s AS (SELECT DISTINCT sitting_id, term, {sql_clean('gender')} AS g,
                  math_score, reading_score, writing_score FROM exam_scores),
     l AS ({_sql_long('term, g')}),
     t AS (SELECT term, subject,
                  count(CASE WHEN g = 'female' THEN score END)::BIGINT AS n_female,
                  avg(CASE WHEN g = 'female' THEN score END)::DOUBLE AS mean_female,
                  count(CASE WHEN g = 'male' THEN score END)::BIGINT AS n_male,
                  avg(CASE WHEN g = 'male' THEN score END)::DOUBLE AS mean_male
           FROM l GROUP BY term, subject)
SELECT term, subject, n_female, mean_female, n_male, mean_male,
       mean_female - mean_male AS gap FROM t
"""


def prep_effect_stratified(spark: SparkSession, folder: str) -> DataFrame:
    """The test-preparation gap in mean score compared within like groups:
    per subject, over strata of school, term, lunch and parental education
    that hold scores of both completers and non-completers, the mean of the
    per-stratum gaps weighted by the stratum's scored sittings.  Next to it
    the raw gap, so the effect of mixing unlike groups shows.  Descriptive
    only.  Two aggregations: per stratum (map-side partial), then over the
    strata."""
    strata = ["school_code", "term", "lunch", "parent_education"]
    df = sittings(spark, folder, [*strata, "test_prep", *SCORES],
                  clean=["lunch", "parent_education", "test_prep"])
    per = agg.group_gap(df, "test_prep", "completed", "none", by=strata)
    both = per.where((F.col("n_a") > 0) & (F.col("n_b") > 0))
    w = (F.col("n_a") + F.col("n_b")).cast("double")
    weighted = both.groupBy("subject").agg(
        F.count("*").alias("n_strata"),
        F.sum(w).cast("bigint").alias("n_scored"),
        (F.sum(F.col("gap") * w) / F.sum(w)).alias("stratified_gap"))
    raw = agg.group_gap(df, "test_prep", "completed", "none").select(
        "subject", F.col("gap").alias("raw_gap"))
    return weighted.join(raw, "subject", "right").select(
        "subject", F.coalesce("n_strata", F.lit(0)).alias("n_strata"),
        F.coalesce("n_scored", F.lit(0)).alias("n_scored"), "stratified_gap", "raw_gap")


PREP_EFFECT_STRATIFIED_SQL = f"""
WITH s AS (SELECT DISTINCT sitting_id, school_code, term, {sql_clean('lunch')} AS lunch,
                  {sql_clean('parent_education')} AS parent_education,
                  {sql_clean('test_prep')} AS t, math_score, reading_score, writing_score
           FROM exam_scores),
     l AS ({_sql_long('school_code, term, lunch, parent_education, t')}),
     g AS (SELECT school_code, term, lunch, parent_education, subject,
                  count(CASE WHEN t = 'completed' THEN score END) AS n_a,
                  avg(CASE WHEN t = 'completed' THEN score END) AS mean_a,
                  count(CASE WHEN t = 'none' THEN score END) AS n_b,
                  avg(CASE WHEN t = 'none' THEN score END) AS mean_b
           FROM l GROUP BY ALL),
     w AS (SELECT subject, count(*)::BIGINT AS n_strata, sum(n_a + n_b)::BIGINT AS n_scored,
                  sum((mean_a - mean_b) * (n_a + n_b)) / sum(n_a + n_b) AS stratified_gap
           FROM g WHERE n_a > 0 AND n_b > 0 GROUP BY subject),
     r AS (SELECT subject, avg(CASE WHEN t = 'completed' THEN score END)
                           - avg(CASE WHEN t = 'none' THEN score END) AS raw_gap
           FROM l GROUP BY subject)
SELECT r.subject, coalesce(w.n_strata, 0)::BIGINT AS n_strata,
       coalesce(w.n_scored, 0)::BIGINT AS n_scored, w.stratified_gap, r.raw_gap
FROM r LEFT JOIN w USING (subject)
"""
