"""Rankings and league tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scorelens.functions.scores import PASS_MARK
from scorelens.operators import ranking
from scorelens.operators.prepare import composite_score, pass_flags
from scorelens.operators.staging import stage
from scorelens.plans.common import sittings
from scorelens.sources.tables import read_table

SCORES = ["math_score", "reading_score", "writing_score"]


def rank_students(spark: SparkSession, folder: str) -> DataFrame:
    """Sittings of each term ranked by math score, highest first."""
    df = stage(sittings(spark, folder, ["term", "math_score"]))
    return ranking.rank_rows(df, "math_score", by=["term"]).select(
        "sitting_id", "term", "math_score", "rank", "dense_rank", "percent_rank", "cume_dist")


RANK_STUDENTS_SQL = """
WITH s AS (SELECT DISTINCT sitting_id, term, math_score FROM exam_scores),
     r AS (SELECT sitting_id, rank() OVER w::INT AS rank, dense_rank() OVER w::INT AS dense_rank,
                  percent_rank() OVER w AS percent_rank, cume_dist() OVER w AS cume_dist
           FROM s WHERE math_score IS NOT NULL
           WINDOW w AS (PARTITION BY term ORDER BY math_score DESC))
SELECT s.sitting_id, term, math_score, rank, dense_rank, percent_rank, cume_dist
FROM s LEFT JOIN r USING (sitting_id)
"""


def cumulative_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Per distinct math score: count, running count, count within five
    points and gap to the previous score."""
    df = sittings(spark, folder, ["math_score"])
    return ranking.cumulative_distribution(df, "math_score", radius=5)


CUMULATIVE_DISTRIBUTION_SQL = """
WITH s AS (SELECT DISTINCT sitting_id, math_score FROM exam_scores WHERE math_score IS NOT NULL),
     f AS (SELECT math_score AS score, count(*)::BIGINT AS n FROM s GROUP BY 1)
SELECT score, n,
       sum(n) OVER (ORDER BY score ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)::BIGINT AS running,
       sum(n) OVER (ORDER BY score RANGE BETWEEN 5 PRECEDING AND 5 FOLLOWING)::BIGINT AS within_5,
       (score - lag(score) OVER (ORDER BY score))::INT AS gap
FROM f
"""


def top_students(spark: SparkSession, folder: str) -> DataFrame:
    """The ten sittings with the highest math scores (ties by smaller
    sitting_id)."""
    df = sittings(spark, folder, ["student_id", "math_score"]).where(
        F.col("math_score").isNotNull())
    out = ranking.top_k(df, [F.col("math_score").desc(), F.col("sitting_id").asc()], 10)
    return out.select(F.col("position").cast("int"), "sitting_id", "student_id", "math_score")


TOP_STUDENTS_SQL = """
WITH s AS (SELECT DISTINCT sitting_id, student_id, math_score FROM exam_scores
           WHERE math_score IS NOT NULL)
SELECT (row_number() OVER (ORDER BY math_score DESC, sitting_id))::INT AS position,
       sitting_id, student_id, math_score
FROM s ORDER BY math_score DESC, sitting_id LIMIT 10
"""


def top_students_per_school(spark: SparkSession, folder: str) -> DataFrame:
    """The three sittings with the highest average score in each school."""
    df = composite_score(sittings(spark, folder, ["school_code", *SCORES])).where(
        F.col("average").isNotNull())
    out = ranking.top_k(df, [F.col("average").desc(), F.col("sitting_id").asc()], 3,
                        by=["school_code"])
    return out.select("school_code", F.col("position").cast("int"), "sitting_id", "average")


TOP_STUDENTS_PER_SCHOOL_SQL = """
WITH s AS (SELECT DISTINCT sitting_id, school_code, math_score, reading_score, writing_score
           FROM exam_scores),
     a AS (SELECT sitting_id, school_code,
                  (math_score::BIGINT + reading_score + writing_score) / 3.0::DOUBLE AS average
           FROM s WHERE math_score IS NOT NULL AND reading_score IS NOT NULL
             AND writing_score IS NOT NULL),
     r AS (SELECT *, row_number() OVER (PARTITION BY school_code
                                        ORDER BY average DESC, sitting_id) AS position FROM a)
SELECT school_code, position::INT AS position, sitting_id, average FROM r WHERE position <= 3
"""


def top_students_with_ties(spark: SparkSession, folder: str) -> DataFrame:
    """Per term, every sitting whose math score ranks in the top five,
    keeping all ties."""
    df = stage(sittings(spark, folder, ["term", "math_score"]).where(F.col("math_score").isNotNull()))
    return ranking.top_with_ties(df, "math_score", 5, by=["term"]).select(
        "term", "sitting_id", "math_score", "rank")


TOP_STUDENTS_WITH_TIES_SQL = """
WITH s AS (SELECT DISTINCT sitting_id, term, math_score FROM exam_scores
           WHERE math_score IS NOT NULL),
     r AS (SELECT *, rank() OVER (PARTITION BY term ORDER BY math_score DESC)::INT AS rank FROM s)
SELECT term, sitting_id, math_score, rank FROM r WHERE rank <= 5
"""


def school_league_table(spark: SparkSession, folder: str) -> DataFrame:
    """Known schools ranked within their region by mean sitting average, with
    sitting counts and the share of sittings that passed every subject.

    Sittings are reduced per school first; the region window then runs over
    one row per school."""
    df = sittings(spark, folder, ["school_code", *SCORES])
    df = composite_score(df).withColumn("passed_all", pass_flags(pass_mark=PASS_MARK)["passed_all"])
    per_school = df.groupBy("school_code").agg(
        F.count("*").alias("n_sittings"),
        # From whole totals, so that equal means are equal numbers.
        F.try_divide(F.sum("total").cast("double"), 3.0 * F.count("total")).alias("mean_average"),
        F.try_divide(F.count(F.when(F.col("passed_all"), True)).cast("double"),
                     F.count("passed_all")).alias("pass_rate"))
    schools = read_table(spark, folder, "schools").select("school_code", "school_name", "region")
    joined = per_school.join(schools, "school_code", "inner")
    w = Window.partitionBy("region").orderBy(F.col("mean_average").desc_nulls_last())
    rank = F.when(F.col("mean_average").isNotNull(), F.rank().over(w)).cast("int")
    return joined.select("school_code", "school_name", "region", "n_sittings", "mean_average",
                         "pass_rate", rank.alias("region_rank"))


SCHOOL_LEAGUE_TABLE_SQL = """
WITH s AS (SELECT DISTINCT sitting_id, school_code, math_score, reading_score, writing_score
           FROM exam_scores),
     a AS (SELECT school_code, math_score::BIGINT + reading_score + writing_score AS total,
                  (math_score >= 60) AND (reading_score >= 60) AND (writing_score >= 60) AS passed_all
           FROM s),
     g AS (SELECT school_code, count(*)::BIGINT AS n_sittings, (sum(total) / (3.0 * nullif(count(total), 0)))::DOUBLE AS mean_average,
                  count(CASE WHEN passed_all THEN 1 END) / nullif(count(passed_all), 0)::DOUBLE
                    AS pass_rate
           FROM a GROUP BY school_code),
     j AS (SELECT g.*, c.school_name, c.region FROM g JOIN schools c USING (school_code))
SELECT school_code, school_name, region, n_sittings, mean_average, pass_rate,
       CASE WHEN mean_average IS NOT NULL THEN
         (rank() OVER (PARTITION BY region ORDER BY mean_average DESC NULLS LAST))::INT END
         AS region_rank
FROM j
"""


def term_over_term_change(spark: SparkSession, folder: str) -> DataFrame:
    """Each school's mean math per term and its change from the school's
    previous term with scores.  The lag runs over one row per school and
    term."""
    df = sittings(spark, folder, ["school_code", "term", "math_score"]).where(
        F.col("math_score").isNotNull())
    per_term = df.groupBy("school_code", "term").agg(F.avg("math_score").alias("mean_math"))
    w = Window.partitionBy("school_code").orderBy("term")
    return per_term.select(
        "school_code", "term", "mean_math", F.lag("term").over(w).alias("prev_term"),
        (F.col("mean_math") - F.lag("mean_math").over(w)).alias("change"))


TERM_OVER_TERM_CHANGE_SQL = """
WITH s AS (SELECT DISTINCT sitting_id, school_code, term, math_score FROM exam_scores
           WHERE math_score IS NOT NULL),
     t AS (SELECT school_code, term, avg(math_score)::DOUBLE AS mean_math FROM s GROUP BY ALL)
SELECT school_code, term, mean_math,
       lag(term) OVER (PARTITION BY school_code ORDER BY term) AS prev_term,
       mean_math - lag(mean_math) OVER (PARTITION BY school_code ORDER BY term) AS change
FROM t
"""


def _term_index(term: F.Column) -> F.Column:
    """Position of a `YYYY-Tn` exam window on a time axis: year * 3 + n."""
    return (F.substring(term, 1, 4).try_cast("int") * 3
            + F.substring(term, 7, 1).try_cast("int"))


def school_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Per school, the least-squares slope of its mean math score per term
    against the term's position in time (points per exam window), over the
    terms in which it has math scores; NULL with fewer than two terms.  The
    fit runs over one row per school and term."""
    df = sittings(spark, folder, ["school_code", "term", "math_score"]).where(
        F.col("math_score").isNotNull())
    per_term = df.groupBy("school_code", "term").agg(F.avg("math_score").alias("mean_math"))
    x = _term_index(F.col("term")).cast("double")
    return per_term.groupBy("school_code").agg(
        F.count("*").alias("n_terms"),
        F.regr_slope(F.col("mean_math"), x).alias("slope"),
        F.avg("mean_math").alias("mean_of_terms"))


SCHOOL_TREND_SQL = """
WITH s AS (SELECT DISTINCT sitting_id, school_code, term, math_score FROM exam_scores
           WHERE math_score IS NOT NULL),
     t AS (SELECT school_code, term, avg(math_score) AS mean_math,
                  (TRY_CAST(substr(term, 1, 4) AS INT) * 3
                   + TRY_CAST(substr(term, 7, 1) AS INT))::DOUBLE AS x
           FROM s GROUP BY school_code, term)
SELECT school_code, count(*)::BIGINT AS n_terms,
       CASE WHEN count(*) >= 2 THEN regr_slope(mean_math, x) END AS slope,
       avg(mean_math)::DOUBLE AS mean_of_terms
FROM t GROUP BY school_code
"""
