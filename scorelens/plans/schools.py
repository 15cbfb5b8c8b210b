"""Schools compared with schools like them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorelens.operators.joins import attach_lookup
from scorelens.operators.prepare import composite_score
from scorelens.operators.profiles import attribute_profiles, nearest_profiles
from scorelens.operators.staging import stage
from scorelens.plans.common import sittings, sql_clean
from scorelens.sources.tables import read_table

BACKGROUND = ["student_group", "parent_education", "lunch"]


def similar_schools(spark: SparkSession, folder: str) -> DataFrame:
    """For each school the five whose students are most alike in background, and
    how their results differ.

    Sittings are counted by school and attribute value; what follows works on a
    row per school."""
    scores = ["math_score", "reading_score", "writing_score"]
    known = read_table(spark, folder, "schools").select("school_code").distinct()
    rows = stage(composite_score(sittings(spark, folder, ["school_code", *BACKGROUND, *scores], clean=BACKGROUND))
                 .join(known, "school_code", "left_semi").select("school_code", *BACKGROUND, "average"))
    means = rows.groupBy("school_code").agg(F.avg("average").alias("mean_average"))
    peers = nearest_profiles(attribute_profiles(rows, "school_code", BACKGROUND), "school_code", k=5)
    peers = attach_lookup(peers.withColumnRenamed("peer", "peer_code"), means, "school_code", materialize=True)
    theirs = means.select(F.col("school_code").alias("peer_code"), F.col("mean_average").alias("peer_mean_average"))
    return attach_lookup(peers, theirs, "peer_code", materialize=True).select(
        "school_code", "peer_rank", "peer_code", "distance", "mean_average", "peer_mean_average",
        (F.col("mean_average") - F.col("peer_mean_average")).alias("gap"))


SIMILAR_SCHOOLS_SQL = f"""
WITH s AS (SELECT DISTINCT sitting_id, school_code, math_score, reading_score, writing_score,
                  {', '.join(f'{sql_clean(c)} AS {c}' for c in BACKGROUND)} FROM exam_scores
           WHERE school_code IN (SELECT school_code FROM schools)),
     m AS (SELECT school_code, count(*) AS n,
                  avg((math_score::BIGINT + reading_score + writing_score) / 3.0::DOUBLE) AS mean FROM s GROUP BY ALL),
     l AS ({' UNION ALL '.join(f"SELECT school_code, '{c}' AS a, {c} AS v, count(*) AS k FROM s GROUP BY ALL"
                               for c in BACKGROUND)}),
     v AS (SELECT DISTINCT a, v FROM l),
     p AS (SELECT m.school_code, v.a, v.v, coalesce(l.k, 0) / m.n AS share
           FROM m CROSS JOIN v LEFT JOIN l ON l.school_code = m.school_code AND l.a = v.a
                                         AND l.v IS NOT DISTINCT FROM v.v),
     d AS (SELECT x.school_code, y.school_code AS peer_code, round(sum(abs(x.share - y.share)), 9) AS distance
           FROM p x JOIN p y ON x.a = y.a AND x.v IS NOT DISTINCT FROM y.v AND x.school_code <> y.school_code
           GROUP BY ALL),
     r AS (SELECT *, row_number() OVER (PARTITION BY school_code ORDER BY distance, peer_code)::INT AS peer_rank FROM d)
SELECT r.school_code, peer_rank, peer_code, distance, a.mean AS mean_average, b.mean AS peer_mean_average,
       a.mean - b.mean AS gap
FROM r JOIN m a ON a.school_code = r.school_code JOIN m b ON b.school_code = peer_code WHERE peer_rank <= 5
"""
