from pyspark.sql import functions as F
from scorelens.operators.prepare import distinct_values, select_students
from scorelens.operators.ranking import top_students
from scorelens.plans.common import exam_table


def test_select_and_distinct_operators(spark, sf001):
    df = exam_table(spark, sf001)
    sql = select_students(df, ["sitting_id"], "math_score >= 90 AND school_code LIKE 'SC%'")
    col = select_students(df, ["sitting_id"], (F.col("math_score") >= 90)
                          & F.col("school_code").startswith("SC"))
    assert sql.count() == col.count() > 0
    combos = distinct_values(df, ["gender", "lunch"], count="n")
    assert combos.agg(F.sum("n")).first()[0] == df.count()


def test_top_students_options(spark, sf001):
    df = exam_table(spark, sf001).distinct()
    worst = top_students(df, "math_score", 3, "sitting_id", ascending=True).orderBy("position")
    lows = [r.math_score for r in worst.collect()]
    assert lows == sorted(lows) and len(lows) == 3
    floor = df.agg(F.min("math_score")).first()[0]
    ties = top_students(df, "math_score", 1, "sitting_id", ascending=True, with_ties=True)
    assert {r.math_score for r in ties.collect()} == {floor}
    assert ties.count() == df.where(F.col("math_score") == floor).count()


def test_work_dir_uses_the_configured_folder(spark):
    from scorelens.session import work_dir
    folder = work_dir(spark)
    assert folder and spark.sparkContext.getCheckpointDir()
