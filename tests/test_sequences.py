import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from scorelens.operators.sequences import as_of_join, previous_in_sequence, sequence_context, sliced
from scorelens.plans import students
from tests.oracle import assert_same


def _window_lag(df, key, order, carry):
    w = Window.partitionBy(key).orderBy(*order)
    return df.select("*", *[F.lag(c).over(w).alias(f"prev_{c}") for c in carry])


def test_matches_window_lag_with_a_hot_key(spark):
    # Made-up sequence: key 1 holds half of all rows, so it is cut into
    # several slices; other keys are small; some values are NULL.
    rows = [(1, i, float(i % 7) if i % 5 else None) for i in range(400)]
    rows += [(k, i, float(k * i)) for k in range(2, 60) for i in range(7)]
    rows += [(None, 3, 1.0), (None, 1, 2.0)]
    df = spark.createDataFrame(rows, "k long, t long, v double").repartition(5)
    got = previous_in_sequence(df, "k", ["t"], ["t", "v"], max_rows=50)
    want = _window_lag(df, "k", ["t"], ["t", "v"])
    assert got.columns == want.columns
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    slices = sliced(df, "k", "t", max_rows=50)[0].where("k = 1").select("_slice").distinct().count()
    assert slices >= 8


def test_student_progress_matches_sql(spark, odd):
    assert assert_same(students.student_progress(spark, odd), odd,
                       students.STUDENT_PROGRESS_SQL) > 0


def test_positions_match_row_number_across_slices(spark):
    # Made-up sequence: key 7 fills several whole partitions, key 1 a few
    # rows before it, NULL keys at the front, many small keys after.
    rows = [(None, i, 0.0) for i in range(5)] + [(1, i, 1.0) for i in range(30)]
    rows += [(7, i, float(i)) for i in range(600)]
    rows += [(k, i, 2.0) for k in range(8, 90) for i in range(4)]
    df = spark.createDataFrame(rows, "k long, t long, v double").repartition(3)
    for rows in (1, 40, 200):
        got = sequence_context(df, "k", ["t"], ["v"], position="pos", max_rows=rows)
        w = Window.partitionBy("k").orderBy("t")
        want = df.select("*", F.lag("v").over(w).alias("prev_v"),
                         F.row_number().over(w).cast("long").alias("pos"))
        assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_as_of_join_equals_brute_force(spark):
    # Made-up histories: student 1 has most of the rows; times and marks tie.
    rng = random.Random(4)
    student = lambda: rng.choice([1, 1, 1, 1, 2, 3, None])
    left = [(i, student(), rng.choice([None, *range(60)])) for i in range(500)]
    right = [(student(), rng.choice([None, *range(60)]), rng.choice("abc")) for _ in range(150)] * 2
    want = {}
    for i, s, t in left:
        known = [(at, m) for k, at, m in right if k == s and None not in (k, at, t) and at <= t]
        want[i] = max(known, default=(None, None))
    a = spark.createDataFrame(left, "id long, student long, t int").repartition(4)
    b = spark.createDataFrame(right, "student long, since int, mark string")
    for max_rows in (1, 30, 10_000):
        got = as_of_join(a, b, ["student"], "t", "since", ["since", "mark"], max_rows=max_rows)
        assert got.columns == ["id", "student", "t", "since", "mark"]
        assert {r.id: (r.since, r.mark) for r in got.collect()} == want
    assert as_of_join(a, b.limit(0), ["student"], "t", "since", ["mark"]).where("mark is null").count() == 500
    with pytest.raises(ValueError):
        as_of_join(a, b, ["student"], "t", "since", ["student"])
