import datetime as dt
import random

import pytest

from scorelens.operators.spans import overlap_join

START = dt.datetime(2024, 1, 1)


def made_up(rng, n):
    rows = []
    for i in range(n):
        start = START + dt.timedelta(hours=rng.randint(-2000, 4000))
        end = rng.choice([start + dt.timedelta(hours=rng.choice([0, 1, 24, 240, 5000, -3])), None])
        rows.append((i, rng.choice(["x", "x", "y", None]), start, end))
    return rows


@pytest.mark.parametrize("days", [1, 30, 1000])
def test_no_pair_is_lost_or_doubled(spark, days):
    rng = random.Random(days)
    left, right = made_up(rng, 120), made_up(rng, 90)
    schema = "id int, k string, since timestamp_ntz, until timestamp_ntz"
    a, b = spark.createDataFrame(left, schema), spark.createDataFrame(right, schema)
    for on in ([], ["k"]):
        pairs = [(r.left.id, r.right.id) for r in overlap_join(
            a, b, ("since", "until"), ("since", "until"), on, days).collect()]
        want = [(i, j) for i, k, s, e in left for j, m, t, f in right
                if e and f and s < e and t < f and s < f and t < e and (not on or (k and k == m))]
        assert sorted(pairs) == sorted(want) and want


def test_spans_that_touch_do_not_overlap(spark):
    day = lambda n: START + dt.timedelta(days=n)
    a = spark.createDataFrame([(day(0), day(30))], "s timestamp_ntz, e timestamp_ntz")
    b = spark.createDataFrame([(day(30), day(31)), (day(-1), day(0)), (day(29), day(30))], "s timestamp_ntz, e timestamp_ntz")
    assert overlap_join(a, b, ("s", "e"), ("s", "e")).count() == 1
