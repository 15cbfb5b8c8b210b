import random

import pytest
from pyspark.sql import functions as F

from scorelens.llm import search

INF, NAN = float("inf"), float("nan")


def brute(rows, every, k):
    vectors = {}
    for i, v in rows:
        if i is not None and v and all(x is not None and abs(x) < INF for x in v):
            v = [int(256 * x // 1) for x in v]
            vectors[i] = min(v, vectors.get(i, v))
    out = []
    for q, a in vectors.items():
        if q % every == 0:
            best = sorted((-sum(x * y for x, y in zip(a, b)), i) for i, b in vectors.items()
                          if i != q and len(a) == len(b))[:k]
            out += [(q, n + 1, i, -s) for n, (s, i) in enumerate(best)]
    return sorted(out)


def run(spark, rows, every=3, k=5):
    df = spark.createDataFrame(rows, "vec_id long, v array<double>").repartition(5)
    df = df.select("vec_id", search.quantized("v").alias("vector"))
    return sorted(map(tuple, search.top_k(df, F.col("vec_id") % every == 0, k).collect()))


@pytest.mark.parametrize("scale", [0.01, 1.0, 1e6])
def test_matches_brute_force(spark, scale):
    rng = random.Random(1)
    rows = [(i, [rng.gauss(0, scale) for _ in range(6)]) for i in range(300)]
    assert run(spark, rows) == brute(rows, 3, 5)


def test_ties_odd_vectors_and_repeated_rows(spark):
    rows = [(i, [0.5, 0.25]) for i in range(40)] + [(i, [0.5, 0.25]) for i in range(20)]
    rows += [(40, None), (41, []), (42, [None, 1.0]), (43, [NAN, 1.0]), (45, [INF, 1.0]), (None, [1.0, 1.0]),
             (48, [1.0, 2.0, 3.0]), (51, [1.0, 2.0, 3.0]), (54, [1.0]), (57, [-9.0, 9.0]), (57, [9.0, 9.0])]
    assert run(spark, rows) == brute(rows, 3, 5)


def test_many_query_blocks(spark, monkeypatch):
    monkeypatch.setattr(search, "QUERY_BLOCK", 20)
    rng = random.Random(2)
    rows = [(i, [rng.gauss(0, 1) for _ in range(3)]) for i in range(150)]
    assert run(spark, rows, every=2) == brute(rows, 2, 5)


def test_empty_table(spark):
    assert run(spark, []) == []
