import re
from collections import Counter

import pytest

from scorelens.llm import mixing

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def fill(sizes, weights, budget, epochs):
    """Targets by clamping one source at a time."""
    clamped = set()
    while True:
        left = budget - sum(epochs * sizes[s] for s in clamped)
        free = [s for s in sizes if s not in clamped]
        shares = {s: left * weights[s] / sum(weights[x] for x in free) for s in free}
        above = [s for s in free if shares[s] > epochs * sizes[s]]
        if not above:
            return {**shares, **{s: epochs * sizes[s] for s in clamped}}
        clamped.add(above[0])


def test_targets_and_sizes(spark, documents, prose):
    texts = [prose(i, 5 + i % 40) for i in range(300)]
    sources = [None if i % 50 == 0 else "a" if i % 2 else f"b{i % 7}" for i in range(300)]
    docs = documents(texts, sources)
    rows = mixing.mix_sources(docs, mixing.cyclic_weights(docs)).collect()
    sizes = Counter()
    for t, s in zip(texts, sources):
        sizes[s] += len(WORD.findall(t))
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    targets = fill(sizes, {s: i % 3 + 1 for i, s in enumerate(order)}, sum(sizes.values()), 3)
    taken = Counter()
    for r in rows:
        assert r.size == len(WORD.findall(texts[r.doc_id])) and r.source_size == sizes[r.source]
        assert r.target == pytest.approx(targets[r.source])
        assert 0 <= r.taken <= 3 * r.size and r.copies == r.taken // r.size
        taken[r.source] += r.taken
    assert len(rows) == 300
    for s in sizes:
        assert abs(taken[s] - targets[s]) <= 1


def test_reruns_agree_however_rows_lie(spark, documents, prose):
    docs = documents([prose(i, 20) for i in range(100)], ["a", "b", "c", "d"] * 25)
    weights = mixing.cyclic_weights(docs)
    first = mixing.mix_sources(docs, weights, seed=7).collect()
    again = mixing.mix_sources(docs.repartition(5), weights, seed=7).collect()
    assert sorted(first) == sorted(again)
    other = mixing.mix_sources(docs, weights, seed=8).collect()
    assert sorted(first) != sorted(other)


def test_odd_rows(spark, documents, odd_texts):
    docs = documents(odd_texts, [None, "a", "a", "b"] * 3)
    rows = {r.doc_id: r for r in mixing.mix_sources(docs, mixing.cyclic_weights(docs)).collect()}
    assert len(rows) == len(odd_texts)
    assert rows[0].taken == rows[1].taken == rows[2].taken == 0
    assert mixing.mix_sources(docs.limit(0), mixing.cyclic_weights(docs.limit(0))).count() == 0
    unweighted = mixing.mix_sources(docs, mixing.cyclic_weights(docs).where("source = 'a'"))
    assert all(r.taken == 0 for r in unweighted.collect() if r.source != "a")


def test_rows_are_repeated_as_planned(spark, documents, prose):
    docs = documents([prose(i, 11) for i in range(40)], ["a"] * 30 + ["b"] * 10)
    mixed = mixing.mix_sources(docs, mixing.cyclic_weights(docs))
    words = Counter()
    rows = mixing.repeat_documents(docs, mixed).collect()
    for r in rows:
        assert docs.columns == list(r.asDict())[:-1]
        words[r.doc_id] += len(r.text.split())
    assert words == {r.doc_id: r.taken for r in mixed.collect() if r.taken}


def test_kept_texts_are_repeated_where_they_are(spark, documents, prose):
    docs = documents([prose(i, 11) for i in range(40)], ["a"] * 30 + ["b"] * 10)
    weights = mixing.cyclic_weights(docs)
    joined = mixing.repeat_documents(docs, mixing.mix_sources(docs, weights))
    in_place = mixing.repeat_documents(mixing.mix_sources(docs, weights, keep=["text"]))
    columns = ["doc_id", "source", "text", "repetition"]
    assert sorted(in_place.select(columns).collect()) == sorted(joined.select(columns).collect())
    assert "Exchange hashpartitioning" not in in_place._jdf.queryExecution().executedPlan().toString()
