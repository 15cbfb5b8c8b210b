"""Good texts are made-up sentences; bad ones are shouted, littered with marks
or say one word over and over."""

import random

import numpy as np
import pyarrow as pa
import pytest

from scorelens.llm import quality


def texts(prose, n, seed):
    rng = random.Random(seed)
    out, good = [], []
    for i in range(n):
        words = prose(seed * 10_000 + i, rng.randint(10, 300)).split()
        kind = rng.randrange(9)
        if kind == 0:
            words = [w.upper() + "!!" for w in words]
        elif kind == 1:
            words = [w + rng.choice(["###", "&&&"]) for w in words]
        elif kind == 2:
            words = words[:1] * len(words)
        good.append(int(kind > 2))
        out.append(" ".join(words))
    return out, np.array(good)


def test_held_out_texts(spark, prose):
    seen, labels = texts(prose, 600, 1)
    unseen, good = texts(prose, 300, 2)
    model = quality.fit(pa.array(seen), labels)
    strengths = model.strengths(pa.array(unseen))
    assert (strengths[good == 1][:, None] > strengths[good == 0]).mean() > 0.99
    docs = spark.createDataFrame(list(enumerate(unseen)), "doc_id long, text string").repartition(7)
    scored = {r.doc_id: r.score for r in quality.score_quality(docs, model, 1 - good.mean()).collect()}
    right = [(scored[i] >= 0.7) == g for i, g in enumerate(good)]
    assert np.mean(right) > 0.97


def test_the_quantile_decides_and_equal_texts_tie(spark, prose):
    model = quality.QualityModel(np.eye(1, quality.FEATURES, quality.FEATURES - 1).ravel())
    rows = ["a b c d"] * 30 + [prose(i, 60) for i in range(70)]
    docs = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    for bad in (0.0, 0.3, 0.9):
        scores = np.array([r.score for r in quality.score_quality(docs, model, bad).orderBy("doc_id").collect()])
        cut = np.quantile(model.strengths(pa.array(rows)), bad)
        assert ((scores >= 0.7) == (model.strengths(pa.array(rows)) >= cut)).all()
        assert len(set(scores[:30])) == 1


@pytest.mark.parametrize("kept", ["true", "quality = 1", "quality = 0", "false"])
def test_odd_rows_and_single_labels(documents, odd_texts, kept):
    docs = documents(odd_texts).selectExpr("doc_id", "text", "id", "label", "cast(doc_id % 2 as int) as quality")
    labels = docs.where(kept).select("doc_id", "quality")
    model = quality.fit_on_sample(docs, labels)
    scored = quality.score_quality(docs, model, quality.share_of_bad(labels)).collect()
    assert len(scored) == len(odd_texts) and all(0 <= r.score <= 1 for r in scored)
    assert all(r.score == 0 for r in scored if not (r.text or "").strip())
    if kept == "quality = 0":
        assert all(r.score < 0.7 for r in scored)
    assert quality.score_quality(docs.limit(0), model, 0.1).count() == 0
