"""The insults are made-up words."""

import random

import numpy as np
import pyarrow as pa

from scorelens.llm import toxicity

BAD = ["grumpfog", "snarkwit", "blubberzod", "krettnoz"]


def texts(prose, n, seed):
    rng = random.Random(seed)
    out, toxic = [], []
    for i in range(n):
        words = prose(seed * 10_000 + i, rng.randint(20, 400)).split()
        toxic.append(int(i % 4 == 0))
        if toxic[-1]:
            for _ in range(1 + len(words) // 100):
                words[rng.randrange(len(words))] = rng.choice(BAD)
        out.append(" ".join(words))
    return out, np.array(toxic)


def test_held_out_and_misspelt_texts(prose):
    model = toxicity.fit(pa.array((t := texts(prose, 600, 1))[0]), t[1])
    unseen, toxic = texts(prose, 200, 2)
    scores = model.scores(pa.array(unseen))
    assert ((scores >= 0.5) == toxic).mean() > 0.95
    misspelt = [t.replace("grumpfog", "grumpfogg").replace("snarkwit", "snarkwits") for t in unseen]
    assert ((model.scores(pa.array(misspelt)) >= 0.5) == toxic).mean() > 0.9


def test_odd_rows_and_single_labels(documents, odd_texts):
    docs = documents(odd_texts).selectExpr("doc_id", "text", "cast(doc_id % 2 as int) as toxic", "id", "label")
    for rows in (docs, docs.where("toxic = 0"), docs.limit(0)):
        model = toxicity.fit_on_sample(rows, rows.select("doc_id", "toxic"))
        scored = toxicity.score_toxicity(docs, model).collect()
        assert len(scored) == len(odd_texts) and all(0 <= r.score <= 1 for r in scored)
        assert all(r.score < 0.5 for r in scored if not (r.text or "").strip())
    assert toxicity.score_toxicity(docs.limit(0), model).count() == 0
