import random

import numpy as np
import pyarrow as pa

from scorelens.llm import languages

SOUNDS = {"aa": ["ka", "to", "mi", "re"], "bb": ["sch", "ung", "te", "re"], "cc": ["é", "eau", "oi", "mi"]}


def text(lang, n, seed):
    rng = random.Random(f"{lang}{seed}")
    return " ".join("".join(rng.choices(SOUNDS[lang], k=rng.randint(1, 3))) for _ in range(n))


def model():
    langs = [lang for lang in SOUNDS for _ in range(40)]
    return languages.fit(pa.array([text(x, 80, i) for i, x in enumerate(langs)]), langs)


def predict(spark, fitted, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = languages.label_languages(docs, fitted).select("*", languages.main_language().alias("main"))
    return sorted(rows.collect())


def test_held_out_texts(spark, documents, odd_texts):
    fitted = model()
    langs = [lang for lang in SOUNDS for _ in range(30)]
    found = predict(spark, fitted, [text(x, 5 + i, 1000 + i) for i, x in enumerate(langs)])
    assert np.mean([r.main.lang == x for r, x in zip(found, langs)]) > 0.97
    assert all(0 < r.main.score <= 1 for r in found)
    rows = predict(spark, fitted, odd_texts)
    none = [i for i, t in enumerate(odd_texts) if not any(c.isalpha() for c in t or "")]
    assert [r.doc_id for r in rows if r.main.lang == "und"] == none == [r.doc_id for r in rows if not r.runs]
    assert [r.main.lang == "und" for r in predict(spark, fitted, ["12 🙂 — …", "漢字", "ß"])] == [True, False, False]
    assert languages.label_languages(documents(odd_texts), fitted).columns == ["doc_id", "runs"]


def test_runs_change_where_the_language_does(spark):
    # Made-up texts that switch from one language to another and back.
    rng = random.Random(5)
    parts = [[(x, text(x, rng.randint(15, 60), i)) for x in rng.sample(sorted(SOUNDS), 2) * 2] for i in range(40)]
    texts = [" — 🙂\n".join(t for _, t in p) for p in parts]
    right = words = 0
    for row, whole, said in zip(predict(spark, model(), texts), texts, parts):
        assert all(a.end <= b.start and a.lang != b.lang for a, b in zip(row.runs, row.runs[1:]))
        for r in row.runs:
            place = 0
            for x, t in said:
                start = whole.index(t, place)
                place = start + len(t)
                inside = whole[max(r.start, start):min(r.end, place)] if r.start < place and start < r.end else ""
                right, words = right + len(inside.split()) * (r.lang == x), words + len(inside.split())
        assert row.main.lang in {x for x, _ in said}
    assert words > 5000 and right / words > 0.95


def test_probabilities_match_enumeration():
    rng = np.random.default_rng(3)
    scores, switch = rng.normal(size=(5, 2)), rng.normal(size=(2, 2))
    share, expected = languages.forward_backward(scores, switch, np.array([0, 3]), np.array([3, 2]))
    for start, size in ((0, 3), (3, 2)):
        total, marginal = 0.0, np.zeros((size, 2))
        for code in range(2 ** size):
            path = [code >> i & 1 for i in range(size)]
            weight = np.exp(sum(scores[start + i, y] for i, y in enumerate(path))
                            + sum(switch[a, b] for a, b in zip(path, path[1:])))
            total += weight
            marginal[np.arange(size), path] += weight
        assert np.allclose(share[start:start + size], marginal / total)
    assert np.isclose(expected.sum(), 3)


def test_without_labels_everything_is_unknown(documents, odd_texts):
    docs = documents(odd_texts).selectExpr("doc_id", "text", "cast(null as string) as lang")
    fitted = languages.fit_on_sample(docs)
    found = languages.label_languages(docs, fitted).select(languages.main_language().alias("main")).collect()
    assert {(r.main.lang, r.main.score) for r in found} == {("und", 0.0)}
    assert languages.label_languages(docs.limit(0), fitted).count() == 0
