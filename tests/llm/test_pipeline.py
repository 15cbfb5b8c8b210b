"""The documents, insults, addresses and benchmark items are made up."""

import random

import pytest

import corpus_pipeline
from scorelens.llm.common import write_table

BAD = ["grumpfog", "snarkwit", "blubberzod", "krettnoz"]


@pytest.fixture(scope="module")
def corpus(spark, prose, tmp_path_factory):
    """A folder with labels and benchmark, and documents with odd rows, columns
    whose names operators use themselves, and some that each stage must drop."""
    folder = str(tmp_path_factory.mktemp("corpus"))
    rng = random.Random(3)
    item = prose(77, 40)
    texts = {i: prose(100 + i, rng.randint(60, 200)) for i in range(300)}
    for i in range(0, 300, 5):
        words = texts[i].split()
        for _ in range(4):
            words[rng.randrange(len(words))] = rng.choice(BAD)
        texts[i] = " ".join(words)
    spark.createDataFrame([(i, int(i % 5 == 0)) for i in texts], "doc_id long, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, item), (2, None), (3, "")], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    copied = texts[1]
    rows = [(i, t, f"s{i % 3}") for i, t in texts.items()]
    rows += [(1000, copied, "s1"), (1001, copied + " end", None), (None, prose(901, 80), "s2"), (None, prose(902, 80), "s2"),
             (7, prose(903, 80), "s2"), (7, item, "s2"), (1002, prose(904, 15) + " " + item, "s1"), (1003, None, "s1"),
             (1004, "", None), (1005, prose(905, 50) + " jane.9@mail1.example.com " + prose(906, 50), "s2")]
    docs = spark.createDataFrame([(*r, 1.5, 2, "x", None, 7) for r in rows],
                                 "doc_id long, text string, source string, score double, row int, component_id string,"
                                 " repetition string, n_chars int")
    return folder, write_table(docs, "made-up"), item, copied, {t for i, t in texts.items() if i % 5 == 0}


def test_stages_drop_what_they_should_and_nothing_else(spark, corpus):
    folder, docs, item, copied, toxic = corpus
    columns = docs.columns
    gone = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = write_table(stage(spark, docs, folder), "stage")
        assert kept.columns == columns, name
        gone.append(docs.exceptAll(kept).collect())
        docs = kept
    toxicity, copies, contaminated, masked = gone
    assert sum(r.text in toxic for r in toxicity) >= 55 and sum(r.text not in toxic for r in toxicity) <= 5
    assert sorted(r.doc_id for r in copies) == [1000, 1001]
    assert sorted(r.text[-len(item):] for r in contaminated) == [item] * 2
    assert 1005 in {r.doc_id for r in masked}
    left = docs.collect()
    assert [r.doc_id for r in left].count(None) == 2 and [r.doc_id for r in left].count(7) == 2
    assert sum(r.text == copied for r in left) == 1
    assert {r.text for r in left if r.doc_id in (1003, 1004)} == {None, ""}
    assert "<email>" in next(r.text for r in left if r.doc_id == 1005)

    mixed = corpus_pipeline.STAGES[-1][1](spark, docs, folder).collect()
    texts = {r.text for r in left if r.text}
    assert all(any(t.startswith(r.text) for t in texts) for r in mixed)
    assert max(sum(m.text == t for m in mixed) for t in texts) <= 3
    # The heaviest source is taken whole at least once, rows without an id included.
    assert {r.text for r in left if r.source == "s2" and r.text} <= {r.text for r in mixed}


def test_stages_of_no_documents(spark, corpus):
    folder, docs, *_ = corpus
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.limit(0), folder).count() == 0, name


def test_run_returns_the_mix(spark, sf001):
    mixed = corpus_pipeline.run(spark, sf001)
    rows = mixed.groupBy("doc_id").count().collect()
    assert rows and max(r["count"] for r in rows) <= 3
    documents = spark.read.parquet(f"{sf001}/documents.parquet")
    assert len(rows) > 0.4 * documents.count() and mixed.columns == documents.columns
