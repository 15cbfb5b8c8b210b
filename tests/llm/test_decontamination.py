import random
import re
from collections import Counter

from pyspark.sql import functions as F

from scorelens.llm import decontamination

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def words(text):
    return WORD.findall((text or "").translate(LOWER))


def brute(texts, items, n=13):
    windows = {}
    for i, text in items:
        w = words(text)
        for k in range(max(1, len(w) - n + 1) if w else 0):
            windows.setdefault(tuple(w[k:k + n]), set()).add(i)
    for d, text in enumerate(texts):
        w, hit, found = words(text), set(), set()
        for size in {len(x) for x in windows}:
            for k in range(len(w) - size + 1):
                if (x := tuple(w[k:k + size])) in windows:
                    hit.update(range(k, k + size))
                    found |= windows[x]
        yield d, len(w), len(hit), sorted(found)


def test_matches_brute_force(spark, documents, odd_texts, prose):
    items = [(i, prose(100 + i, 30)) for i in range(6)] + [
        (6, "Two Words"), (7, ""), (8, None), (9, "ÉCOLE été"), (10, prose(100, 30)), (11, "soso " * 20)]
    text = items[0][1]
    texts = odd_texts + [
        text, prose(3, 50) + " " + text.upper() + "! " + prose(4, 50), " ".join(text.split()[5:18]),
        " ".join(text.split()[5:17]), "and two, words; TWO WORDS two", "ÉCOLE été école été",
        "soso " * 50, text + " " + items[1][1], prose(5, 400) + " " + items[2][1]]
    bench = spark.createDataFrame(items, "item_id long, text string")
    got = decontamination.benchmark_overlap(documents(texts), bench).orderBy("doc_id").collect()
    assert [(r.doc_id, r.n_words, r.n_hit, r["items"]) for r in got] == list(brute(texts, items))
    assert sum(r.n_hit > 0 for r in got) >= 8


def test_near_matches_need_slop(spark, documents, prose):
    item = prose(7, 13).split()
    swapped = item[:4] + ["extra"] + [item[5], item[4]] + item[6:]
    docs = documents([" ".join(item), " ".join(swapped), " ".join(item[:6])])
    bench = spark.createDataFrame([(1, " ".join(item))], "item_id long, text string")
    rows = decontamination.benchmark_overlap(docs, bench, slop=2).orderBy("doc_id").collect()
    assert [(r["items"], r.near_items) for r in rows] == [([1], []), ([], [1]), ([], [])]


def test_near_matches_equal_brute_force(spark, documents):
    # Made-up texts of few words, so that windows nearly match often.
    rng = random.Random(2)
    draw = lambda n: [rng.choice("abcdefghij") for _ in range(n)]
    items = [(i, draw(6)) for i in range(12)]
    texts = [draw(80) for _ in range(40)] + [items[0][1] * 3]
    counts = Counter(w for t in texts for w in t)
    bench = spark.createDataFrame([(i, " ".join(w)) for i, w in items], "item_id long, text string")
    got = {r.doc_id: r for r in decontamination.benchmark_overlap(
        documents([" ".join(t) for t in texts]), bench, window=4, slop=1).collect()}
    for d, text in enumerate(texts):
        exact, near = set(), set()
        for i, item in items:
            for w in (item[k:k + 4] for k in range(3)):
                offset = min(range(4), key=lambda o: (counts[w[o]], o))
                for start in (p - offset for p, word in enumerate(text) if word == w[offset]):
                    if set(w) <= set(text[max(0, start - 1):start + 5]):
                        (exact if start >= 0 and text[start:start + 4] == w else near).add(i)
        assert (got[d]["items"], got[d].near_items) == (sorted(exact), sorted(near - exact))


def test_empty_tables_and_equal_ids(spark, documents, prose):
    text = prose(8, 20)
    docs = documents([text, prose(9, 10)], ids=[5, 5])
    bench = spark.createDataFrame([(1, text)], "item_id long, text string")
    rows = decontamination.benchmark_overlap(docs, bench).collect()
    assert sorted((r.doc_id, r.n_words, r.n_hit) for r in rows) == [(5, 10, 0), (5, 20, 20)]
    assert decontamination.benchmark_overlap(docs.limit(0), bench).count() == 0
    rows = decontamination.benchmark_overlap(docs, bench.limit(0)).collect()
    assert [r.n_hit for r in rows] == [0, 0]


def test_share_that_contaminates(spark):
    rows = spark.createDataFrame([(0, 0), (0, 5), (1, 20), (1, 21)], "hit long, n long")
    flag = decontamination.contaminated(F.col("hit"), F.col("n"))
    assert [r[0] for r in rows.select(flag).collect()] == [False, False, True, False]
