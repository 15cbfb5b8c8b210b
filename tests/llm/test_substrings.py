import random

from scorelens.llm import substrings


def brute(texts, length):
    seen, out = set(), []
    for i, text in enumerate(texts):
        data = (text or "").encode()
        gone = set()
        for s in range(len(data) - length + 1):
            if data[s:s + length] in seen:
                gone.update(range(s, s + length))
            seen.add(data[s:s + length])
        runs = sum(1 for x in gone if x - 1 not in gone)
        out.append((i, len(data), len(gone), runs, bytes(b for j, b in enumerate(data) if j not in gone)))
    return out


def check(documents, texts, length):
    got = substrings.remove_repeats(documents(texts).repartition(4), length).collect()
    rows = sorted((r.doc_id, r.n_bytes, r.n_removed, len(r.spans), bytes(r.kept)) for r in got)
    assert rows == brute(texts, length)
    return sum(r[2] for r in rows)


def test_matches_brute_force(documents, odd_texts, prose):
    passage = prose(70, 40)
    texts = [*odd_texts, *(prose(i, 60) + passage[i:] + prose(i + 50, 30) for i in range(12))]
    texts += [passage[:100], passage[:99], passage[7:107] + "é" * 120, "é" * 60, passage + passage, prose(3, 60)]
    assert check(documents, texts, 100) > 2000


def test_short_strings_over_few_letters(documents):
    rng = random.Random(5)
    texts = ["".join(rng.choices("ab é", weights=[5, 3, 1, 1], k=rng.randint(0, 200))) for _ in range(40)]
    assert check(documents, texts, 12) > 100
    assert check(documents, texts, 30) >= 0


def test_empty_table_and_large_ids(spark, documents, prose):
    assert substrings.remove_repeats(documents([])).count() == 0
    docs = documents([prose(1, 50)] * 3, ids=[2 ** 62, 5, None])
    rows = {r.doc_id: r.n_removed for r in substrings.remove_repeats(docs).collect()}
    assert rows[5] == rows[None] == 0 and rows[2 ** 62] > 100
