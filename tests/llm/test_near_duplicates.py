import random
import re

import numpy as np

from scorelens.llm import near_duplicates
from scorelens.llm.components import connected_components

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def shingles(text, size):
    w = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
    return {tuple(w[i:i + size]) for i in range(max(1, len(w) - size + 1))} if w else set()


def brute(texts, size, threshold=80):
    sets = [shingles(t, size) for t in texts]
    of = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= threshold * len(a | b) and of[i] != of[j]:
                low, high = sorted((of[i], of[j]))
                of = [low if x == high else x for x in of]
    return [(i, len(s), of[i]) for i, s in enumerate(sets)]


def edited(text, seed, share):
    rng = random.Random(seed)
    return " ".join("new" + str(rng.random())[2:8] if rng.random() < share else w for w in text.split())


def check(documents, texts, size):
    got = near_duplicates.near_duplicate_classes(documents(texts), shingle=size).collect()
    assert sorted((r.doc_id, r.n_shingles, r.component_id) for r in got) == brute(texts, size)


def test_matches_brute_force(documents, odd_texts, prose):
    texts = odd_texts + [edited(prose(i % 6, 120), i, 0.03 * (i % 5)) for i in range(90)]
    texts += [prose(50, 60).upper(), prose(50, 60) + "  \n"]
    check(documents, texts, 2)
    check(documents, texts, 5)


def test_a_cluster_of_many_blocks(documents, prose):
    base = prose(3, 100)
    check(documents, [edited(base, i, 0.05) for i in range(350)], 2)


def test_unlinked_documents_of_a_cluster_are_compared_in_bounded_groups(documents, prose, monkeypatch):
    resolve = near_duplicates._resolve

    def bounded(threshold):
        def run(table):
            assert table.num_rows <= 80, "a group holds more than two blocks"
            return resolve(threshold)(table)
        return run

    monkeypatch.setattr(near_duplicates, "BLOCK", 20)
    monkeypatch.setattr(near_duplicates, "_resolve", bounded)
    # One template with a part of its own in each text, and a few near copies.
    texts = [f"{prose(1, 100)} {prose(10 + i % 190, 25)}" + " end" * (i >= 190) for i in range(200)]
    check(documents, texts, 2)


def test_less_similar_documents_come_first_in_every_bucket(spark):
    # One document for each table shares just that table's minhashes with the last two.
    rows, ours = [], list(range(near_duplicates.HASHES))
    for i in range(near_duplicates.HALVES):
        for j in range(near_duplicates.HALVES):
            same = {2 * i, 2 * i + 1, 2 * (near_duplicates.HALVES + j), 2 * (near_duplicates.HALVES + j) + 1}
            other = [k if k in same else 1000 * len(rows) + 77 + k for k in ours]
            rows.append((len(rows), 9, other))
    rows += [(100, 9, ours), (101, 9, ours[:-1] + [500])]
    links = near_duplicates._candidate_links(spark.createDataFrame(rows, "id long, n_shingles long, hashes array<long>"))
    assert {r.node: r.component for r in connected_components(links).collect()} == {100: 100, 101: 100}


def test_empty_table_and_equal_ids(documents, prose):
    assert near_duplicates.near_duplicate_classes(documents([]), 2).count() == 0
    docs = documents([prose(1, 50), prose(1, 50), prose(2, 50), None], ids=[4, 4, 9, None])
    rows = near_duplicates.near_duplicate_classes(docs, 2).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0) for r in rows) == [(0, 0), (4, 4), (4, 4), (9, 9)]


def test_linking_stops_at_the_threshold():
    a, b, c = np.arange(9, dtype=np.uint64), np.arange(1, 10, dtype=np.uint64), np.arange(2, 11, dtype=np.uint64)
    assert near_duplicates.link_sets([a, b, c], 80, np.arange(3)) == [(0, 1), (1, 2)]
    assert near_duplicates.link_sets([a, b, c], 81, np.arange(3)) == []


def test_components_of_a_long_path_and_a_star(spark):
    links = [(i, i + 1) for i in range(10, 60)] + [(100, i) for i in range(101, 140)] + [(7, 7), (None, 3)]
    rows = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r.node: r.component for r in rows} == {
        **{i: 10 for i in range(10, 61)}, **{i: 100 for i in range(100, 140)}}
    assert len(rows) == 91
