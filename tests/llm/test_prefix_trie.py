"""The conversations are made up."""

import hashlib
import random
from collections import Counter, defaultdict

import pytest

from scorelens.llm import prefix_trie as trie
from scorelens.llm.radix_tree import Node, insert, top_down


def brute_force(turns):
    """{(depth, smallest member): node} from lists of (role, text) by conversation."""
    members = defaultdict(list)
    for conv, said in turns.items():
        for depth in range(len(said) + 1):
            members[tuple(said[:depth])].append(conv)
    children = Counter(path[:-1] for path in members if path)
    leaves, saved = Counter(), Counter()
    for path in members:
        cost = (len(members[path]) - 1) * len(path[-1][1]) if path else 0
        for depth in range(len(path) + 1):
            leaves[path[:depth]] += not children[path]
            saved[path[:depth]] += cost
    found = []
    for path, convs in members.items():
        ends = ",".join(map(str, sorted(c for c in convs if len(turns[c]) == len(path))))
        found.append((min(convs), len(path), min(members[path[:-1]]) if path else None, len(convs), children[path],
                      leaves[path], saved[path], hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(found, key=str)


def sequences(spark, turns):
    """As `turn_sequences`, with conversations that have no turns."""
    rows = [(c, i, *t) for c, said in turns.items() for i, t in enumerate(said)]
    made = trie.turn_sequences(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    ids = spark.createDataFrame([(c,) for c in turns], "conv_id long")
    return ids.join(made, "conv_id", "left").selectExpr("conv_id", "coalesce(turns, slice(turns, 1, 0), array()) turns")


def made_up(n, seed, same_start):
    rng = random.Random(seed)
    said = {}
    for c in range(n):
        turns = [(rng.choice(["user", "assistant"]), rng.choice(["a", "", "né 🙂", "same"])) for _ in range(rng.randint(0, 5))]
        said[c * 7 % 1000 + c] = [("system", "start")] * same_start + turns
    return said


@pytest.mark.parametrize("block,same_start", [(3, 1), (50, 0), (20_000, 2)])
def test_equals_brute_force(spark, monkeypatch, block, same_start):
    monkeypatch.setattr(trie, "BLOCK_KEYS", block)
    monkeypatch.setattr(trie, "ID_RANGE", 10)
    said = made_up(300, block, same_start)
    got = [tuple(r) for r in trie.prefix_trie(sequences(spark, said), partitions=5).collect()]
    assert sorted(got, key=str) == brute_force(said)


def test_one_very_long_and_many_equal_conversations(spark):
    said = {c: [("user", "same"), ("assistant", "again")] for c in range(500)}
    said[1000] = [("user", str(i % 3)) for i in range(3000)]
    nodes = {(r.conv_id, r.depth): r for r in trie.prefix_trie(sequences(spark, said)).collect()}
    assert len(nodes) == 3003
    root, same, last = nodes[0, 0], nodes[0, 2], nodes[1000, 3000]
    assert (root.n_convs, root.n_children, root.n_leaves, root.saved_tokens) == (501, 2, 2, 499 * 9)
    assert same.n_convs == 500 and same.ends_sha256 == hashlib.sha256(",".join(map(str, range(500))).encode()).hexdigest()
    assert last.parent_conv_id == 1000 and last.n_leaves == 1 and last.n_children == 0


def test_odd_turns(spark):
    schema = "conv_id long, turn long, role string, text string, key string, part int, n long"
    rows = [(1, 2, "b", "x"), (1, None, "a", "first"), (1, 2, "a", "y"), (2, 5, None, None), (2, 5, None, None),
            (3, 0, "", ""), (None, 1, "a", "z")]
    turns = spark.createDataFrame([(*r, "k", 7, 8) for r in rows], schema)
    got = {(r.conv_id, r.depth): r for r in trie.prefix_trie(trie.turn_sequences(turns)).collect()}
    said = {1: [("a", "first"), ("a", "y"), ("b", "x")], 2: [("", "")] * 2, 3: [("", "")]}
    assert sorted(map(tuple, got.values()), key=str) == brute_force(said)
    assert trie.prefix_trie(trie.turn_sequences(turns.limit(0))).count() == 0


def test_radix_tree_keeps_every_key_in_order():
    rng = random.Random(1)
    keys = {bytes(rng.choices(range(rng.choice([2, 20, 60, 256])), k=rng.randint(1, 6))) for _ in range(3000)}
    root = Node(b"")
    for key in rng.sample(sorted(keys), len(keys)):
        insert(root, key, key)
    nodes = top_down(root)
    assert {n.value for n, *_ in nodes} - {None} == keys
    widths = {len(n.children) for n, *_ in nodes}
    assert 256 in widths and any(16 < w <= 48 for w in widths)
    for node, _, above in nodes:
        below = [child.label[0] for child in node.in_order()]
        assert below == sorted(below)
        assert node.value is None or len(node.value) == above + len(node.label)
