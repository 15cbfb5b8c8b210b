"""The trie of the openings that conversations share.

A turn's id is a hash of its role and text in `TURN_BYTES` bytes, and a
conversation's key is its turns' ids, one after the other.  Keys are sorted
across the cluster and cut into blocks.  Each block's keys go into an adaptive
radix tree; where a whole number of turns ends on its paths, it gives a node of
the trie.  Openings that continue from one block to the next are known from the
blocks' neighbouring keys; their parts are added up at the end.  So a first turn
that most conversations share is spread over many blocks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorelens.llm.common import small_table, write_table
from scorelens.llm.radix_tree import Node, insert, top_down
from scorelens.operators.staging import stage

TURN_BYTES = 16

# A block ends at so many keys or bytes of keys, which bounds its tree.
BLOCK_KEYS, BLOCK_BYTES = 20_000, 8 << 20

# Conversation ids are listed by ranges of so many.
ID_RANGE = 100_000

NOTHING = hashlib.sha256().hexdigest()

_PART = ("depth long, conv_id long, parent_conv_id long, n_convs long, n_children long, n_leaves long, "
         "saved_tokens long, ends_sha256 string, shared binary, shared_parent binary")
_SUMS = ("n_convs", "n_children", "n_leaves", "saved_tokens")


def turn_sequences(turns: DataFrame) -> DataFrame:
    """Each conversation's turns in order: `conv_id` and `turns`, an array of
    (id, chars), where chars counts the characters of the text.

    `turns` has conv_id, turn, role and text.  Turns are ordered by number, null
    first, then role, then id; repeated rows are repeated turns, null roles and
    texts are empty ones, and rows without a conv_id belong nowhere.  Texts are
    replaced by ids before they are shuffled."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    said = F.concat(F.length(role).cast("string"), F.lit(":"), role, text)
    turn_id = F.unhex(F.substring(F.sha2(said, 256), 1, 2 * TURN_BYTES))
    turn = F.struct("turn", role.alias("role"), turn_id.alias("id"), F.length(text).cast("long").alias("chars"))
    return (turns.where("conv_id is not null").groupBy("conv_id")
            .agg(F.sort_array(F.collect_list(turn)).alias("turns"))
            .select("conv_id", F.transform("turns", lambda t: F.struct(t.id.alias("id"), t.chars.alias("chars")))
                    .alias("turns")))


def _equal_sequences(sequences: DataFrame) -> DataFrame:
    """Each distinct sequence once: its key, the conversations that consist of
    it, and a digest of their ids.

    Ids are joined by ranges first, so the digest of a sequence that very many
    conversations share reads few rows, one after the other."""
    keyed = sequences.select("conv_id", F.array_join(F.transform("turns", lambda t: F.hex(t.id)), "").alias("key"),
                             F.transform("turns", lambda t: t.chars).alias("chars"))
    keyed = write_table(keyed.select("conv_id", F.unhex("key").alias("key"), "chars"), "trie-keys")
    ids = F.array_sort(F.collect_list("conv_id"))
    listed = (keyed.groupBy(F.sha2("key", 256).alias("same"), F.floor(F.col("conv_id") / ID_RANGE).alias("range"))
              .agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n"),
                   F.array_join(F.transform(ids, lambda i: i.cast("string")), ",").alias("ids")))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, found = None, []
        for batch in batches:
            for row in batch.to_pylist():
                if held and held[0] == row["same"]:
                    held[2] += row["n"]
                    held[3].update(b"," + row["ids"].encode())
                else:
                    found += [held] if held else []
                    held = [row["same"], row["conv_id"], row["n"], hashlib.sha256(row["ids"].encode())]
            yield _digests(found)
            found = []
        yield _digests([held] if held else [])

    def _digests(found: list) -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict(
            {"conv_id": pa.array([x[1] for x in found], pa.int64()), "n": pa.array([x[2] for x in found], pa.int64()),
             "ends": pa.array([x[3].hexdigest() for x in found], pa.string())})

    ordered = listed.repartition("same").sortWithinPartitions("same", "range")
    return keyed.join(ordered.mapInArrow(digest, "conv_id long, n long, ends string"), "conv_id")


def _shared_turns(a: bytes, b: bytes) -> int:
    """How many turns two keys have in common at their start."""
    low, high = 0, min(len(a), len(b)) // TURN_BYTES
    while low < high:
        middle = (low + high + 1) // 2
        if a[:middle * TURN_BYTES] == b[:middle * TURN_BYTES]:
            low = middle
        else:
            high = middle - 1
    return low


def _names(key: bytes, depth: int) -> list[bytes]:
    """A name for each opening of `key` of up to `depth` turns."""
    running, names = hashlib.sha256(), []
    for d in range(depth + 1):
        names.append(running.digest()[:TURN_BYTES])
        running.update(key[d * TURN_BYTES:(d + 1) * TURN_BYTES])
    return names


class _Sums:
    """What is known of the conversations below a place in the radix tree."""

    __slots__ = ("conv", "n", "first", "last", "new", "tops", "leaves", "saved")

    def __init__(self) -> None:
        self.conv = self.first = self.last = None
        self.n = self.new = self.leaves = self.saved = 0
        self.tops: list[int] = []

    def add(self, conv: int, n: int, first: int, last: int) -> None:
        self.conv = conv if self.conv is None else min(conv, self.conv)
        self.first = first if self.first is None else min(first, self.first)
        self.last = last if self.last is None else max(last, self.last)
        self.n += n


def trie_nodes(rows: list[dict], before: int = -1, after: int = -1) -> list[dict]:
    """The trie nodes of a block of sorted distinct sequences (key, chars,
    conv_id, n, ends).

    The first key shares `before` turns with the key ahead of the block, the
    last `after` turns with the next one; -1 if there is none.  Nodes on these
    shared openings are parts, marked by their name in `shared`: added up over
    all blocks they give the whole node."""
    root = Node(b"")
    for place, row in enumerate(rows):
        insert(root, row["key"], place) if row["key"] else setattr(root, "value", place)
    nodes = top_down(root)
    sums = [_Sums() for _ in nodes]
    names = _names(rows[0]["key"], before), _names(rows[-1]["key"], after)
    found: list[dict] = []
    for place in range(len(nodes) - 1, -1, -1):
        (node, parent, above), below = nodes[place], sums[place]
        whole = above + len(node.label)
        ends = None
        if node.value is not None:
            row = rows[node.value]
            ends = row["ends"]
            below.add(row["conv_id"], row["n"], node.value, node.value)
            if not below.tops and not (node.value == len(rows) - 1 and whole // TURN_BYTES <= after):
                below.leaves = 1
        top = above // TURN_BYTES if parent >= 0 else -1
        for depth in range(whole // TURN_BYTES, top, -1):
            known = below.first == 0 and depth <= before
            goes_on = below.last == len(rows) - 1 and depth <= after
            chars = rows[below.first]["chars"][depth - 1] if depth else 0
            below.saved += chars * (below.n - (not known))
            for child in below.tops:
                found[child]["parent"] = len(found)
            shared = names[0][depth] if known else names[1][depth] if goes_on else None
            found.append({"depth": depth, "conv_id": below.conv, "n_convs": below.n, "n_children": below.new,
                          "n_leaves": below.leaves, "saved_tokens": below.saved, "ends_sha256": ends,
                          "shared": shared, "parent": None})
            below.tops, below.new, ends = [len(found) - 1], int(not known), None
        if parent >= 0:
            up = sums[parent]
            up.add(below.conv, below.n, below.first, below.last)
            up.new, up.leaves, up.saved = up.new + below.new, up.leaves + below.leaves, up.saved + below.saved
            up.tops += below.tops
        sums[place] = None
    for row in found:
        parent = found[row["parent"]] if row["parent"] is not None else {"shared": None, "conv_id": None}
        row["shared_parent"] = parent["shared"]
        row["parent_conv_id"] = None if parent["shared"] else parent["conv_id"]
    return found


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list[dict], dict | None]]:
    """The rows in blocks, each with the row after it."""
    block, size = [], 0
    for batch in batches:
        for row in batch.to_pylist():
            if len(block) >= BLOCK_KEYS or size + len(row["key"]) > BLOCK_BYTES and block:
                yield block, row
                block, size = [], 0
            block.append(row)
            size += len(row["key"])
    if block:
        yield block, None


def prefix_trie(sequences: DataFrame, partitions: int | None = None) -> DataFrame:
    """The trie of conversations' turns, one row per node.

    `sequences` holds `conv_id`, unique, and `turns` as `turn_sequences` gives
    them.  A node stands for an opening of `depth` turns that its `n_convs`
    members start with; `conv_id` is the smallest of them.  `parent_conv_id` is
    its parent's; `n_children` counts children and `n_leaves` the childless
    nodes below it, itself included; `saved_tokens` is how many characters need
    not be processed again below it if every opening is processed once; and
    `ends_sha256` is a digest of the ids of the members that end there.  Without
    conversations there are no nodes; those without turns end at the root.

    A conversation's ids must fit into a row: 24 bytes a turn."""
    spark = sequences.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = stage(_equal_sequences(sequences).repartitionByRange(n, "key").sortWithinPartitions("key")
                    .withColumn("part", F.spark_partition_id()))

    def edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = last = None
        for batch in batches:
            if len(batch):
                first, last = first or batch.slice(0, 1), batch.slice(len(batch) - 1)
        yield from (first, last) if first else ()

    def neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = sorted((r["part"], r["key"]) for b in batches for r in b.to_pylist())
        met = [(b[0], _shared_turns(a[1], b[1])) for a, b in pairwise(rows) if a[0] != b[0]]
        yield pa.RecordBatch.from_arrays([pa.array([x[i] for x in met], pa.int32()) for i in (0, 1)],
                                         ["part", "turns"])

    # Two numbers for each partition.
    keys = ordered.select("part", "key").mapInArrow(edges, "part int, key binary")
    met = dict(map(tuple, keys.coalesce(1).mapInArrow(neighbours, "part int, turns int").collect()))
    following = dict(zip([-1, *sorted(met)], sorted(met)))

    def grow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before = None
        for block, row in _blocks(batches):
            part = block[0]["part"]
            before = met.get(part, -1) if before is None else before
            later = following.get(part if part in met else -1)
            after = _shared_turns(block[-1]["key"], row["key"]) if row else met.get(later, -1)
            yield pa.RecordBatch.from_pylist(trie_nodes(block, before, after), schema)
            before = after

    schema = pa.schema([(name, {"long": pa.int64(), "string": pa.string(), "binary": pa.binary()}[kind])
                        for name, kind in (x.split() for x in _PART.split(", "))])
    parts = write_table(ordered.mapInArrow(grow, _PART), "trie-parts")
    joined = write_table(parts.where("shared is not null").groupBy("shared").agg(
        F.max("depth").alias("depth"), F.min("conv_id").alias("conv_id"),
        F.lit(None).cast("long").alias("parent_conv_id"), *[F.sum(c).alias(c) for c in _SUMS],
        F.max("ends_sha256").alias("ends_sha256"), F.max("shared_parent").alias("shared_parent")), "trie-shared")
    parents = small_table(joined.select(F.col("shared").alias("shared_parent"), F.col("conv_id").alias("above")))
    nodes = parts.where("shared is null").unionByName(joined).join(parents, "shared_parent", "left")
    return nodes.select("conv_id", "depth", F.coalesce("parent_conv_id", "above").alias("parent_conv_id"), *_SUMS,
                        F.coalesce("ends_sha256", F.lit(NOTHING)).alias("ends_sha256"))
