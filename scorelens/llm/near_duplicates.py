"""Near-duplicate documents by MinHash with tensored banding.

Two documents are linked if the Jaccard similarity of their sets of word
shingles reaches a threshold; linked documents form classes.

Ordinary banding needs a few fresh minhashes for every table.  Here two
collections of `HALVES` small hashes (each of `ROWS` minhashes) are combined
pair by pair: every small hash of one with every one of the other gives a
table key.  So 2 * 8 * 2 = 32 minhashes make 64 tables of four minhashes each,
which would take 256 minhashes otherwise.  A pair at similarity 0.8 shares no
table with a probability of 0.0006, a pair at 0.9 of 0.000003.

Candidates are confirmed on whole shingle sets:

* equal sets collapse to one first, so copies cost one row each;
* every document of a table's bucket is tied to the bucket's first document,
  and ties that the 32 minhashes make hopeless are cut.  Where that leaves a
  bucket in parts, members of different parts are compared with each other.
  What hangs together is a cluster of possible links;
* clusters are resolved exactly in blocks of bounded size.  In a cluster of
  many blocks, those of documents outside its largest class are then paired
  with every block, so no link between classes is lost, no task holds more than
  two blocks at a time and no pairs of documents are written out.  The number
  of paired blocks grows with the square of the documents that stay unlinked.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorelens.llm.common import small_table, text_slices, write_table
from scorelens.llm.components import connected_components
from scorelens.llm.text_arrays import StretchHasher, joined_bytes, lower_ascii, mix, word_spans

HALVES, ROWS = 8, 2
HASHES = 2 * HALVES * ROWS

# Candidates agree in at least half of the minhashes: at similarity 0.8 fewer
# agree with a probability of 0.000005.
LEAST_EQUAL = HASHES // 2

# Documents resolved together.
BLOCK = 100


def shingle_sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted hashes of each text's distinct shingles of `size` lower-cased
    words, one text after the other, and where each text's begin.  A text of
    fewer words, but not none, has its whole sequence as the one shingle."""
    data, ends = joined_bytes(texts)
    data = lower_ascii(data)
    starts, stops, first = word_spans(data, ends)
    words = StretchHasher(data)(starts, stops)
    count = np.diff(first)
    doc = np.repeat(np.arange(len(texts)), count)
    place = np.arange(len(words)) - first[:-1][doc]
    length = np.minimum(size, count[doc])
    rolled = words.copy()
    for k in range(1, size):
        following = np.zeros_like(words)
        following[:-k or None] = words[k:]
        rolled = np.where(k < length, mix(rolled * np.uint64(3) + following), rolled)
    keep = place + length <= count[doc]
    doc, rolled = doc[keep], rolled[keep]
    order = np.lexsort((rolled, doc))
    doc, rolled = doc[order], rolled[order]
    fresh = np.ones(len(doc), bool)
    fresh[1:] = (doc[1:] != doc[:-1]) | (rolled[1:] != rolled[:-1])
    doc, rolled = doc[fresh], rolled[fresh]
    return rolled, np.searchsorted(doc, np.arange(len(texts) + 1))


def _signatures(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            sets, bounds = shingle_sets(part["text"], size)
            n = np.diff(bounds)
            some, at = n > 0, bounds[:-1][n > 0]
            hashes = np.zeros((len(n), HASHES), np.int64)
            digest = np.zeros((2, len(n)), np.int64)
            if len(at):
                for k in range(HASHES):
                    hashes[some, k] = np.minimum.reduceat(mix(sets, k + 1), at).view(np.int64)
                for k in range(2):
                    digest[k, some] = np.add.reduceat(mix(sets, 101 + k), at).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [part["id"], pa.array(n, pa.int64()), pa.array(digest[0]), pa.array(digest[1]),
                 pa.ListArray.from_arrays(np.arange(0, hashes.size + 1, HASHES, dtype=np.int32),
                                          pa.array(hashes.ravel()))],
                ["id", "n_shingles", "digest", "digest2", "hashes"])
    return run


def _sets(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            sets, bounds = shingle_sets(part["text"], size)
            yield pa.RecordBatch.from_arrays(
                [part["id"], part["cluster"], part["blocks"],
                 pa.array([sets[a:b].tobytes() for a, b in zip(bounds, bounds[1:])], pa.binary())],
                ["id", "cluster", "blocks", "shingles"])
    return run


def link_sets(sets: list[np.ndarray], threshold: int, labels: np.ndarray) -> list[tuple[int, int]]:
    """Links that tie together everything that is linked among `sets`.

    Works outwards from one set at a time and compares it only with those not
    reached yet.  Sets with equal `labels` count as tied already."""
    sizes = np.array([len(s) for s in sets])
    open_ = np.ones(len(sets), bool)
    found = []
    for first in range(len(sets)):
        if not open_[first]:
            continue
        known = open_ & (labels == labels[first])
        open_ &= ~known
        reached = list(np.flatnonzero(known))
        while reached:
            x = reached.pop()
            rest = np.flatnonzero(open_ & (100 * sizes >= threshold * sizes[x])
                                  & (threshold * sizes <= 100 * sizes[x]))
            if not len(rest):
                continue
            items = np.concatenate([sets[i] for i in rest])
            at = np.searchsorted(sets[x], items)
            same = sets[x][np.minimum(at, sizes[x] - 1)] == items
            common = np.add.reduceat(same.astype(np.int64), np.cumsum(sizes[rest]) - sizes[rest])
            union = sizes[rest] + sizes[x] - common
            for i in rest[100 * common >= threshold * union]:
                found.append((x, i))
                if open_[i]:
                    more = open_ & (labels == labels[i])
                    open_ &= ~more
                    reached.extend(np.flatnonzero(more))
    return found


def _resolve(threshold: int):
    def run(table: pa.Table) -> pa.Table:
        ids = np.array(table["id"].to_pylist())
        sets = [np.frombuffer(x, np.uint64) for x in table["shingles"].to_pylist()]
        found = link_sets(sets, threshold, np.array(table["label"].to_pylist()))
        pairs = ids[np.array(found, np.int64).reshape(-1, 2)]
        return pa.table({"a": pa.array(pairs[:, 0], pa.int64()), "b": pa.array(pairs[:, 1], pa.int64())})
    return run


def _packed(hashes: Column) -> Column:
    """The last byte of every minhash, eight to a number."""
    def number(k: int) -> Column:
        parts = [F.shiftleft(hashes[k + r].bitwiseAND(F.lit(255)), 8 * r) for r in range(8)]
        return reduce(Column.bitwiseOR, parts)
    return F.array(*map(number, range(0, HASHES, 8)))


def _may_link(a: str, b: str) -> Column:
    """Whether two packed signatures agree in `LEAST_EQUAL` minhashes.  Bytes
    can agree where minhashes differ, which only adds candidates."""
    def unequal(k: int) -> Column:
        bits = F.col(a)[k].bitwiseXOR(F.col(b)[k])
        for shift in (4, 2, 1):
            bits = bits.bitwiseOR(F.shiftrightunsigned(bits, shift))
        return F.bit_count(bits.bitwiseAND(F.lit(0x0101010101010101)))
    return sum(map(unequal, range(1, HASHES // 8)), unequal(0)) <= HASHES - LEAST_EQUAL


def _candidate_links(sets: DataFrame) -> DataFrame:
    """Ties (a, b) that hang together any two documents of a bucket whose
    minhashes allow a link."""
    small = [F.xxhash64(F.lit(i), *(F.col("hashes")[ROWS * i + r] for r in range(ROWS)))
             for i in range(2 * HALVES)]
    keys = sets.select("id", F.array(*small).alias("small")).select(
        "id", F.explode(F.array(*(F.xxhash64(F.col("small")[i], F.col("small")[HALVES + j])
                                  for i in range(HALVES) for j in range(HALVES)))).alias("key"))
    buckets = keys.groupBy("key").agg(F.min("id").alias("a"), F.max("id").alias("last")).where("last > a")
    shared = write_table(keys.join(buckets, "key").select("key", "a", "id"), "buckets")
    signatures = sets.select("id", _packed(F.col("hashes")).alias("signature"))
    ends = [signatures.select(F.col("id").alias(x), F.col("signature").alias(f"signature_{x}")) for x in "ab"]
    ties = shared.where("id > a").select("a", F.col("id").alias("b")).distinct().join(ends[0], "a").join(ends[1], "b")
    ties = write_table(ties.where(_may_link("signature_a", "signature_b")).select("a", "b"), "ties")

    # A bucket's first document can reject members that others would accept.
    # Where that leaves a bucket in several parts, those outside the first
    # document's part are compared with all members of other parts.
    parts = connected_components(ties)
    named = write_table(shared.join(parts, shared["id"] == parts["node"], "left").select(
        "key", "id", F.coalesce("component", "id").alias("part")), "parts")
    split = named.groupBy("key").agg(F.min("part").alias("least"), F.max("part").alias("most"),
                                     F.min_by("part", "id").alias("main")).where("least < most")
    members = write_table(named.join(split.select("key", "main"), "key").join(signatures, "id"), "members")
    others = members.where("part <> main").select(
        "key", F.col("part").alias("a"), F.col("signature").alias("signature_a"))
    found = others.join(members.withColumnRenamed("signature", "signature_b"), "key").where(
        (F.col("a") != F.col("part")) & _may_link("signature_a", "signature_b"))
    return ties.union(found.select("a", F.col("part").alias("b")).distinct())


def near_duplicate_classes(docs: DataFrame, shingle: int = 5, threshold: int = 80,
                           id_col: str = "doc_id") -> DataFrame:
    """The class of every document: `id_col`, n_shingles (size of its set) and
    component_id, the smallest id that links reach.

    `docs` has `id_col` (whole numbers) and `text`; other columns are not
    read.  Words are runs without ASCII white space, lower-cased in A-Z.
    Documents are linked if 100 * |common| >= `threshold` * |all shingles|.
    Null, empty and blank texts have empty sets and link with nothing, not
    even each other; rows with equal ids belong to one class.  A null id counts
    for nothing and gets the component of its copies, if it has any.  An empty
    table gives an empty result."""
    source = docs.select(F.col(id_col).cast("long").alias("id"), "text")
    signed = write_table(source.mapInArrow(_signatures(shingle), (
        "id long, n_shingles long, digest long, digest2 long, hashes array<long>")), "signatures")
    same = ["n_shingles", "digest", "digest2"]
    filled = signed.where("n_shingles > 0 and id is not null")
    # One row for each distinct set; the copies' hashes are equal.
    sets = write_table(filled.groupBy(*same).agg(
        F.min("id").alias("id"), F.min_by("hashes", "id").alias("hashes")), "sets")

    clusters = connected_components(_candidate_links(sets))
    sizes = clusters.groupBy("component").count().select(
        "component", F.ceil(F.col("count") / BLOCK).cast("int").alias("blocks"))
    members = write_table(clusters.join(sizes, "component").select(
        F.col("node").alias("id"), F.col("component").alias("cluster"), "blocks"), "clusters")
    texts = source.join(small_table(members), "id").repartition("id")
    whole = write_table(texts.mapInArrow(_sets(shingle), (
        "id long, cluster long, blocks int, shingles binary")), "shingles")
    links = _cluster_links(whole, threshold)

    classes = connected_components(links)
    merged = sets.join(classes, sets["id"] == classes["node"], "left").select(
        *same, F.coalesce("component", "id").alias("component"))
    named = signed.join(merged, same, "left")
    return named.select(F.col("id").cast(docs.schema[id_col].dataType).alias(id_col), "n_shingles",
                        F.coalesce("component", "id").alias("component_id"))


def _cluster_links(whole: DataFrame, threshold: int) -> DataFrame:
    """Links (a, b) that connect what is linked in each cluster."""
    pairs = "a long, b long"
    block = F.pmod(F.xxhash64("id"), F.col("blocks"))
    # The cluster's first document joins every block, so that blocks of one
    # large class find each other.
    heads = F.when(F.col("id") == F.col("cluster"), F.sequence(F.lit(0), F.col("blocks") - 1))
    placed = whole.select("id", "cluster", "shingles", F.col("id").alias("label"), F.explode(
        F.coalesce(heads, F.array(block.cast("int")))).alias("block"))
    links = write_table(placed.groupBy("cluster", "block").applyInArrow(_resolve(threshold), pairs), "found")

    wide = whole.where("blocks > 1")
    if wide.isEmpty():
        return links
    classes = connected_components(links)
    wide = wide.join(classes, wide["id"] == classes["node"], "left").select(
        "id", "cluster", "blocks", "shingles", F.coalesce("component", "id").alias("label"))
    counts = wide.groupBy("cluster", "label").count().groupBy("cluster").agg(
        F.max(F.struct("count", "label")).alias("largest"), F.sum("count").alias("all"))
    counts = counts.select("cluster", F.col("largest.label").alias("largest"), *(
        F.ceil(n / BLOCK).cast("int").alias(name) for name, n in (
            ("outer", F.col("all") - F.col("largest.count")), ("inner", F.col("largest.count")))))
    # Blocks of documents outside the largest class come first.  Each of them
    # meets every block, itself too; blocks of the largest class meet only them.
    outside = F.col("label") != F.col("largest")
    own = F.when(outside, F.pmod(F.xxhash64("id"), F.col("outer"))).otherwise(
        F.col("outer") + F.pmod(F.xxhash64("id"), F.col("inner"))).cast("int")
    last = F.col("outer") - 1 + F.when(outside, F.col("inner")).otherwise(0)
    placed = (wide.join(counts.where("outer > 0"), "cluster")
              .select("id", "cluster", "shingles", "label", own.alias("own"),
                      F.explode(F.sequence(F.lit(0), last)).alias("other"))
              .withColumn("block", F.struct(F.least("own", "other").alias("one"),
                                            F.greatest("own", "other").alias("two"))))
    return links.union(write_table(placed.drop("own", "other").groupBy("cluster", "block").applyInArrow(
        _resolve(threshold), pairs), "found"))
