"""Removal of long strings that repeat anywhere in a corpus.

A byte goes if it lies in a string of `length` bytes that also starts earlier:
in a document with a smaller id, or earlier in the same one.  Strings may
overlap and never cross documents.

Comparing all strings of a corpus byte by byte would take one step per start.
Instead, each string picks an anchor: of the short pieces that it holds, the one
with the smallest hash.  Equal strings pick equal anchors at equal places, and
neighbouring strings mostly share one, so a text becomes a few dozen times
fewer segments than bytes: the stretches whose strings share an anchor.

1. Segments whose anchor occurs once in the corpus can't repeat.
2. Of equal segments, all but the first go entirely.
3. First segments that share an anchor with different ones, which is where
   repeats begin, end or were edited, are cut out and go through the same steps
   with longer anchors.  The last anchors are whole strings, which settles the
   rest exactly.

All comparisons are sums and minima by key, which tasks combine before the
shuffle, so a passage that a third of all documents hold is no hot spot.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scorelens.llm.common import small_table, text_slices, write_table
from scorelens.llm.text_arrays import StretchHasher, gather, joined_bytes

LENGTH = 100
_SLICE = 1 << 20


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every `width` neighbouring values."""
    done = 1
    while 2 * done <= width:
        values = np.minimum(values[:-done], values[done:])
        done *= 2
    return np.minimum(values[:len(values) - (width - done)], values[width - done:]) if width > done else values


def segments(texts: pa.Array, length: int, piece: int) -> tuple[np.ndarray, ...]:
    """Text, start, size, anchor hash and content hash of every segment, for
    anchors of `piece` bytes."""
    data, ends = joined_bytes(texts)
    none = (np.zeros(0, np.int64),) * 5
    if len(data) < length:
        return none
    hasher = StretchHasher(data)
    places = np.arange(len(data) - piece + 1)
    hashes = hasher(places, places + piece)
    # The place in the low bits makes the first of equal pieces the smallest.
    ranked = (hashes & np.uint64(0xFFFFFFFF00000000)) | places.astype(np.uint64)
    anchors = (_sliding_minimum(ranked, length - piece + 1) & np.uint64(0xFFFFFFFF)).astype(np.int64)
    inside = np.zeros(len(anchors), bool)
    for a, b in zip(ends, ends[1:]):
        inside[a:max(a, b - length + 1)] = True
    at = np.flatnonzero(inside)
    if not len(at):
        return none
    fresh = np.append(True, (np.diff(anchors[at]) != 0) | (np.diff(at) != 1))
    first = at[fresh]
    stop = at[np.append(np.flatnonzero(fresh)[1:], len(at)) - 1] + length
    text = np.searchsorted(ends, first, side="right") - 1
    # Halves are hashed apart, so that where a string is its own anchor, both
    # hashes together still tell strings apart that one would confuse.
    middle = (first + stop) // 2
    content = hasher(first, middle) * np.uint64(3) + hasher(middle, stop)
    return text, first - ends[text], stop - first, hashes[anchors[first]].view(np.int64), content.view(np.int64)


def _segments(length: int, piece: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, max_chars=_SLICE):
            text, start, size, anchor, content = segments(part["text"], length, piece)
            start = start + part["start"].to_numpy()[text]
            yield pa.RecordBatch.from_arrays(
                [part["id"].take(pa.array(text)), pa.array(start), pa.array(size), pa.array(anchor), pa.array(content)],
                ["id", "start", "size", "anchor", "content"])
    return run


def _cut_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes of the given spans of each text, one row per span."""
    for part in text_slices(batches, max_chars=_SLICE):
        spans = part["spans"].flatten()
        start, size = (spans.field(i).to_numpy() for i in (0, 1))
        owner = np.repeat(np.arange(len(part)), pa.compute.list_value_length(part["spans"]).to_numpy())
        data, ends = joined_bytes(part["text"])
        at = start + ends[owner]
        offsets = np.append(0, np.cumsum(size))
        texts = pa.LargeBinaryArray.from_buffers(
            pa.large_binary(), len(size), [None, pa.py_buffer(offsets), pa.py_buffer(gather(data, at, at + size))])
        yield pa.RecordBatch.from_arrays(
            [part["id"].take(pa.array(owner)), pa.array(start), texts.cast(pa.binary())], ["id", "start", "text"])


def _compare(parts: DataFrame, length: int, piece: int, place: Column) -> tuple[DataFrame, DataFrame]:
    """Compare the segments of `parts` (id, start, text) by anchors of `piece`
    bytes: the spans (id, start, size) that repeat earlier ones entirely, and
    those that may do so in part.

    A passage that many documents hold makes its anchor a hot key, and none of
    the tables joined here has a bound.  So they are written first and merged:
    adaptive execution splits a hot key only between plain shuffles, not below
    an aggregate."""
    found = parts.mapInArrow(_segments(length, piece), "id long, start long, size long, anchor long, content long")
    shared = write_table(found.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1").select("anchor"), "shared")
    segs = write_table(found.join(shared.hint("merge"), "anchor"), "segments")

    same = ["anchor", "content", "size"]
    firsts = write_table(segs.groupBy(*same).agg(F.min(place).alias("first")), "firsts")
    marked = segs.join(firsts.hint("merge"), same)
    mixed = write_table(firsts.groupBy("anchor").count().where("count > 1").select("anchor"), "mixed")
    return (marked.where(place > F.col("first")).select("id", "start", "size"),
            marked.where(place == F.col("first")).join(mixed.hint("merge"), "anchor")
            .select("id", "start", "size"))


def _merged(spans: DataFrame) -> DataFrame:
    """Maximal runs (id, start, stop) of overlapping or touching spans."""
    by = Window.partitionBy("id").orderBy("start", "stop")
    reach = F.max("stop").over(by.rowsBetween(Window.unboundedPreceding, -1))
    fresh = F.when(reach.isNull() | (F.col("start") > reach), 1).otherwise(0)
    return (spans.withColumn("fresh", fresh).withColumn("run", F.sum("fresh").over(by))
            .groupBy("id", "run").agg(F.min("start").alias("start"), F.max("stop").alias("stop"))
            .select("id", "start", "stop"))


def repeated_spans(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Maximal runs (id, start, stop) of bytes that repeat earlier ones, for
    `docs` (id long, text)."""
    widest = docs.select(F.max(F.octet_length("text")), F.max(F.abs("id"))).first()
    bits = int(widest[0] or 0).bit_length()
    place: Column
    if int(widest[1] or 0).bit_length() + bits < 63:
        place = F.shiftleft("id", bits) + F.col("start")
    else:
        place = F.col("id").cast("decimal(19,0)") * F.lit(2 ** 31).cast("decimal(10,0)") + F.col("start")

    parts = docs.select("id", F.lit(0).cast("long").alias("start"), "text")
    repeats, edges = _compare(parts, length, max(1, length // 3), place)
    for piece in (max(1, length * 4 // 5), length):
        spans = small_table(write_table(edges.groupBy("id").agg(
            F.collect_list(F.struct("start", "size")).alias("spans")), "edges"))
        parts = write_table(docs.join(spans, "id").select("id", "text", "spans").mapInArrow(
            _cut_out, "id long, start long, text binary"), "parts")
        more, edges = _compare(parts, length, piece, place)
        repeats = repeats.union(more)
    return _merged(repeats.select("id", "start", (F.col("start") + F.col("size")).alias("stop")))


def remove_repeats(docs: DataFrame, length: int = LENGTH, id_col: str = "doc_id") -> DataFrame:
    """Cut repeated strings out of every text: `id_col`, n_bytes, n_removed,
    spans (start and stop of each removed run, in UTF-8 bytes) and kept (the
    remaining bytes).

    Null counts as empty; texts shorter than `length` stay whole; an empty table
    gives an empty result; other columns are not read.  Ids are whole numbers;
    rows with equal ids do not count as earlier than each other where equal
    strings start at equal places.  Rows with a null id stay whole."""
    source = docs.select(F.col(id_col).cast("long").alias("id"), "text")
    runs = write_table(repeated_spans(source.where("id is not null"), length).groupBy("id").agg(
        F.sort_array(F.collect_list(F.struct("start", "stop"))).alias("spans")), "runs")
    spans = "array<struct<start: long, stop: long>>"

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            size, removed, kept = [], [], []
            for text, own in zip(part["text"], part["spans"].to_pylist()):
                data = (text.as_py() or "").encode()
                cuts = [0, *(x for s in own or () for x in (s["start"], s["stop"])), len(data)]
                rest = b"".join(data[a:b] for a, b in zip(cuts[::2], cuts[1::2]))
                size.append(len(data))
                removed.append(len(data) - len(rest))
                kept.append(rest)
            yield pa.RecordBatch.from_arrays(
                [part["id"], pa.array(size, pa.int64()), pa.array(removed, pa.int64()), part["spans"],
                 pa.array(kept, pa.binary())], ["id", "n_bytes", "n_removed", "spans", "kept"])

    joined = source.join(small_table(runs), "id", "left").select("id", "text", "spans")
    done = joined.mapInArrow(cut, f"id long, n_bytes long, n_removed long, spans {spans}, kept binary")
    return done.select(F.col("id").cast(docs.schema[id_col].dataType).alias(id_col), "n_bytes", "n_removed",
                       F.coalesce("spans", F.array().cast(spans)).alias("spans"), "kept")
