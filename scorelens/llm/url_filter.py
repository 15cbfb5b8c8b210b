"""URL filters as a cascade of Bloom filters.

A Bloom filter holds the listed keys, but also lets some others pass.  All keys
that can ever be asked are those of the corpus, so the ones that pass wrongly
are known: a second filter holds them, a third the listed keys that the second
lets pass, and so on until nothing passes wrongly.  The number of the first
filter that rejects a key then tells exactly whether the key is listed.

The cascade is a few bits per listed key and is sent to the tasks, so pages are
judged where they are read, without a join.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scorelens.llm.common import ascii_lower, write_table
from scorelens.llm.text_arrays import mix

# Largest cascade sent to the tasks; longer lists are split by key into
# several cascades that are asked one after the other.
MAX_BYTES = 32 << 20


def url_parts(url: Column | str) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty without `://`."""
    url = F.coalesce(url, F.lit(""))
    at = F.locate("://", url)
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")
    host = F.regexp_extract(rest, "^[^/?#]*", 0)
    path = F.regexp_extract(F.substring(rest, F.length(host) + 1, F.length(rest)), "^[^?#]*", 0)
    return ascii_lower(host), path


def url_keys(host: Column, path: Column, lengths: list[int]) -> Column:
    """All keys that could list a URL: the host and every domain above it, with
    the first characters of the path in each of the given lengths."""
    labels = F.split(host, r"\.")
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)),
                          lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    starts = F.filter(F.array(*(F.when(F.length(path) >= n, F.substring(path, 1, n)) for n in lengths)),
                      lambda x: x.isNotNull())
    return F.array_distinct(F.flatten(F.transform(domains, lambda d: F.transform(
        starts, lambda s: F.concat(d, s)))))


def _hashed(key: Column) -> list[Column]:
    return [F.xxhash64(key), F.xxhash64(F.lit("second"), key)]


class Bloom:
    """One filter: an array of bits and the number of bits set per key."""

    def __init__(self, level: int, n: int, rate: float):
        self.level, self.probes = level, max(1, round(-np.log2(rate)))
        self.bits = np.zeros(int(max(64, n * self.probes * 1.45)) // 64 + 1, np.uint64)

    def places(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        a, b = mix(first, self.level), mix(second, self.level) | np.uint64(1)
        steps = np.arange(self.probes, dtype=np.uint64)[:, None]
        return (a + steps * b) % np.uint64(64 * len(self.bits))

    def passes(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        at = self.places(first, second)
        return (self.bits[at >> np.uint64(6)] >> (at & np.uint64(63)) & np.uint64(1)).all(axis=0)

    def fill(self, keys: DataFrame) -> None:
        """Set the bits of `keys` (first, second): tasks send the words that
        they fill, which come together by bitwise or."""
        def words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for b in batches:
                at = np.unique(self.places(*_pair(b)))
                word, start = np.unique(at >> np.uint64(6), return_index=True)
                if len(word):
                    value = np.bitwise_or.reduceat(np.uint64(1) << (at & np.uint64(63)), start)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(word.view(np.int64)), pa.array(value.view(np.int64))], ["word", "value"])
        filled = keys.mapInArrow(words, "word long, value long").groupBy("word").agg(
            F.bit_or("value").alias("value")).toArrow()
        self.bits[filled["word"].to_numpy()] = filled["value"].to_numpy().view(np.uint64)


def _pair(batch) -> tuple[np.ndarray, np.ndarray]:
    return tuple(batch[c].to_numpy(zero_copy_only=False).view(np.uint64) for c in ("first", "second"))


def listed_by(cascade: list[Bloom], first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Whether each key of the universe is listed: filters 0, 2, 4, ... hold
    listed keys, the others unlisted ones."""
    listed, open_ = np.zeros(len(first), bool), np.ones(len(first), bool)
    for level, bloom in enumerate(cascade):
        at = np.flatnonzero(open_)
        rejected = at[~bloom.passes(first[at], second[at])]
        listed[rejected] = level % 2 == 1
        open_[rejected] = False
    # What the last filter lets pass is of the kind that it holds.
    listed[open_] = len(cascade) % 2 == 1
    return listed


def build_cascades(listed: DataFrame, universe: DataFrame, max_bytes: int = MAX_BYTES) -> list[list[Bloom]]:
    """Cascades over the distinct keys `universe` (key), one per share of the
    keys by hash, that tell which are in `listed` (key)."""
    universe = universe.select("key").distinct()
    kinds = write_table(universe.join(listed.select("key").distinct().withColumn("on", F.lit(True)),
                                      "key", "left")
                        .select(*(c.alias(n) for c, n in zip(_hashed(F.col("key")), ("first", "second"))),
                                F.coalesce("on", F.lit(False)).alias("listed")), "universe")
    n = kinds.where("listed").count()
    shares = max(1, -(-n * 6 // max_bytes))
    return [_cascade(kinds.where(F.pmod("first", F.lit(shares)) == s)) for s in range(shares)]


def _cascade(keys: DataFrame) -> list[Bloom]:
    held, others = keys.where("listed"), keys.where("not listed")
    levels: list[Bloom] = []
    while n := held.count():
        rate = min(0.5, max(0.7 * n / max(1, others.count()), 2 ** -20)) if not levels else 0.5
        bloom = Bloom(len(levels), n, rate)
        bloom.fill(held)
        levels.append(bloom)

        def passing(batches: Iterator[pa.RecordBatch], bloom=bloom) -> Iterator[pa.RecordBatch]:
            for b in batches:
                yield b.filter(pa.array(bloom.passes(*_pair(b))))
        held, others = write_table(others.mapInArrow(passing, keys.schema), "passing"), held
    return levels


def mark_listed(rows: DataFrame, keys: str, cascades: list[list[Bloom]], into: str) -> DataFrame:
    """Add `into`: the keys of the array column `keys` that are listed."""
    columns = rows.columns
    rows = rows.withColumns({"first": F.transform(keys, lambda k: _hashed(k)[0]),
                             "second": F.transform(keys, lambda k: _hashed(k)[1])})
    flags = []
    for share, cascade in enumerate(cascades):
        def run(batches: Iterator[pa.RecordBatch], share=share, cascade=cascade) -> Iterator[pa.RecordBatch]:
            for b in batches:
                first, second = (b[c].flatten().to_numpy(zero_copy_only=False) for c in ("first", "second"))
                on = (first % len(cascades) == share) & listed_by(
                    cascade, first.view(np.uint64), second.view(np.uint64))
                sizes = pa.compute.list_value_length(b["first"]).to_numpy(zero_copy_only=False)
                ends = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [*b.columns, pa.ListArray.from_arrays(ends, pa.array(on))],
                    [*b.schema.names, f"on{share}"])
        schema = T.StructType([*rows.schema.fields, T.StructField(f"on{share}", T.ArrayType(T.BooleanType()))])
        rows = rows.mapInArrow(run, schema)
        flags.append(F.col(f"on{share}"))
    on = reduce(lambda a, b: F.zip_with(a, b, lambda x, y: x | y), flags)
    found = F.filter(F.zip_with(keys, on, lambda k, x: F.when(x, k)), lambda k: k.isNotNull())
    return rows.select(*columns, found.alias(into))


def judge_urls(pages: DataFrame, rules: dict[str, str], blocked_hosts: DataFrame,
               id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """Judge every URL: `id_col`, host, path, rule, verdict.

    `rules` gives `host/path` keys with their verdicts, `allow` or `block`.  A
    rule fits its host and all subdomains if the path starts with the rule's;
    the longest wins.  Where none fits, `blocked_hosts` (key) decides: hosts in
    it, and their subdomains, are blocked and all others allowed.

    Null URLs and those without `://` have an empty host and path, which no
    rule fits; repeated rows are judged alike; an empty table gives an empty
    result.  Other columns are not read."""
    host, path = url_parts(F.col(url_col))
    lengths = sorted({len(r) - r.index("/") for r in rules})
    parts = pages.select(F.col(id_col), host.alias("host"), path.alias("path"))
    keyed = write_table(parts.withColumns({
        "rule_keys": url_keys(F.col("host"), F.col("path"), lengths),
        "host_keys": url_keys(F.col("host"), F.col("path"), [0])}), "urls")
    asked = keyed.select(F.explode("rule_keys").alias("key"))
    hosts = keyed.select(F.explode("host_keys").alias("key"))
    listed = keyed.sparkSession.createDataFrame(list(rules.items()), "key string, verdict string")
    for verdict in ("allow", "block"):
        keyed = mark_listed(keyed, "rule_keys", build_cascades(
            listed.where(F.col("verdict") == verdict), asked), verdict)
    keyed = mark_listed(keyed, "host_keys", build_cascades(blocked_hosts, hosts), "hosts")
    def fitting(verdict: str) -> Column:
        return F.transform(verdict, lambda k: F.struct(
            F.length(k).alias("length"), k.alias("rule"), F.lit(verdict).alias("verdict")))

    best = F.array_max(F.concat(fitting("allow"), fitting("block")))
    return keyed.withColumn("best", best).select(
        F.col(id_col), "host", "path", F.col("best.rule").alias("rule"),
        F.coalesce("best.verdict", F.when(F.size("hosts") > 0, "block").otherwise("allow")).alias("verdict"))


def hosts_with_terms(pages: DataFrame, terms: tuple[str, ...], url_col: str = "url") -> DataFrame:
    """The distinct hosts (key) of which a part between dots or hyphens is one
    of `terms`."""
    host, _ = url_parts(F.col(url_col))
    hosts = pages.select(host.alias("key")).distinct()
    return hosts.where(F.arrays_overlap(F.split("key", "[.-]"), F.array(*map(F.lit, terms))))
