"""Exact top-k search by inner product, by distributed histogram selection.

Every candidate is scored against every query, but scores never leave the
tasks.  First the tasks count scores in a coarse histogram per query; the sums
tell in which bin the k-th best score lies, and the next round divides that
bin, until it holds one value.  A last pass keeps the scores from that value
upwards, and ties go to the smaller id.

Queries are taken in blocks of `QUERY_BLOCK` vectors, so what is sent to the
tasks has a fixed size however many queries there are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scorelens.llm.common import write_table

QUERY_BLOCK = 4096
BINS = 1024

# Candidates scored at a time.
_ROWS = 512


def quantized(vector: Column | str, scale: int = 256) -> Column:
    """floor(scale * x) of each component; null for a null or empty vector and
    for one with a null or non-finite component."""
    vector = F.col(vector) if isinstance(vector, str) else vector
    usable = (F.size(vector) > 0) & F.forall(vector, lambda x: x.isNotNull() & (
        F.abs(x.cast("double")) < float("inf")))
    return F.when(usable, F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("long")))


def _scores(batches: Iterator[pa.RecordBatch], ids: np.ndarray, queries: np.ndarray):
    """(candidate ids, scores by query and candidate, which of them count)."""
    wide = np.abs(queries).max(initial=0).astype(float) * queries.shape[1]
    for batch in batches:
        for at in range(0, batch.num_rows, _ROWS):
            part = batch.slice(at, _ROWS)
            own = part["id"].to_numpy()
            rows = part["vector"].flatten().to_numpy().reshape(len(own), -1)
            if wide * np.abs(rows).max(initial=0).astype(float) < 2 ** 53:
                # Whole numbers of this size are exact in floating point.
                scores = (queries.astype(float) @ rows.T.astype(float)).astype(np.int64)
            else:
                scores = queries @ rows.T
            yield own, scores, ids[:, None] != own[None, :]


def _histograms(ids, queries, low, width, k):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((len(ids), BINS + 1), np.int64)
        row = np.arange(len(ids))[:, None] * (BINS + 1)
        for _, scores, valid in _scores(batches, ids, queries):
            # Scores above the range are in the last bin, those below in none.
            place = np.minimum((scores - low[:, None]) // width[:, None], BINS)
            valid &= place >= 0
            counts += np.bincount((place + row)[valid], minlength=counts.size).reshape(counts.shape)
        # Bins below a task's own k-th best score can't hold the k-th of all.
        above = np.cumsum(counts[:, ::-1], axis=1)[:, ::-1] - counts
        query, place = np.nonzero((counts > 0) & (above < k))
        yield pa.RecordBatch.from_arrays(
            [pa.array(query), pa.array(place), pa.array(counts[query, place])], ["query", "bin", "n"])
    return run


def _from_threshold(ids, queries, least, k):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = np.zeros((3, 0), np.int64)
        for own, scores, valid in _scores(batches, ids, queries):
            query, at = np.nonzero(valid & (scores >= least[:, None]))
            best = np.concatenate([best, [query, scores[query, at], own[at]]], axis=1)
            # Of ties, no more than k with the smallest ids can be needed.
            best = best[:, np.lexsort((best[2], -best[1], best[0]))]
            first = np.searchsorted(best[0], best[0])
            best = best[:, np.arange(best.shape[1]) - first < k]
        yield pa.RecordBatch.from_arrays(
            [pa.array(ids[best[0]]), pa.array(best[2]), pa.array(best[1])], ["query_id", "vec_id", "score"])
    return run


def _kth_scores(candidates: DataFrame, ids: np.ndarray, queries: np.ndarray, k: int) -> np.ndarray:
    """The k-th best score of each query, or the lowest possible one if it has
    fewer candidates."""
    largest = candidates.select(F.max(F.array_max(F.transform("vector", F.abs)))).first()[0] or 0
    bound = np.abs(queries).sum(axis=1) * largest
    low, span = -bound, 2 * bound + 1
    wanted = np.full(len(ids), k)
    while True:
        width = -(-span // BINS)
        counted = (candidates.mapInArrow(_histograms(ids, queries, low, width, k), "query long, bin long, n long")
                   .groupBy("query", "bin").agg(F.sum("n").alias("n")))
        running = F.sum("n").over(Window.partitionBy("query").orderBy(F.desc("bin")))
        found = (counted.withColumn("reached", running).where(F.col("reached") >= k)
                 .groupBy("query").agg(F.max("bin").alias("bin")).toArrow())
        query, place = found["query"].to_numpy(), found["bin"].to_numpy()
        short = np.ones(len(ids), bool)
        short[query] = False
        wanted[short] = 0
        low[query] += place * width[query]
        if width.max(initial=1) <= 1:
            return np.where(wanted > 0, low, -bound)
        span = width


def top_k(vectors: DataFrame, queries: Column, k: int = 5, id_col: str = "vec_id",
          vector_col: str = "vector") -> DataFrame:
    """The `k` candidates with the highest inner product for each query row.

    `vectors` has `id_col` and `vector_col` (array<long>); the rows where
    `queries` holds are the queries, all rows with another id the candidates.
    Returns query_id, rank (from 1), vec_id and score; a query with fewer
    candidates gets them all.

    Null vectors and ids take no part; only vectors of equal length are
    compared; of several vectors with one id the smallest counts; ties go to
    the smaller id; an empty table gives an empty result."""
    vector = F.col(vector_col)
    rows = write_table(vectors.where(vector.isNotNull() & F.col(id_col).isNotNull())
                       .groupBy(F.col(id_col).alias("id"))
                       .agg(F.min(F.struct(vector.alias("vector"), queries.alias("asks"))).alias("v"))
                       .select("id", "v.vector", "v.asks", F.size("v.vector").alias("length")), "vectors")
    found = rows.select(F.col("id").alias("query_id"), F.col("id").alias("vec_id"),
                        F.col("id").alias("score")).limit(0)
    for length, n in sorted(map(tuple, rows.where("asks").groupBy("length").count().collect())):
        alike = rows.where(F.col("length") == length)
        blocks = -(-n // QUERY_BLOCK * 2) if n > QUERY_BLOCK else 1
        for block in range(blocks):
            asked = alike.where("asks").where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == block)
            asked = asked.select("id", "vector").toArrow()
            if not asked.num_rows:
                continue
            ids = asked["id"].to_numpy().copy()
            matrix = asked["vector"].combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
            candidates = alike.select("id", "vector")
            least = _kth_scores(candidates, ids, matrix, k)
            found = found.union(write_table(candidates.mapInArrow(
                _from_threshold(ids, matrix, least, k), "query_id long, vec_id long, score long"), "best"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
