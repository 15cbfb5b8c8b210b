"""Whitening of embedding vectors, with exact covariances.

Components become whole numbers.  The variance of every dimension and of every
sum of two dimensions is added up exactly, as squared distances from a whole
number near the mean; half of what the variance of a sum exceeds those of its
two dimensions by is their covariance.  The covariance matrix, whose size
depends on the vectors' length alone, is decomposed on the driver.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorelens.llm.common import with_fields

# Rows that a task works on at once.
ROWS = 4096


def whole_vectors(vectors: Column | str, scale: int = 64, offset: int = 1_000_000) -> Column:
    """floor(scale * c) + offset for every component c; null for vectors that
    are null or empty, or hold null, infinite or undefined components."""
    column = F.col(vectors) if isinstance(vectors, str) else vectors
    numbers = F.transform(column, lambda c: c.cast("double"))
    finite = F.forall(numbers, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    return F.when(finite & (F.size(numbers) > 0), F.transform(numbers, lambda c: F.floor(c * scale) + offset))


@dataclass
class Whitening:
    """How to whiten: `n` vectors with `sums`, and for each component, from the
    largest variance down, a unit vector and its variance."""

    n: int
    sums: list[int]
    total: float
    components: np.ndarray
    variances: np.ndarray

    def centred(self, x: np.ndarray) -> np.ndarray:
        """n * x - sums, exactly: as Python's numbers where 64 bits may not do."""
        room = (int(np.abs(x).max(initial=0)) + 1) * self.n * 2
        exact = np.int64 if room < 1 << 63 else object
        return x.astype(exact) * self.n - np.array(self.sums, exact)

    def whiten(self, x: np.ndarray) -> np.ndarray:
        """NaN for components without variance."""
        usable = self.variances > 0
        scale = np.where(usable, 1 / np.sqrt(np.where(usable, self.variances, 1)), np.nan)
        return self.centred(x).astype(float) / self.n @ self.components * scale


def _matrices(batches: Iterator[pa.RecordBatch], column: str) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    for batch in batches:
        for start in range(0, len(batch), ROWS):
            part = batch.slice(start, ROWS)
            yield part, part[column].flatten().to_numpy().reshape(len(part), -1)


def _pair_sums(x: np.ndarray, centre: np.ndarray, totals: dict[tuple[int, int], int]) -> None:
    """Add each dimension's and each pair's squares about the centre."""
    x = x - centre
    exact = np.int64 if (int(np.abs(x).max(initial=0)) * 2) ** 2 * len(x) < 1 << 63 else object
    columns = np.ascontiguousarray(x.T.astype(exact))
    for i, one in enumerate(columns):
        squares = [(one * one).sum(), *((one + columns[i + 1:]) ** 2).sum(1)]
        for j, value in enumerate(squares, i):
            totals[i, j] = totals.get((i, j), 0) + int(value)


def fit_whitening(vectors: DataFrame, column: str, components: int = 32) -> Whitening | None:
    """Learn from all vectors of whole numbers in `column`, which have one
    length and no nulls.  None without vectors.

    Three passes: sums, squares, and no row leaves its task but as sums.  Sums
    of squares are DECIMAL(38, 0)."""
    totals = (vectors.select(F.posexplode(column)).groupBy("pos")
              .agg(F.count("*"), F.sum(F.col("col").cast("decimal(38,0)"))).orderBy("pos").collect())
    if not totals:
        return None
    if len({r[1] for r in totals}) > 1:
        raise ValueError(f"the vectors of {column} differ in length")
    n, sums = totals[0][1], [int(r[2]) for r in totals]
    centre = np.array([round(Fraction(s, n)) for s in sums])
    moved = [s - n * int(c) for s, c in zip(sums, centre)]

    def squares(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[tuple[int, int], int] = {}
        for _, x in _matrices(batches, column):
            _pair_sums(x, centre, held)
        if held:
            i, j = zip(*held)
            yield pa.RecordBatch.from_arrays(
                [pa.array(i, pa.int32()), pa.array(j, pa.int32()), pa.array(map(str, held.values()))], ["i", "j", "s"])

    found = (vectors.select(column).mapInArrow(squares, "i int, j int, s string").groupBy("i", "j")
             .agg(F.sum(F.col("s").cast("decimal(38,0)")).alias("s")).collect())
    # n times the sum of squares less the squared sum is n * n times a variance.
    spread = {(r.i, r.j): n * int(r.s) - (moved[r.i] + (moved[r.j] if r.i < r.j else 0)) ** 2 for r in found}
    covariance = np.zeros((len(sums), len(sums)))
    for (i, j), value in spread.items():
        shared = 2 * value if i == j else value - spread[i, i] - spread[j, j]
        covariance[i, j] = covariance[j, i] = float(Fraction(shared, 2 * n * n))
    values, axes = np.linalg.eigh(covariance)
    order = np.argsort(values)[::-1][:components]
    # Axes point either way; make their largest entry positive.
    axes = axes[:, order] * np.sign(axes[np.abs(axes[:, order]).argmax(0), order])
    rounding = len(sums) * np.finfo(float).eps * max(values.max(), 0)
    return Whitening(n, sums, float(np.trace(covariance)), axes, np.where(values[order] > rounding, values[order], 0))


def identity_error(vectors: DataFrame, column: str, model: Whitening) -> float:
    """The largest entry of the whitened vectors' covariance less the identity,
    over the components that have variance."""
    usable = model.variances > 0
    size = int(usable.sum())

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size + 1, size))
        for _, x in _matrices(batches, column):
            white = model.whiten(x)[:, usable]
            total += np.vstack([white.T @ white, white.sum(0)])
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], ["at", "s"])

    found = vectors.select(column).mapInArrow(products, "at long, s double").groupBy("at").agg(F.sum("s")).collect()
    if not size or not found:
        return 0.0
    mean = np.array([s for _, s in sorted(map(tuple, found))]).reshape(size + 1, size) / model.n
    return float(np.abs(mean[:-1] - np.outer(mean[-1], mean[-1]) - np.eye(size)).max())


def whiten_vectors(rows: DataFrame, column: str, model: Whitening) -> DataFrame:
    """Add `whitened`, an array of doubles with null for components without
    variance, and `deviation`, the exact sum of (n * x - sum)^2 over the
    dimensions as DECIMAL(38, 0), to rows with a vector in `column` and no columns
    of these names."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, x in _matrices(batches, column):
            d = model.centred(x)
            if int(np.abs(d).max(initial=0)) ** 2 * d.shape[1] >= 1 << 63:
                d = d.astype(object)
            white = model.whiten(x)
            flat = pa.array(white.ravel(), mask=np.isnan(white.ravel()))
            lists = pa.ListArray.from_arrays(pa.array(np.arange(len(x) + 1) * white.shape[1], pa.int32()), flat)
            sums = pa.array((d * d).sum(1)).cast(pa.decimal128(38, 0)) if d.dtype != object else pa.array(
                map(str, (d * d).sum(1))).cast(pa.decimal128(38, 0))
            yield pa.RecordBatch.from_arrays([*part.columns, lists, sums], [*part.schema.names, "whitened", "deviation"])

    return rows.mapInArrow(run, with_fields(rows.schema, "whitened array<double>, deviation decimal(38,0)"))
