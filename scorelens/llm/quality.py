"""Text quality learned from preferences.

Every document has a strength, and the better of two documents is preferred
with a probability that follows from the difference of their strengths
(Bradley and Terry's model).  Strength is linear in features of the text: how
often each kind of character follows each other kind, and how often words come
back soon.  Labels give the preferences: each good document against bad ones.

A quantile of all documents' strengths then parts the good from the rest.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorelens.llm.common import fit_in_task, hashed_sample, text_slices, with_fields, write_table
from scorelens.llm.text_arrays import StretchHasher, joined_bytes, lower_ascii, word_spans

# Labelled documents that a model is fitted on at most.
MAX_TRAINING = 4000

# Bad documents that each good one is compared with, and the other way round.
OPPONENTS = 4

# Texts whose features are made at once.
TEXTS = 1000

# Kinds of characters: each ASCII punctuation mark, space and line break is its
# own; other characters count as their group.
_KIND = np.zeros(256, np.int64)
for _place, _group in enumerate([string.ascii_lowercase, string.ascii_uppercase, string.digits, " ", "\n",
                                 *string.punctuation], 1):
    _KIND[[ord(c) for c in _group]] = _place
KINDS = int(_KIND.max()) + 1

# Distances at which a word can repeat an earlier one.
DISTANCES = (1, 2, 4, 8, 16, 32)

FEATURES = KINDS ** 2 + len(DISTANCES)

# Strengths are told apart to so many parts of one and kept within so much of 0.
STEPS, LIMIT = 1000, 50


def features(texts: pa.Array) -> np.ndarray:
    """One row of `FEATURES` numbers from 0 to 1 for each text; zeros for null
    and empty ones."""
    data, ends = joined_bytes(texts)
    out = np.zeros((len(texts), FEATURES))
    if not len(data):
        return out
    text = np.repeat(np.arange(len(texts)), np.diff(ends))
    shown = np.flatnonzero(data & 0xC0 != 0x80)  # one byte of each character
    kind, text = _KIND[data[shown]], text[shown]
    size = np.maximum(1, np.bincount(text, minlength=len(texts)))[:, None]
    same = text[1:] == text[:-1]
    pairs = (text[1:] * KINDS + kind[:-1]) * KINDS + kind[1:]
    counts = np.bincount(pairs[same], minlength=len(texts) * KINDS ** 2).reshape(len(texts), -1)
    out[:, :KINDS ** 2] = np.sqrt(counts / size)
    starts, stops, bounds = word_spans(data, ends)
    words = StretchHasher(lower_ascii(data))(starts, stops)
    of = np.repeat(np.arange(len(texts)), np.diff(bounds))
    number = np.maximum(1, np.diff(bounds))
    for place, distance in enumerate(DISTANCES, KINDS ** 2):
        again = (words[distance:] == words[:-distance]) & (of[distance:] == of[:-distance])
        out[:, place] = np.bincount(of[distance:][again], minlength=len(texts)) / number
    return out


@dataclass
class QualityModel:
    weights: np.ndarray

    def strengths(self, texts: pa.Array) -> np.ndarray:
        """Whole steps, so that equal texts tie wherever they are scored."""
        parts = [features(texts.slice(at, TEXTS)) @ self.weights for at in range(0, len(texts), TEXTS)]
        raw = np.concatenate(parts) if parts else np.zeros(0)
        return np.rint(np.clip(raw, -LIMIT, LIMIT) * STEPS) / STEPS


def fit(texts: pa.Array, good: np.ndarray, rounds: int = 300, penalty: float = 1e-3, seed: int = 0) -> QualityModel:
    """Minimize the mean log loss of the preferences between good (1) and bad
    (0) texts.  Without both, all texts are equally strong."""
    good = np.asarray(good, bool)
    if good.all() or not good.any():
        return QualityModel(np.zeros(FEATURES))
    x = np.concatenate([features(texts.slice(at, TEXTS)) for at in range(0, len(texts), TEXTS)])
    scale = x.std(0) + 0.02  # rare features don't weigh more than they are known
    x = x / scale
    rng = np.random.default_rng(seed)
    better, worse = np.flatnonzero(good), np.flatnonzero(~good)
    number = OPPONENTS * max(len(better), len(worse))
    win = rng.permutation(np.resize(better, number))
    lose = rng.permutation(np.resize(worse, number))
    weights = np.zeros(FEATURES)
    first, second = np.zeros(FEATURES), np.zeros(FEATURES)
    for step in range(1, rounds + 1):
        strength = x @ weights
        doubt = 1 / (1 + np.exp(np.clip(strength[win] - strength[lose], -40, 40))) / number
        pull = np.bincount(lose, doubt, len(x)) - np.bincount(win, doubt, len(x))
        slope = pull @ x + penalty * weights
        first += 0.1 * (slope - first)
        second += 0.01 * (slope ** 2 - second)
        weights -= 0.02 * first / (1 - 0.9 ** step) / (np.sqrt(second / (1 - 0.99 ** step)) + 1e-6)
    return QualityModel(weights / scale)


def fit_on_sample(docs: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING) -> QualityModel:
    """Train on the texts of `docs` (doc_id, text) that `labels` (doc_id,
    quality) marks, or on those of the `max_rows` labels that come first by a
    hash of their ids.  Null texts and labels are skipped."""
    known = hashed_sample(labels.where("quality in (0, 1)").select("doc_id", "quality"), max_rows, "doc_id")
    rows = (docs.where("text is not null").select("doc_id", "text").join(F.broadcast(known), "doc_id")
            .orderBy(F.xxhash64("doc_id"), "doc_id", "text").limit(max_rows))
    return QualityModel(**fit_in_task(rows, lambda t: vars(fit(
        pa.array(t["text"].to_pylist(), pa.string()), t["quality"].to_numpy()))))


def share_of_bad(labels: DataFrame) -> float:
    """The share of documents labelled 0 among all that are labelled."""
    return labels.where("quality in (0, 1)").agg(F.avg(1 - F.col("quality"))).first()[0] or 0.0


def score_quality(docs: DataFrame, model: QualityModel, bad: float, cut: float = 0.7) -> DataFrame:
    """Add `score`, from 0 to 1, to every row of `docs` (which has a `text` and
    no columns `score` and `strength`).

    The strengths' quantile at `bad` over all rows gets the score `cut`; other
    scores follow from the difference to it.  Null and blank texts get 0 and
    take no part in the quantile.  If `bad` is 1, all scores are below `cut`."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            yield pa.RecordBatch.from_arrays([*part.columns, pa.array(model.strengths(part["text"]))],
                                             [*part.schema.names, "strength"])

    scored = docs.mapInArrow(run, with_fields(docs.schema, "strength double"))
    written = F.coalesce(F.col("text").rlike(r"[^\x00-\x20]"), F.lit(False))
    scored = write_table(scored.withColumn("strength", F.when(written, F.col("strength"))), "strengths")
    counts = scored.where("strength is not null").groupBy("strength").agg(F.count("*").alias("n"))
    middle = counts.agg(F.percentile("strength", F.lit(float(bad)), F.col("n"))).first()[0]
    above = F.col("strength") - F.lit(middle) - (1 / STEPS if bad >= 1 else 0)
    score = 1 / (1 + F.lit((1 - cut) / cut) * F.exp(-above))
    # A score at the cut itself must not fall below it by rounding.
    score = F.when(above >= 0, F.greatest(score, F.lit(cut))).otherwise(score)
    return scored.withColumn("score", F.coalesce(score, F.lit(0.0))).drop("strength")
