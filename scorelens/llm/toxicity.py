"""Toxicity of documents from subword embeddings.

Every character n-gram has a vector; a word is the mean of its n-grams, a
passage the mean of its words, and a linear softmax over that mean gives the
passage's toxicity.  Vectors and softmax are trained together.  As misspelt or
unseen words share n-grams with known ones, they share their meaning.

A few bad words would vanish in the mean of a long document, so a document is
judged by its worst passage, in training as in scoring.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorelens.llm.common import fit_in_task, hashed_sample, text_slices, with_fields
from scorelens.llm.subwords import grams, split_words

# Words of a passage.  Short ones keep a bad word from drowning.
PASSAGE = 3
GRAMS = (3, 4, 5, 6)
BUCKETS = 1 << 17
DIMENSIONS = 8

RATE, SMOOTHING = 0.1, 1e-4

# Labelled documents that a model is fitted on at most.
MAX_TRAINING = 4000


@dataclass
class Bags:
    """Passages of texts as bags: `gram` (of distinct word `word`), the words
    `of` in reading order, where passages start and where texts' passages do."""

    word: np.ndarray
    gram: np.ndarray
    of: np.ndarray
    passages: np.ndarray
    texts: np.ndarray

    @staticmethod
    def of_texts(texts: pa.Array) -> Bags:
        words = split_words(texts)
        count = np.diff(words.bounds)
        pieces = -(-count // PASSAGE)
        text = np.repeat(np.arange(len(count)), pieces)
        first = np.cumsum(pieces) - pieces
        starts = words.bounds[:-1][text] + (np.arange(len(text)) - first[text]) * PASSAGE
        word, gram = grams(words, GRAMS, BUCKETS) if len(words.of) else (np.zeros(0, int),) * 2
        return Bags(word.astype(np.int32), gram.astype(np.int32), words.of, starts, np.append(first, len(text)))

    def means(self, value: np.ndarray) -> np.ndarray:
        """Each passage's mean of its words' means of their n-grams' values."""
        if not len(self.of):
            return np.zeros(0)
        self.sizes = np.maximum(1, np.bincount(self.word, minlength=self.of.max() + 1))
        words = np.bincount(self.word, value[self.gram], minlength=len(self.sizes)) / self.sizes
        self.lengths = np.diff(np.append(self.passages, len(self.of)))
        return np.add.reduceat(words[self.of], self.passages) / self.lengths

    def spread(self, value: np.ndarray) -> np.ndarray:
        """The transpose of `means`: what each n-gram gets of the passages' values."""
        words = np.bincount(self.of, np.repeat(value / self.lengths, self.lengths),
                            minlength=len(self.sizes)) / self.sizes
        return np.bincount(self.gram, words[self.word], minlength=BUCKETS)

    def worst(self, value: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Texts that have passages, and the place of each one's highest value."""
        text = np.repeat(np.arange(len(self.texts) - 1), np.diff(self.texts))
        order = np.lexsort((value, text))
        last = np.flatnonzero(np.append(text[order][1:] != text[order][:-1], len(text) > 0))
        return text[order[last]], order[last]


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


@dataclass
class ToxicityModel:
    """`value` is each n-gram vector's share in the difference of the two
    classes' logits; `scale` turns that of the worst passage into a score."""

    value: np.ndarray
    bias: float
    scale: tuple[float, float]
    empty: float

    def scores(self, texts: pa.Array) -> np.ndarray:
        bags = Bags.of_texts(texts)
        out = np.full(len(texts), self.empty)
        logits = bags.means(self.value) + self.bias
        text, worst = bags.worst(logits)
        out[text] = _sigmoid(self.scale[0] * logits[worst] + self.scale[1])
        return out


def fit(texts: pa.Array, toxic: np.ndarray, rounds: int = 100, seed: int = 0) -> ToxicityModel:
    """Train on texts and their labels (0 or 1).  Without both labels every
    score is the labels' mean, or 0 without any."""
    toxic = np.asarray(toxic, float)
    share = float(toxic.mean()) if len(toxic) else 0.0
    if not 0 < share < 1:
        return ToxicityModel(np.zeros(BUCKETS, np.float32), 0.0, (0.0, 60 * (share - 0.5)), share)
    bags = Bags.of_texts(texts)
    rng = np.random.default_rng(seed)
    vectors = rng.normal(0, 0.1, (BUCKETS, DIMENSIONS))
    softmax = rng.normal(0, 0.5, (DIMENSIONS, 2))
    bias = np.zeros(1)
    moments = [(np.zeros_like(x), np.zeros_like(x)) for x in (vectors, softmax, bias)]
    text_of = np.repeat(np.arange(len(toxic)), np.diff(bags.texts))
    # A fifth of the texts sets the final scale only.
    aside = np.arange(len(toxic)) % 5 == 4
    balance = np.where(toxic > 0, 0.5 / max(1, (toxic * ~aside).sum()), 0.5 / max(1, ((1 - toxic) * ~aside).sum()))
    balance[aside] = 0
    for step in range(rounds):
        # The class logits are linear in the mean vector, so means are taken
        # of the logits' difference rather than of whole vectors.
        direction = softmax[:, 1] - softmax[:, 0]
        logits = bags.means(vectors @ direction) + bias
        if step < rounds // 4:
            used, chosen = text_of, np.arange(len(text_of))
            weight = balance[used] / np.maximum(1, np.diff(bags.texts))[used]
        else:
            used, chosen = bags.worst(logits)
            weight = balance[used]
        slope = np.zeros(len(logits))
        slope[chosen] = weight * (_sigmoid(logits[chosen]) - toxic[used])
        value = bags.spread(slope)
        pull = vectors.T @ value
        changes = value[:, None] * direction, np.stack([-pull, pull], 1), slope.sum()
        for what, change, (first, second) in zip((vectors, softmax, bias), changes, moments):
            first += 0.1 * (change - first)
            second += 0.02 * (change ** 2 - second)
            # n-grams of a few texts change little: their slopes are far below SMOOTHING.
            what -= RATE * first / (np.sqrt(second) + SMOOTHING)
    value = vectors @ (softmax[:, 1] - softmax[:, 0])
    logits = bags.means(value) + bias
    text, worst = bags.worst(logits)
    kept = aside[text] if len(np.unique(toxic[aside])) == 2 else np.ones(len(text), bool)
    x = np.stack([logits[worst][kept], np.ones(kept.sum())], 1)
    scale = np.array([1.0, 0.0])
    for _ in range(50):
        p = _sigmoid(x @ scale)
        hessian = (x * (p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2)
        scale -= np.clip(np.linalg.solve(hessian, x.T @ (p - toxic[text][kept]) + 1e-3 * (scale - [1, 0])), -1, 1)
    return ToxicityModel(value.astype(np.float32), float(bias[0]), tuple(scale), min(share, 0.49))


def fit_on_sample(docs: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING,
                  id_col: str = "doc_id") -> ToxicityModel:
    """Train on the texts of `docs` (`id_col`, text) that `labels` (`id_col`,
    toxic) marks, or on those of the `max_rows` labels that come first by a
    hash of their ids.  Null texts and labels are skipped."""
    known = hashed_sample(labels.where("toxic in (0, 1)").select(id_col, "toxic"), max_rows, id_col)
    rows = (docs.where("text is not null").select(id_col, "text").join(F.broadcast(known), id_col)
            .orderBy(F.xxhash64(id_col), id_col, "text").limit(max_rows))
    return ToxicityModel(**fit_in_task(rows, lambda t: vars(fit(
        pa.array(t["text"].to_pylist(), pa.string()), t["toxic"].to_numpy()))))


def score_toxicity(docs: DataFrame, model: ToxicityModel, text_col: str = "text") -> DataFrame:
    """Add `score`, from 0 to 1, to every row of `docs` (which has no such
    column).  Only the text matters; null, empty and wordless texts get the
    share of toxic texts among those trained on, below 0.5."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, text_col):
            yield pa.RecordBatch.from_arrays([*part.columns, pa.array(model.scores(part[text_col]).astype(float))],
                                             [*part.schema.names, "score"])
    return docs.mapInArrow(run, with_fields(docs.schema, "score double"))
