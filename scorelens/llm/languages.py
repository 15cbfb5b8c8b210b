"""Languages within documents by a linear-chain conditional random field.

Each word of a text is labelled with a language.  A word's features are its
first and last characters, its character n-grams and, as a lexicon, the word
itself; learned transitions say how readily a text switches language.  The
forward-backward algorithm gives every word's probabilities in the light of its
neighbours, so single words that several languages share follow their context,
while longer stretches in another language keep their own labels.  Neighbouring
words with one label form a run; a document's language is the one that its runs
are most certain of.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorelens.llm.common import fit_in_task, hashed_sample, text_slices, with_fields
from scorelens.llm.subwords import Words, grams, split_words
from scorelens.llm.text_arrays import joined_bytes, mix

BUCKETS = 1 << 16

# Words of one chain; longer texts are several chains.
CHAIN = 64

# Labelled documents that a model is fitted on at most.
MAX_TRAINING = 500

UNKNOWN = "und"

# Neighbouring words with one language: where they stand in the text, in
# characters, how many they are, and the sum of their probabilities.
RUNS = "array<struct<lang: string, start: int, end: int, n_words: int, certainty: double>>"


def word_features(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """(word, bucket) of each distinct word's features: n-grams, affixes (the
    n-grams that include a word's edge) and the word itself."""
    if not len(words.hashes):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    word, bucket = grams(words, (2, 3), BUCKETS)
    lexicon = (mix(words.hashes, 7) % np.uint64(BUCKETS)).astype(np.int64)
    return np.append(word, np.arange(len(lexicon))), np.append(bucket, lexicon)


def chains(bounds: np.ndarray, length: int = CHAIN) -> tuple[np.ndarray, np.ndarray]:
    """Starts and lengths of the chains of texts, longest first."""
    count = np.diff(bounds)
    pieces = -(-count // length)
    text = np.repeat(np.arange(len(count)), pieces)
    place = np.arange(len(text)) - (np.cumsum(pieces) - pieces)[text]
    starts = bounds[:-1][text] + place * length
    sizes = np.minimum(length, bounds[1:][text] - starts)
    order = np.argsort(-sizes, kind="stable")
    return starts[order], sizes[order]


def forward_backward(scores: np.ndarray, switch: np.ndarray, starts: np.ndarray,
                     sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each word's label probabilities and the expected number of transitions
    between labels.  `scores` has a row per word; all chains advance together."""
    emit = np.exp(scores - scores.max(axis=1, keepdims=True))
    move = np.exp(switch)
    forward, backward = np.zeros_like(emit), np.ones_like(emit)
    expected = np.zeros_like(move)
    longest = sizes.max(initial=0)
    running = np.searchsorted(-sizes, -np.arange(longest), side="left")
    for t in range(longest):
        at = starts[:running[t]] + t
        now = emit[at] if not t else emit[at] * (forward[at - 1] @ move)
        forward[at] = now / now.sum(axis=1, keepdims=True)
    for t in range(longest - 1, 0, -1):
        at = starts[:running[t]] + t
        ahead = emit[at] * backward[at]
        back = ahead @ move.T
        total = (forward[at - 1] * back).sum(axis=1, keepdims=True)
        expected += move * (forward[at - 1].T @ (ahead / total))
        backward[at - 1] = back / back.sum(axis=1, keepdims=True)
    both = forward * backward
    return both / both.sum(axis=1, keepdims=True), expected


@dataclass
class LanguageModel:
    """Weights of features and of transitions between `labels`."""

    labels: list[str]
    weights: np.ndarray
    switch: np.ndarray

    def scores(self, words: Words, features: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
        word, bucket = features
        return np.stack([np.bincount(word, column[bucket], minlength=len(words.hashes))
                         for column in self.weights.T], axis=1)

    def runs(self, texts: pa.Array) -> pa.Array:
        """For each text its runs (see RUNS); none for one without a letter."""
        words = split_words(texts, digits=False)
        count = np.diff(words.bounds)
        text = np.repeat(np.arange(len(texts)), count)
        share = np.zeros((len(text), max(1, len(self.labels))))
        if len(text) and self.labels:
            score = self.scores(words, word_features(words))[words.of]
            share, _ = forward_backward(score, self.switch, *chains(words.bounds))
        label = share.argmax(axis=1)
        first = np.ones(len(text), bool)
        first[1:] = (label[1:] != label[:-1]) | (text[1:] != text[:-1])
        starts = np.flatnonzero(first)
        sure = np.add.reduceat(share.max(axis=1), starts) if len(starts) else np.zeros(0)
        stops = np.append(starts[1:], len(text))[:len(starts)]
        kept = self.has_letters(texts, count, words)[text[starts]] & bool(self.labels)
        starts, stops, sure = starts[kept], stops[kept], sure[kept]
        data, ends = joined_bytes(texts)
        chars = np.append(0, np.cumsum(data & 0xC0 != 0x80))
        before = chars[ends[text[starts]]]
        fields = [pa.array([self.labels[x] for x in label[starts]], pa.string()),
                  *[pa.array(x, pa.int32()) for x in (chars[words.starts[starts]] - before,
                                                      chars[words.stops[stops - 1]] - before, stops - starts)],
                  pa.array(sure)]
        bounds = np.searchsorted(text[starts], np.arange(len(texts) + 1))
        return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.StructArray.from_arrays(
            fields, ["lang", "start", "end", "n_words", "certainty"]))

    @staticmethod
    def has_letters(texts: pa.Array, count: np.ndarray, words: Words) -> np.ndarray:
        """Whether each text has a letter.  Texts with an ASCII letter are told
        from the words; only others are looked at character by character."""
        plain = np.zeros(len(words.hashes) + 1, np.int64)
        letter = (words.codes >= ord("a")) & (words.codes <= ord("z"))
        if len(words.hashes):
            plain[:-1] = np.add.reduceat(letter, words.gaps[:-1])
        known = np.append(0, np.cumsum(plain[words.of]))
        found = known[words.bounds[1:]] > known[words.bounds[:-1]]
        for i in np.flatnonzero(~found & (count > 0)):
            found[i] = any(c.isalpha() for c in texts[int(i)].as_py())
        return found


def fit(texts: pa.Array, languages: list[str], rounds: int = 25, seed: int = 0) -> LanguageModel:
    """Train on texts and their languages.  Chains are put together from parts
    of random texts, so that transitions between languages are seen too."""
    labels = sorted(set(languages))
    words = split_words(texts, digits=False)
    model = LanguageModel(labels, np.zeros((BUCKETS, len(labels))), np.zeros((len(labels),) * 2))
    if not len(words.of) or len(labels) < 2:
        return model
    starts, sizes = chains(words.bounds, CHAIN // 4)
    order = np.random.default_rng(seed).permutation(len(starts))
    starts, sizes = starts[order], sizes[order]
    before = np.cumsum(sizes) - sizes
    place = np.repeat(starts - before, sizes) + np.arange(sizes.sum())
    text = np.searchsorted(words.bounds, place, side="right") - 1
    truth = np.array([labels.index(x) for x in languages])[text]
    of = words.of[place]
    # Neighbouring parts join into chains of about CHAIN words.
    cuts = np.append(before[::4], len(of))
    starts, sizes = chains(cuts)
    inner = np.ones(len(of), bool)
    inner[starts] = False
    at = np.flatnonzero(inner)
    seen = np.zeros_like(model.switch)
    np.add.at(seen, (truth[at - 1], truth[at]), 1)
    features = word_features(words)
    weights = [model.weights, model.switch]
    moments = [(np.zeros_like(w), np.zeros_like(w)) for w in weights]
    hot = np.eye(len(labels))[truth]
    for step in range(rounds):
        share, expected = forward_backward(model.scores(words, features)[of], model.switch, starts, sizes)
        error = (share - hot) / len(of)
        by_word = np.stack([np.bincount(of, e, minlength=len(words.hashes)) for e in error.T], axis=1)
        change = np.stack([np.bincount(features[1], e[features[0]], minlength=BUCKETS) for e in by_word.T], axis=1)
        for what, slope, (first, second) in zip(weights, (change, (expected - seen) / len(of)), moments):
            first += 0.2 * (slope - first)
            second += 0.05 * (slope ** 2 - second)
            what -= 0.1 * first / (np.sqrt(second) + 1e-5)
    return model


def fit_on_sample(labelled: DataFrame, max_rows: int = MAX_TRAINING, id_col: str = "doc_id") -> LanguageModel:
    """Train on `labelled` (`id_col`, text, lang), or on the `max_rows` rows
    that come first by a hash of their ids.  Null texts and languages are
    skipped."""
    known = labelled.where("text is not null and lang is not null").select(id_col, "text", "lang")
    rows = (hashed_sample(known, max_rows, id_col)
            .orderBy(F.xxhash64(id_col), id_col, "text").limit(max_rows))
    return LanguageModel(**fit_in_task(rows, lambda t: vars(fit(
        pa.array(t["text"].to_pylist(), pa.string()), t["lang"].to_pylist()))))


def label_languages(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id") -> DataFrame:
    """`id_col` and `runs` (see RUNS) of every row of `docs`.  Only the text
    matters.  A null text and one without a letter have no runs; nor has any text
    if the model knows no language."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            yield pa.RecordBatch.from_arrays([part[id_col], model.runs(part["text"])], [id_col, "runs"])
    docs = docs.select(id_col, "text")
    return docs.mapInArrow(run, with_fields(docs.select(id_col).schema, f"runs {RUNS}"))


def main_language(runs: str = "runs") -> Column:
    """(score, lang): the language with the largest certainty over all runs, as a
    share of the words; 0 and `und` without runs."""
    def total(chosen: Column, field: str) -> Column:
        return F.aggregate(chosen, F.lit(0.0), lambda sum_, r: sum_ + r[field])

    sums = F.transform(F.array_distinct(F.col(f"{runs}.lang")), lambda lang: F.struct(
        total(F.filter(runs, lambda r: r["lang"] == lang), "certainty").alias("score"), lang.alias("lang")))
    best = F.array_max(sums)
    share = F.when(best.isNotNull(), F.least(best["score"] / total(F.col(runs), "n_words"), F.lit(1.0))).otherwise(0.0)
    return F.struct(share.alias("score"),
                    F.coalesce(best["lang"], F.lit(UNKNOWN)).alias("lang"))
