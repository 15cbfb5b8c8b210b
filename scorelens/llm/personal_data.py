"""Personal data in texts: patterns, and a character-level tagger beside them.

E-mail addresses, IP addresses, payment card numbers and phone numbers in their
usual forms are found by patterns.  A bidirectional LSTM with CRF transitions
reads characters in context and adds spans that the patterns miss, above all
addresses written out in words (`jane at example dot org`).  It is trained on
the patterns' spans and on copies of their texts in which the addresses are
written out, and other words are strewn in that look like parts of one.

The tagger works on overlapping windows.  Each window is decoded by itself;
where windows overlap, the label wins that the windows give with more context
around it, so a span is cut by no window's edge.  Every span holds a digit, an
`@` or the word `dot`; windows without any of these need no decoding.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorelens.llm.common import fit_in_task, hashed_sample, text_slices, with_fields

KINDS = ("email", "ip", "card", "phone")

WINDOW, STRIDE = 64, 32

# Documents with spans that a tagger is trained on at most.
MAX_TRAINING = 1000

_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A match can't begin inside a run of digits if none begins at the run's start.
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_NOT_DIGIT = re.compile(r"[^0-9]+")
_TRIGGER = re.compile(r"[0-9@]|(?<![A-Za-z])[Dd][Oo][Tt](?![A-Za-z])")
_AT = re.compile(r"(?<![a-z])at(?![a-z])", re.IGNORECASE)

# How addresses are written out: what stands for `@` and for a full stop.
WRITTEN_OUT = ((" at ", " dot "), (" (at) ", " (dot) "), ("(at)", "(dot)"), (" [at] ", " [dot] "), (" AT ", " DOT "))


def _luhn(digits: str) -> bool:
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """(kind, start, end) of the spans that the patterns find, by kind and
    start; kinds count from 0 in the order of KINDS."""
    found = []
    done, at = 0, text.find("@")
    while at >= 0:
        start = done + len(text[done:at].rstrip(_LOCAL))
        match = _DOMAIN.match(text, at) if start < at else None
        if match:
            found.append((0, start, match.end()))
        done = match.end() if match else at + 1
        at = text.find("@", done)
    for m in _IP.finditer(text):
        if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split(".")):
            found.append((1, *m.span()))
    for m in _CARD.finditer(text):
        digits = _NOT_DIGIT.sub("", m[0])
        if 13 <= len(digits) <= 19 and _luhn(digits):
            found.append((2, *m.span()))
    if "+" in text:
        for m in _PHONE.finditer(text):
            if 9 <= len(_NOT_DIGIT.sub("", m[0])) <= 15:
                found.append((3, *m.span()))
    return found


def _sigmoid(x):
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _codes(text: str) -> np.ndarray:
    """Characters as numbers below 128; 127 stands for any outside ASCII."""
    return np.minimum(np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32), 127).astype(np.int64)


@dataclass
class Tagger:
    """Weights of the network: for each direction the gates' inputs by
    character and by previous state, then the labels' scores and transitions.
    Label 0 is outside any span, label k + 1 inside one of kind k."""

    size: int = 16
    weights: dict[str, np.ndarray] = field(default_factory=dict)

    def start(self, seed: int) -> None:
        rng, n, k = np.random.default_rng(seed), self.size, len(KINDS) + 1
        for way in ("ahead", "back"):
            self.weights[f"{way}_in"] = rng.normal(0, 0.3, (128, 4 * n))
            self.weights[f"{way}_state"] = rng.normal(0, n ** -0.5, (n, 4 * n))
        self.weights["out"] = rng.normal(0, 0.2, (2 * n + 1, k))
        self.weights["switch"] = np.zeros((k, k))

    def _run(self, codes: np.ndarray, way: str) -> tuple[np.ndarray, list]:
        n, h = self.size, np.zeros((len(codes), self.size))
        c, states, tape = h, np.zeros((*codes.shape, n)), []
        steps = range(codes.shape[1])
        for t in steps if way == "ahead" else reversed(steps):
            z = self.weights[f"{way}_in"][codes[:, t]] + h @ self.weights[f"{way}_state"]
            i, f, o, g = _sigmoid(z[:, :n]), _sigmoid(z[:, n:2 * n] + 1), _sigmoid(z[:, 2 * n:3 * n]), np.tanh(z[:, 3 * n:])
            tape.append((t, h, c, i, f, o, g))
            c = f * c + i * g
            h = o * np.tanh(c)
            states[:, t] = h
        return states, tape

    def _learn(self, codes, way, tape, slope, into) -> None:
        later_h = later_c = np.zeros((len(codes), self.size))
        for t, h, c, i, f, o, g in reversed(tape):
            new = np.tanh(f * c + i * g)
            dh = slope[:, t] + later_h
            dc = dh * o * (1 - new ** 2) + later_c
            dz = np.concatenate([dc * g * i * (1 - i), dc * c * f * (1 - f), dh * new * o * (1 - o),
                                 dc * i * (1 - g ** 2)], axis=1)
            np.add.at(into[f"{way}_in"], codes[:, t], dz)
            into[f"{way}_state"] += h.T @ dz
            later_h, later_c = dz @ self.weights[f"{way}_state"].T, dc * f

    def _labels(self, codes: np.ndarray):
        ahead, back = self._run(codes, "ahead"), self._run(codes, "back")
        states = np.concatenate([ahead[0], back[0], np.ones((*codes.shape, 1))], axis=2)
        return states @ self.weights["out"], states, ahead[1], back[1]

    def train_on(self, codes: np.ndarray, truth: np.ndarray) -> dict[str, np.ndarray]:
        """Slopes of the mean negative log-likelihood of the true labels."""
        scores, states, ahead, back = self._labels(codes)
        emit = np.exp(scores - scores.max(axis=2, keepdims=True))
        move, length = np.exp(self.weights["switch"]), codes.shape[1]
        forward, behind = emit.copy(), np.ones_like(emit)
        forward[:, 0] /= forward[:, 0].sum(axis=1, keepdims=True)
        for t in range(1, length):
            forward[:, t] *= forward[:, t - 1] @ move
            forward[:, t] /= forward[:, t].sum(axis=1, keepdims=True)
        into = {k: np.zeros_like(v) for k, v in self.weights.items()}
        for t in range(length - 1, 0, -1):
            on = emit[:, t] * behind[:, t]
            before = on @ move.T
            total = (forward[:, t - 1] * before).sum(axis=1, keepdims=True)
            into["switch"] += move * (forward[:, t - 1].T @ (on / total))
            behind[:, t - 1] = before / before.sum(axis=1, keepdims=True)
        np.add.at(into["switch"], (truth[:, :-1], truth[:, 1:]), -1)
        share = forward * behind
        slope = share / share.sum(axis=2, keepdims=True) - np.eye(scores.shape[2])[truth]
        into["out"] = np.einsum("btn,btk->nk", states, slope)
        inner = slope @ self.weights["out"].T
        self._learn(codes, "ahead", ahead, inner[:, :, :self.size], into)
        self._learn(codes, "back", back, inner[:, :, self.size:-1], into)
        return {k: v / truth.size for k, v in into.items()}

    def decode(self, codes: np.ndarray) -> np.ndarray:
        """The most probable labels of each window (Viterbi)."""
        scores, switch = self._labels(codes)[0], self.weights["switch"]
        best, steps = scores[:, 0], []
        for t in range(1, codes.shape[1]):
            options = best[:, :, None] + switch
            steps.append(options.argmax(axis=1))
            best = options.max(axis=1) + scores[:, t]
        path = [best.argmax(axis=1)]
        for step in reversed(steps):
            path.append(step[np.arange(len(codes)), path[-1]])
        return np.stack(path[::-1], axis=1)

    def spans(self, texts: list[str]) -> list[list[tuple[int, int, int]]]:
        """(kind, start, end) of the tagger's spans in each text."""
        found = [[] for _ in texts]
        if not self.weights:
            return found
        windows, where = [], []
        for i, text in enumerate(texts):
            last = -1
            for m in _TRIGGER.finditer(text):
                # All windows that hold the character and were not taken yet.
                first = max(last + 1, (m.start() - WINDOW) // STRIDE + 1, 0)
                for w in range(first, m.start() // STRIDE + 1):
                    windows.append(np.pad(_codes(part := text[w * STRIDE:w * STRIDE + WINDOW]), (0, WINDOW - len(part))))
                    where.append((i, w * STRIDE))
                    last = w
        # The middle of a window has the most context.
        trust = np.minimum(np.arange(1, WINDOW + 1), np.arange(WINDOW, 0, -1))
        votes: dict[tuple[int, int], np.ndarray] = {}
        for at in range(0, len(windows), 2048):
            labels = self.decode(np.stack(windows[at:at + 2048]))
            for row, place in np.argwhere(labels > 0):
                text, start = where[at + row]
                votes.setdefault((text, start + place), np.zeros(len(KINDS) + 1))[labels[row, place]] += trust[place]
            for (text, start), row in zip(where[at:at + 2048], labels):
                for place in np.flatnonzero(row == 0):
                    if (vote := votes.get((text, start + place))) is not None:
                        vote[0] += trust[place]
        for (text, place), vote in sorted(votes.items()):
            kind, own = int(vote.argmax()) - 1, found[text]
            if kind < 0 or place >= len(texts[text]):
                continue
            if own and own[-1][0] == kind and own[-1][2] == place:
                own[-1] = (kind, own[-1][1], place + 1)
            else:
                own.append((kind, place, place + 1))
        return found


def fit(texts: list[str], spans: list[list[tuple[int, int, int]]], rounds: int = 150, seed: int = 0) -> Tagger:
    """Train a tagger on texts with labelled (kind, start, end) spans.  Windows
    are drawn around spans and around other digits and `@`.  Without spans the
    tagger finds nothing."""
    tagger, rng = Tagger(), np.random.default_rng(seed)
    codes, truth = [], []
    for text, own in zip(texts, spans):
        label = np.zeros(len(text) + WINDOW, np.int64)
        for kind, start, end in own:
            label[start:end] = kind + 1
        padded = np.pad(_codes(text), (0, WINDOW))
        others = [m.start() for m in _TRIGGER.finditer(text) if not label[m.start()]]
        centres = [s for _, s, _ in own] * 2 + [int(rng.choice(others)) for _ in range(2 * bool(others))]
        for centre in centres:
            at = max(0, centre - int(rng.integers(0, WINDOW)))
            codes.append(padded[at:at + WINDOW])
            truth.append(label[at:at + WINDOW])
    if not any(t.any() for t in truth):
        return tagger
    codes, truth = np.stack(codes), np.stack(truth)
    tagger.start(seed)
    moments = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in tagger.weights.items()}
    for step in range(1, rounds + 1):
        batch = rng.integers(0, len(codes), 64)
        for k, slope in tagger.train_on(codes[batch], truth[batch]).items():
            first, second = moments[k]
            first += 0.1 * (slope - first)
            second += 0.01 * (slope ** 2 - second)
            tagger.weights[k] -= 0.02 * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.99 ** step)) + 1e-8)
    return tagger


def write_out(text: str, spans: list[tuple[int, int, int]], rng: np.random.Generator
              ) -> tuple[str, list[tuple[int, int, int]]]:
    """`text` with its e-mail addresses written out in words, and its spans.
    Between spans a space can turn into words that no address belongs to."""
    out, found, done = "", [], 0
    for kind, start, end in sorted(spans, key=lambda s: s[1:]):
        if start < done:
            continue
        plain, span = text[done:start], text[start:end]
        gaps = [i for i, c in enumerate(plain[:-1]) if c == " "]
        if gaps and rng.random() < 0.7:
            gap = int(rng.choice(gaps[-8:]))
            plain = plain[:gap] + str(rng.choice([" at ", " dot ", " at the dot ", " a dot at "])) + plain[gap + 1:]
        if kind == 0:
            at, dot = WRITTEN_OUT[rng.integers(len(WRITTEN_OUT))]
            span = span.replace("@", at).replace(".", dot)
        out += plain
        found.append((kind, len(out), len(out) + len(span)))
        out, done = out + span, end
    return out + text[done:], found


def fit_with_written_out(texts: list[str], seed: int = 0) -> Tagger:
    """Train on the patterns' spans as they are and written out."""
    rng = np.random.default_rng(seed)
    spans = [pattern_spans(t) for t in texts]
    other = [write_out(t, s, rng) for t, s in zip(texts, spans) if any(k == 0 for k, *_ in s)]
    return fit([*texts, *(t for t, _ in other)], [*spans, *(s for _, s in other)], seed=seed)


def fit_on_sample(docs: DataFrame, max_rows: int = MAX_TRAINING, id_col: str = "doc_id") -> Tagger:
    """Train on the pattern spans of `docs` and on the same addresses written out:
    on the `max_rows` texts with an `@` or a run of digits that come first by a
    hash of their ids."""
    known = docs.where(F.col("text").rlike("@|[0-9][0-9]")).select(id_col, "text")
    rows = (hashed_sample(known, max_rows, id_col)
            .orderBy(F.xxhash64(id_col), id_col, "text").limit(max_rows))

    def train(table: pa.Table) -> dict:
        texts = table["text"].to_pylist()
        return vars(fit_with_written_out(texts))
    return Tagger(**fit_in_task(rows, train))


def _possible(kind: int, span: str) -> bool:
    """Whether a span can be of its kind: patterns and tagger agree on which
    numbers are cards and IP addresses."""
    digits = _NOT_DIGIT.sub("", span)
    if kind == 0:
        return bool(_TRIGGER.search(span)) and ("@" in span or bool(_AT.search(span)))
    if kind == 1:
        parts = [p for p in _NOT_DIGIT.split(span) if p]
        return len(parts) == 4 and all(len(p) <= 3 and int(p) <= 255 for p in parts)
    if kind == 2:
        return 13 <= len(digits) <= 19 and _luhn(digits)
    return 9 <= len(digits) <= 15


def added_spans(base: list[tuple[int, int, int]], tagged: list[tuple[int, int, int]], text: str,
                least: int = 7) -> list[tuple[int, int, int]]:
    """The tagger's spans that touch no pattern span, have at least `least`
    characters and could be what they are taken for."""
    taken = sorted((s, e) for _, s, e in base)
    starts = np.array([s for s, _ in taken])
    reach = np.maximum.accumulate([e for _, e in taken]) if taken else starts
    kept = []
    for kind, start, end in tagged:
        # A span never splits a number.
        while 0 < start and text[start - 1].isdigit() and text[start].isdigit():
            start -= 1
        while end < len(text) and text[end].isdigit() and text[end - 1].isdigit():
            end += 1
        if kept and start < kept[-1][2] and kept[-1][1] < end:
            continue
        i = int(np.searchsorted(starts, end)) - 1
        free = i < 0 or reach[i] <= start
        if free and end - start >= least and _possible(kind, text[start:end]):
            kept.append((kind, start, end))
    return kept


def find_personal_data(docs: DataFrame, tagger: Tagger, id_col: str = "doc_id") -> DataFrame:
    """Spans of personal data in every row of `docs`: `id_col`, `base` (from
    patterns) and `added` (from the tagger), arrays of (kind, start, end) by
    kind and start.  Kinds count from 0 in the order of KINDS; places count
    code points, the end excluded.

    Null and empty texts have no spans; rows with equal ids are judged one by
    one; an empty table gives an empty result; other columns are not read."""
    spans = "array<struct<kind: int, start: int, end: int>>"
    kind = pa.list_(pa.struct([("kind", pa.int32()), ("start", pa.int32()), ("end", pa.int32())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows(found):
            return pa.array([[dict(zip(("kind", "start", "end"), s)) for s in sorted(x)] for x in found], kind)
        for part in text_slices(batches):
            texts = [t or "" for t in part["text"].to_pylist()]
            base = [pattern_spans(t) for t in texts]
            added = [added_spans(b, s, t) for b, s, t in zip(base, tagger.spans(texts), texts)]
            yield pa.RecordBatch.from_arrays([part[id_col], rows(base), rows(added)], [id_col, "base", "added"])
    docs = docs.select(id_col, "text")
    return docs.mapInArrow(run, with_fields(docs.select(id_col).schema, f"base {spans}, added {spans}"))


def mask(text: str, spans: list[tuple[int, int, int]]) -> str:
    """`text` with each stretch of spans replaced by its first kind in angle
    brackets."""
    parts, done = [], 0
    for start, end, kind in sorted((s, e, k) for k, s, e in spans):
        if start >= done:
            parts += [text[done:start], f"<{KINDS[kind]}>"]
        done = max(done, end)
    return "".join([*parts, text[done:]])


def mask_personal_data(docs: DataFrame, tagger: Tagger) -> DataFrame:
    """`docs` with personal data in `text` masked; null texts stay null."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            texts = part["text"].to_pylist()
            out = []
            for text, tagged in zip(texts, tagger.spans([t or "" for t in texts])):
                base = pattern_spans(text or "")
                out.append(text and mask(text, base + added_spans(base, tagged, text)))
            at = part.schema.get_field_index("text")
            yield part.set_column(at, part.schema.field(at), pa.array(out, part.schema.field(at).type))
    return docs.mapInArrow(run, docs.schema)
