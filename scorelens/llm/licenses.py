"""Licence notices in texts, by MinHash over overlapping windows.

A text is read in windows a little longer than a template, so that one window
holds any occurrence whole with little else.  Window and template then share
most of their word shingles, and MinHash bands retrieve the template: at the
least similarity that a reportable notice leaves (about 0.6), 16 bands of two
minhashes miss it with a probability of 0.0008, and less for cleaner copies.
What is retrieved is verified by exact containment: the share of the template's
shingles that stand in the window.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from scorelens.llm.common import text_slices, with_fields
from scorelens.llm.subwords import split_words
from scorelens.llm.text_arrays import mix

# Words of a shingle; notices of fewer words than the first use the second.
SHINGLES = (5, 3)
BANDS, ROWS = 16, 2
CONTAINED = 0.8

# Common notices, as their publishers word them.
TEMPLATES = {
    "MIT": ["Released under the MIT License.",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and"
            " associated documentation files (the \"Software\"), to deal in the Software without restriction"],
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0.",
                   "Unless required by applicable law or agreed to in writing, software distributed under the"
                   " License is distributed on an \"AS IS\" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND"],
    "GPL-3.0": ["This work is licensed under the GNU General Public License, version 3.",
                "This program is free software: you can redistribute it and/or modify it under the terms of the"
                " GNU General Public License as published by the Free Software Foundation, either version 3"],
    "GPL-2.0": ["This program is free software; you can redistribute it and/or modify it under the terms of the"
                " GNU General Public License as published by the Free Software Foundation; either version 2"],
    "LGPL-3.0": ["This program is free software: you can redistribute it and/or modify it under the terms of the"
                 " GNU Lesser General Public License as published by the Free Software Foundation, either version 3"],
    "LGPL-2.1": ["This library is free software; you can redistribute it and/or modify it under the terms of the"
                 " GNU Lesser General Public License as published by the Free Software Foundation; either version 2.1"],
    "AGPL-3.0": ["This program is free software: you can redistribute it and/or modify it under the terms of the"
                 " GNU Affero General Public License as published by the Free Software Foundation, either version 3"],
    "BSD": ["Redistribution and use in source and binary forms, with or without modification, are permitted"
            " provided that the following conditions are met"],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0."],
    "CC-BY-4.0": ["This work is licensed under a Creative Commons Attribution 4.0 International License."],
    "All rights reserved": ["All rights reserved."],
}

# Odd factors, one per minhash.  32 bits do: what they confuse is verified.
_FACTORS = mix(np.arange(BANDS * ROWS, dtype=np.uint64), 11).astype(np.uint32) | np.uint32(1)

# Texts are scanned in slices that stay in a core's cache.
SCAN_CHARS = 256 << 10


def _shingles(texts: pa.Array, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of the shingle of `length` words that begins at each word, across text ends too, and
    where each text's words begin."""
    words = split_words(texts)
    hashes = words.hashes[words.of]
    rolled = hashes.copy()
    for k in range(1, length):
        following = np.zeros_like(hashes)
        following[:-k] = hashes[k:]
        rolled = mix(rolled * np.uint64(3) + following)
    return rolled, words.bounds


def _minhashes(rolled: np.ndarray, band: int) -> list[np.ndarray]:
    """Each shingle's hashes for the minhashes of a band."""
    short = (rolled >> np.uint64(32)).astype(np.uint32)
    return [short * factor for factor in _FACTORS[ROWS * band:ROWS * (band + 1)]]


def _band_key(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return first * np.uint32(0x9E3779B1) + second


def _step(size: int) -> int:
    return max(1, size // 8)


def _window_minima(hashes: np.ndarray, size: int) -> np.ndarray:
    """Least hash of overlapping windows: one begins every `_step(size)` words
    and holds any `size` neighbouring shingles with a step more."""
    step = _step(size)
    wanted = -(-size // step) + (step > 1)
    if step > 1:
        hashes = np.minimum.reduceat(hashes, np.arange(0, len(hashes), step))
    width = 1
    while width < wanted:
        k = min(width, wanted - width)
        hashes = np.concatenate([np.minimum(hashes[:-k], hashes[k:]), hashes[-k:]])
        width += k
    return hashes


def _by_size(templates: dict[str, list[str]]) -> dict[int, dict[int, list[tuple[str, np.ndarray, list]]]]:
    """Licence, shingles and band keys of each notice, by words of a shingle
    and number of shingles."""
    out: dict[int, dict[int, list[tuple[str, np.ndarray, list]]]] = {}
    for name, notices in templates.items():
        for notice in notices:
            for length in SHINGLES:
                own, ends = _shingles(pa.array([notice]), length)
                own = np.unique(own[:max(0, ends[-1] - length + 1)])
                if len(own):
                    keys = [_band_key(*[h.min(keepdims=True) for h in _minhashes(own, b)]) for b in range(BANDS)]
                    out.setdefault(length, {}).setdefault(len(own), []).append((name, own, keys))
                    break
    return out


def _retrieve(rolled: np.ndarray, known: dict[int, list[tuple[str, np.ndarray, list]]]
              ) -> Iterator[tuple[str, np.ndarray, np.ndarray]]:
    """Each notice with the starts of the windows that share a band with it."""
    hits = {size: [np.zeros(-(-len(rolled) // _step(size)), bool) for _ in group]
            for size, group in known.items()}
    for band in range(BANDS):
        hashes = _minhashes(rolled, band)
        for size, group in known.items():
            keys = _band_key(*[_window_minima(h, size) for h in hashes])
            for hit, (_, _, wanted) in zip(hits[size], group):
                hit |= keys == wanted[band]
    for size, group in known.items():
        for hit, (name, own, _) in zip(hits[size], group):
            yield name, own, np.flatnonzero(hit) * _step(size)


def find_notices(texts: pa.Array, known: dict[int, dict[int, list[tuple[str, np.ndarray, list]]]]
                 ) -> list[tuple[int, str, int, int, float]]:
    """(text, licence, first word, last word + 1, containment) of every notice;
    of overlapping finds the best, and of equally good ones the first, then the
    one whose template comes first."""
    found = []
    for length, by_size in known.items():
        rolled, bounds = _shingles(texts, length)
        for name, own, starts in _retrieve(rolled, by_size) if len(rolled) else ():
            size = len(own)
            for start in starts.tolist():
                places = start + np.flatnonzero(np.isin(rolled[start:start + size + 2 * _step(size)], own))
                text = np.searchsorted(bounds, places, side="right") - 1
                places, text = (x[places + length <= bounds[text + 1]] for x in (places, text))
                for t in np.unique(text):
                    at = places[text == t]
                    share = len(np.unique(rolled[at])) / size
                    if share >= CONTAINED:
                        found.append((int(t), name, int(at[0] - bounds[t]), int(at[-1] - bounds[t]) + length, share))
    best: dict[int, list[tuple[int, str, int, int, float]]] = {}
    for x in sorted(found, key=lambda x: (x[0], -x[4], x[2], x[3])):
        kept = best.setdefault(x[0], [])
        i = bisect_left(kept, x[2], key=lambda y: y[2])
        if (not i or kept[i - 1][3] <= x[2]) and (i == len(kept) or x[3] <= kept[i][2]):
            kept.insert(i, x)
    return [x for kept in best.values() for x in kept]


def scan_licenses(docs: DataFrame, templates: dict[str, list[str]] | None = None,
                  id_col: str = "doc_id") -> DataFrame:
    """`id_col` and `notices` of every row of `docs`: an array of (license,
    start, stop, share), places in words.

    Words are runs of letters and digits in any case, so line breaks and
    punctuation don't matter.  Null, empty and short texts have no notices;
    templates of fewer than three words are ignored; equal rows are scanned one
    by one; an empty table gives an empty result; other columns are not read."""
    known = _by_size(TEMPLATES if templates is None else templates)
    names = ("license", "start", "stop", "share")
    kind = pa.list_(pa.struct(list(zip(names, (pa.string(), pa.int32(), pa.int32(), pa.float64())))))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, max_chars=SCAN_CHARS):
            rows: list[list[dict]] = [[] for _ in range(len(part))]
            for text, *notice in find_notices(part["text"], known):
                rows[text].append(dict(zip(names, notice)))
            yield pa.RecordBatch.from_arrays([part[id_col], pa.array(rows, kind)], [id_col, "notices"])
    docs = docs.select(id_col, "text")
    return docs.mapInArrow(run, with_fields(
        docs.select(id_col).schema,
        "notices array<struct<license: string, start: int, stop: int, share: double>>"))
