"""Character n-grams of the words of many texts at once."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from scorelens.llm.text_arrays import StretchHasher, joined_bytes, mix, word_spans

# Only letters, digits and non-ASCII characters make words here; A-Z count as
# a-z.  `_LETTERS` also leaves out digits.
_ALNUM = np.arange(256, dtype=np.uint8)
_ALNUM[[c for c in range(128) if not chr(c).isalnum()]] = 0x20
_ALNUM[ord("A"):ord("Z") + 1] += 32
_LETTERS = _ALNUM.copy()
_LETTERS[ord("0"):ord("9") + 1] = 0x20


@dataclass
class Words:
    """`of` gives each word of the texts as a place among the distinct words;
    text i has the words `bounds[i]:bounds[i + 1]`, which lie between `starts` and
    `stops` in the texts' joined bytes.  `codes` holds the distinct
    words' characters, each word between two separators at `gaps`."""

    of: np.ndarray
    bounds: np.ndarray
    hashes: np.ndarray
    codes: np.ndarray
    gaps: np.ndarray
    starts: np.ndarray
    stops: np.ndarray


def split_words(texts: pa.Array, digits: bool = True) -> Words:
    data, ends = joined_bytes(texts)
    data = (_ALNUM if digits else _LETTERS)[data]
    starts, stops, bounds = word_spans(data, ends)
    hashes, first, of = np.unique(StretchHasher(data)(starts, stops), return_index=True, return_inverse=True)
    places = starts, stops
    starts, sizes = starts[first], (stops - starts)[first]
    before = np.cumsum(sizes + 1) - sizes
    joined = np.full(int(sizes.sum()) + len(sizes) + 1, 0x20, np.uint8)
    step = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    joined[np.repeat(before, sizes) + step] = data[np.repeat(starts, sizes) + step]
    codes = np.frombuffer(joined.tobytes().decode("utf-8", "replace").encode("utf-32-le"), np.uint32)
    return Words(of, bounds, hashes, codes, np.flatnonzero(codes == 0x20), *places)


def grams(words: Words, sizes: tuple[int, ...], buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """(word, bucket) of every character n-gram of the distinct words, with a
    separator before and after each word counting as a character."""
    word = np.cumsum(words.codes == 0x20) - 1
    stop = np.append(words.gaps[1:], words.gaps[-1:])[word]
    codes, place = words.codes.astype(np.uint64), np.arange(len(words.codes))
    found = []
    for n in sizes:
        at = np.flatnonzero(place + n <= stop + 1)
        rolled = np.full(len(at), n, np.uint64)
        for k in range(n):
            rolled = rolled * np.uint64(0x100000001B3) + codes[at + k]
        found.append((word[at], (mix(rolled) % np.uint64(buckets)).astype(np.int64)))
    return tuple(np.concatenate(x) for x in zip(*found))
