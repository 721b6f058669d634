"""Vectorised hashes of words and word shingles over Arrow batches of texts."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Space and the ASCII controls from tab to carriage return.
WHITE_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
#: ASCII characters other than letters and digits; bytes of longer characters are part of words.
PUNCTUATION = np.array([i < 128 and not chr(i).isalnum() for i in range(256)])
LOWER = np.array([i + 32 if 65 <= i <= 90 else i for i in range(256)], dtype=np.uint8)

BASE = 0x9E3779B97F4A7C15
CHUNK_BYTES = 1 << 20
_LETTERS = np.random.default_rng(20).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_powers: dict[int, np.ndarray] = {}


def powers(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64, kept for the next call."""
    if len(_powers.get(base, ())) < n:
        steps = np.full(max(n, CHUNK_BYTES), base, dtype=np.uint64)
        steps[0] = 1
        _powers[base] = np.cumprod(steps)
    return _powers[base][:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


@dataclass
class Texts:
    """UTF-8 bytes of consecutive texts; text i lies at bounds[i]:bounds[i + 1] of data."""

    first: int
    data: np.ndarray
    bounds: np.ndarray


def chunks(column: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[Texts]:
    """Texts of an Arrow string column in pieces of about ``limit`` bytes; null is empty."""
    column = column.cast(pa.large_string()).fill_null("")
    bounds = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    raw = column.buffers()[2]
    data = np.frombuffer(raw, np.uint8) if raw is not None and raw.size else np.empty(0, np.uint8)
    i = 0
    while i < len(column):
        j = max(i + 1, int(np.searchsorted(bounds, bounds[i] + limit, side="right")) - 1)
        j = min(j, len(column))
        yield Texts(i, data[bounds[i] : bounds[j]], bounds[i : j + 1] - bounds[i])
        i = j


def word_hashes(texts: Texts, separators: np.ndarray = WHITE_SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash of each lower-cased word, each text's first word position, and word starts."""
    data, bounds = texts.data, texts.bounds
    inside = ~separators[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[bounds] = True
    before, after = np.ones(len(data), bool), np.ones(len(data), bool)
    before[1:], after[:-1] = ~inside[:-1], ~inside[1:]
    starts = np.flatnonzero(inside & (before | edge[:-1]))
    ends = np.flatnonzero(inside & (after | edge[1:])) + 1
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_LETTERS[LOWER[data]] * powers(BASE, len(data)), out=total[1:])
    hashes = mix((total[ends] - total[starts]) * powers(pow(BASE, -1, 2**64), len(data) + 1)[starts])
    return hashes, np.searchsorted(starts, bounds), starts


def shingle_sets(texts: Texts, width: int) -> Iterator[np.ndarray]:
    """Sorted distinct hashes of the ``width``-word shingles of each text.

    A text of fewer words has its whole word sequence as one shingle; a text
    without words has none.
    """
    words, first, _ = word_hashes(texts)
    factors = powers(0xD6E8FEB86659FD93, width + 1)
    rolled = np.zeros(max(0, len(words) - width + 1), np.uint64)
    for k in range(width):
        rolled += words[k : k + len(rolled)] * factors[k]
    rolled = mix(rolled)
    for a, b in zip(first[:-1], first[1:], strict=True):
        if b - a >= width:
            yield np.unique(rolled[a : b - width + 1])
        elif b > a:
            yield mix(np.sum(words[a:b] * factors[: b - a], dtype=np.uint64, keepdims=True) + np.uint64(b - a))
        else:
            yield np.empty(0, np.uint64)
