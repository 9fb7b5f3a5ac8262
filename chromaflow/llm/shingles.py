"""Word and shingle hashes of whole texts, computed with NumPy over Arrow string columns.

A text's words are its runs of characters other than space, tab, line feed, vertical tab, form feed and
carriage return, with A-Z lower-cased.  A shingle is five words in a row; a text with one to four words
has one shingle, its whole word sequence; a text without words has none.  Words and shingles are
represented by 64-bit hashes, so that sets of them are sorted integer arrays.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SHINGLE_WORDS = 5
# Texts are hashed in runs of about this many bytes, so that the working arrays stay in the CPU's caches.
RUN_BYTES = 1 << 20

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[[9, 10, 11, 12, 13, 32]] = True
_BYTE_VALUE = np.random.default_rng(11).integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_MASK = (1 << 64) - 1


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """Bytes with A-Z lower-cased."""
    return _LOWER[data]


def _powers(n: int) -> np.ndarray:
    out = np.full(n, _BASE, dtype=np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


_POWERS = _powers(1 << 12)


def mix(h: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit values, so that any of their bits can serve as a hash."""
    h = h ^ (h >> np.uint64(31))
    h = h * np.uint64(0xBF58476D1CE4E5B9)
    h ^= h >> np.uint64(29)
    h *= np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(32))


def string_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """``(offsets, data)`` of a string column: text i is ``data[offsets[i]:offsets[i + 1]]``; NULL is empty."""
    column = column.fill_null("").cast(pa.large_string())
    if not len(column):
        return np.zeros(1, dtype=np.int64), np.zeros(0, dtype=np.uint8)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, dtype=np.uint8)
    return offsets, data


def text_runs(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Runs of whole texts of about ``RUN_BYTES``: ``(first, last + 1, offsets from 0, bytes)``."""
    offsets, data = string_buffer(column)
    first, n = 0, len(offsets) - 1
    while first < n:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + RUN_BYTES, "right")) - 1)
        yield first, last, offsets[first:last + 1] - offsets[first], data[offsets[first]:offsets[last]]
        first = last


def word_hashes(offsets: np.ndarray, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of a run of texts, in order, and the number of words of each text."""
    global _POWERS
    # a separator after each text keeps words of neighbouring texts apart
    n = len(offsets) - 1
    padded = np.full(len(data) + n + 1, 32, dtype=np.uint8)
    padded[np.arange(len(data)) + np.repeat(np.arange(1, n + 1), np.diff(offsets))] = data
    inside = ~_IS_SPACE[padded]
    edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
    starts, ends = edges[0::2], edges[1::2]
    if not len(starts):
        return np.zeros(0, dtype=np.uint64), np.zeros(n, dtype=np.int64)
    lengths = ends - starts
    if int(lengths.max()) > len(_POWERS):
        _POWERS = _powers(int(lengths.max()) * 2)
    at = np.flatnonzero(inside)
    firsts = np.concatenate(([0], np.cumsum(lengths)[:-1]))
    position = np.arange(len(at)) - np.repeat(firsts, lengths)
    hashes = mix(np.add.reduceat(_BYTE_VALUE[_LOWER[padded[at]]] * _POWERS[position], firsts))
    bounds = np.searchsorted(starts, offsets + np.arange(n + 1))
    return hashes, np.diff(bounds)


def shingle_sets(column: pa.Array, words: int = SHINGLE_WORDS) -> Iterator[np.ndarray]:
    """For each text of the column, the sorted distinct hashes of its shingles."""
    for first, last, offsets, data in text_runs(column):
        hashes, counts = word_hashes(offsets, data)
        ends = np.cumsum(counts)
        rolled = np.zeros(max(0, len(hashes) - words + 1), dtype=np.uint64)
        for k in range(words):
            rolled = rolled * np.uint64(0xD6E8FEB86659FD93) + hashes[k:k + len(rolled)]
        rolled = mix(rolled)
        for n, end in zip(counts.tolist(), ends.tolist()):
            if n >= words:
                yield np.unique(rolled[end - n:end - words + 1])
            elif n:
                short = n  # a whole short text never equals a shingle of five words
                for h in hashes[end - n:end].tolist():
                    short = (short * 0xD6E8FEB86659FD93 + h) & _MASK
                yield mix(np.array([short ^ _BASE], dtype=np.uint64))
            else:
                yield np.zeros(0, dtype=np.uint64)
