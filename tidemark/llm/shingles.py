"""Vectorised words and five-word shingles of UTF-8 texts, as 64-bit hashes.

Words are maximal runs of anything but ASCII white space, compared without the
case of A-Z.  All functions work on one Arrow string column at a time and never
build a Python object per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SHINGLE_WORDS = 5
#: Bytes of text hashed at once; one longer text is still hashed whole.
SLICE_BYTES = 1 << 20

_U = np.uint64
_STEP = _U(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """Finalise 64-bit values so that every input bit reaches every output bit."""
    x = (x ^ (x >> _U(30))) * _U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> _U(27))) * _U(0x94D049BB133111EB)
    return x ^ (x >> _U(31))


_IS_WORD = np.ones(256, bool)
_IS_WORD[[0x20, *range(0x09, 0x0E)]] = False
#: For texts compared without punctuation: ASCII letters and digits, and all bytes of other signs.
_IS_LETTER = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])
_BYTE = mix((np.arange(256, dtype=_U) + _U(1)) * _STEP)
_BYTE[ord("A"):ord("Z") + 1] = _BYTE[ord("a"):ord("z") + 1]
_BASE = _U(0x5851F42D4C957F2D)
_INVERSE = _U(pow(int(_BASE), -1, 1 << 64))


def _powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base, _U)
    if n:
        out[0] = 1
    return np.multiply.accumulate(out)


_POWERS = _powers(_BASE, SLICE_BYTES), _powers(_INVERSE, SLICE_BYTES)


def text_slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """``(first row, bytes, row offsets)`` of runs of rows of about ``limit`` bytes.

    A null text is empty.  Rows are never cut: a text over ``limit`` is a slice of its own.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.fill_null("").cast(pa.large_string())
    if not len(texts):
        return
    _, ends, data = texts.buffers()
    offsets = np.frombuffer(ends, np.int64, len(texts) + 1, texts.offset * 8)
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + limit, "right")) - 1)
        yield row, raw[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row]
        row = end


def word_bounds(data: np.ndarray, offsets: np.ndarray, punctuation: bool = True) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word, and for each row the index of its first word (one more entry at the end).

    Without ``punctuation``, ASCII signs other than letters and digits separate words.
    """
    inside = (_IS_WORD if punctuation else _IS_LETTER)[data]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    edges = offsets[1:-1]
    edges = edges[(edges > 0) & (edges < len(data))]
    first[edges] = inside[edges]
    last[edges - 1] = inside[edges - 1]
    starts = np.flatnonzero(first)
    return starts, np.flatnonzero(last) + 1, np.searchsorted(starts, offsets)


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of each word's bytes, equal for words that differ only in the case of A-Z."""
    power, inverse = _POWERS if len(data) <= SLICE_BYTES else (_powers(_BASE, len(data)), _powers(_INVERSE, len(data)))
    sums = np.zeros(len(data) + 1, _U)
    np.cumsum(_BYTE[data] * power[:len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * inverse[starts] + (ends - starts).astype(_U) * _STEP)


def runs(words: np.ndarray, size: int) -> np.ndarray:
    """The hash of every run of ``size`` words, by the index of its first word."""
    count = len(words) - size + 1
    if count <= 0:
        return np.zeros(0, _U)
    total = np.full(count, _U(size), _U)
    for k in range(size):
        total = total * _BASE + words[k:k + count]
    return mix(total)


def text_words(texts: pa.Array, punctuation: bool = True) -> Iterator[tuple[int, np.ndarray]]:
    """``(row, word hashes)`` of each text."""
    for row, data, offsets in text_slices(texts):
        starts, ends, at = word_bounds(data, offsets, punctuation)
        words = word_hashes(data, starts, ends)
        for k in range(len(offsets) - 1):
            yield row + k, words[at[k]:at[k + 1]]


def shingles(texts: pa.Array, size: int = SHINGLE_WORDS) -> Iterator[tuple[int, np.ndarray, int]]:
    """``(row, hashes in text order, words)`` of each text.

    A text of fewer than ``size`` words has one shingle, its whole word
    sequence; a text without words has none.
    """
    for row, data, offsets in text_slices(texts):
        starts, ends, at = word_bounds(data, offsets)
        words = word_hashes(data, starts, ends)
        full = runs(words, size)
        for k in range(len(offsets) - 1):
            a, b = at[k], at[k + 1]
            if b - a >= size:
                yield row + k, full[a:b - size + 1], b - a
            else:
                yield row + k, runs(words[a:b], b - a) if b > a else full[:0], b - a
