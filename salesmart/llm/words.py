"""Words of many texts at once, as 64-bit hashes in NumPy arrays.

A word is a run of ASCII letters (taken in lower case), digits and
non-ASCII characters; everything else separates words. Every byte of a
non-ASCII character in UTF-8 is 0x80 or above, so words are found and
hashed on the bytes of an Arrow string column, without Python strings.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

#: Texts are taken together up to about this many bytes, so arrays stay in the CPU's cache.
CHUNK_BYTES = 1 << 17

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)

#: For each byte, 0 if it separates words, else the byte in lower case.
_LETTER = np.zeros(256, np.uint8)
_LETTER[0x30:0x3A] = np.arange(0x30, 0x3A)
_LETTER[0x41:0x5B] = np.arange(0x61, 0x7B)
_LETTER[0x61:0x7B] = np.arange(0x61, 0x7B)
_LETTER[0x80:] = np.arange(0x80, 0x100)


class Words(NamedTuple):
    """Words of some neighbouring texts of a column, in order."""

    first: int  # position of the first of these texts in the column
    hashes: np.ndarray  # uint64, one for each word
    bounds: np.ndarray  # text i has the words bounds[i] to bounds[i + 1] - 1


def mix(x: np.ndarray) -> np.ndarray:
    """A reversible scrambling of 64-bit integers: each output bit depends on all input bits."""
    x = x ^ (x >> np.uint64(32))
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    return x


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.cumprod(out, dtype=np.uint64)


_POWERS, _INVERSES = _powers(_BASE, CHUNK_BYTES), _powers(_INVERSE, CHUNK_BYTES)


def _hashed(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of texts laid end to end in ``data``, and each text's first word."""
    letters = _LETTER[data]
    inside = np.zeros(len(data) + 2, np.int8)
    inside[1:-1] = letters != 0
    edges = np.diff(inside)
    starts, stops = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
    joints = np.unique(ends[:-1])
    joints = joints[(inside[joints] == 1) & (inside[joints + 1] == 1)]  # where two texts' words touch
    if len(joints):
        starts, stops = np.sort(np.append(starts, joints)), np.sort(np.append(stops, joints))
    powers, inverses = _POWERS, _INVERSES
    if len(data) > len(powers):
        powers, inverses = _powers(_BASE, len(data)), _powers(_INVERSE, len(data))
    # A word's hash is the sum of letter j times the base to the power j, from sums over all letters.
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(letters * powers[: len(data)], out=sums[1:])
    return mix((sums[stops] - sums[starts]) * inverses[starts]), np.searchsorted(starts, ends)


def words_of(texts: pa.Array) -> Iterator[Words]:
    """Hashed words of a string column, some texts at a time. A null text has no words."""
    texts = texts.fill_null("").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    buffer = texts.buffers()[2]
    data = np.frombuffer(buffer, np.uint8) if buffer is not None else np.zeros(0, np.uint8)
    lo = 0
    while lo < len(texts):
        hi = max(lo + 1, int(np.searchsorted(offsets, offsets[lo] + CHUNK_BYTES, "right")) - 1)
        hashes, ends = _hashed(data[offsets[lo] : offsets[hi]], offsets[lo + 1 : hi + 1] - offsets[lo])
        yield Words(lo, hashes, np.append(0, ends))
        lo = hi


def runs_of(words: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the runs of ``n`` neighbouring words, and their bounds by text.

    A text of fewer words, but not none, has one run: all its words.
    """
    counts = np.diff(words.bounds)
    having = np.where(counts >= n, counts - n + 1, np.minimum(counts, 1))
    bounds = np.append(0, np.cumsum(having))
    starts = np.arange(bounds[-1]) + np.repeat(words.bounds[:-1] - bounds[:-1], having)
    padded = np.append(words.hashes, np.zeros(n, np.uint64))
    runs = np.zeros(len(starts), np.uint64)
    short = np.repeat(np.where(counts < n, counts, n), having)
    any_short = bool(len(short)) and int(short.min()) < n
    for j in range(n):
        step = padded[starts + j]
        if any_short:
            step = np.where(short > j, step, np.uint64(0))
        runs *= np.uint64(_BASE)
        runs += step
    return mix(runs), bounds
