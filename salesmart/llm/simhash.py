"""Near duplicates by SimHash fingerprints, found through a Golay code.

A text's 64-bit fingerprint has a bit set where most hashes of its word runs
have it. Texts link where their fingerprints differ in at most four bits.

The binary Golay code splits all 23-bit words among 4,096 codewords, each
within three bits of its words. A segment of a fingerprint gets the numbers
of the codewords that it or any of its one-bit neighbours decodes to, one or
six of them; two segments that differ in at most two bits always share one.
Of a fingerprint's five stretches of 12 or 13 bits, four errors leave one
untouched, and of two segments in the rest, one has at most two errors. A
stretch with a codeword number of one of its two segments is thus a key, and
all linked fingerprints share a key. Fingerprints of equal key are compared
bit by bit.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm.components import components
from salesmart.llm.tiles import tiled, whole_tiles
from salesmart.operators.materialize import materialize

SHINGLE_WORDS, SEED = 4, 42
#: Most differing bits of linked fingerprints.
DIFFERENT_BITS = 4

#: Bytes of a text that are cut into words at once, and hashes whose bits are counted at once.
PIECE_BYTES, HASHES_AT_ONCE = 1 << 20, 1 << 15
_SPACE = re.compile(rb"[\x20\x09-\x0D]")

#: First bit and length of the five stretches.
STRETCHES = ((0, 13), (13, 13), (26, 13), (39, 13), (52, 12))
#: First bits of the two 23-bit segments, counted from a stretch's first bit.
SEGMENTS = (13, 36)
#: Fingerprints of one key that a task compares at once, and groups of these that are compared at all lags together.
TILE, SMALL = 1 << 16, 32


def _pieces(text: bytes) -> Iterator[bytes]:
    """``text`` cut at white space."""
    at = 0
    while at < len(text):
        gap = _SPACE.search(text, at + PIECE_BYTES)
        end = gap.start() if gap else len(text)
        yield text[at:end]
        at = end


def fingerprint(text: bytes) -> int:
    """The fingerprint of a UTF-8 text in any case; 0 without words."""
    ones, n, words = np.zeros(64, np.int64), 0, []
    for piece in _pieces(text):
        words = words[1 - SHINGLE_WORDS :] + piece.lower().split()
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, map(b" ".join, zip(*(words[i:] for i in range(SHINGLE_WORDS)))), repeat(SEED)), ">u8")
        n += len(hashes)
        for lo in range(0, len(hashes), HASHES_AT_ONCE):
            bits = np.unpackbits(hashes[lo : lo + HASHES_AT_ONCE].view(np.uint8)).reshape(-1, 64)
            ones += bits.sum(axis=0, dtype=np.uint16)
    if n == 0:
        return xxhash.xxh64_intdigest(b" ".join(words), SEED) if words else 0
    return int.from_bytes(np.packbits(2 * ones > n).tobytes(), "big")


def _golay_table() -> tuple[np.ndarray, np.ndarray]:
    """Remainders of the 4,096 codeword numbers, and for each remainder of a word the errors that lead to nearby codewords.

    A word is a polynomial over GF(2); codewords are the multiples of the
    generator x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1. There are one or six
    such errors; one alone is repeated.
    """
    generator, bits = 0b110001110101, []
    for i in range(23):
        rest = 1 << i if i < 11 else bits[-1] << 1
        bits.append(rest ^ generator if rest >> 11 else rest)
    remainders = np.zeros(1 << 12, np.uint32)
    for i in range(12):
        remainders[1 << i : 2 << i] = remainders[: 1 << i] ^ np.uint32(bits[11 + i])
    errors: list[list[int]] = [[] for _ in range(1 << 11)]
    for weight in range(5):
        for places in combinations(range(23), weight):
            rest = error = 0
            for i in places:
                rest, error = rest ^ bits[i], error | 1 << i
            if not errors[rest] or (weight == 4 and errors[rest][0].bit_count() == 3):
                errors[rest].append(error)
    return remainders, np.array([e if len(e) == 6 else e * 6 for e in errors], np.uint32)


class Keys:
    """Keys of many fingerprints at once."""

    def __init__(self) -> None:
        self.remainders, self.errors = _golay_table()

    def codewords(self, words: np.ndarray) -> np.ndarray:
        """Six numbers of codewords near each 23-bit word, all equal where there is but one."""
        rest = (words & np.uint64(0x7FF)) ^ self.remainders[words >> np.uint64(11)]
        return (words[:, None] ^ self.errors[rest]) >> np.uint64(11)

    def of(self, fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each different key with the place of its fingerprint."""
        keys, places = [], []
        for first, length in STRETCHES:
            turned = (fingerprints >> np.uint64(first)) | (fingerprints << np.uint64(64 - first) if first else np.uint64(0))
            stretch = turned & np.uint64((1 << length) - 1)
            for segment in SEGMENTS:
                found = self.codewords((turned >> np.uint64(segment)) & np.uint64(0x7FFFFF))
                new = np.ones(found.shape, bool)
                new[:, 1:] = found[:, 1:2] != found[:, :1]
                base = np.uint64(first * 64 + segment) << np.uint64(25)
                keys.append((base | (stretch[:, None] << np.uint64(12)) | found)[new])
                places.append(np.nonzero(new)[0])
        return np.concatenate(keys), np.concatenate(places)


def _spanning(prints: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links that connect all of ``prints`` that any links connect, at most one for each."""
    rest, reached = prints, []
    while len(rest):
        if not reached:
            reached, rest = [rest[0]], rest[1:]
        one = reached.pop()
        near = np.bitwise_count(rest ^ one) <= DIFFERENT_BITS
        if near.any():
            found, rest = rest[near], rest[~near]
            yield np.full(len(found), one), found
            reached += list(found)


def links_of(prints: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links within the groups of ``prints`` that lie between ``bounds``; those of large groups only as far as they connect more."""
    sizes = np.diff(bounds)
    ends = np.repeat(bounds[1:], sizes)
    first, second = [prints[:0]], [prints[:0]]
    at, lag = np.flatnonzero(np.repeat(sizes <= SMALL, sizes)), 1
    while len(at := at[at + lag < ends[at]]):
        near = at[np.bitwise_count(prints[at] ^ prints[at + lag]) <= DIFFERENT_BITS]
        first.append(prints[near])
        second.append(prints[near + lag])
        lag += 1
    for group in np.flatnonzero(sizes > SMALL):
        for one, other in _spanning(np.unique(prints[bounds[group] : bounds[group + 1]])):
            first.append(one)
            second.append(other)
    return np.concatenate(first), np.concatenate(second)


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id`` and ``fingerprint`` (64 bits, as a signed long) of each row."""

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            marks = np.fromiter((fingerprint(t.as_py() or b"") for t in batch.column(1)), np.uint64, len(batch))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(marks.view(np.int64))], ["id", "fingerprint"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))
    return rows.mapInArrow(mark, f"id {dict(rows.dtypes)['id']}, fingerprint long")


def fingerprint_links(prints: DataFrame) -> DataFrame:
    """Links (``a``, ``b``) that connect the different ``fingerprint`` values of ``prints`` as all pairs of few differing bits would."""

    def key(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys = Keys()
        for batch in batches:
            own = batch.column(0).to_numpy().view(np.uint64)
            found, places = keys.of(own)
            yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(own[places].view(np.int64))], ["key", "fingerprint"])

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, bounds in whole_tiles(batches):
            a, b = links_of(table.column(1).to_numpy().view(np.uint64), bounds)
            yield pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["a", "b"])

    keyed = prints.select("fingerprint").mapInArrow(key, "key long, fingerprint long")
    return tiled(keyed, "key", "fingerprint", TILE).select("tile", "fingerprint").mapInArrow(link, "a long, b long")


def simhash_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row for each row of ``docs``: its id, ``fingerprint`` and ``component_id``, the smallest id that links lead to.

    Null and empty texts have fingerprint 0 and link like any other. Where a
    component has no other ids than null, ``component_id`` is null. Rows of
    equal id are all kept, other columns are ignored, and an empty table gives an empty result.
    """
    marked = materialize(fingerprints(docs, id_col, text_col))
    prints = materialize(marked.groupBy("fingerprint").agg(F.min("id").alias("least")))
    groups = materialize(components(fingerprint_links(prints)))
    rooted = materialize(prints.join(groups, F.col("fingerprint") == F.col("node"), "left").select("fingerprint", "least", F.coalesce("root", "fingerprint").alias("root")))
    named = materialize(rooted.groupBy("root").agg(F.min("least").alias("component_id")))
    named = materialize(rooted.join(named, "root").select("fingerprint", "component_id"))  # written first, so that a hot fingerprint's join can be split
    return marked.join(named, "fingerprint").select(F.col("id").alias(id_col), "fingerprint", "component_id")
