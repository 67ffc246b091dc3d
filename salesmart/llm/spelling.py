"""Spelling variants: frequent words one edit apart, each led to its commonest form.

Two words are near if one inserted, deleted or replaced character turns one
into the other. Then the first or the last half of the shorter one stands in
both, so words meet by length and half. The words of such a group are padded
matrices of code points, compared block by block: where the common prefix and
suffix of two words together reach the longer length less one, a single edit
parts them.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm.tiles import tiled, whole_tiles
from salesmart.operators.materialize import materialize
from salesmart.operators.small import checked_broadcast

LEAST_LENGTH, LEAST_COUNT = 5, 3
#: Runs of letters long enough to be words.
_WORD = re.compile(f"[A-Za-zÀ-ÿ]{{{LEAST_LENGTH},}}")
#: A form is at least so many times as frequent as its variant.
COMMONER = 2
#: Different words that a task counts before it passes them on.
WORDS_AT_ONCE = 500_000
#: Words of one group that a task compares, and pairs of words compared at once.
TILE, PAIRS_AT_ONCE = 1 << 13, 1 << 21


def word_counts(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Columns ``word`` (A to Z in lower case) and ``n``, for words of ``LEAST_COUNT`` occurrences or more in all texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter[str] = Counter()

        def counted() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(found.keys(), pa.string()), pa.array(found.values(), pa.int64())], ["word", "n"])

        for batch in batches:
            for text in batch.column(0):
                found.update(_WORD.findall((text.as_py() or b"").lower().decode("utf-8", "replace")))  # bytes lower A to Z only
                if len(found) > WORDS_AT_ONCE:
                    yield counted()
                    found.clear()
        yield counted()

    counted = docs.select(F.col(text_col).cast("binary").alias("text")).mapInArrow(count, "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n")).filter(F.col("n") >= LEAST_COUNT)


def _common(codes: np.ndarray, rows: slice) -> np.ndarray:
    """Length of the common prefix of each word of ``rows`` with every word; ``codes`` has a row for each place in the words."""
    size = codes[0, rows].shape + codes[0].shape
    alike, length = np.ones(size, bool), np.zeros(size, np.uint8)
    for code in codes:
        alike &= code[rows, None] == code
        length += alike
    return length


def near_words(words: list[str], shorter: int, first_half: bool, parts: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """For each of ``words`` how many others are near it, and the place of the first of these.

    The words have ``shorter`` characters or one more. Left out are pairs of
    two longer words, pairs that also share a first half if this group is of
    last halves, and, with ``parts``, pairs within one part.
    """
    codes = (np.array(w, f"U{shorter + 1}").view(np.uint32).reshape(len(words), -1) for w in (words, [w[::-1] for w in words]))
    forwards, backwards = (np.ascontiguousarray(c.T.astype(np.uint8)) for c in codes)  # letters up to ÿ fit a byte
    longer = np.array([len(w) > shorter for w in words])
    counts, firsts = np.zeros(len(words), np.int64), np.zeros(len(words), np.int64)
    step = max(1, PAIRS_AT_ONCE // len(words))
    for lo in range(0, len(words), step):
        rows = slice(lo, lo + step)
        prefix = _common(forwards, rows)
        either = longer[rows, None] | longer
        near = (prefix + _common(backwards, rows) >= shorter - 1 + either) & ~(longer[rows, None] & longer)
        if parts is not None:
            near &= parts[rows, None] != parts
        if not first_half:
            near &= prefix < shorter // 2
        own = np.arange(near.shape[0])
        near[own, lo + own] = False
        counts[rows], firsts[rows] = near.sum(axis=1), near.argmax(axis=1)
    return counts, firsts


def _near(counts: DataFrame) -> DataFrame:
    """For words with near ones, in parts to add up: ``word``, ``n_near`` and the best near word's ``form_n`` and ``form``."""
    length = F.char_length("word")
    groups = [
        F.struct((length - less).alias("shorter"), F.lit(first).alias("first_half"), (F.left if first else F.right)(F.col("word"), F.floor((length - less) / 2).cast("int")).alias("half"))
        for less in (0, 1)
        for first in (True, False)
    ]
    members = counts.select("word", "n", F.explode(F.array(*groups)).alias("own")).select("word", "n", "own.shorter", "own.first_half", F.xxhash64("own").alias("group"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, bounds in whole_tiles(batches):
            out = []
            for lo, hi in zip(bounds.tolist(), bounds[1:].tolist()):
                if hi - lo < 2:
                    continue
                own = table.slice(lo, hi - lo).sort_by([("n", "descending"), ("word", "ascending")])  # the first near word is the best
                words, n = own["word"].to_pylist(), own["n"].to_numpy()
                found, first = near_words(words, own["shorter"][0].as_py(), own["first_half"][0].as_py(), own["part"].to_numpy() if own["across"][0].as_py() else None)
                out += [(words[i], found[i], n[first[i]], words[first[i]]) for i in np.flatnonzero(found).tolist()]
            if out:
                kinds = (pa.string(), pa.int64(), pa.int64(), pa.string())
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*out), kinds)], ["word", "n_near", "form_n", "form"])

    return tiled(members, "group", "word", TILE).drop("group").mapInArrow(compare, "word string, n_near long, form_n long, form string")


def _roots(forms: DataFrame) -> DataFrame:
    """For each ``word`` with a ``form`` the last form that its forms lead to, as ``root``.

    Every round doubles the steps taken. As counts at least double along the
    way, a few rounds reach every end.
    """
    state, still = materialize(forms.select("word", F.col("form").alias("root"))), True
    while still:
        ahead = checked_broadcast(state.select(F.col("word").alias("root"), F.col("root").alias("further")))
        moved = materialize(state.join(ahead, "root", "left").select("word", F.coalesce("further", "root").alias("root"), F.isnotnull("further").alias("moved")))
        state, still = moved.select("word", "root"), not moved.filter("moved").isEmpty()
    return state


def spelling_variants(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """One row for each frequent word of all texts, with its commoner form.

    Columns: ``word``; ``n``, its occurrences; ``n_near``, how many words are
    near it; ``form``, the most frequent near word (of equal ones the least)
    if it is ``COMMONER`` times as frequent, else null; ``form_n``, its
    occurrences; ``root``, where forms lead from the word, itself without
    one. Null texts have no words, other columns are ignored, and an empty
    table gives an empty result.
    """
    counts = materialize(word_counts(docs, text_col))
    best = F.struct((-F.col("form_n")).alias("rarity"), "form")
    every = counts.select("word", "n", F.lit(0).cast("long").alias("n_near"), F.lit(None).cast("struct<rarity:long,form:string>").alias("best"))
    every = every.unionByName(_near(counts).select("word", F.lit(None).cast("long").alias("n"), "n_near", best.alias("best")))
    words = every.groupBy("word").agg(F.max("n").alias("n"), F.sum("n_near").alias("n_near"), F.min("best").alias("best"))
    commoner = -F.col("best.rarity") >= COMMONER * F.col("n")
    words = materialize(words.select("word", "n", "n_near", F.when(commoner, F.col("best.form")).alias("form"), F.when(commoner, -F.col("best.rarity")).alias("form_n")))
    roots = _roots(words.filter("form is not null"))
    return words.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
