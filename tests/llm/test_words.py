"""Hashed words agree with a regular expression over Python strings."""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa

from salesmart.llm.words import runs_of, words_of

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
TEXTS = ["Ab c-D", "", None, "dé é9", "x" * 300_000 + " y", "end", "end. END", "... !", "日本 語", "a b c d e f g"] * 3


def plain(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def hashed():
    out = []
    for part in words_of(pa.array(TEXTS)):
        out += [part.hashes[a:b].tolist() for a, b in zip(part.bounds, part.bounds[1:])]
    return out


def test_words_equal_the_pattern():
    ours, theirs = hashed(), [plain(t) for t in TEXTS]
    assert [len(x) for x in ours] == [len(x) for x in theirs]
    pairs = {(h, w) for a, b in zip(ours, theirs) for h, w in zip(a, b)}
    assert len(pairs) == len({h for h, _ in pairs}) == len({w for _, w in pairs})


def test_runs_of_words():
    pairs, counts = set(), []
    for part in words_of(pa.array(TEXTS)):
        runs, bounds = runs_of(part, 3)
        for i, (a, b) in enumerate(zip(bounds, bounds[1:])):
            w = plain(TEXTS[part.first + i])
            expected = [tuple(w[j : j + 3]) for j in range(max(1, len(w) - 2))] if w else []
            assert b - a == len(expected)
            pairs |= set(zip(runs[a:b].tolist(), expected))
            counts.append(b - a)
    assert len(counts) == len(TEXTS)
    assert len(pairs) == len({h for h, _ in pairs}) == len({r for _, r in pairs})


def test_sliced_and_empty_columns():
    column = pa.array(["one two", "three", "four five six"]).slice(1)
    counts = np.concatenate([np.diff(p.bounds) for p in words_of(column)])
    assert counts.tolist() == [1, 3]
    assert list(words_of(pa.array([], pa.string()))) == []
