"""Token ids of whole texts from a byte-level BPE tokenizer, each distinct word encoded once.

A byte-level tokenizer first cuts a text by fixed rules, so a text may be cut
at some of the same places without changing its ids. Words repeat far more
often than they are new: the tokenizer sees each new word once, and texts are
put together from the stored ids.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

#: Bytes of stored words and ids at most; then the store starts anew. A stored word needs ``WORD_BYTES`` besides its letters and ids.
KEPT_BYTES, WORD_BYTES = 200 << 20, 150
#: Characters of texts that are encoded together.
TEXTS_AT_ONCE = 1 << 21

_LETTERS = "A-Za-zÀ-ÖØ-öø-ÿ"
#: Pieces that the tokenizer never joins: letters with a space before them, stops before a
#: gap, a line break before a letter, other strings up to a single space, and anything else up to one.
_PIECE = re.compile(
    rf" ?[{_LETTERS}]++(?=[\x00-@\[-`{{-\x7f]|\Z)|[.,;:!?]++(?= \S|\n[{_LETTERS}]|\Z)|\n(?=[{_LETTERS}])| ?\S++(?= \S|\Z)|.(?:(?!(?<=\S) (?=\S)).)*+",
    re.S,
)


class Encoder:
    _last: tuple[str, Encoder] | None = None

    def __init__(self, tokenizer: str) -> None:
        self.tokenizer = Tokenizer.from_str(tokenizer)
        self.size = self.tokenizer.get_vocab_size()
        self.known: dict[str, bytes] = {}
        self.kept = 0

    @classmethod
    def cached(cls, tokenizer: str) -> Encoder:
        """The encoder this process used last, if of the same tokenizer."""
        if cls._last is None or cls._last[0] != tokenizer:
            cls._last = tokenizer, cls(tokenizer)
        return cls._last[1]

    def _learn(self, words: list[str]) -> None:
        """Store the ids of new words."""
        found = self.tokenizer.encode(words, is_pretokenized=True, add_special_tokens=False)
        ids = np.array(found.ids, "<u4").tobytes()
        ends = 4 * np.searchsorted(np.array(found.word_ids, np.int64), np.arange(len(words)), "right")
        lo = 0
        for word, hi in zip(words, ends.tolist()):
            self.known[word] = ids[lo:hi]
            lo = hi
        self.kept += len(ids) + sum(map(len, words)) + WORD_BYTES * len(words)

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Ids of each text, without special tokens added; none for null."""
        cut, size = [], 0
        for at, text in enumerate(texts, 1):
            text = text.as_py() or ""
            cut.append(_PIECE.findall(text))
            size += len(text)
            if size < TEXTS_AT_ONCE and at < len(texts):
                continue
            if self.kept > KEPT_BYTES:
                self.known.clear()
                self.kept = 0
            if new := list(set().union(*cut).difference(self.known)):
                self._learn(new)
            for words in cut:
                yield np.frombuffer(b"".join(map(self.known.__getitem__, words)), "<u4")
            cut, size = [], 0
