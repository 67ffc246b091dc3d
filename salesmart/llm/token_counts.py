"""Token counts by a linear longest-match automaton.

Greedy word pieces take the longest vocabulary entry at each place. The
automaton is the trie of the vocabulary with failure links: where the text
leaves the trie, the link leads to the node of what remains after the
pieces that are certain by then, and the node already knows how many those
are. Counting a word so takes time linear in its length and builds no pieces.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Put before each word, as vocabularies mark a word's start.
WORD_START = "▁"
#: Characters of words whose counts are kept at once; a short word counts as ``LEAST_KEPT``.
KEPT, LEAST_KEPT = 50 << 20, 100


class PieceCounter:
    """Counts greedy longest-match pieces of words.

    A character that is no entry of its own counts as its UTF-8 bytes, as
    with byte fallback.
    """

    def __init__(self, vocabulary: Iterable[str]) -> None:
        entries = dict.fromkeys(filter(None, vocabulary), 1)
        for c in set("".join(entries)) | {WORD_START}:
            entries.setdefault(c, len(c.encode("utf-8", "surrogatepass")))
        self.steps: list[dict[str, int]] = [{}]  # by node: next character to node
        cost = [0]  # by node: tokens of the entry that ends there
        for entry, n in entries.items():
            at = 0
            for c in entry:
                if c not in self.steps[at]:
                    self.steps[at][c] = len(self.steps)
                    self.steps.append({})
                    cost.append(0)
                at = self.steps[at][c]
            cost[at] = n
        # Breadth first, so the links of shorter strings are there already.
        self.link, self.popped = [0] * len(cost), cost
        level = [0]
        while level:
            below = []
            for parent in level:
                for c, node in self.steps[parent].items():
                    below.append(node)
                    if not cost[node]:  # no entry: the parent's pieces go, and the rest is read again
                        rest, n = self.link[parent], self.popped[parent]
                        while c not in self.steps[rest]:
                            rest, n = self.link[rest], n + self.popped[rest]
                        self.link[node], self.popped[node] = self.steps[rest][c], n
            level = below

    def count(self, word: str) -> int:
        steps, link, popped = self.steps, self.link, self.popped
        at = n = 0
        for c in word:
            while c not in steps[at] and at:
                n += popped[at]
                at = link[at]
            if c in steps[at]:
                at = steps[at][c]
            else:
                n += len(c.encode("utf-8", "surrogatepass"))
        while at:
            n += popped[at]
            at = link[at]
        return n


def count_tokens(docs: DataFrame, vocabulary: Iterable[str], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document its id, ``n_words`` (separated by white space) and ``n_tokens``.

    Null and empty texts have none; other columns are ignored. An empty table gives an empty result.
    """
    shared = docs.sparkSession.sparkContext.broadcast(sorted(set(vocabulary)))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter, known, kept = PieceCounter(shared.value), {}, 0
        for batch in batches:
            words, tokens = [], []
            for text in batch.column(1):
                own = (text.as_py() or "").split()
                if kept > KEPT:
                    known, kept = {}, 0
                for w in set(own).difference(known):
                    known[w] = counter.count(WORD_START + w)
                    kept += max(LEAST_KEPT, len(w))
                words.append(len(own))
                tokens.append(sum(map(known.__getitem__, own)))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(words, pa.int64()), pa.array(tokens, pa.int64())], [id_col, "n_words", "n_tokens"])

    kind = dict(docs.dtypes)[id_col]
    return docs.select(F.col(id_col), F.col(text_col)).mapInArrow(count, f"`{id_col}` {kind}, n_words long, n_tokens long")
