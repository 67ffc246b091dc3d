"""Benchmark decontamination with a distributed positional inverted index.

The corpus is indexed in segments of whole documents. A segment stores, for
each word, the ascending positions at which it occurs. A phrase is found by
starting at its rarest word of the segment and intersecting the position
lists of its other words, each shifted by the word's place in the phrase.
Segments are searched where they lie, so no posting is shuffled, and a very
common word costs each segment only its own share. The index is written once
and can be searched for other benchmarks.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm.arrays import packed_arrays, unpacked_arrays
from salesmart.llm.columns import text_bytes
from salesmart.llm.words import words_of
from salesmart.operators.materialize import materialize, shared_dir

#: Words after which a segment ends. A segment is one row, which writers, readers and Python workers hold several times,
#: so its arrays stay compressed until it is searched.
SEGMENT_WORDS = 250_000
#: Words of a benchmark phrase.
WINDOW = 10
#: Words that may be added or missing between a phrase's words in a proximity match.
SLACK = 3
#: The benchmark is searched in blocks of about so many bytes of text, each sent to all segments.
BLOCK_BYTES = 8 << 20

_SEGMENT = """part int, seq int, ids array<long>, bounds array<int>, terms binary, starts binary, positions binary"""
_HITS = "part int, seq int, place int, item string, exact boolean, spans array<struct<start:int,words:int>>"


def build_index(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Index segments of all words of ``docs``, written to the shared folder and read back."""

    def segment(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, seq, ids, hashes, counts, size = TaskContext.get().partitionId(), 0, [], [], [], 0

        def postings() -> pa.RecordBatch:
            words = np.concatenate(hashes)
            order = np.argsort(words, kind="stable").astype(np.uint32)
            ordered = words[order]
            starts = np.flatnonzero(np.append(True, ordered[1:] != ordered[:-1])[: len(ordered)])
            bounds = np.append(0, np.cumsum(counts))
            return pa.RecordBatch.from_arrays(
                [pa.array([part], pa.int32()), pa.array([seq], pa.int32()), pa.array([ids], pa.list_(pa.int64())), pa.array([bounds], pa.list_(pa.int32()))]
                + [packed_arrays(a, np.array([0, len(a)]), True) for a in (ordered[starts], np.append(starts, len(words)).astype(np.uint32), order)],
                ["part", "seq", "ids", "bounds", "terms", "starts", "positions"],
            )

        for batch in batches:
            own = batch.column(0).to_pylist()
            for words in words_of(batch.column(1)):
                n = np.diff(words.bounds)
                ids += own[words.first : words.first + len(n)]
                hashes.append(words.hashes)
                counts += n.tolist()
                size += len(words.hashes)
                if size >= SEGMENT_WORDS:
                    yield postings()
                    seq, ids, hashes, counts, size = seq + 1, [], [], [], 0
        if ids:
            yield postings()

    path = f"{shared_dir(docs.sparkSession)}/word-index-{uuid.uuid4().hex}"
    docs.select(F.col(id_col).cast("long"), F.col(text_col)).mapInArrow(segment, _SEGMENT).write.parquet(path)
    return docs.sparkSession.read.parquet(path)


def _windows(items: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All phrases of a block of items: word hashes (0 beyond a short one's end), lengths, and each one's item."""
    phrases, lengths, owner = [np.zeros((0, WINDOW), np.uint64)], [], []
    for words in words_of(items.column("text").combine_chunks()):
        for i, (a, b) in enumerate(zip(words.bounds, words.bounds[1:])):
            own = words.hashes[a:b]
            if not len(own):
                continue
            padded = np.append(own, np.zeros(max(0, WINDOW - len(own)), np.uint64))
            views = np.lib.stride_tricks.sliding_window_view(padded, WINDOW)
            phrases.append(views)
            lengths += [min(WINDOW, len(own))] * len(views)
            owner += [words.first + i] * len(views)
    return np.concatenate(phrases), np.array(lengths, np.int64), np.array(owner, np.int64)


def _occurrences(phrase: np.ndarray, lists: list[np.ndarray], slack: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts of exact occurrences, and of places where every word is at most ``slack`` from its own.

    ``lists`` has the ascending positions of each word of ``phrase``.
    """
    rarest_first = sorted(range(len(phrase)), key=lambda j: len(lists[j]))
    near = exact = lists[rarest_first[0]].astype(np.int64) - rarest_first[0]
    for j in rarest_first[1:]:
        at = np.append(lists[j].astype(np.int64), np.iinfo(np.int64).max)
        exact = exact[at[np.searchsorted(at, exact + j)] == exact + j]
        near = near[at[np.searchsorted(at, near + j - slack)] <= near + j + slack]
        if not len(near):
            break
    return exact, near


def search_index(index: DataFrame, benchmark: DataFrame, item_col: str = "item_id", text_col: str = "text", slack: int = SLACK) -> DataFrame:
    """Per document and benchmark item with a match: ``exact`` and the ``spans`` of its words.

    Exact rows have the occurrences of the item's phrases; the others have
    proximity matches only.
    """
    spark = index.sparkSession
    items = benchmark.select(F.col(item_col).cast("string").alias("item"), F.col(text_col).alias("text")).filter("text is not null").distinct()
    blocks = int((items.agg(F.sum(text_bytes("text"))).first()[0] or 0) // BLOCK_BYTES) + 1
    found = None
    for k in range(blocks):
        block = items.filter(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == k).toArrow()
        phrases, lengths, owner = _windows(block)
        query = spark.sparkContext.broadcast((phrases, lengths, owner, block.column("item").to_pylist()))

        def search(batches: Iterator[pa.RecordBatch], query=query) -> Iterator[pa.RecordBatch]:
            phrases, lengths, owner, names = query.value
            for batch in batches:
                for row in range(len(batch)):
                    part, seq, bounds = (batch.column(i)[row].as_py() for i in range(3))
                    terms, starts, positions = (unpacked_arrays(batch.column(i).slice(row, 1), t, True)[0] for i, t in ((3, "<u8"), (4, "<u4"), (5, "<u4")))
                    bounds = np.array(bounds)
                    if not len(terms):
                        continue
                    at = np.minimum(np.searchsorted(terms, phrases), len(terms) - 1)
                    there = (terms[at] == phrases) | (np.arange(WINDOW) >= lengths[:, None])
                    hits: dict[tuple[int, int], tuple[set, set]] = {}
                    for p in np.flatnonzero(there.all(axis=1)):
                        n = int(lengths[p])
                        lists = [positions[starts[t] : starts[t + 1]] for t in at[p, :n]]
                        for kind, begins in enumerate(_occurrences(phrases[p, :n], lists, slack)):
                            place = np.searchsorted(bounds, begins, "right") - 1
                            inside = (begins >= 0) & (begins + n <= bounds[np.minimum(place + 1, len(bounds) - 1)])
                            for d, b in zip(place[inside].tolist(), (begins - bounds[place])[inside].tolist()):
                                hits.setdefault((d, int(owner[p])), (set(), set()))[kind].add((b, n))
                    out = [
                        {"part": part, "seq": seq, "place": d, "item": names[o], "exact": bool(exact), "spans": [{"start": b, "words": n} for b, n in sorted(exact or near)]}
                        for (d, o), (exact, near) in hits.items()
                    ]
                    span = pa.struct([("start", pa.int32()), ("words", pa.int32())])
                    yield pa.RecordBatch.from_pylist(out, schema=pa.schema([
                        ("part", pa.int32()), ("seq", pa.int32()), ("place", pa.int32()), ("item", pa.string()), ("exact", pa.bool_()), ("spans", pa.list_(span)),
                    ]))

        matches = index.select("part", "seq", "bounds", "terms", "starts", "positions").mapInArrow(search, _HITS)
        found = matches if found is None else found.unionAll(matches)
    return found


def contamination(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document its words, those inside occurrences of benchmark phrases, and the items these are from.

    A phrase is ``WINDOW`` neighbouring words of an item, or all words of a
    shorter one. Columns: the id, ``n_words``, ``n_hit``, ``items`` (sorted
    as strings, each once), ``near_items`` (items with proximity matches
    only). Texts without words hit nothing and are never hit; rows of equal
    id are reported apart. Other columns are ignored.
    An empty table of documents gives an empty result, an empty benchmark no hits.
    """
    index = build_index(docs, id_col, text_col)
    hits = materialize(search_index(index, benchmark))
    covered = F.flatten(F.transform("spans", lambda s: F.sequence(s["start"], s["start"] + s["words"] - 1)))
    by_doc = hits.withColumn("covered", F.when(F.col("exact"), covered)).groupBy("part", "seq", "place").agg(
        F.size(F.array_distinct(F.flatten(F.collect_list("covered")))).cast("long").alias("n_hit"),
        F.array_sort(F.collect_set(F.when(F.col("exact"), F.col("item")))).alias("items"),
        F.array_sort(F.collect_set("item")).alias("all_items"),
    )
    every = index.select("part", "seq", "bounds", F.posexplode("ids").alias("place", "id"))
    every = every.withColumn("n_words", (F.get("bounds", F.col("place") + 1) - F.get("bounds", "place")).cast("long")).drop("bounds")
    none = F.array().cast("array<string>")
    return every.join(by_doc, ["part", "seq", "place"], "left").select(
        F.col("id").alias(id_col), "n_words", F.coalesce("n_hit", F.lit(0).cast("long")).alias("n_hit"),
        F.coalesce("items", none).alias("items"), F.coalesce(F.array_except("all_items", "items"), none).alias("near_items"),
    )
