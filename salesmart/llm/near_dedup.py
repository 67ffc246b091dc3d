"""Near duplicates by consistent weighted sampling over TF-IDF shingles.

A document is its set of runs of five words, weighted by 1 + log(count) times
an inverse document frequency that goes from 1 (in every document) to 2 (in
one), so passages that many documents share count less, yet the copies in a
large group stay as alike as those in a small one. Improved consistent weighted sampling draws samples that two
documents share with a chance equal to their weighted Jaccard similarity;
bands of samples make buckets of candidates, and each link between
candidates is verified by the exact weighted similarity of the whole texts.

A bucket of n documents is not expanded into its pairs. Its members are
compared with one centre, and where that leaves several groups, with the
member that has least text of its own. What no other text has also bounds a
text's similarity to any other. Only members whose bounds allow a link
between different groups are then compared with each other, so no link that
could join two groups is left out, and a bucket of thousands of copies costs
about two comparisons a member.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm.arrays import packed_arrays as _packed
from salesmart.llm.arrays import unpacked_arrays as _unpacked
from salesmart.llm.components import components
from salesmart.llm.words import mix, runs_of, words_of
from salesmart.operators.materialize import materialize
from salesmart.operators.small import checked_broadcast

SHINGLE_WORDS = 5
SIMILARITY = 0.8
#: Documents of similarity 0.8 meet in one of the buckets with a chance of 0.9992.
BANDS, ROWS = 10, 3
#: Shingles and documents that are weighed together, and bytes of text for each range of shingles that is counted at once.
BLOCK_SHINGLES, BLOCK_DOCS, RANGE_BYTES = 1 << 20, 1 << 16, 8 << 20
#: Least number of these ranges, as a power of two.
RANGE_BITS = 6
#: Bits of a shingle that are sent besides its range.
KEY_BITS = 44
#: Shingles sampled together, and documents whose shingles are unpacked at once for that.
CHUNK, SAMPLED_DOCS = 1 << 16, 1000


def _bounds(sizes: list[int] | np.ndarray) -> np.ndarray:
    return np.append(0, np.cumsum(sizes, dtype=np.int64))


def _split(docs: DataFrame, range_bits: int) -> DataFrame:
    """Blocks of neighbouring documents, each as one row for each range of shingles of equal first bits.

    A row has the block's different ``keys`` (the bits of a shingle that follow) of that range
    and in how many of its documents each is (``counts``), then these
    documents' places in the block (``places``) and how often each has the
    shingle (``repeats``). A block's first row also lists its documents.
    """
    ranges = 1 << range_bits
    edges = np.arange(1, ranges, dtype=np.uint64) << np.uint64(64 - range_bits)

    def block(own: list[pa.RecordBatch], digests: list[bytes | None], runs: list[np.ndarray], sizes: list[np.ndarray]) -> pa.RecordBatch:
        every = np.concatenate(runs)
        runs.clear()  # so that no shingle is held twice
        order = np.argsort(every, kind="stable")  # documents stay in order within a shingle
        every, places = every[order], np.repeat(np.arange(len(digests), dtype="<u2"), np.concatenate(sizes))[order]
        new = np.append(True, every[1:] != every[:-1])[: len(every)]
        at = np.flatnonzero(new | np.append(True, places[1:] != places[:-1])[: len(every)])  # each shingle of each document once
        repeats, places = np.diff(np.append(at, len(every))).astype("<u4"), places[at]
        first = np.flatnonzero(new[at])
        keys, counts = every[at][first], np.diff(np.append(first, len(at))).astype("<u4")
        cuts = np.concatenate([[0], np.searchsorted(keys, edges), [len(keys)]])
        inner = np.append(first, len(at))[cuts]
        listed = pa.array([0] + [len(digests)] * ranges, pa.int32())
        ids, rows = (pa.concat_arrays([b.column(i) for b in own]) for i in (0, 1))
        columns = [
            pa.array(range(ranges), pa.int32()), pa.array([rows[0].as_py()] * ranges, pa.int64()),
            _packed((keys << np.uint64(range_bits)) >> np.uint64(64 - KEY_BITS), cuts, True), _packed(counts, cuts), _packed(places, inner), _packed(repeats, inner),
            *(pa.ListArray.from_arrays(listed, x) for x in (ids, rows, pa.array(digests, pa.binary()))),
        ]
        every = pa.RecordBatch.from_arrays(columns, ["range", "block", "keys", "counts", "places", "repeats", "ids", "rows", "digests"])
        return every.filter(pa.array(np.append(True, np.diff(cuts)[1:] > 0)))  # of the ranges without shingles, only the first is needed

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, digests, runs, sizes, n_runs = [], [], [], [], 0
        for batch in batches:
            for start in range(0, len(batch), BLOCK_DOCS):
                part = batch.slice(start, BLOCK_DOCS)
                for words in words_of(part.column(2)):
                    found, bounds = runs_of(words, SHINGLE_WORDS)
                    n = len(bounds) - 1
                    if own and (n_runs + len(found) > BLOCK_SHINGLES or len(digests) + n > BLOCK_DOCS):
                        yield block(own, digests, runs, sizes)
                        own, digests, runs, sizes, n_runs = [], [], [], [], 0
                    own.append(part.slice(words.first, n))
                    digests += [xxhash.xxh3_128_digest(words.hashes[a:b]) if b > a else None for a, b in zip(words.bounds, words.bounds[1:])]
                    runs.append(found)
                    sizes.append(np.diff(bounds))
                    n_runs += len(found)
        if own:
            yield block(own, digests, runs, sizes)

    kind = dict(docs.dtypes)["id"]
    return docs.mapInArrow(split, f"range int, block long, keys binary, counts binary, places binary, repeats binary, ids array<{kind}>, rows array<long>, digests array<binary>")


def inverse_frequency(docs: np.ndarray, everything: int) -> np.ndarray:
    """Weight of shingles that ``docs`` of ``everything`` documents have: nearly 2 for one document, 1 for all."""
    return (2 - np.log(docs + 1) / np.log(everything + 2)).astype("<f4")


def _shingles(docs: DataFrame) -> DataFrame:
    """Columns ``id``, ``row``, ``digest`` (of all words; null without words), ``shingles`` (different 32-bit hashes, sorted) and their ``weights``, both packed.

    The documents of every shingle are counted by its hash, of 50 bits or
    more as ranges grow in number with the texts. All documents' shingles of
    a range come together for that, already counted by block, and the counts
    go back to the blocks.
    """
    everything, size = docs.agg(F.count("*"), F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()
    range_bits = max(RANGE_BITS, (size // RANGE_BYTES).bit_length())
    split = _split(docs, range_bits)

    def weigh(rows: pa.Table) -> pa.Table:
        keys, counts = _unpacked(rows["keys"], "<u8", True), _unpacked(rows["counts"], "<u4")
        bounds = _bounds([len(k) for k in keys])
        every, at = np.unique(np.concatenate(keys), return_inverse=True)
        found = np.bincount(at, np.concatenate(counts), len(every))
        first_bits = np.uint64(rows["range"][0].as_py() << (32 - range_bits))
        names = _packed((first_bits | (np.concatenate(keys) >> np.uint64(KEY_BITS - 32 + range_bits))).astype("<u4"), bounds, True)
        frequency = _packed(found.astype("<u4")[at], bounds)
        return pa.table([rows["block"], names, frequency, *(rows[c] for c in rest)], ["block", "names", "frequency", *rest])

    def gather(rows: pa.Table) -> pa.Table:
        frequency, counts, places, repeats = (np.concatenate(_unpacked(rows[c], k)) for c, k in (("frequency", "<u4"), ("counts", "<u4"), ("places", "<u2"), ("repeats", "<u4")))
        names = np.concatenate(_unpacked(rows["names"], "<u4", True))
        ids, own, digests = (pc.list_flatten(rows[c]) for c in ("ids", "rows", "digests"))
        keys = (places.astype(np.uint64) << np.uint64(32)) | np.repeat(names, counts)
        order = np.argsort(keys)
        keys = keys[order]
        first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[: len(keys)])
        keys, order = keys[first], order[first]
        weights = (np.repeat(inverse_frequency(frequency, everything), counts) * (1 + np.log(repeats, dtype=np.float32)))[order]
        bounds = np.searchsorted(keys, np.arange(len(own) + 1, dtype=np.uint64) << np.uint64(32))
        return pa.table([ids, own, digests, _packed(keys.astype("<u4"), bounds, True), _packed(weights.astype("<f4"), bounds)], ["id", "row", "digest", "shingles", "weights"])

    rest = ["counts", "places", "repeats", "ids", "rows", "digests"]
    kinds = dict(split.dtypes)
    weighed = split.groupBy("range").applyInArrow(weigh, "block long, names binary, frequency binary, " + ", ".join(f"{c} {kinds[c]}" for c in rest))
    return weighed.groupBy("block").applyInArrow(gather, f"id {dict(docs.dtypes)['id']}, row long, digest binary, shingles binary, weights binary")


def similarity(a: np.ndarray, u: np.ndarray, b: np.ndarray, v: np.ndarray) -> float:
    """Weighted Jaccard similarity of two documents with the sorted shingles ``a`` and ``b`` and their weights ``u`` and ``v``."""
    _, i, j = np.intersect1d(a, b, assume_unique=True, return_indices=True)
    shared = float(np.minimum(u[i], v[j]).sum())
    return shared / max(1e-9, float(u.sum() + v.sum()) - shared)


def _gamma_table() -> np.ndarray:
    """Quantiles of the Gamma(2, 1) distribution at 65,536 even steps, by bisection."""
    p = (np.arange(1 << 16) + 0.5) / (1 << 16)
    lo, hi = np.zeros(len(p)), np.full(len(p), 40.0)
    for _ in range(60):
        mid = (lo + hi) / 2
        below = 1 - (1 + mid) * np.exp(-mid) < p
        lo, hi = np.where(below, mid, lo), np.where(below, hi, mid)
    return hi.astype(np.float32)


class Sampler:
    """Consistent weighted samples of many documents at once."""

    def __init__(self) -> None:
        self.gamma = _gamma_table()
        self.log_gamma = np.log(self.gamma)

    def bands(self, shingles: np.ndarray, weight: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """One row of ``BANDS`` bucket numbers for each document, and its total weight; every document must have a shingle."""
        kept, starts = shingles.astype(np.uint64), bounds[:-1]
        log_weight = np.log(weight)
        out = np.empty((len(starts), BANDS), np.uint64)
        low = np.uint64(0xFFFF)
        for band in range(BANDS):
            bucket = np.full(len(starts), band, np.uint64)
            for row in range(ROWS):
                seed = mix(np.array([1 + band * ROWS + row], np.uint64))[0]
                x = (kept + seed) * np.uint64(0x9E3779B97F4A7C15)
                x ^= x >> np.uint64(29)
                x *= np.uint64(0xBF58476D1CE4E5B9)
                rate, log_c = self.gamma[x >> np.uint64(48)], self.log_gamma[(x >> np.uint64(32)) & low]
                shift = ((x >> np.uint64(16)) & low).astype(np.float32) * np.float32(2.0**-16)
                level = np.floor(log_weight / rate + shift)
                least = log_c - rate * (level - shift + 1)
                # The least value wins, and what won is known by the bits below it.
                name = (x ^ (level.astype(np.int64).view(np.uint64) * np.uint64(0x94D049BB133111EB))) & np.uint64(0xFFFFFFFF)
                key = ((least + np.float32(256)).view(np.uint32).astype(np.uint64) << np.uint64(32)) | name
                bucket = mix(bucket ^ (np.minimum.reduceat(key, starts) & np.uint64(0xFFFFFFFF)))
            out[:, band] = bucket
        return out, np.add.reduceat(weight, starts, dtype=np.float64)


def _buckets(shingled: DataFrame) -> DataFrame:
    """Each different text's ``digest`` with its ``buckets`` and total ``weight``."""

    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sampler = Sampler()
        for start, batch in ((i, b) for b in batches for i in range(0, len(b), SAMPLED_DOCS)):
            part = batch.slice(start, SAMPLED_DOCS)
            sets = _unpacked(part.column(1), "<u4", True)
            shingles, weight, bounds = np.concatenate(sets), np.concatenate(_unpacked(part.column(2), "<f4")), _bounds([len(x) for x in sets])
            lo = 0
            while lo < len(part):
                hi = max(lo + 1, int(np.searchsorted(bounds, bounds[lo] + CHUNK, "right")) - 1)
                found, weights = sampler.bands(shingles[bounds[lo] : bounds[hi]], weight[bounds[lo] : bounds[hi]], bounds[lo : hi + 1] - bounds[lo])
                lists = pa.FixedSizeListArray.from_arrays(pa.array(found.reshape(-1).view(np.int64)), BANDS).cast(pa.list_(pa.int64()))
                yield pa.RecordBatch.from_arrays([part.column(0).slice(lo, hi - lo), lists, pa.array(weights)], ["digest", "buckets", "weight"])
                lo = hi

    sampled = shingled.filter("digest is not null").select("digest", "shingles", "weights").mapInArrow(sample, "digest binary, buckets array<long>, weight double")
    return sampled.groupBy("digest").agg(F.first("buckets").alias("buckets"), F.first("weight").alias("weight"))


def _verified(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The ``pairs`` (a, b) of digests whose texts have a similarity of ``SIMILARITY`` or more."""

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = (_unpacked(batch.column(i), kind, kind == "<u4") for i, kind in ((2, "<u4"), (3, "<f4"), (4, "<u4"), (5, "<f4")))
            alike = [similarity(*both) >= SIMILARITY for both in zip(*sets)]
            yield batch.select(["a", "b"]).filter(pa.array(alike, pa.bool_()))

    first, second = (texts.select(F.col("digest").alias(k), F.col("shingles").alias(f"{k}_set"), F.col("weights").alias(f"{k}_weights")) for k in "ab")
    both = pairs.join(first, "a").join(second, "b")
    return both.select("a", "b", "a_set", "a_weights", "b_set", "b_weights").mapInArrow(verify, "a binary, b binary")


def _own_weights(texts: DataFrame) -> DataFrame:
    """By ``digest``, the weight ``own`` of the shingles that no other of ``texts`` has, where there are any."""

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for digest, kept, weights in zip(batch.column(0).to_pylist(), _unpacked(batch.column(1), "<u4", True), _unpacked(batch.column(2), "<f4")):
                yield pa.RecordBatch.from_arrays([pa.array([digest] * len(kept), pa.binary()), pa.array(kept.astype(np.int64)), pa.array(weights.astype(np.float64))], ["digest", "shingle", "weight"])

    weighed = texts.select("digest", "shingles", "weights").mapInArrow(weigh, "digest binary, shingle long, weight double")
    alone = weighed.groupBy("shingle").agg(F.count("*").alias("n"), F.min("digest").alias("digest"), F.min("weight").alias("weight")).filter("n = 1")
    return alone.groupBy("digest").agg(F.sum("weight").alias("own"))


def _in_groups(members: DataFrame, links: DataFrame) -> DataFrame:
    """``members`` of buckets that hold texts of several groups, with their group's ``root``."""
    groups = components(links)
    grouped = materialize(members.join(groups, F.col("digest") == F.col("node"), "left").select(members.columns + [F.coalesce("root", "digest").alias("root")]))
    several = grouped.groupBy("bucket").agg(F.min("root").alias("least"), F.max("root").alias("most")).filter("least != most")
    return grouped.join(several.select("bucket"), "bucket", "left_semi")


def _open_pairs(apart: DataFrame, texts: DataFrame) -> DataFrame:
    """Pairs of a bucket's members in different groups whose similarity may reach ``SIMILARITY``.

    Two texts share at most what the one with less has in common with any
    other, which bounds their similarity. Against the lightest text of the
    bucket this bound settles most members before any pair is made, and the
    group of the bucket's centre needs no pairs within itself. A pair comes
    from the first bucket that its texts share.
    """
    common = F.col("weight") - F.col("own")
    lightest = apart.groupBy("bucket").agg(F.min("weight").alias("lightest"), F.min(F.struct("own", "root")).alias("centre"))
    alive = apart.join(lightest, "bucket").filter(common >= SIMILARITY * (F.col("weight") + F.greatest(F.least("lightest", "weight"), common) - common) - 1e-3)
    alive = alive.select("bucket", "digest", "root", "weight", common.alias("common"), (F.col("root") != F.col("centre.root")).alias("outside"))
    alive = materialize(alive.join(texts.select("digest", "buckets"), "digest"))
    a = alive.filter("outside").select("bucket", *(F.col(c).alias(f"a_{c}") for c in ("digest", "root", "weight", "common", "buckets")))
    b = alive.select("bucket", "outside", *(F.col(c).alias(f"b_{c}") for c in ("digest", "root", "weight", "common", "buckets")))
    most = F.least("a_common", "b_common")
    possible = (F.col("a_root") != F.col("b_root")) & (~F.col("outside") | (F.col("a_digest") < F.col("b_digest")))
    possible &= most >= SIMILARITY * (F.col("a_weight") + F.col("b_weight") - most) - 1e-3
    first = F.array_min(F.array_intersect("a_buckets", "b_buckets")) == a["bucket"]
    pairs = a.join(b, (a["bucket"] == b["bucket"]) & possible & first)
    return pairs.select(F.least("a_digest", "b_digest").alias("a"), F.greatest("a_digest", "b_digest").alias("b")).distinct()


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row for each row of ``docs`` with its group of near duplicates.

    Columns: the id, ``group_id`` (smallest id of the group), ``group_size``
    and ``kept`` (true for one row of each group, that with the smallest id).
    Groups are what links of ``SIMILARITY`` or more connect. Texts without
    words are groups of their own; shorter texts than a shingle are one
    shingle. Null ids come last, and other columns are ignored.
    An empty table gives an empty result.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.monotonically_increasing_id().alias("row"), F.col(text_col).alias("text"))
    shingled = materialize(_shingles(rows))
    texts = materialize(_buckets(shingled))
    members = texts.select("digest", "weight", F.explode("buckets").alias("bucket"))

    centres = members.groupBy("bucket").agg(F.min("digest").alias("centre"), F.count("*").alias("n")).filter("n > 1")
    shared = materialize(members.join(centres.select("bucket", "centre"), "bucket"))
    stars = shared.filter("digest != centre").select(F.col("centre").alias("a"), F.col("digest").alias("b")).distinct()

    # One copy of the shingles of each text that any comparison needs, dealt by text once for all joins.
    compared = checked_broadcast(shared.select("digest").distinct())
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    needed = materialize(shingled.join(compared, "digest", "left_semi").repartition(parts, "digest").groupBy("digest").agg(F.first("shingles").alias("shingles"), F.first("weights").alias("weights")))
    links = materialize(_verified(stars, needed))

    # Where a bucket still holds several groups, its members meet the one with least text of its own.
    apart = _in_groups(shared.select("bucket", "digest", "weight"), links)
    own = _own_weights(needed.join(apart.select("digest").distinct(), "digest", "left_semi"))
    apart = materialize(apart.drop("root").join(own, "digest", "left").fillna(0.0, "own"))
    middles = apart.groupBy("bucket").agg(F.min(F.struct("own", "digest"))["digest"].alias("centre"))
    stars = apart.join(middles, "bucket").filter("digest != centre").select(F.least("centre", "digest").alias("a"), F.greatest("centre", "digest").alias("b")).distinct()
    links = materialize(links.unionAll(_verified(stars, needed)))

    # What may still link two groups is compared pair by pair.
    links = links.unionAll(materialize(_verified(_open_pairs(_in_groups(apart, links), texts), needed)))
    groups = components(links)

    every = shingled.select("id", "row", "digest").join(groups, F.col("digest") == F.col("node"), "left")
    every = materialize(every.select("id", "row", F.coalesce("root", "digest", F.col("row").cast("string").cast("binary")).alias("root")))
    best = every.groupBy("root").agg(F.min(F.struct(F.isnull("id").alias("no_id"), "id", "row")).alias("best"), F.count("*").alias("group_size"))
    return every.join(best, "root").select(F.col("id").alias(id_col), F.col("best.id").alias("group_id"), "group_size", (F.col("row") == F.col("best.row")).alias("kept"))
