"""Token ids on disk: documents compressed one by one with a shared dictionary.

A token folder holds two Parquet tables. ``dictionary`` has one row: the
zstandard dictionary, its SHA-256 and the width of an id in bytes. ``blocks``
has runs of documents in ascending id order; a block keeps each document's
id, token count and the end of its frame in ``data``, so one short document
is read by decompressing its own frame only. Spark writes and commits the
files, so a lost executor leaves no half-written block.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesmart.llm.encoding import Encoder
from salesmart.operators.materialize import materialize
from salesmart.operators.small import checked_broadcast

#: The dictionary learns from about this many documents, each up to this many ids.
SAMPLE_DOCS, SAMPLE_IDS = 1000, 16_384
DICTIONARY_BYTES = 64 << 10
LEVEL = 3
#: Compressed bytes after which a block ends.
BLOCK_BYTES = 2 << 20

_BLOCKS = """part int, seq int, dictionary string, first_id long, last_id long,
    ids array<long>, tokens array<long>, ends array<long>, data binary"""


def train_dictionary(samples: list[bytes]) -> bytes:
    """A dictionary of serialized id arrays; of too few to train on, their plain content."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[:DICTIONARY_BYTES]


def _sample(docs: DataFrame, encode, text_col: str) -> list[bytes]:
    share = SAMPLE_DOCS / max(SAMPLE_DOCS, docs.count())
    some = docs.select(text_col).filter(F.rand(seed=5) < share).limit(2 * SAMPLE_DOCS)

    def ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([x[:SAMPLE_IDS].tobytes() for x in encode(batch.column(0))], pa.binary())], ["ids"])

    return [bytes(r.ids) for r in some.mapInArrow(ids, "ids binary").collect()]


def write_tokens(docs: DataFrame, path: str, tokenizer: str, end_id: int = 0, id_col: str = "doc_id", text_col: str = "text") -> None:
    """Write every text's token ids, each followed by ``end_id``, as a token folder at ``path``.

    ``tokenizer`` is the JSON text of a byte-level BPE tokenizer. A null text
    counts as empty. Null ids come first; rows of equal id are all kept.
    Other columns are ignored, and an empty table gives a folder without blocks.
    """
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(tokenizer)
    dtype = "<u2" if Encoder(tokenizer).size <= 1 << 16 else "<u4"

    def encode(texts: pa.Array) -> Iterator[np.ndarray]:
        for ids in Encoder.cached(shared.value).encode(texts):
            yield np.append(ids, end_id).astype(dtype)

    dictionary = train_dictionary(_sample(docs, encode, text_col))
    name = hashlib.sha256(dictionary).hexdigest()
    spark.createDataFrame([(name, int(dtype[-1]), bytearray(dictionary))], "dictionary string, width int, data binary").coalesce(1).write.parquet(f"{path}/dictionary")

    def compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = zstandard.ZstdCompressor(level=LEVEL, dict_data=zstandard.ZstdCompressionDict(dictionary), write_content_size=True)
        for batch in batches:
            counts, frames = [], []
            for ids in encode(batch.column(1)):
                counts.append(len(ids))
                frames.append(codec.compress(ids.tobytes()))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(counts, pa.int64()), pa.array(frames, pa.binary())], ["id", "tokens", "frame"])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, seq, ids, tokens, frames, size = TaskContext.get().partitionId(), 0, [], [], [], 0

        def block() -> pa.RecordBatch:
            known = [i for i in ids if i is not None]
            row = {
                "part": part, "seq": seq, "dictionary": name, "first_id": min(known, default=None), "last_id": max(known, default=None),
                "ids": ids, "tokens": tokens, "ends": np.cumsum([len(f) for f in frames]).tolist(), "data": b"".join(frames),
            }
            return pa.RecordBatch.from_pylist([row], schema=pa.schema([
                ("part", pa.int32()), ("seq", pa.int32()), ("dictionary", pa.string()), ("first_id", pa.int64()), ("last_id", pa.int64()),
                ("ids", pa.list_(pa.int64())), ("tokens", pa.list_(pa.int64())), ("ends", pa.list_(pa.int64())), ("data", pa.binary()),
            ]))

        for batch in batches:
            for i, n, frame in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2).to_pylist()):
                ids.append(i)
                tokens.append(n)
                frames.append(frame)
                size += len(frame)
                if size >= BLOCK_BYTES:
                    yield block()
                    seq, ids, tokens, frames, size = seq + 1, [], [], [], 0
        if ids:
            yield block()

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    encoded = materialize(rows.mapInArrow(compress, "id long, tokens long, frame binary"))  # ranges are sampled from it
    encoded.repartitionByRange("id").sortWithinPartitions("id").mapInArrow(pack, _BLOCKS).write.option("compression", "none").parquet(f"{path}/blocks")


def read_tokens(spark: SparkSession, path: str, ids: list[int] | None = None) -> DataFrame:
    """The documents of a token folder: ``id``, ``start`` (ids of all documents before it), ``n_tokens``, ``ids_crc32`` and ``tokens``.

    ``tokens`` has the ids as little-endian unsigned 32-bit integers, whose
    CRC-32 is ``ids_crc32``. With ``ids``, only these documents are
    decompressed and only blocks that may hold them are read.
    """
    stored = spark.read.parquet(f"{path}/dictionary").first()
    name, width, dictionary = stored.dictionary, stored.width, bytes(stored.data)
    blocks = spark.read.parquet(f"{path}/blocks")

    # Tokens before each part, and before each block of its part.
    totals = blocks.select("part", "seq", F.aggregate("tokens", F.lit(0).cast("long"), lambda a, b: a + b).alias("n"))
    parts = totals.groupBy("part").agg(F.sum("n").alias("part_n"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row for each output file
    parts = parts.select("part", F.coalesce(F.sum("part_n").over(before), F.lit(0)).alias("part_start"))
    earlier = Window.partitionBy("part").orderBy("seq").rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.select("part", "seq", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("block_start")).join(parts, "part")

    wanted = None if ids is None else sorted(set(ids))
    if wanted is not None:
        blocks = blocks.filter(F.lit(False) if not wanted else (F.col("first_id") <= wanted[-1]) & (F.col("last_id") >= wanted[0]))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec, chosen = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(dictionary)), None if wanted is None else set(wanted)
        for batch in batches:
            for row in range(len(batch)):
                part, seq, made_with, own, counts, ends, data = (batch.column(i)[row] for i in range(7))
                if made_with.as_py() != name:
                    raise ValueError("a block was compressed with another dictionary")
                view, lo, at, out = memoryview(data.as_buffer()), 0, 0, []
                for i, n, hi in zip(own.as_py(), counts.as_py(), ends.as_py()):
                    if chosen is None or i in chosen:
                        tokens = np.frombuffer(codec.decompress(view[lo:hi]), f"<u{width}").astype("<u4").tobytes()
                        out.append((i, part.as_py(), seq.as_py(), at, len(tokens) // 4, zlib.crc32(tokens), tokens))
                    lo, at = hi, at + n
                for k in range(0, len(out), 1000):
                    columns = list(zip(*out[k : k + 1000]))
                    types = [pa.int64(), pa.int32(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary()]
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["id", "part", "seq", "at", "n_tokens", "ids_crc32", "tokens"])

    read = blocks.select("part", "seq", "dictionary", "ids", "tokens", "ends", "data")
    read = read.mapInArrow(decode, "id long, part int, seq int, at long, n_tokens long, ids_crc32 long, tokens binary")
    placed = read.join(checked_broadcast(starts), ["part", "seq"])
    return placed.select("id", (F.col("part_start") + F.col("block_start") + F.col("at")).alias("start"), "n_tokens", "ids_crc32", "tokens")
