"""The corpus operators as queries over a folder of tables.

Each function takes ``(spark, base_dir)``, applies an operator with
production settings to a whole table and returns one row per document.
"""

from __future__ import annotations

import os
import uuid
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from salesmart.llm import decontamination, exact_dedup, mixing, near_dedup, pii, quality, sharding, simhash
from salesmart.llm import secrets as secret_scan
from salesmart.llm import token_counts as piece_counts
from salesmart.llm import token_files as token_store
from salesmart.llm.columns import text_bytes
from salesmart.operators.materialize import shared_dir
from salesmart.operators.small import checked_broadcast

#: Documents with this score or more count as good.
GOOD_SCORE = 0.3


def _table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir}/{name}.parquet")


def _listed(spans: Column) -> Column:
    """Spans as kind:start:end, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _span_report(found: DataFrame, base_kinds: list[str]) -> DataFrame:
    """Counts of each base kind, a digest of the base spans, and all spans."""

    def of(*kinds: str) -> Column:
        return F.filter("found", lambda s: s["kind"].isin(*kinds))

    return found.select(
        "doc_id",
        *(F.size(of(k)).cast("long").alias(f"n_{k}") for k in base_kinds),
        F.sha2(_listed(of(*base_kinds)).cast("binary"), 256).alias("base_sha256"),
        _listed(F.col("found")).alias("spans"),
    )


def exact_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """For each document, the row that stays of its group of equal texts."""
    return exact_dedup.exact_duplicates(_table(spark, base_dir, "documents"))


def training_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """The corpus with sources weighted by the square root of their size, in random order."""
    return mixing.mix_sources(_table(spark, base_dir, "documents"))


def personal_data(spark: SparkSession, base_dir: str) -> DataFrame:
    """Personal data in each document: counts by kind and all spans."""
    return _span_report(pii.personal_data(_table(spark, base_dir, "documents")), ["email", "ip", "card", "phone"])


def shards(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each document's shard and slot among 16 shards, and its shard if one more is added."""
    return sharding.shard_documents(_table(spark, base_dir, "documents")).select(
        "doc_id", (text_bytes("text") + 1).alias("size"), F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"), F.lit("key").alias("law"),
        "shard", "slot", "grown_shard",
    )


def token_files(spark: SparkSession, base_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """Write the corpus as token files, read them back and report each document's place and checksum.

    ``tokenizer_path`` is a byte-level BPE tokenizer file; by default the
    50,000-entry one in the folder that TOKENIZER_DIR names.
    """
    path = f"{shared_dir(spark)}/tokens-{uuid.uuid4().hex}"
    tokenizer = Path(tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")).read_text("utf-8")
    token_store.write_tokens(_table(spark, base_dir, "documents"), path, tokenizer)
    return token_store.read_tokens(spark, path).select(F.col("id").alias("doc_id"), "start", "n_tokens", "ids_crc32")


def secrets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Secrets in each document: counts by kind and all spans."""
    return _span_report(secret_scan.scan_secrets(_table(spark, base_dir, "documents")), ["assign", "access", "hex"])


def token_counts(spark: SparkSession, base_dir: str, model_path: str | None = None) -> DataFrame:
    """Words and greedy word pieces of each document.

    ``model_path`` is a sentencepiece model whose pieces are the vocabulary;
    by default the 32,000-entry one in the folder that TOKENIZER_DIR names.
    """
    model = SentencePieceProcessor(model_file=model_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    pieces = [model.id_to_piece(i) for i in range(model.get_piece_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
    return piece_counts.count_tokens(_table(spark, base_dir, "documents"), pieces)


def benchmark_leaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much of each document stands in the benchmark, and in which items."""
    found = decontamination.contamination(_table(spark, base_dir, "documents"), _table(spark, base_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
        F.size("near_items").cast("long").alias("n_near_items"),
    )


def near_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """For each document, its group of near duplicates and whether it stays."""
    return near_dedup.near_duplicates(_table(spark, base_dir, "documents"))


def similar_fingerprints(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each document's fingerprint and the component of near duplicates that it belongs to."""
    found = simhash.simhash_groups(_table(spark, base_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def quality_model(docs: DataFrame, labels: DataFrame) -> quality.QualityModel:
    """Quality as labelled, learned from the labels whose ids' checksums aren't held out."""
    labels = labels.filter(~held_out(F.col("doc_id"))).select("doc_id", (F.col("quality") == 1).alias("good"))
    labelled = docs.select("doc_id", "text").join(checked_broadcast(labels), "doc_id")
    return quality.fit_quality(labelled, F.col("good"))


def held_out(doc_id: Column) -> Column:
    """True for the fifth of all ids whose labels are kept for measuring the model."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def quality_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each document's quality score, and whether it is good enough to keep."""
    docs = _table(spark, base_dir, "documents")
    scored = quality.score_quality(docs, quality_model(docs, _table(spark, base_dir, "labels")))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= GOOD_SCORE).cast("int").alias("predicted"))
