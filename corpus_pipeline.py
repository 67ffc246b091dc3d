"""From raw documents to sharded training data, in stages.

Each stage takes ``(spark, docs, base_dir)``, works on all rows that the
stage before it kept, and its result is written as Parquet and read again.
``run`` applies the stages to the ``documents`` table of a folder. All stages
but the last keep the columns of ``documents``. Each row is judged by itself,
also where rows share an id or have none.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm import decontamination, mixing, near_dedup, quality, sharding
from salesmart.llm.queries import GOOD_SCORE, quality_model
from salesmart.operators.materialize import materialize, shared_dir
from salesmart.operators.small import checked_broadcast


def _keyed(docs: DataFrame) -> DataFrame:
    """``docs``, as read from files, with a ``row_key`` of each row: its file's number and its place there."""
    files = docs.select(F.col("_metadata.file_path").alias("row_file")).distinct().coalesce(1)
    files = materialize(files.select("row_file", F.monotonically_increasing_id().alias("row_file_number")))
    placed = docs.select("*", F.col("_metadata.file_path").alias("row_file"), F.col("_metadata.row_index").alias("row_place"))
    key = F.shiftleft("row_file_number", 40) + F.col("row_place")
    return placed.join(checked_broadcast(files), "row_file").select(*docs.columns, key.alias("row_key"))


def _without(keyed: DataFrame, judged: DataFrame, stays: str) -> DataFrame:
    """The rows of ``keyed`` that stay, as ``judged`` by their key."""
    gone = materialize(judged.filter(~F.expr(stays)).select("row_key"))
    return keyed.join(checked_broadcast(gone), "row_key", "left_anti").drop("row_key")


def good_documents(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents that the quality model doesn't reject."""
    model = quality_model(docs, spark.read.parquet(f"{base_dir}/labels.parquet"))
    keyed = _keyed(docs)
    return _without(keyed, quality.score_quality(keyed, model, "row_key"), f"score >= {GOOD_SCORE}")


def different_documents(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    keyed = _keyed(docs)
    return _without(keyed, near_dedup.near_duplicates(keyed, "row_key"), "kept")


def clean_documents(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents without a phrase of the benchmark."""
    benchmark = spark.read.parquet(f"{base_dir}/benchmark.parquet")
    keyed = _keyed(docs)
    return _without(keyed, decontamination.contamination(keyed, benchmark, "row_key"), "n_hit = 0")


def mixed_documents(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents repeated to their source's target weight, in random order."""
    return mixing.mix_sources(docs).select(docs.columns)


def sharded_documents(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents with their shard and their slot there."""
    return sharding.shard_documents(docs)


STAGES = [
    ("quality", good_documents),
    ("near duplicates", different_documents),
    ("benchmark", clean_documents),
    ("mixing", mixed_documents),
    ("sharding", sharded_documents),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """The last stage's result over the ``documents`` of ``base_dir``."""
    docs, folder = spark.read.parquet(f"{base_dir}/documents.parquet"), f"{shared_dir(spark)}/pipeline-{uuid.uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES, 1):
        stage(spark, docs, base_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
