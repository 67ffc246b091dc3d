"""Exactly-once tables written from ``foreachBatch``.

Structured Streaming may run a micro-batch again after a failure. Every
batch therefore writes into its own ``batch_id=<n>/attempt=<uuid>`` folder
and then records ``(batch_id, attempt)`` in a commit log. Readers keep only
committed attempts, so a half-written or repeated attempt is never seen
and nothing has to be deleted; a batch that is already committed is
skipped when Spark replays it.

Two table shapes are built on this:

* ``append``: each committed batch adds rows (the enriched sale lines);
* ``upsert``: each committed batch writes the new values of the keys it
  changed, and readers take, per key, the row of the latest committed
  batch (a log-structured merge, aggregated with partial aggregation).

Where one compacted table is wanted, write what a reader returns as an
ordinary Parquet table.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.operators.small import checked_broadcast

COMMITS = "_commits"
DATA = "data"


def _commit_path(table: str) -> str:
    return os.path.join(table, COMMITS)


def committed(spark: SparkSession, table: str) -> DataFrame:
    """(batch_id, attempt) of every committed batch."""
    try:
        return spark.read.schema("batch_id long, attempt string").parquet(_commit_path(table))
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return spark.createDataFrame([], "batch_id long, attempt string")
        raise


def is_committed(spark: SparkSession, table: str, batch_id: int) -> bool:
    return committed(spark, table).where(F.col("batch_id") == batch_id).limit(1).count() > 0


def write_batch(df: DataFrame, table: str, batch_id: int, partition_by: Sequence[str] = ()) -> bool:
    """Write one micro-batch and commit it; False when the batch was already committed."""
    spark = df.sparkSession
    if is_committed(spark, table, batch_id):
        return False
    attempt = uuid.uuid4().hex
    out = df.withColumn("batch_id", F.lit(batch_id).cast("long")).withColumn("attempt", F.lit(attempt))
    out.write.mode("append").partitionBy(*partition_by, "batch_id", "attempt").parquet(os.path.join(table, DATA))
    spark.createDataFrame([(batch_id, attempt)], "batch_id long, attempt string").coalesce(1).write.mode(
        "append"
    ).parquet(_commit_path(table))
    return True


def _missing(exc: Exception) -> bool:
    return "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc)


def read_committed(spark: SparkSession, table: str, schema=None) -> DataFrame:
    """All committed rows of a table, with their batch_id."""
    commits = committed(spark, table)
    path = os.path.join(table, DATA)
    try:
        rows = spark.read.schema(schema).parquet(path) if schema is not None else spark.read.parquet(path)
    except Exception as exc:
        if _missing(exc) and schema is not None:
            return spark.createDataFrame([], schema).withColumn("batch_id", F.lit(None).cast("long"))
        raise
    # One small row per committed batch; checked, since a long-lived stream has many.
    return rows.join(checked_broadcast(commits), ["batch_id", "attempt"], "left_semi").drop("attempt")


def read_append_table(spark: SparkSession, table: str, columns: Sequence[str]) -> DataFrame:
    return read_committed(spark, table).select(*columns)


def read_upsert_table(spark: SparkSession, table: str, keys: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Per key, the values written by the latest committed batch."""
    rows = read_committed(spark, table)
    values = [c for c in columns if c not in keys]
    latest = rows.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col("batch_id")).alias("_v"))
    return latest.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values]).select(*columns)
