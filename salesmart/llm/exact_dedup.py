"""Exact duplicates by merging sorted runs of digests in a tree.

Every input partition is a run of records (digest, best row so far, rows
seen). In each round up to ``FAN_IN`` neighbouring runs merge into one:
records of equal digest become a single record, so a text copied a million
times leaves each run once. A round spreads its records over the cluster by
run and digest together, so no task receives a whole run, and the last round
spreads them by digest. Records sort by a 64-bit digest and are merged only
if their SHA-256 agrees as well.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.operators.materialize import materialize

#: Runs merged into one in a round; 10,000 partitions need five rounds.
FAN_IN = 8

#: ASCII white space, deleted before texts are compared.
SPACES = "[\\x20\\x09-\\x0D]+"


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row for each row of ``docs``, with the row that stays of its group of equal texts.

    Texts are equal when identical without white space; null counts as
    empty. The longest original text stays, then the smallest id (a null id
    last); of rows repeated with the same id one stays. Columns: the id,
    ``keep_id``, ``group_size``, ``kept``, ``text_sha256``. Other columns of
    ``docs`` are ignored. An empty table gives an empty result.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    leaves = docs.select(
        F.col(id_col).alias("id"),
        (-F.char_length(text)).alias("shortness"),
        F.unhex(F.sha2(F.regexp_replace(text, SPACES, "").cast("binary"), 256)).alias("sha"),
        F.spark_partition_id().alias("run"),
        F.monotonically_increasing_id().alias("at"),
    ).withColumn("digest", F.xxhash64("sha"))
    leaves = materialize(leaves)  # numbers of runs and rows must not change between the reads below
    runs = (leaves.agg(F.max("run")).first()[0] or 0) + 1

    merged = leaves.select("run", "digest", "sha", F.struct("shortness", F.isnull("id").alias("no_id"), "id", "at").alias("best"), F.lit(1).cast("long").alias("rows"))
    while runs > 1:
        merged = merged.withColumn("run", F.floor(F.col("run") / FAN_IN)).groupBy("run", "digest", "sha").agg(F.min("best").alias("best"), F.sum("rows").alias("rows"))
        runs = -(-runs // FAN_IN)
    merged = merged.groupBy("digest", "sha").agg(F.min("best").alias("best"), F.sum("rows").alias("rows"))

    # Only texts that repeat need their group's record back.
    groups = merged.filter("rows > 1").select("digest", "sha", F.col("best.id").alias("keep_id"), F.col("best.at").alias("keep_at"), "rows")
    joined = leaves.join(groups, ["digest", "sha"], "left")
    alone = F.isnull("rows")
    return joined.select(
        F.col("id").alias(id_col),
        F.when(alone, F.col("id")).otherwise(F.col("keep_id")).alias("keep_id"),
        F.coalesce("rows", F.lit(1)).cast("long").alias("group_size"),
        (alone | (F.col("at") == F.col("keep_at"))).alias("kept"),
        F.lower(F.hex("sha")).alias("text_sha256"),
    )
