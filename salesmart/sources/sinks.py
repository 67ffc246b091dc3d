"""Writing marts and reading them back.

Marts are written as Parquet or as CSV folders with one header row and no
index column. Nothing here deletes data: a mart is written into a folder
that must not exist yet, and an export that "replaces" an earlier one at
the same place is a new version folder plus an appended version record,
so readers of the place see the newest version while earlier ones stay
untouched until a retention policy removes them.
"""

from __future__ import annotations

import os
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

FORMATS = ("csv", "parquet")
# Upper bound on rows per written file, so a large partition splits into several files.
MAX_RECORDS_PER_FILE = 5_000_000
VERSIONS = "_versions"


def same_location(a: str, b: str) -> bool:
    def norm(p: str) -> str:
        p = p[len("file:"):] if p.startswith("file:") else p
        return os.path.normpath(os.path.abspath(p)) if "://" not in p else p.rstrip("/")

    return norm(a) == norm(b)


def write_mart(df: DataFrame, path: str, file_format: str = "parquet", partition_by: tuple[str, ...] = ()) -> None:
    """Write a mart into ``path``, which must not exist yet."""
    if file_format not in FORMATS:
        raise ValueError(f"file_format must be one of {FORMATS}, got {file_format!r}")
    if partition_by:
        # Rows of a partition meet in tasks of about equal size, large partitions in several.
        # Each task then writes its partitions one after another (one open file at a time).
        df = df.hint("rebalance", *(F.col(c) for c in partition_by)).sortWithinPartitions(*partition_by)
    writer = df.write.mode("errorifexists").option("maxRecordsPerFile", MAX_RECORDS_PER_FILE)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if file_format == "csv":
        writer.option("header", True).csv(path)
    else:
        writer.parquet(path)


def read_mart(spark: SparkSession, path: str, schema: StructType, file_format: str = "parquet") -> DataFrame:
    """Read a written mart back with its schema."""
    if file_format == "csv":
        return spark.read.schema(schema).option("header", True).option("mode", "FAILFAST").csv(path)
    return spark.read.schema(schema).parquet(path)


def export_mart(df: DataFrame, place: str, file_format: str = "parquet") -> str:
    """Export a mart to ``place`` as a new version that replaces the current one for readers."""
    version = f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    path = os.path.join(place, f"version={version}")
    write_mart(df, path, file_format)
    df.sparkSession.createDataFrame([(version, path)], "version string, path string").coalesce(1).write.mode(
        "append"
    ).json(os.path.join(place, VERSIONS))
    return path


def current_export(spark: SparkSession, place: str) -> str:
    """Folder of the newest export at ``place``."""
    rows = spark.read.schema("version string, path string").json(os.path.join(place, VERSIONS))
    latest = rows.agg(F.max_by("path", "version").alias("p")).first()
    if latest is None or latest["p"] is None:
        raise FileNotFoundError(f"no export at {place}")
    return latest["p"]


def read_export(spark: SparkSession, place: str, schema: StructType, file_format: str = "parquet") -> DataFrame:
    """The newest export at ``place``."""
    return read_mart(spark, current_export(spark, place), schema, file_format)
