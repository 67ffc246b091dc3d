"""Materialising an intermediate result that several jobs read.

Scoring passes (counts, quantile edges, model fits) read the same derived
table more than once. ``materialize`` writes it once with a reliable
checkpoint to the shared folder the session names in
``spark.checkpoint.dir``, which also cuts the lineage so a lost executor
does not trigger a recomputation from the raw fact. On a cluster the
folder must be configured (only a shared folder survives the loss of an
executor); a local session without one gets a fresh folder in its warehouse.

Once the result is written nothing reads the shuffles behind it again, so
their files are freed at once instead of when the driver next collects
garbage. A long job then holds the shuffles of one step, not of all.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

#: Spark's setting that frees a query's shuffle files when the query ends.
FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder of the session, applying the setting if needed."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    return None


def is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def shared_dir(spark: SparkSession) -> str:
    """A folder every executor can read and write, for job outputs and models.

    It is the session's checkpoint folder. A local session without one gets
    a fresh folder in its warehouse, set as its checkpoint folder.
    """
    current = checkpoint_dir(spark)
    if current:
        return current
    if not is_local(spark):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    warehouse = spark.conf.get("spark.sql.warehouse.dir")
    spark.sparkContext.setCheckpointDir(os.path.join(warehouse, f"salesmart-{uuid.uuid4().hex}"))
    return spark.sparkContext.getCheckpointDir()


def materialize(df: DataFrame) -> DataFrame:
    """``df`` computed once, written to the shared checkpoint folder and read back."""
    spark = df.sparkSession
    shared_dir(spark)
    before = spark.conf.get(FREE_SHUFFLES, None)
    spark.conf.set(FREE_SHUFFLES, "true")
    try:
        return df.select("*").checkpoint(eager=True)  # select: a query takes the setting when it is made
    finally:
        if before is None:
            spark.conf.unset(FREE_SHUFFLES)
        else:
            spark.conf.set(FREE_SHUFFLES, before)
