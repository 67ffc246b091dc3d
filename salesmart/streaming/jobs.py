"""Streaming jobs over sale lines as the tills deliver them.

Each job reads sale lines with the declared fact schema from a folder the
loader drops files into (``readStream.parquet``), keeps its progress and
state in a checkpoint folder, and writes through
``salesmart.streaming.tables`` so a restart neither loses nor double
counts a batch.

* ``daily_store_revenue``: net revenue, lines and the latest arrival per
  (sale_date, store_id). Late lines of any delay update their own day: the
  state key is the business day and store, a space bounded by the calendar
  and the store list, so no watermark is needed to bound it. Changed rows
  are upserted.
* ``enriched_sales_sink``: the enriched fact, appended once per line and
  partitioned by year and month. Within a micro-batch, copies collapse to
  the earliest arrival with ``min_by``, in tasks of a counted number of
  lines; across batches, a copy is dropped when its line is already
  in the table. Copies arrive at most ``copy_window`` apart, so only
  committed rows of the batch's months recorded since then are probed.
* ``load_monitor``: per UTC hour of arrival, lines, late lines and revenue,
  with a watermark on the arrival time so closed hours leave the state.
  Files are delivered in arrival order, so the watermark's allowance
  (7 days by default) only has to cover files delivered out of order.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from salesmart.functions.expr import decimal_sum, utc_date
from salesmart.operators.small import parts_for
from salesmart.plans.sales import SALE_COLUMNS, enriched_sales
from salesmart.sources.schemas import SALE_FACTS
from salesmart.streaming import tables

DAILY_KEYS = ["sale_date", "store_id"]
DAILY_COLUMNS = ["sale_date", "store_id", "net_revenue", "line_count", "last_recorded_at"]
MONITOR_COLUMNS = ["window_start", "lines", "late_lines", "net_revenue"]
ENRICHED_COLUMNS = SALE_COLUMNS + ["year", "month", "weekday", "margin_pct"]


def sale_line_stream(spark: SparkSession, landing_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Sale lines arriving as Parquet files in ``landing_dir``, oldest file first."""
    reader = spark.readStream.schema(SALE_FACTS)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing_dir)


def _run(stream_writer, available_now: bool) -> StreamingQuery:
    writer = stream_writer.trigger(availableNow=True) if available_now else stream_writer
    return writer.start()


def daily_store_revenue(
    lines: DataFrame, table: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Keep net revenue and line counts per (sale_date, store_id) current."""
    agg = lines.groupBy(*DAILY_KEYS).agg(
        decimal_sum("net_revenue").alias("net_revenue"),
        F.count(F.lit(1)).alias("line_count"),
        F.max("recorded_at").alias("last_recorded_at"),
    )

    def upsert(batch: DataFrame, batch_id: int) -> None:
        changed = batch.select(
            "sale_date", "store_id", F.col("net_revenue").cast("double"), "line_count", "last_recorded_at"
        )
        tables.write_batch(changed, table, batch_id)

    writer = agg.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(upsert)
    return _run(writer, available_now)


def read_daily_store_revenue(spark: SparkSession, table: str) -> DataFrame:
    return tables.read_upsert_table(spark, table, DAILY_KEYS, DAILY_COLUMNS)


def enriched_sales_sink(
    lines: DataFrame,
    table: str,
    checkpoint: str,
    copy_window: dt.timedelta = dt.timedelta(hours=72),
    available_now: bool = True,
) -> StreamingQuery:
    """Append each distinct (sale_id, line_no) once, enriched, partitioned by year and month."""
    payload = [c for c in SALE_COLUMNS if c not in ("sale_id", "line_no")]
    window_us = int(copy_window.total_seconds() * 1_000_000)

    def append(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if tables.is_committed(spark, table, batch_id):
            return
        held = batch.groupBy(F.year("sale_date").alias("year"), F.month("sale_date").alias("month")).agg(
            F.count(F.lit(1)).alias("lines"), F.min(F.unix_micros("recorded_at")).alias("lo")
        ).collect()
        # Dealt by line before copies collapse: a task sorts its lines once and writes few files.
        dealt = batch.repartition(parts_for(batch, sum(r.lines for r in held)), "sale_id", "line_no")
        first = dealt.groupBy("sale_id", "line_no").agg(
            F.min_by(F.struct(*payload), F.col("recorded_at")).alias("_line")
        )
        fresh = first.select("sale_id", "line_no", *[F.col(f"_line.{c}").alias(c) for c in payload])
        fresh = enriched_sales(fresh.select(*SALE_COLUMNS))
        lo = min((r.lo for r in held if r.lo is not None), default=None)
        if lo is None:
            tables.write_batch(fresh, table, batch_id, partition_by=("year", "month"))
            return
        try:
            existing = tables.read_committed(spark, table)
            month_filter = None
            for r in held:
                c = (F.col("year") == r.year) & (F.col("month") == r.month)
                month_filter = c if month_filter is None else month_filter | c
            seen = existing.where(month_filter).where(
                F.unix_micros("recorded_at") >= F.lit(lo - window_us)
            ).select("sale_id", "line_no")
            new_rows = fresh.join(seen, ["sale_id", "line_no"], "left_anti")
        except Exception as exc:
            if "PATH_NOT_FOUND" not in str(exc) and "does not exist" not in str(exc):
                raise
            new_rows = fresh
        tables.write_batch(new_rows.select(*ENRICHED_COLUMNS), table, batch_id, partition_by=("year", "month"))

    writer = lines.writeStream.option("checkpointLocation", checkpoint).foreachBatch(append)
    return _run(writer, available_now)


def read_enriched_sink(spark: SparkSession, table: str) -> DataFrame:
    return tables.read_append_table(spark, table, ENRICHED_COLUMNS)


def load_monitor(
    lines: DataFrame,
    table: str,
    checkpoint: str,
    lateness: str = "7 days",
    late_after_days: int = 1,
    available_now: bool = True,
) -> StreamingQuery:
    """Per UTC hour of arrival: lines, late lines and stored net revenue."""
    late = F.datediff(utc_date("recorded_at"), F.col("sale_date")) > late_after_days
    agg = (
        lines.withWatermark("recorded_at", lateness)
        .groupBy(F.window("recorded_at", "1 hour").alias("w"))
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.count(F.when(late, 1)).alias("late_lines"),
            decimal_sum("net_revenue").cast("double").alias("net_revenue"),
        )
    )

    def upsert(batch: DataFrame, batch_id: int) -> None:
        changed = batch.select(F.col("w.start").alias("window_start"), "lines", "late_lines", "net_revenue")
        tables.write_batch(changed, table, batch_id)

    writer = agg.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(upsert)
    return _run(writer, available_now)


def read_load_monitor(spark: SparkSession, table: str) -> DataFrame:
    return tables.read_upsert_table(spark, table, ["window_start"], MONITOR_COLUMNS)


DAILY_STORE_REVENUE_SQL = """
SELECT sale_date, store_id, CAST(COALESCE(SUM(net_revenue), 0) AS DOUBLE) AS net_revenue,
       CAST(COUNT(*) AS BIGINT) AS line_count, MAX(recorded_at) AS last_recorded_at
FROM sale_facts GROUP BY sale_date, store_id
"""

LOAD_MONITOR_SQL = """
SELECT time_bucket(INTERVAL 1 HOUR, recorded_at) AS window_start, CAST(COUNT(*) AS BIGINT) AS lines,
       CAST(COUNT(*) FILTER (WHERE date_diff('day', sale_date, CAST(timezone('UTC', recorded_at) AS DATE)) > 1) AS BIGINT)
         AS late_lines,
       CAST(COALESCE(SUM(net_revenue), 0) AS DOUBLE) AS net_revenue
FROM sale_facts GROUP BY 1
"""

ENRICHED_SALES_SINK_SQL = """
WITH first AS (
  SELECT * FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY sale_id, line_no ORDER BY recorded_at) AS rn FROM sale_facts)
  WHERE rn = 1
)
SELECT sale_id, line_no, sale_date, recorded_at, customer_id, product_id, seller_id, store_id, quantity, unit_price,
       unit_cost, discount, net_revenue, gross_profit, CAST(year(sale_date) AS INTEGER) AS year,
       CAST(month(sale_date) AS INTEGER) AS month, CAST(isodow(sale_date) - 1 AS INTEGER) AS weekday,
       CASE WHEN net_revenue IS NULL OR gross_profit IS NULL OR net_revenue = 0 THEN NULL
            ELSE round_even(100 * gross_profit / net_revenue, 2) END AS margin_pct
FROM first
"""


STREAM_JOBS: dict[str, Callable] = {
    "daily_store_revenue": daily_store_revenue,
    "enriched_sales_sink": enriched_sales_sink,
    "load_monitor": load_monitor,
}
