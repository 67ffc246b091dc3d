"""Batch jobs: the ETL that builds and writes the marts, the mart export, the
incremental monthly mart, the model training job and the nightly refresh.

Every job raises on the first failing step (``JobFailed`` names it) and
never reports success after an earlier failure. Jobs write only below the
output folder they are given and never modify their inputs.
"""

from __future__ import annotations

import datetime as dt
import json
import logging
import os
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.operators.materialize import materialize
from salesmart.operators.small import checked_broadcast
from salesmart.plans import customers as C
from salesmart.plans import models as Mo
from salesmart.plans import products as P
from salesmart.plans import sales as S
from salesmart.sources.sinks import export_mart, read_export, same_location, write_mart
from salesmart.sources.star import read_star, table_path

log = logging.getLogger("salesmart.jobs")


class JobFailed(RuntimeError):
    """A job step failed; the run stops there."""


def _step(name: str, fn: Callable[[], object]):
    try:
        return fn()
    except JobFailed:
        raise
    except Exception as exc:
        raise JobFailed(f"step {name} failed: {exc}") from exc


def write_enriched_sales(sales: DataFrame, out_path: str, input_path: str) -> None:
    """Write the enriched fact partitioned by year and month, never over its input."""
    if same_location(out_path, input_path):
        raise ValueError(f"refusing to write the enriched fact over its input {input_path}")
    write_mart(S.enriched_sales(sales), out_path, "parquet", partition_by=("year", "month"))


def clean_sales_job(sales: DataFrame, products: DataFrame, out_dir: str) -> tuple[str, str]:
    """Validate sale lines once and write the passing lines and the
    quarantine table (failing lines with their reason) side by side."""
    tagged = materialize(S.validated_sales(sales, products))
    clean_path = os.path.join(out_dir, "sales_clean")
    quarantine_path = os.path.join(out_dir, "sales_quarantine")
    _step("write clean lines", lambda: write_mart(tagged.where(F.col("reason").isNull()).select(*S.SALE_COLUMNS), clean_path))
    _step("write quarantine", lambda: write_mart(tagged.where(F.col("reason").isNotNull()), quarantine_path))
    return clean_path, quarantine_path


def _report(spark: SparkSession, rows: list[tuple[str, int]], first: str = "mart") -> DataFrame:
    return spark.createDataFrame(rows, f"{first} string, row_count bigint")


def etl_job(spark: SparkSession, base_dir: str, out_dir: str, as_of=C.DEFAULT_AS_OF, file_format: str = "parquet") -> DataFrame:
    """Read the star with declared schemas, build and write the enriched fact and
    the monthly, RFM and ABC marts, and report the rows written to each."""
    if same_location(out_dir, base_dir):
        raise ValueError("the output folder must differ from the input folder")
    star = _step("read star", lambda: read_star(spark, base_dir).load_all())
    sales = star.sale_facts
    paths = {name: os.path.join(out_dir, name) for name in ("enriched_sales", "monthly_sales", "rfm_customers", "abc_products")}
    _step("enriched_sales", lambda: write_enriched_sales(sales, paths["enriched_sales"], table_path(base_dir, "sale_facts")))
    _step("monthly_sales", lambda: write_mart(S.monthly_sales(sales), paths["monthly_sales"], file_format))
    _step("rfm_customers", lambda: write_mart(C.rfm_customers(sales, as_of), paths["rfm_customers"], file_format))
    _step("abc_products", lambda: write_mart(P.abc_products(sales), paths["abc_products"], file_format))

    def read_back(name: str) -> DataFrame:
        if name == "enriched_sales" or file_format == "parquet":
            return spark.read.parquet(paths[name])
        return spark.read.option("header", True).csv(paths[name])

    counts = [(name, _step(f"count {name}", read_back(name).count)) for name in paths]
    rfm = read_back("rfm_customers")
    abc = read_back("abc_products")
    segment_counts = _step("rfm segment counts", lambda: C.rfm_segment_counts(rfm).collect())
    class_counts = _step("abc class counts", lambda: P.abc_class_counts(abc).collect())
    log.info("RFM segments: %s", {r["segment"]: r["customer_count"] for r in segment_counts})
    log.info("ABC classes: %s", {r["abc_class"]: r["product_count"] for r in class_counts})
    write_mart(C.rfm_segment_counts(rfm), os.path.join(out_dir, "rfm_segment_counts"), "parquet")
    write_mart(P.abc_class_counts(abc), os.path.join(out_dir, "abc_class_counts"), "parquet")
    return _report(spark, counts)


def mart_export(
    spark: SparkSession, sales: DataFrame, out_dir: str, as_of=C.DEFAULT_AS_OF, times: int = 1
) -> DataFrame:
    """Export the monthly, RFM and ABC marts as headed CSV and as Parquet, each
    export replacing the earlier one at its place, and count the rows read
    back from the export just made. ``times`` repeats each export (the marts
    are computed once), the last one being current."""
    marts = {
        "monthly_sales": S.monthly_sales(sales),
        "rfm_customers": C.rfm_customers(sales, as_of),
        "abc_products": P.abc_products(sales),
    }
    rows = []
    for name, df in marts.items():
        df = materialize(df)
        for fmt in ("csv", "parquet"):
            place = os.path.join(out_dir, fmt, name)
            for _ in range(max(1, times)):
                _step(f"export {name} as {fmt}", lambda: export_mart(df, place, fmt))
            back = read_export(spark, place, df.schema, fmt)
            rows.append((name, fmt, _step(f"read back {name} {fmt}", back.count)))
    return spark.createDataFrame(rows, "mart string, file_format string, row_count bigint")


# Incremental monthly mart ---------------------------------------------------------


def _state_path(state_dir: str) -> str:
    return os.path.join(state_dir, "runs")


def _utc(ts: dt.datetime) -> dt.datetime:
    """A load time as an aware UTC datetime; naive values are taken as UTC."""
    return ts.replace(tzinfo=dt.timezone.utc) if ts.tzinfo is None else ts.astimezone(dt.timezone.utc)


def _micros(ts: dt.datetime) -> int:
    return int(_utc(ts).timestamp() * 1_000_000)


def _committed_runs(spark: SparkSession, state_dir: str) -> list[dict]:
    """Runs recorded so far, oldest first (an absent state folder means none)."""
    path = _state_path(state_dir)
    try:
        rows = spark.read.schema("run int, cutoff_us long, mart string").json(path).collect()
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return []
        raise
    return sorted((r.asDict() for r in rows), key=lambda r: r["run"])


def monthly_sales_incremental(
    spark: SparkSession, sales: DataFrame, state_dir: str, cutoffs: Sequence[dt.datetime]
) -> DataFrame:
    """Keep the monthly mart current run by run.

    Run i takes the lines loaded in (cutoff[i-1], cutoff[i]], finds the months
    of sale they touch, rebuilds only those months from every line loaded up
    to cutoff[i] and upserts them into the mart. Each run writes a new mart
    version and then records its cutoff; a run whose cutoff is already
    recorded is skipped, so repeating or restarting a run changes nothing.
    """
    cutoffs = list(cutoffs)
    if any(b <= a for a, b in zip(cutoffs, cutoffs[1:])):
        raise ValueError("cutoffs must ascend")
    done = _committed_runs(spark, state_dir)
    mart_path = done[-1]["mart"] if done else None
    last_cutoff = done[-1]["cutoff_us"] if done else None
    for cutoff in cutoffs:
        cut_us = _micros(cutoff)
        if last_cutoff is not None and cut_us <= last_cutoff:
            continue
        new_lines = sales.where(F.col("recorded_at") <= F.timestamp_micros(F.lit(cut_us)))
        if last_cutoff is not None:
            new_lines = new_lines.where(F.col("recorded_at") > F.timestamp_micros(F.lit(last_cutoff)))
        touched = new_lines.select(
            F.year("sale_date").cast("int").alias("year"), F.month("sale_date").cast("int").alias("month")
        ).distinct()
        touched = materialize(touched)
        # The span of the touched months reaches the scan; the join keeps the months themselves.
        month = F.make_date("year", "month", F.lit(1))
        first, last = touched.agg(F.min(month), F.max(F.last_day(month))).first()
        loaded = sales.where(F.col("recorded_at") <= F.timestamp_micros(F.lit(cut_us)))
        if first is not None:
            loaded = loaded.where(F.col("sale_date").between(F.lit(first), F.lit(last)))
        in_touched = loaded.join(
            checked_broadcast(touched.select(F.make_date("year", "month", F.lit(1)).alias("_m"))),
            F.trunc("sale_date", "month") == F.col("_m"),
            "left_semi",
        )
        rebuilt = S.monthly_sales(in_touched)
        if mart_path:
            previous = spark.read.parquet(mart_path)
            kept = previous.join(touched, ["year", "month"], "left_anti")
            mart = kept.unionByName(rebuilt)
        else:
            mart = rebuilt
        run_no = (done[-1]["run"] + 1) if done else 0
        mart_path = os.path.join(state_dir, f"mart-{run_no:06d}-{uuid.uuid4().hex[:8]}")
        write_mart(mart, mart_path, "parquet")
        record = {"run": run_no, "cutoff_us": cut_us, "mart": mart_path}
        spark.createDataFrame([(json.dumps(record),)], "value string").coalesce(1).write.mode("append").text(
            _state_path(state_dir)
        )
        done.append(record)
        last_cutoff = cut_us
    if not mart_path:
        return spark.createDataFrame([], S.monthly_sales(sales).schema)
    return spark.read.parquet(mart_path)


# Model training and the nightly refresh ------------------------------------------


def model_training_job(spark: SparkSession, base_dir: str, out_dir: str, k: int = 5, n_starts: int = 10,
                       horizon: int = Mo.HORIZON) -> DataFrame:
    """Fit and save the revenue forecast, the customer clusters and the anomaly
    forest, and write their result tables; reports rows written per output."""
    star = read_star(spark, base_dir)
    sales, holidays = star.sale_facts, star.holidays
    paths = {n: os.path.join(out_dir, n) for n in (
        "forecast_model", "revenue_forecast", "segment_model", "customer_clusters", "anomaly_forest", "anomaly_scores")}

    params = _step("fit forecast", lambda: materialize(Mo.forecast_fit(sales, holidays)))
    _step("save forecast model", lambda: Mo.save_forecast_model(params, paths["forecast_model"]))
    predictions = Mo.fc.forecast(Mo.load_forecast_model(spark, paths["forecast_model"]), horizon,
                                 holidays=Mo.holiday_table(holidays))
    _step("write forecast", lambda: write_mart(predictions, paths["revenue_forecast"]))

    assigned, model = _step("fit clusters", lambda: Mo.kmeans_segments(sales, k, n_starts=n_starts))
    _step("save segment model", lambda: model.write().save(paths["segment_model"]))
    _step("write clusters", lambda: write_mart(assigned, paths["customer_clusters"]))

    feats = materialize(Mo.daily_anomaly_features(sales))
    trees = _step("fit forest", lambda: materialize(Mo.fit_forest_for(feats, ["sale_date"], (), Mo.N_TREES, Mo.MAX_SAMPLES, Mo.SEED)))
    _step("save forest", lambda: write_mart(trees, paths["anomaly_forest"]))
    scored = Mo.iforest.flag_anomalies(
        Mo.iforest.score_forest(feats, spark.read.parquet(paths["anomaly_forest"]), Mo.ANOMALY_INPUTS, ["sale_date"]),
        Mo.CONTAMINATION,
    )
    _step("write anomaly scores", lambda: write_mart(scored, paths["anomaly_scores"]))
    rows = [(name, spark.read.parquet(path).count()) for name, path in paths.items() if name != "segment_model"]
    rows.append(("segment_model", len(model.stages)))
    return _report(spark, rows, first="output")


def nightly_refresh(spark: SparkSession, base_dir: str, out_dir: str) -> DataFrame:
    """Run the ETL, then the model job; the first failure stops the run."""
    etl = etl_job(spark, base_dir, os.path.join(out_dir, "etl"))
    models = model_training_job(spark, base_dir, os.path.join(out_dir, "models"))
    return etl.select(F.lit("etl_job").alias("job"), F.col("mart").alias("output"), "row_count").unionByName(
        models.select(F.lit("model_training_job").alias("job"), "output", "row_count")
    )
