"""Batch and streaming jobs: outputs, round trips, idempotence and restarts."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from salesmart import catalog
from salesmart.plans import customers as C
from salesmart.plans import jobs as J
from salesmart.plans import products as P
from salesmart.plans import sales as S
from salesmart.sources.sinks import write_mart
from salesmart.sources.star import read_star
from salesmart.streaming import jobs as SJ
from tests.oracle import assert_same, duck


def test_etl_job_writes_all_marts(spark, sf0001, scratch_dir):
    report = {r.mart: r.row_count for r in J.etl_job(spark, sf0001, os.path.join(scratch_dir, "out")).collect()}
    con = duck(sf0001)
    assert report["enriched_sales"] == con.execute("SELECT COUNT(*) FROM sale_facts").fetchone()[0]
    assert report["monthly_sales"] == len(con.execute(S.MONTHLY_SALES_SQL).fetchall())
    assert report["rfm_customers"] == len(con.execute(C.RFM_CUSTOMERS_SQL).fetchall())
    assert report["abc_products"] == len(con.execute(P.ABC_PRODUCTS_SQL).fetchall())
    parts = os.listdir(os.path.join(scratch_dir, "out", "enriched_sales"))
    assert any(p.startswith("year=") for p in parts)


def test_nightly_refresh_writes_what_it_reports(spark, sf0001, scratch_dir):
    report = {(r.job, r.output): r.row_count for r in J.nightly_refresh(spark, sf0001, scratch_dir).collect()}
    con = duck(sf0001)
    buyers, days = con.execute("SELECT COUNT(DISTINCT customer_id), COUNT(DISTINCT sale_date) FROM sale_facts").fetchone()
    assert report["etl_job", "rfm_customers"] == buyers
    assert report["model_training_job", "customer_clusters"] == buyers
    assert report["model_training_job", "anomaly_scores"] == days

    def output(name):
        return spark.read.parquet(os.path.join(scratch_dir, "models", name))

    for (job, name), rows in report.items():
        if job == "model_training_job" and name != "segment_model":
            assert output(name).count() == rows
    clusters = output("customer_clusters")
    assert clusters.select("customer_id").distinct().count() == buyers
    flagged = output("anomaly_scores").where("is_anomaly").count()
    assert 0 < flagged < 0.2 * days


def test_etl_refuses_to_overwrite_input(spark, sf0001):
    sales = read_star(spark, sf0001).sale_facts
    with pytest.raises(ValueError):
        J.write_enriched_sales(sales, os.path.join(sf0001, "sale_facts.parquet"), os.path.join(sf0001, "sale_facts.parquet"))


def test_etl_fails_on_schema_drift(spark, scratch_dir):
    bad = os.path.join(scratch_dir, "bad")
    spark.createDataFrame([(1, "x")], "sale_id long, line_no string").write.parquet(os.path.join(bad, "sale_facts.parquet"))
    with pytest.raises(J.JobFailed):
        J.etl_job(spark, bad, os.path.join(scratch_dir, "out2"))


def test_mart_export_round_trip(spark, sf0001, scratch_dir):
    from salesmart.sources.sinks import current_export, read_export

    out = os.path.join(scratch_dir, "export")
    sales = read_star(spark, sf0001).sale_facts
    J.mart_export(spark, sales, out)
    first = current_export(spark, os.path.join(out, "csv", "monthly_sales"))
    rows = J.mart_export(spark, sales, out).collect()
    assert len(rows) == 6
    assert current_export(spark, os.path.join(out, "csv", "monthly_sales")) != first
    monthly = S.monthly_sales(sales)
    for fmt in ("csv", "parquet"):
        back = read_export(spark, os.path.join(out, fmt, "monthly_sales"), monthly.schema, fmt)
        assert back.exceptAll(monthly).count() == 0 and monthly.exceptAll(back).count() == 0
    csv_dir = current_export(spark, os.path.join(out, "csv", "monthly_sales"))
    csv_dir = csv_dir[len("file:"):] if csv_dir.startswith("file:") else csv_dir
    part = sorted(f for f in os.listdir(csv_dir) if f.endswith(".csv"))[0]
    with open(os.path.join(csv_dir, part)) as fh:
        assert fh.readline().strip().startswith("year,month")


def test_monthly_incremental_equals_full_mart(spark, odd, scratch_dir):
    sales = read_star(spark, odd).sale_facts
    cuts = catalog.load_time_cutoffs(sales, runs=4)
    state = os.path.join(scratch_dir, "inc")
    first = J.monthly_sales_incremental(spark, sales, state, cuts[:2])
    assert first.count() > 0
    final = J.monthly_sales_incremental(spark, sales, state, cuts)
    assert_same(final, odd, S.MONTHLY_SALES_SQL)
    again = J.monthly_sales_incremental(spark, sales, state, cuts)
    assert again.exceptAll(final).count() == 0 and final.exceptAll(again).count() == 0
    runs = J._committed_runs(spark, state)
    assert len(runs) == len(cuts)


def _deliver(spark, sales, landing, lo, hi, name):
    part = sales.where((F.col("recorded_at") >= F.lit(lo)) & (F.col("recorded_at") < F.lit(hi)))
    part.orderBy("recorded_at").coalesce(1).write.parquet(os.path.join(landing, name))


def test_streams_survive_restart(spark, odd, scratch_dir):
    sales = read_star(spark, odd).sale_facts
    edges = [dt.datetime(2000, 1, 1, tzinfo=dt.timezone.utc), dt.datetime(2023, 1, 1, tzinfo=dt.timezone.utc),
             dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc), dt.datetime(2100, 1, 1, tzinfo=dt.timezone.utc)]
    landing = os.path.join(scratch_dir, "in")
    _deliver(spark, sales, landing, edges[0], edges[1], "a")
    _deliver(spark, sales, landing, edges[1], edges[2], "b")
    watched = os.path.join(landing, "*")
    tables = {n: (os.path.join(scratch_dir, n, "t"), os.path.join(scratch_dir, n, "ck"))
              for n in ("daily", "enriched", "monitor")}
    runs = {"daily": SJ.daily_store_revenue, "enriched": SJ.enriched_sales_sink, "monitor": SJ.load_monitor}
    for n, job in runs.items():
        job(SJ.sale_line_stream(spark, watched, 1), *tables[n]).awaitTermination()
    _deliver(spark, sales, landing, edges[2], edges[3], "c")
    for n, job in runs.items():
        job(SJ.sale_line_stream(spark, watched, 1), *tables[n]).awaitTermination()
        job(SJ.sale_line_stream(spark, watched, 1), *tables[n]).awaitTermination()
    assert_same(SJ.read_daily_store_revenue(spark, tables["daily"][0]), odd, SJ.DAILY_STORE_REVENUE_SQL)
    assert_same(SJ.read_enriched_sink(spark, tables["enriched"][0]), odd, SJ.ENRICHED_SALES_SINK_SQL)
    assert_same(SJ.read_load_monitor(spark, tables["monitor"][0]), odd, SJ.LOAD_MONITOR_SQL)


def test_clean_sales_job_writes_both_tables(spark, odd, scratch_dir):
    star = read_star(spark, odd)
    clean_path, quarantine_path = J.clean_sales_job(star.sale_facts, star.products, os.path.join(scratch_dir, "c"))
    clean = spark.read.parquet(clean_path)
    quarantine = spark.read.parquet(quarantine_path)
    assert_same(clean, odd, S.SALES_CLEAN_SQL)
    assert set(r.reason for r in quarantine.select("reason").distinct().collect()) <= {S.UNKNOWN_PRODUCT, S.ZERO_QUANTITY}
    pairs = duck(odd).execute("SELECT COUNT(*) FROM (SELECT DISTINCT sale_id, line_no FROM sale_facts)").fetchone()[0]
    assert clean.count() + quarantine.count() == pairs


def test_cli_reports_failure(spark, scratch_dir):
    from salesmart.__main__ import main

    args = ["etl", "--tables", os.path.join(scratch_dir, "missing"), "--out", os.path.join(scratch_dir, "o")]
    assert main(args, spark=spark) == 1


def test_incremental_run_reads_only_new_loads_and_touched_months(spark, sf0001, scratch_dir, monkeypatch):
    import datetime as dt

    from salesmart.plans import jobs
    from salesmart.sources.star import read_star

    plans = []

    def written(mart, *args, **kwargs):
        plans.append(mart._jdf.queryExecution().executedPlan().toString())
        return write(mart, *args, **kwargs)

    write = jobs.write_mart
    monkeypatch.setattr(jobs, "write_mart", written)
    spark.conf.set("spark.sql.maxMetadataStringLength", "5000")
    cutoffs = [dt.datetime(2024, 6, 1), dt.datetime(2024, 6, 3)]
    jobs.monthly_sales_incremental(spark, read_star(spark, sf0001).sale_facts, scratch_dir + "/state", cutoffs)
    spark.conf.unset("spark.sql.maxMetadataStringLength")
    assert "LessThanOrEqual(recorded_at,2024-06-03" in plans[-1] and "GreaterThanOrEqual(sale_date," in plans[-1]


def test_scattered_rows_of_a_partition_are_written_together(spark, scratch_dir):
    path = f"{scratch_dir}/mart"
    write_mart(spark.range(8000).selectExpr("id", "id % 2 AS month").repartition(8), path, partition_by=("month",))
    written = spark.read.parquet(path)
    assert written.count() == 8000 and len(written.inputFiles()) == 2


def test_lines_of_a_batch_are_dealt_by_their_number(spark, scratch_dir):
    """A task's share follows the lines that arrived, not the session's number of shuffle partitions."""
    from salesmart.sources.schemas import SALE_FACTS

    values = {"sale_id": "id % 2000", "line_no": "1", "sale_date": "'2024-05-02'",
              "recorded_at": "timestamp_seconds(1714680000 + id)"}
    lines = spark.range(2400).select(
        *[F.expr(values.get(f.name, "0")).cast(f.dataType).alias(f.name) for f in SALE_FACTS.fields])
    lines.coalesce(1).write.parquet(f"{scratch_dir}/in/a")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "1")
    try:
        stream = SJ.sale_line_stream(spark, f"{scratch_dir}/in/*")
        SJ.enriched_sales_sink(stream, f"{scratch_dir}/t", f"{scratch_dir}/ck").awaitTermination()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    written = SJ.read_enriched_sink(spark, f"{scratch_dir}/t")
    assert written.count() == 2000
    assert written.where(F.col("recorded_at") >= F.timestamp_seconds(F.lit(1714682000))).count() == 0
    assert len(written.inputFiles()) >= spark.sparkContext.defaultParallelism > 1
