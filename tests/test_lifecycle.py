"""Buyers' segments over time, churn risks, recommendations and forecast releases.

The sales rows below are made up for these tests.
"""

from __future__ import annotations

import datetime as dt
import random
import re

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from salesmart import catalog
from salesmart.plans import lifecycle, models
from salesmart.sources.sinks import read_export
from tests.oracle import assert_same

SALES = "customer_id long, sale_date date, quantity int, product_id long, net_revenue decimal(18,2)"


def test_segment_migration(spark, sf0001, odd):
    for tables in (sf0001, odd):
        assert_same(catalog.segment_migration(spark, tables), tables, lifecycle.SEGMENT_MIGRATION_SQL)
    rows = catalog.segment_migration(spark, sf0001).collect()
    ends = sorted({r.quarter_end for r in rows})
    assert all(r.from_segment is None for r in rows if r.quarter_end == ends[0])
    for before, after in zip(ends, ends[1:]):
        for segment in {r.to_segment for r in rows}:
            entered = sum(r.buyers for r in rows if r.quarter_end == before and r.to_segment == segment)
            assert entered == sum(r.buyers for r in rows if r.quarter_end == after and r.from_segment == segment)


def ranking_quality(pairs):
    """Area under the ROC curve of (score, churned) pairs."""
    pairs, ranks = sorted(pairs), {}
    for i, (score, _) in enumerate(pairs):
        ranks.setdefault(score, []).append(i + 1)
    gone = [sum(ranks[s]) / len(ranks[s]) for s, churned in pairs if churned]
    return (sum(gone) - len(gone) * (len(gone) + 1) / 2) / (len(gone) * (len(pairs) - len(gone)))


def test_churn_risks(spark, sf001, scratch_dir):
    rows = catalog.churn_training_job(spark, sf001, f"{scratch_dir}/churn").collect()
    assert all(0 <= r.churn_risk <= 1 for r in rows) and len({r.customer_id for r in rows}) == len(rows)
    assert all((r.holdout_risk is None) == (r.holdout_churned is None) for r in rows)
    known = [r for r in rows if r.holdout_risk is not None]
    sales = spark.read.parquet(f"{sf001}/sale_facts.parquet").where("sale_date < date'2025-01-01' - interval 90 days").groupBy("customer_id").count()
    lines = {r.customer_id: r["count"] for r in sales.collect()}
    assert ranking_quality([(r.holdout_risk, r.holdout_churned) for r in known]) >= ranking_quality([(-lines[r.customer_id], r.holdout_churned) for r in known]) - 0.02
    assert PipelineModel.load(f"{scratch_dir}/churn/model").stages


def test_later_lines_change_no_risk(spark, scratch_dir):
    rnd, day = random.Random(1), dt.date(2024, 12, 31)
    rows = [(2 + i % 80, day - dt.timedelta(days=rnd.randint(0, 60 + 8 * (i % 80))), 1, 1, None) for i in range(1500)]
    sales = spark.createDataFrame(rows, SALES)
    later = sales.unionByName(spark.createDataFrame([(c, dt.date(2025, 1, 1 + c % 20), 1, 1, None) for c in range(1, 100)], SALES))
    found = [{r.customer_id: tuple(r) for r in lifecycle.churn_model_job(df, f"{scratch_dir}/{i}").collect()} for i, df in enumerate((sales, later))]
    assert found[0].keys() == found[1].keys()
    assert all(a[:3] + a[4:5] == b[:3] + b[4:5] and a[3] == pytest.approx(b[3]) and a[5] == pytest.approx(b[5]) for a, b in ((found[0][c], found[1][c]) for c in found[0]))
    # Lines from the held-out days may change the final risk, but not the one they check.
    cut = sales.where("sale_date < date'2025-01-01' - interval 90 days")
    early = {r.customer_id: r.holdout_risk for r in lifecycle.churn_model_job(cut, f"{scratch_dir}/cut").collect()}
    assert all(found[0][c][5] == pytest.approx(risk) for c, risk in early.items())
    assert lifecycle.churn_model_job(sales.limit(0), f"{scratch_dir}/none").count() == 0


def test_forecast_release(spark, sf0001, scratch_dir):
    rows = catalog.forecast_model_release(spark, sf0001, f"{scratch_dir}/models").collect()
    assert len(rows) == 8 and len({r.seasonality_mode for r in rows if r.chosen}) == 1
    mean = {mode: sum(r.mape for r in rows if r.seasonality_mode == mode) / 4 for mode in ("multiplicative", "additive")}
    assert all(r.chosen == (r.seasonality_mode == ("additive" if mean["additive"] < mean["multiplicative"] else "multiplicative")) for r in rows)
    days = {r.sale_date for r in spark.read.parquet(f"{sf0001}/sale_facts.parquet").select("sale_date").distinct().collect()}
    for r in rows:
        assert r.holdout_end == max(days) - dt.timedelta(days=90 * (r.fold - 1))
        assert r.train_days == sum(d <= r.holdout_end - dt.timedelta(days=90) for d in days)
    catalog.forecast_model_release(spark, sf0001, f"{scratch_dir}/models", folds=1)
    saved = spark.read.option("basePath", f"{scratch_dir}/models").parquet(f"{scratch_dir}/models/version=*")
    assert saved.select("version").distinct().count() == 2
    assert read_export(spark, f"{scratch_dir}/models", saved.drop("version").schema).count() == 1


def test_additive_series_choose_the_additive_mode(spark):
    start = dt.date(2023, 1, 1)
    season = [0, 5, 10, 40, 60, 90, 30]
    series = spark.createDataFrame([(start + dt.timedelta(days=i), 200.0 + 3 * i + 4 * season[i % 7]) for i in range(700)], "ds date, y double")
    holidays = spark.createDataFrame([], "holiday_date date, holiday_name string")
    found = models.forecast_modes(series, holidays).where("chosen").select("seasonality_mode").distinct().collect()
    assert [r[0] for r in found] == ["additive"]
    assert models.forecast_modes(series.limit(0), holidays).count() == 0
