"""Models: planted structure is recovered, flag counts and orderings hold, round trips are exact."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from salesmart import catalog
from salesmart.operators import forecast as fc
from salesmart.operators import isolation_forest as iforest
from salesmart.plans import models as Mo
from salesmart.plans import series as Se
from tests.oracle import assert_same


def test_series_match_sql(spark, odd):
    assert_same(catalog.daily_revenue_series(spark, odd), odd, Se.DAILY_REVENUE_SERIES_SQL)
    assert_same(catalog.holiday_features(spark, odd), odd, Se.HOLIDAY_FEATURES_SQL)
    assert_same(catalog.daily_anomaly_features(spark, odd), odd, Se.DAILY_ANOMALY_FEATURES_SQL)


def test_path_length_constant():
    assert iforest.average_path_length(1) == 0.0
    assert iforest.average_path_length(2) == 1.0
    assert iforest.average_path_length(256) == pytest.approx(2 * (math.log(255) + 0.5772156649) - 2 * 255 / 256)


def test_forest_flags_planted_outliers(spark):
    rng = np.random.default_rng(7)
    rows = []
    for i in range(200):
        rows.append((i, float(rng.normal(100, 5)), float(rng.normal(50, 3)), float(rng.normal(20, 2)),
                     float(rng.normal(5, 0.3)), float(rng.normal(0.1, 0.01))))
    for j in range(5):
        rows.append((200 + j, 900.0 + j, 400.0, 150.0, 40.0, 0.45))
    df = spark.createDataFrame(rows, "day int, net_revenue double, quantity double, sales_count double, "
                                     "avg_ticket double, avg_discount double")
    scored = Mo.score_days(df, ["day"])
    got = scored.collect()
    flagged = {r.day for r in got if r.is_anomaly}
    assert set(range(200, 205)) <= flagged
    assert abs(len(flagged) - 0.05 * len(got)) <= 1
    assert all(-1 <= r.score < 0 for r in got)
    worst_unflagged = min(r.score for r in got if not r.is_anomaly)
    assert max(r.score for r in got if r.is_anomaly) < worst_unflagged


def test_forest_does_not_depend_on_partitioning(spark):
    df = spark.range(0, 600).select(
        F.col("id").alias("day"),
        *[(F.sin(F.col("id") * (k + 1)) * 10).alias(c) for k, c in enumerate(Se.ANOMALY_INPUTS)],
    )
    a = Mo.score_days(df.repartition(7), ["day"]).select("day", "score")
    b = Mo.score_days(df.coalesce(1), ["day"]).select("day", "score")
    assert a.exceptAll(b).count() == 0


def test_anomaly_queries(spark, sf0001):
    scores = catalog.anomaly_scores(spark, sf0001)
    rows = scores.collect()
    n = len(rows)
    flagged = [r for r in rows if r.is_anomaly]
    assert abs(len(flagged) - 0.05 * n) <= 1
    top = catalog.top_anomalies(spark, sf0001).collect()
    assert len(top) == len(flagged)
    assert [r.score for r in top] == sorted(r.score for r in top)
    assert len(catalog.top_anomalies(spark, sf0001, limit=3).collect()) == 3
    overlay = catalog.anomaly_overlay(spark, sf0001)
    tot = overlay.agg(F.sum("anomaly_days"), F.sum("days")).first()
    assert tot[0] == len(flagged) and tot[1] == n


def test_store_anomaly_scores(spark, sf0001):
    got = catalog.store_anomaly_scores(spark, sf0001).toPandas()
    for _, g in got.groupby("store_id"):
        k = int(g.is_anomaly.sum())
        assert abs(k - 0.05 * len(g)) <= 1
        if k and k < len(g):
            assert g[g.is_anomaly].score.max() < g[~g.is_anomaly].score.min()


def test_kmeans_segments_converged(spark, sf0001):
    assigned = catalog.kmeans_segments(spark, sf0001, n_starts=3)
    pdf = assigned.toPandas()
    scaled, stats, _ = Mo.segment_features(spark.read.parquet(f"{sf0001}/sale_facts.parquet"))
    z = scaled.toPandas().set_index("customer_id").loc[pdf.customer_id, Mo.Z_FEATURES].to_numpy()
    labels = pdf.cluster.to_numpy()
    cents = np.array([z[labels == c].mean(axis=0) for c in sorted(set(labels))])
    nearest = np.argmin(((z[:, None, :] - cents[None, :, :]) ** 2).sum(axis=2), axis=1)
    assert (nearest == labels).all()
    prof = catalog.cluster_profiles(spark, sf0001, n_starts=3).orderBy("cluster").collect()
    money = [r.avg_monetary for r in prof]
    assert money == sorted(money, reverse=True)
    assert sum(r.customer_pct for r in prof) == pytest.approx(100.0)
    assert sum(r.customer_count for r in prof) == len(pdf)


def test_segment_model_roundtrip(spark, sf0001):
    got = catalog.segment_model_roundtrip(spark, sf0001, n_starts=2).collect()
    assert got and all(r.cluster_before == r.cluster_after for r in got)


def _planted_series(spark):
    rng = np.random.default_rng(0)
    start = dt.date(2021, 1, 1)
    weekly = [1.0, 0.9, 0.95, 1.0, 1.1, 1.4, 1.3]
    rows = []
    for i in range(3 * 365):
        d = start + dt.timedelta(days=i)
        rows.append((d, (1000 + 2.0 * i) * weekly[d.weekday()] * (1 + float(rng.normal(0, 0.02)))))
    return spark.createDataFrame(rows, "ds date, y double")


def test_forecast_planted_accuracy_and_interval(spark):
    series = _planted_series(spark)
    last = series.agg(F.max("ds")).first()[0]
    cut = last - dt.timedelta(days=90)
    params = fc.fit(series.where(F.col("ds") <= F.lit(cut)))
    pred = fc.predict_at(params, series.where(F.col("ds") > F.lit(cut)))
    mape = pred.select(F.avg(F.abs(F.col("y") - F.col("yhat")) / F.col("y"))).first()[0]
    assert mape < 0.08
    future = fc.forecast(fc.fit(series), 90).collect()
    assert len(future) == 90
    assert all(r.yhat_lower <= r.yhat <= r.yhat_upper for r in future)
    assert min(r.ds for r in future) == last + dt.timedelta(days=1)


def test_forecast_queries(spark, sf0001):
    rows = catalog.revenue_forecast(spark, sf0001).collect()
    assert len(rows) == 90 and all(math.isfinite(r.yhat) and r.yhat_lower <= r.yhat <= r.yhat_upper for r in rows)
    rt = catalog.forecast_model_roundtrip(spark, sf0001).collect()
    assert len(rt) == 90
    assert all(r.yhat_before == r.yhat_after and r.lower_before == r.lower_after and r.upper_before == r.upper_after
               for r in rt)
    bt = catalog.forecast_backtest(spark, sf0001).first()
    assert bt.train_days > 0 and bt.holdout_days > 0 and math.isfinite(bt.mape)
    cats = catalog.category_forecast(spark, sf0001).toPandas()
    assert (cats.groupby("category", dropna=False).size() == 90).all()


def test_models_run_on_odd_rows(spark, odd):
    # Nulls in discounts, costs, customers and sellers, repeated rows and keys.
    scores = catalog.anomaly_scores(spark, odd).collect()
    assert scores and all(r.score is not None and -1 <= r.score < 0 for r in scores)
    assert abs(sum(r.is_anomaly for r in scores) - 0.05 * len(scores)) <= 1
    clusters = catalog.kmeans_segments(spark, odd, n_starts=2).collect()
    assert {r.cluster for r in clusters} <= set(range(5))
    forecast = catalog.revenue_forecast(spark, odd).collect()
    assert len(forecast) == 90 and all(math.isfinite(r.yhat) for r in forecast)
