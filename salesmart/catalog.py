"""Every analysis as a function of ``(spark, base_dir)``.

``base_dir`` is a folder holding one ``<table>.parquet`` per star table.
Each function reads the tables it needs with their declared schemas, runs
the analysis with its documented default parameters over the whole tables
and returns the lazy result. Keyword arguments override the defaults.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.functions.params import parse_date
from salesmart.operators.materialize import shared_dir
from salesmart.plans import baskets, breakdowns, customers, jobs, lifecycle, measures, models, periods, planning, products, purchases, quality, recommend, sales, series
from salesmart.plans.measures import measures_by as report_grid
from salesmart.plans.report_matrix import report_matrix as matrix
from salesmart.sources.sinks import export_mart, read_export, read_mart, same_location, write_mart
from salesmart.sources.schemas import PURCHASE_ORDERS
from salesmart.sources.star import read_star, read_table, table_path

DEFAULT_AS_OF = dt.date(2025, 1, 1)


def run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for this run's outputs under the session's shared folder."""
    return os.path.join(shared_dir(spark), f"{name}-{uuid.uuid4().hex}")


def _written(spark: SparkSession, mart: DataFrame, name: str) -> DataFrame:
    """``mart`` written to a fresh folder of the shared one, as later readers see it."""
    path = run_dir(spark, name)
    write_mart(mart, path)
    return read_mart(spark, path, mart.schema)


def _latest_sale_date(star) -> dt.date:
    return star.sale_facts.agg(F.max("sale_date")).first()[0]


def _sale_date_bounds(star) -> tuple[dt.date, dt.date]:
    row = star.sale_facts.agg(F.min("sale_date"), F.max("sale_date")).first()
    return row[0], row[1]


# Sales reports -------------------------------------------------------------


def monthly_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    return _written(spark, sales.monthly_sales(read_star(spark, base_dir).sale_facts), "monthly-sales")


def kpis(spark: SparkSession, base_dir: str, start=None, end=None) -> DataFrame:
    return sales.kpis(read_star(spark, base_dir).sale_facts, start, end)


def daily_sales(spark: SparkSession, base_dir: str, start=None, end=None) -> DataFrame:
    """Daily sales; without bounds the range is the fact's whole date span."""
    star = read_star(spark, base_dir)
    if start is None or end is None:
        lo, hi = _sale_date_bounds(star)
        start = start or lo
        end = end or hi
    return sales.daily_sales(star.sale_facts, start, end)


def latest_months(spark: SparkSession, base_dir: str, year: int | None = None, limit: int = 12) -> DataFrame:
    return sales.latest_months(read_star(spark, base_dir).sale_facts, year, limit)


def enriched_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    """Writes the enriched fact by year and month, and returns it as written."""
    facts, path = read_star(spark, base_dir).sale_facts, run_dir(spark, "enriched-sales")
    jobs.write_enriched_sales(facts, path, table_path(base_dir, "sale_facts", "parquet"))
    schema = sales.enriched_sales(facts).schema
    return read_mart(spark, path, schema).select(schema.fieldNames())


def weekday_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    return sales.weekday_profile(read_star(spark, base_dir).sale_facts)


def revenue_summary(spark: SparkSession, base_dir: str, start=None, end=None) -> DataFrame:
    """Revenue summary; without bounds, the last 30 days up to the latest sale."""
    star = read_star(spark, base_dir)
    if start is None or end is None:
        latest = _latest_sale_date(star)
        end = end or latest
        start = start or (parse_date(end, "end") - dt.timedelta(days=29))
    return sales.revenue_summary(star.sale_facts, start, end)


def late_arrivals_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return sales.late_arrivals_report(read_star(spark, base_dir).sale_facts)


def store_scorecard(spark: SparkSession, base_dir: str) -> DataFrame:
    star = read_star(spark, base_dir)
    return sales.store_scorecard(star.sale_facts, star.stores)


def sales_clean(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Writes the clean lines and the quarantine table, and returns the clean lines as written."""
    star = read_star(spark, base_dir)
    clean_path, _ = jobs.clean_sales_job(star.sale_facts, star.products, out_dir or run_dir(spark, "sales-clean"))
    return spark.read.schema(star.sale_facts.schema).parquet(clean_path)


# Customers ------------------------------------------------------------------

def rfm_customers(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return _written(spark, customers.rfm_customers(read_star(spark, base_dir).sale_facts, as_of), "rfm-customers")


def rfm_segment_counts(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return customers.rfm_segment_counts(rfm_customers(spark, base_dir, as_of))


def segment_summary(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return customers.segment_summary(rfm_customers(spark, base_dir, as_of))


def approx_rfm_scores(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return customers.approx_rfm_scores(read_star(spark, base_dir).sale_facts, as_of)


def rfm_standardize(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return customers.rfm_standardize(read_star(spark, base_dir).sale_facts, as_of)


def active_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    star = read_star(spark, base_dir)
    return customers.active_customers(star.sale_facts, star.customers)


def new_customers(spark: SparkSession, base_dir: str, as_of=dt.date(2024, 12, 31)) -> DataFrame:
    star = read_star(spark, base_dir)
    return customers.new_customers(star.sale_facts, star.customers, as_of)


def retention_monthly(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    star = read_star(spark, base_dir)
    return customers.retention_monthly(star.sale_facts, star.calendar_days, as_of)


def first_purchase(spark: SparkSession, base_dir: str) -> DataFrame:
    return customers.first_purchase(read_star(spark, base_dir).sale_facts)


def cohort_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    return customers.cohort_matrix(read_star(spark, base_dir).sale_facts)


def customer_ltv(spark: SparkSession, base_dir: str) -> DataFrame:
    return customers.customer_ltv(read_star(spark, base_dir).sale_facts)


def customer_360(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    star = read_star(spark, base_dir)
    return customers.customer_360(star.sale_facts, star.customers, as_of)


def repeat_buyer_share(spark: SparkSession, base_dir: str) -> DataFrame:
    return customers.repeat_buyer_share(read_star(spark, base_dir).sale_facts)


def approx_monthly_buyers(spark: SparkSession, base_dir: str) -> DataFrame:
    return customers.approx_monthly_buyers(read_star(spark, base_dir).sale_facts)


# Products -------------------------------------------------------------------


def top_products(spark: SparkSession, base_dir: str, limit: int = 10, category: str | None = None) -> DataFrame:
    star = read_star(spark, base_dir)
    return products.top_products(star.sale_facts, star.products, limit, category)


def categories(spark: SparkSession, base_dir: str) -> DataFrame:
    return products.categories(read_star(spark, base_dir).products)


def abc_products(spark: SparkSession, base_dir: str) -> DataFrame:
    return _written(spark, products.abc_products(read_star(spark, base_dir).sale_facts), "abc-products")


def abc_class_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return products.abc_class_counts(abc_products(spark, base_dir))


def abc_curve(spark: SparkSession, base_dir: str) -> DataFrame:
    return products.abc_curve(read_star(spark, base_dir).sale_facts)


def product_name_rank(spark: SparkSession, base_dir: str) -> DataFrame:
    star = read_star(spark, base_dir)
    return products.product_name_rank(star.sale_facts, star.products)


def top_ten_or_other(spark: SparkSession, base_dir: str) -> DataFrame:
    star = read_star(spark, base_dir)
    return products.top_ten_or_other(star.sale_facts, star.products)


def revenue_by_category(spark: SparkSession, base_dir: str) -> DataFrame:
    star = read_star(spark, base_dir)
    return products.revenue_by_category(star.sale_facts, star.products)


def category_growth(spark: SparkSession, base_dir: str) -> DataFrame:
    star = read_star(spark, base_dir)
    return products.category_growth(star.sale_facts, star.products, star.calendar_days)


def product_scorecard(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    star = read_star(spark, base_dir)
    return products.product_scorecard(star.sale_facts, star.products, star.stock_snapshots, as_of)


# Time intelligence and measures ---------------------------------------------


def month_over_month(spark: SparkSession, base_dir: str) -> DataFrame:
    star = read_star(spark, base_dir)
    return periods.month_over_month(star.sale_facts, star.calendar_days)


def year_over_year(spark: SparkSession, base_dir: str) -> DataFrame:
    star = read_star(spark, base_dir)
    return periods.year_over_year(star.sale_facts, star.calendar_days)


def revenue_ytd_cumulative(spark: SparkSession, base_dir: str) -> DataFrame:
    star = read_star(spark, base_dir)
    return periods.revenue_ytd_cumulative(star.sale_facts, star.calendar_days)


def run_rate_30d(spark: SparkSession, base_dir: str, as_of=dt.date(2024, 12, 31)) -> DataFrame:
    return periods.run_rate_30d(read_star(spark, base_dir).sale_facts, as_of)


def linear_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    star = read_star(spark, base_dir)
    return periods.linear_trend(star.sale_facts, star.calendar_days)


def seasonality_index(spark: SparkSession, base_dir: str) -> DataFrame:
    return periods.seasonality_index(read_star(spark, base_dir).sale_facts)


def region_month_growth(spark: SparkSession, base_dir: str) -> DataFrame:
    star = read_star(spark, base_dir)
    return periods.region_month_growth(star.sale_facts, star.stores, star.calendar_days)


def revenue_measures(spark: SparkSession, base_dir: str) -> DataFrame:
    star = read_star(spark, base_dir)
    return measures.revenue_measures(star.sale_facts, star.stores)


def measures_by(spark: SparkSession, base_dir: str, measures=None, by=None, where=None) -> DataFrame:
    star = read_star(spark, base_dir)
    kwargs = {}
    if measures is not None:
        kwargs["measures"] = measures
    if by is not None:
        kwargs["by"] = by
    return report_grid(star, where=where, **kwargs)


def revenue_by_region(spark: SparkSession, base_dir: str) -> DataFrame:
    star = read_star(spark, base_dir)
    return measures.revenue_by_region(star.sale_facts, star.stores)


def seller_target_attainment(spark: SparkSession, base_dir: str) -> DataFrame:
    star = read_star(spark, base_dir)
    return measures.seller_target_attainment(star.sale_facts, star.sellers)


def target_status_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return measures.target_status_summary(seller_target_attainment(spark, base_dir))


def seller_leaderboard(spark: SparkSession, base_dir: str) -> DataFrame:
    star = read_star(spark, base_dir)
    return measures.seller_leaderboard(star.sale_facts, star.sellers)


def inventory_turnover(spark: SparkSession, base_dir: str) -> DataFrame:
    star = read_star(spark, base_dir)
    return measures.inventory_turnover(star.sale_facts, star.stock_snapshots, star.stores)


def data_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.data_quality(read_star(spark, base_dir))


def star_load(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.star_load(spark, base_dir)


# Daily series and models -----------------------------------------------------


def daily_revenue_series(spark: SparkSession, base_dir: str) -> DataFrame:
    return series.daily_revenue_series(read_star(spark, base_dir).sale_facts)


def holiday_features(spark: SparkSession, base_dir: str) -> DataFrame:
    star = read_star(spark, base_dir)
    return series.holiday_features(series.daily_revenue_series(star.sale_facts), star.holidays)


def daily_anomaly_features(spark: SparkSession, base_dir: str) -> DataFrame:
    return series.daily_anomaly_features(read_star(spark, base_dir).sale_facts)


def anomaly_scores(spark: SparkSession, base_dir: str, contamination: float = models.CONTAMINATION) -> DataFrame:
    return _written(spark, models.anomaly_scores(read_star(spark, base_dir).sale_facts, contamination), "anomaly-scores")


def top_anomalies(spark: SparkSession, base_dir: str, limit: int | None = None, contamination: float = models.CONTAMINATION) -> DataFrame:
    return models.top_anomalies(anomaly_scores(spark, base_dir, contamination), limit)


def anomaly_overlay(spark: SparkSession, base_dir: str, contamination: float = models.CONTAMINATION) -> DataFrame:
    star = read_star(spark, base_dir)
    return models.anomaly_overlay(star.sale_facts, models.anomaly_scores(star.sale_facts, contamination))


def store_anomaly_scores(spark: SparkSession, base_dir: str, contamination: float = models.CONTAMINATION) -> DataFrame:
    return models.store_anomaly_scores(read_star(spark, base_dir).sale_facts, contamination)


def kmeans_segments(spark: SparkSession, base_dir: str, k: int = 5, n_starts: int = 10, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Saves the scaler and centres as one model, and returns the cluster table as written."""
    assigned, model = models.kmeans_segments(read_star(spark, base_dir).sale_facts, k, as_of, n_starts)
    model.write().save(run_dir(spark, "segment-model"))
    return _written(spark, assigned, "customer-segments")


def cluster_profiles(spark: SparkSession, base_dir: str, k: int = 5, n_starts: int = 10) -> DataFrame:
    return models.cluster_profiles(kmeans_segments(spark, base_dir, k, n_starts))


def kmeans_elbow(spark: SparkSession, base_dir: str, n_starts: int = 10, ks=range(2, 11)) -> DataFrame:
    """Elbow curve over the numbers of clusters in ``ks``."""
    return models.kmeans_elbow(read_star(spark, base_dir).sale_facts, ks, n_starts=n_starts)


def segment_model_roundtrip(spark: SparkSession, base_dir: str, n_starts: int = 10) -> DataFrame:
    path = run_dir(spark, "segment-model")
    return models.segment_model_roundtrip(read_star(spark, base_dir).sale_facts, path, n_starts=n_starts)


def forecast_fit(spark: SparkSession, base_dir: str) -> DataFrame:
    star = read_star(spark, base_dir)
    return models.forecast_fit(star.sale_facts, star.holidays)


def revenue_forecast(spark: SparkSession, base_dir: str, horizon: int = models.HORIZON) -> DataFrame:
    """Saves the fitted model and forecasts with it as loaded again."""
    star, path = read_star(spark, base_dir), run_dir(spark, "forecast-model")
    models.save_forecast_model(models.forecast_fit(star.sale_facts, star.holidays), path)
    loaded = models.load_forecast_model(spark, path)
    return models.fc.forecast(loaded, horizon, holidays=models.holiday_table(star.holidays))


def category_forecast(spark: SparkSession, base_dir: str, horizon: int = models.HORIZON) -> DataFrame:
    star = read_star(spark, base_dir)
    return models.category_forecast(star.sale_facts, star.products, star.holidays, horizon)


def forecast_backtest(spark: SparkSession, base_dir: str, horizon: int = models.HORIZON) -> DataFrame:
    star = read_star(spark, base_dir)
    return models.forecast_backtest(star.sale_facts, star.holidays, horizon)


def forecast_model_roundtrip(spark: SparkSession, base_dir: str, horizon: int = models.HORIZON) -> DataFrame:
    star = read_star(spark, base_dir)
    path = run_dir(spark, "forecast-model")
    return models.forecast_model_roundtrip(star.sale_facts, star.holidays, path, horizon)


# Jobs -----------------------------------------------------------------------


def etl_job(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """The whole batch ETL, written to ``out_dir`` (a fresh folder by default)."""
    return jobs.etl_job(spark, base_dir, out_dir or run_dir(spark, "etl"))


def mart_export(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Export the marts twice to the same place, showing the second replaces the first."""
    out = out_dir or run_dir(spark, "export")
    facts = read_star(spark, base_dir).sale_facts
    return jobs.mart_export(spark, facts, out, times=2)


def load_time_cutoffs(facts: DataFrame, runs: int = 3) -> list[dt.datetime]:
    """``runs`` ascending load times splitting the fact's arrivals, the last at the latest arrival."""
    probs = [i / runs for i in range(1, runs)]
    row = facts.agg(
        F.percentile_approx(F.unix_micros("recorded_at"), probs, 10_000).alias("q"),
        F.max(F.unix_micros("recorded_at")).alias("hi"),
    ).first()
    points = sorted(set(list(row["q"] or []) + [row["hi"]]))
    return [dt.datetime.fromtimestamp(p / 1_000_000, tz=dt.timezone.utc) for p in points if p is not None]


def monthly_sales_incremental(spark: SparkSession, base_dir: str, state_dir: str | None = None, cutoffs=None) -> DataFrame:
    """Three incremental runs over the fact's arrivals, the last one repeated to show it changes nothing."""
    facts = read_star(spark, base_dir).sale_facts
    state = state_dir or run_dir(spark, "monthly-incremental")
    cuts = list(cutoffs) if cutoffs is not None else load_time_cutoffs(facts)
    jobs.monthly_sales_incremental(spark, facts, state, cuts)
    return jobs.monthly_sales_incremental(spark, facts, state, cuts)


def model_training_job(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    return jobs.model_training_job(spark, base_dir, out_dir or run_dir(spark, "models"))


def nightly_refresh(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    return jobs.nightly_refresh(spark, base_dir, out_dir or run_dir(spark, "nightly"))


def report_matrix(spark: SparkSession, base_dir: str, by=("stores.region", "products.category"), where=None) -> DataFrame:
    return matrix(read_star(spark, base_dir), by, where)


def segment_migration(spark: SparkSession, base_dir: str) -> DataFrame:
    return lifecycle.segment_migration(read_star(spark, base_dir).sale_facts)


def churn_training_job(spark: SparkSession, base_dir: str, out_dir: str | None = None, as_of=DEFAULT_AS_OF, horizon: int = 90) -> DataFrame:
    """Saves the churn model and the table of scored buyers below ``out_dir`` (a fresh folder by default)."""
    out_dir = out_dir or run_dir(spark, "churn")
    scored = lifecycle.churn_model_job(read_star(spark, base_dir).sale_facts, os.path.join(out_dir, "model"), as_of, horizon)
    write_mart(scored, os.path.join(out_dir, "buyers"))
    return read_mart(spark, os.path.join(out_dir, "buyers"), scored.schema)


def product_recommendations(spark: SparkSession, base_dir: str, out_dir: str | None = None, n: int = 10) -> DataFrame:
    """Saves the factor model and the recommendations below ``out_dir`` (a fresh folder by default)."""
    star, out_dir = read_star(spark, base_dir), out_dir or run_dir(spark, "recommendations")
    found = recommend.product_recommendations(star.sale_facts, star.products, os.path.join(out_dir, "model"), n)
    write_mart(found, os.path.join(out_dir, "recommendations"))
    return read_mart(spark, os.path.join(out_dir, "recommendations"), found.schema)


def forecast_model_release(spark: SparkSession, base_dir: str, place: str | None = None, horizon: int = models.HORIZON, folds: int = 4) -> DataFrame:
    """Saves a new version of the forecast model at ``place``, by default one that all runs of the shared folder add to."""
    star, place = read_star(spark, base_dir), place or os.path.join(shared_dir(spark), "forecast-releases")
    return models.forecast_model_release(star.sale_facts, star.holidays, place, horizon, folds)


def unexplained_returns(spark: SparkSession, base_dir: str) -> DataFrame:
    return purchases.unexplained_returns(read_star(spark, base_dir).sale_facts)


def repurchase_curve(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return purchases.repurchase_curve(read_star(spark, base_dir).sale_facts, as_of)


def price_volume_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    star = read_star(spark, base_dir)
    return breakdowns.price_volume_mix(star.sale_facts, star.products)


def replenishment_job(spark: SparkSession, base_dir: str, out_dir: str | None = None, window: int = 90, cover: int = 30, z: float = 1.65) -> DataFrame:
    """Writes the order plan to ``out_dir`` (a fresh folder by default)."""
    star, out_dir = read_star(spark, base_dir), out_dir or run_dir(spark, "orders")
    orders = read_table(spark, table_path(base_dir, "purchase_orders"), PURCHASE_ORDERS, "purchase_orders")
    plan = planning.replenishment(star.sale_facts, star.products, star.stock_snapshots, orders, window, cover, z)
    write_mart(plan, out_dir)
    return read_mart(spark, out_dir, plan.schema)


def store_plan_job(spark: SparkSession, base_dir: str, out_dir: str | None = None, horizon: int = models.HORIZON) -> DataFrame:
    """Saves the stores' forecast model and the revenue plan below ``out_dir`` (a fresh folder by default)."""
    star, out_dir = read_star(spark, base_dir), out_dir or run_dir(spark, "store-plan")
    plan = planning.store_plan(star.sale_facts, star.stores, star.holidays, os.path.join(out_dir, "model"), horizon)
    write_mart(plan, os.path.join(out_dir, "plan"))
    return read_mart(spark, os.path.join(out_dir, "plan"), plan.schema)


def returns_report(spark: SparkSession, base_dir: str) -> DataFrame:
    star = read_star(spark, base_dir)
    return products.returns_report(star.sale_facts, star.products)


def price_realization(spark: SparkSession, base_dir: str) -> DataFrame:
    star = read_star(spark, base_dir)
    return products.price_realization(star.sale_facts, star.products)


def brand_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    star = read_star(spark, base_dir)
    return products.brand_mix(star.sale_facts, star.products)


def stock_cover(spark: SparkSession, base_dir: str) -> DataFrame:
    star = read_star(spark, base_dir)
    return products.stock_cover(star.sale_facts, star.stock_snapshots)


def basket_size(spark: SparkSession, base_dir: str) -> DataFrame:
    return sales.basket_size(read_star(spark, base_dir).sale_facts)


def seller_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    star = read_star(spark, base_dir)
    return measures.seller_mix(star.sale_facts, star.sellers, star.products)


def time_measures_by(spark: SparkSession, base_dir: str, **choices) -> DataFrame:
    return breakdowns.time_measures_by(read_star(spark, base_dir), **choices)


def customer_state_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    star = read_star(spark, base_dir)
    return breakdowns.customer_state_mix(star.sale_facts, star.customers)


def revenue_bridge(spark: SparkSession, base_dir: str) -> DataFrame:
    return breakdowns.revenue_bridge(read_star(spark, base_dir).sale_facts)


def promotion_impact(spark: SparkSession, base_dir: str) -> DataFrame:
    star = read_star(spark, base_dir)
    return breakdowns.promotion_impact(star.sale_facts, star.products)


def store_business_grid(spark: SparkSession, base_dir: str, **choices) -> DataFrame:
    return breakdowns.store_business_grid(read_star(spark, base_dir), **choices)


def product_affinity(spark: SparkSession, base_dir: str) -> DataFrame:
    return baskets.product_affinity(read_star(spark, base_dir).sale_facts)


def report_refresh_job(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Writes every dashboard report under ``out_dir`` and returns the rows read back from each.

    A report replaces that of an earlier run for readers (``sinks.read_export``).
    An error in one ends the job.
    """
    out = out_dir or run_dir(spark, "reports")
    if same_location(out, base_dir):
        raise ValueError("the output folder must differ from the input folder")
    reports = (kpis, monthly_sales, anomaly_overlay, revenue_by_category, revenue_by_region, top_products, segment_summary, revenue_forecast)
    sizes = []
    for report in reports:
        result, place = report(spark, base_dir), os.path.join(out, report.__name__)
        export_mart(result, place)
        sizes.append((report.__name__, read_export(spark, place, result.schema).count()))
    return spark.createDataFrame(sizes, "report string, row_count bigint")
