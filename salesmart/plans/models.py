"""Model-backed analyses: anomaly days, customer clusters and revenue forecasts.

The features are aggregated on the JVM (days, buyers, daily series); the
models run as Spark jobs (K-Means, a distributed isolation forest,
per-series forecast fits) and their saved forms are plain Spark artefacts
(a Parquet parameter table, a ``PipelineModel``).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.functions.expr import round2, with_merged_category
from salesmart.functions.params import check_limit
from salesmart.operators import forecast as fc
from salesmart.operators import isolation_forest as iforest
from salesmart.operators import kmeans as km
from salesmart.operators.materialize import materialize
from salesmart.operators.small import checked_broadcast
from salesmart.plans.customers import DEFAULT_AS_OF, rfm_base, standardization_stats
from salesmart.plans.series import ANOMALY_INPUTS, daily_anomaly_features, daily_revenue_series
from salesmart.sources.sinks import export_mart, read_export

CONTAMINATION = 0.05
N_TREES = 100
MAX_SAMPLES = 256
SEED = 42
RFM_FEATURES = ["recency", "frequency", "monetary"]
Z_FEATURES = [f"z_{c}" for c in RFM_FEATURES]


# Anomaly detection ----------------------------------------------------------


def score_days(features: DataFrame, key: Sequence[str], groups: Sequence[str] = (), contamination: float = CONTAMINATION,
               n_trees: int = N_TREES, max_samples: int = MAX_SAMPLES, seed: int = SEED) -> DataFrame:
    """Isolation-forest score and anomaly flag for every row, one forest per group."""
    feats = materialize(features)
    trees = materialize(fit_forest_for(feats, key, groups, n_trees, max_samples, seed))
    scored = iforest.score_forest(feats, trees, ANOMALY_INPUTS, key, groups)
    return iforest.flag_anomalies(materialize(scored), contamination, groups)


def fit_forest_for(features: DataFrame, key, groups, n_trees, max_samples, seed) -> DataFrame:
    return iforest.fit_forest(features, ANOMALY_INPUTS, key, groups, n_trees, max_samples, seed)


def anomaly_scores(sales: DataFrame, contamination: float = CONTAMINATION) -> DataFrame:
    """Every sale day with its five features, score (lower is stranger) and flag."""
    return score_days(daily_anomaly_features(sales), ["sale_date"], contamination=contamination).select(
        "sale_date", "net_revenue", "quantity", "sales_count", "avg_discount", "avg_ticket", "weekday",
        "day_of_month", "score", "is_anomaly",
    )


def top_anomalies(scores: DataFrame, limit: int | None = None) -> DataFrame:
    """Flagged days, strangest first (ties by date), optionally limited."""
    n = check_limit(limit, allow_none=True)
    out = scores.where(F.col("is_anomaly")).orderBy("score", "sale_date").select(
        "sale_date", "net_revenue", "quantity", "sales_count", "avg_discount", "avg_ticket", "score"
    )
    return out.limit(n) if n is not None else out


def anomaly_overlay(sales: DataFrame, scores: DataFrame) -> DataFrame:
    """Per month: days, flagged days, lines, lines and stored revenue on flagged days."""
    flags = scores.select("sale_date", "is_anomaly")
    per_day = sales.groupBy("sale_date").agg(
        F.count(F.lit(1)).alias("_lines"), F.sum("net_revenue").alias("_net")
    )
    days = per_day.join(checked_broadcast(flags), "sale_date", "left")
    flagged = F.coalesce(F.col("is_anomaly"), F.lit(False))
    return days.groupBy(
        F.year("sale_date").cast("int").alias("year"), F.month("sale_date").cast("int").alias("month")
    ).agg(
        F.count(F.lit(1)).alias("days"),
        F.count(F.when(flagged, 1)).alias("anomaly_days"),
        F.sum("_lines").cast("bigint").alias("lines"),
        F.coalesce(F.sum(F.when(flagged, F.col("_lines"))), F.lit(0)).cast("bigint").alias("anomaly_lines"),
        F.coalesce(F.sum(F.when(flagged, F.col("_net"))), F.lit(0)).cast("double").alias("anomaly_revenue"),
    )


def store_anomaly_scores(sales: DataFrame, contamination: float = CONTAMINATION) -> DataFrame:
    """Per store, a forest on the store's own daily features, scores and 5% flags."""
    feats = daily_anomaly_features(sales, keys=["store_id"])
    scored = score_days(feats, ["store_id", "sale_date"], groups=["store_id"], contamination=contamination)
    return scored.select("store_id", "sale_date", "net_revenue", "sales_count", "score", "is_anomaly")


# Customer segmentation ------------------------------------------------------


def segment_features(sales: DataFrame, as_of=DEFAULT_AS_OF):
    """RFM base per buyer with z-scores, and the scaling statistics used."""
    base = materialize(rfm_base(sales, as_of))
    stats = standardization_stats(base, RFM_FEATURES)
    scale = km.scaling_sql(stats)
    scaled = SQLTransformer(statement=scale).transform(base)
    return scaled, stats, scale


def kmeans_segments(sales: DataFrame, k: int = 5, as_of=DEFAULT_AS_OF, n_starts: int = 10, seed: int = SEED,
                    max_iter: int = 300):
    """Clusters of buyers on standardised RFM values, numbered by descending mean
    monetary value. Returns (assignment, saveable model)."""
    scaled, stats, scale = segment_features(sales, as_of)
    scaled = materialize(scaled)
    _, centres = km.fit_best_start(scaled, Z_FEATURES, k, n_starts, seed, max_iter)
    final, assigned = km.converged_assignment(scaled, Z_FEATURES, centres, rank_by="monetary")
    model = km.segment_model(scale, Z_FEATURES, final)
    out = assigned.select("customer_id", "recency", "frequency", "monetary", F.col("cluster").cast("int"))
    return out, model


def cluster_profiles(assigned: DataFrame) -> DataFrame:
    """Per cluster: buyers, share of buyers, mean raw recency, frequency, monetary."""
    total = assigned.count()
    return assigned.groupBy("cluster").agg(
        F.count(F.lit(1)).alias("customer_count"),
        (F.count(F.lit(1)) * F.lit(100.0) / F.lit(float(total))).alias("customer_pct"),
        round2(F.avg("recency")).alias("avg_recency"),
        round2(F.avg("frequency")).alias("avg_frequency"),
        round2(F.avg("monetary")).alias("avg_monetary"),
    )


def kmeans_elbow(sales: DataFrame, ks: Sequence[int] = range(2, 11), as_of=DEFAULT_AS_OF, n_starts: int = 10,
                 seed: int = SEED, max_iter: int = 300) -> DataFrame:
    """Within-cluster sum of squares of the standardised RFM values per k (best start)."""
    scaled, _, _ = segment_features(sales, as_of)
    features = km.feature_rows(scaled, Z_FEATURES)
    try:
        best = km.best_of_starts(features, list(ks), n_starts, seed, max_iter)
    finally:
        features.unpersist()
    spark = sales.sparkSession
    rows = [(int(k), float(best[int(k)][0])) for k in ks]
    return spark.createDataFrame(rows, "k int, inertia double")


def segment_model_roundtrip(sales: DataFrame, path: str, k: int = 5, as_of=DEFAULT_AS_OF, n_starts: int = 10) -> DataFrame:
    """Fit, save the scaler and centres as one model, reload it and reassign."""
    assigned, model = kmeans_segments(sales, k, as_of, n_starts)
    model.write().save(path)
    loaded = PipelineModel.load(path)
    base = rfm_base(sales, as_of)
    again = loaded.transform(base).select("customer_id", F.col("cluster").alias("cluster_after"))
    before = assigned.select("customer_id", F.col("cluster").alias("cluster_before"))
    return before.join(again, "customer_id", "full").select("customer_id", "cluster_before", "cluster_after")


# Forecasting ----------------------------------------------------------------

HORIZON = 90


def holiday_table(holidays: DataFrame) -> DataFrame:
    return holidays.select("holiday_date", "holiday_name")


def forecast_fit(sales: DataFrame, holidays: DataFrame, keys: Sequence[str] = (),
                 settings: fc.ForecastSettings = fc.ForecastSettings()) -> DataFrame:
    """Forecast parameters, one row per series, from the daily revenue series."""
    series = daily_revenue_series(sales, keys)
    return fc.fit(series, keys, settings, holiday_table(holidays))


def revenue_forecast(sales: DataFrame, holidays: DataFrame, horizon: int = HORIZON) -> DataFrame:
    """Daily net revenue for the ``horizon`` days after the last sale, with an 80% interval."""
    params = materialize(forecast_fit(sales, holidays))
    return fc.forecast(params, horizon, holidays=holiday_table(holidays))


def category_forecast(sales: DataFrame, products: DataFrame, holidays: DataFrame, horizon: int = HORIZON) -> DataFrame:
    """A forecast per merged product category, for the days after its last sale."""
    cats = with_merged_category(products.select("product_id", "category"))
    # Lines are reduced to one row per product and day before meeting the catalog.
    per_product_day = sales.groupBy("product_id", "sale_date").agg(F.sum("net_revenue").alias("net_revenue"))
    lines = per_product_day.join(cats, "product_id", "left")
    params = materialize(forecast_fit(lines, holidays, keys=["category"]))
    return fc.forecast(params, horizon, keys=["category"], holidays=holiday_table(holidays))


def forecast_backtest(sales: DataFrame, holidays: DataFrame, horizon: int = HORIZON) -> DataFrame:
    """Train before the last ``horizon`` days, predict them and report the MAPE."""
    series = materialize(daily_revenue_series(sales))
    last = series.agg(F.max("ds")).first()[0]
    if last is None:
        return series.sparkSession.createDataFrame([], "train_days bigint, holdout_days bigint, mape double")
    cut = last - dt.timedelta(days=horizon)
    train = series.where(F.col("ds") <= F.lit(cut))
    hold = series.where(F.col("ds") > F.lit(cut))
    params = materialize(fc.fit(train, (), fc.ForecastSettings(), holiday_table(holidays)))
    pred = fc.predict_at(params, hold, (), holiday_table(holidays))
    errs = pred.where(F.col("y") != 0).select((F.abs(F.col("y") - F.col("yhat")) / F.abs(F.col("y"))).alias("ape"))
    train_days = train.count()
    return errs.agg(
        F.lit(train_days).cast("bigint").alias("train_days"),
        F.count(F.lit(1)).cast("bigint").alias("holdout_days"),
        F.avg("ape").alias("mape"),
    )


def forecast_modes(series: DataFrame, holidays: DataFrame, horizon: int = HORIZON, folds: int = 4) -> DataFrame:
    """The error of both seasonality modes on the last ``folds`` horizons, each predicted from the days before it.

    Per mode and fold, the days with lines before the holdout, those in it
    and the mean absolute percentage error. ``chosen`` marks the mode of the
    lower mean error. All folds of a mode are fitted by one job.
    """
    spark, last = series.sparkSession, series.agg(F.max("ds")).first()[0]
    columns = "seasonality_mode string, fold int, holdout_end date, train_days bigint, holdout_days bigint, mape double, chosen boolean"
    if last is None:
        return spark.createDataFrame([], columns)
    folded = series.withColumn("fold", F.explode(F.sequence(F.lit(1), F.lit(folds))))
    age = F.datediff(F.lit(last), "ds") - (F.col("fold") - 1) * horizon
    train, held = materialize(folded.where(age >= horizon)), materialize(folded.where(age.between(0, horizon - 1) & (F.col("y") != 0)))
    ends = spark.createDataFrame([(i, last - dt.timedelta(days=(i - 1) * horizon)) for i in range(1, folds + 1)], "fold int, holdout_end date")
    days = ends.join(train.groupBy("fold").agg(F.count(F.lit(1)).alias("train_days")), "fold", "left").join(held.groupBy("fold").agg(F.count(F.lit(1)).alias("holdout_days")), "fold", "left")
    errors = None
    for mode in ("multiplicative", "additive"):
        params = materialize(fc.fit(train, ["fold"], fc.ForecastSettings(mode=mode), holiday_table(holidays)))
        error = F.abs(F.col("y") - F.col("yhat")) / F.abs("y")
        own = fc.predict_at(params, held, ["fold"], holiday_table(holidays)).groupBy("fold").agg(F.avg(error).alias("mape")).withColumn("seasonality_mode", F.lit(mode))
        own = days.join(own.drop("seasonality_mode"), "fold", "left").withColumn("seasonality_mode", F.lit(mode))
        errors = own if errors is None else errors.unionByName(own)
    errors = materialize(errors)
    means = {r.seasonality_mode: r.mean for r in errors.groupBy("seasonality_mode").agg(F.avg("mape").alias("mean")).collect()}
    worse = means["multiplicative"] is not None and means["additive"] is not None and means["additive"] < means["multiplicative"]
    zero = F.lit(0).cast("bigint")
    return errors.select(
        "seasonality_mode", "fold", "holdout_end", F.coalesce("train_days", zero).alias("train_days"), F.coalesce("holdout_days", zero).alias("holdout_days"),
        "mape", (F.col("seasonality_mode") == ("additive" if worse else "multiplicative")).alias("chosen"),
    )


def forecast_model_release(sales: DataFrame, holidays: DataFrame, place: str, horizon: int = HORIZON, folds: int = 4) -> DataFrame:
    """Compare both seasonality modes, refit the better one on all days and save it at ``place`` as a new version.

    Earlier versions stay. Raises an error if the saved version predicts otherwise than the fitted one.
    """
    series = materialize(daily_revenue_series(sales))
    compared = materialize(forecast_modes(series, holidays, horizon, folds))
    chosen = compared.where("chosen").select("seasonality_mode").first()
    if chosen is None:
        return compared
    params = materialize(fc.fit(series, (), fc.ForecastSettings(mode=chosen[0]), holiday_table(holidays)))
    export_mart(params, place)
    before, after = (fc.forecast(p, horizon, holidays=holiday_table(holidays)) for p in (params, read_export(sales.sparkSession, place, params.schema)))
    if not before.exceptAll(after).isEmpty():
        raise RuntimeError(f"the forecast model saved at {place} predicts otherwise than the fitted one")
    return compared


def save_forecast_model(params: DataFrame, path: str) -> None:
    """Save a fitted forecast (its parameter table) into ``path``, which must not exist yet."""
    params.write.mode("errorifexists").parquet(path)


def load_forecast_model(spark, path: str) -> DataFrame:
    return spark.read.parquet(path)


def forecast_model_roundtrip(sales: DataFrame, holidays: DataFrame, path: str, horizon: int = HORIZON) -> DataFrame:
    """Predict with the fitted model, save it, reload it and predict again."""
    params = materialize(forecast_fit(sales, holidays))
    before = fc.forecast(params, horizon, holidays=holiday_table(holidays))
    save_forecast_model(params, path)
    loaded = load_forecast_model(sales.sparkSession, path)
    after = fc.forecast(loaded, horizon, holidays=holiday_table(holidays))
    b = before.select("ds", F.col("yhat").alias("yhat_before"), F.col("yhat_lower").alias("lower_before"),
                      F.col("yhat_upper").alias("upper_before"))
    a = after.select("ds", F.col("yhat").alias("yhat_after"), F.col("yhat_lower").alias("lower_after"),
                     F.col("yhat_upper").alias("upper_after"))
    return b.join(a, "ds", "full").select(
        "ds", "yhat_before", "yhat_after", "lower_before", "lower_after", "upper_before", "upper_after"
    )

