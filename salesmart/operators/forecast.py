"""Seasonal daily forecasting, one model per series, fitted in parallel.

The model follows the decomposition of Taylor and Letham (*Forecasting at
Scale*, 2018): a piecewise-linear trend with changepoints, Fourier terms
for yearly and weekly seasonality and one effect per holiday, combined as
``trend x (1 + seasonality + holidays)`` (multiplicative) or as their sum
(additive). Fitting alternates two penalised least-squares solves (trend,
then seasonal effects) in NumPy, one series per ``applyInPandas`` group; a
series holds at most one row per day, so a group is bounded by the
calendar span, never by the number of sale lines behind it.

A fitted model is a table with one parameter row per series. Prediction is
pure Spark SQL over that table (``sequence``, ``zip_with``, ``aggregate``),
so a model saved as Parquet and loaded in another job predicts exactly the
same values. The interval is the fitted residual spread, widened with the
horizon.
"""

from __future__ import annotations

import math
from statistics import NormalDist
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DoubleType,
    IntegerType,
    StringType,
    StructField,
    StructType,
)

from salesmart.operators.small import checked_broadcast

YEAR_DAYS = 365.25
WEEK_DAYS = 7.0
SERIES = "_series"


@dataclass(frozen=True)
class ForecastSettings:
    """Model settings; the defaults are the published library defaults."""

    mode: str = "multiplicative"
    yearly_order: int = 10
    weekly_order: int = 3
    n_changepoints: int = 25
    changepoint_range: float = 0.8
    changepoint_prior_scale: float = 0.05
    seasonality_prior_scale: float = 10.0
    holidays_prior_scale: float = 10.0
    interval_width: float = 0.8
    rounds: int = 6


PARAM_FIELDS = [
    StructField("t0", IntegerType()),
    StructField("t_span", DoubleType()),
    StructField("y_scale", DoubleType()),
    StructField("trend", ArrayType(DoubleType())),
    StructField("changepoints", ArrayType(DoubleType())),
    StructField("beta", ArrayType(DoubleType())),
    StructField("holiday_names", ArrayType(StringType())),
    StructField("yearly_order", IntegerType()),
    StructField("weekly_order", IntegerType()),
    StructField("mode", StringType()),
    StructField("sigma", DoubleType()),
    StructField("z", DoubleType()),
    StructField("last_day", IntegerType()),
    StructField("n_train", IntegerType()),
]


def _fourier(days: np.ndarray, period: float, order: int) -> np.ndarray:
    cols = []
    for i in range(1, order + 1):
        w = 2.0 * math.pi * i * days / period
        cols += [np.sin(w), np.cos(w)]
    return np.column_stack(cols) if cols else np.zeros((days.size, 0))


def _ridge(x: np.ndarray, y: np.ndarray, penalty: np.ndarray, weights: np.ndarray | None = None) -> np.ndarray:
    if x.shape[1] == 0:
        return np.zeros(0)
    if weights is not None:
        xw = x * weights[:, None]
        lhs = x.T @ xw
        rhs = xw.T @ y
    else:
        lhs = x.T @ x
        rhs = x.T @ y
    lhs = lhs + np.diag(penalty)
    return np.linalg.lstsq(lhs, rhs, rcond=None)[0]


def fit_one(days: np.ndarray, y: np.ndarray, holiday: Sequence[object], s: ForecastSettings) -> dict:
    """Fit one series given integer day numbers, values and holiday names (or None)."""
    order = np.argsort(days, kind="stable")
    days = days[order].astype(float)
    y = y[order].astype(float)
    holiday = [holiday[i] for i in order]
    n = days.size
    t0 = float(days[0])
    span = max(float(days[-1] - t0), 1.0)
    t = (days - t0) / span
    y_scale = float(np.max(np.abs(y))) if n and np.max(np.abs(y)) > 0 else 1.0
    ys = y / y_scale

    n_hist = int(math.floor(n * s.changepoint_range))
    n_cp = min(s.n_changepoints, max(n_hist - 1, 0))
    if n_cp > 0:
        idx = np.unique(np.round(np.linspace(0, n_hist - 1, n_cp + 1)).astype(int)[1:])
        cps = np.unique(t[idx])
    else:
        cps = np.zeros(0)
    hinge = np.clip(t[:, None] - cps[None, :], 0.0, None) if cps.size else np.zeros((n, 0))
    design_trend = np.column_stack([np.ones(n), t, hinge])

    names = sorted({h for h in holiday if h is not None})
    hol = np.zeros((n, len(names)))
    for i, h in enumerate(holiday):
        if h is not None:
            hol[i, names.index(h)] = 1.0
    seasonal = np.column_stack(
        [_fourier(days, YEAR_DAYS, s.yearly_order), _fourier(days, WEEK_DAYS, s.weekly_order), hol]
    )
    n_fourier = 2 * (s.yearly_order + s.weekly_order)
    prior = np.array([s.seasonality_prior_scale] * n_fourier + [s.holidays_prior_scale] * len(names))

    multiplicative = s.mode == "multiplicative"
    seas = np.zeros(n)
    beta = np.zeros(seasonal.shape[1])
    w = np.zeros(design_trend.shape[1])
    noise = max(float(np.std(ys)), 1e-6)
    for _ in range(max(1, s.rounds)):
        if multiplicative:
            target = ys / np.clip(1.0 + seas, 0.05, None)
        else:
            target = ys - seas
        pen = np.concatenate([[0.0, 0.0], np.full(cps.size, noise**2 / s.changepoint_prior_scale**2)])
        w = _ridge(design_trend, target, pen)
        g = design_trend @ w
        pen_s = noise**2 / prior**2 if prior.size else np.zeros(0)
        if multiplicative:
            safe = np.where(np.abs(g) < 1e-9, 1e-9, g)
            beta = _ridge(seasonal, ys / safe - 1.0, pen_s, weights=safe**2)
            seas = seasonal @ beta
            fitted = g * (1.0 + seas)
        else:
            beta = _ridge(seasonal, ys - g, pen_s)
            seas = seasonal @ beta
            fitted = g + seas
        noise = max(float(np.std(ys - fitted)), 1e-6)
    sigma = float(np.std(ys - fitted)) if n > 1 else 0.0
    return {
        "t0": int(t0),
        "t_span": span,
        "y_scale": y_scale,
        "trend": [float(v) for v in w],
        "changepoints": [float(v) for v in cps],
        "beta": [float(v) for v in beta],
        "holiday_names": names,
        "yearly_order": s.yearly_order,
        "weekly_order": s.weekly_order,
        "mode": s.mode,
        "sigma": sigma,
        "z": NormalDist().inv_cdf(0.5 + s.interval_width / 2.0),
        "last_day": int(days[-1]),
        "n_train": int(n),
    }


def _epoch_day(col: Column) -> Column:
    return F.unix_date(col)


def fit(series: DataFrame, keys: Sequence[str] = (), settings: ForecastSettings = ForecastSettings(),
        holidays: DataFrame | None = None) -> DataFrame:
    """Parameter table, one row per series key, from ``keys..., ds, y``.

    ``holidays`` (``holiday_date, holiday_name``) marks the training days.
    """
    rows = series
    if holidays is not None:
        names = holidays.select(F.col("holiday_date").alias("ds"), "holiday_name")
        rows = rows.join(checked_broadcast(names), "ds", "left")
    else:
        rows = rows.withColumn("holiday_name", F.lit(None).cast("string"))
    keys = list(keys)
    group_keys = keys or [SERIES]
    if not keys:
        rows = rows.withColumn(SERIES, F.lit(0))
    rows = rows.select(*group_keys, _epoch_day(F.col("ds")).alias("_day"), F.col("y").cast("double"), "holiday_name")
    key_fields = [rows.schema[k] for k in group_keys]
    schema = StructType([StructField(f.name, f.dataType, True) for f in key_fields] + PARAM_FIELDS)

    def fit_group(pdf: pd.DataFrame) -> pd.DataFrame:
        params = fit_one(pdf["_day"].to_numpy(), pdf["y"].to_numpy(), list(pdf["holiday_name"].where(pdf["holiday_name"].notna(), None)), settings)
        out = {k: [pdf[k].iloc[0]] for k in group_keys}
        out.update({name: [value] for name, value in params.items()})
        return pd.DataFrame(out)

    params = rows.groupBy(*group_keys).applyInPandas(fit_group, schema)
    return params.drop(SERIES) if not keys else params


def _seasonal_sum(day: Column, order_col: str, offset: Column, period: float) -> Column:
    def term(acc, i):
        w = F.lit(2.0 * math.pi) * i * day / F.lit(period)
        b_sin = F.get(F.col("beta"), offset + (i - 1) * 2)
        b_cos = F.get(F.col("beta"), offset + (i - 1) * 2 + 1)
        return acc + b_sin * F.sin(w) + b_cos * F.cos(w)

    return F.when(F.col(order_col) > 0, F.aggregate(F.sequence(F.lit(1), F.col(order_col)), F.lit(0.0), term)).otherwise(
        F.lit(0.0)
    )


def predict_days(rows: DataFrame, holidays: DataFrame | None = None) -> DataFrame:
    """``yhat, yhat_lower, yhat_upper`` for rows holding parameters and a ``ds`` date."""
    if holidays is not None:
        names = holidays.select(F.col("holiday_date").alias("ds"), F.col("holiday_name").alias("_hname"))
        rows = rows.join(checked_broadcast(names), "ds", "left")
    else:
        rows = rows.withColumn("_hname", F.lit(None).cast("string"))
    day = _epoch_day(F.col("ds")).cast("double")
    t = (day - F.col("t0")) / F.col("t_span")
    n_cp = F.size("changepoints")
    hinge = F.aggregate(
        F.zip_with(F.col("changepoints"), F.slice(F.col("trend"), 3, F.greatest(n_cp, F.lit(1))), lambda s, d: F.when(
            (t >= s) & d.isNotNull(), d * (t - s)).otherwise(F.lit(0.0))),
        F.lit(0.0),
        lambda acc, v: acc + F.coalesce(v, F.lit(0.0)),
    )
    trend = F.get(F.col("trend"), 0) + F.get(F.col("trend"), 1) * t + F.when(n_cp > 0, hinge).otherwise(F.lit(0.0))
    yearly = _seasonal_sum(day, "yearly_order", F.lit(0), YEAR_DAYS)
    weekly = _seasonal_sum(day, "weekly_order", F.col("yearly_order") * 2, WEEK_DAYS)
    pos = F.coalesce(F.array_position(F.col("holiday_names"), F.col("_hname")), F.lit(0))
    hol_offset = (F.col("yearly_order") + F.col("weekly_order")) * 2
    holiday = F.when(pos > 0, F.get(F.col("beta"), hol_offset + pos.cast("int") - 1)).otherwise(F.lit(0.0))
    seas = yearly + weekly + holiday
    yhat = F.col("y_scale") * F.when(F.col("mode") == "multiplicative", trend * (F.lit(1.0) + seas)).otherwise(
        trend + seas
    )
    horizon = F.greatest(day - F.col("last_day"), F.lit(0.0))
    band = F.col("z") * F.col("sigma") * F.col("y_scale") * F.sqrt(F.lit(1.0) + horizon / F.greatest(F.col("n_train"), F.lit(1)))
    return rows.withColumn("yhat", yhat).withColumn("yhat_lower", F.col("yhat") - band).withColumn(
        "yhat_upper", F.col("yhat") + band
    ).drop("_hname")


def forecast(params: DataFrame, horizon: int = 90, keys: Sequence[str] = (), holidays: DataFrame | None = None) -> DataFrame:
    """The ``horizon`` consecutive dates after each series' last training day."""
    future = params.withColumn(
        "ds",
        F.explode(
            F.sequence(
                F.date_from_unix_date(F.col("last_day") + 1), F.date_from_unix_date(F.col("last_day") + horizon)
            )
        ),
    )
    out = predict_days(future, holidays)
    return out.select(*keys, "ds", "yhat", "yhat_lower", "yhat_upper")


def predict_at(params: DataFrame, dates: DataFrame, keys: Sequence[str] = (), holidays: DataFrame | None = None) -> DataFrame:
    """Predictions for given ``keys..., ds`` rows (keys may be null; nulls match nulls)."""
    if keys:
        p = params.select(*[F.col(k).alias(f"_p_{k}") for k in keys], *[c for c in params.columns if c not in keys])
        cond = None
        for k in keys:
            c = dates[k].eqNullSafe(p[f"_p_{k}"])
            cond = c if cond is None else cond & c
        rows = dates.join(checked_broadcast(p), cond, "inner").drop(*[f"_p_{k}" for k in keys])
    else:
        rows = _attach_single(dates, params)
    out = predict_days(rows, holidays)
    return out.select(*[c for c in dates.columns], "yhat", "yhat_lower", "yhat_upper")


def _attach_single(dates: DataFrame, params: DataFrame) -> DataFrame:
    """Attach the one parameter row of an unkeyed model to every date row."""
    row = params.first()
    if row is None:
        raise ValueError("the model holds no fitted series")
    cols = []
    for field in params.schema.fields:
        value = row[field.name]
        if isinstance(field.dataType, ArrayType):
            lit = F.array(*[F.lit(v) for v in value]) if value else F.array()
        else:
            lit = F.lit(value)
        cols.append(lit.cast(field.dataType).alias(field.name))
    return dates.select("*", *cols)
