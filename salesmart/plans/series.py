"""Daily series that feed the models: revenue per day, holiday marks and the
daily anomaly features, optionally per key (store, category)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.functions.expr import decimal_sum, weekday_monday0
from salesmart.operators.small import checked_broadcast


def daily_revenue_series(sales: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """``ds, y``: stored net revenue per day with lines (gaps are not filled)."""
    return sales.groupBy(*keys, F.col("sale_date").alias("ds")).agg(
        decimal_sum("net_revenue").cast("double").alias("y")
    )


DAILY_REVENUE_SERIES_SQL = """
SELECT sale_date AS ds, CAST(COALESCE(SUM(net_revenue), 0) AS DOUBLE) AS y FROM sale_facts GROUP BY sale_date
"""


def holiday_features(series: DataFrame, holidays: DataFrame) -> DataFrame:
    """The series with the holiday name of each date, if any, and a flag."""
    names = holidays.select(F.col("holiday_date").alias("ds"), "holiday_name")
    out = series.join(checked_broadcast(names), "ds", "left")
    return out.withColumn("is_holiday", F.col("holiday_name").isNotNull())


HOLIDAY_FEATURES_SQL = """
SELECT s.ds, s.y, h.holiday_name, h.holiday_name IS NOT NULL AS is_holiday
FROM (""" + DAILY_REVENUE_SERIES_SQL + """) s LEFT JOIN holidays h ON h.holiday_date = s.ds
"""

ANOMALY_INPUTS = ["net_revenue", "quantity", "sales_count", "avg_ticket", "avg_discount"]


def daily_anomaly_features(sales: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Per day with lines: the five anomaly inputs, weekday (Monday = 0) and day of month."""
    agg = sales.groupBy(*keys, "sale_date").agg(
        decimal_sum("net_revenue").alias("_net"),
        F.coalesce(F.sum(F.col("quantity").cast("bigint")), F.lit(0)).cast("bigint").alias("quantity"),
        F.count(F.lit(1)).alias("sales_count"),
        F.avg(F.col("discount").cast("double")).alias("avg_discount"),
    )
    return agg.select(
        *keys,
        "sale_date",
        F.col("_net").cast("double").alias("net_revenue"),
        "quantity",
        "sales_count",
        "avg_discount",
        (F.col("_net").cast("double") / F.col("sales_count")).alias("avg_ticket"),
        weekday_monday0("sale_date").alias("weekday"),
        F.dayofmonth("sale_date").cast("int").alias("day_of_month"),
    )


DAILY_ANOMALY_FEATURES_SQL = """
SELECT sale_date, CAST(COALESCE(SUM(net_revenue), 0) AS DOUBLE) AS net_revenue,
       CAST(COALESCE(SUM(quantity), 0) AS BIGINT) AS quantity, CAST(COUNT(*) AS BIGINT) AS sales_count,
       AVG(CAST(discount AS DOUBLE)) AS avg_discount,
       CAST(COALESCE(SUM(net_revenue), 0) AS DOUBLE) / COUNT(*) AS avg_ticket,
       CAST(isodow(sale_date) - 1 AS INTEGER) AS weekday, CAST(day(sale_date) AS INTEGER) AS day_of_month
FROM sale_facts GROUP BY sale_date
"""
