"""Time intelligence: month-over-month and year-over-year growth, year-to-date
and running totals, the 30-day run rate, the linear trend within a month,
seasonality by month of year and growth per region.

Comparisons run over a calendar spine, so a month without sales still has
a row and "the previous month" is the previous calendar month, never the
previous month that happened to have sales. Lines are reduced to one row
per month (or day) first; windows then run over those few rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.functions.expr import decimal_sum, line_gross, month_start, safe_div
from salesmart.functions.labels import growth_color, growth_icon
from salesmart.functions.params import parse_date
from salesmart.operators.small import checked_broadcast


def month_spine(calendar_days: DataFrame) -> DataFrame:
    """First day of every calendar month in calendar_days."""
    return calendar_days.select(month_start("cal_date").alias("month_start")).distinct()


def monthly_gross(sales: DataFrame) -> DataFrame:
    """Exact gross (quantity x unit price) per month start with lines."""
    return sales.groupBy(month_start("sale_date").alias("month_start")).agg(decimal_sum(line_gross()).alias("_gross"))


def _with_year_month(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {"year": F.year("month_start").cast("int"), "month": F.month("month_start").cast("int")}
    )


def spine_gross(sales: DataFrame, calendar_days: DataFrame) -> DataFrame:
    """Gross per calendar month, 0 for months without lines."""
    spine = month_spine(calendar_days)
    return spine.join(monthly_gross(sales), "month_start", "left").withColumn(
        "_gross", F.coalesce("_gross", F.lit(0))
    )


def _shifted(df: DataFrame, months: int, name: str) -> DataFrame:
    return df.select(F.add_months("month_start", months).alias("month_start"), F.col("_gross").alias(name))


def month_over_month(sales: DataFrame, calendar_days: DataFrame) -> DataFrame:
    """Gross per calendar month against the previous calendar month, with growth,
    colour and trend icon."""
    cur = spine_gross(sales, calendar_days)
    out = cur.join(_shifted(cur, 1, "_prev"), "month_start", "left")
    prev = F.coalesce("_prev", F.lit(0))
    growth = safe_div(F.col("_gross") - prev, prev)
    return _with_year_month(out).select(
        "year",
        "month",
        F.col("_gross").cast("double").alias("gross_revenue"),
        prev.cast("double").alias("previous_gross"),
        growth.alias("growth_mom"),
    ).withColumns({"growth_color": growth_color("growth_mom"), "growth_icon": growth_icon("growth_mom")})


MONTH_OVER_MONTH_SQL = """
WITH spine AS (SELECT DISTINCT date_trunc('month', cal_date)::DATE AS m FROM calendar_days),
g AS (SELECT date_trunc('month', sale_date)::DATE AS m, SUM(quantity * unit_price) AS gross FROM sale_facts GROUP BY 1),
c AS (SELECT spine.m, COALESCE(g.gross, 0) AS gross FROM spine LEFT JOIN g ON spine.m = g.m),
x AS (SELECT a.m, a.gross, COALESCE(b.gross, 0) AS prev FROM c a LEFT JOIN c b ON b.m = (a.m - INTERVAL 1 MONTH)::DATE),
y AS (SELECT *, CASE WHEN prev = 0 THEN 0.0 ELSE CAST(gross - prev AS DOUBLE) / CAST(prev AS DOUBLE) END AS growth FROM x)
SELECT CAST(year(m) AS INTEGER) AS year, CAST(month(m) AS INTEGER) AS month, CAST(gross AS DOUBLE) AS gross_revenue,
       CAST(prev AS DOUBLE) AS previous_gross, growth AS growth_mom,
       CASE WHEN growth > 0 THEN 'Verde' WHEN growth < 0 THEN 'Vermelho' ELSE 'Cinza' END AS growth_color,
       CASE WHEN growth > 0.05 THEN '▲' WHEN growth < -0.05 THEN '▼' ELSE '►' END AS growth_icon
FROM y
"""


def year_over_year(sales: DataFrame, calendar_days: DataFrame) -> DataFrame:
    """Gross per calendar month against the same month a year earlier."""
    cur = spine_gross(sales, calendar_days)
    out = cur.join(_shifted(cur, 12, "_prev"), "month_start", "left")
    prev = F.coalesce("_prev", F.lit(0))
    return _with_year_month(out).select(
        "year",
        "month",
        F.col("_gross").cast("double").alias("gross_revenue"),
        prev.cast("double").alias("previous_year_gross"),
        safe_div(F.col("_gross") - prev, prev).alias("growth_yoy"),
    )


YEAR_OVER_YEAR_SQL = """
WITH spine AS (SELECT DISTINCT date_trunc('month', cal_date)::DATE AS m FROM calendar_days),
g AS (SELECT date_trunc('month', sale_date)::DATE AS m, SUM(quantity * unit_price) AS gross FROM sale_facts GROUP BY 1),
c AS (SELECT spine.m, COALESCE(g.gross, 0) AS gross FROM spine LEFT JOIN g ON spine.m = g.m),
x AS (SELECT a.m, a.gross, COALESCE(b.gross, 0) AS prev FROM c a LEFT JOIN c b ON b.m = (a.m - INTERVAL 12 MONTH)::DATE)
SELECT CAST(year(m) AS INTEGER) AS year, CAST(month(m) AS INTEGER) AS month, CAST(gross AS DOUBLE) AS gross_revenue,
       CAST(prev AS DOUBLE) AS previous_year_gross,
       CASE WHEN prev = 0 THEN 0.0 ELSE CAST(gross - prev AS DOUBLE) / CAST(prev AS DOUBLE) END AS growth_yoy
FROM x
"""


def revenue_ytd_cumulative(sales: DataFrame, calendar_days: DataFrame) -> DataFrame:
    """Per calendar month: gross, year-to-date gross and gross since the start of history.

    Months with sales outside the calendar still feed the running totals.
    The windows run over one row per month.
    """
    sold = monthly_gross(sales)
    months = month_spine(calendar_days).withColumn("_in_calendar", F.lit(True))
    allm = months.join(sold, "month_start", "full").withColumn("_gross", F.coalesce("_gross", F.lit(0)))
    upto = Window.partitionBy(F.lit(0)).orderBy("month_start").rowsBetween(Window.unboundedPreceding, 0)
    ytd = Window.partitionBy(F.year("month_start")).orderBy("month_start").rowsBetween(Window.unboundedPreceding, 0)
    out = allm.select(
        "month_start",
        "_in_calendar",
        "_gross",
        F.sum("_gross").over(ytd).alias("_ytd"),
        F.sum("_gross").over(upto).alias("_cum"),
    ).where(F.col("_in_calendar"))
    return _with_year_month(out).select(
        "year",
        "month",
        F.col("_gross").cast("double").alias("gross_revenue"),
        F.col("_ytd").cast("double").alias("revenue_ytd"),
        F.col("_cum").cast("double").alias("revenue_cumulative"),
    )


REVENUE_YTD_CUMULATIVE_SQL = """
WITH spine AS (SELECT DISTINCT date_trunc('month', cal_date)::DATE AS m FROM calendar_days),
g AS (SELECT date_trunc('month', sale_date)::DATE AS m, SUM(quantity * unit_price) AS gross FROM sale_facts GROUP BY 1)
SELECT CAST(year(spine.m) AS INTEGER) AS year, CAST(month(spine.m) AS INTEGER) AS month,
       CAST(COALESCE((SELECT gross FROM g WHERE g.m = spine.m), 0) AS DOUBLE) AS gross_revenue,
       CAST(COALESCE((SELECT SUM(gross) FROM g WHERE year(g.m) = year(spine.m) AND g.m <= spine.m), 0) AS DOUBLE) AS revenue_ytd,
       CAST(COALESCE((SELECT SUM(gross) FROM g WHERE g.m <= spine.m), 0) AS DOUBLE) AS revenue_cumulative
FROM spine
"""


def run_rate_30d(sales: DataFrame, as_of=dt.date(2024, 12, 31), window_days: int = 30) -> DataFrame:
    """30 x mean daily gross over the days with lines among as_of - 30 .. as_of."""
    day = parse_date(as_of, "as_of", required=True)
    lo = day - dt.timedelta(days=window_days)
    per_day = (
        sales.where(F.col("sale_date").between(F.lit(lo), F.lit(day)))
        .groupBy("sale_date")
        .agg(F.sum(line_gross()).alias("_gross"))
    )
    agg = per_day.agg(F.count(F.lit(1)).alias("_days"), F.avg(F.col("_gross").cast("double")).alias("_mean"))
    return agg.select(
        F.lit(day).alias("as_of"),
        F.col("_days").cast("int").alias("days_with_sales"),
        F.when(F.col("_days") > 0, F.col("_mean") * F.lit(float(window_days))).alias("run_rate"),
    )


RUN_RATE_30D_SQL = """
WITH d AS (SELECT sale_date, SUM(quantity * unit_price) AS gross FROM sale_facts
           WHERE sale_date BETWEEN DATE '2024-12-01' AND DATE '2024-12-31' GROUP BY 1)
SELECT DATE '2024-12-31' AS as_of, CAST(COUNT(*) AS INTEGER) AS days_with_sales,
       CASE WHEN COUNT(*) > 0 THEN 30 * AVG(CAST(gross AS DOUBLE)) END AS run_rate
FROM d
"""


def linear_trend(sales: DataFrame, calendar_days: DataFrame) -> DataFrame:
    """Least-squares line of daily gross on the day offset within each calendar
    month (days without lines count as 0), read at the month's last date."""
    days = calendar_days.select(F.col("cal_date").alias("sale_date")).distinct()
    daily = sales.groupBy("sale_date").agg(decimal_sum(line_gross()).alias("_gross"))
    points = days.join(daily, "sale_date", "left").select(
        month_start("sale_date").alias("month_start"),
        "sale_date",
        F.coalesce(F.col("_gross"), F.lit(0)).cast("double").alias("y"),
    )
    month_first = Window.partitionBy("month_start")
    pts = points.withColumn("x", F.datediff("sale_date", F.min("sale_date").over(month_first)).cast("double"))
    fit = pts.groupBy("month_start").agg(
        F.regr_slope("y", "x").alias("slope"),
        F.regr_intercept("y", "x").alias("intercept"),
        F.max("x").alias("_x_last"),
        F.count(F.lit(1)).alias("_n"),
        F.max_by("y", "x").alias("_y_last"),
    )
    value = F.when(F.col("_n") == 1, F.col("_y_last")).otherwise(F.col("intercept") + F.col("slope") * F.col("_x_last"))
    return _with_year_month(fit).select("year", "month", "slope", "intercept", value.alias("trend_value"))


LINEAR_TREND_SQL = """
WITH days AS (SELECT DISTINCT cal_date AS d FROM calendar_days),
daily AS (SELECT sale_date AS d, SUM(quantity * unit_price) AS gross FROM sale_facts GROUP BY 1),
p AS (SELECT date_trunc('month', days.d)::DATE AS m, days.d, CAST(COALESCE(daily.gross, 0) AS DOUBLE) AS y
      FROM days LEFT JOIN daily ON days.d = daily.d),
q AS (SELECT m, d, y, CAST(date_diff('day', MIN(d) OVER (PARTITION BY m), d) AS DOUBLE) AS x FROM p),
f AS (SELECT m, regr_slope(y, x) AS slope, regr_intercept(y, x) AS intercept, MAX(x) AS xl, COUNT(*) AS n,
             arg_max(y, x) AS yl FROM q GROUP BY m)
SELECT CAST(year(m) AS INTEGER) AS year, CAST(month(m) AS INTEGER) AS month, slope, intercept,
       CASE WHEN n = 1 THEN yl ELSE intercept + slope * xl END AS trend_value
FROM f
"""


def seasonality_index(sales: DataFrame) -> DataFrame:
    """Gross per month of the year (years pooled) over the mean of those totals."""
    per = sales.groupBy(F.month("sale_date").cast("int").alias("month")).agg(
        decimal_sum(line_gross()).alias("_gross")
    )
    mean = F.avg(F.col("_gross").cast("double")).over(Window.partitionBy(F.lit(0)))
    return per.select(
        "month", F.col("_gross").cast("double").alias("gross_revenue"), safe_div(F.col("_gross"), mean).alias("seasonality_index")
    )


SEASONALITY_INDEX_SQL = """
WITH g AS (SELECT CAST(month(sale_date) AS INTEGER) AS month, SUM(quantity * unit_price) AS gross FROM sale_facts GROUP BY 1)
SELECT month, CAST(gross AS DOUBLE) AS gross_revenue,
       CASE WHEN AVG(CAST(gross AS DOUBLE)) OVER () = 0 THEN 0.0
            ELSE CAST(gross AS DOUBLE) / AVG(CAST(gross AS DOUBLE)) OVER () END AS seasonality_index
FROM g
"""


def region_month_growth(sales: DataFrame, stores: DataFrame, calendar_days: DataFrame) -> DataFrame:
    """Gross per store region and calendar month, every pair present, with growth
    over the same region's previous calendar month."""
    per_store = sales.groupBy("store_id", month_start("sale_date").alias("month_start")).agg(
        decimal_sum(line_gross()).alias("_gross")
    )
    regions = stores.select("store_id", "region")
    per_region = per_store.join(checked_broadcast(regions), "store_id", "inner").groupBy("region", "month_start").agg(
        F.sum("_gross").alias("_gross")
    )
    # A calendar spans a bounded number of months; every region is spread over them.
    months = sorted(r[0] for r in month_spine(calendar_days).collect())
    grid = regions.select("region").distinct().withColumn("month_start", F.explode(F.array(*[F.lit(m) for m in months])))
    cur = grid.join(per_region, ["region", "month_start"], "left").withColumn("_gross", F.coalesce("_gross", F.lit(0)))
    prev = cur.select("region", F.add_months("month_start", 1).alias("month_start"), F.col("_gross").alias("_prev"))
    out = cur.join(prev, ["region", "month_start"], "left")
    previous = F.coalesce("_prev", F.lit(0))
    return _with_year_month(out).select(
        "region",
        "year",
        "month",
        F.col("_gross").cast("double").alias("gross_revenue"),
        previous.cast("double").alias("previous_gross"),
        safe_div(F.col("_gross") - previous, previous).alias("growth_mom"),
    )


REGION_MONTH_GROWTH_SQL = """
WITH spine AS (SELECT DISTINCT date_trunc('month', cal_date)::DATE AS m FROM calendar_days),
regions AS (SELECT DISTINCT region FROM stores),
g AS (SELECT st.region, date_trunc('month', s.sale_date)::DATE AS m, SUM(s.quantity * s.unit_price) AS gross
      FROM sale_facts s JOIN stores st ON s.store_id = st.store_id GROUP BY 1, 2),
c AS (SELECT r.region, spine.m, COALESCE(g.gross, 0) AS gross FROM regions r CROSS JOIN spine
      LEFT JOIN g ON g.region = r.region AND g.m = spine.m)
SELECT a.region, CAST(year(a.m) AS INTEGER) AS year, CAST(month(a.m) AS INTEGER) AS month,
       CAST(a.gross AS DOUBLE) AS gross_revenue, CAST(COALESCE(b.gross, 0) AS DOUBLE) AS previous_gross,
       CASE WHEN COALESCE(b.gross, 0) = 0 THEN 0.0 ELSE CAST(a.gross - b.gross AS DOUBLE) / CAST(b.gross AS DOUBLE) END AS growth_mom
FROM c a LEFT JOIN c b ON a.region = b.region AND b.m = (a.m - INTERVAL 1 MONTH)::DATE
"""
