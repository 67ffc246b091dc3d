"""Sales reports: the monthly mart, KPIs, daily and weekday views, period
comparison, load-delay report, store scorecard and line validation.

All of them aggregate the sale-line fact directly; Spark combines partial
aggregates on each partition before shuffling, so a hot key (the counter
customer, a best-selling day) never lands whole in one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.functions.expr import (
    decimal_sum,
    line_margin_pct,
    money_sum,
    null_div,
    round2,
    utc_date,
    weekday_monday0,
)
from salesmart.functions.params import check_limit, parse_date
from salesmart.operators.materialize import materialize
from salesmart.operators.ordered import grouped_quantiles
from salesmart.operators.small import checked_broadcast

SALE_COLUMNS = [
    "sale_id",
    "line_no",
    "sale_date",
    "recorded_at",
    "customer_id",
    "product_id",
    "seller_id",
    "store_id",
    "quantity",
    "unit_price",
    "unit_cost",
    "discount",
    "net_revenue",
    "gross_profit",
]


def with_date_parts(sales: DataFrame) -> DataFrame:
    """Adds year, month and weekday (Monday = 0) of sale_date."""
    return (
        sales.withColumn("year", F.year("sale_date").cast("int"))
        .withColumn("month", F.month("sale_date").cast("int"))
        .withColumn("weekday", weekday_monday0("sale_date"))
    )


def enriched_sales(sales: DataFrame) -> DataFrame:
    """The fact with calendar parts and line margin, one row per input row.

    margin_pct = 100 x gross_profit / net_revenue to two decimals (half to
    even), null when either is null or revenue is 0. Returns keep their sign.
    """
    return with_date_parts(sales.select(*SALE_COLUMNS)).withColumn("margin_pct", line_margin_pct())


def monthly_sales(sales: DataFrame) -> DataFrame:
    """Monthly mart: per (year, month) with lines, sums of stored net revenue,
    profit and units, the line count and the average ticket per line."""
    agg = (
        sales.groupBy(F.year("sale_date").cast("int").alias("year"), F.month("sale_date").cast("int").alias("month"))
        .agg(
            decimal_sum("net_revenue").alias("_net"),
            decimal_sum("gross_profit").alias("_profit"),
            F.coalesce(F.sum(F.col("quantity").cast("bigint")), F.lit(0)).cast("bigint").alias("quantity"),
            F.count(F.lit(1)).alias("sales_count"),
        )
    )
    return agg.select(
        "year",
        "month",
        F.col("_net").cast("double").alias("net_revenue"),
        F.col("_profit").cast("double").alias("gross_profit"),
        "quantity",
        "sales_count",
        round2(F.col("_net") / F.col("sales_count")).alias("avg_ticket"),
    )


MONTHLY_SALES_SQL = """
SELECT CAST(year(sale_date) AS INTEGER) AS year,
       CAST(month(sale_date) AS INTEGER) AS month,
       CAST(COALESCE(SUM(net_revenue), 0) AS DOUBLE) AS net_revenue,
       CAST(COALESCE(SUM(gross_profit), 0) AS DOUBLE) AS gross_profit,
       CAST(COALESCE(SUM(quantity), 0) AS BIGINT) AS quantity,
       CAST(COUNT(*) AS BIGINT) AS sales_count,
       round_even(COALESCE(SUM(net_revenue), 0) / COUNT(*), 2) AS avg_ticket
FROM sale_facts
GROUP BY 1, 2
"""


def in_period(sales: DataFrame, start=None, end=None, column: str = "sale_date") -> DataFrame:
    """Lines with start <= date <= end; each bound optional, malformed dates rejected."""
    lo = parse_date(start, "start")
    hi = parse_date(end, "end")
    if lo is not None:
        sales = sales.where(F.col(column) >= F.lit(lo))
    if hi is not None:
        sales = sales.where(F.col(column) <= F.lit(hi))
    return sales


def kpis(sales: DataFrame, start=None, end=None) -> DataFrame:
    """Headline KPIs for an optional inclusive date range; always one row."""
    rows = in_period(sales, start, end)
    agg = rows.agg(
        decimal_sum("net_revenue").alias("_net"),
        decimal_sum("gross_profit").alias("_profit"),
        F.count("net_revenue").alias("_known"),
        F.count(F.lit(1)).alias("sales_count"),
        F.countDistinct("customer_id").alias("customer_count"),
    )
    return agg.select(
        round2("_net").alias("net_revenue"),
        round2("_profit").alias("gross_profit"),
        F.when(F.col("_net") > 0, round2(F.col("_profit") * 100 / F.col("_net")))
        .otherwise(F.lit(0.0))
        .alias("margin_pct"),
        round2(F.try_divide("_net", "_known")).alias("avg_ticket"),
        F.col("sales_count").cast("bigint").alias("sales_count"),
        F.col("customer_count").cast("bigint").alias("customer_count"),
    )


KPIS_SQL = """
SELECT round_even(CAST(COALESCE(SUM(net_revenue), 0) AS DOUBLE), 2) AS net_revenue,
       round_even(CAST(COALESCE(SUM(gross_profit), 0) AS DOUBLE), 2) AS gross_profit,
       CASE WHEN COALESCE(SUM(net_revenue), 0) > 0
            THEN round_even(100 * SUM(gross_profit) / SUM(net_revenue), 2) ELSE 0.0 END AS margin_pct,
       round_even(AVG(net_revenue), 2) AS avg_ticket,
       CAST(COUNT(*) AS BIGINT) AS sales_count,
       CAST(COUNT(DISTINCT customer_id) AS BIGINT) AS customer_count
FROM sale_facts
"""


def daily_sales(sales: DataFrame, start, end) -> DataFrame:
    """Per day with lines in the required inclusive range: net, profit, line count."""
    lo = parse_date(start, "start", required=True)
    hi = parse_date(end, "end", required=True)
    rows = in_period(sales, lo, hi)
    return (
        rows.groupBy("sale_date")
        .agg(
            money_sum("net_revenue").alias("net_revenue"),
            money_sum("gross_profit").alias("gross_profit"),
            F.count(F.lit(1)).alias("sales_count"),
        )
        .orderBy("sale_date")
    )


DAILY_SALES_SQL = """
SELECT sale_date,
       CAST(COALESCE(SUM(net_revenue), 0) AS DOUBLE) AS net_revenue,
       CAST(COALESCE(SUM(gross_profit), 0) AS DOUBLE) AS gross_profit,
       CAST(COUNT(*) AS BIGINT) AS sales_count
FROM sale_facts
WHERE sale_date BETWEEN (SELECT MIN(sale_date) FROM sale_facts) AND (SELECT MAX(sale_date) FROM sale_facts)
GROUP BY sale_date
ORDER BY sale_date
"""


def latest_months(sales: DataFrame, year: int | None = None, limit: int = 12) -> DataFrame:
    """Newest months of the monthly mart, optionally of one year; year 0 or None means all."""
    n = check_limit(limit)
    if year:  # a range of dates reaches the scan, the year of the mart would not
        first, next_year = (F.make_date(F.lit(int(year) + i), F.lit(1), F.lit(1)) for i in (0, 1))
        sales = sales.where((F.col("sale_date") >= first) & (F.col("sale_date") < next_year))
    mart = monthly_sales(sales).drop("quantity")
    return mart.orderBy(F.desc("year"), F.desc("month")).limit(n)


LATEST_MONTHS_SQL = """
SELECT year, month, net_revenue, gross_profit, sales_count, avg_ticket
FROM (""" + MONTHLY_SALES_SQL + """) m
ORDER BY year DESC, month DESC
LIMIT 12
"""


def weekday_profile(sales: DataFrame) -> DataFrame:
    """Net revenue, lines, selling days, mean daily revenue and share per weekday."""
    per_day = sales.groupBy("sale_date").agg(
        decimal_sum("net_revenue").alias("_net"), F.count(F.lit(1)).alias("_lines")
    )
    per_weekday = per_day.groupBy(weekday_monday0("sale_date").alias("weekday")).agg(
        F.sum("_net").alias("_net"),
        F.sum("_lines").cast("bigint").alias("sales_count"),
        F.count(F.lit(1)).cast("bigint").alias("days"),
    )
    # Seven rows at most, so the window over the whole result is a tiny single task.
    total = F.sum("_net").over(_everything())
    return per_weekday.select(
        "weekday",
        F.col("_net").cast("double").alias("net_revenue"),
        "sales_count",
        "days",
        null_div(F.col("_net"), F.col("days")).alias("avg_daily_revenue"),
        null_div(F.col("_net"), total).alias("share"),
    )


def _everything():
    from pyspark.sql import Window

    return Window.partitionBy(F.lit(0)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


WEEKDAY_PROFILE_SQL = """
WITH w AS (
  SELECT CAST(isodow(sale_date) - 1 AS INTEGER) AS weekday,
         COALESCE(SUM(net_revenue), 0) AS net,
         COUNT(*) AS lines,
         COUNT(DISTINCT sale_date) AS days
  FROM sale_facts GROUP BY 1
)
SELECT weekday, CAST(net AS DOUBLE) AS net_revenue, CAST(lines AS BIGINT) AS sales_count,
       CAST(days AS BIGINT) AS days, CAST(net AS DOUBLE) / days AS avg_daily_revenue,
       CAST(net AS DOUBLE) / SUM(net) OVER () AS share
FROM w
"""


def revenue_summary(sales: DataFrame, start, end) -> DataFrame:
    """Revenue, receipts and ticket for [start, end], with growth over the
    preceding range of equal length; one pass over both ranges."""
    lo = parse_date(start, "start", required=True)
    hi = parse_date(end, "end", required=True)
    if lo > hi:
        raise ValueError(f"start {lo} is after end {hi}")
    days = (hi - lo).days + 1
    prev_lo = lo - dt.timedelta(days=days)
    prev_hi = lo - dt.timedelta(days=1)
    rows = sales.where(F.col("sale_date").between(F.lit(prev_lo), F.lit(hi)))
    current = F.col("sale_date") >= F.lit(lo)
    agg = rows.agg(
        decimal_sum(F.when(current, F.col("net_revenue"))).alias("_rev"),
        F.countDistinct(F.when(current, F.col("sale_id"))).alias("transactions"),
        decimal_sum(F.when(F.col("sale_date") <= F.lit(prev_hi), F.col("net_revenue"))).alias("_prev"),
    )
    return agg.select(
        F.col("_rev").cast("double").alias("revenue"),
        F.col("transactions").cast("bigint").alias("transactions"),
        null_div("_rev", "transactions").alias("avg_ticket"),
        F.col("_prev").cast("double").alias("previous_revenue"),
        null_div(F.col("_rev") - F.col("_prev"), F.col("_prev")).alias("growth"),
    )


def late_arrivals_report(sales: DataFrame, late_after_days: int = 1) -> DataFrame:
    """Per sale month: lines, late lines (UTC arrival date more than
    ``late_after_days`` after the sale), the largest delay, the date the
    month settled (latest arrival) and revenue of late lines."""
    arrived = utc_date("recorded_at")
    rows = sales.select(
        F.year("sale_date").cast("int").alias("year"),
        F.month("sale_date").cast("int").alias("month"),
        arrived.alias("_arrived"),
        F.datediff(arrived, F.col("sale_date")).alias("_delay"),
        "net_revenue",
    )
    late = F.col("_delay") > late_after_days
    return rows.groupBy("year", "month").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(late, 1)).alias("late_lines"),
        F.max("_delay").cast("int").alias("max_delay"),
        F.max("_arrived").alias("settled_on"),
        money_sum(F.when(late, F.col("net_revenue"))).alias("late_revenue"),
    )


LATE_ARRIVALS_REPORT_SQL = """
WITH r AS (
  SELECT CAST(year(sale_date) AS INTEGER) AS year, CAST(month(sale_date) AS INTEGER) AS month,
         CAST(timezone('UTC', recorded_at) AS DATE) AS arrived,
         date_diff('day', sale_date, CAST(timezone('UTC', recorded_at) AS DATE)) AS delay,
         net_revenue
  FROM sale_facts
)
SELECT year, month, CAST(COUNT(*) AS BIGINT) AS lines,
       CAST(COUNT(*) FILTER (WHERE delay > 1) AS BIGINT) AS late_lines,
       CAST(MAX(delay) AS INTEGER) AS max_delay,
       MAX(arrived) AS settled_on,
       CAST(COALESCE(SUM(net_revenue) FILTER (WHERE delay > 1), 0) AS DOUBLE) AS late_revenue
FROM r GROUP BY year, month
"""


def store_scorecard(sales: DataFrame, stores: DataFrame, counter_customer_id: int = 1) -> DataFrame:
    """One row per store: lifetime revenue, receipts, ticket, buyers, return
    lines and the share of lines sold to the anonymous counter customer.

    Receipts and buyers are counted apart, each from its own two columns, so
    no line is multiplied for several distinct counts at once.
    """
    receipts = sales.groupBy("store_id").agg(F.countDistinct("sale_id").alias("receipts"))
    buyers = sales.groupBy("store_id").agg(F.countDistinct("customer_id").alias("buyers"))
    per_store = sales.groupBy("store_id").agg(
        decimal_sum("net_revenue").alias("_net"),
        F.count(F.when(F.col("quantity") < 0, 1)).alias("return_lines"),
        F.count(F.when(F.col("customer_id") == F.lit(counter_customer_id), 1)).alias("_counter"),
        F.count(F.lit(1)).alias("_lines"),
    )
    # per_store has one row per store; adaptive execution broadcasts it at run time.
    joined = stores.select("store_id", "region")
    for part in (per_store, receipts, buyers):
        joined = joined.join(part, "store_id", "left")
    return joined.select(
        "store_id",
        "region",
        F.coalesce(F.col("_net").cast("double"), F.lit(0.0)).alias("net_revenue"),
        F.coalesce("receipts", F.lit(0)).cast("bigint").alias("receipts"),
        null_div("_net", "receipts").alias("avg_ticket"),
        F.coalesce("buyers", F.lit(0)).cast("bigint").alias("buyers"),
        F.coalesce("return_lines", F.lit(0)).cast("bigint").alias("return_lines"),
        null_div("_counter", "_lines").alias("counter_share"),
    )


STORE_SCORECARD_SQL = """
WITH s AS (
  SELECT store_id, COALESCE(SUM(net_revenue), 0) AS net, COUNT(DISTINCT sale_id) AS receipts,
         COUNT(DISTINCT customer_id) AS buyers, COUNT(*) FILTER (WHERE quantity < 0) AS return_lines,
         COUNT(*) FILTER (WHERE customer_id = 1) AS counter, COUNT(*) AS lines
  FROM sale_facts GROUP BY store_id
)
SELECT st.store_id, st.region, CAST(COALESCE(s.net, 0) AS DOUBLE) AS net_revenue,
       CAST(COALESCE(s.receipts, 0) AS BIGINT) AS receipts,
       CASE WHEN COALESCE(s.receipts, 0) = 0 THEN NULL ELSE CAST(s.net AS DOUBLE) / s.receipts END AS avg_ticket,
       CAST(COALESCE(s.buyers, 0) AS BIGINT) AS buyers,
       CAST(COALESCE(s.return_lines, 0) AS BIGINT) AS return_lines,
       CASE WHEN COALESCE(s.lines, 0) = 0 THEN NULL ELSE CAST(s.counter AS DOUBLE) / s.lines END AS counter_share
FROM stores st LEFT JOIN s ON st.store_id = s.store_id
"""


UNKNOWN_PRODUCT = "unknown_product"
# Product ids up to this many are broadcast to the deduplicated lines (8 bytes each).
KNOWN_PRODUCTS_BROADCAST_ROWS = 2_000_000
# Repeated line keys up to this many are broadcast to the lines (12 bytes each).
REPEATED_LINES_BROADCAST_ROWS = 2_000_000
ZERO_QUANTITY = "zero_quantity"


def repeated_lines(sales: DataFrame) -> tuple[DataFrame, Column]:
    """Keys of the sale lines stored more than once, and the condition that joins ``sales`` to them.

    Only the two key columns of all lines are shuffled to find them.
    """
    keys = sales.groupBy(F.col("sale_id").alias("_sale"), F.col("line_no").alias("_no")).agg(F.count(F.lit(1)).alias("_n"))
    repeated = checked_broadcast(materialize(keys.where("_n > 1").select("_sale", "_no")), REPEATED_LINES_BROADCAST_ROWS)
    return repeated, F.col("sale_id").eqNullSafe(F.col("_sale")) & F.col("line_no").eqNullSafe(F.col("_no"))


def once_loaded(sales: DataFrame, columns: list[str]) -> DataFrame:
    """The line's key and ``columns`` of one row per (sale_id, line_no), that with the earliest recorded_at.

    Repeated keys are found by a count of the two key columns, and only their
    lines are grouped with all columns; ``min_by`` combines on each partition
    before the shuffle, so even a line copied a million times costs one row
    per partition.
    """
    payload = [c for c in columns if c not in ("sale_id", "line_no")]
    repeated, same = repeated_lines(sales)
    first = sales.join(repeated, same, "left_semi").groupBy("sale_id", "line_no").agg(
        F.min_by(F.struct(*payload), F.col("recorded_at")).alias("_line")
    )
    collapsed = first.select("sale_id", "line_no", *[F.col(f"_line.{c}").alias(c) for c in payload])
    return sales.join(repeated, same, "left_anti").select("sale_id", "line_no", *payload).unionByName(collapsed)


def validated_sales(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Sale lines with copies removed and a ``reason`` column: null for a
    passing line, else unknown_product or zero_quantity.

    Copies of a (sale_id, line_no) collapse to the earliest recorded_at.
    """
    lines = once_loaded(sales, SALE_COLUMNS)
    known = products.select("product_id").distinct().withColumn("_known", F.lit(True))
    tagged = lines.join(checked_broadcast(known, KNOWN_PRODUCTS_BROADCAST_ROWS), "product_id", "left")
    reason = (
        F.when(F.col("_known").isNull(), F.lit(UNKNOWN_PRODUCT))
        .when(F.col("quantity") == 0, F.lit(ZERO_QUANTITY))
        .otherwise(F.lit(None).cast("string"))
    )
    return tagged.select(*SALE_COLUMNS, reason.alias("reason"))


def sales_clean(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Passing sale lines, one per (sale_id, line_no), every column as stored."""
    return validated_sales(sales, products).where(F.col("reason").isNull()).select(*SALE_COLUMNS)


def sales_quarantine(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Failing sale lines with their reason."""
    return validated_sales(sales, products).where(F.col("reason").isNotNull())


SALES_CLEAN_SQL = """
WITH first AS (
  SELECT * FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY sale_id, line_no ORDER BY recorded_at) AS rn
    FROM sale_facts) WHERE rn = 1
)
SELECT sale_id, line_no, sale_date, recorded_at, customer_id, product_id, seller_id, store_id,
       quantity, unit_price, unit_cost, discount, net_revenue, gross_profit
FROM first
WHERE product_id IN (SELECT product_id FROM products) AND quantity <> 0
"""


def basket_size(sales: DataFrame) -> DataFrame:
    """Per sale month and store: receipts, and lines and units per receipt
    (mean, median and 90th percentile, linearly interpolated).

    A line counts once however often it was loaded (copies agree in every
    column but the load time). Quantiles come from a distributed running
    count per (month, store), so no group's receipts sit in one buffer.
    """
    lines = sales.groupBy("sale_id", "line_no").agg(
        F.max("sale_date").alias("sale_date"), F.max("store_id").alias("store_id"), F.max("quantity").alias("quantity")
    )
    receipts = lines.groupBy("sale_id").agg(
        F.year(F.max("sale_date")).cast("int").alias("year"),
        F.month(F.max("sale_date")).cast("int").alias("month"),
        F.max("store_id").alias("store_id"),
        F.count(F.lit(1)).alias("lines"),
        F.sum(F.col("quantity").cast("bigint")).alias("units"),
    )
    receipts = materialize(receipts)
    keys = ["year", "month", "store_id"]
    means = receipts.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("receipts"),
        F.avg("lines").alias("mean_lines"),
        F.avg("units").alias("mean_units"),
    )
    lines_spread = grouped_quantiles(receipts, "lines", {"median_lines": 0.5, "p90_lines": 0.9}, keys)
    units_spread = grouped_quantiles(receipts, "units", {"median_units": 0.5, "p90_units": 0.9}, keys)
    return means.join(lines_spread, keys).join(units_spread, keys).select(
        *keys, "receipts", "mean_lines", "median_lines", "p90_lines", "mean_units", "median_units", "p90_units"
    )


BASKET_SIZE_SQL = """
WITH l AS (SELECT sale_id, line_no, MAX(sale_date) AS d, MAX(store_id) AS store_id, MAX(quantity) AS q
           FROM sale_facts GROUP BY 1, 2),
r AS (SELECT sale_id, CAST(year(MAX(d)) AS INTEGER) AS year, CAST(month(MAX(d)) AS INTEGER) AS month,
             MAX(store_id) AS store_id, COUNT(*) AS lines, SUM(q) AS units FROM l GROUP BY 1)
SELECT year, month, store_id, CAST(COUNT(*) AS BIGINT) AS receipts, AVG(lines) AS mean_lines,
       quantile_cont(lines, 0.5) AS median_lines, quantile_cont(lines, 0.9) AS p90_lines, AVG(units) AS mean_units,
       quantile_cont(units, 0.5) AS median_units, quantile_cont(units, 0.9) AS p90_units
FROM r GROUP BY 1, 2, 3
"""
