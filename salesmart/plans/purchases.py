"""What buyers bring back and when they come back: returns without a purchase, and waits between purchases."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.functions.expr import line_net_from_parts
from salesmart.functions.params import parse_date
from salesmart.plans.customers import DEFAULT_AS_OF
from salesmart.plans.lifecycle import COUNTER_CUSTOMER
from salesmart.plans.sales import once_loaded


def unexplained_returns(sales: DataFrame) -> DataFrame:
    """Every returned line, with the units that no earlier purchase of the same buyer and product explains.

    A bought unit explains one returned unit. A buyer's stock of a product is
    a running sum that never falls below zero, so the units a return could
    not take are those by which it lowers the running sum's minimum below
    all earlier ones. Purchases of a day come before its returns and are one
    row by then, so a buyer's history is at most a row a day and its returns.
    Returns of unnamed buyers can't be traced: their results are null.
    """
    traced = F.col("customer_id").isNotNull() & (F.col("customer_id") != COUNTER_CUSTOMER)
    returned = F.col("quantity") < 0
    columns = ["sale_date", "store_id", "seller_id", "customer_id", "product_id", "quantity", "unit_price", "discount"]
    lines = once_loaded(sales, columns).where(returned | (traced & (F.col("quantity") > 0)))

    of_return = (F.when(returned, F.col(c)).alias(c) for c in ("sale_id", "line_no", "store_id", "seller_id", "unit_price", "discount"))
    moves = lines.groupBy("customer_id", "product_id", "sale_date", *of_return).agg(F.sum(F.col("quantity").cast("long")).alias("units"))
    # Untraced returns have no history, so each receipt may go its own way.
    # Columns rather than expressions let the windows below share one shuffle and sort.
    moves = moves.withColumn("alone", F.when(~traced, F.col("sale_id"))).withColumn("is_return", F.isnotnull("sale_id"))
    history = Window.partitionBy("customer_id", "product_id", "alone").orderBy("sale_date", "is_return", "sale_id", "line_no")
    balanced = moves.withColumn("balance", F.sum("units").over(history))
    lowest = balanced.withColumn("lowest", F.least(F.lit(0), F.min("balance").over(history)))
    found = lowest.withColumn("missing", F.coalesce(F.lag("lowest").over(history), F.lit(0)) - F.col("lowest"))
    return found.where("is_return").select(
        "sale_id", "line_no", "sale_date", "store_id", "seller_id", "customer_id", "product_id",
        (-F.col("units")).alias("returned_units"),
        F.when(traced, F.col("missing")).alias("unexplained_units"),
        F.when(traced, line_net_from_parts("missing").cast("double")).alias("unexplained_revenue"),
    )


def repurchase_curve(sales: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The share of buyers that buy again within so many days (Kaplan-Meier estimate).

    Each day on which a buyer bought starts a wait, which ends on its next
    such day. Waits still open at ``as_of`` count for as long as they have
    lasted. Returns and unnamed buyers are left out. The last steps run over
    one row per length of wait, which the days of history bound.
    """
    day = F.lit(parse_date(as_of, "as_of", required=True))
    named = F.col("customer_id").isNotNull() & (F.col("customer_id") != COUNTER_CUSTOMER)
    days = sales.where(named & (F.col("quantity") > 0) & (F.col("sale_date") < day)).select("customer_id", "sale_date").distinct()
    following = F.lead("sale_date").over(Window.partitionBy("customer_id").orderBy("sale_date"))
    waits = days.select("sale_date", following.alias("following"))
    lengths = waits.groupBy(F.datediff(F.coalesce("following", day), "sale_date").alias("days")).agg(
        F.count(F.lit(1)).alias("waits"), F.count("following").alias("returned")
    )
    longest_first = Window.partitionBy(F.lit(0)).orderBy(F.col("days").desc())
    shortest_first = Window.partitionBy(F.lit(0)).orderBy("days")
    at_risk = lengths.withColumn("waiting", F.sum("waits").over(longest_first)).where("returned > 0")
    still_waiting = F.product(1 - F.col("returned") / F.col("waiting")).over(shortest_first)
    return at_risk.select("days", "waiting", "returned", (1 - still_waiting).alias("return_share"))


UNEXPLAINED_RETURNS_SQL = """
WITH RECURSIVE l AS (
  SELECT * FROM sale_facts QUALIFY ROW_NUMBER() OVER (PARTITION BY sale_id, line_no ORDER BY recorded_at) = 1),
o AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY customer_id, product_id ORDER BY sale_date, quantity < 0, sale_id, line_no) AS step
      FROM l WHERE quantity <> 0 AND customer_id <> 1
        AND (customer_id, product_id) IN (SELECT (customer_id, product_id) FROM l WHERE quantity < 0)),
b AS (SELECT customer_id, product_id, step, sale_id, line_no, GREATEST(quantity, 0) AS balance, GREATEST(-quantity, 0) AS missing FROM o WHERE step = 1
      UNION ALL
      SELECT o.customer_id, o.product_id, o.step, o.sale_id, o.line_no, GREATEST(b.balance + o.quantity, 0), GREATEST(-b.balance - o.quantity, 0)
      FROM b JOIN o ON o.customer_id = b.customer_id AND o.product_id = b.product_id AND o.step = b.step + 1)
SELECT l.sale_id, l.line_no, l.sale_date, l.store_id, l.seller_id, l.customer_id, l.product_id,
       CAST(-l.quantity AS BIGINT) AS returned_units, CAST(b.missing AS BIGINT) AS unexplained_units,
       CAST(b.missing * l.unit_price * (1 - COALESCE(l.discount, 0)) AS DOUBLE) AS unexplained_revenue
FROM l LEFT JOIN b ON b.sale_id = l.sale_id AND b.line_no = l.line_no
WHERE l.quantity < 0
"""

REPURCHASE_CURVE_SQL = """
WITH d AS (SELECT DISTINCT customer_id, sale_date FROM sale_facts
           WHERE customer_id <> 1 AND quantity > 0 AND sale_date < DATE '2025-01-01'),
n AS (SELECT sale_date, LEAD(sale_date) OVER (PARTITION BY customer_id ORDER BY sale_date) AS following FROM d),
w AS (SELECT date_diff('day', sale_date, COALESCE(following, DATE '2025-01-01')) AS days, following IS NOT NULL AS ended FROM n),
r AS (SELECT e.days, (SELECT COUNT(*) FROM w WHERE w.days >= e.days) AS waiting, e.returned
      FROM (SELECT days, COUNT(*) AS returned FROM w WHERE ended GROUP BY days) e)
SELECT CAST(a.days AS INTEGER) AS days, a.waiting, a.returned, 1 - PRODUCT(1 - b.returned / b.waiting) AS return_share
FROM r a JOIN r b ON b.days <= a.days GROUP BY 1, 2, 3
"""
