"""Plans for the stores: what to order from suppliers, and what revenue to expect."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.operators import forecast as fc
from salesmart.operators.materialize import materialize
from salesmart.operators.small import checked_broadcast
from salesmart.plans.models import HORIZON, forecast_fit, holiday_table, load_forecast_model, save_forecast_model
from salesmart.plans.sales import sales_clean


def replenishment(
    sales: DataFrame, products: DataFrame, stock_snapshots: DataFrame, purchase_orders: DataFrame,
    window: int = 90, cover: int = 30, z: float = 1.65,
) -> DataFrame:
    """What each store should order of each product it stocked at the latest snapshot.

    A pair of store and product is ordered when its stock and open orders no
    longer exceed the reorder point: mean demand over the supplier's mean
    delivery time, plus ``z`` deviations of demand over that time. The order
    fills the stock up to the reorder point and ``cover`` days of demand.
    Demand is that of the ``window`` days up to the snapshot, days without
    sales included. The supplier is that of the pair's newest order; without
    one, or without a delivery to measure, reorder point and order are null.

    Copies of a sale line agree in their sale date, so only the window's
    lines are read.
    """
    pair = ["store_id", "product_id"]
    day = stock_snapshots.agg(F.max("snapshot_date")).first()[0]
    today = F.lit(day).cast("date")
    stock = stock_snapshots.where(F.col("snapshot_date") == today).groupBy(*pair).agg(F.sum(F.col("stock_qty").cast("long")).alias("on_hand"))

    start = None if day is None else day - dt.timedelta(days=window - 1)
    recent = sales_clean(sales.where(F.col("sale_date").between(F.lit(start), today)), products)
    daily = recent.groupBy(*pair, "sale_date").agg(F.sum(F.col("quantity").cast("long")).alias("units"))
    demand = daily.groupBy(*pair).agg(F.sum("units").alias("units"), F.sum(F.col("units") * F.col("units")).alias("squares"))

    placed = purchase_orders.where(F.col("ordered_on") <= today)
    still_open = F.col("received_on").isNull() | (F.col("received_on") > today)
    orders = placed.groupBy(*pair).agg(
        F.max_by("supplier_id", F.struct("ordered_on", "order_id")).alias("supplier_id"),
        F.sum(F.when(still_open, F.col("ordered_qty").cast("long"))).alias("on_order"),
    )
    took = F.datediff("received_on", "ordered_on")
    deliveries = purchase_orders.where((F.col("received_on") <= today) & (took >= 0)).groupBy("supplier_id").agg(F.avg(took).alias("lead_days"))

    units, squares = F.coalesce("units", F.lit(0)), F.coalesce("squares", F.lit(0))
    known = stock.join(demand, pair, "left").join(orders, pair, "left").join(checked_broadcast(deliveries), "supplier_id", "left").select(
        *pair, "supplier_id", "on_hand", F.coalesce("on_order", F.lit(0)).alias("on_order"),
        (units / window).alias("daily_units"),
        (F.sqrt((window * squares - units * units).cast("double")) / window).alias("daily_sd"),  # whole numbers up to the root
        "lead_days",
    )
    reorder_point = F.col("daily_units") * F.col("lead_days") + z * F.col("daily_sd") * F.sqrt("lead_days")
    known = known.withColumn("reorder_point", reorder_point)
    wanted = F.ceil(F.col("reorder_point") + cover * F.col("daily_units") - F.col("on_hand") - F.col("on_order"))
    enough = F.col("on_hand") + F.col("on_order") > F.col("reorder_point")
    order = F.when(F.isnull("reorder_point"), None).when(enough, 0).otherwise(F.greatest(wanted, F.lit(0)))
    return known.withColumn("order_units", order.cast("long"))


REPLENISHMENT_SQL = """
WITH t AS (SELECT MAX(snapshot_date) AS d FROM stock_snapshots),
st AS (SELECT store_id, product_id, SUM(stock_qty) AS on_hand FROM stock_snapshots, t WHERE snapshot_date = d GROUP BY 1, 2),
l AS (SELECT * FROM sale_facts QUALIFY ROW_NUMBER() OVER (PARTITION BY sale_id, line_no ORDER BY recorded_at) = 1),
dy AS (SELECT store_id, product_id, sale_date, SUM(quantity) AS u FROM l, t
       WHERE quantity <> 0 AND product_id IN (SELECT product_id FROM products) AND sale_date BETWEEN d - 89 AND d GROUP BY 1, 2, 3),
dm AS (SELECT store_id, product_id, SUM(u) / 90 AS m, SUM(u * u) / 90 AS s FROM dy GROUP BY 1, 2),
o AS (SELECT store_id, product_id, arg_max(supplier_id, (ordered_on, order_id)) AS supplier_id,
             SUM(ordered_qty) FILTER (received_on IS NULL OR received_on > d) AS on_order
      FROM purchase_orders, t WHERE ordered_on <= d GROUP BY 1, 2),
ld AS (SELECT supplier_id, AVG(received_on - ordered_on) AS lead_days FROM purchase_orders, t
       WHERE received_on <= d AND received_on >= ordered_on GROUP BY 1),
k AS (SELECT st.store_id, st.product_id, o.supplier_id, st.on_hand, COALESCE(o.on_order, 0) AS on_order, COALESCE(m, 0) AS daily_units,
             sqrt(GREATEST(COALESCE(s - m * m, 0), 0)) AS daily_sd, lead_days
      FROM st LEFT JOIN dm USING (store_id, product_id) LEFT JOIN o USING (store_id, product_id) LEFT JOIN ld ON ld.supplier_id = o.supplier_id),
r AS (SELECT *, daily_units * lead_days + 1.65::DOUBLE * daily_sd * sqrt(lead_days) AS reorder_point FROM k)
SELECT store_id, product_id, supplier_id, CAST(on_hand AS BIGINT) AS on_hand, CAST(on_order AS BIGINT) AS on_order, daily_units, daily_sd, lead_days, reorder_point,
       CAST(CASE WHEN reorder_point IS NULL THEN NULL WHEN on_hand + on_order > reorder_point THEN 0
                 ELSE GREATEST(ceil(reorder_point + 30 * daily_units - on_hand - on_order), 0) END AS BIGINT) AS order_units
FROM r
"""


def store_plan(sales: DataFrame, stores: DataFrame, holidays: DataFrame, model_path: str, horizon: int = HORIZON) -> DataFrame:
    """Expected daily net revenue per store, region and company for the ``horizon`` days after the last sale.

    Each store has its own forecast, never below 0, in whole cents; regions
    and the company are exact sums of their stores, so the levels add up.
    Stores missing from ``stores`` share a region of their own, null. The
    fitted model is saved at ``model_path``, and the plan comes from it as
    loaded again; an error is raised if that one predicts otherwise.
    """
    params = materialize(forecast_fit(sales, holidays, ["store_id"]))
    save_forecast_model(params, model_path)
    last = sales.agg(F.max("sale_date")).first()[0]
    ahead = F.explode(F.sequence(F.date_add(F.lit(last).cast("date"), 1), F.date_add(F.lit(last).cast("date"), horizon)))
    days = params.select("store_id", ahead.alias("ds"))
    fitted, loaded = (fc.predict_at(model, days, ["store_id"], holiday_table(holidays)) for model in (params, load_forecast_model(sales.sparkSession, model_path)))
    loaded = materialize(loaded)
    if not fitted.exceptAll(loaded).isEmpty():
        raise RuntimeError(f"the forecast model saved at {model_path} predicts otherwise than the fitted one")

    cents = F.greatest(F.col("yhat"), F.lit(0.0)).cast("decimal(18,2)")
    planned = loaded.join(checked_broadcast(stores.select("store_id", "region")), "store_id", "left").select("region", "store_id", "ds", cents.alias("yhat"))
    levels = planned.groupingSets([["ds", "region", "store_id"], ["ds", "region"], ["ds"]], "ds", "region", "store_id")
    summed = levels.agg(F.grouping("region").alias("no_region"), F.grouping("store_id").alias("no_store"), F.sum("yhat").cast("double").alias("yhat"))
    level = F.when(F.col("no_region") == 1, "company").when(F.col("no_store") == 1, "region").otherwise("store")
    return summed.select(level.alias("level"), "region", "store_id", "ds", "yhat")
