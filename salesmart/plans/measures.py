"""Business measures: revenue, cost, margin, ticket and discount measures,
revenue by region, seller targets, stock turnover, and ``measures_by``,
which evaluates any chosen measures by any dimension attributes under
filters, the way a report grid does.

Facts at different grains (sales lines, seller targets, stock snapshots)
are aggregated separately and only then joined on their shared keys, so a
target or a stock value is never multiplied by the number of sale lines.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.functions.expr import decimal_sum, line_gross, safe_div, with_merged_category
from salesmart.functions.labels import target_status
from salesmart.operators.small import checked_broadcast, parts_for


def _zero_if_null(c: str, dtype: str):
    return F.coalesce(F.col(c), F.lit(0).cast(dtype))


def line_measure_columns(sales: DataFrame) -> DataFrame:
    """Per line: gross, net from parts, cost and discount loss (exact decimals).

    A null discount or unit cost counts as 0.
    """
    disc = _zero_if_null("discount", "decimal(5,4)")
    cost = _zero_if_null("unit_cost", "decimal(14,4)")
    gross = F.col("quantity") * F.col("unit_price")
    return sales.withColumns(
        {
            "_gross": gross,
            "_net": gross * (F.lit(1) - disc),
            "_cost": F.col("quantity") * cost,
            "_loss": gross * disc,
        }
    )


# Measure name -> aggregate over the line measure columns, built on demand
# (columns need an active session). Ratios are built from these in ``_finish``.
BASE_AGGREGATES: dict[str, Callable[[], Column]] = {
    "gross_revenue": lambda: F.sum("_gross"),
    "net_revenue": lambda: F.sum("_net"),
    "total_cost": lambda: F.sum("_cost"),
    "discount_loss": lambda: F.sum("_loss"),
    "sales_count": lambda: F.count(F.lit(1)),
    "receipts": lambda: F.countDistinct("sale_id"),
    "avg_discount": lambda: F.avg("discount"),
    "buyers": lambda: F.countDistinct("customer_id"),
    "quantity": lambda: F.sum(F.col("quantity").cast("bigint")),
    "stored_net_revenue": lambda: F.sum("net_revenue"),
    "stored_gross_profit": lambda: F.sum("gross_profit"),
}

DERIVED = {
    "gross_profit": ("net_revenue", "total_cost"),
    "gross_margin": ("net_revenue", "total_cost"),
    "order_ticket": ("gross_revenue", "receipts"),
}

MEASURES = list(BASE_AGGREGATES) + list(DERIVED)


def _aggregates(names: Sequence[str]) -> list[Column]:
    needed: list[str] = []
    for n in names:
        for base in DERIVED.get(n, (n,)):
            if base not in BASE_AGGREGATES:
                raise ValueError(f"unknown measure {n!r}; known: {', '.join(MEASURES)}")
            if base not in needed:
                needed.append(base)
    return [BASE_AGGREGATES[b]().alias(f"_m_{b}") for b in needed]


def _finish(names: Sequence[str]) -> dict[str, Column]:
    out: dict[str, Column] = {}
    for n in names:
        if n == "gross_profit":
            out[n] = (F.col("_m_net_revenue") - F.col("_m_total_cost")).cast("double")
        elif n == "gross_margin":
            out[n] = safe_div(F.col("_m_net_revenue") - F.col("_m_total_cost"), F.col("_m_net_revenue"))
        elif n == "order_ticket":
            out[n] = safe_div("_m_gross_revenue", "_m_receipts")
        elif n in ("sales_count", "receipts", "buyers", "quantity"):
            out[n] = F.coalesce(F.col(f"_m_{n}"), F.lit(0)).cast("bigint")
        elif n == "avg_discount":
            out[n] = F.col("_m_avg_discount").cast("double")
        else:
            out[n] = F.coalesce(F.col(f"_m_{n}"), F.lit(0)).cast("double")
    return out


def evaluate(lines: DataFrame, by: Sequence[str | Column], names: Sequence[str]) -> DataFrame:
    """Aggregates the named measures over line measure columns grouped by ``by``."""
    grouped = lines.groupBy(*by).agg(*_aggregates(names))
    keys = [c if isinstance(c, str) else c for c in grouped.columns if not c.startswith("_m_")]
    return grouped.select(*keys, *[v.alias(k) for k, v in _finish(names).items()])


REVENUE_MEASURE_NAMES = [
    "gross_revenue",
    "net_revenue",
    "total_cost",
    "gross_profit",
    "gross_margin",
    "order_ticket",
    "sales_count",
    "avg_discount",
    "discount_loss",
]


def revenue_measures(sales: DataFrame, stores: DataFrame) -> DataFrame:
    """The revenue measures per (year, month) of sale_date and store region,
    computed from quantities, prices, costs and discounts."""
    lines = line_measure_columns(sales).join(
        checked_broadcast(stores.select("store_id", "region")), "store_id", "left"
    )
    by = [F.year("sale_date").cast("int").alias("year"), F.month("sale_date").cast("int").alias("month"), "region"]
    return evaluate(lines, by, REVENUE_MEASURE_NAMES)


REVENUE_MEASURES_SQL = """
WITH l AS (
  SELECT CAST(year(s.sale_date) AS INTEGER) AS year, CAST(month(s.sale_date) AS INTEGER) AS month, st.region,
         s.sale_id, s.discount,
         s.quantity * s.unit_price AS g,
         s.quantity * s.unit_price * (1 - COALESCE(s.discount, 0)) AS n,
         s.quantity * COALESCE(s.unit_cost, 0) AS c,
         s.quantity * s.unit_price * COALESCE(s.discount, 0) AS loss
  FROM sale_facts s LEFT JOIN stores st ON s.store_id = st.store_id
)
SELECT year, month, region, CAST(SUM(g) AS DOUBLE) AS gross_revenue, CAST(SUM(n) AS DOUBLE) AS net_revenue,
       CAST(SUM(c) AS DOUBLE) AS total_cost, CAST(SUM(n) - SUM(c) AS DOUBLE) AS gross_profit,
       CASE WHEN SUM(n) = 0 THEN 0.0 ELSE CAST(SUM(n) - SUM(c) AS DOUBLE) / CAST(SUM(n) AS DOUBLE) END AS gross_margin,
       CASE WHEN COUNT(DISTINCT sale_id) = 0 THEN 0.0 ELSE CAST(SUM(g) AS DOUBLE) / COUNT(DISTINCT sale_id) END AS order_ticket,
       CAST(COUNT(*) AS BIGINT) AS sales_count, CAST(AVG(discount) AS DOUBLE) AS avg_discount,
       CAST(SUM(loss) AS DOUBLE) AS discount_loss
FROM l GROUP BY year, month, region
"""


# Dimension attributes reachable from the sale-line fact: table -> join key.
DIMENSION_KEYS = {
    "products": "product_id",
    "customers": "customer_id",
    "sellers": "seller_id",
    "stores": "store_id",
    "calendar_days": "sale_date",
}


# Partial sums per line grain that add up under any later grouping.
PARTIALS: dict[str, Callable[[], Column]] = {
    "_p_gross": lambda: F.sum("_gross"),
    "_p_net": lambda: F.sum("_net"),
    "_p_cost": lambda: F.sum("_cost"),
    "_p_loss": lambda: F.sum("_loss"),
    "_p_lines": lambda: F.count(F.lit(1)),
    "_p_qty": lambda: F.sum(F.col("quantity").cast("bigint")),
    "_p_stored_net": lambda: F.sum("net_revenue"),
    "_p_stored_profit": lambda: F.sum("gross_profit"),
    "_p_disc_sum": lambda: F.sum("discount"),
    "_p_disc_n": lambda: F.count("discount"),
}

# Base measure -> (partials it needs, how the partials roll up).
ROLLUPS: dict[str, tuple[tuple[str, ...], Callable[[], Column]]] = {
    "gross_revenue": (("_p_gross",), lambda: F.sum("_p_gross")),
    "net_revenue": (("_p_net",), lambda: F.sum("_p_net")),
    "total_cost": (("_p_cost",), lambda: F.sum("_p_cost")),
    "discount_loss": (("_p_loss",), lambda: F.sum("_p_loss")),
    "sales_count": (("_p_lines",), lambda: F.sum("_p_lines")),
    "quantity": (("_p_qty",), lambda: F.sum("_p_qty")),
    "stored_net_revenue": (("_p_stored_net",), lambda: F.sum("_p_stored_net")),
    "stored_gross_profit": (("_p_stored_profit",), lambda: F.sum("_p_stored_profit")),
    "avg_discount": (("_p_disc_sum", "_p_disc_n"), lambda: F.sum("_p_disc_sum") / F.sum("_p_disc_n")),
    "receipts": ((), lambda: F.countDistinct("sale_id")),
    "buyers": ((), lambda: F.countDistinct("customer_id")),
}


def _bases(names: Sequence[str]) -> list[str]:
    out: list[str] = []
    for n in names:
        for base in DERIVED.get(n, (n,)):
            if base not in BASE_AGGREGATES:
                raise ValueError(f"unknown measure {n!r}; known: {', '.join(MEASURES)}")
            if base not in out:
                out.append(base)
    return out


def measures_by(
    star,
    measures: Sequence[str] = tuple(REVENUE_MEASURE_NAMES),
    by: Sequence[str] = ("stores.region", "calendar_days.year"),
    where: dict[str, object] | None = None,
) -> DataFrame:
    """Evaluate measures by dimension attributes under equality filters.

    ``by`` and the keys of ``where`` name attributes as ``table.column``
    (``sale_facts.column`` for the fact itself); a filter value may be a
    list, meaning any of them.

    Lines are first reduced to partial sums at the grain of the keys the
    named dimensions join on (plus the fact columns named, and the sale or
    customer id when receipts or buyers are asked for). Only those rows
    meet the dimensions, so a dimension join sees one row per key
    combination however many lines stand behind it. Filters on the fact
    reach its scan; filters on a dimension apply after its join.
    """
    where = dict(where or {})
    names = list(by) + list(where)
    tables: list[str] = []
    fact_cols: list[str] = []
    for n in names:
        table, _, column = n.partition(".")
        if not column:
            raise ValueError(f"attribute {n!r} must be table.column")
        if table == "sale_facts":
            fact_cols.append(column)
        elif table in DIMENSION_KEYS:
            if table not in tables:
                tables.append(table)
        else:
            raise ValueError(f"unknown table {table!r}")
    bases = _bases(measures)
    grain = [DIMENSION_KEYS[t] for t in tables] + fact_cols
    if "receipts" in bases:
        grain.append("sale_id")
    if "buyers" in bases:
        grain.append("customer_id")
    grain = list(dict.fromkeys(grain))

    lines = line_measure_columns(star.sale_facts)
    for n, value in where.items():
        if n.startswith("sale_facts."):
            values = value if isinstance(value, (list, tuple, set)) else [value]
            lines = lines.where(F.col(n.partition(".")[2]).isin(list(values)))
    partials = list(dict.fromkeys(p for b in bases for p in ROLLUPS[b][0]))
    reduced = lines.groupBy(*grain).agg(*[PARTIALS[p]().alias(p) for p in partials]) if grain else lines.agg(
        *[PARTIALS[p]().alias(p) for p in partials]
    )
    for table in tables:
        key = DIMENSION_KEYS[table]
        dim = star.table(table)
        dim_key = "cal_date" if table == "calendar_days" else key
        wanted = {n.partition(".")[2] for n in names if n.startswith(table + ".")}
        cols = [F.col(dim_key).alias(key)] + [F.col(c).alias(f"{table}.{c}") for c in sorted(wanted) if c != dim_key]
        if key in wanted and table != "calendar_days":
            cols.append(F.col(dim_key).alias(f"{table}.{key}"))
        reduced = reduced.join(dim.select(*cols), key, "left")
    for n, value in where.items():
        if not n.startswith("sale_facts."):
            values = value if isinstance(value, (list, tuple, set)) else [value]
            reduced = reduced.where(F.col(f"`{n}`").isin(list(values)))
    group_cols = [
        (F.col(n.partition(".")[2]) if n.startswith("sale_facts.") else F.col(f"`{n}`")).alias(n.replace(".", "_"))
        for n in by
    ]
    rolled = reduced.groupBy(*group_cols).agg(*[ROLLUPS[b][1]().alias(f"_m_{b}") for b in bases])
    keys = [c for c in rolled.columns if not c.startswith("_m_")]
    return rolled.select(*keys, *[v.alias(k) for k, v in _finish(list(measures)).items()])


def revenue_by_region(sales: DataFrame, stores: DataFrame) -> DataFrame:
    """Net revenue, profit, lines and revenue share per store region."""
    per_store = sales.groupBy("store_id").agg(
        decimal_sum("net_revenue").alias("_net"),
        decimal_sum("gross_profit").alias("_profit"),
        F.count(F.lit(1)).alias("_lines"),
    )
    joined = per_store.join(checked_broadcast(stores.select("store_id", "region")), "store_id", "left")
    per_region = joined.groupBy("region").agg(
        F.sum("_net").alias("_net"), F.sum("_profit").alias("_profit"), F.sum("_lines").alias("line_count")
    )
    total = F.sum("_net").over(Window.partitionBy(F.lit(0)))
    return per_region.select(
        "region",
        F.col("_net").cast("double").alias("net_revenue"),
        F.col("_profit").cast("double").alias("gross_profit"),
        F.col("line_count").cast("bigint"),
        safe_div("_net", total).alias("share"),
    )


REVENUE_BY_REGION_SQL = """
SELECT st.region, CAST(COALESCE(SUM(s.net_revenue), 0) AS DOUBLE) AS net_revenue,
       CAST(COALESCE(SUM(s.gross_profit), 0) AS DOUBLE) AS gross_profit, CAST(COUNT(*) AS BIGINT) AS line_count,
       CAST(COALESCE(SUM(s.net_revenue), 0) AS DOUBLE) / CAST(SUM(SUM(s.net_revenue)) OVER () AS DOUBLE) AS share
FROM sale_facts s LEFT JOIN stores st ON s.store_id = st.store_id
GROUP BY st.region
"""


def seller_target_attainment(sales: DataFrame, sellers: DataFrame) -> DataFrame:
    """Per seller and month with lines: gross against the monthly target,
    attainment ratio and status label."""
    per = sales.where(F.col("seller_id").isNotNull()).groupBy(
        "seller_id", F.year("sale_date").cast("int").alias("year"), F.month("sale_date").cast("int").alias("month")
    ).agg(decimal_sum(line_gross()).alias("_gross"))
    targets = sellers.select("seller_id", F.coalesce("monthly_target", F.lit(0)).alias("_target"))
    joined = per.join(targets, "seller_id", "inner")
    attainment = safe_div("_gross", "_target")
    return joined.select(
        "seller_id",
        "year",
        "month",
        F.col("_gross").cast("double").alias("gross_revenue"),
        F.col("_target").cast("double").alias("monthly_target"),
        attainment.alias("attainment"),
    ).withColumn("target_status", target_status("attainment"))


SELLER_TARGET_ATTAINMENT_SQL = """
WITH p AS (SELECT seller_id, CAST(year(sale_date) AS INTEGER) AS year, CAST(month(sale_date) AS INTEGER) AS month,
                  SUM(quantity * unit_price) AS gross FROM sale_facts WHERE seller_id IS NOT NULL GROUP BY 1, 2, 3),
j AS (SELECT p.*, COALESCE(se.monthly_target, 0) AS target FROM p JOIN sellers se ON p.seller_id = se.seller_id),
a AS (SELECT *, CASE WHEN target = 0 THEN 0.0 ELSE CAST(gross AS DOUBLE) / CAST(target AS DOUBLE) END AS att FROM j)
SELECT seller_id, year, month, CAST(gross AS DOUBLE) AS gross_revenue, CAST(target AS DOUBLE) AS monthly_target,
       att AS attainment,
       CASE WHEN att >= 1 THEN '✅ Meta Atingida' WHEN att >= 0.9 THEN '⚠️ Próximo da Meta' ELSE '❌ Abaixo da Meta' END
         AS target_status
FROM a
"""


def target_status_summary(attainment: DataFrame) -> DataFrame:
    """Per month: sellers who met, nearly met or missed target, total target and gross."""
    a = F.col("attainment")
    return attainment.groupBy("year", "month").agg(
        F.count(F.when(a >= 1, 1)).alias("met"),
        F.count(F.when((a >= 0.9) & (a < 1), 1)).alias("near"),
        F.count(F.when(a < 0.9, 1)).alias("below"),
        F.sum("monthly_target").alias("total_target"),
        F.sum("gross_revenue").alias("gross_revenue"),
    )


TARGET_STATUS_SUMMARY_SQL = (
    "SELECT year, month, CAST(COUNT(*) FILTER (WHERE attainment >= 1) AS BIGINT) AS met, "
    "CAST(COUNT(*) FILTER (WHERE attainment >= 0.9 AND attainment < 1) AS BIGINT) AS near, "
    "CAST(COUNT(*) FILTER (WHERE attainment < 0.9) AS BIGINT) AS below, "
    "SUM(monthly_target) AS total_target, SUM(gross_revenue) AS gross_revenue FROM ("
    + SELLER_TARGET_ATTAINMENT_SQL
    + ") GROUP BY year, month"
)


def seller_leaderboard(sales: DataFrame, sellers: DataFrame) -> DataFrame:
    """Per home store and month, sellers ranked by attainment (ties by gross, then id)."""
    att = seller_target_attainment(sales, sellers).join(sellers.select("seller_id", "store_id"), "seller_id")
    w = Window.partitionBy("store_id", "year", "month").orderBy(
        F.desc("attainment"), F.desc("gross_revenue"), F.asc("seller_id")
    )
    return att.select(
        "store_id", "seller_id", "year", "month", "attainment", F.row_number().over(w).cast("int").alias("position")
    )


SELLER_LEADERBOARD_SQL = (
    "SELECT se.store_id, a.seller_id, a.year, a.month, a.attainment, CAST(ROW_NUMBER() OVER ("
    "PARTITION BY se.store_id, a.year, a.month ORDER BY a.attainment DESC, a.gross_revenue DESC, a.seller_id) AS INTEGER) "
    "AS position FROM (" + SELLER_TARGET_ATTAINMENT_SQL + ") a JOIN sellers se ON a.seller_id = se.seller_id"
)


def inventory_turnover(sales: DataFrame, stock_snapshots: DataFrame, stores: DataFrame) -> DataFrame:
    """Per store and sale year: cost of goods sold over the store's mean stock
    value (all snapshot dates), and the days of stock that implies."""
    cost = _zero_if_null("unit_cost", "decimal(14,4)")
    sold = sales.groupBy("store_id", F.year("sale_date").cast("int").alias("year")).agg(
        decimal_sum(F.col("quantity") * cost).alias("_cost")
    )
    stock = stock_snapshots.groupBy("store_id").agg(F.avg("stock_value").alias("_mean_stock"))
    joined = sold.join(stores.select("store_id"), "store_id", "inner").join(stock, "store_id", "left")
    turnover = safe_div("_cost", "_mean_stock")
    return joined.select(
        "store_id",
        "year",
        F.col("_cost").cast("double").alias("cost_sold"),
        F.col("_mean_stock").cast("double").alias("mean_stock"),
        turnover.alias("turnover"),
    ).withColumn("stock_days", safe_div(F.lit(365.0), F.col("turnover")))


INVENTORY_TURNOVER_SQL = """
WITH c AS (SELECT store_id, CAST(year(sale_date) AS INTEGER) AS year, SUM(quantity * COALESCE(unit_cost, 0)) AS cost
           FROM sale_facts GROUP BY 1, 2),
m AS (SELECT store_id, AVG(stock_value) AS ms FROM stock_snapshots GROUP BY 1),
j AS (SELECT c.store_id, c.year, c.cost, m.ms FROM c JOIN stores st ON c.store_id = st.store_id
      LEFT JOIN m ON c.store_id = m.store_id),
t AS (SELECT *, CASE WHEN ms IS NULL OR ms = 0 THEN 0.0 ELSE CAST(cost AS DOUBLE) / CAST(ms AS DOUBLE) END AS turnover FROM j)
SELECT store_id, year, CAST(cost AS DOUBLE) AS cost_sold, CAST(ms AS DOUBLE) AS mean_stock, turnover,
       CASE WHEN turnover = 0 THEN 0.0 ELSE 365.0 / turnover END AS stock_days
FROM t
"""


def seller_mix(sales: DataFrame, sellers: DataFrame, products: DataFrame) -> DataFrame:
    """Per seller, sale month and merged category: stored net revenue, with the
    seller's whole-month revenue and, of what the home store sold that month,
    the share that the seller sold there.

    Lines without a seller or with an unknown seller are left out; unknown
    products and null categories fall under category null. The home store's
    month counts every line sold at that store, by any seller.
    """
    y = F.year("sale_date").cast("int").alias("year")
    m = F.month("sale_date").cast("int").alias("month")
    cats = with_merged_category(products.select("product_id", "category"))
    homes = sellers.select("seller_id", F.col("store_id").alias("home_store_id"))
    # Lines hardly shrink when summed by seller and product, so they are dealt by product and summed by category.
    sold = sales.where(F.col("seller_id").isNotNull()).select("seller_id", "product_id", "store_id", y, m, "net_revenue")
    by_cat = (
        sold.repartition(parts_for(sales), "product_id")
        .join(cats, "product_id", "left")
        .join(homes, "seller_id", "inner")
        .groupBy("seller_id", "home_store_id", "year", "month", "category")
        .agg(
            decimal_sum("net_revenue").alias("_net"),
            F.sum(F.when(F.col("store_id") == F.col("home_store_id"), F.coalesce("net_revenue", F.lit(0)))).alias("_home_net"),
        )
    )
    month = Window.partitionBy("seller_id", "year", "month")
    store_month = sales.groupBy(F.col("store_id").alias("home_store_id"), y, m).agg(
        decimal_sum("net_revenue").alias("_store_net")
    )
    out = by_cat.withColumns({"_seller_net": F.sum("_net").over(month), "_seller_home": F.sum("_home_net").over(month)}).join(store_month, ["home_store_id", "year", "month"], "left")
    return out.select(
        "seller_id",
        "year",
        "month",
        "category",
        F.col("_net").cast("double").alias("net_revenue"),
        F.col("_seller_net").cast("double").alias("seller_month_revenue"),
        safe_div("_seller_home", "_store_net").alias("share_of_home_store"),
    )


SELLER_MIX_SQL = """
WITH l AS (
  SELECT s.seller_id, se.store_id AS home, CAST(year(s.sale_date) AS INTEGER) AS year,
         CAST(month(s.sale_date) AS INTEGER) AS month, lower(trim(nfc_normalize(p.category))) AS category, s.net_revenue,
         CASE WHEN s.store_id = se.store_id THEN s.net_revenue END AS at_home
  FROM sale_facts s JOIN sellers se ON s.seller_id = se.seller_id LEFT JOIN products p ON s.product_id = p.product_id
), c AS (SELECT seller_id, home, year, month, category, COALESCE(SUM(net_revenue), 0) AS net, COALESCE(SUM(at_home), 0) AS at_home FROM l GROUP BY 1, 2, 3, 4, 5),
st AS (SELECT store_id, CAST(year(sale_date) AS INTEGER) AS year, CAST(month(sale_date) AS INTEGER) AS month,
              COALESCE(SUM(net_revenue), 0) AS net FROM sale_facts GROUP BY 1, 2, 3)
SELECT c.seller_id, c.year, c.month, c.category, CAST(c.net AS DOUBLE) AS net_revenue,
       CAST(SUM(c.net) OVER (PARTITION BY c.seller_id, c.year, c.month) AS DOUBLE) AS seller_month_revenue,
       CASE WHEN COALESCE(st.net, 0) = 0 THEN 0.0
            ELSE CAST(SUM(c.at_home) OVER (PARTITION BY c.seller_id, c.year, c.month) AS DOUBLE) / CAST(st.net AS DOUBLE) END
         AS share_of_home_store
FROM c LEFT JOIN st ON st.store_id = c.home AND st.year = c.year AND st.month = c.month
"""
