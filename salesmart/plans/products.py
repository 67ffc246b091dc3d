"""Product analyses: totals, top sellers, categories, ABC classes, name
ranking and the product scorecard, plus category revenue and growth.

Lines are reduced to one row per product before any join with the
catalog, and every global ordering (ABC running share, name rank) runs on
range partitions through ``salesmart.operators.ordered`` rather than in a
single task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.functions.expr import decimal_sum, line_gross, round2, safe_div, with_merged_category
from salesmart.functions.labels import OTHERS, abc_class, abc_curve_label
from salesmart.functions.params import check_limit, parse_date
from salesmart.operators.materialize import materialize
from salesmart.operators.ordered import cumulative_at_least, dense_positions, running_totals

DEFAULT_AS_OF = dt.date(2025, 1, 1)


def product_totals(sales: DataFrame) -> DataFrame:
    """Per product_id of the fact: exact net revenue (decimal) and units."""
    return sales.groupBy("product_id").agg(
        decimal_sum("net_revenue").alias("_net"),
        F.coalesce(F.sum(F.col("quantity").cast("bigint")), F.lit(0)).cast("bigint").alias("quantity"),
    )


def top_products(sales: DataFrame, products: DataFrame, limit: int = 10, category: str | None = None) -> DataFrame:
    """Best sellers by net revenue with name and category; unknown products drop.

    A category filter matches the stored spelling exactly and applies before
    the limit. Ties break by product_id.
    """
    n = check_limit(limit)
    catalog = products.select("product_id", "product_name", "category")
    if category:
        catalog = catalog.where(F.col("category") == F.lit(category))
    joined = product_totals(sales).join(catalog, "product_id", "inner")
    return (
        joined.select(
            "product_id", "product_name", "category", F.col("_net").cast("double").alias("net_revenue"), "quantity"
        )
        .orderBy(F.desc("net_revenue"), F.asc("product_id"))
        .limit(n)
    )


TOP_PRODUCTS_SQL = """
SELECT t.product_id, p.product_name, p.category, CAST(t.net AS DOUBLE) AS net_revenue, CAST(t.qty AS BIGINT) AS quantity
FROM (SELECT product_id, COALESCE(SUM(net_revenue), 0) AS net, COALESCE(SUM(quantity), 0) AS qty
      FROM sale_facts GROUP BY product_id) t
JOIN products p ON p.product_id = t.product_id
ORDER BY net_revenue DESC, t.product_id ASC
LIMIT 10
"""


def categories(products: DataFrame) -> DataFrame:
    """Distinct non-null categories as stored, in code point order."""
    return (
        products.select("category").where(F.col("category").isNotNull()).distinct()
        .orderBy(F.col("category").cast("binary"))
    )


CATEGORIES_SQL = """
SELECT DISTINCT category FROM products WHERE category IS NOT NULL ORDER BY category COLLATE "binary"
"""


def abc_products(sales: DataFrame) -> DataFrame:
    """ABC mart: products by net revenue descending (ties by id) with rank,
    running revenue, running share (percent, two decimals) and class."""
    return _abc_of_totals(materialize(product_totals(sales)))


def _abc_of_totals(totals: DataFrame) -> DataFrame:
    grand = totals.agg(decimal_sum("_net").alias("_all"))
    total_value = grand.first()["_all"]
    ordered = running_totals(
        totals,
        [F.col("_net").desc(), F.col("product_id").asc()],
        {"_cum": F.col("_net")},
        position="rank",
    )
    pct = round2(F.col("_cum") * F.lit(100) / F.lit(total_value)) if total_value else F.lit(0.0)
    return ordered.select(
        "product_id",
        F.col("_net").cast("double").alias("net_revenue"),
        "quantity",
        "rank",
        F.col("_cum").cast("double").alias("cumulative_revenue"),
        pct.alias("cumulative_pct"),
    ).withColumn("abc_class", abc_class("cumulative_pct"))


ABC_PRODUCTS_SQL = """
WITH t AS (SELECT product_id, COALESCE(SUM(net_revenue), 0) AS net, COALESCE(SUM(quantity), 0) AS qty
           FROM sale_facts GROUP BY product_id),
c AS (SELECT *, ROW_NUMBER() OVER (ORDER BY net DESC, product_id) AS rk,
             SUM(net) OVER (ORDER BY net DESC, product_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum,
             SUM(net) OVER () AS total
      FROM t)
SELECT product_id, CAST(net AS DOUBLE) AS net_revenue, CAST(qty AS BIGINT) AS quantity, CAST(rk AS BIGINT) AS rank,
       CAST(cum AS DOUBLE) AS cumulative_revenue,
       round_even(CAST(cum AS DECIMAL(38, 6)) * 100 / total, 2) AS cumulative_pct,
       CASE WHEN round_even(CAST(cum AS DECIMAL(38, 6)) * 100 / total, 2) <= 80 THEN 'A'
            WHEN round_even(CAST(cum AS DECIMAL(38, 6)) * 100 / total, 2) <= 95 THEN 'B' ELSE 'C' END AS abc_class
FROM c
"""


def abc_class_counts(abc: DataFrame) -> DataFrame:
    return abc.groupBy("abc_class").agg(F.count(F.lit(1)).alias("product_count"))


ABC_CLASS_COUNTS_SQL = (
    "SELECT abc_class, CAST(COUNT(*) AS BIGINT) AS product_count FROM (" + ABC_PRODUCTS_SQL + ") GROUP BY abc_class"
)


def product_gross(sales: DataFrame) -> DataFrame:
    return sales.groupBy("product_id").agg(decimal_sum(line_gross()).alias("_gross"))


def abc_curve(sales: DataFrame) -> DataFrame:
    """Measure-style ABC: share of gross held by products at least as large
    (ties together), labelled A - 80%, B - 15% or C - 5%."""
    gross = materialize(product_gross(sales))
    total_value = gross.agg(decimal_sum("_gross").alias("t")).first()["t"]
    with_cum = cumulative_at_least(gross, "_gross", "_cum")
    share = (F.col("_cum").cast("double") / F.lit(float(total_value))) if total_value else F.lit(0.0)
    return with_cum.select(
        "product_id", F.col("_gross").cast("double").alias("gross_revenue"), share.alias("cumulative_share")
    ).withColumn("abc_label", abc_curve_label("cumulative_share"))


ABC_CURVE_SQL = """
WITH g AS (SELECT product_id, SUM(quantity * unit_price) AS gross FROM sale_facts GROUP BY product_id),
t AS (SELECT SUM(gross) AS total FROM g)
SELECT g.product_id, CAST(g.gross AS DOUBLE) AS gross_revenue,
       CASE WHEN t.total = 0 THEN 0.0 ELSE CAST((SELECT SUM(h.gross) FROM g h WHERE h.gross >= g.gross) AS DOUBLE) / CAST(t.total AS DOUBLE) END AS cumulative_share,
       CASE WHEN (CASE WHEN t.total = 0 THEN 0.0 ELSE CAST((SELECT SUM(h.gross) FROM g h WHERE h.gross >= g.gross) AS DOUBLE) / CAST(t.total AS DOUBLE) END) <= 0.80 THEN 'A - 80%'
            WHEN (CASE WHEN t.total = 0 THEN 0.0 ELSE CAST((SELECT SUM(h.gross) FROM g h WHERE h.gross >= g.gross) AS DOUBLE) / CAST(t.total AS DOUBLE) END) <= 0.95 THEN 'B - 15%'
            ELSE 'C - 5%' END AS abc_label
FROM g, t
"""


def name_gross(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Gross revenue per stored product name; unknown products are left out."""
    return _gross_by_name(product_gross(sales), products)


def _gross_by_name(gross: DataFrame, products: DataFrame) -> DataFrame:
    joined = gross.join(products.select("product_id", "product_name"), "product_id", "inner")
    return joined.groupBy("product_name").agg(F.sum("_gross").alias("_gross"))


def product_name_rank(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Dense rank of product names by gross revenue, descending."""
    return _ranked_names(name_gross(sales, products))


def _ranked_names(names: DataFrame) -> DataFrame:
    ranked = dense_positions(materialize(names), "_gross", "product_rank")
    return ranked.select(
        "product_name", F.col("_gross").cast("double").alias("gross_revenue"), F.col("product_rank").cast("bigint")
    )


PRODUCT_NAME_RANK_SQL = """
WITH n AS (SELECT p.product_name, SUM(s.quantity * s.unit_price) AS gross
           FROM sale_facts s JOIN products p ON s.product_id = p.product_id GROUP BY p.product_name)
SELECT product_name, CAST(gross AS DOUBLE) AS gross_revenue,
       CAST(DENSE_RANK() OVER (ORDER BY gross DESC) AS BIGINT) AS product_rank
FROM n
"""


def top_ten_or_other(sales: DataFrame, products: DataFrame, top: int = 10) -> DataFrame:
    """Gross revenue of the names ranked within ``top``, every other name pooled as Outros."""
    ranked = product_name_rank(sales, products)
    label = F.when(F.col("product_rank") <= top, F.col("product_name")).otherwise(F.lit(OTHERS))
    return ranked.groupBy(label.alias("label")).agg(
        F.sum("gross_revenue").alias("gross_revenue"), F.count(F.lit(1)).alias("name_count")
    )


TOP_TEN_OR_OTHER_SQL = (
    "SELECT CASE WHEN product_rank <= 10 THEN product_name ELSE 'Outros' END AS label, "
    "SUM(gross_revenue) AS gross_revenue, CAST(COUNT(*) AS BIGINT) AS name_count FROM ("
    + PRODUCT_NAME_RANK_SQL
    + ") GROUP BY 1"
)


def merged_category_of_lines(sales: DataFrame, products: DataFrame, keys: list) -> DataFrame:
    """Lines grouped by ``keys`` and product, then labelled with the merged
    category of the product (null for unknown products and null categories)."""
    per_product = sales.groupBy(*keys, "product_id").agg(
        decimal_sum("net_revenue").alias("_net"), decimal_sum("gross_profit").alias("_profit")
    )
    cats = with_merged_category(products.select("product_id", "category"))
    return per_product.join(cats, "product_id", "left")


def revenue_by_category(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Net revenue, profit and share per merged category spelling."""
    lines = merged_category_of_lines(sales, products, [])
    per_cat = lines.groupBy("category").agg(F.sum("_net").alias("_net"), F.sum("_profit").alias("_profit"))
    total = F.sum("_net").over(Window.partitionBy(F.lit(0)))
    return per_cat.select(
        "category",
        F.col("_net").cast("double").alias("net_revenue"),
        F.col("_profit").cast("double").alias("gross_profit"),
        safe_div("_net", total).alias("share"),
    )


def category_growth(sales: DataFrame, products: DataFrame, calendar_days: DataFrame) -> DataFrame:
    """Net revenue per merged category and calendar year, with growth over the previous year."""
    y = F.year("sale_date").cast("int").alias("year")
    lines = merged_category_of_lines(sales, products, [y])
    per = lines.groupBy("category", "year").agg(F.sum("_net").alias("_net"))
    # The calendar spans a handful of years; each category is spread over them.
    years = sorted(r[0] for r in calendar_days.select(F.col("year").cast("int")).distinct().collect())
    cats = per.select("category").distinct()
    grid = cats.withColumn("year", F.explode(F.array(*[F.lit(y) for y in years])))
    full = _null_safe_left(grid, per, "_net").withColumn("_net", F.coalesce("_net", F.lit(0)))
    prev = full.select("category", (F.col("year") + 1).alias("year"), F.col("_net").alias("_prev"))
    out = _null_safe_left(full, prev, "_prev")
    previous = F.coalesce(F.col("_prev"), F.lit(0))
    return out.select(
        "category",
        "year",
        F.col("_net").cast("double").alias("net_revenue"),
        previous.cast("double").alias("previous_net"),
        F.when(previous == 0, F.lit(None).cast("double"))
        .otherwise((F.col("_net") - previous).cast("double") / previous.cast("double"))
        .alias("growth"),
    )


def _null_safe_left(left: DataFrame, right: DataFrame, value: str) -> DataFrame:
    """Left join on (category, year) where a null category matches a null category."""
    r = right.select(F.col("category").alias("_rc"), F.col("year").alias("_ry"), value)
    cond = left["category"].eqNullSafe(r["_rc"]) & (left["year"] == r["_ry"])
    return left.join(r, cond, "left").drop("_rc", "_ry")


def product_scorecard(
    sales: DataFrame, products: DataFrame, stock_snapshots: DataFrame, as_of=DEFAULT_AS_OF
) -> DataFrame:
    """One row per catalog product: sales, ABC class, name rank, latest stock and
    days since the last sale. The fact is read once, into one row per product."""
    day = parse_date(as_of, "as_of", required=True)
    sold_products = materialize(
        sales.groupBy("product_id").agg(
            decimal_sum("net_revenue").alias("_net"),
            F.coalesce(F.sum(F.col("quantity").cast("bigint")), F.lit(0)).alias("quantity"),
            decimal_sum(line_gross()).alias("_gross"),
            F.max("sale_date").alias("last_sale_date"),
        )
    )
    last_sale = sold_products.select("product_id", "last_sale_date")
    abc = _abc_of_totals(sold_products.select("product_id", "_net", "quantity")).select("product_id", "net_revenue", "quantity", "abc_class")
    ranks = _ranked_names(_gross_by_name(sold_products.select("product_id", "_gross"), products)).select("product_name", "product_rank")
    latest = stock_snapshots.groupBy("product_id").agg(F.max("snapshot_date").alias("_last_snap"))
    stock = (
        stock_snapshots.join(latest, "product_id")
        .where(F.col("snapshot_date") == F.col("_last_snap"))
        .groupBy("product_id")
        .agg(F.sum(F.col("stock_qty").cast("bigint")).alias("last_stock_qty"))
    )
    base = products.select("product_id", "product_name")
    out = (
        base.join(abc, "product_id", "left")
        .join(last_sale, "product_id", "left")
        .join(ranks, "product_name", "left")
        .join(stock, "product_id", "left")
    )
    sold = F.col("last_sale_date").isNotNull()
    return out.select(
        "product_id",
        "product_name",
        F.coalesce("net_revenue", F.lit(0.0)).alias("net_revenue"),
        F.coalesce("quantity", F.lit(0)).cast("bigint").alias("quantity"),
        "abc_class",
        F.when(sold, F.col("product_rank")).cast("bigint").alias("product_rank"),
        "last_sale_date",
        F.datediff(F.lit(day), F.col("last_sale_date")).cast("int").alias("days_since_sale"),
        "last_stock_qty",
    )


REVENUE_BY_CATEGORY_SQL = """
WITH l AS (
  SELECT lower(trim(nfc_normalize(p.category))) AS category, s.net_revenue, s.gross_profit
  FROM sale_facts s LEFT JOIN products p ON s.product_id = p.product_id
)
SELECT category, CAST(COALESCE(SUM(net_revenue), 0) AS DOUBLE) AS net_revenue,
       CAST(COALESCE(SUM(gross_profit), 0) AS DOUBLE) AS gross_profit,
       CAST(COALESCE(SUM(net_revenue), 0) AS DOUBLE) / CAST(SUM(SUM(net_revenue)) OVER () AS DOUBLE) AS share
FROM l GROUP BY category
"""

CATEGORY_GROWTH_SQL = """
WITH l AS (
  SELECT lower(trim(nfc_normalize(p.category))) AS category, CAST(year(s.sale_date) AS INTEGER) AS year, s.net_revenue
  FROM sale_facts s LEFT JOIN products p ON s.product_id = p.product_id
), per AS (SELECT category, year, COALESCE(SUM(net_revenue), 0) AS net FROM l GROUP BY 1, 2),
years AS (SELECT DISTINCT year FROM calendar_days),
grid AS (SELECT c.category, y.year FROM (SELECT DISTINCT category FROM per) c, years y),
full_ AS (SELECT g.category, g.year, COALESCE(per.net, 0) AS net FROM grid g
          LEFT JOIN per ON per.category IS NOT DISTINCT FROM g.category AND per.year = g.year)
SELECT a.category, a.year, CAST(a.net AS DOUBLE) AS net_revenue, CAST(COALESCE(b.net, 0) AS DOUBLE) AS previous_net,
       CASE WHEN COALESCE(b.net, 0) = 0 THEN NULL ELSE CAST(a.net - b.net AS DOUBLE) / CAST(b.net AS DOUBLE) END AS growth
FROM full_ a LEFT JOIN full_ b ON b.category IS NOT DISTINCT FROM a.category AND b.year = a.year - 1
"""

PRODUCT_SCORECARD_SQL = """
WITH t AS (SELECT product_id, COALESCE(SUM(net_revenue), 0) AS net, COALESCE(SUM(quantity), 0) AS qty,
                  MAX(sale_date) AS last_sale FROM sale_facts GROUP BY product_id),
c AS (SELECT *, SUM(net) OVER (ORDER BY net DESC, product_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum,
             SUM(net) OVER () AS total FROM t),
abc AS (SELECT product_id, CASE WHEN round_even(CAST(cum AS DECIMAL(38, 6)) * 100 / total, 2) <= 80 THEN 'A'
            WHEN round_even(CAST(cum AS DECIMAL(38, 6)) * 100 / total, 2) <= 95 THEN 'B' ELSE 'C' END AS abc_class FROM c),
n AS (SELECT p.product_name, SUM(s.quantity * s.unit_price) AS gross
      FROM sale_facts s JOIN products p ON s.product_id = p.product_id GROUP BY p.product_name),
r AS (SELECT product_name, DENSE_RANK() OVER (ORDER BY gross DESC) AS rk FROM n),
ls AS (SELECT product_id, MAX(snapshot_date) AS d FROM stock_snapshots GROUP BY 1),
st AS (SELECT s.product_id, SUM(s.stock_qty) AS q FROM stock_snapshots s JOIN ls ON s.product_id = ls.product_id AND s.snapshot_date = ls.d GROUP BY 1)
SELECT p.product_id, p.product_name, CAST(COALESCE(t.net, 0) AS DOUBLE) AS net_revenue,
       CAST(COALESCE(t.qty, 0) AS BIGINT) AS quantity, abc.abc_class,
       CAST(CASE WHEN t.last_sale IS NOT NULL THEN r.rk END AS BIGINT) AS product_rank,
       t.last_sale AS last_sale_date,
       CAST(date_diff('day', t.last_sale, DATE '2025-01-01') AS INTEGER) AS days_since_sale,
       CAST(st.q AS BIGINT) AS last_stock_qty
FROM products p LEFT JOIN t ON p.product_id = t.product_id
LEFT JOIN abc ON p.product_id = abc.product_id
LEFT JOIN r ON p.product_name = r.product_name
LEFT JOIN st ON p.product_id = st.product_id
"""


def returns_report(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Per sale month and merged category: return lines (negative quantity),
    returned units, their stored net revenue and the share of the month's lines."""
    y = F.year("sale_date").cast("int").alias("year")
    m = F.month("sale_date").cast("int").alias("month")
    is_return = F.col("quantity") < 0
    per_product = sales.groupBy(y, m, "product_id").agg(
        F.count(F.lit(1)).alias("_lines"),
        F.count(F.when(is_return, 1)).alias("_return_lines"),
        F.coalesce(F.sum(F.when(is_return, -F.col("quantity").cast("bigint"))), F.lit(0)).alias("_units"),
        decimal_sum(F.when(is_return, F.col("net_revenue"))).alias("_value"),
    )
    cats = with_merged_category(products.select("product_id", "category"))
    per_cat = per_product.join(cats, "product_id", "left").groupBy("year", "month", "category").agg(
        F.sum("_lines").alias("lines"),
        F.sum("_return_lines").alias("return_lines"),
        F.sum("_units").alias("returned_units"),
        F.sum("_value").alias("_value"),
    )
    return per_cat.select(
        "year",
        "month",
        "category",
        F.col("lines").cast("bigint"),
        F.col("return_lines").cast("bigint"),
        F.col("returned_units").cast("bigint"),
        F.col("_value").cast("double").alias("returned_revenue"),
        (F.col("return_lines") / F.col("lines")).alias("return_share"),
    )


RETURNS_REPORT_SQL = """
WITH l AS (
  SELECT CAST(year(s.sale_date) AS INTEGER) AS year, CAST(month(s.sale_date) AS INTEGER) AS month,
         lower(trim(nfc_normalize(p.category))) AS category, s.quantity, s.net_revenue
  FROM sale_facts s LEFT JOIN products p ON s.product_id = p.product_id
)
SELECT year, month, category, CAST(COUNT(*) AS BIGINT) AS lines,
       CAST(COUNT(*) FILTER (WHERE quantity < 0) AS BIGINT) AS return_lines,
       CAST(COALESCE(SUM(-quantity) FILTER (WHERE quantity < 0), 0) AS BIGINT) AS returned_units,
       CAST(COALESCE(SUM(net_revenue) FILTER (WHERE quantity < 0), 0) AS DOUBLE) AS returned_revenue,
       COUNT(*) FILTER (WHERE quantity < 0) / COUNT(*) AS return_share
FROM l GROUP BY year, month, category
"""


def price_realization(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Per merged category and year: lines sold away from the list price, their
    share, and charged over listed value (quantity-weighted).

    Lines are first reduced to one row per (product, year, unit price), so the
    join to the catalog sees a few rows per product. Lines of unknown products
    have no list price and are left out.
    """
    y = F.year("sale_date").cast("int").alias("year")
    per_price = sales.groupBy("product_id", y, "unit_price").agg(
        F.count(F.lit(1)).alias("_lines"), F.sum(F.col("quantity").cast("bigint")).alias("_qty")
    )
    listed = with_merged_category(products.select("product_id", "category", "list_price"))
    joined = per_price.join(listed, "product_id", "inner")
    off = F.col("unit_price") != F.col("list_price")
    out = joined.groupBy("category", "year").agg(
        F.sum("_lines").alias("lines"),
        F.sum(F.when(off, F.col("_lines")).otherwise(F.lit(0))).alias("off_list_lines"),
        F.sum(F.col("_qty") * F.col("unit_price")).alias("_charged"),
        F.sum(F.col("_qty") * F.col("list_price")).alias("_listed"),
    )
    return out.select(
        "category",
        "year",
        F.col("lines").cast("bigint"),
        F.col("off_list_lines").cast("bigint"),
        (F.col("off_list_lines") / F.col("lines")).alias("off_list_share"),
        safe_div("_charged", "_listed").alias("realised_over_list"),
    )


PRICE_REALIZATION_SQL = """
WITH l AS (
  SELECT lower(trim(nfc_normalize(p.category))) AS category, CAST(year(s.sale_date) AS INTEGER) AS year,
         s.quantity, s.unit_price, p.list_price
  FROM sale_facts s JOIN products p ON s.product_id = p.product_id
)
SELECT category, year, CAST(COUNT(*) AS BIGINT) AS lines,
       CAST(COUNT(*) FILTER (WHERE unit_price <> list_price) AS BIGINT) AS off_list_lines,
       COUNT(*) FILTER (WHERE unit_price <> list_price) / COUNT(*) AS off_list_share,
       CASE WHEN SUM(quantity * list_price) = 0 THEN 0.0
            ELSE CAST(SUM(quantity * unit_price) AS DOUBLE) / CAST(SUM(quantity * list_price) AS DOUBLE) END
         AS realised_over_list
FROM l GROUP BY category, year
"""


def brand_mix(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Per brand and sale year: stored net revenue, its share of the year and
    growth over the brand's previous year (null without a previous base).

    Lines of unknown products and products without a brand form brand null.
    """
    y = F.year("sale_date").cast("int").alias("year")
    per_product = sales.groupBy("product_id", y).agg(decimal_sum("net_revenue").alias("_net"))
    brands = products.select("product_id", "brand")
    per_brand = per_product.join(brands, "product_id", "left").groupBy("brand", "year").agg(F.sum("_net").alias("_net"))
    year_total = F.sum("_net").over(Window.partitionBy("year"))
    prev = per_brand.select(F.col("brand").alias("_pb"), (F.col("year") + 1).alias("_py"), F.col("_net").alias("_prev"))
    joined = per_brand.join(prev, per_brand["brand"].eqNullSafe(prev["_pb"]) & (per_brand["year"] == prev["_py"]), "left")
    previous = F.coalesce(F.col("_prev"), F.lit(0))
    return joined.select(
        "brand",
        "year",
        F.col("_net").cast("double").alias("net_revenue"),
        safe_div("_net", year_total).alias("share"),
        F.when(previous == 0, F.lit(None).cast("double"))
        .otherwise((F.col("_net") - previous).cast("double") / previous.cast("double"))
        .alias("growth"),
    )


BRAND_MIX_SQL = """
WITH b AS (
  SELECT p.brand, CAST(year(s.sale_date) AS INTEGER) AS year, COALESCE(SUM(s.net_revenue), 0) AS net
  FROM sale_facts s LEFT JOIN products p ON s.product_id = p.product_id GROUP BY 1, 2
)
SELECT a.brand, a.year, CAST(a.net AS DOUBLE) AS net_revenue,
       CASE WHEN SUM(a.net) OVER (PARTITION BY a.year) = 0 THEN 0.0
            ELSE CAST(a.net AS DOUBLE) / CAST(SUM(a.net) OVER (PARTITION BY a.year) AS DOUBLE) END AS share,
       CASE WHEN COALESCE(p.net, 0) = 0 THEN NULL ELSE CAST(a.net - p.net AS DOUBLE) / CAST(p.net AS DOUBLE) END AS growth
FROM b a LEFT JOIN b p ON p.brand IS NOT DISTINCT FROM a.brand AND p.year = a.year - 1
"""


def stock_cover(sales: DataFrame, stock_snapshots: DataFrame, window_days: int = 90) -> DataFrame:
    """Per store and product at its latest snapshot: stock units, units sold in
    the ``window_days`` days up to the snapshot date, and days of stock at that
    pace (null when nothing sold).

    Repeated snapshot rows of one (date, store, product) count once: the row
    with the highest snapshot_id, the latest load.
    """
    latest = stock_snapshots.groupBy("store_id", "product_id").agg(
        F.max_by(F.struct("snapshot_date", "snapshot_id", "stock_qty"), F.struct("snapshot_date", "snapshot_id")).alias("_s")
    ).select("store_id", "product_id", F.col("_s.snapshot_date").alias("snapshot_date"),
             F.col("_s.stock_qty").cast("bigint").alias("stock_qty"))
    per_day = sales.groupBy("store_id", "product_id", "sale_date").agg(
        F.sum(F.col("quantity").cast("bigint")).alias("_units")
    )
    days = per_day.select(
        F.col("store_id").alias("_st"), F.col("product_id").alias("_pr"), "sale_date", "_units"
    )
    in_window = (
        (latest["store_id"] == days["_st"])
        & (latest["product_id"] == days["_pr"])
        & days["sale_date"].between(F.date_sub(latest["snapshot_date"], window_days - 1), latest["snapshot_date"])
    )
    sold = latest.join(days, in_window, "left")
    agg = sold.groupBy("store_id", "product_id", "snapshot_date", "stock_qty").agg(
        F.coalesce(F.sum("_units"), F.lit(0)).cast("bigint").alias("units_sold")
    )
    rate = F.col("units_sold") / F.lit(float(window_days))
    return agg.select(
        "store_id", "product_id", "snapshot_date", "stock_qty", "units_sold",
        F.when(F.col("units_sold") > 0, F.col("stock_qty") / rate).alias("days_of_stock"),
    )


STOCK_COVER_SQL = """
WITH l AS (
  SELECT store_id, product_id, arg_max(snapshot_date, (snapshot_date, snapshot_id)) AS d,
         CAST(arg_max(stock_qty, (snapshot_date, snapshot_id)) AS BIGINT) AS q
  FROM stock_snapshots GROUP BY 1, 2
)
SELECT l.store_id, l.product_id, l.d AS snapshot_date, l.q AS stock_qty,
       CAST(COALESCE((SELECT SUM(s.quantity) FROM sale_facts s WHERE s.store_id = l.store_id AND s.product_id = l.product_id
                      AND s.sale_date BETWEEN l.d - INTERVAL 89 DAY AND l.d), 0) AS BIGINT) AS units_sold,
       CASE WHEN COALESCE((SELECT SUM(s.quantity) FROM sale_facts s WHERE s.store_id = l.store_id AND s.product_id = l.product_id
                      AND s.sale_date BETWEEN l.d - INTERVAL 89 DAY AND l.d), 0) > 0
            THEN l.q / ((SELECT SUM(s.quantity) FROM sale_facts s WHERE s.store_id = l.store_id AND s.product_id = l.product_id
                      AND s.sale_date BETWEEN l.d - INTERVAL 89 DAY AND l.d) / 90.0) END AS days_of_stock
FROM l
"""
