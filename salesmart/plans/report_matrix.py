"""One report grid for measures of several facts, with true subtotals.

Each measure belongs to a fact: sale lines, stock or sellers' targets. A fact
is summed once, by those of the chosen attributes that it has, and the sums
meet as one row per cell. An attribute that a fact lacks doesn't narrow it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.functions.expr import decimal_sum, line_gross, month_start, safe_div, with_merged_category
from salesmart.operators.materialize import materialize
from salesmart.operators.small import checked_broadcast, parts_for
from salesmart.plans.breakdowns import ATTRIBUTE_KEYS
from salesmart.plans.customers import ACTIVE_STATUS
from salesmart.plans.periods import month_spine

#: The tables whose attributes each fact has, besides those of its store.
FACTS = {"lines": ("products", "sellers", "customers"), "stock": ("products",), "targets": ("sellers",)}


class _Grid:
    """The chosen attributes (``table.column``) and filters, applied to one fact after the other."""

    def __init__(self, star, by: Sequence[str], where: dict[str, object]) -> None:
        self.star, self.by = star, list(by)
        self.where = {n: list(v) if isinstance(v, (list, tuple, set)) else [v] for n, v in where.items()}
        for name in [*by, *where]:
            if name.partition(".")[0] not in ATTRIBUTE_KEYS or not name.partition(".")[2]:
                raise ValueError(f"attribute {name!r} must be a column of {', '.join(ATTRIBUTE_KEYS)}")

    def _named(self, fact: str) -> dict[str, list[str]]:
        """By table, the attributes that the fact has; always with its store's."""
        wanted: dict[str, list[str]] = {"stores": []}
        for name in dict.fromkeys([*self.by, *self.where]):
            table = name.partition(".")[0]
            if table in ("stores", *FACTS[fact]):
                wanted.setdefault(table, []).append(name)
        return wanted

    def keys(self, fact: str) -> list[str]:
        """What to sum the fact by once its products are named: the other tables' keys and the products' attributes."""
        named = self._named(fact)
        return [*(ATTRIBUTE_KEYS[table] for table in named if table != "products"), *(f"`{n}`" for n in self.by if n in named.get("products", ()))]

    def attributes(self, fact: str) -> list[str]:
        named = self._named(fact)
        return [n for n in self.by if n in named.get(n.partition(".")[0], ())]

    def named(self, fact: str, rows: DataFrame, *tables: str) -> DataFrame:
        """``rows`` that meet the filters on ``tables``, with the chosen attributes of these. Unknown stores are left out."""
        for table, names in self._named(fact).items():
            if table not in tables:
                continue
            key, named = ATTRIBUTE_KEYS[table], self.star.table(table)
            if "products.category" in names:
                named = with_merged_category(named)
            named = named.select(F.col(key).alias("_key"), *(F.col(n.partition(".")[2]).alias(n) for n in names))
            rows = rows.join(named, F.col(key) == F.col("_key"), "inner" if table == "stores" else "left").drop("_key")
            for name in names:
                if name in self.where:
                    rows = rows.where(F.col(f"`{name}`").isin(self.where[name]))
        return rows

    def cells(self, fact: str, rows: DataFrame) -> DataFrame:
        """``rows``, which have the fact's attributes, at every ``level`` of subtotal."""
        others = [c for c in rows.columns if c not in self.by and c not in self.where]  # keys and what was summed
        kept = [F.when(F.col("level") > self.by.index(n), F.col(f"`{n}`")).alias(n) for n in self.attributes(fact)]
        return rows.withColumn("level", F.explode(F.sequence(F.lit(0), F.lit(len(self.by))))).select("level", *kept, *others)


def _quoted(names: Sequence[str]) -> list[Column]:
    return [F.col(f"`{n}`") for n in names]


def report_matrix(star, by: Sequence[str] = ("stores.region", "products.category"), where: dict[str, object] | None = None) -> DataFrame:
    """Sales, customer, target, stock and growth measures per month for chosen attributes, with subtotals.

    ``by`` and the keys of ``where`` name attributes as ``table.column`` of
    stores, products, sellers or customers; a filter value may be a list,
    meaning any of them. Subtotals leave out the attributes one by one from
    the last, down to the grand total, where ``level`` is 0. Every cell with
    lines has a row for each calendar month. A buyer in several cells counts
    once in their subtotal.
    """
    grid, month = _Grid(star, by, where or {}), month_start("sale_date").alias("month_start")
    # Lines hardly shrink when summed by product, so products are named first.
    count, cell, lines = parts_for(star.sale_facts), ["level", *by], star.sale_facts
    if any(n.startswith("products.") for n in [*by, *(where or {})]):
        lines = grid.named("lines", lines.repartition(count, "product_id"), "products")
    cost = F.col("quantity") * F.coalesce("unit_cost", F.lit(0).cast("decimal(14,4)"))
    summed = lines.groupBy(*grid.keys("lines"), month).agg(decimal_sum(line_gross()).alias("gross"), decimal_sum(cost).alias("cost"))
    summed = grid.named("lines", summed, "stores", "sellers", "customers")
    sold = grid.cells("lines", summed).groupBy(*_quoted(cell), "month_start").agg(F.sum("gross").alias("gross"), F.sum("cost").alias("cost"))
    sold = materialize(sold)

    # Dealt by buyer and month first, as one buyer may have a large part of all lines.
    active = star.customers.where(F.lower("status") == ACTIVE_STATUS).select("customer_id").distinct()
    bought = grid.named("lines", lines.where("customer_id is not null"), "stores", "sellers")
    bought = bought.select(*_quoted([n for n in grid.attributes("lines") if not n.startswith("customers.")]), month, "customer_id")
    bought = bought.repartition(count, "customer_id", "month_start").distinct().repartition(count, "customer_id").join(active, "customer_id", "left_semi")
    buyers = grid.cells("lines", grid.named("lines", bought, "customers")).select(*_quoted(cell), "month_start", "customer_id").distinct()
    buyers = buyers.groupBy(*_quoted(cell), "month_start").agg(F.count(F.lit(1)).alias("buyers"))

    # The calendar is a fixed number of months.
    calendar = [row.month_start for row in month_spine(star.calendar_days).collect()]
    every = sold.select(*_quoted(cell)).distinct().withColumn("month_start", F.explode(F.array(*(F.lit(m) for m in calendar)).cast("array<date>")))
    parts = every.unionByName(sold, allowMissingColumns=True).unionByName(buyers, allowMissingColumns=True)
    months = parts.where(F.col("month_start").isin(calendar)).groupBy(*_quoted(cell), "month_start").agg(*(decimal_sum(c).alias(c) for c in ("gross", "cost", "buyers")))
    order = Window.partitionBy(*_quoted(cell)).orderBy(F.year("month_start") * 12 + F.month("month_start"))
    earlier = {name: F.coalesce(F.sum("gross").over(order.rangeBetween(-n, -n)), F.lit(0)) for name, n in (("last_month", 1), ("last_year", 12))}
    months = months.withColumns(earlier)

    # Stock and targets hold for all months of a cell.
    stock = grid.named("stock", star.stock_snapshots, "products").groupBy(*grid.keys("stock")).agg(decimal_sum("stock_value").alias("value"), F.count("stock_value").alias("values"))
    target = star.sellers.groupBy(*grid.keys("targets")).agg(decimal_sum("monthly_target").alias("target"))
    for fact, rows, sums in (("stock", stock, ("value", "values")), ("targets", target, ("target",))):
        own = ["level", *grid.attributes(fact)]
        standing = grid.cells(fact, grid.named(fact, rows, "stores", "sellers")).groupBy(*_quoted(own)).agg(*(F.sum(s).alias(s) for s in sums))
        standing = standing.select(*(F.col(f"`{n}`").alias(f"_{i}") for i, n in enumerate(own)), *sums)
        same = F.lit(True)
        for i, name in enumerate(own):
            same &= F.col(f"`{name}`").eqNullSafe(F.col(f"_{i}"))
        months = months.join(checked_broadcast(standing), same, "left").drop(*(f"_{i}" for i in range(len(own))))

    columns = [n.partition(".")[2] for n in by]
    names = [c if columns.count(c) == 1 else n.replace(".", "_") for n, c in zip(by, columns)]
    measured = months.withColumn("turnover", safe_div("cost", safe_div("value", "values")))
    return measured.select(
        "level",
        *(F.col(f"`{n}`").alias(name) for n, name in zip(by, names)),
        F.year("month_start").alias("year"),
        F.month("month_start").alias("month"),
        F.col("gross").cast("double").alias("gross_revenue"),
        safe_div(F.col("gross") - F.col("last_month"), "last_month").alias("growth_mom"),
        safe_div(F.col("gross") - F.col("last_year"), "last_year").alias("growth_yoy"),
        F.col("buyers").cast("bigint").alias("active_customers"),
        safe_div("gross", "buyers").alias("revenue_per_customer"),
        F.coalesce(F.col("target").cast("double"), F.lit(0.0)).alias("monthly_target"),
        safe_div("gross", "target").alias("attainment"),
        "turnover",
        safe_div(F.lit(365), "turnover").alias("stock_days"),
    )


REPORT_MATRIX_SQL = """
WITH v AS (SELECT unnest([0, 1, 2]) AS level),
p AS (SELECT product_id, lower(trim(nfc_normalize(category))) AS category FROM products),
l AS (SELECT level, CASE WHEN level > 0 THEN region END AS region, CASE WHEN level > 1 THEN category END AS category, date_trunc('month', sale_date)::DATE AS m,
             quantity * unit_price AS gross, quantity * COALESCE(unit_cost, 0) AS cost,
             CASE WHEN customer_id IN (SELECT customer_id FROM customers WHERE lower(status) = 'ativo') THEN customer_id END AS buyer
      FROM v, sale_facts s JOIN stores USING (store_id) LEFT JOIN p USING (product_id)),
a AS (SELECT level, region, category, m, SUM(gross) AS gross, SUM(cost) AS cost, COUNT(DISTINCT buyer) AS buyers FROM l GROUP BY 1, 2, 3, 4),
k AS (SELECT level, CASE WHEN level > 0 THEN region END AS region, CASE WHEN level > 1 THEN category END AS category, AVG(CAST(stock_value AS DOUBLE)) AS mean
      FROM v, stock_snapshots JOIN stores USING (store_id) LEFT JOIN p USING (product_id) GROUP BY 1, 2, 3),
t AS (SELECT level, CASE WHEN level > 0 THEN region END AS region, COALESCE(SUM(monthly_target), 0) AS target
      FROM v, sellers JOIN stores USING (store_id) GROUP BY 1, 2),
c AS (SELECT * FROM (SELECT DISTINCT level, region, category FROM a), (SELECT DISTINCT date_trunc('month', cal_date)::DATE AS m FROM calendar_days)),
g AS (SELECT c.level, c.region, c.category, c.m, COALESCE(a.gross, 0) AS gross, COALESCE(a.cost, 0) AS cost, COALESCE(a.buyers, 0) AS buyers
      FROM c LEFT JOIN a ON a.level = c.level AND a.m = c.m AND a.region IS NOT DISTINCT FROM c.region AND a.category IS NOT DISTINCT FROM c.category),
e AS (SELECT *, LAG(gross, 1, 0) OVER w AS before, LAG(gross, 12, 0) OVER w AS year_before FROM g WINDOW w AS (PARTITION BY level, region, category ORDER BY m)),
f AS (SELECT e.*, COALESCE(t.target, 0) AS target, COALESCE(CAST(e.cost AS DOUBLE) / NULLIF(k.mean, 0), 0) AS turnover
      FROM e LEFT JOIN k ON k.level = e.level AND k.region IS NOT DISTINCT FROM e.region AND k.category IS NOT DISTINCT FROM e.category
             LEFT JOIN t ON t.level = e.level AND t.region IS NOT DISTINCT FROM e.region)
SELECT level, region, category, CAST(year(m) AS INTEGER) AS year, CAST(month(m) AS INTEGER) AS month, CAST(gross AS DOUBLE) AS gross_revenue,
       COALESCE(CAST(gross - before AS DOUBLE) / NULLIF(CAST(before AS DOUBLE), 0), 0) AS growth_mom,
       COALESCE(CAST(gross - year_before AS DOUBLE) / NULLIF(CAST(year_before AS DOUBLE), 0), 0) AS growth_yoy,
       CAST(buyers AS BIGINT) AS active_customers, COALESCE(CAST(gross AS DOUBLE) / NULLIF(buyers, 0), 0) AS revenue_per_customer,
       CAST(target AS DOUBLE) AS monthly_target, COALESCE(CAST(gross AS DOUBLE) / NULLIF(CAST(target AS DOUBLE), 0), 0) AS attainment,
       turnover, COALESCE(365 / NULLIF(turnover, 0), 0) AS stock_days
FROM f
"""
