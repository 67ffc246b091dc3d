"""What is bought together: product pairs by the receipts that hold both."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.operators.materialize import materialize


def product_affinity(sales: DataFrame) -> DataFrame:
    """For each pair of products on a common receipt, how often and how much likelier than by chance.

    A receipt holds a product once, whatever its lines, copies or units;
    returns and zero quantities don't count. Receipts have some dozens of
    lines at most, so pairs grow in step with the lines. They are counted per
    partition before the shuffle.
    """
    held = materialize(sales.where("quantity > 0 and sale_id is not null and product_id is not null").select("sale_id", "product_id").distinct())
    receipts = held.agg(F.countDistinct("sale_id")).first()[0]
    alone = held.groupBy("product_id").agg(F.count(F.lit(1)).alias("n"))
    a, b = (held.select("sale_id", F.col("product_id").alias(f"product_{k}")) for k in "ab")
    pairs = a.join(b, "sale_id").where("product_a < product_b").groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("receipts"))
    for k in "ab":
        pairs = pairs.join(alone.select(F.col("product_id").alias(f"product_{k}"), F.col("n").alias(f"n_{k}")), f"product_{k}")
    both = F.col("receipts")
    return pairs.select(
        "product_a",
        "product_b",
        "receipts",
        (both / F.lit(receipts)).alias("support"),
        (both / F.col("n_a")).alias("confidence_ab"),
        (both / F.col("n_b")).alias("confidence_ba"),
        (both / F.col("n_a") / (F.col("n_b") / F.lit(receipts))).alias("lift"),
    )


PRODUCT_AFFINITY_SQL = """
WITH h AS (SELECT DISTINCT sale_id, product_id FROM sale_facts WHERE quantity > 0),
n AS (SELECT product_id, COUNT(*) AS n FROM h GROUP BY 1),
t AS (SELECT COUNT(DISTINCT sale_id) AS t FROM h),
p AS (SELECT a.product_id AS product_a, b.product_id AS product_b, COUNT(*) AS receipts
      FROM h a JOIN h b ON a.sale_id = b.sale_id AND a.product_id < b.product_id GROUP BY 1, 2)
SELECT product_a, product_b, receipts, receipts / t AS support, receipts / x.n AS confidence_ab, receipts / y.n AS confidence_ba,
       receipts / x.n / (y.n / t) AS lift
FROM p JOIN n x ON x.product_id = product_a JOIN n y ON y.product_id = product_b, t
"""
