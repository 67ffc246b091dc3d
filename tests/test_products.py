"""Product analyses against independent SQL and hand-worked cases."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from salesmart import catalog
from salesmart.operators.ordered import running_totals
from salesmart.plans import products as P
from salesmart.sources.schemas import SALE_FACTS
from tests.oracle import assert_same


def _product_lines(spark, revenue_by_product):
    """One sale line per product with quantity 1 and the given price and net."""
    rows = []
    for i, (pid, value) in enumerate(revenue_by_product):
        v = Decimal(str(value))
        rows.append((i + 1, 1, dt.date(2024, 1, 1), dt.datetime(2024, 1, 1), 1, pid, 1, 1, 1, v,
                     Decimal("1.0000"), Decimal("0.0000"), v, v))
    return spark.createDataFrame(rows, SALE_FACTS)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_abc_products_match_sql(spark, scale):
    from tests.conftest import data_dir

    base = data_dir(scale)
    assert_same(catalog.abc_products(spark, base), base, P.ABC_PRODUCTS_SQL)
    assert_same(catalog.abc_class_counts(spark, base), base, P.ABC_CLASS_COUNTS_SQL)


def test_abc_edge_cases(spark):
    def classes(values):
        df = _product_lines(spark, list(enumerate(values, start=1)))
        return [r.abc_class for r in P.abc_products(df).orderBy("rank").collect()]

    assert classes([50, 30, 15, 5]) == ["A", "A", "B", "C"]
    assert classes([60, 20, 20]) == ["A", "A", "C"]
    assert classes([96, 4]) == ["C", "C"]


def test_abc_curve_ties(spark, odd):
    df = _product_lines(spark, [(1, 60), (2, 20), (3, 20)])
    got = [r.abc_label for r in P.abc_curve(df).orderBy("product_id").collect()]
    assert got == ["A - 80%", "C - 5%", "C - 5%"]
    assert_same(catalog.abc_curve(spark, odd), odd, P.ABC_CURVE_SQL)


def test_running_totals_match_single_window(spark):
    df = spark.range(0, 20000).select(F.col("id"), ((F.col("id") * 104729) % 997).alias("v"))
    got = running_totals(df, [F.col("v").desc(), F.col("id").asc()], {"cum": F.col("v")}, position="pos", partitions=7)
    from pyspark.sql import Window

    w = Window.orderBy(F.col("v").desc(), F.col("id").asc())
    want = df.select("id", "v", F.sum("v").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("cum"),
                     F.row_number().over(w).cast("bigint").alias("pos"))
    assert got.select("id", "v", "cum", "pos").exceptAll(want).count() == 0


def test_top_products(spark, sf001):
    assert_same(catalog.top_products(spark, sf001), sf001, P.TOP_PRODUCTS_SQL, ordered=True)
    cat = catalog.categories(spark, sf001).first().category
    rows = catalog.top_products(spark, sf001, limit=3, category=cat).collect()
    assert len(rows) <= 3 and all(r.category == cat for r in rows)
    with pytest.raises(ValueError):
        catalog.top_products(spark, sf001, limit=-2)


def test_categories(spark, odd):
    assert_same(catalog.categories(spark, odd), odd, P.CATEGORIES_SQL, ordered=True)


def test_name_rank_and_top_ten(spark, odd):
    assert_same(catalog.product_name_rank(spark, odd), odd, P.PRODUCT_NAME_RANK_SQL)
    assert_same(catalog.top_ten_or_other(spark, odd), odd, P.TOP_TEN_OR_OTHER_SQL)


def test_category_revenue_and_growth(spark, odd):
    assert_same(catalog.revenue_by_category(spark, odd), odd, P.REVENUE_BY_CATEGORY_SQL)
    assert_same(catalog.category_growth(spark, odd), odd, P.CATEGORY_GROWTH_SQL)


def test_product_scorecard(spark, odd):
    assert_same(catalog.product_scorecard(spark, odd), odd, P.PRODUCT_SCORECARD_SQL)


def test_returns_and_price_realization(spark, odd):
    assert_same(catalog.returns_report(spark, odd), odd, P.RETURNS_REPORT_SQL)
    assert_same(catalog.price_realization(spark, odd), odd, P.PRICE_REALIZATION_SQL)


def test_running_totals_with_a_third_of_rows_tied(spark):
    # A third of the rows share one value; the ordering still finishes per range.
    df = spark.range(0, 30000).select(
        F.col("id"), F.when(F.col("id") % 3 == 0, F.lit(500)).otherwise(F.col("id") % 997).alias("v")
    )
    got = running_totals(df, [F.col("v").desc(), F.col("id").asc()], {"cum": F.col("v")}, position="pos", partitions=9)
    from pyspark.sql import Window

    w = Window.orderBy(F.col("v").desc(), F.col("id").asc())
    want = df.select("id", "v", F.sum("v").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("cum"),
                     F.row_number().over(w).cast("bigint").alias("pos"))
    assert got.select("id", "v", "cum", "pos").exceptAll(want).count() == 0


def test_grouped_quantile_matches_numpy(spark):
    import numpy as np

    from salesmart.operators.ordered import grouped_quantile

    rng = np.random.default_rng(5)
    rows = [(g, float(v)) for g in range(4) for v in np.round(rng.normal(0, 1, 50 + 30 * g), 2)]
    rows += [(9, 1.0)] + [(8, 2.0)] * 7
    df = spark.createDataFrame(rows, "g int, v double")
    got = {r.g: r.quantile for r in grouped_quantile(df, "v", 0.05, ["g"]).collect()}
    for g in {r[0] for r in rows}:
        vals = np.array([v for gg, v in rows if gg == g])
        assert got[g] == pytest.approx(float(np.percentile(vals, 5)), abs=1e-12)
    whole = grouped_quantile(df, "v", 0.05).first().quantile
    assert whole == pytest.approx(float(np.percentile(np.array([v for _, v in rows]), 5)), abs=1e-12)


def test_brand_mix_and_stock_cover(spark, odd):
    assert_same(catalog.brand_mix(spark, odd), odd, P.BRAND_MIX_SQL)
    assert_same(catalog.stock_cover(spark, odd), odd, P.STOCK_COVER_SQL)
