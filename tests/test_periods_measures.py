"""Time intelligence, measures and quality checks against independent SQL."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from salesmart import catalog
from salesmart.plans import measures as M
from salesmart.plans import periods as T
from salesmart.plans import quality as Q
from salesmart.sources.schemas import SALE_FACTS
from salesmart.sources.star import SchemaMismatch, read_star
from tests.oracle import assert_same, duck


def _gross_lines(spark, rows, seller=1, store=1):
    """Sale lines from (sale_date, quantity, unit_price)."""
    out = []
    for i, (d, qty, price) in enumerate(rows):
        p = Decimal(str(price))
        out.append((i + 1, 1, d, dt.datetime(2024, 1, 1), 1, 1, seller, store, qty, p,
                    Decimal("1.0000"), Decimal("0.0000"), p * qty, p * qty))
    return spark.createDataFrame(out, SALE_FACTS)


def _calendar(spark, start, end):
    days = [(start + dt.timedelta(days=i),) for i in range((end - start).days + 1)]
    return spark.createDataFrame(days, "cal_date date")


CASES = [
    ("month_over_month", T.MONTH_OVER_MONTH_SQL),
    ("year_over_year", T.YEAR_OVER_YEAR_SQL),
    ("revenue_ytd_cumulative", T.REVENUE_YTD_CUMULATIVE_SQL),
    ("run_rate_30d", T.RUN_RATE_30D_SQL),
    ("linear_trend", T.LINEAR_TREND_SQL),
    ("seasonality_index", T.SEASONALITY_INDEX_SQL),
    ("region_month_growth", T.REGION_MONTH_GROWTH_SQL),
    ("revenue_measures", M.REVENUE_MEASURES_SQL),
    ("revenue_by_region", M.REVENUE_BY_REGION_SQL),
    ("seller_target_attainment", M.SELLER_TARGET_ATTAINMENT_SQL),
    ("target_status_summary", M.TARGET_STATUS_SUMMARY_SQL),
    ("seller_leaderboard", M.SELLER_LEADERBOARD_SQL),
    ("inventory_turnover", M.INVENTORY_TURNOVER_SQL),
    ("data_quality", Q.DATA_QUALITY_SQL),
    ("star_load", Q.STAR_LOAD_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd, name, sql):
    assert_same(getattr(catalog, name)(spark, odd), odd, sql)


def test_growth_over_gap(spark):
    sales = _gross_lines(spark, [(dt.date(2024, 1, 5), 1, 100), (dt.date(2024, 3, 5), 1, 50)])
    cal = _calendar(spark, dt.date(2024, 1, 1), dt.date(2024, 3, 31))
    got = [r.growth_mom for r in T.month_over_month(sales, cal).orderBy("month").collect()]
    assert got == [0.0, -1.0, 0.0]


def test_icon_band_edge(spark):
    df = spark.createDataFrame([(0.05,), (0.0500001,), (-0.06,)], "g double")
    from salesmart.functions.labels import growth_icon

    assert [r.i for r in df.select(growth_icon("g").alias("i")).collect()] == ["►", "▲", "▼"]


def test_ytd_and_cumulative(spark):
    sales = _gross_lines(spark, [(dt.date(2023, 12, 5), 1, 10), (dt.date(2024, 1, 5), 1, 20)])
    cal = _calendar(spark, dt.date(2023, 12, 1), dt.date(2024, 1, 31))
    jan = T.revenue_ytd_cumulative(sales, cal).where("year = 2024").first()
    assert (jan.revenue_ytd, jan.revenue_cumulative) == (20.0, 30.0)


def test_run_rate_example(spark):
    sales = _gross_lines(
        spark, [(dt.date(2024, 2, 29), 1, 999), (dt.date(2024, 3, 1), 1, 100), (dt.date(2024, 3, 31), 1, 300)]
    )
    r = T.run_rate_30d(sales, "2024-03-31").first()
    assert r.days_with_sales == 2 and r.run_rate == pytest.approx(6000.0)


def test_linear_trend_example(spark):
    sales = _gross_lines(spark, [(dt.date(2024, 1, 1), 1, 10), (dt.date(2024, 1, 3), 1, 40)])
    cal = _calendar(spark, dt.date(2024, 1, 1), dt.date(2024, 1, 3))
    r = T.linear_trend(sales, cal).first()
    assert r.slope == pytest.approx(15.0) and r.trend_value == pytest.approx(31.6667, abs=1e-4)
    one = T.linear_trend(sales, _calendar(spark, dt.date(2024, 1, 1), dt.date(2024, 1, 1))).first()
    assert one.slope is None and one.trend_value == 10.0


def test_seasonality_pools_years(spark):
    rows = [(dt.date(2022 + (m // 12), m % 12 + 1, 1), 1, 100) for m in range(24)]
    got = {r.month: r.seasonality_index for r in T.seasonality_index(_gross_lines(spark, rows)).collect()}
    assert set(got.values()) == {1.0}


def test_target_example(spark):
    sales = _gross_lines(spark, [(dt.date(2024, 1, d), 1, 30) for d in (1, 2, 3)], seller=7)
    sellers = spark.createDataFrame([(7, 3, Decimal("100.00"))], "seller_id long, store_id long, monthly_target decimal(14,2)")
    r = M.seller_target_attainment(sales, sellers).first()
    assert r.attainment == pytest.approx(0.9) and r.target_status == "⚠️ Próximo da Meta"


def test_turnover_example(spark):
    rows = [(dt.date(2024, 1, 1), 6, 1)]
    sales = _gross_lines(spark, rows).withColumn("unit_cost", F.lit(Decimal("100.0000")).cast("decimal(14,4)"))
    stock = spark.createDataFrame([(1, Decimal("100.00")), (1, Decimal("200.00"))], "store_id long, stock_value decimal(18,2)")
    stores = spark.createDataFrame([(1,)], "store_id long")
    r = M.inventory_turnover(sales, stock, stores).first()
    assert r.turnover == pytest.approx(4.0) and r.stock_days == pytest.approx(91.25)


def test_measures_identity_and_grid(spark, sf001):
    got = catalog.measures_by(spark, sf001, by=["products.category", "calendar_days.year"],
                              measures=["gross_revenue", "net_revenue", "discount_loss", "sales_count"])
    tot = got.agg(F.sum("gross_revenue"), F.sum("net_revenue"), F.sum("discount_loss"), F.sum("sales_count")).first()
    assert tot[0] - tot[2] == pytest.approx(tot[1], rel=1e-9)
    lines = duck(sf001).execute("SELECT COUNT(*) FROM sale_facts").fetchone()[0]
    assert tot[3] == lines
    filtered = catalog.measures_by(spark, sf001, by=["stores.region"], measures=["sales_count"],
                                   where={"calendar_days.year": 2023})
    n2023 = duck(sf001).execute("SELECT COUNT(*) FROM sale_facts WHERE year(sale_date) = 2023").fetchone()[0]
    assert filtered.agg(F.sum("sales_count")).first()[0] == n2023


def test_star_load_rejects_drift(spark, scratch_dir):
    bad = spark.createDataFrame([(1, "x")], "store_id long, store_name string")
    bad.write.parquet(f"{scratch_dir}/stores.parquet")
    with pytest.raises(SchemaMismatch):
        read_star(spark, scratch_dir).stores
    wrong = spark.createDataFrame([("1", 2)], "holiday_date string, holiday_name int")
    wrong.write.parquet(f"{scratch_dir}/holidays.parquet")
    with pytest.raises(SchemaMismatch):
        read_star(spark, scratch_dir).holidays


@pytest.mark.parametrize("drifted", ["drop", "retype"])
@pytest.mark.parametrize("first", [True, False])
def test_one_drifted_file_fails_the_folder(spark, sf0001, scratch_dir, drifted, first):
    stores = read_star(spark, sf0001).stores
    bad = stores.drop("region") if drifted == "drop" else stores.withColumn("region", F.lit(1))
    for df in (bad, stores) if first else (stores, bad):
        df.coalesce(1).write.mode("append").parquet(f"{scratch_dir}/stores.parquet")
    with pytest.raises(SchemaMismatch, match="region"):
        read_star(spark, scratch_dir).stores
    stores.repartition(3).write.parquet(f"{scratch_dir}/good/stores.parquet")
    assert read_star(spark, f"{scratch_dir}/good").stores.count() == stores.count()


def test_csv_star_round_trip(spark, sf0001, scratch_dir):
    from salesmart.sources.schemas import STAR_SCHEMAS

    parquet_star = read_star(spark, sf0001)
    for name in ("sale_facts", "stores"):
        parquet_star.table(name).write.option("header", True).csv(os.path.join(scratch_dir, f"{name}.csv"))
    csv_star = read_star(spark, scratch_dir, file_format="csv")
    for name in ("sale_facts", "stores"):
        a, b = csv_star.table(name), parquet_star.table(name)
        assert a.schema == STAR_SCHEMAS[name]
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_csv_star_fails_on_bad_value(spark, scratch_dir):
    # Made-up rows for the test: a store id that is not a number.
    rows = [("x1", "Loja", "Cidade", "SP", "Sudeste", "2020-01-01")]
    spark.createDataFrame(rows, "store_id string, store_name string, city string, state string, region string, "
                                "opened_on string").write.option("header", True).csv(os.path.join(scratch_dir, "stores.csv"))
    with pytest.raises(Exception):
        read_star(spark, scratch_dir, file_format="csv").stores.collect()
    spark.createDataFrame([("1",)], "store_id string").write.option("header", True).csv(
        os.path.join(scratch_dir, "sellers.csv"))
    with pytest.raises(SchemaMismatch):
        read_star(spark, scratch_dir, file_format="csv").sellers


MEASURES_GRID_SQL = """
SELECT st.region AS stores_region, p.category AS products_category,
       CAST(SUM(s.quantity * s.unit_price) AS DOUBLE) AS gross_revenue,
       CASE WHEN COUNT(DISTINCT s.sale_id) = 0 THEN 0.0
            ELSE CAST(SUM(s.quantity * s.unit_price) AS DOUBLE) / COUNT(DISTINCT s.sale_id) END AS order_ticket,
       CAST(COUNT(DISTINCT s.customer_id) AS BIGINT) AS buyers,
       CAST(AVG(s.discount) AS DOUBLE) AS avg_discount,
       CAST(COUNT(*) AS BIGINT) AS sales_count
FROM sale_facts s LEFT JOIN stores st ON s.store_id = st.store_id
LEFT JOIN products p ON s.product_id = p.product_id
LEFT JOIN calendar_days c ON s.sale_date = c.cal_date
WHERE c.year = 2023 AND s.quantity > 0 AND s.quantity IN (1, 2, 3)
GROUP BY 1, 2
"""


def test_measures_by_matches_sql(spark, odd):
    got = catalog.measures_by(
        spark, odd, measures=["gross_revenue", "order_ticket", "buyers", "avg_discount", "sales_count"],
        by=["stores.region", "products.category"],
        where={"calendar_days.year": 2023, "sale_facts.quantity": [1, 2, 3]},
    )
    assert_same(got, odd, MEASURES_GRID_SQL)


def test_seller_mix(spark, odd):
    assert_same(catalog.seller_mix(spark, odd), odd, M.SELLER_MIX_SQL)
