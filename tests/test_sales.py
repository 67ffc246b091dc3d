"""Sales reports against independent SQL, plus hand-worked edge cases."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from salesmart import catalog
from salesmart.plans import sales as S
from salesmart.sources.schemas import SALE_FACTS
from tests.oracle import assert_same, duck


def _lines(spark, rows):
    """Sale lines from (sale_id, line_no, date, customer, product, qty, price, discount, net, profit)."""
    full = []
    for sid, ln, d, cust, prod, qty, price, disc, net, profit in rows:
        full.append(
            (
                sid, ln, d, dt.datetime(2024, 1, 1, 20, 0), cust, prod, 1, 1, qty,
                Decimal(str(price)), Decimal("1.0000"),
                None if disc is None else Decimal(str(disc)),
                None if net is None else Decimal(str(net)),
                None if profit is None else Decimal(str(profit)),
            )
        )
    return spark.createDataFrame(full, SALE_FACTS)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_monthly_sales_matches_sql(spark, scale):
    from tests.conftest import data_dir

    base = data_dir(scale)
    assert_same(catalog.monthly_sales(spark, base), base, S.MONTHLY_SALES_SQL)


def test_monthly_sums_equal_table_totals(spark, sf001):
    mart = catalog.monthly_sales(spark, sf001).agg(F.sum("net_revenue"), F.sum("sales_count")).first()
    total = duck(sf001).execute("SELECT CAST(SUM(net_revenue) AS DOUBLE), COUNT(*) FROM sale_facts").fetchone()
    assert mart[0] == pytest.approx(total[0], rel=1e-12)
    assert mart[1] == total[1]


def test_kpis_match_sql_and_monthly_law(spark, odd):
    assert_same(catalog.kpis(spark, odd), odd, S.KPIS_SQL)


def test_kpis_empty_range_is_one_zero_row(spark, sf0001):
    row = catalog.kpis(spark, sf0001, "1990-01-01", "1990-01-31").collect()
    assert len(row) == 1
    r = row[0]
    assert (r.net_revenue, r.gross_profit, r.margin_pct, r.sales_count, r.customer_count) == (0.0, 0.0, 0.0, 0, 0)
    assert r.avg_ticket is None


def test_kpis_reject_malformed_date(spark, sf0001):
    with pytest.raises(ValueError):
        catalog.kpis(spark, sf0001, "2024-13-45")


def test_edge_tickets(spark):
    df = _lines(
        spark,
        [
            (1, 1, dt.date(2024, 1, 1), 7, 1, 2, 10, 0.1, 18.00, 1),
            (1, 2, dt.date(2024, 1, 1), 7, 1, 1, 30, 0, 30.00, 1),
            (2, 1, dt.date(2024, 1, 2), 8, 1, 1, 50, 0.2, 40.00, 1),
        ],
    )
    r = S.kpis(df).first()
    assert r.net_revenue == 88.0
    assert r.avg_ticket == 29.33
    assert r.customer_count == 2


def test_daily_sales_match_sql(spark, sf001):
    got = catalog.daily_sales(spark, sf001)
    assert_same(got, sf001, S.DAILY_SALES_SQL, ordered=True)


def test_daily_sales_requires_dates(spark, sf0001):
    star_sales = spark.read.parquet(f"{sf0001}/sale_facts.parquet")
    with pytest.raises(ValueError):
        S.daily_sales(star_sales, None, "2024-01-01")


def test_latest_months(spark, sf001):
    assert_same(catalog.latest_months(spark, sf001), sf001, S.LATEST_MONTHS_SQL, ordered=True)
    rows = catalog.latest_months(spark, sf001, year=2023, limit=5).collect()
    assert [(r.year, r.month) for r in rows] == [(2023, m) for m in (12, 11, 10, 9, 8)]
    with pytest.raises(ValueError):
        catalog.latest_months(spark, sf001, limit=-1)


def test_weekday_profile(spark, odd):
    assert_same(catalog.weekday_profile(spark, odd), odd, S.WEEKDAY_PROFILE_SQL)


def test_weekday_monday_is_zero(spark):
    df = _lines(spark, [(1, 1, dt.date(2024, 1, 1), 1, 1, 1, 1, 0, 1, 0)])
    assert S.enriched_sales(df).first().weekday == 0


def test_margin_null_on_zero_revenue(spark):
    df = _lines(
        spark,
        [
            (1, 1, dt.date(2024, 1, 1), 1, 1, 1, 1, 0, 0, 0),
            (1, 2, dt.date(2024, 1, 1), 1, 1, 1, 1, 0, 200.00, 24.69),
            (1, 3, dt.date(2024, 1, 1), 1, 1, -1, 1, 0, -10.00, -2.50),
        ],
    )
    got = [r.margin_pct for r in S.enriched_sales(df).orderBy("line_no").collect()]
    assert got == [None, 12.34, 25.0]


def test_late_arrivals(spark, odd):
    assert_same(catalog.late_arrivals_report(spark, odd), odd, S.LATE_ARRIVALS_REPORT_SQL)


def test_store_scorecard(spark, odd):
    assert_same(catalog.store_scorecard(spark, odd), odd, S.STORE_SCORECARD_SQL)


def test_sales_clean(spark, odd):
    got = catalog.sales_clean(spark, odd)
    assert_same(got, odd, S.SALES_CLEAN_SQL)
    star_products = spark.read.parquet(f"{odd}/products.parquet")
    again = S.sales_clean(got, star_products)
    assert again.exceptAll(got).count() == 0 and got.exceptAll(again).count() == 0
    q = S.sales_quarantine(spark.read.parquet(f"{odd}/sale_facts.parquet"), star_products)
    pairs = duck(odd).execute("SELECT COUNT(*) FROM (SELECT DISTINCT sale_id, line_no FROM sale_facts)").fetchone()[0]
    assert got.count() + q.count() == pairs


def test_sales_clean_with_one_line_copied_many_times(spark):
    # Made-up lines: one receipt line re-sent 3,000 times with later load times.
    base = dt.datetime(2024, 1, 1, 20, 0)
    rows = []
    for i in range(3000):
        rows.append((1, 1, dt.date(2024, 1, 1), base + dt.timedelta(minutes=i), 5, 1, 1, 1, 2, Decimal("10.00"),
                     Decimal("4.0000"), Decimal("0.1000"), Decimal("18.00"), Decimal("10.00")))
    rows.append((2, 1, dt.date(2024, 1, 2), base, 5, 99, 1, 1, 1, Decimal("10.00"), None, None, None, None))
    rows.append((3, 1, dt.date(2024, 1, 2), base, None, 1, None, 1, 0, Decimal("10.00"), None, None, None, None))
    sales = spark.createDataFrame(rows, SALE_FACTS).repartition(8)
    products = spark.createDataFrame([(1, "Produto")], "product_id long, product_name string")
    clean = S.sales_clean(sales, products).collect()
    assert len(clean) == 1 and clean[0].recorded_at == base
    reasons = {r.sale_id: r.reason for r in S.sales_quarantine(sales, products).collect()}
    assert reasons == {2: S.UNKNOWN_PRODUCT, 3: S.ZERO_QUANTITY}


def test_basket_size(spark, odd):
    assert_same(catalog.basket_size(spark, odd), odd, S.BASKET_SIZE_SQL)


def test_revenue_summary_of_hand_worked_lines(spark):
    from decimal import Decimal

    from salesmart.plans.sales import revenue_summary

    rows = [(1, "2024-01-10", "5.00"), (1, "2024-01-10", "7.50"), (2, "2024-01-12", None), (3, "2024-01-09", "10.00"), (4, "2024-01-06", "99.00"), (5, "2024-01-13", "99.00")]
    sales = spark.createDataFrame([(i, dt.date.fromisoformat(d), None if v is None else Decimal(v)) for i, d, v in rows], "sale_id long, sale_date date, net_revenue decimal(18,2)")
    assert tuple(revenue_summary(sales, "2024-01-10", "2024-01-12").first()) == (12.5, 2, 6.25, 10.0, 0.25)
    assert tuple(revenue_summary(sales, "2023-01-01", "2023-01-02").first()) == (0.0, 0, None, 0.0, None)


def test_mean_ticket_is_rounded_once(spark):
    from salesmart.plans.sales import kpis

    lines = spark.range(200_001).selectExpr("id customer_id", "date'2024-01-01' sale_date", "cast(if(id < 100000, 0.01, 0) as decimal(18,2)) net_revenue", "cast(0 as decimal(18,2)) gross_profit")
    assert kpis(lines).first().avg_ticket == 0.0  # a mean just below half a cent
    none = lines.limit(1).selectExpr("customer_id", "sale_date", "cast(null as decimal(18,2)) net_revenue", "gross_profit")
    assert kpis(none).first().avg_ticket is None
