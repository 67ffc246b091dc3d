"""Customer analyses against independent SQL and hand-worked cases."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from salesmart import catalog
from salesmart.operators.quantiles import quintile_scores
from salesmart.plans import customers as C
from salesmart.sources.schemas import SALE_FACTS
from tests.oracle import assert_same, duck


def _buyer_lines(spark, rows):
    """Sale lines from (customer_id, sale_date, quantity, price)."""
    out = []
    for i, (cust, d, qty, price) in enumerate(rows):
        net = Decimal(str(qty * price))
        out.append(
            (i + 1, 1, d, dt.datetime(2024, 1, 1), cust, 1, 1, 1, qty, Decimal(str(price)),
             Decimal("1.0000"), Decimal("0.0000"), net, net)
        )
    return spark.createDataFrame(out, SALE_FACTS)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_rfm_customers_match_sql(spark, scale):
    from tests.conftest import data_dir

    base = data_dir(scale)
    assert_same(catalog.rfm_customers(spark, base), base, C.RFM_CUSTOMERS_SQL)


def test_segment_counts_and_summary(spark, odd):
    assert_same(catalog.rfm_segment_counts(spark, odd), odd, C.RFM_SEGMENT_COUNTS_SQL)
    assert_same(catalog.segment_summary(spark, odd), odd, C.SEGMENT_SUMMARY_SQL)


def test_quintiles_by_value(spark):
    df = spark.createDataFrame([(i, v) for i, v in enumerate([1, 2, 2, 2, 3, 4, 5, 6, 7, 8])], "id int, v int")
    got = [r.s for r in quintile_scores(df, {"v": "s"}).orderBy("id").collect()]
    assert got == [1, 1, 1, 1, 3, 3, 4, 4, 5, 5]
    df2 = spark.createDataFrame([(i, v) for i, v in enumerate([1] * 8 + [2, 3])], "id int, v int")
    got2 = [r.s for r in quintile_scores(df2, {"v": "s"}).orderBy("id").collect()]
    assert got2 == [1] * 8 + [5, 5]
    lone = spark.createDataFrame([(1, 42)], "id int, v int")
    assert quintile_scores(lone, {"v": "s"}).first().s == 1


def test_quintiles_do_not_depend_on_partitioning(spark):
    df = spark.range(0, 5000).select(F.col("id"), ((F.col("id") * 7919) % 613).alias("v"))
    a = quintile_scores(df.repartition(13), {"v": "s"}).select("id", "s")
    b = quintile_scores(df.coalesce(1), {"v": "s"}).select("id", "s")
    assert a.exceptAll(b).count() == 0


def test_segment_grid(spark):
    pairs = [(r, f) for r in range(1, 6) for f in range(1, 6)]
    df = spark.createDataFrame(pairs, "r_score int, f_score int")
    got = {(x.r_score, x.f_score): x.seg for x in df.select("*", C.rfm_segment().alias("seg")).collect()}
    grid = {
        5: ["Potencial", "Potencial", "Leais", "Champions", "Champions"],
        4: ["Potencial", "Potencial", "Leais", "Champions", "Champions"],
        3: ["Perdidos", "Em Risco", "Leais", "Leais", "Perdidos"],
        2: ["Perdidos", "Em Risco", "Em Risco", "Em Risco", "Perdidos"],
        1: ["Perdidos"] * 5,
    }
    for r, row in grid.items():
        for f, label in enumerate(row, start=1):
            assert got[(r, f)] == label, (r, f)


def test_approx_rfm_within_one(spark, sf001):
    exact = {r.customer_id: r for r in catalog.rfm_customers(spark, sf001).collect()}
    approx = catalog.approx_rfm_scores(spark, sf001).collect()
    assert len(approx) == len(exact)
    for r in approx:
        e = exact[r.customer_id]
        assert (r.recency, r.frequency, r.monetary) == (e.recency, e.frequency, e.monetary)
        for s in ("r_score", "f_score", "m_score"):
            assert abs(getattr(r, s) - getattr(e, s)) <= 1


def test_rfm_standardize(spark, sf001):
    z = catalog.rfm_standardize(spark, sf001)
    stats = z.agg(*[F.avg(c) for c in ("z_recency", "z_frequency", "z_monetary")],
                  *[F.stddev_pop(c) for c in ("z_recency", "z_frequency", "z_monetary")]).first()
    for v in stats[:3]:
        assert abs(v) < 1e-9
    for v in stats[3:]:
        assert v == pytest.approx(1.0, rel=1e-9)
    pair = spark.createDataFrame([(1, 1), (2, 3)], "customer_id long, x long")
    got = sorted(r.z_x for r in C.standardize(pair, ["x"]).collect())
    assert got == [-1.0, 1.0]


def test_active_customers(spark, odd):
    assert_same(catalog.active_customers(spark, odd), odd, C.ACTIVE_CUSTOMERS_SQL)


def test_new_customers(spark, odd):
    assert_same(catalog.new_customers(spark, odd), odd, C.NEW_CUSTOMERS_SQL)


def test_retention_monthly(spark, odd):
    assert_same(catalog.retention_monthly(spark, odd), odd, C.RETENTION_MONTHLY_SQL)


def test_retention_example(spark):
    jan, feb = dt.date(2024, 1, 10), dt.date(2024, 2, 10)
    rows = [(c, jan, 1, 1) for c in (1, 2, 3, 4)] + [(c, feb, 1, 1) for c in (3, 4, 5)]
    sales = _buyer_lines(spark, rows)
    cal = spark.createDataFrame([(dt.date(2024, 1, 1),), (dt.date(2024, 2, 1),), (dt.date(2024, 3, 1),)], "cal_date date")
    got = {(r.year, r.month): r for r in C.retention_monthly(sales, cal, dt.date(2024, 3, 15)).collect()}
    feb_row = got[(2024, 2)]
    assert feb_row.buyer_ratio == 0.75 and feb_row.retention_rate == 0.5


def test_first_purchase_and_cohorts(spark, odd):
    assert_same(catalog.first_purchase(spark, odd), odd, C.FIRST_PURCHASE_SQL)
    assert_same(catalog.cohort_matrix(spark, odd), odd, C.COHORT_MATRIX_SQL)


def test_cohort_counts_month_boundaries(spark):
    sales = _buyer_lines(spark, [(9, dt.date(2024, 1, 31), 1, 10), (9, dt.date(2024, 2, 1), 1, 10)])
    got = sorted((r.cohort_index, r.customers) for r in C.cohort_matrix(sales).collect())
    assert got == [(0, 1), (1, 1)]


def test_customer_ltv(spark, odd):
    assert_same(catalog.customer_ltv(spark, odd), odd, C.CUSTOMER_LTV_SQL)
    sales = _buyer_lines(spark, [(5, dt.date(2024, 1, 1), 1, 40), (5, dt.date(2024, 1, 2), 2, 30)])
    assert C.customer_ltv(sales).first().ltv == pytest.approx(720.0)


def test_customer_360(spark, odd):
    prof = catalog.customer_360(spark, odd)
    n_customers = duck(odd).execute("SELECT COUNT(*) FROM customers").fetchone()[0]
    assert prof.count() == n_customers
    statuses = {r.status for r in prof.select("status").distinct().collect()}
    assert statuses <= {"Ativo", "Inativo", None}
    non_buyers = prof.where(F.col("first_purchase_date").isNull())
    assert non_buyers.where((F.col("frequency") != 0) | F.col("segment").isNotNull()).count() == 0


def test_repeat_buyer_share(spark, odd):
    assert_same(catalog.repeat_buyer_share(spark, odd), odd, C.REPEAT_BUYER_SHARE_SQL)


def test_approx_monthly_buyers(spark, sf001):
    got = catalog.approx_monthly_buyers(spark, sf001).toPandas()
    exact = duck(sf001).execute(
        "SELECT CAST(year(sale_date) AS INT) y, CAST(month(sale_date) AS INT) m, store_id, "
        "COUNT(DISTINCT customer_id) n, COUNT(*) lines FROM sale_facts GROUP BY 1, 2, 3"
    ).df()
    merged = got.merge(exact, left_on=["year", "month", "store_id"], right_on=["y", "m", "store_id"])
    assert len(merged) == len(exact) == len(got)
    assert (merged.line_count == merged.lines).all()
    small = merged[merged.n <= 100]
    assert (small.buyers_estimate == small.n).all()
    rel = (merged.buyers_estimate - merged.n).abs() / merged.n.clip(lower=1)
    assert (rel <= 0.05).all()
