"""Revenue breakdowns against independent SQL and their own laws."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from salesmart import catalog
from salesmart.plans.baskets import PRODUCT_AFFINITY_SQL, product_affinity
from salesmart.sources.sinks import current_export
from tests.oracle import assert_same


@pytest.mark.parametrize(
    "report, sql",
    [
        (catalog.product_affinity, PRODUCT_AFFINITY_SQL),
    ],
)
def test_matches_sql(spark, sf001, report, sql):
    assert_same(report(spark, sf001), sf001, sql)


def test_bridge_adds_up(spark, odd):
    for r in catalog.revenue_bridge(spark, odd).collect():
        assert r.gross_revenue - r.discount_loss - r.missing_net + r.difference == pytest.approx(r.net_revenue, abs=1e-6)


def test_groups_add_up_to_the_company(spark, odd):
    total = "round(sum(gross_revenue), 2) total"
    groups = catalog.time_measures_by(spark, odd, by=["sellers.seller_id"]).groupBy("year", "month").agg(F.expr(total))
    company = catalog.month_over_month(spark, odd).groupBy("year", "month").agg(F.expr(total))
    assert sorted(groups.collect()) == sorted(company.collect())


def test_month_bounds_change_no_value(spark, sf0001):
    every = catalog.time_measures_by(spark, sf0001, by=["stores.region"], where={"products.category": ["beleza"]})
    march = catalog.time_measures_by(
        spark, sf0001, by=["stores.region"], where={"products.category": ["beleza"]}, first_month=dt.date(2023, 3, 1), last_month=dt.date(2023, 3, 1)
    )
    assert march.count() > 0
    assert sorted(march.collect()) == sorted(every.where("year = 2023 and month = 3").collect())


def test_unknown_attribute_is_an_error(spark, sf0001):
    with pytest.raises(ValueError, match="stock_snapshots.stock_qty"):
        catalog.time_measures_by(spark, sf0001, by=["stock_snapshots.stock_qty"])


def test_affinity_of_four_receipts(spark):
    rows = [(1, 1, 1), (1, 2, 1), (1, 2, 5), (2, 1, 1), (2, 2, 1), (3, 1, 1), (4, 3, 1), (4, 1, -1), (4, 2, 0)]
    got = product_affinity(spark.createDataFrame(rows, "sale_id long, product_id long, quantity int")).collect()
    assert len(got) == 1 and tuple(got[0]) == pytest.approx((1, 2, 2, 0.5, 2 / 3, 1, 4 / 3))


def test_store_grid_filters(spark, sf0001):
    every = catalog.store_business_grid(spark, sf0001, by=["store_id"])
    one = catalog.store_business_grid(spark, sf0001, by=["store_id"], where={"stores.store_id": [3]})
    assert sorted(one.collect()) == sorted(every.where("store_id = 3").collect())
    beauty = catalog.store_business_grid(spark, sf0001, by=[], where={"products.category": "beleza"})
    company = catalog.store_business_grid(spark, sf0001, by=[])
    a, b = ({(r.year, r.month): r for r in g.collect()} for g in (beauty, company))
    assert a.keys() == b.keys() and all(a[k].monthly_target == b[k].monthly_target and a[k].gross_revenue <= b[k].gross_revenue for k in a)


def test_reports_are_written_and_replaced(spark, sf0001, scratch_dir):
    sizes = dict(catalog.report_refresh_job(spark, sf0001, scratch_dir).collect())
    assert len(sizes) == 8 and sizes["kpis"] == 1 and sizes["revenue_forecast"] == 90 and sizes["monthly_sales"] == sizes["anomaly_overlay"]
    before = current_export(spark, f"{scratch_dir}/kpis")
    assert dict(catalog.report_refresh_job(spark, sf0001, scratch_dir).collect()) == sizes
    assert current_export(spark, f"{scratch_dir}/kpis") != before
    with pytest.raises(ValueError):
        catalog.report_refresh_job(spark, sf0001, sf0001)
