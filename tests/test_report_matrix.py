"""The report grid against independent SQL, a hand-worked example and its own laws. The rows below are made up."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal
from types import SimpleNamespace

import pytest

from salesmart import catalog
from salesmart.plans.report_matrix import REPORT_MATRIX_SQL, report_matrix
from tests.oracle import assert_same


@pytest.mark.parametrize("scale", ["sf0001", "odd"])
def test_matches_sql(spark, request, scale):
    tables = request.getfixturevalue(scale)
    assert_same(catalog.report_matrix(spark, tables), tables, REPORT_MATRIX_SQL)


def star(spark):
    day, money = dt.date(2024, 1, 5), "decimal(18,2)"
    lines = [  # store 9 and product 9 are unknown
        (1, 1, 1, 1, day, 2, 10, 6), (1, 2, 1, 1, day, 1, 30, 20), (2, 1, 2, 2, day, 1, 10, 6), (2, 1, 2, 2, dt.date(2024, 2, 1), 3, 10, None), (9, 1, 1, 1, day, 5, 10, 6), (1, 9, 1, 3, day, 1, 4, 1),
    ]
    tables = {
        "sale_facts": (lines, f"store_id long, product_id long, seller_id long, customer_id long, sale_date date, quantity int, unit_price {money}, unit_cost decimal(14,4)"),
        "stores": ([(1, "Sul"), (2, "Norte"), (3, "Norte")], "store_id long, region string"),
        "products": ([(1, " Pão"), (2, "Chá")], "product_id long, category string"),
        "sellers": ([(1, 1, 100, "Ana"), (2, 2, 50, "Bia"), (3, 2, None, "Caio")], f"seller_id long, store_id long, monthly_target {money}, seller_name string"),
        "customers": ([(1, "ATIVO", "SP"), (2, "Ativo", "RJ"), (3, "Inativo", "SP")], "customer_id long, status string, state string"),
        "stock_snapshots": ([(1, 1, 12), (1, 2, 40), (2, 1, 6), (2, 1, None), (9, 1, 99)], f"store_id long, product_id long, stock_value {money}"),
        "calendar_days": ([(dt.date(2024, 1, 1),), (dt.date(2024, 2, 1),)], "cal_date date"),
    }

    def made(rows, schema):
        kinds = [c.split()[1] for c in schema.split(", ")]
        return spark.createDataFrame([tuple(Decimal(v) if k.startswith("decimal") and v is not None else v for v, k in zip(r, kinds)) for r in rows], schema)

    tables = {name: made(*t) for name, t in tables.items()}
    return SimpleNamespace(**tables, table=tables.__getitem__)


def test_each_measure_by_its_own_fact(spark):
    got = {tuple(r)[:5]: r for r in report_matrix(star(spark)).collect()}
    assert len(got) == 2 * (4 + 2 + 1)
    south = got[1, "Sul", None, 2024, 1]
    assert (south.gross_revenue, south.active_customers, south.monthly_target, south.attainment) == (54, 1, 100, 0.54)
    assert south.turnover == pytest.approx((12 + 20 + 1) / 26) and south.stock_days == pytest.approx(365 * 26 / 33)
    tea = got[2, "Sul", "chá", 2024, 1]  # targets have no category, so the region's counts
    assert (tea.gross_revenue, tea.monthly_target, tea.turnover) == (30, 100, 0.5)
    north = got[1, "Norte", None, 2024, 2]
    assert (north.gross_revenue, north.growth_mom, north.monthly_target, north.turnover) == (30, 2, 50, 0)
    total = got[0, None, None, 2024, 1]
    assert (total.gross_revenue, total.active_customers, total.revenue_per_customer, total.monthly_target) == (64, 2, 32, 150)


def test_filters_narrow_the_facts_that_have_them(spark):
    rows = report_matrix(star(spark), by=["sellers.seller_name"], where={"products.category": "pão", "customers.state": ["RJ"]}).collect()
    got = {(r.level, r.seller_name, r.month): r for r in rows}
    assert set(got) == {(1, "Bia", 1), (1, "Bia", 2), (0, None, 1), (0, None, 2)}
    bia = got[1, "Bia", 1]
    assert (bia.gross_revenue, bia.monthly_target, bia.turnover) == (10, 50, pytest.approx(6 / 9))
    assert got[0, None, 1].monthly_target == 150


def test_cells_add_up_across_levels(spark, odd):
    rows = catalog.report_matrix(spark, odd, by=["stores.region", "customers.state", "products.brand"]).collect()
    totals = {level: sum(r.gross_revenue for r in rows if r.level == level) for level in range(4)}
    assert all(t == pytest.approx(totals[0]) for t in totals.values())
