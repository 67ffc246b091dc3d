"""Returns without a purchase, waits between purchases, price and volume effects, order and revenue plans.

The rows below are made up for these tests.
"""

from __future__ import annotations

import datetime as dt
import math
import random
from decimal import Decimal

import pytest
from pyspark.sql.types import DecimalType

from salesmart import catalog
from salesmart.plans import planning, purchases
from salesmart.sources.schemas import PRODUCTS, PURCHASE_ORDERS, SALE_FACTS, STOCK_SNAPSHOTS, STORES
from tests.oracle import assert_same

DAY = dt.date(2024, 3, 1)


def table(spark, schema, rows):
    """Rows given as dicts; columns they leave out are null."""
    def value(row, field):
        given = row.get(field.name)
        return Decimal(str(given)) if isinstance(field.dataType, DecimalType) and given is not None else given

    return spark.createDataFrame([tuple(value(row, f) for f in schema.fields) for row in rows], schema)


def sale(day, quantity, sale_id=None, customer=7, product=3, price=10, **more):
    day = day if isinstance(day, dt.date) else DAY + dt.timedelta(days=day)
    at = dt.datetime(day.year, day.month, day.day, 20)
    return {"sale_id": sale_id or day.toordinal(), "line_no": 1, "sale_date": day, "recorded_at": at, "customer_id": customer, "product_id": product,
            "store_id": 1, "quantity": quantity, "unit_price": price, **more}


@pytest.mark.parametrize("name, sql", [
    ("unexplained_returns", purchases.UNEXPLAINED_RETURNS_SQL), ("repurchase_curve", purchases.REPURCHASE_CURVE_SQL),
    ("replenishment_job", planning.REPLENISHMENT_SQL),
])
def test_against_sql(spark, sf001, odd, name, sql):
    for tables in (sf001, odd):
        assert_same(getattr(catalog, name)(spark, tables), tables, sql)


def test_returns_take_each_bought_unit_once(spark):
    rows = [sale(0, 2), sale(1, -3), sale(2, 1), sale(3, -1, discount=0.5)]
    rows += [sale(1, -3) | {"recorded_at": dt.datetime(2024, 4, 1)}]  # loaded again later
    rows += [sale(5, -2, 1, customer=8), sale(5, 2, 2, customer=8)]  # bought on the day of the return
    rows += [sale(6, -1, 3, customer=1), sale(6, -1, 4, customer=None), sale(6, 9, 5, customer=1), sale(7, -4, 6, customer=9, discount=0.25)]
    got = purchases.unexplained_returns(table(spark, SALE_FACTS, rows)).collect()
    found = {(r.customer_id, r.sale_date): (r.returned_units, r.unexplained_units, r.unexplained_revenue) for r in got}
    day = [DAY + dt.timedelta(days=i) for i in range(8)]
    assert found == {(7, day[1]): (3, 1, 10.0), (7, day[3]): (1, 0, 0.0), (8, day[5]): (2, 0, 0.0), (1, day[6]): (1, None, None),
                     (None, day[6]): (1, None, None), (9, day[7]): (4, 4, 30.0)}
    assert len(got) == len(found)


def test_waits_still_open_count(spark):
    end = DAY + dt.timedelta(days=3)
    rows = [sale(-2, 1), sale(0, 1), sale(end - dt.timedelta(days=5), 1, customer=8)]
    rows += [sale(-1, -1), sale(-1, 1, customer=1), sale(3, 1), sale(0, 1, customer=None)]
    sales = table(spark, SALE_FACTS, rows)
    for lines in (sales, sales.union(sales)):
        assert [(r.days, r.waiting, r.returned) for r in purchases.repurchase_curve(lines, end).collect()] == [(2, 3, 1)]
    later = table(spark, SALE_FACTS, [*rows, sale(end, 1, customer=8)])
    got = purchases.repurchase_curve(later, end).collect()
    assert got[0].return_share == pytest.approx(1 / 3)
    # The wait of five days now ends with a purchase; buyer 7 has bought on the last day as well.
    got = {r.days: tuple(r)[1:] for r in purchases.repurchase_curve(later, end + dt.timedelta(days=1)).collect()}
    assert got[2] == (3, 1, pytest.approx(1 / 3)) and got[3] == (2, 1, pytest.approx(2 / 3)) and got[5] == (1, 1, 1.0)
    assert purchases.repurchase_curve(sales.limit(0)).count() == 0


def test_orders_cover_delivery_and_demand(spark):
    stock = [{"snapshot_date": DAY, "store_id": 1, "product_id": p, "stock_qty": q} for p, q in ((3, 4), (3, 1), (4, 500), (5, 2))]
    stock += [{"snapshot_date": DAY - dt.timedelta(days=90), "store_id": 1, "product_id": 6, "stock_qty": 0}]
    lines = [sale(-i, 2, 100 + i, product=p) | {"line_no": p} for i in range(90) for p in (3, 4)] + [sale(-90, 99, 99), sale(1, 99, 98)]

    def order(order_id, ordered, received, product, supplier=1, units=5):
        return {"order_id": order_id, "ordered_on": DAY + dt.timedelta(days=ordered), "supplier_id": supplier, "store_id": 1, "product_id": product,
                "ordered_qty": units, "received_on": None if received is None else DAY + dt.timedelta(days=received)}

    orders = [order(1, -50, -40, 3), order(2, -30, -10, 4), order(3, -5, None, 3), order(4, -4, 2, 3), order(5, -9, -12, 3), order(6, 1, 2, 3, supplier=2)]
    tables = (table(spark, SALE_FACTS, lines), table(spark, PRODUCTS, [{"product_id": p} for p in (3, 4, 5)]), table(spark, STOCK_SNAPSHOTS, stock), table(spark, PURCHASE_ORDERS, orders))
    got = {r.product_id: tuple(r)[2:] for r in planning.replenishment(*tables).collect()}
    # Two units a day over a mean delivery of 15 days, then 30 days of cover.
    assert got == {3: (1, 5, 10, 2.0, 0.0, 15.0, 30.0, 75), 4: (1, 500, 0, 2.0, 0.0, 15.0, 30.0, 0), 5: (None, 2, 0, 0.0, 0.0, None, None, None)}
    assert planning.replenishment(*(t.limit(0) for t in tables)).count() == 0


def test_store_plan_adds_up_and_follows_planted_series(spark, scratch_dir):
    rnd, start, weekly = random.Random(5), dt.date(2022, 1, 1), (1.0, 0.9, 0.95, 1.0, 1.2, 1.5, 1.3)
    shares = {1: 0.5, 2: 0.3, 3: 0.15, 4: 0.05}

    def revenue(store, i):
        return shares[store] * (10_000 + 8 * i) * weekly[i % 7]

    rows = [sale(start + dt.timedelta(days=i), 1, store_id=s, net_revenue=round(revenue(s, i) * rnd.uniform(0.98, 1.02), 2)) for i in range(800) for s in shares]
    stores = table(spark, STORES, [{"store_id": s, "region": r} for s, r in ((1, "Sul"), (2, "Sul"), (3, "Norte"))])
    holidays = spark.createDataFrame([], "holiday_date date, holiday_name string")
    plan = planning.store_plan(table(spark, SALE_FACTS, rows), stores, holidays, f"{scratch_dir}/model").collect()
    members = {("store", "Sul", 1): [1], ("store", "Sul", 2): [2], ("store", "Norte", 3): [3], ("store", None, 4): [4],
               ("region", "Sul", None): [1, 2], ("region", "Norte", None): [3], ("region", None, None): [4], ("company", None, None): [1, 2, 3, 4]}
    found = {(r.level, r.region, r.store_id, (r.ds - start).days): r.yhat for r in plan}
    assert len(found) == len(plan) == 90 * len(members)
    for place, own in members.items():
        errors = [abs(found[(*place, i)] / sum(revenue(s, i) for s in own) - 1) for i in range(800, 890)]
        assert sum(errors) / 90 < 0.08
    for i in range(800, 890):
        regions = sum(v for (level, _, _, day), v in found.items() if level == "region" and day == i)
        assert found["company", None, None, i] == pytest.approx(regions) and found["region", "Sul", None, i] == pytest.approx(found["store", "Sul", 1, i] + found["store", "Sul", 2, i])


def test_store_plan_of_the_tables(spark, sf0001, scratch_dir):
    plan = catalog.store_plan_job(spark, sf0001, f"{scratch_dir}/plan")
    stores = spark.read.parquet(f"{sf0001}/sale_facts.parquet").select("store_id").distinct().count()
    rows = plan.collect()
    assert sum(r.level == "store" for r in rows) == 90 * stores and sum(r.level == "company" for r in rows) == 90
    assert all(math.isfinite(r.yhat) and r.yhat >= 0 for r in rows)
