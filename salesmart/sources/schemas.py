"""Declared schemas of the star tables.

Tables are always read with these schemas, never with inferred types, so a
file whose columns drift fails loudly instead of being coerced.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


SALE_FACTS = _schema(
    ("sale_id", LongType()),
    ("line_no", IntegerType()),
    ("sale_date", DateType()),
    ("recorded_at", TimestampType()),
    ("customer_id", LongType()),
    ("product_id", LongType()),
    ("seller_id", LongType()),
    ("store_id", LongType()),
    ("quantity", IntegerType()),
    ("unit_price", DecimalType(12, 2)),
    ("unit_cost", DecimalType(14, 4)),
    ("discount", DecimalType(5, 4)),
    ("net_revenue", DecimalType(18, 2)),
    ("gross_profit", DecimalType(18, 2)),
)

PRODUCTS = _schema(
    ("product_id", LongType()),
    ("product_name", StringType()),
    ("category", StringType()),
    ("brand", StringType()),
    ("list_price", DecimalType(12, 2)),
    ("launched_on", DateType()),
)

CUSTOMERS = _schema(
    ("customer_id", LongType()),
    ("customer_name", StringType()),
    ("state", StringType()),
    ("status", StringType()),
    ("signup_date", DateType()),
    ("birth_date", DateType()),
)

SELLERS = _schema(
    ("seller_id", LongType()),
    ("seller_name", StringType()),
    ("store_id", LongType()),
    ("hire_date", DateType()),
    ("monthly_target", DecimalType(14, 2)),
)

STORES = _schema(
    ("store_id", LongType()),
    ("store_name", StringType()),
    ("city", StringType()),
    ("state", StringType()),
    ("region", StringType()),
    ("opened_on", DateType()),
)

CALENDAR_DAYS = _schema(
    ("cal_date", DateType()),
    ("year", IntegerType()),
    ("month", IntegerType()),
    ("day_of_month", IntegerType()),
    ("weekday", IntegerType()),
    ("quarter", IntegerType()),
    ("month_name", StringType()),
    ("is_weekend", BooleanType()),
)

HOLIDAYS = _schema(
    ("holiday_date", DateType()),
    ("holiday_name", StringType()),
    ("scope", StringType()),
)

STOCK_SNAPSHOTS = _schema(
    ("snapshot_id", LongType()),
    ("snapshot_date", DateType()),
    ("store_id", LongType()),
    ("product_id", LongType()),
    ("stock_qty", IntegerType()),
    ("stock_value", DecimalType(18, 2)),
)

#: Orders to suppliers, which stand beside the star.
PURCHASE_ORDERS = _schema(
    ("order_id", LongType()),
    ("ordered_on", DateType()),
    ("supplier_id", LongType()),
    ("store_id", LongType()),
    ("product_id", LongType()),
    ("ordered_qty", IntegerType()),
    ("received_on", DateType()),
)

# Table name -> declared schema, in the order the star is described.
STAR_SCHEMAS: dict[str, StructType] = {
    "sale_facts": SALE_FACTS,
    "products": PRODUCTS,
    "customers": CUSTOMERS,
    "sellers": SELLERS,
    "stores": STORES,
    "calendar_days": CALENDAR_DAYS,
    "holidays": HOLIDAYS,
    "stock_snapshots": STOCK_SNAPSHOTS,
}
