"""Column expressions used across the analyses.

Numeric policy: money is summed as decimals, so the result does not depend
on partitioning or arrival order, and converted to double only at the end.
Rounding to cents is half-to-even on the exact decimal value.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, StringType


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def money_sum(c: str | Column) -> Column:
    """Sum of a money column skipping nulls, 0 when all are null, as double."""
    return F.coalesce(F.sum(col(c)), F.lit(0)).cast("double")


def decimal_sum(c: str | Column) -> Column:
    """Exact decimal sum skipping nulls, 0 when all are null."""
    return F.coalesce(F.sum(col(c)), F.lit(0))


def round2(c: str | Column) -> Column:
    """Round to two decimals with halves to even.

    Decimal inputs round exactly; doubles are rounded on their decimal
    representation, which is what a reader of the printed value expects.
    """
    return F.bround(col(c), 2).cast("double")


def safe_div(num: str | Column, den: str | Column) -> Column:
    """num / den as double, 0 when the denominator is 0 or either side is null."""
    n = col(num).cast("double")
    d = col(den).cast("double")
    return F.when((d.isNull()) | (d == 0) | n.isNull(), F.lit(0.0)).otherwise(n / d)


def null_div(num: str | Column, den: str | Column) -> Column:
    """num / den as double, null when the denominator is 0 or null."""
    n = col(num).cast("double")
    d = col(den).cast("double")
    return F.when(d == 0, F.lit(None).cast("double")).otherwise(n / d)


def weekday_monday0(c: str | Column) -> Column:
    """Day of the week with Monday = 0 through Sunday = 6."""
    return F.weekday(col(c)).cast("int")


def month_start(c: str | Column) -> Column:
    return F.trunc(col(c), "month")


def utc_date(ts: str | Column) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    micros_per_day = 86_400_000_000
    return F.date_from_unix_date(F.floor(F.unix_micros(col(ts)) / F.lit(micros_per_day)).cast("int"))


def line_gross(qty: str = "quantity", price: str = "unit_price") -> Column:
    """Gross line value: quantity x unit price, exact decimal."""
    return F.col(qty) * F.col(price)


def line_net_from_parts(qty: str = "quantity", price: str = "unit_price", discount: str = "discount") -> Column:
    """quantity x price x (1 - discount), a null discount counting as 0, exact decimal."""
    d = F.coalesce(F.col(discount), F.lit(0).cast(DecimalType(5, 4)))
    return F.col(qty) * F.col(price) * (F.lit(1) - d)


def line_margin_pct(profit: str = "gross_profit", revenue: str = "net_revenue") -> Column:
    """100 x profit / revenue to two decimals half-even; null on zero or null inputs."""
    p = F.col(profit)
    r = F.col(revenue)
    ratio = (p * F.lit(100)) / r
    return F.when(r.isNull() | p.isNull() | (r == 0), F.lit(None).cast("double")).otherwise(round2(ratio))


@F.pandas_udf(StringType())
def nfc_trim_lower(s: pd.Series) -> pd.Series:
    """Unicode NFC, outer white space trimmed, lower case; nulls stay null."""
    return s.map(lambda v: None if v is None else unicodedata.normalize("NFC", v).strip().lower())


def with_merged_category(products, source: str = "category", target: str = "category"):
    """Products with category spellings merged (NFC, trimmed, lower-cased).

    The Python step runs on the distinct spellings only, a handful of rows
    however large the catalog, and is joined back to the products.
    """
    spellings = products.select(F.col(source).alias("_spelling")).where(F.col("_spelling").isNotNull()).distinct()
    merged = spellings.withColumn("_merged", nfc_trim_lower(F.col("_spelling")))
    # One row per spelling: adaptive execution broadcasts it at run time.
    joined = products.join(merged, products[source] == merged["_spelling"], "left")
    return joined.drop(source, "_spelling").withColumnRenamed("_merged", target)
