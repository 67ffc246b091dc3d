"""Data quality checks and the star load report.

``data_quality`` lists every check for every table, zero or not, as one
DataFrame. Null and out-of-range counts for a table come from a single
aggregate pass; repeated keys and rows from a grouped count; orphan
references from the distinct keys of the referring table anti-joined to
the dimension, so a key used by millions of lines is one row in the join.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.sources.schemas import STAR_SCHEMAS
from salesmart.sources.star import read_table, table_path

QUALITY_TABLES = ["sale_facts", "products", "customers", "sellers", "stores", "calendar_days", "stock_snapshots"]

KEY_COLUMNS = {"sale_facts": ["sale_id", "line_no"]}

# Referring table, column -> referenced table, column.
REFERENCES = [
    ("sale_facts", "customer_id", "customers", "customer_id"),
    ("sale_facts", "product_id", "products", "product_id"),
    ("sale_facts", "seller_id", "sellers", "seller_id"),
    ("sale_facts", "store_id", "stores", "store_id"),
    ("sellers", "store_id", "stores", "store_id"),
    ("stock_snapshots", "product_id", "products", "product_id"),
    ("stock_snapshots", "store_id", "stores", "store_id"),
]


def _rows(table: str, agg_row: DataFrame, checks: list[str]) -> DataFrame:
    """One-row aggregate with a column per check -> (table_name, check_name, bad_rows) rows."""
    pairs = ", ".join(f"'{c}', `{c}`" for c in checks)
    return agg_row.selectExpr(f"stack({len(checks)}, {pairs}) as (check_name, bad_rows)").select(
        F.lit(table).alias("table_name"), "check_name", F.col("bad_rows").cast("bigint")
    )


def _single_pass_checks(table: str, df: DataFrame) -> DataFrame:
    aggs = [F.count_if(F.col(c).isNull()).alias(f"null:{c}") for c in df.columns]
    if table == "sale_facts":
        aggs += [
            F.count_if(F.col("quantity") <= 0).alias("out_of_range:quantity"),
            F.count_if((F.col("discount") < 0) | (F.col("discount") > 1)).alias("out_of_range:discount"),
            F.count_if(F.col("unit_price") <= 0).alias("out_of_range:unit_price"),
        ]
    row = df.agg(*aggs)
    checks = [c for c in row.columns]
    return _rows(table, row, checks)


def _orphans(child: DataFrame, col: str, parent: DataFrame, parent_col: str, table: str) -> DataFrame:
    keys = child.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("_n"))
    known = parent.select(F.col(parent_col).alias(col)).distinct()
    missing = keys.join(known, col, "left_anti")
    check = f"orphan:{col}"
    return _rows(table, missing.agg(F.coalesce(F.sum("_n"), F.lit(0)).alias(check)), [check])


def _fact_key_checks(sales: DataFrame, dims: dict[str, DataFrame], calendar_days: DataFrame) -> list[DataFrame]:
    """Orphan and calendar checks of the fact from one scan.

    One grouping-sets aggregate counts lines per value of every reference
    column (and per sale_date); each set is then anti-joined to its
    dimension's keys. A key used by millions of lines is one row here.
    """
    refs = [(col, parent, parent_col) for child, col, parent, parent_col in REFERENCES if child == "sale_facts"]
    cols = [c for c, _, _ in refs] + ["sale_date"]
    counted = sales.groupingSets([[c] for c in cols], *cols).agg(
        F.count(F.lit(1)).alias("_n"), F.grouping_id().alias("_set")
    )
    parts = []
    full = (1 << len(cols)) - 1
    for i, col in enumerate(cols):
        # grouping_id has a 0 bit for the grouped column (first column = highest bit).
        set_id = full ^ (1 << (len(cols) - 1 - i))
        keys = counted.where((F.col("_set") == set_id) & F.col(col).isNotNull()).select(col, "_n")
        if col == "sale_date":
            known = calendar_days.select(F.col("cal_date").alias(col)).distinct()
            check = "out_of_range:sale_date"
        else:
            parent_col = next(pc for c, _, pc in refs if c == col)
            parent = next(p for c, p, _ in refs if c == col)
            known = dims[parent].select(F.col(parent_col).alias(col)).distinct()
            check = f"orphan:{col}"
        missing = keys.join(known, col, "left_anti")
        parts.append(_rows("sale_facts", missing.agg(F.coalesce(F.sum("_n"), F.lit(0)).alias(check)), [check]))
    return parts


def _repeat_checks(table: str, df: DataFrame) -> list[DataFrame]:
    """duplicate_key and repeated_row from one grouped count of whole rows."""
    key = KEY_COLUMNS.get(table, [df.columns[0]])
    rows = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
    repeated = rows.agg(F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).alias("repeated_row"))
    per_key = rows.groupBy(*key).agg(F.sum("_n").alias("_n"))
    duplicate = per_key.agg(F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).alias("duplicate_key"))
    return [_rows(table, duplicate, ["duplicate_key"]), _rows(table, repeated, ["repeated_row"])]


def data_quality(star) -> DataFrame:
    """One row per (table_name, check_name) with the number of failing rows."""
    parts = []
    for table in QUALITY_TABLES:
        df = star.table(table)
        parts.append(_single_pass_checks(table, df))
        parts += _repeat_checks(table, df)
    dims = {name: star.table(name) for name in ("customers", "products", "sellers", "stores")}
    parts += _fact_key_checks(star.sale_facts, dims, star.calendar_days)
    for child, col, parent, parent_col in REFERENCES:
        if child != "sale_facts":
            parts.append(_orphans(star.table(child), col, star.table(parent), parent_col, child))
    return reduce(DataFrame.unionByName, parts)


def star_load(spark: SparkSession, base_dir: str, tables=tuple(STAR_SCHEMAS)) -> DataFrame:
    """Reads every star table with its declared schema (failing on a missing
    column or a wrong type) and reports rows and declared columns per table."""
    parts = []
    for name in tables:
        schema = STAR_SCHEMAS[name]
        df = read_table(spark, table_path(base_dir, name), schema, name)
        parts.append(
            df.agg(F.count(F.lit(1)).alias("row_count")).select(
                F.lit(name).alias("table_name"), "row_count", F.lit(len(schema.fields)).cast("int").alias("column_count")
            )
        )
    return reduce(DataFrame.unionByName, parts)


STAR_LOAD_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, CAST(COUNT(*) AS BIGINT) AS row_count, "
    f"CAST({len(schema.fields)} AS INTEGER) AS column_count FROM {name}"
    for name, schema in STAR_SCHEMAS.items()
)


def _data_quality_sql() -> str:
    parts = []
    for table in QUALITY_TABLES:
        cols = [f.name for f in STAR_SCHEMAS[table].fields]
        for c in cols:
            parts.append(f"SELECT '{table}', 'null:{c}', COUNT(*) FILTER (WHERE {c} IS NULL) FROM {table}")
        key = ", ".join(KEY_COLUMNS.get(table, [cols[0]]))
        parts.append(
            f"SELECT '{table}', 'duplicate_key', COALESCE(SUM(n - 1), 0) FROM "
            f"(SELECT COUNT(*) AS n FROM {table} GROUP BY {key})"
        )
        parts.append(
            f"SELECT '{table}', 'repeated_row', COALESCE(SUM(n - 1), 0) FROM "
            f"(SELECT COUNT(*) AS n FROM {table} GROUP BY ALL_COLUMNS_{table})"
        )
    parts += [
        "SELECT 'sale_facts', 'out_of_range:quantity', COUNT(*) FILTER (WHERE quantity <= 0) FROM sale_facts",
        "SELECT 'sale_facts', 'out_of_range:discount', COUNT(*) FILTER (WHERE discount < 0 OR discount > 1) FROM sale_facts",
        "SELECT 'sale_facts', 'out_of_range:unit_price', COUNT(*) FILTER (WHERE unit_price <= 0) FROM sale_facts",
        "SELECT 'sale_facts', 'out_of_range:sale_date', COUNT(*) FILTER (WHERE sale_date IS NOT NULL AND "
        "sale_date NOT IN (SELECT cal_date FROM calendar_days)) FROM sale_facts",
    ]
    for child, col, parent, parent_col in REFERENCES:
        parts.append(
            f"SELECT '{child}', 'orphan:{col}', COUNT(*) FILTER (WHERE {col} IS NOT NULL AND "
            f"{col} NOT IN (SELECT {parent_col} FROM {parent})) FROM {child}"
        )
    sql = " UNION ALL ".join(parts)
    for table in QUALITY_TABLES:
        cols = ", ".join(f.name for f in STAR_SCHEMAS[table].fields)
        sql = sql.replace(f"ALL_COLUMNS_{table})", f"{cols})")
    return (
        "SELECT CAST(t AS VARCHAR) AS table_name, CAST(c AS VARCHAR) AS check_name, CAST(n AS BIGINT) AS bad_rows "
        "FROM (" + sql + ") AS q(t, c, n)"
    )


DATA_QUALITY_SQL = _data_quality_sql()
