"""Loading the star schema.

``read_table`` checks a table's stored schema against its declared one
before reading: a missing column or a column of another type raises
``SchemaMismatch`` instead of being coerced or filled with nulls. A folder's
files are checked one by one, by their Parquet footers only.
"""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from salesmart.sources.schemas import STAR_SCHEMAS


#: Footers of a folder that are read at the same time, each by a task of its own.
FOOTERS_AT_ONCE = 32


class SchemaMismatch(ValueError):
    """A stored table does not carry the columns and types it declares."""


def table_path(base_dir: str, name: str, file_format: str = "parquet") -> str:
    """Location of one table under a folder of tables (``<name>.parquet`` or ``<name>.csv``)."""
    return os.path.join(base_dir, f"{name}.{file_format}")


def check_schema(name: str, stored: StructType, declared: StructType) -> None:
    """Raise SchemaMismatch unless every declared column is stored with its type."""
    stored_types = {f.name: f.dataType for f in stored.fields}
    problems = []
    for field in declared.fields:
        if field.name not in stored_types:
            problems.append(f"missing column {field.name}")
        elif stored_types[field.name] != field.dataType:
            problems.append(
                f"column {field.name} is {stored_types[field.name].simpleString()}, "
                f"declared {field.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatch(f"table {name}: " + "; ".join(problems))


def check_files(spark: SparkSession, path: str, declared: StructType, name: str) -> None:
    """Raise SchemaMismatch unless every Parquet file at ``path`` has the declared columns."""
    stored = spark.read.parquet(path)
    check_schema(name, stored.schema, declared)
    files = stored.inputFiles()
    if len(files) > 1:
        footers = spark.read.option("basePath", path)
        with ThreadPoolExecutor(FOOTERS_AT_ONCE) as pool:
            for file, schema in zip(files, pool.map(lambda f: footers.parquet(unquote(f)).schema, files)):
                check_schema(f"{name}, file {file}", schema, declared)


def read_table(
    spark: SparkSession, path: str, schema: StructType, name: str | None = None, file_format: str = "parquet"
) -> DataFrame:
    """Read a table with its declared schema, failing on drift.

    Parquet: every file's column types must equal the declared ones. CSV (one
    header row): every declared column must be in the header, and values
    are parsed with the declared types in FAILFAST mode, so a value that
    does not parse fails the read instead of becoming null.
    """
    label = name or path
    if file_format == "parquet":
        check_files(spark, path, schema, label)
        return spark.read.schema(schema).parquet(path)
    if file_format == "csv":
        header = spark.read.option("header", True).option("inferSchema", False).csv(path).columns
        missing = [f.name for f in schema.fields if f.name not in header]
        if missing:
            raise SchemaMismatch(f"table {label}: missing column " + ", missing column ".join(missing))
        ordered = StructType([next(f for f in schema.fields if f.name == c) if c in schema.fieldNames()
                              else StructField(c, StringType(), True) for c in header])
        raw = (
            spark.read.schema(ordered)
            .option("header", True)
            .option("mode", "FAILFAST")
            .option("enforceSchema", False)
            .csv(path)
        )
        return raw.select(*schema.fieldNames())
    raise ValueError(f"unknown file format {file_format!r}")


@dataclass(frozen=True)
class Star:
    """The star schema as lazy DataFrames, one per table."""

    sale_facts: DataFrame
    products: DataFrame
    customers: DataFrame
    sellers: DataFrame
    stores: DataFrame
    calendar_days: DataFrame
    holidays: DataFrame
    stock_snapshots: DataFrame

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)


class LazyStar:
    """Star whose tables are read, and schema-checked, on first use.

    A query that needs only the fact table never touches the dimension
    files, which keeps single-table reports cheap.
    """

    def __init__(self, spark: SparkSession, base_dir: str, file_format: str = "parquet"):
        self._spark = spark
        self._base_dir = base_dir
        self._format = file_format
        self._cache: dict[str, DataFrame] = {}

    def table(self, name: str) -> DataFrame:
        if name not in self._cache:
            schema = STAR_SCHEMAS[name]
            path = table_path(self._base_dir, name, self._format)
            self._cache[name] = read_table(self._spark, path, schema, name, self._format)
        return self._cache[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in STAR_SCHEMAS:
            raise AttributeError(name)
        return self.table(name)

    def load_all(self) -> Star:
        return Star(**{name: self.table(name) for name in STAR_SCHEMAS})


def read_star(spark: SparkSession, base_dir: str, file_format: str = "parquet") -> LazyStar:
    """The star tables under ``base_dir``: one ``<table>.parquet`` (or ``<table>.csv``
    folder with a header row) each."""
    return LazyStar(spark, base_dir, file_format)
