"""Small column helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def uniform(*keys: Column) -> Column:
    """A number from 0 (inclusive) to 1, fixed by the values of ``keys``."""
    return F.shiftrightunsigned(F.xxhash64(*keys), 11) * F.lit(2.0**-53)


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once however often ``use`` refers to it."""
    return F.transform(F.array(value), use)[0]


def text_bytes(text: str) -> Column:
    """UTF-8 bytes of a text column; 0 for null."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long")


def packed(df: DataFrame, **added: Column) -> DataFrame:
    """All columns of ``df`` inside one struct ``row``, beside the ``added`` ones.

    Working columns then can't clash with the caller's.
    """
    return df.select(F.struct(*(df[f"`{c}`"] for c in df.columns)).alias("row"), *(c.alias(k) for k, c in added.items()))


def unpacked(df: DataFrame, columns: list[str], **added: str) -> DataFrame:
    """The packed ``columns`` again, followed by ``added`` ones (new name to column).

    An input column of the same name as an added one gives way to it.
    """
    kept = [F.col(f"row.`{c}`").alias(c) for c in columns if c.lower() not in {k.lower() for k in added}]
    return df.select(*kept, *(F.col(c).alias(k) for k, c in added.items()))
