"""Joins and shuffles planned by counted rows: small sides are broadcast, large ones dealt finely.

``checked_broadcast`` counts at most ``max_rows + 1`` rows of a side (a
limited scan, cheap on any table size) and hints a broadcast only when the
side fits. A side that does not fit is left to the planner, which with
adaptive execution still broadcasts it if its runtime size allows, and
sort-merges it otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_MAX_ROWS = 200_000


def fits(df: DataFrame, max_rows: int = DEFAULT_MAX_ROWS) -> bool:
    """True when ``df`` holds at most ``max_rows`` rows."""
    return df.limit(max_rows + 1).count() <= max_rows


def checked_broadcast(df: DataFrame, max_rows: int = DEFAULT_MAX_ROWS) -> DataFrame:
    """``broadcast(df)`` when it holds at most ``max_rows`` rows, else ``df`` as is."""
    return F.broadcast(df) if fits(df, max_rows) else df


#: Rows that a task may hold at once, as hashed groups or to sort them, in a few hundred MB.
ROWS_PER_TASK = 500_000


def parts_for(df: DataFrame, rows: int | None = None) -> int:
    """Partitions for a shuffle of all rows of ``df``, or of ``rows``, so that each gets about ``ROWS_PER_TASK`` of them.

    Adaptive execution joins partitions up to a size in compressed bytes,
    which can be many millions of narrow rows; it keeps a given number.
    """
    rows = df.count() if rows is None else rows
    return max(rows // ROWS_PER_TASK + 1, df.sparkSession.sparkContext.defaultParallelism)
