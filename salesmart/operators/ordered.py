"""Global running totals, positions and exact order statistics.

A window ordered over a whole table with no partition key runs in one
task. ``running_totals`` gives the same result in parallel:

1. range-partition the rows on the ordering (Spark samples the keys, so
   rows with equal leading values are still split by the later keys);
2. total each range (a tiny table, one row per range) and turn the totals
   into prefix offsets;
3. broadcast the offsets, whose size is the number of ranges, and add them
   to a running total computed inside each range.

The ordering must be total (end it with a unique key) for the result to be
deterministic. ``order_statistics`` and ``dense_positions`` first collapse
equal values into one row each, so a value shared by a third of all rows
costs one row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.operators.materialize import materialize
from salesmart.operators.small import checked_broadcast


def _ranges(df: DataFrame, partitions: int | None) -> int:
    if partitions:
        return partitions
    return max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def _one_group() -> Window:
    return Window.partitionBy(F.lit(0))


def running_totals(
    df: DataFrame,
    order: Sequence[Column],
    sums: dict[str, Column] | None = None,
    position: str | None = None,
    partitions: int | None = None,
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Adds running sums (inclusive of the row) and a 1-based position in ``order``.

    ``sums`` maps an output column name to the column to accumulate. With
    ``partition_by``, totals restart for every value of those columns (one
    range shuffle serves all groups).
    """
    sums = sums or {}
    groups = list(partition_by)
    n = _ranges(df, partitions)
    value_cols = {f"_v{i}": c for i, c in enumerate(sums.values())}
    # Written once: the range of a row must be the same in the totals and in
    # the final pass, and a reliable copy also survives a lost executor.
    ranged = materialize(
        df.withColumns(value_cols)
        .repartitionByRange(n, *[F.col(g) for g in groups], *order)
        .withColumn("_range", F.spark_partition_id())
    )
    range_aggs = [F.sum(name).alias(f"_t{name}") for name in value_cols] + [F.count(F.lit(1)).alias("_rows")]
    totals = ranged.groupBy(*groups, "_range").agg(*range_aggs)
    group_window = Window.partitionBy(*groups) if groups else _one_group()
    before = group_window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *groups,
        "_range",
        *[F.coalesce(F.sum(f"_t{name}").over(before), F.lit(0)).alias(f"_o{name}") for name in value_cols],
        F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_orows"),
    )
    # One row per range and group; without groups its size is the partition count.
    offsets = F.broadcast(offsets) if not groups else checked_broadcast(offsets)
    with_offsets = ranged.join(offsets, [*groups, "_range"])
    inside = Window.partitionBy(*groups, "_range").orderBy(*order)
    upto = inside.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    out_cols = {
        out: F.col(f"_o{name}") + F.sum(name).over(upto) for out, name in zip(sums.keys(), value_cols)
    }
    if position:
        out_cols[position] = (F.col("_orows") + F.row_number().over(inside)).cast("bigint")
    result = with_offsets.withColumns(out_cols)
    helper = ["_range", "_orows", *value_cols, *[f"_o{name}" for name in value_cols]]
    return result.drop(*helper)


def order_statistics_by_column(
    df: DataFrame, ranks: dict[str, Sequence[int]], partitions: int | None = None
) -> dict[str, dict[int, float]]:
    """Exact values at 0-based ascending ranks for several numeric columns in one pass.

    The columns are stacked into (measure, value) rows as doubles, collapsed
    into one histogram row per distinct value, and counted with one range
    shuffle; only the requested values reach the driver.
    """
    names = list(ranks)
    stacked = df.select(
        F.explode(
            F.array(*[F.struct(F.lit(i).alias("m"), F.col(c).cast("double").alias("v")) for i, c in enumerate(names)])
        ).alias("_p")
    ).select("_p.m", "_p.v")
    hist = stacked.where(F.col("v").isNotNull()).groupBy("m", "v").agg(F.count(F.lit(1)).alias("_n"))
    cum = running_totals(hist, [F.col("v").asc()], {"_upto": F.col("_n")}, partitions=partitions, partition_by=["m"])
    wanted = {i: sorted(set(int(r) for r in ranks[c])) for i, c in enumerate(names)}
    conds = None
    for i, rs in wanted.items():
        targets = F.array(*[F.lit(r).cast("bigint") for r in rs])
        c = (F.col("m") == i) & F.exists(targets, lambda r: (r >= F.col("_upto") - F.col("_n")) & (r < F.col("_upto")))
        conds = c if conds is None else conds | c
    hits = cum.where(conds).select("m", "v", (F.col("_upto") - F.col("_n")).alias("_from"), "_upto").collect()
    found: dict[str, dict[int, float]] = {c: {} for c in names}
    for row in hits:
        c = names[row["m"]]
        for r in wanted[row["m"]]:
            if row["_from"] <= r < row["_upto"]:
                found[c][r] = row["v"]
    return found


def order_statistics(df: DataFrame, value: str, ranks: Sequence[int], partitions: int | None = None) -> dict[int, object]:
    """Exact values at the given 0-based ranks of ``value`` in ascending order.

    Nulls are ignored. Equal values collapse into one histogram row first,
    then a distributed running count finds the value covering each rank.
    Only the requested values reach the driver.
    """
    wanted = sorted(set(int(r) for r in ranks))
    if not wanted:
        return {}
    hist = df.where(F.col(value).isNotNull()).groupBy(value).agg(F.count(F.lit(1)).alias("_n"))
    cum = running_totals(hist, [F.col(value).asc()], {"_upto": F.col("_n")}, partitions=partitions)
    targets = F.array(*[F.lit(r).cast("bigint") for r in wanted])
    hits = cum.where(
        F.exists(targets, lambda r: (r >= F.col("_upto") - F.col("_n")) & (r < F.col("_upto")))
    ).select(value, (F.col("_upto") - F.col("_n")).alias("_from"), "_upto")
    found: dict[int, object] = {}
    for row in hits.collect():
        for r in wanted:
            if row["_from"] <= r < row["_upto"]:
                found[r] = row[value]
    return found


def dense_positions(df: DataFrame, value: str, out: str, descending: bool = True, partitions: int | None = None) -> DataFrame:
    """Adds the dense rank of ``value`` (equal values share a rank, no gaps).

    The distinct values are numbered with ``running_totals`` and joined back
    on the value; the joined table has one row per distinct value.
    """
    distinct = df.select(value).where(F.col(value).isNotNull()).distinct()
    key = F.col(value).desc() if descending else F.col(value).asc()
    numbered = running_totals(distinct, [key], position=out, partitions=partitions)
    return df.join(numbered, value, "left")


def cumulative_at_least(
    df: DataFrame, value: str, out: str, partitions: int | None = None
) -> DataFrame:
    """Adds the sum of ``value`` over all rows whose value is >= this row's.

    Ties are included together. Values collapse to one row each before the
    running sum, and the sums join back on the value.
    """
    hist = df.where(F.col(value).isNotNull()).groupBy(value).agg(F.sum(value).alias("_tie_sum"))
    cum = running_totals(hist, [F.col(value).desc()], {out: F.col("_tie_sum")}, partitions=partitions).drop("_tie_sum")
    return df.join(cum, value, "left")


def grouped_quantiles(
    df: DataFrame, value: str, qs: dict[str, float], groups: Sequence[str] = (), partitions: int | None = None
) -> DataFrame:
    """Quantiles of ``value`` per group (``qs`` maps an output column to q),
    each linearly interpolated between the order statistics at floor(q(n-1))
    and the next one (the usual sample percentile). Nulls are ignored.

    Values collapse into a histogram per group, one range shuffle counts
    them for every q at once, and only the covering rows per group are
    kept, so no group's values are ever held together in one buffer.
    """
    groups = list(groups)
    hist = df.where(F.col(value).isNotNull()).groupBy(*groups, value).agg(F.count(F.lit(1)).alias("_n"))
    cum = running_totals(hist, [F.col(value).asc()], {"_upto": F.col("_n")}, partitions=partitions, partition_by=groups)
    if groups:
        sizes = hist.groupBy(*groups).agg(F.sum("_n").alias("_size"))
        with_size = cum.join(checked_broadcast(sizes), groups)
    else:
        total = hist.agg(F.sum("_n")).first()[0]
        with_size = cum.withColumn("_size", F.lit(total or 0).cast("bigint"))
    start = F.col("_upto") - F.col("_n")
    cols, keep, aggs, outs = [], None, [], []
    for i, (name, q) in enumerate(qs.items()):
        pos = F.lit(float(q)) * (F.col("_size") - 1)
        lo = F.floor(pos).cast("bigint")
        hi = F.least(lo + 1, F.col("_size") - 1)
        cols += [
            (pos - lo).alias(f"_f{i}"),
            F.when((start <= lo) & (lo < F.col("_upto")), F.col(value)).alias(f"_lo{i}"),
            F.when((start <= hi) & (hi < F.col("_upto")), F.col(value)).alias(f"_hi{i}"),
        ]
        covers = F.col(f"_lo{i}").isNotNull() | F.col(f"_hi{i}").isNotNull()
        keep = covers if keep is None else keep | covers
        aggs += [F.max(f"_lo{i}").alias(f"_lo{i}"), F.max(f"_hi{i}").alias(f"_hi{i}"), F.max(f"_f{i}").alias(f"_f{i}")]
        outs.append(
            (F.col(f"_lo{i}") + F.col(f"_f{i}") * (F.col(f"_hi{i}") - F.col(f"_lo{i}"))).cast("double").alias(name)
        )
    covering = with_size.select(*groups, *cols).where(keep)
    picked = covering.groupBy(*groups).agg(*aggs)
    return picked.select(*groups, *outs)


def grouped_quantile(
    df: DataFrame, value: str, q: float, groups: Sequence[str] = (), partitions: int | None = None
) -> DataFrame:
    """The ``q`` quantile of ``value`` per group, as column ``quantile``."""
    return grouped_quantiles(df, value, {"quantile": q}, groups, partitions)
