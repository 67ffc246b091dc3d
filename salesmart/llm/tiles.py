"""Members of groups dealt into tiles, so that any two members of a group meet in one.

A group up to a limit is one tile. A larger group is split into parts by hash
and every pair of its parts is a tile, so no task holds a whole hot group and
no two members are left uncompared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.operators.materialize import materialize
from salesmart.operators.small import checked_broadcast


def tiled(members: DataFrame, group: str, item: str, most: int) -> DataFrame:
    """``members`` with their ``tile`` first, sorted by it within each partition.

    Groups of more than ``most`` rows are split by ``item`` into numbered
    ``part`` values. Where ``across`` is true, the tile holds two parts and
    only pairs across them are new; else all its pairs are.
    """
    large = members.groupBy(group).agg(F.count("*").alias("members")).filter(F.col("members") > most)
    large = checked_broadcast(materialize(large))
    parts = F.coalesce(F.ceil(F.col("members") / most), F.lit(1))
    dealt = members.join(large, group, "left").select(*members.columns, F.pmod(F.xxhash64(item), parts).alias("part"), F.explode(F.sequence(F.lit(0).cast("long"), parts - 1)).alias("other"))
    tile = F.xxhash64(group, F.least("part", "other"), F.greatest("part", "other"))
    return dealt.select(tile.alias("tile"), "part", (F.col("part") != F.col("other")).alias("across"), *members.columns).repartition("tile").sortWithinPartitions("tile")


def whole_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """The rows of sorted ``batches`` in tables that cut no tile, each with the bounds of its tiles."""

    def together(parts: list[pa.RecordBatch]) -> tuple[pa.Table, np.ndarray]:
        table = pa.Table.from_batches(parts).combine_chunks()
        tiles = table.column(0).to_numpy()
        return table, np.concatenate([[0], np.flatnonzero(tiles[1:] != tiles[:-1]) + 1, [len(tiles)]])

    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not len(batch):
            continue
        tiles = batch.column(0).to_numpy()
        last = int(np.searchsorted(tiles, tiles[-1]))  # where the batch's last tile, maybe unfinished, begins
        if last or (held and held[-1].column(0)[-1].as_py() != tiles[0]):
            if ready := held + [batch.slice(0, last)] * (last > 0):
                yield together(ready)
            held = []
        held.append(batch.slice(last))
    if held:
        yield together(held)
