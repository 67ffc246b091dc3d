"""Connected components of an edge table, by alternating stars.

In each round every node links its larger neighbours to its least one (large
star), then its smaller neighbours and itself (small star). Rounds grow with
the logarithm of a component's size and all work is joins and aggregates.
A short edge table needs no rounds: one task follows its edges by itself.
Each round is a query that the driver plans and keeps track of, so this spares
its memory too.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.operators.materialize import materialize

#: Edges that one task follows by itself.
EDGES_AT_ONCE = 500_000


def _star(edges: DataFrame, large: bool) -> DataFrame:
    """Each node's neighbours (only the larger, or only the smaller ones and itself) linked to its least neighbour."""
    if large:
        both = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    else:
        both = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.first("a")).alias("least"))
    linked = both.join(least, F.col("a") == F.col("node"))
    if large:
        return linked.filter("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
    return linked.select(F.col("b").alias("a"), F.col("least").alias("b")).filter("a != b").unionAll(least.select("node", "least")).distinct()


def _followed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every node of a task's edges with the least node of its component."""
    edges = [b for b in batches if len(b)]
    if not edges:
        return
    ends = pa.concat_arrays([b.column(i) for i in (0, 1) for b in edges])
    nodes = pc.unique(ends)
    nodes = nodes.take(pc.sort_indices(nodes))
    a, b = pc.index_in(ends, nodes).to_numpy().reshape(2, -1)
    root = np.arange(len(nodes))
    while (root[a] != root[b]).any():
        np.minimum.at(root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b]))
        while (root[root] != root).any():
            root = root[root]
    yield pa.RecordBatch.from_arrays([nodes, nodes.take(pa.array(root))], ["node", "root"])


def components(edges: DataFrame) -> DataFrame:
    """Every node of ``edges`` (columns ``a``, ``b``) with ``root``, the least node of its component."""
    edges, state = materialize(edges.select("a", "b").filter("a != b").distinct()), None
    if edges.count() <= EDGES_AT_ONCE:
        kind = dict(edges.dtypes)["a"]
        return materialize(edges.coalesce(1).mapInArrow(_followed, f"node {kind}, root {kind}"))
    while True:
        edges = materialize(_star(_star(edges, True), False))
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).unionAll(edges.select("b", "b").distinct())
