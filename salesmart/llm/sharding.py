"""Sharding by a hierarchical weighted hash tree.

Regions hold racks and racks hold shards. A document descends the tree: at
each level every child draws an exponential number hashed from the document's
id and the child's name, divided by the child's weight, and the least draw
wins. Children win in proportion to their weights. When a weight grows,
documents move only into that child, and when a child is added, only into it;
the order inside all other subtrees stays as it was.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.llm.columns import packed, uniform, unpacked
from salesmart.operators.materialize import materialize
from salesmart.operators.small import checked_broadcast

#: Rows that one task numbers at once.
BLOCK_ROWS = 200_000


class Tree(NamedTuple):
    """``regions`` x ``racks`` x ``shards`` equal shards, and ``added`` ones that joined later.

    An added shard is a region of its own, so documents move only into it.
    """

    regions: int = 2
    racks: int = 2
    shards: int = 4
    added: int = 0

    def column(self) -> Column:
        """Nested arrays of (name, weight, children or shard number)."""

        def node(name: str, weight: int, **rest: Column) -> Column:
            return F.struct(F.lit(name).alias("name"), F.lit(float(weight)).alias("weight"), *(v.alias(k) for k, v in rest.items()))

        def rack(name: str, first: int, n: int) -> Column:
            return node(name, n, shards=F.array(*(node(f"shard {s}", 1, number=F.lit(s)) for s in range(first, first + n))))

        def region(name: str, racks: list[Column], weight: int) -> Column:
            return node(name, weight, racks=F.array(*racks))

        own = self.racks * self.shards
        old = [region(f"region {r}", [rack(f"rack {r}/{k}", r * own + k * self.shards, self.shards) for k in range(self.racks)], own) for r in range(self.regions)]
        first = self.regions * own
        new = [region(f"region {self.regions + i}", [rack(f"rack {self.regions + i}/0", first + i, 1)], 1) for i in range(self.added)]
        return F.array(*old, *new)

    def grown(self) -> Tree:
        """The tree with one more shard."""
        return self._replace(added=self.added + 1)


def shard_of(key: Column, tree: Tree) -> Column:
    """The shard number (from 0) that ``key`` descends to."""

    def winner(children: Column) -> Column:
        drawn = F.transform(children, lambda c: F.struct((-F.log(1 - uniform(key, c["name"])) / c["weight"]).alias("draw"), c.alias("child")))
        return F.array_min(drawn)["child"]

    return winner(winner(winner(tree.column())["racks"])["shards"])["number"]


def shard_documents(docs: DataFrame, tree: Tree = Tree(), id_col: str = "doc_id") -> DataFrame:
    """``docs`` with ``shard``, its ``slot`` there and ``grown_shard``, the shard if one more is added.

    Slots count from 0 without gaps in each shard, in random order, so copies
    of a document are spread over it. Input columns of these names give way.
    Rows of equal id share a shard; so do rows without an id.
    An empty table gives an empty result.
    """
    key = F.col(id_col)
    rows = packed(docs, shard=shard_of(key, tree), grown=shard_of(key, tree.grown()), spread=F.xxhash64(F.monotonically_increasing_id()))
    # Each shard is numbered in random blocks of rows, so that no task needs a whole shard.
    counted = materialize(rows)
    blocks = -(-counted.count() // BLOCK_ROWS)
    counted = counted.withColumn("block", F.pmod("spread", F.lit(max(1, blocks))))
    sizes = counted.groupBy("shard", "block").count()
    before = Window.partitionBy("shard").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("shard", "block", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("offset"))
    inside = Window.partitionBy("shard", "block").orderBy("spread")
    placed = counted.withColumn("place", F.row_number().over(inside) - 1).join(checked_broadcast(offsets), ["shard", "block"])
    return unpacked(placed.withColumn("slot", F.col("offset") + F.col("place")), docs.columns, shard="shard", slot="slot", grown_shard="grown")
