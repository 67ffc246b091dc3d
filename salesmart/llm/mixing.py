"""Mixing sources to target weights by Poisson replication.

A source's mean repetition rate is its target share of the mix over its
share of the corpus. Each document draws its number of copies from a Poisson
distribution with that mean, by inverting the distribution at a number
hashed from its id and a seed: no counts are exchanged, any executor can
draw a document's copies again with the same result, and expected shares are
exact whatever the sizes of documents.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.llm.columns import packed, text_bytes, uniform, unpacked
from salesmart.operators.materialize import materialize
from salesmart.operators.small import checked_broadcast

#: Without given weights, a source's weight is its size to this power, which lifts small sources.
EXPONENT = 0.5
#: Larger means are drawn as sums of this mean or less, so the inverted table stays short.
MEAN_AT_ONCE = 16
#: Counts in the table; a mean of 16 exceeds this with a chance below 1e-16.
MOST_AT_ONCE = 64
#: Bytes of text aimed at for one partition of the mix.
PARTITION_BYTES = 128 << 20


def source_rates(docs: DataFrame, weights: Mapping[str | None, float] | None = None, epochs: float = 1.0, source_col: str = "source", text_col: str = "text") -> DataFrame:
    """Per source its ``bytes`` (one more than the text's for each document), target ``share`` and mean ``rate``.

    ``weights`` are relative; sources without one get 0. The mix is as large
    as ``epochs`` times the corpus. Null is a source of its own.
    """
    sizes = materialize(docs.groupBy(F.col(source_col).alias("source")).agg(F.sum(text_bytes(text_col) + 1).alias("bytes")))
    if weights is None:
        weight = F.pow(F.col("bytes").cast("double"), F.lit(EXPONENT))
    else:
        if any(w < 0 for w in weights.values()):
            raise ValueError("weights must not be negative")
        weight = F.lit(0.0)
        for name, w in weights.items():
            weight = F.when(F.col("source").eqNullSafe(F.lit(name)), float(w)).otherwise(weight)
    sizes = sizes.withColumn("weight", weight)
    total, all_bytes = sizes.agg(F.sum("weight"), F.sum("bytes")).first()
    if total == 0:
        raise ValueError("no source of the corpus has a weight")
    share = F.col("weight") / F.lit(float(total or 1))
    return sizes.select("source", "bytes", share.alias("share"), (share * float(epochs * (all_bytes or 0)) / F.col("bytes")).alias("rate"))


def _poisson_table(mean: Column) -> Column:
    """Chances of at most 0, 1, 2, ... for a Poisson distribution, as an array."""
    start = F.struct(F.exp(-mean).alias("p"), F.array(F.exp(-mean)).alias("upto"))

    def add(acc: Column, k: Column) -> Column:
        p = acc["p"] * mean / k
        return F.struct(p.alias("p"), F.concat(acc["upto"], F.array(F.element_at(acc["upto"], -1) + p)).alias("upto"))

    return F.aggregate(F.sequence(F.lit(1), F.lit(MOST_AT_ONCE)), start, add)["upto"]


def mix_sources(
    docs: DataFrame, weights: Mapping[str | None, float] | None = None, epochs: float = 1.0, seed: int = 17,
    id_col: str = "doc_id", source_col: str = "source", text_col: str = "text",
) -> DataFrame:
    """The training mix: each document as often as drawn, in random order over the whole mix.

    Returns the columns of ``docs`` with ``copy`` (1, 2, ...) and
    ``mix_order``, by which the rows are sorted across partitions and within
    them; input columns of those names give way. Rows that share an id and a
    source get equally many copies. An empty table gives an empty mix.
    """
    rates = source_rates(docs, weights, epochs, source_col, text_col)
    draws = F.greatest(F.ceil(F.col("rate") / MEAN_AT_ONCE), F.lit(1)).cast("int")
    tables = materialize(rates.select("source", "bytes", "rate", draws.alias("draws")).withColumn("upto", _poisson_table(F.col("rate") / F.col("draws"))))
    mixed_bytes = tables.agg(F.sum(F.col("bytes") * F.col("rate"))).first()[0] or 0

    rows = packed(docs, id=F.col(id_col), of=F.col(source_col))
    rows = rows.join(checked_broadcast(tables), F.col("of").eqNullSafe(F.col("source")))
    drawn = F.aggregate(
        F.sequence(F.lit(1), F.col("draws")), F.lit(0),
        lambda n, i: n + F.size(F.filter("upto", lambda p: p <= uniform(F.col("id"), F.lit(seed), i))),
    )
    copies = rows.withColumn("copies", drawn).filter("copies > 0").select("row", "id", F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy"))
    mixed = copies.withColumn("order", uniform(F.col("id"), F.lit(seed + 1), F.col("copy")))
    # The order is uniform, so equal ranges of it make equal partitions without sampling the rows first.
    n = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), int(mixed_bytes / PARTITION_BYTES) + 1)
    mixed = mixed.repartitionById(n, F.floor(F.col("order") * n).cast("int")).sortWithinPartitions("order")
    return unpacked(mixed, docs.columns, copy="copy", mix_order="order")
