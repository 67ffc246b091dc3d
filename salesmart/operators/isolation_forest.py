"""Isolation forest (Liu, Ting and Zhou, 2008) as Spark jobs.

Fit:
  * every draw depends only on the seed and the row keys, never on
    partitioning or row order;
  * each tree takes the ``max_samples`` rows of its whole group with the
    least of the draws hashed from seed, tree and row, so any row can enter
    any tree at every group size. Rows with small draws only are sent to the
    ``applyInPandas`` calls that build the trees, a block of trees each. A
    tree is stored as one row of arrays.

Score:
  * rows meet their group's trees in a join (the forest is broadcast when
    its checked size allows) and walk each tree with a SQL higher-order
    function, on the JVM, with no Python in the scoring pass;
  * the path length of a row is the depth of its leaf plus ``c(leaf size)``,
    averaged over trees, and the score is ``-2^(-E[h] / c(psi))``: in
    [-1, 0), lower is stranger.

Flag: a row is an anomaly when its score is below the ``contamination``
quantile of its group's scores (linear interpolation, computed with a
distributed running count rather than one buffer per group).
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DoubleType,
    IntegerType,
    LongType,
    StructField,
    StructType,
)

from salesmart.operators.ordered import grouped_quantile
from salesmart.operators.small import checked_broadcast

EULER_GAMMA = 0.5772156649015329
GROUP = "_gid"


def average_path_length(n: float) -> float:
    """c(n): mean path length of an unsuccessful search in a binary search tree of n points."""
    if n <= 1:
        return 0.0
    if n == 2:
        return 1.0
    return 2.0 * (math.log(n - 1.0) + EULER_GAMMA) - 2.0 * (n - 1.0) / n


def average_path_length_col(n: Column) -> Column:
    return (
        F.when(n <= 1, F.lit(0.0))
        .when(n == 2, F.lit(1.0))
        .otherwise(F.lit(2.0) * (F.log(n - 1.0) + F.lit(EULER_GAMMA)) - F.lit(2.0) * (n - 1.0) / n)
    )


TREE_SCHEMA = StructType(
    [
        StructField(GROUP, LongType()),
        StructField("tree_id", IntegerType()),
        StructField("psi", IntegerType()),
        StructField("feature", ArrayType(IntegerType())),
        StructField("threshold", ArrayType(DoubleType())),
        StructField("left", ArrayType(IntegerType())),
        StructField("right", ArrayType(IntegerType())),
        StructField("leaf_path", ArrayType(DoubleType())),
    ]
)


def _build_tree(x: np.ndarray, rng: np.random.Generator, max_depth: int):
    """One isolation tree over the rows of ``x`` (NaN never goes left)."""
    feature, threshold, left, right, leaf_path = [], [], [], [], []
    x_lo = np.where(np.isnan(x), np.inf, x)
    x_hi = np.where(np.isnan(x), -np.inf, x)

    def new_node():
        feature.append(-1)
        threshold.append(0.0)
        left.append(-1)
        right.append(-1)
        leaf_path.append(0.0)
        return len(feature) - 1

    root = new_node()
    stack = [(root, np.arange(x.shape[0]), 0)]
    while stack:
        node, idx, depth = stack.pop()
        candidates = None
        if depth < max_depth and idx.size > 1:
            lo = x_lo[idx].min(axis=0)
            hi = x_hi[idx].max(axis=0)
            candidates = np.flatnonzero(np.isfinite(lo) & np.isfinite(hi) & (hi > lo))
        if candidates is None or candidates.size == 0:
            leaf_path[node] = depth + average_path_length(idx.size)
            continue
        j = int(candidates[int(rng.integers(candidates.size))])
        t = float(rng.uniform(lo[j], hi[j]))
        goes_left = x[idx, j] < t
        feature[node] = j
        threshold[node] = t
        lnode = new_node()
        rnode = new_node()
        left[node] = lnode
        right[node] = rnode
        stack.append((rnode, idx[~goes_left], depth + 1))
        stack.append((lnode, idx[goes_left], depth + 1))
    return feature, threshold, left, right, leaf_path


def _forest_builder(features: Sequence[str], seed: int, max_samples: int):
    cols = list(features)

    def build(pdf: pd.DataFrame) -> pd.DataFrame:
        gid = int(pdf[GROUP].iloc[0])
        out = {name: [] for name in TREE_SCHEMA.fieldNames()}
        for tree_id, drawn in pdf.groupby("_tree"):
            # The least draws are the tree's rows, whatever the partitioning and row order.
            x = drawn.sort_values(["_draw", "_key"])[cols].to_numpy(dtype=float)[:max_samples]
            psi, tree_id = x.shape[0], int(tree_id)
            max_depth = int(math.ceil(math.log2(max(psi, 2))))
            rng = np.random.default_rng([seed, tree_id, gid & 0xFFFFFFFF, (gid >> 32) & 0xFFFFFFFF])
            f, t, lft, rgt, lp = _build_tree(x, rng, max_depth)
            for name, value in (
                (GROUP, gid), ("tree_id", tree_id), ("psi", psi), ("feature", f), ("threshold", t),
                ("left", lft), ("right", rgt), ("leaf_path", lp),
            ):
                out[name].append(value)
        return pd.DataFrame(out)

    return build


def _unit_hash(*cols: Column) -> Column:
    """A uniform value in [0, 1) from a hash of the columns."""
    return F.xxhash64(*cols).bitwiseAND(F.lit(0x1FFFFFFFFFFFFF)).cast("double") / F.lit(float(1 << 53))


def fit_forest(
    df: DataFrame,
    features: Sequence[str],
    key: Sequence[str],
    groups: Sequence[str] = (),
    n_trees: int = 100,
    max_samples: int = 256,
    seed: int = 42,
    trees_per_task: int = 10,
) -> DataFrame:
    """Trees of an isolation forest per group, one row per (group, tree)."""
    gid = F.xxhash64(*[F.col(g) for g in groups]) if groups else F.lit(0).cast("long")
    keyed = df.select(
        gid.alias(GROUP),
        F.xxhash64(*[F.col(k) for k in key]).alias("_key"),
        *[F.col(f).cast("double").alias(f) for f in features],
    )
    sizes = keyed.groupBy(GROUP).agg(F.count(F.lit(1)).alias("_n"))
    # Each tree takes the max_samples rows of its whole group with the least
    # draws, hashed from row and tree. Only rows below a draw that leaves half
    # as many again are sent, so a tree's task holds a bounded number of rows.
    def draw(tree: Column) -> Column:
        return _unit_hash(F.lit(seed), tree, F.col("_key"))

    enough = F.lit(1.5 * max_samples) / F.col("_n")
    trees = F.filter(F.sequence(F.lit(0), F.lit(n_trees - 1)), lambda t: draw(t) < enough)
    drawn = keyed.join(checked_broadcast(sizes), GROUP).withColumn("_tree", F.explode(trees)).drop("_n")
    drawn = drawn.withColumn("_draw", draw(F.col("_tree"))).withColumn("_block", F.floor(F.col("_tree") / trees_per_task))
    return drawn.groupBy(GROUP, "_block").applyInPandas(_forest_builder(features, seed, max_samples), TREE_SCHEMA)


#: Rows of a group that are scored together with one copy of its forest.
ROWS_PER_CHUNK = 5_000


def _mean_paths(x: np.ndarray, forest: pa.StructScalar) -> np.ndarray:
    """Mean path length of each row of features ``x`` over all trees of ``forest``, every level walked by all rows at once."""
    trees, total = forest.values, np.zeros(len(x))
    nodes = {name: trees.field(name) for name in ("feature", "threshold", "left", "right", "leaf_path")}
    for i in range(len(trees)):
        feature, threshold, left, right, leaf_path = (column[i].values.to_numpy(zero_copy_only=False) for column in nodes.values())
        at = np.zeros(len(x), np.int64)
        while (inner := np.flatnonzero(left[at] >= 0)).size:
            node = at[inner]
            at[inner] = np.where(x[inner, feature[node]] < threshold[node], left[node], right[node])
        total += leaf_path[at]
    return total / len(trees)


def score_forest(
    df: DataFrame,
    trees: DataFrame,
    features: Sequence[str],
    key: Sequence[str],
    groups: Sequence[str] = (),
) -> DataFrame:
    """Adds ``score`` (-2^(-E[h]/c(psi)), lower is stranger) to every row.

    A group's trees are one array. Its rows come in chunks, and each chunk
    meets the array once, so rows are never multiplied by trees. Rows of a
    group without trees have a null score.
    """
    gid = F.xxhash64(*[F.col(g) for g in groups]) if groups else F.lit(0).cast("long")
    forests = trees.groupBy(GROUP).agg(
        F.max("psi").alias("_psi"), F.collect_list(F.struct("feature", "threshold", "left", "right", "leaf_path")).alias("_forest")
    )
    rows = df.select(gid.alias(GROUP), F.xxhash64(*[F.col(k) for k in key]).alias("_key"), F.struct(*df.columns).alias("_row"))
    sizes = rows.groupBy(GROUP).agg(F.ceil(F.count(F.lit(1)) / ROWS_PER_CHUNK).alias("_chunks"))
    chunks = rows.join(checked_broadcast(sizes), GROUP).groupBy(GROUP, F.pmod("_key", "_chunks").alias("_chunk")).agg(F.collect_list("_row").alias("_rows"))
    inputs = F.transform("_rows", lambda row: F.array(*[F.coalesce(row[f].cast("double"), F.lit(float("nan"))) for f in features]))  # no number is less than another, as null isn't
    met = chunks.join(forests, GROUP, "left").select("_rows", "_psi", F.flatten(inputs).alias("_x"), "_forest")

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                x, forest = batch.column(2)[i].values.to_numpy(zero_copy_only=False).reshape(-1, len(features)), batch.column(3)[i]
                paths = pa.array([_mean_paths(x, forest) if forest.is_valid else [None] * len(x)], pa.list_(pa.float64()))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(i, 1), batch.column(1).slice(i, 1), paths], ["_rows", "_psi", "_paths"])

    kinds = dict(met.dtypes)
    walked = met.mapInArrow(walk, f"_rows {kinds['_rows']}, _psi {kinds['_psi']}, _paths array<double>")
    walked = walked.select("_psi", F.explode(F.arrays_zip("_rows", "_paths")).alias("_scored"))
    c = average_path_length_col(F.col("_psi").cast("double"))
    score = F.when(c > 0, -F.pow(F.lit(2.0), -F.col("_scored._paths") / c)).when(F.col("_psi").isNotNull(), F.lit(-1.0))
    return walked.select("_scored._rows.*", score.alias("score"))


def flag_anomalies(scored: DataFrame, contamination: float = 0.05, groups: Sequence[str] = ()) -> DataFrame:
    """Adds ``is_anomaly``: score strictly below the contamination quantile of its group.

    The quantile is exact with linear interpolation between order
    statistics, computed with a distributed running count.
    """
    cut = grouped_quantile(scored, "score", contamination, groups).withColumnRenamed("quantile", "_cut")
    if groups:
        out = scored.join(checked_broadcast(cut), list(groups), "left")
    else:
        value = cut.first()
        out = scored.withColumn("_cut", F.lit(value["_cut"] if value else None).cast("double"))
    return out.withColumn("is_anomaly", F.coalesce(F.col("score") < F.col("_cut"), F.lit(False))).drop("_cut")
