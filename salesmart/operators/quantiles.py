"""Quintile scores by value.

For a measure with ascending non-null values ``v[0..n-1]`` over all rows,
the edges are ``v[floor(k(n-1)/5)]`` for k = 1..4 and a row scores
``1 + #{k : x > edge_k}``. Equal values share a score, some scores may stay
unused, and a lone row scores 1. This is value-based binning with
interpolated quantile edges, closed on the right; it is not ``ntile``,
which splits ties.

Exact edges come from ``order_statistics`` (a distributed running count).
Approximate edges come from ``percentile_approx``, a mergeable sketch of
bounded size, for bases too large to rank exactly.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.operators.ordered import order_statistics, order_statistics_by_column

QUINTILE_KS = (1, 2, 3, 4)


def quintile_ranks(n: int) -> list[int]:
    """0-based ranks of the four quintile edges among n values."""
    return [(k * (n - 1)) // 5 for k in QUINTILE_KS]


def score_from_edges(value: str | Column, edges: Sequence[object]) -> Column:
    x = F.col(value) if isinstance(value, str) else value
    score = F.lit(1)
    for e in edges:
        score = score + F.when(x > F.lit(e), 1).otherwise(0)
    return score.cast("int")


def exact_edges(df: DataFrame, value: str, n: int) -> list[object]:
    ranks = quintile_ranks(n)
    found = order_statistics(df, value, ranks)
    return [found[r] for r in ranks]


def approx_edges(df: DataFrame, value: str, n: int, accuracy: int = 10_000) -> list[object]:
    """Edges whose rank is within about n / accuracy of the exact rank."""
    probs = [(r + 1) / n for r in quintile_ranks(n)]
    row = df.agg(F.percentile_approx(value, probs, accuracy).alias("e")).first()
    return list(row["e"])


def approx_edges_by_column(df: DataFrame, values: Sequence[str], n: int, accuracy: int = 10_000) -> dict[str, list]:
    """Approximate edges of several columns from one aggregate pass of sketches."""
    probs = [(r + 1) / n for r in quintile_ranks(n)]
    row = df.agg(
        *[F.percentile_approx(F.col(v).cast("double"), probs, accuracy).alias(f"e{i}") for i, v in enumerate(values)]
    ).first()
    return {v: list(row[f"e{i}"]) for i, v in enumerate(values)}


def quintile_scores(
    df: DataFrame,
    measures: dict[str, str],
    reversed_measures: Sequence[str] = (),
    exact: bool = True,
    accuracy: int = 10_000,
) -> DataFrame:
    """Adds a quintile score column per measure (``measures`` maps value -> score name).

    Measures in ``reversed_measures`` score ``6 - s`` so that small values
    (for example recency in days) score high.
    """
    n = df.count()
    if n == 0:
        return df.withColumns({out: F.lit(None).cast("int") for out in measures.values()})
    if exact:
        ranks = quintile_ranks(n)
        found = order_statistics_by_column(df, {value: ranks for value in measures})
        edges = {value: [found[value][r] for r in ranks] for value in measures}
    else:
        edges = approx_edges_by_column(df, list(measures), n, accuracy)
    cols = {}
    for value, out in measures.items():
        s = score_from_edges(F.col(value).cast("double"), edges[value])
        cols[out] = (F.lit(6) - s).cast("int") if value in reversed_measures else s
    return df.withColumns(cols)
