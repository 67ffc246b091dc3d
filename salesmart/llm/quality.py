"""Text quality by naive-Bayes support vectors.

A document is the set of its byte n-grams. Each n-gram's indicator is scaled
by the log ratio of its frequency in good and in bad documents, and a linear
model is fitted on the scaled indicators with hinge loss by dual coordinate
descent. The ratios are counted over all labelled documents; only the linear
fit, which sees one document after another, takes a bounded sample.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.llm.columns import uniform

#: Bytes of an n-gram, and bits of the number of cells that n-grams are hashed to.
GRAM, CELL_BITS = 3, 18
CELLS = 1 << CELL_BITS
#: Labelled documents used by the linear fit, and by the calibration after it.
FIT_DOCS, CALIBRATION_DOCS = 6000, 2000
#: Added to every n-gram's count in each class.
SMOOTHING = 1.0
#: Cost of a wrong side, and passes over the sample.
COST, PASSES = 1.0, 12


class QualityModel(NamedTuple):
    weights: np.ndarray  # by cell, times the cell's ratio
    ratios: np.ndarray  # by cell
    bias: float
    slope: float  # of the logistic curve from margin to score
    shift: float


def grams(text: pa.StringScalar) -> np.ndarray:
    """Cells of the distinct n-grams of a text, padded by spaces; a null text counts as empty."""
    buffer = text.as_buffer() if text.is_valid else b""
    data = np.concatenate([[32, 32], np.frombuffer(buffer, np.uint8), [32, 32]]).astype(np.uint32)
    code = data[: len(data) - GRAM + 1].copy()
    for j in range(1, GRAM):
        code = (code << 8) | data[j : len(data) - GRAM + 1 + j]
    return np.unique((code * np.uint32(0x9E3779B1)) >> np.uint32(32 - CELL_BITS))


def fit_linear(rows: list[np.ndarray], signs: np.ndarray, ratios: np.ndarray, seed: int = 3) -> tuple[np.ndarray, float]:
    """Weights and bias with the least hinge loss over ``rows`` of cells, whose indicators are scaled by ``ratios``.

    Dual coordinate descent: each step sets one document's multiplier to its
    best value between 0 and ``COST``. Rows are scaled to length 1, one at a
    time, so that only their cells are held.
    """
    lengths = [max(1e-9, float(np.sqrt(v @ v))) for v in (ratios[r] for r in rows)]
    weights, bias, alpha = np.zeros(len(ratios)), 0.0, np.zeros(len(rows))
    order = np.random.default_rng(seed)
    for _ in range(PASSES):
        for i in order.permutation(len(rows)):
            values = ratios[rows[i]] / lengths[i]
            slope = signs[i] * (weights[rows[i]] @ values + bias) - 1
            new = min(max(alpha[i] - slope / 2, 0.0), COST)  # 2: squared length with the bias term
            if new != alpha[i]:
                step = (new - alpha[i]) * signs[i]
                weights[rows[i]] += step * values
                bias += step
                alpha[i] = new
    return weights, bias


def calibrate(margins: np.ndarray, good: np.ndarray) -> tuple[float, float]:
    """Slope and shift of the logistic curve that fits ``good`` best, by Newton's method."""
    n1, n0 = good.sum(), (~good).sum()
    target = np.where(good, (n1 + 1) / (n1 + 2), 1 / (n0 + 2))
    x, at = np.column_stack([margins, np.ones(len(margins))]), np.array([1.0, 0.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ at, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2), x.T @ (p - target) + 1e-3 * at)
        at = at - step
        if np.abs(step).max() < 1e-6:
            break
    return float(at[0]), float(at[1])


def _ratios(labelled: DataFrame) -> np.ndarray:
    """By cell, the log of its frequency in good over that in bad documents, over all rows (text, good)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2, CELLS), np.int64)
        for batch in batches:
            for text, good in zip(batch.column(0), batch.column(1).to_pylist()):
                counts[int(good), grams(text)] += 1
        cells = np.flatnonzero(counts.any(axis=0))
        yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(counts[0, cells]), pa.array(counts[1, cells])], ["cell", "bad", "good"])

    sums = labelled.mapInArrow(count, "cell long, bad long, good long").groupBy("cell").agg(F.sum("bad").alias("bad"), F.sum("good").alias("good"))
    table = sums.toArrow()  # at most one row for each cell
    counts = np.full((2, CELLS), SMOOTHING)
    for row, name in enumerate(("bad", "good")):
        counts[row, table.column("cell").to_numpy()] += table.column(name).to_numpy()
    return np.log(counts[1] / counts[1].sum()) - np.log(counts[0] / counts[0].sum())


def fit_quality(docs: DataFrame, good: Column, text_col: str = "text", id_col: str = "doc_id") -> QualityModel:
    """A model of ``good`` (true or false; rows where it is null are left out) from the texts of ``docs``.

    The linear fit and its calibration take ``FIT_DOCS + CALIBRATION_DOCS``
    rows, the first of a somewhat larger draw by the ids' hashes. Where these are all good,
    all bad or none, every text scores the same: their smoothed share of good ones.
    """
    labelled = docs.select(F.col(text_col).alias("text"), good.cast("boolean").alias("good"), F.col(id_col).alias("id")).filter("good is not null")
    ratios = _ratios(labelled.select("text", "good"))

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells = [grams(t).astype("<u4").tobytes() for t in batch.column(0)]
            yield pa.RecordBatch.from_arrays([pa.array(cells, pa.binary()), batch.column(1)], ["cells", "good"])

    # The share that makes the sample is known from the count, so no text is sorted.
    wanted = FIT_DOCS + CALIBRATION_DOCS
    share = min(1.0, 1.2 * wanted / max(1, labelled.count()))
    sample = labelled.filter(uniform(F.col("id"), F.lit("quality")) < share).limit(wanted).select("text", "good")
    rows = sample.mapInArrow(features, "cells binary, good boolean").toArrow()
    cells = [np.frombuffer(c.as_buffer(), "<u4") for c in rows.column("cells")]
    is_good = np.array(rows.column("good").to_pylist(), bool)
    if is_good.all() or not is_good.any():
        odds = (is_good.sum() + 1) / ((~is_good).sum() + 1)
        return QualityModel(np.zeros(CELLS, np.float32), np.zeros(CELLS, np.float32), 0.0, 0.0, float(np.log(odds)))
    cut = max(1, len(cells) * FIT_DOCS // wanted)
    weights, bias = fit_linear(cells[:cut], np.where(is_good[:cut], 1.0, -1.0), ratios)
    weights *= ratios
    margins = np.array([_margin(c, weights, ratios, bias) for c in cells[cut:]])
    slope, shift = calibrate(margins, is_good[cut:])
    return QualityModel(weights.astype(np.float32), ratios.astype(np.float32), bias, slope, shift)


def _margin(cells: np.ndarray, weights: np.ndarray, ratios: np.ndarray, bias: float) -> float:
    scale = ratios[cells]
    return float(weights[cells].sum() / max(1e-9, float(np.sqrt(scale @ scale))) + bias)


def score_quality(docs: DataFrame, model: QualityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document its id and ``score``, the chance (0 to 1) that it is good.

    Null and empty texts are scored alike, as spaces. Other
    columns are ignored. An empty table gives an empty result.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = shared.value
        for batch in batches:
            margins = np.array([_margin(grams(t), m.weights, m.ratios, m.bias) for t in batch.column(1)])
            scores = 1 / (1 + np.exp(-np.clip(m.slope * margins + m.shift, -30, 30)))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores, pa.float64())], [id_col, "score"])

    kind = dict(docs.dtypes)[id_col]
    return docs.select(F.col(id_col), F.col(text_col)).mapInArrow(score, f"`{id_col}` {kind}, score double")
