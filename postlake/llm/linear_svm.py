"""A linear support vector machine, its training sample, and scores from 0 to 1."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, most: int) -> tuple[list[str], np.ndarray]:
    """Texts and labels (0 or 1) of at most ``most`` labelled documents, half of
    them from each class where there are enough.

    Documents are drawn by a hash of their id, so the same come again. The few
    chosen labels are sent to the documents; no text is shuffled.
    """
    known = labels.where(F.col(label).isin(0, 1) & F.col("doc_id").isNotNull()).select(
        "doc_id", F.col(label).cast("int").alias("y")).distinct()
    by_hash = (F.xxhash64("doc_id"), F.col("doc_id"))
    halves = [known.where(F.col("y") == y).orderBy(*by_hash).limit(most // 2) for y in (0, 1)]
    chosen = F.broadcast(halves[0].union(halves[1]))  # at most ``most`` rows
    rows = (docs.select("doc_id", "text").join(chosen, "doc_id").where("text IS NOT NULL")
            .select("text", "y").distinct().toPandas().sort_values(["text", "y"]))
    return rows["text"].tolist(), rows["y"].to_numpy(np.int64)


def fit_hinge(features: list[tuple[np.ndarray, np.ndarray]], positive: np.ndarray, width: int,
              cost: float | np.ndarray = 1.0, rounds: int = 20, seed: int = 0) -> np.ndarray:
    """Weights that minimise the hinge loss, by dual coordinate descent.

    Each row is given by the places and values of its non-zero features. Each
    step solves for the dual variable of one row alone. Rows of the rarer class
    cost more, so that both classes weigh the same. ``cost`` may differ by row.
    """
    weights, alpha = np.zeros(width), np.zeros(len(features))
    sign = np.where(positive, 1.0, -1.0)
    share = np.where(positive, positive.mean(), 1 - positive.mean())
    limit = cost / (2 * np.maximum(share, 1e-9))
    squares = [max(float(values @ values), 1e-12) for _, values in features]
    random = np.random.default_rng(seed)
    for _ in range(rounds):
        moved = 0.0
        for row in random.permutation(len(features)):
            places, values = features[row]
            gradient = sign[row] * (weights[places] @ values) - 1
            new = min(max(alpha[row] - gradient / squares[row], 0.0), limit[row])
            if new != alpha[row]:
                weights[places] += (new - alpha[row]) * sign[row] * values
                moved = max(moved, abs(new - alpha[row]) / limit[row])
                alpha[row] = new
        if moved < 1e-3:
            break
    return weights


def fit_chance(margins: np.ndarray, positive: np.ndarray, rounds: int = 50) -> tuple[float, float]:
    """``(a, b)`` such that ``1 / (1 + exp(-(a * margin + b)))`` is the chance of
    the positive class (Platt's scaling, with his softened targets)."""
    n = positive.sum()
    target = np.where(positive, (n + 1) / (n + 2), 1 / (len(positive) - n + 2))
    x = np.stack([margins, np.ones(len(margins))], axis=1)
    fit = np.zeros(2)
    for _ in range(rounds):
        p = chance(x @ fit)
        slope = x.T @ (target - p) - 1e-3 * fit
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2), slope)
        fit += step / max(1.0, np.abs(step).max() / 2)
    return float(max(fit[0], 0.0)), float(fit[1])


class FixedScore:
    """Stands in for a model where the labels don't show both classes: every text gets
    the share of the positive class, 0 without labels."""

    def __init__(self, positive: np.ndarray):
        self.share = float(positive.mean()) if len(positive) else 0.0

    def score(self, texts: list[str]) -> np.ndarray:
        return np.full(len(texts), self.share)


def chance(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -500, 500)))


def score_texts(docs: DataFrame, model, threshold: float) -> DataFrame:
    """``doc_id``, ``score`` (``model.score`` of the text, null read as empty) and
    ``predicted`` for every row. The model has a fixed size and is broadcast."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches):
        for batch in batches:
            scores = shared.value.score([text or "" for text in batch.column("text").to_pylist()])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(scores, pa.float64()),
                 pa.array((scores >= threshold).astype(np.int32))], ["doc_id", "score", "predicted"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, score double, predicted int")
