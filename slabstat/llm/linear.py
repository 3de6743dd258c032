"""Sparse logistic regression with follow-the-regularised-leader updates.

Per-coordinate learning rates suit hashed text features, most of which are
rare, and the L1 term leaves the weights of uninformative ones at zero.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -35, 35)))


def train(rows: Iterable[tuple[np.ndarray, np.ndarray | float, float]], dims: int, epochs: int = 4, alpha: float = 0.3,
          beta: float = 1.0, l1: float = 0.1, l2: float = 1.0, seed: int = 7) -> np.ndarray:
    """Weights, the last one being the bias, from rows of (features without
    repeats, their values or one for all, target from 0 to 1). Without rows all weights are zero."""
    rows = list(rows)
    z, n = np.zeros(dims + 1), np.zeros(dims + 1)

    def weights(z: np.ndarray, n: np.ndarray) -> np.ndarray:
        return np.where(np.abs(z) <= l1, 0.0, (np.sign(z) * l1 - z) / ((beta + np.sqrt(n)) / alpha + l2))

    order = np.random.default_rng(seed)
    for _ in range(epochs):
        for k in order.permutation(len(rows)):
            features, values, target = rows[k]
            at = np.append(features, dims)
            values = np.append(np.broadcast_to(values, len(features)), 1.0)
            w = weights(z[at], n[at])
            slope = (sigmoid(w @ values) - target) * values
            step = (np.sqrt(n[at] + slope ** 2) - np.sqrt(n[at])) / alpha
            z[at] += slope - step * w
            n[at] += slope ** 2
    return weights(z, n)


def train_in_task(sample: DataFrame, dims: int) -> np.ndarray:
    """`train` over a bounded `sample` (label, features, shares) inside one
    task: its rows never reach the driver, only the weights do. The order in
    which rows arrive changes nothing."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [row for batch in batches for row in zip(*(
            batch.column(c).to_numpy(zero_copy_only=False) for c in ("features", "shares", "label")))]
        rows.sort(key=lambda r: (len(r[0]), r[2], r[0].tobytes()))
        yield pa.record_batch([pa.array([train(rows, dims)])], ["weights"])

    weights = sample.repartition(1).mapInArrow(scan, "weights array<double>").toArrow().column("weights")
    return weights[0].values.to_numpy() if len(weights) else np.zeros(dims + 1)
