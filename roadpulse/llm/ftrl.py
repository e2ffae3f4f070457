"""Sparse multinomial logistic regression, trained with follow-the-regularised-leader."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np


def softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(-1, keepdims=True))
    return e / e.sum(-1, keepdims=True)


def train(
    rows: Sequence[tuple[np.ndarray, np.ndarray, int]], features: int, classes: int,
    alpha: float = 0.3, beta: float = 1.0, l1: float = 0.5, l2: float = 0.1, epochs: int = 3, seed: int = 5,
) -> np.ndarray:
    """Weights (features + 1, classes); the last row is the bias. Rows: feature ids, values, class.

    The elastic net (l1, l2) keeps weights of uninformative features at exactly zero.
    """
    z, n = np.zeros((features + 1, classes)), np.zeros((features + 1, classes))

    def weights(z: np.ndarray, n: np.ndarray, l1: np.ndarray) -> np.ndarray:
        return -np.sign(z) * np.maximum(np.abs(z) - l1, 0) / ((beta + np.sqrt(n)) / alpha + l2)

    rng = np.random.default_rng(seed)
    for _ in range(epochs):
        for i in rng.permutation(len(rows)):
            at, x, label = rows[i]
            at, x = np.append(at, features), np.append(x, 1.0)
            free = np.where(at == features, 0.0, l1)[:, None]
            w = weights(z[at], n[at], free)
            error = softmax(x @ w)
            error[label] -= 1
            g = x[:, None] * error
            after = n[at] + g * g
            z[at] += g - (np.sqrt(after) - np.sqrt(n[at])) / alpha * w
            n[at] = after
    limit = np.full((features + 1, 1), l1)
    limit[-1] = 0
    return weights(z, n, limit)


def temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """The temperature under which held-back rows are most likely; 1 without rows."""
    if not len(labels):
        return 1.0
    grid = np.geomspace(0.05, 20, 121)
    loss = [-np.log(softmax(logits / t)[np.arange(len(labels)), labels] + 1e-12).mean() for t in grid]
    return float(grid[int(np.argmin(loss))])
