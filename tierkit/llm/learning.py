"""Bounded labelled samples, deterministic folds and small logistic models."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierkit.session import checkpoint_root


def key_remainder(key: Column, parts: int) -> Column:
    """CRC-32 of the key written as text, modulo ``parts``; null for a null key."""
    return F.crc32(key.cast("string").cast("binary")) % parts


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, max_rows: int,
                    key: str = "doc_id", text: str = "text", extra: tuple[str, ...] = ()) -> DataFrame:
    """(text as bytes, label, extra) of up to ``max_rows`` labelled keys, stored once.

    Keys are taken in the order of a hash, so the sample is even over the
    labels and the same in every run. Repeated labels of a key count once, by
    their largest value; null keys, labels and texts are left out.
    """
    checkpoint_root(docs.sparkSession)
    chosen = (labels.filter(F.col(key).isNotNull() & F.col(label).isNotNull())
              .groupBy(F.col(key).alias("_key"))
              .agg(F.max(label).alias("_label"), *[F.max(c).alias(f"_{c}") for c in extra])
              .orderBy(F.xxhash64("_key"), "_key").limit(max_rows))
    return (docs.join(F.broadcast(chosen), F.col(key) == F.col("_key"))
            .filter(F.col(text).isNotNull())
            .select(F.col(text).cast("binary").alias("text"), F.col("_label").alias("label"),
                    *[F.col(f"_{c}").alias(c) for c in extra])
            .checkpoint())


def softmax(z: np.ndarray) -> np.ndarray:
    e = np.exp(z - z.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def sigmoid(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


def fit_logistic(x: np.ndarray, y: np.ndarray, ridge: float = 1.0, steps: int = 25) -> np.ndarray:
    """Weights of a ridge-penalised logistic regression; column 0 of ``x`` is the constant."""
    w = np.zeros(x.shape[1])
    penalty = np.full(x.shape[1], ridge)
    penalty[0] = 1e-6
    for _ in range(steps):
        p = sigmoid(x @ w)
        gradient = x.T @ (p - y) + penalty * w
        hessian = (x * (p * (1 - p))[:, None]).T @ x + np.diag(penalty)
        move = np.linalg.solve(hessian, gradient)
        w -= move
        if np.abs(move).max() < 1e-8:
            break
    return w


def fit_softmax(x: np.ndarray, y: np.ndarray, classes: int, ridge: float = 1e-3, steps: int = 300) -> np.ndarray:
    """Weights (features x classes) of a multinomial logistic regression, by accelerated gradient descent."""
    w = np.zeros((x.shape[1], classes))
    ahead, momentum = w, 1.0
    target = np.eye(classes)[y]
    rate = 1 / (0.5 * np.linalg.norm(x, axis=1).max(initial=1.0) ** 2 + ridge)
    for _ in range(steps):
        fresh = ahead - rate * (x.T @ (softmax(x @ ahead) - target) / len(x) + ridge * ahead)
        following = (1 + np.sqrt(1 + 4 * momentum ** 2)) / 2
        ahead = fresh + (momentum - 1) / following * (fresh - w)
        w, momentum = fresh, following
    return w
