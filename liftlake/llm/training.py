"""Shared classifier utilities: bounded sampling of labelled texts and probability calibration."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from liftlake.llm.columns import to_valid_utf8


def sample_texts(
    docs: DataFrame,
    labels: DataFrame,
    label: Column,
    limit: int,
    id_column: str,
    text_column: str,
) -> DataFrame:
    """Return a deterministic sample of at most ``limit`` distinct (``text``, ``label``) pairs.

    Ids are sampled from ``labels`` by hash, so only ``limit`` ids are broadcast and only their texts are
    shuffled. Null ids and labels are dropped. If an id has multiple texts, the lexicographically smallest is used.
    """
    valid_labels = (
        labels.select(F.col(id_column).alias("id"), label.cast("int").alias("label"))
        .dropna()
        .distinct()
    )
    sampled_labels = valid_labels.orderBy(F.xxhash64("id"), "id", "label").limit(limit)
    texts = docs.select(
        F.col(id_column).alias("id"), to_valid_utf8(text_column).alias("text")
    )
    deduplicated = (
        texts.join(F.broadcast(sampled_labels), "id")
        .groupBy("id", "label")
        .agg(F.min("text").alias("text"))
    )
    return deduplicated.select("text", "label").distinct()


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)


@dataclass(frozen=True)
class Calibration:
    """Platt scaling: maps a margin to the probability of label 1 with a sigmoid (Platt 1999)."""

    slope: float = 1.0
    intercept: float = 0.0

    @classmethod
    def fit(
        cls, margins: np.ndarray, labels: np.ndarray, max_iter: int = 100
    ) -> Calibration:
        """Fit with Newton's method. Label smoothing keeps the slope finite when the classes are perfectly separable.

        Uninformative margins give the smoothed positive rate, and empty input gives a probability of 0.5.
        """
        if not len(margins):
            return cls(0.0, 0.0)
        num_positive = np.count_nonzero(labels)
        targets = np.where(
            labels,
            (num_positive + 1) / (num_positive + 2),
            1 / (len(labels) - num_positive + 2),
        )
        mean = margins.mean()
        std = max(margins.std(), 1e-9)
        inputs = np.column_stack([(margins - mean) / std, np.ones(len(margins))])

        def loss(weights: np.ndarray) -> float:
            return np.sum(
                np.logaddexp(0, inputs @ weights) - targets * (inputs @ weights)
            )

        weights = np.zeros(2)
        for _ in range(max_iter):
            probs = sigmoid(inputs @ weights)
            hessian = (inputs.T * (probs * (1 - probs))) @ inputs + 1e-6 * np.eye(2)
            step = np.linalg.solve(hessian, inputs.T @ (probs - targets))
            weights = min(
                (weights - step / 2**halvings for halvings in range(8)), key=loss
            )
            if np.abs(step).max() < 1e-8:
                break
        return cls(float(weights[0] / std), float(weights[1] - weights[0] * mean / std))

    def of(self, margins: np.ndarray) -> np.ndarray:
        return sigmoid(self.slope * margins + self.intercept)

    def probability(self, margin: Column) -> Column:
        return 0.5 + 0.5 * F.tanh((self.slope * margin + self.intercept) / 2)
