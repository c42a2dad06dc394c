"""Gradient-boosted oblivious trees, trained on a bounded sample and evaluated as a single Spark expression.

All nodes at one level of an oblivious tree share the same split, so the split outcomes form the bits of the
leaf index. The ensemble therefore needs only a constant array and two ``aggregate`` calls, regardless of its size.
"""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from liftlake.llm.pii.arrays import let
from liftlake.llm.training import sigmoid


@dataclass(frozen=True)
class Split:
    feature: int
    above: int


@dataclass(frozen=True)
class Tree:
    splits: list[Split]
    leaves: list[float]


@dataclass(frozen=True)
class BoostedTrees:
    trees: list[Tree]

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        labels: np.ndarray,
        count: int = 60,
        depth: int = 4,
        learning_rate: float = 0.4,
    ) -> BoostedTrees:
        """Fit ``count`` trees to integer features, each a Newton step on the logistic loss (Friedman 2001)."""
        feature_bins = [np.unique(column, return_inverse=True) for column in features.T]
        trees, margins = [], np.zeros(len(labels))
        for _ in range(count):
            probabilities = sigmoid(margins)
            residuals = labels - probabilities
            hessians = probabilities * (1 - probabilities)
            splits = []
            leaf_indices = np.zeros(len(labels), np.int64)
            for level in range(depth):
                splits.append(
                    _find_best_split(
                        feature_bins, leaf_indices, 2**level, residuals, hessians
                    )
                )
                leaf_indices = 2 * leaf_indices + (
                    features[:, splits[-1].feature] > splits[-1].above
                )
            leaf_values = (
                learning_rate
                * np.bincount(leaf_indices, residuals, 2**depth)
                / (np.bincount(leaf_indices, hessians, 2**depth) + 1)
            )
            trees.append(Tree(splits, leaf_values.tolist()))
            margins += leaf_values[leaf_indices]
        return cls(trees)

    def margins(self, features: np.ndarray) -> np.ndarray:
        margins = np.zeros(len(features))
        for tree in self.trees:
            split_bits = np.column_stack(
                [features[:, split.feature] > split.above for split in tree.splits]
            )
            margins += np.array(tree.leaves)[
                split_bits @ 2 ** np.arange(len(tree.splits))[::-1]
            ]
        return margins

    def margin(self, features: Column) -> Column:
        """Return the Spark expression equivalent of ``margins`` for an array column of features."""
        schema = "array<struct<splits:array<struct<feature:int,above:int>>,leaves:array<double>>>"
        trees = F.from_json(F.lit(json.dumps(asdict(self)["trees"])), schema)

        def get_leaf_value(tree: Column, values: Column) -> Column:
            def descend(node: Column, split: Column) -> Column:
                return 2 * node + (values[split["feature"]] > split["above"]).cast(
                    "int"
                )

            return tree["leaves"][F.aggregate(tree["splits"], F.lit(0), descend)]

        def sum_leaf_values(values: Column) -> Column:
            return F.aggregate(
                trees, F.lit(0.0), lambda acc, tree: acc + get_leaf_value(tree, values)
            )

        return let(features, sum_leaf_values)


def _find_best_split(
    feature_bins: list[tuple[np.ndarray, ...]],
    node_indices: np.ndarray,
    count: int,
    residuals: np.ndarray,
    hessians: np.ndarray,
) -> Split:
    """Return the split that reduces the loss most when applied to all ``count`` nodes of a level."""
    best_split, best_gain = None, -1.0
    for feature, (values, bin_indices) in enumerate(feature_bins):
        cum_residuals, cum_hessians = (
            np.bincount(
                node_indices * len(values) + bin_indices, weights, count * len(values)
            )
            .reshape(count, -1)
            .cumsum(1)
            for weights in (residuals, hessians)
        )
        left_gain = cum_residuals**2 / (cum_hessians + 1)
        right_gain = (cum_residuals[:, -1:] - cum_residuals) ** 2 / (
            cum_hessians[:, -1:] - cum_hessians + 1
        )
        gains = (left_gain + right_gain).sum(0)
        if gains.max() > best_gain:
            best_split = Split(feature, int(values[gains.argmax()]))
            best_gain = gains.max()
    return best_split
