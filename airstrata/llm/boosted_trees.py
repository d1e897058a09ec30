"""Gradient-boosted trees, trained on a bounded sample and evaluated as a single SQL expression."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import exp, expr


@dataclass(frozen=True)
class Split:
    """An internal tree node. Each child is another split or a leaf's log-odds contribution."""

    feature: str
    threshold: float
    at_most: "Split | float"
    above: "Split | float"


@dataclass(frozen=True)
class BoostingConfig:
    """Hyperparameters for Newton boosting with logistic loss and quantile split candidates."""

    trees: int = 30
    depth: int = 3
    learning_rate: float = 0.3
    l2: float = 1.0
    bins: int = 64

    def fit(
        self, feature_names: Sequence[str], samples: np.ndarray, labels: np.ndarray
    ) -> list[Split | float]:
        """Fit trees whose outputs sum to the log-odds of label 1. Empty input returns no trees."""
        if not len(samples):
            return []
        quantiles = np.linspace(0, 1, self.bins + 1)
        edges = [
            np.unique(np.quantile(values, quantiles, method="lower"))
            for values in samples.T
        ]
        binned = np.array(
            [np.searchsorted(*pair) for pair in zip(edges, samples.T, strict=True)]
        )
        log_odds = np.zeros(len(samples))

        def grow_tree(
            indices: np.ndarray, grad: np.ndarray, hess: np.ndarray, depth: int
        ):
            """Build the subtree for these samples and add its leaf values to their log-odds."""
            grad_hess = grad[indices], hess[indices]
            if depth and (
                best_split := self._best_split(binned[:, indices], *grad_hess)
            ):
                feature, split_bin = best_split
                is_left = binned[feature, indices] <= split_bin
                children = (
                    grow_tree(indices[mask], grad, hess, depth - 1)
                    for mask in (is_left, ~is_left)
                )
                return Split(
                    feature_names[feature], float(edges[feature][split_bin]), *children
                )
            leaf_value = (
                -self.learning_rate
                * grad_hess[0].sum()
                / (grad_hess[1].sum() + self.l2)
            )
            log_odds[indices] += leaf_value
            return float(leaf_value)

        ensemble = []
        for _ in range(self.trees):
            p = np.exp(-np.logaddexp(0, -log_odds))
            ensemble.append(
                grow_tree(np.arange(len(samples)), p - labels, p * (1 - p), self.depth)
            )
        return ensemble

    def _best_split(self, binned: np.ndarray, grad: np.ndarray, hess: np.ndarray):
        """Return the feature and bin with the highest gain, or None if no split reduces loss."""
        g, h = (
            np.cumsum(
                [np.bincount(bins, weights, self.bins + 1) for bins in binned], axis=1
            )
            for weights in (grad, hess)
        )
        score = g**2 / (h + self.l2) + (g[:, -1:] - g) ** 2 / (h[:, -1:] - h + self.l2)
        gain = score - score[:, -1:]
        return (
            np.unravel_index(gain.argmax(), gain.shape) if gain.max() > 1e-6 else None
        )


def probability(ensemble: Sequence[Split | float]) -> Column:
    """Return the predicted probability of label 1. Column names must match the feature names."""
    return 1 / (1 + exp(-expr(" + ".join(map(_tree_to_sql, [0.0, *ensemble])))))


def _tree_to_sql(node: Split | float) -> str:
    if not isinstance(node, Split):
        return f"({node!r}D)"
    condition = f"`{node.feature}` <= {node.threshold!r}D"
    return f"if({condition}, {_tree_to_sql(node.at_most)}, {_tree_to_sql(node.above)})"
