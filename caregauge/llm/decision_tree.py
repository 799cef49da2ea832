"""A small binary classification tree (CART with Gini impurity) for up to a few thousand labelled rows."""

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class Tree:
    """A decision tree node: either a leaf that predicts ``label`` or a split on ``feature <= threshold``."""

    label: bool = False
    feature: int | None = None
    threshold: float = 0.0
    at_most: "Tree | None" = None
    above: "Tree | None" = None

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        labels: np.ndarray,
        max_depth: int = 14,
        min_leaf: int = 8,
    ) -> "Tree":
        """Fit a tree by splitting greedily while impurity decreases.

        Ties are broken by the first feature and the lowest threshold. A subtree is pruned unless it correctly
        classifies at least ``min_leaf`` more rows than a leaf would.
        """
        leaf = cls(bool(2 * labels.sum() > len(labels)))
        best_impurity = _gini_impurity(labels.sum(), len(labels))
        best_split = None
        for feature, values in enumerate(
            features.T if max_depth and best_impurity else ()
        ):
            impurity, threshold = _find_best_threshold(values, labels, min_leaf)
            if impurity < best_impurity - 1e-9:
                best_impurity = impurity
                best_split = (feature, threshold)
        if best_split is None:
            return leaf
        left_mask = features[:, best_split[0]] <= best_split[1]
        children = (
            cls.fit(features[mask], labels[mask], max_depth - 1, min_leaf)
            for mask in (left_mask, ~left_mask)
        )
        tree = cls(leaf.label, *best_split, *children)
        return (
            tree
            if (tree.predict(features) == labels).sum() - (labels == leaf.label).sum()
            >= min_leaf
            else leaf
        )

    def predict(self, features: np.ndarray) -> np.ndarray:
        """Predict the label of each row."""
        labels = np.full(len(features), self.label)
        if self.feature is not None and len(features):
            left_mask = features[:, self.feature] <= self.threshold
            labels[left_mask], labels[~left_mask] = self.at_most.predict(
                features[left_mask]
            ), self.above.predict(features[~left_mask])
        return labels


def _find_best_threshold(
    values: np.ndarray, labels: np.ndarray, min_leaf: int
) -> tuple[float, float]:
    order = np.argsort(values)
    values = values[order]
    n_positive = np.cumsum(labels[order])
    n_left = np.flatnonzero(values[:-1] < values[1:]) + 1
    n_left = n_left[(n_left >= min_leaf) & (n_left <= len(values) - min_leaf)]
    if not len(n_left):
        return np.inf, 0.0
    impurities = _gini_impurity(n_positive[n_left - 1], n_left) + _gini_impurity(
        n_positive[-1] - n_positive[n_left - 1], len(values) - n_left
    )
    split_index = n_left[impurities.argmin()]
    return impurities.min(), float(values[split_index - 1] + values[split_index]) / 2


def _gini_impurity(n_positive, n_rows):
    return n_positive * (n_rows - n_positive) / np.maximum(n_rows, 1)
