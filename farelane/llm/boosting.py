"""Gradient-boosted decision trees for binary classification, with monotonic constraints."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from farelane.llm.calibration import sigmoid


@dataclass(frozen=True)
class BoostingParams:
    """Hyperparameters for gradient boosting."""

    trees: int = 60
    depth: int = 3
    learning_rate: float = 0.3
    min_leaf_rows: int = 3
    l2: float = 1.0
    bins: int = 255


@dataclass(frozen=True)
class Forest:
    """Trees stored as flat node arrays. Leaves point to themselves, so extra steps are no-ops."""

    bias: float
    depth: int
    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray

    def margin(self, features: np.ndarray) -> np.ndarray:
        """Return the log odds of each row. Traversal is vectorised over rows and trees."""
        node = np.tile(self.roots, (len(features), 1))
        for _ in range(self.depth):
            goes_right = (
                np.take_along_axis(features, self.feature[node], axis=1)
                > self.threshold[node]
            )
            node = np.where(goes_right, self.right[node], self.left[node])
        return self.bias + self.value[node].sum(axis=1)

    def probability(self, features: np.ndarray) -> np.ndarray:
        return sigmoid(self.margin(features))


def fit_forest(
    features: np.ndarray,
    labels: np.ndarray,
    constraints: Sequence[int],
    params: BoostingParams = BoostingParams(),
) -> Forest:
    """Fit a forest by Newton boosting on the logistic loss. With no training rows, it predicts 0.5.

    `constraints` has one monotonic constraint per feature: 1 makes the probability non-decreasing
    in that feature, -1 makes it non-increasing, and 0 leaves it unconstrained.
    """
    bias = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    builder = _TreeBuilder(features, np.array(constraints), params)
    margins = np.full(len(labels), bias)
    roots = []
    for _ in range(params.trees):
        probs = sigmoid(margins)
        root, updates = builder.add_tree(labels - probs, probs * (1 - probs))
        roots.append(root)
        margins += updates
    return Forest(
        bias, params.depth, np.array(roots), *map(np.array, zip(*builder.nodes))
    )


class _TreeBuilder:
    """Builds trees on binned features as one list of (feature, threshold, left, right, value)."""

    def __init__(
        self, features: np.ndarray, constraints: np.ndarray, params: BoostingParams
    ):
        self.features = features
        self.trends = constraints
        self.boosting = params
        ranks = [np.searchsorted(np.sort(column), column) for column in features.T]
        self.bins = np.transpose(ranks) * params.bins // max(1, len(features))
        self.nodes: list[tuple] = []

    def add_tree(
        self, gradient: np.ndarray, hessian: np.ndarray
    ) -> tuple[int, np.ndarray]:
        """Build a tree and return its root index and its update to each row's log odds."""
        grad_stats = np.stack([gradient, hessian, np.ones(len(gradient))])
        updates = np.zeros(len(gradient))

        def build_node(rows: np.ndarray, depth: int, lower: float, upper: float) -> int:
            node = len(self.nodes)
            value, _ = self._leaf(grad_stats[:, rows].sum(axis=1), lower, upper)
            updates[rows] = update = self.boosting.learning_rate * value
            self.nodes.append((0, np.inf, node, node, update))
            if depth and (
                split := self._best_split(rows, grad_stats[:, rows], lower, upper)
            ):
                feature, split_bin, midpoint = split
                goes_left = self.bins[rows, feature] <= split_bin
                values = self.features[rows, feature]
                threshold = (values[goes_left].max() + values[~goes_left].min()) / 2
                # For a constrained feature, bound both subtrees at the midpoint to stay monotonic.
                constraint = self.trends[feature]
                bounds = (
                    [(lower, midpoint), (midpoint, upper)][::constraint]
                    if constraint
                    else [(lower, upper)] * 2
                )
                left = build_node(rows[goes_left], depth - 1, *bounds[0])
                right = build_node(rows[~goes_left], depth - 1, *bounds[1])
                self.nodes[node] = (feature, threshold, left, right, 0.0)
            return node

        return (
            build_node(np.arange(len(gradient)), self.boosting.depth, -np.inf, np.inf),
            updates,
        )

    def _leaf(
        self, grad_stats: np.ndarray, lower: float, upper: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the optimal bounded leaf value and its gain, given summed gradient statistics."""
        gradient = grad_stats[0]
        hessian = grad_stats[1] + self.boosting.l2
        value = np.clip(gradient / hessian, lower, upper)
        return value, gradient * value - hessian * value**2 / 2

    def _best_split(
        self, rows: np.ndarray, grad_stats: np.ndarray, lower: float, upper: float
    ) -> tuple[int, int, float] | None:
        """Return the best split as (feature, last left bin, midpoint of child values), or None."""
        shape = len(self.trends), self.boosting.bins
        flat_bins = (self.bins[rows] + np.arange(shape[0]) * shape[1]).ravel()
        histograms = [
            np.bincount(flat_bins, np.repeat(stat, shape[0]), np.prod(shape))
            for stat in grad_stats
        ]
        left = np.reshape(histograms, (-1, *shape)).cumsum(axis=2)
        right = left[:, :, -1:] - left
        left_value, left_gain = self._leaf(left, lower, upper)
        right_value, right_gain = self._leaf(right, lower, upper)
        gain = (
            left_gain + right_gain - self._leaf(grad_stats.sum(axis=1), lower, upper)[1]
        )
        gain[np.minimum(left[2], right[2]) < self.boosting.min_leaf_rows] = 0
        gain[self.trends[:, None] * (right_value - left_value) < 0] = 0
        best = np.unravel_index(gain.argmax(), shape)
        return (
            (*best, (left_value[best] + right_value[best]) / 2)
            if gain[best] > 1e-6
            else None
        )
