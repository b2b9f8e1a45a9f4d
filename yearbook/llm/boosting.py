"""Gradient-boosted trees for binary classification, with monotonic constraints, stored as flat node arrays."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from yearbook.llm.training import sigmoid


class Forest(NamedTuple):
    """A tree ensemble in parallel node arrays. Leaves point to themselves, so every traversal takes ``depth`` steps."""

    features: np.ndarray
    thresholds: np.ndarray
    lefts: np.ndarray
    rights: np.ndarray
    values: np.ndarray
    roots: np.ndarray
    depth: int
    prior: float

    def probabilities(self, rows: np.ndarray) -> np.ndarray:
        """Predict the probability of label 1 for each feature row, vectorized over all rows and trees."""
        nodes = np.tile(self.roots, (len(rows), 1))
        for _ in range(self.depth):
            goes_left = (
                np.take_along_axis(rows, self.features[nodes], axis=1)
                <= self.thresholds[nodes]
            )
            nodes = np.where(goes_left, self.lefts[nodes], self.rights[nodes])
        return sigmoid(self.prior + self.values[nodes].sum(axis=1))


@dataclass(frozen=True)
class Booster:
    """Hyperparameters for histogram-based Newton boosting with logistic loss."""

    trees: int = 60
    depth: int = 3
    rate: float = 0.3
    bins: int = 64
    penalty: float = 1.0
    min_leaf_rows: int = 3

    def fit(
        self, rows: np.ndarray, labels: np.ndarray, directions: Sequence[int]
    ) -> Forest:
        """Fit the ensemble to the feature rows. With no training rows, every predicted probability is 0.5.

        ``directions`` sets the monotonic constraint for each feature: 1 for non-decreasing predictions, -1 for
        non-increasing, and 0 for unconstrained.
        """
        bin_edges = [_compute_bin_thresholds(column, self.bins) for column in rows.T]
        binned = np.column_stack(
            [
                np.searchsorted(edges, column)
                for edges, column in zip(bin_edges, rows.T, strict=True)
            ]
        )
        prior = float(np.log((labels.sum() + 1) / ((1 - labels).sum() + 1)))
        builder = _TreeBuilder(
            self, binned, bin_edges, np.array(directions), np.full(len(rows), prior)
        )
        roots = [builder.add_tree(labels) for _ in range(self.trees)]
        return Forest(
            *map(np.array, zip(*builder.nodes, strict=True)),
            np.array(roots),
            self.depth,
            prior,
        )


class _TreeBuilder:
    """Builds trees sequentially into a shared node list, updating the margins of the training rows."""

    def __init__(
        self,
        settings: Booster,
        binned: np.ndarray,
        bin_edges: list[np.ndarray],
        directions: np.ndarray,
        margins: np.ndarray,
    ) -> None:
        self.settings = settings
        self.directions = directions
        self.binned = binned
        self.cuts = bin_edges
        self.margins = margins
        self.nodes: list[tuple[int, float, int, int, float]] = []

    def add_tree(self, labels: np.ndarray) -> int:
        probs = sigmoid(self.margins)
        # Per-row gradient and Hessian of the loss, plus a 1 for counting rows.
        stats = np.stack([probs - labels, probs * (1 - probs), np.ones(len(labels))])
        return self._grow(
            np.arange(len(labels)), stats, self.settings.depth, -np.inf, np.inf
        )

    def _grow(
        self,
        row_ids: np.ndarray,
        stats: np.ndarray,
        depth: int,
        min_value: float,
        max_value: float,
    ) -> int:
        """Add a subtree with leaf values between ``min_value`` and ``max_value``, and return its root index."""
        node = len(self.nodes)
        value = (
            self.settings.rate
            * self._best_value(stats[:, row_ids].sum(axis=1), min_value, max_value)[0]
        )
        self.nodes.append((0, np.inf, node, node, value))
        split = (
            self._best_split(row_ids, stats, min_value, max_value) if depth else None
        )
        if split is None:
            self.margins[row_ids] += value
            return node

        feature, last_left_bin, midpoint = split
        # Propagate a constrained split's bounds to its subtrees, or deeper splits could violate monotonicity.
        left_range = right_range = (min_value, max_value)
        if direction := self.directions[feature]:
            left_range, right_range = ((min_value, midpoint), (midpoint, max_value))[
                ::direction
            ]
        goes_left = self.binned[row_ids, feature] <= last_left_bin
        left = self._grow(row_ids[goes_left], stats, depth - 1, *left_range)
        right = self._grow(row_ids[~goes_left], stats, depth - 1, *right_range)
        self.nodes[node] = (
            feature,
            self.cuts[feature][last_left_bin],
            left,
            right,
            0.0,
        )
        return node

    def _best_split(
        self, row_ids: np.ndarray, stats: np.ndarray, min_value: float, max_value: float
    ) -> tuple[int, int, float] | None:
        """Return the best split as (feature, last left bin, midpoint of child values), or None if there is no gain."""
        num_features = self.binned.shape[1]
        num_bins = self.settings.bins
        flat_bins = (self.binned[row_ids] + np.arange(num_features) * num_bins).ravel()
        histograms = [
            np.bincount(
                flat_bins,
                np.repeat(stat[row_ids], num_features),
                num_features * num_bins,
            )
            for stat in stats
        ]
        left = np.reshape(histograms, (len(stats), num_features, num_bins)).cumsum(
            axis=2
        )
        parent = left[:, :, -1:]
        (left_value, left_gain), (right_value, right_gain), (_, parent_gain) = (
            self._best_value(sums, min_value, max_value)
            for sums in (left, parent - left, parent)
        )
        is_valid = (
            np.minimum(left[2], (parent - left)[2]) >= self.settings.min_leaf_rows
        )
        is_valid &= self.directions[:, None] * (right_value - left_value) >= 0
        gains = np.where(is_valid, left_gain + right_gain - parent_gain, 0)
        best = np.unravel_index(gains.argmax(), gains.shape)
        return (
            (*best, (left_value[best] + right_value[best]) / 2)
            if gains[best] > 1e-6
            else None
        )

    def _best_value(
        self, sums: np.ndarray, min_value: float, max_value: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the optimal leaf value within the bounds and its loss reduction."""
        gradient = sums[0]
        hessian = sums[1] + self.settings.penalty
        value = np.clip(-gradient / hessian, min_value, max_value)
        return value, -(gradient * value + hessian * value**2 / 2)


def _compute_bin_thresholds(column: np.ndarray, num_bins: int) -> np.ndarray:
    """Return fewer than ``num_bins`` midpoints between adjacent values, chosen at quantiles and in the widest gaps."""
    values = np.unique(column)
    midpoints = (values[:-1] + values[1:]) / 2
    if len(midpoints) < num_bins:
        return midpoints
    gap_indices = np.argsort(np.diff(values))[len(midpoints) - num_bins // 4 :]
    quantile_indices = np.linspace(
        0, len(midpoints) - 1, num_bins - 1 - len(gap_indices)
    ).astype(int)
    return midpoints[np.union1d(quantile_indices, gap_indices)]
