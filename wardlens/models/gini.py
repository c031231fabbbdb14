"""Histogram-based Gini split finding, shared by the random forest's tasks."""

from __future__ import annotations

import math
from dataclasses import dataclass, field

import numpy as np

from wardlens.functions.branches import LEAF, Branches
from wardlens.functions.hashing import splitmix64


@dataclass
class GiniTree(Branches):
    """A decision tree that tracks per-class sample counts at each node."""

    counts: np.ndarray = field(default_factory=lambda: np.zeros((1, 2)))
    names: np.ndarray = field(default_factory=lambda: np.zeros(1, dtype=int))
    """A 64-bit ID per node, hashed from its parent's ID and its side (left or right)."""

    def positive_share(self, class_weights: np.ndarray) -> np.ndarray:
        """Return the class-weighted fraction of positive samples at each node."""
        weights = self.counts * class_weights
        return weights[:, 1] / np.maximum(weights.sum(axis=1), np.finfo(float).tiny)

    def grow(
        self,
        nodes: np.ndarray,
        candidate_features: np.ndarray,
        histograms: np.ndarray,
        class_weights: np.ndarray,
        max_features: int,
    ) -> np.ndarray:
        """Split each node on the best of its first ``max_features`` candidate features.

        If those are all constant, fall back to the next ``max_features`` non-constant candidates.
        A node whose candidates are all constant stays a leaf. Returns the new leaves.
        """
        left = histograms.cumsum(axis=-1)
        right = left[..., -1:] - left
        with np.errstate(invalid="ignore"):
            impurity = _impurity(left, class_weights) + _impurity(right, class_weights)
        np.nan_to_num(impurity, copy=False, nan=np.inf)
        is_splittable = np.isfinite(impurity).any(axis=-1)
        impurity[is_splittable[:, :max_features].any(axis=1), max_features:] = np.inf
        impurity[is_splittable.cumsum(axis=1) > max_features] = np.inf

        self.counts[nodes] = left[:, :, 0, -1].T
        split_idx = np.flatnonzero(is_splittable.any(axis=1))
        best = impurity.reshape(len(nodes), -1).argmin(axis=1)[split_idx]
        candidate_idx, last_left = np.divmod(best, histograms.shape[-1])
        n_left = left[:, split_idx, candidate_idx].sum(axis=0)
        first_right = (
            n_left > n_left[np.arange(len(split_idx)), last_left, None]
        ).argmax(axis=1)

        child_counts = np.stack(
            [
                left[:, split_idx, candidate_idx, last_left],
                right[:, split_idx, candidate_idx, last_left],
            ]
        )
        self.counts = np.concatenate(
            [self.counts, child_counts.transpose(2, 0, 1).reshape(-1, 2)]
        )
        child_ids = np.column_stack(
            [splitmix64(self.names[nodes[split_idx]], side) for side in (0, 1)]
        )
        self.names = np.concatenate([self.names, child_ids.astype(int).ravel()])
        return self.split(
            nodes[split_idx],
            candidate_features[split_idx, candidate_idx],
            (last_left + first_right) / 2,
        )


def _impurity(counts: np.ndarray, class_weights: np.ndarray) -> np.ndarray:
    """Return half the Gini impurity times the total weight, or NaN where there are no rows."""
    negative = counts[0] * class_weights[0]
    positive = counts[1] * class_weights[1]
    return negative * positive / (negative + positive)


def class_histograms(
    bins: np.ndarray,
    labels: np.ndarray,
    sample_counts: np.ndarray,
    node_idx: np.ndarray,
    candidate_features: np.ndarray,
) -> np.ndarray:
    """Count samples by class, node, candidate feature and bin; ``node_idx`` maps rows to nodes."""
    shape = (2, len(candidate_features), int(bins.max()) + 1)
    offsets = (labels.astype(int) * len(candidate_features) + node_idx) * shape[-1]
    histograms = [
        np.bincount(
            offsets + _values_at(bins, feature.take(node_idx)),
            sample_counts,
            math.prod(shape),
        )
        for feature in candidate_features.T
    ]
    return np.stack([histogram.reshape(shape) for histogram in histograms], axis=2)


def _values_at(bins: np.ndarray, feature: np.ndarray) -> np.ndarray:
    """Return ``bins[i, feature[i]]`` for each row ``i``."""
    return bins.ravel().take(np.arange(0, bins.size, bins.shape[1]) + feature)


def shuffled_features(node_ids: np.ndarray, n_features: int) -> np.ndarray:
    """Return a random feature permutation for each node, determined only by its ID."""
    return splitmix64(node_ids[:, None] ^ np.arange(n_features), 2).argsort(axis=1)


def grow_subtree(
    bins: np.ndarray,
    labels: np.ndarray,
    sample_counts: np.ndarray,
    class_weights: np.ndarray,
    max_features: int,
    max_depth: int,
    root_id: int,
) -> GiniTree:
    """Grow a tree level by level on rows that fit in one task.

    Stops when every leaf is pure, cannot be split or is at ``max_depth``.
    """
    tree = GiniTree(
        counts=np.bincount(labels, sample_counts, 2)[None, :], names=np.array([root_id])
    )

    def split_nodes(
        n_candidates: int,
        bins: np.ndarray,
        labels: np.ndarray,
        sample_counts: np.ndarray,
        node: np.ndarray,
    ) -> None:
        nodes = np.flatnonzero(np.bincount(node))
        candidate_features = shuffled_features(tree.names[nodes], bins.shape[1])[
            :, :n_candidates
        ]
        node_idx = build_node_index(nodes, len(tree.feature)).take(node)
        histograms = class_histograms(
            bins, labels, sample_counts, node_idx, candidate_features
        )
        tree.grow(nodes, candidate_features, histograms, class_weights, max_features)

    node, sample_counts = np.zeros(len(bins), dtype=int), sample_counts.astype(float)
    is_unsplit = np.zeros(len(bins), dtype=bool)
    for _ in range(max_depth):
        is_active = (tree.counts > 0).all(axis=1).take(node) & ~is_unsplit
        if not is_active.any():
            break
        bins, labels, sample_counts, node = _filter_rows(
            is_active, bins, labels, sample_counts, node
        )
        split_nodes(max_features, bins, labels, sample_counts, node)
        # Most nodes split on the first few features; only the others need to try all of them.
        is_unsplit = (tree.feature == LEAF).take(node)
        if is_unsplit.any():
            split_nodes(
                bins.shape[1],
                *_filter_rows(is_unsplit, bins, labels, sample_counts, node),
            )
            is_unsplit = (tree.feature == LEAF).take(node)
        goes_right = _values_at(bins, tree.feature.take(node)) > tree.threshold.take(
            node
        )
        node = tree.child.take(node) + (goes_right & ~is_unsplit)
    return tree


def _filter_rows(mask: np.ndarray, *arrays: np.ndarray) -> list[np.ndarray]:
    index = np.flatnonzero(mask)
    return [array.take(index, axis=0) for array in arrays]


def build_node_index(nodes: np.ndarray, n_nodes: int) -> np.ndarray:
    """Return each tree node's position in ``nodes``, or -1 if it is absent."""
    positions = np.full(n_nodes, -1)
    positions[nodes] = np.arange(len(nodes))
    return positions
