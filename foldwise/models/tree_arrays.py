"""Regression trees over binned features, stored as arrays for vectorized scoring of many trees on a batch of rows."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from itertools import accumulate

import numpy as np

NODE = np.dtype(
    [
        ("feature", "i4"),
        ("threshold", "i4"),
        ("left", "i4"),
        ("gain", "f4"),
        ("value", "f8"),
    ]
)

# Sentinel threshold that no bin exceeds.
NEVER = np.iinfo(np.int32).max

# With at least this many rows, comparing whole columns for each split is faster than looking up each row's next node.
_SWEEP_ROWS = 4096

# Membership tests with up to this many candidates use one column comparison per candidate instead of np.isin.
_COMPARED_VALUES = 32


def is_among(values: np.ndarray, candidates: Sequence[int]) -> np.ndarray:
    """Return a boolean mask of the values that are in ``candidates``."""
    if len(candidates) > _COMPARED_VALUES:
        return np.isin(values, candidates)
    mask = np.zeros(len(values), bool)
    for candidate in candidates:
        mask |= values == candidate
    return mask


def bin_features(values: np.ndarray, edges: Sequence[np.ndarray]) -> np.ndarray:
    """Convert (row, feature) values to (feature, row) bins. Features beyond ``edges`` are codes starting at -1.

    Missing values go in bin 0, below all others, so that a split can isolate them.
    """
    numeric_bins = [
        np.searchsorted(feature_edges, column)
        for feature_edges, column in zip(edges, values.T)
    ]
    bins = np.where(
        np.isnan(values.T), 0, np.array([*numeric_bins, *values.T[len(edges) :]]) + 1
    )
    return bins.astype(np.min_scalar_type(int(bins.max(initial=0))), order="C")


def softmax(margins: np.ndarray) -> np.ndarray:
    """Convert margins to probabilities. The last two axes are class and row."""
    odds = np.exp(margins - margins.max(axis=-2, keepdims=True))
    return odds / odds.sum(axis=-2, keepdims=True)


def logistic(logits: np.ndarray) -> np.ndarray:
    """Return the sigmoid of margin differences. Matches two-class :func:`softmax` exactly, with half the exp calls."""
    odds = np.exp(-np.abs(logits))
    return np.maximum(odds, logits >= 0) / (1 + odds)


def count_trees_per_round(n_classes: int) -> int:
    """Return the trees per boosting round: one per class, or just one (for the last class) in the binary case."""
    return n_classes if n_classes > 2 else 1


@dataclass(frozen=True)
class Trees:
    """A collection of binary trees.

    Attributes:
        nodes: ``NODE`` records indexed by (tree, node). Node 0 is the root, and a leaf is its own ``left`` child. A row
            goes to the right child, ``left + 1``, if its bin exceeds the threshold or appears in ``listed``.
        listed: one (tree, node, bin) row for each categorical level that goes to the right child.
    """

    nodes: np.ndarray
    listed: np.ndarray

    @classmethod
    def unsplit(cls, n_trees: int, n_nodes: int) -> "Trees":
        """Allocate trees with ``n_nodes`` nodes each, all initialized as leaves."""
        nodes = np.zeros((n_trees, n_nodes), NODE)
        nodes["threshold"], nodes["left"] = NEVER, np.arange(n_nodes)
        return cls(nodes, np.zeros((0, 3), np.int64))

    @classmethod
    def joined(cls, parts: Sequence["Trees"]) -> "Trees":
        """Concatenate tree collections in order."""
        combined = cls.unsplit(
            sum(map(len, parts)),
            max((part.nodes.shape[1] for part in parts), default=1),
        )
        right_levels = [combined.listed]
        for offset, part in zip(accumulate(map(len, parts), initial=0), parts):
            combined.nodes[offset : offset + len(part), : part.nodes.shape[1]] = (
                part.nodes
            )
            right_levels.append(part.listed + [offset, 0, 0])
        return cls(combined.nodes, np.vstack(right_levels))

    def __len__(self) -> int:
        return len(self.nodes)

    def part(self, start: int, n_trees: int) -> "Trees":
        """Return a trimmed slice of up to ``n_trees`` trees beginning at ``start``."""
        in_range = (self.listed[:, 0] - start) // n_trees == 0
        return Trees(
            self.nodes[start : start + n_trees], self.listed[in_range] - [start, 0, 0]
        ).trimmed()

    def trimmed(self) -> "Trees":
        """Return a copy without the trailing node slots that no tree uses."""
        return Trees(
            self.nodes[:, : 2 * self.n_leaves.max(initial=1) - 1].copy(), self.listed
        )

    @property
    def n_leaves(self) -> np.ndarray:
        return 1 + (self.nodes["left"] != np.arange(self.nodes.shape[1])).sum(axis=1)

    def route(self, bins: np.ndarray) -> np.ndarray:
        """Return the leaf for each (tree, row), as an index into the flattened nodes of all trees."""
        (n_trees, n_nodes), n_rows = self.nodes.shape, bins.shape[1]
        roots = np.arange(n_trees)[:, None] * n_nodes
        row_indices = np.arange(n_rows)
        left = (self.nodes["left"] + roots).ravel()
        threshold = self.nodes["threshold"].ravel()
        feature_offsets = self.nodes["feature"].ravel().astype(np.intp) * n_rows
        cat_ids = self.listed[:, 0] * n_nodes + self.listed[:, 1]
        is_cat = np.bincount(cat_ids, minlength=len(left)) > 0
        right_keys = np.sort(cat_ids << 32 | self.listed[:, 2])

        node_ids = np.repeat(roots, n_rows, axis=1)
        while ((child_ids := left.take(node_ids)) != node_ids).any():
            row_bins = bins.take(feature_offsets.take(node_ids) + row_indices)
            child_ids += row_bins > threshold.take(node_ids)
            if len(right_keys):
                positions = np.flatnonzero(is_cat.take(node_ids))
                keys = node_ids.take(positions) << 32 | row_bins.take(positions)
                child_ids.ravel()[positions] += (
                    right_keys.take(np.searchsorted(right_keys, keys), mode="clip")
                    == keys
                )
            node_ids = child_ids
        return node_ids

    def leaves(self, bins: np.ndarray) -> Iterable[np.ndarray]:
        """Return one array per tree with each row's leaf index within that tree."""
        n_nodes = self.nodes.shape[1]
        if bins.shape[1] < _SWEEP_ROWS or n_nodes > np.iinfo(np.uint8).max:
            return self.route(bins) - np.arange(len(self))[:, None] * n_nodes
        return (self._sweep(tree, bins) for tree in range(len(self)))

    def _sweep(self, tree: int, bins: np.ndarray) -> np.ndarray:
        node_ids = np.zeros(bins.shape[1], np.uint8)
        right_levels = self.listed[
            (self.listed[:, 0] == tree)
            & (self.listed[:, 2] <= np.iinfo(bins.dtype).max)
        ]
        for node, (feature, threshold, left, *_) in enumerate(
            self.nodes[tree].tolist()
        ):
            if left == node:
                continue
            if threshold == NEVER:
                goes_right = is_among(
                    bins[feature], right_levels[right_levels[:, 1] == node, 2].tolist()
                )
            else:
                goes_right = bins[feature] > threshold
            node_ids += (node_ids == node).view(np.uint8) * (
                goes_right.view(np.uint8) + (left - node)
            )
        return node_ids

    def values(self, bins: np.ndarray) -> np.ndarray:
        """Return the leaf value for each (tree, row)."""
        values = np.empty((len(self), bins.shape[1]))
        for tree, leaves in enumerate(self.leaves(bins)):
            self.nodes["value"][tree].take(leaves, out=values[tree], mode="clip")
        return values

    def gains(self, n_features: int) -> np.ndarray:
        """Return the total split gain per feature."""
        return np.bincount(
            self.nodes["feature"].ravel(), self.nodes["gain"].ravel(), n_features
        )
