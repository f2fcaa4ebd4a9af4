"""A bounded-size k-d tree index that partitions points into cells and finds the cells within a search radius."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

import numpy as np


@dataclass(frozen=True)
class Cells:
    """One k-d tree per feature space, with the tree for space ``i`` rooted at node ``i``. The leaves are the cells.

    Attributes:
        n_trees: number of trees. A single tree is shared by all spaces.
        axis: each node's split axis, the coordinate that is compared with its ``pivot``.
        left: index of the left child, which holds values up to and including the pivot. The right child is at
            ``left + 1``. A leaf points to itself.
        low: lower corner of the bounding box of all points in a node's subtree; ``high`` is the upper corner.
    """

    n_trees: int
    axis: np.ndarray
    pivot: np.ndarray
    left: np.ndarray
    low: np.ndarray | None = None
    high: np.ndarray | None = None

    @classmethod
    def of_samples(cls, samples: Sequence[np.ndarray], min_points: int) -> "Cells":
        """Build a tree from each space's sample, an array of shape (n_points, n_axes).

        Nodes are split near the median as long as both children keep at least ``min_points``. Dense regions therefore
        get smaller cells, and all cells hold roughly the same number of points.
        """
        node_points, nodes = list(samples), []
        while len(nodes) < len(node_points):
            points = node_points[len(nodes)]
            node_points[len(nodes)] = None
            if split := _find_median_split(points, min_points):
                nodes.append((*split, len(node_points)))
                left_mask = points[:, split[0]] <= split[1]
                node_points += [points[left_mask], points[~left_mask]]
            else:
                nodes.append((0, np.inf, len(nodes)))
        return cls(len(samples), *map(np.array, zip(*nodes)))

    def boxed(
        self, boxes: Mapping[int, tuple[Sequence[float], Sequence[float]]], n_axes: int
    ) -> "Cells":
        """Return a copy with the cells' bounding boxes propagated up the tree. Empty cells are at infinite distance."""
        low = np.full((len(self.left), n_axes), np.inf)
        high = np.full((len(self.left), n_axes), -np.inf)
        for cell, bounds in boxes.items():
            low[cell], high[cell] = bounds
        for node, left in reversed(list(enumerate(self.left))):
            if left != node:
                low[node], high[node] = low[left : left + 2].min(axis=0), high[
                    left : left + 2
                ].max(axis=0)
        return replace(self, low=low, high=high)

    def home(self, spaces: np.ndarray, points: np.ndarray) -> np.ndarray:
        """Return the leaf cell that contains each point."""
        nodes = spaces % self.n_trees
        rows = np.arange(len(points))
        while (self.left[nodes] != nodes).any():
            nodes = self.left[nodes] + (
                points[rows, self.axis[nodes]] > self.pivot[nodes]
            )
        return nodes

    def encloses(
        self, cell: int, points: np.ndarray, radius_sq: np.ndarray
    ) -> np.ndarray:
        """Return a mask of the points guaranteed to have no other cell :meth:`within` their search radius.

        The check is conservative: every sibling subtree on the path to the root must lie outside the radius.
        """
        is_enclosed = np.ones(len(points), bool)
        is_internal = self.left != np.arange(len(self.left))
        while len(
            parents := np.flatnonzero(
                is_internal & ((self.left == cell) | (self.left == cell - 1))
            )
        ):
            sibling = 2 * self.left[parents[0]] + 1 - cell
            cell = parents[0]
            axis_dists = np.maximum(
                np.maximum(self.low[sibling] - points, points - self.high[sibling]), 0
            )
            is_enclosed &= sum(np.square(axis_dists).T) > radius_sq
        return is_enclosed

    def within(
        self, spaces: np.ndarray, points: np.ndarray, radius_sq: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return parallel arrays pairing each point's index with every cell whose bounding box is within its radius.

        Per-axis distances are squared and summed in the same order as point-to-point distances, so rounding cannot
        make the distance to a box exceed the distance to a point inside it.
        """
        rows = np.arange(len(points))
        nodes = spaces % self.n_trees
        matches = [np.zeros((2, 0), np.int64)]
        while len(rows):
            axis_dists = np.maximum(
                np.maximum(
                    self.low[nodes] - points[rows], points[rows] - self.high[nodes]
                ),
                0,
            )
            in_radius = sum(np.square(axis_dists).T) <= radius_sq[rows]
            rows, nodes = rows[in_radius], nodes[in_radius]
            is_internal = self.left[nodes] != nodes
            matches.append(np.stack([rows[~is_internal], nodes[~is_internal]]))
            rows = np.repeat(rows[is_internal], 2)
            nodes = (self.left[nodes[is_internal], None] + [0, 1]).ravel()
        return tuple(np.hstack(matches))


def _find_median_split(points: np.ndarray, min_points: int) -> tuple[int, float] | None:
    """Return the (axis, pivot) of the most balanced split on the widest splittable axis, or None if there is none."""
    if len(points) < 2 * min_points:
        return None
    sorted_coords = np.sort(points, axis=0)
    n_trimmed = len(points) // 10
    for axis in np.argsort(
        sorted_coords[n_trimmed] - sorted_coords[-1 - n_trimmed], kind="stable"
    ):
        left_sizes = np.flatnonzero(np.diff(sorted_coords[:, axis])) + 1
        left_sizes = left_sizes[
            np.minimum(left_sizes, len(points) - left_sizes) >= min_points
        ]
        if len(left_sizes):
            left_size = left_sizes[np.abs(2 * left_sizes - len(points)).argmin()]
            low, high = sorted_coords[left_size - 1 : left_size + 1, axis]
            # Split at the midpoint so that a frequent value stays on the same side in every space sharing the tree.
            return axis, np.clip(low / 2 + high / 2, low, np.nextafter(high, low))
    return None
