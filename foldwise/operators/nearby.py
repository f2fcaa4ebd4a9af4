"""Per-task search for the nearest-neighbour join: find each query's nearest points in one block of a cell.

The block is split into leaves by coordinates and codes, and a query skips leaves whose bounding boxes are outside its
search radius (``reach``). In the remaining leaves, a matrix product gives a lower bound on every distance. Exact
distances are computed only for points whose lower bound is within the radius.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from foldwise.operators.cells import Cells

# Target number of points per leaf. A leaf may hold up to about twice as many.
LEAF_POINTS = 256

# Sampling stride for the points used to build the tree.
_STRIDE = 8

# Number of lower bounds computed per batch, and of candidate pairs buffered before pruning to the top k per query.
_BLOCK_PAIRS = 2**16
_HELD_PAIRS = 2**19

# Lower bounds treat codes as matching if they are equal modulo this value.
_CODE_SLOTS = 8

# Positive terms of a lower bound are reduced by this relative tolerance to absorb rounding error. Squares outside the
# range may underflow or overflow, so the bound is also reduced by the range's minimum and is NaN beyond its maximum.
_SLACK = 1e-10
_SQUARES = (1e-300, 1e305)


class Located(NamedTuple):
    """Coordinates ``x`` and ``codes`` of points or queries, each indexed by (column, row)."""

    x: np.ndarray
    codes: np.ndarray

    def take(self, rows: np.ndarray) -> "Located":
        return Located(self.x.take(rows, axis=1), self.codes.take(rows, axis=1))

    def by_row(self) -> np.ndarray:
        """Return the coordinates followed by the codes, indexed by (row, column)."""
        return np.vstack(self).T


class PointBlock:
    """A nearest-neighbour index over a block of points. Ties are broken by input order."""

    def __init__(self, points: Located, k: int):
        self._points = points
        self._k = k
        self._size = points.x.shape[1]
        self._tree = Cells.of_samples(
            [points.by_row()[::_STRIDE]], max(LEAF_POINTS, 4 * k) // _STRIDE + 1
        )
        leaf_ids = self._home(points)
        self._leaves = {
            leaf_id: _Leaf(points, np.flatnonzero(leaf_ids == leaf_id))
            for leaf_id in np.unique(leaf_ids)
        }

    def nearest(self, queries: Located, reach: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return (query indices, point indices, distances) for up to k nearest points within each query's ``reach``."""
        reach, leaf_ids = reach.copy(), np.where(
            np.isinf(reach), self._home(queries), -1
        )
        for leaf_id, leaf in self._leaves.items():
            if len(leaf.members) >= self._k:
                for rows, lower_bounds in leaf.floors(
                    queries, np.flatnonzero(leaf_ids == leaf_id)
                ):
                    candidates = leaf.members[
                        np.argpartition(lower_bounds, self._k - 1, axis=1)[:, : self._k]
                    ]
                    reach[rows] = self._distances(
                        queries, rows[:, None], candidates
                    ).max(axis=1)

        buffer = [(np.zeros(0, np.intp), np.zeros(0, np.intp), np.zeros(0))]
        n_buffered = 0
        for leaf in self._leaves.values():
            for rows, lower_bounds in leaf.floors(
                queries, np.flatnonzero(leaf.gaps(queries) <= reach)
            ):
                query_idx, point_idx = np.divmod(
                    np.flatnonzero(~(lower_bounds > reach[rows, None])),
                    len(leaf.members),
                )
                query_idx = rows.take(query_idx)
                point_idx = leaf.members.take(point_idx)
                distances = self._distances(queries, query_idx, point_idx)
                in_radius = distances <= reach.take(query_idx)
                buffer.append(
                    (query_idx[in_radius], point_idx[in_radius], distances[in_radius])
                )
                if (n_buffered := n_buffered + len(query_idx)) > _HELD_PAIRS:
                    buffer = [self._first(buffer, reach)]
                    n_buffered = 0
        return self._first(buffer, reach)

    def _home(self, vectors: Located) -> np.ndarray:
        return self._tree.home(np.zeros(vectors.x.shape[1], np.intp), vectors.by_row())

    def _distances(
        self, queries: Located, query_idx: np.ndarray, point_idx: np.ndarray
    ) -> np.ndarray:
        distances = np.zeros(point_idx.shape)
        for query_col, point_col in zip(queries.x, self._points.x):
            distances += np.square(
                query_col.take(query_idx) - point_col.take(point_idx)
            )
        for query_col, point_col in zip(queries.codes, self._points.codes):
            distances += query_col.take(query_idx) != point_col.take(point_idx)
        return distances

    def _first(self, buffer: list[tuple], reach: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return each query's k nearest pairs, and update its ``reach`` in place to the k-th distance, if any."""
        query_idx, point_idx, distances = map(np.concatenate, zip(*buffer))
        selected = _select_candidate_pairs(query_idx, distances, self._k)
        query_idx = query_idx.take(selected)
        point_idx = point_idx.take(selected)
        distances = distances.take(selected)
        ranks = np.unique(distances, return_inverse=True)[1]
        order = np.argsort((query_idx * len(ranks) + ranks) * self._size + point_idx)
        counts = np.bincount(query_idx)
        positions = np.arange(len(order)) - np.repeat(counts.cumsum() - counts, counts)
        top_k = order[positions < self._k]
        kth = order[positions == self._k - 1]
        reach[query_idx[kth]] = distances[kth]
        return query_idx[top_k], point_idx[top_k], distances[top_k]


def _select_candidate_pairs(
    query_idx: np.ndarray, distances: np.ndarray, k: int
) -> np.ndarray:
    """Return the indices of pairs within their query's k-th distance in float32. Rounding can only add candidates.

    The query index and rounded distance are packed into one integer, as sorting those is far faster than ranking pairs.
    """
    with np.errstate(over="ignore"):
        keys = query_idx << 32 | distances.astype(np.float32).view(np.uint32)
    counts = np.bincount(query_idx)
    cutoff_idx = counts.cumsum() - np.maximum(counts - k, 0) - 1
    return np.flatnonzero(keys <= np.sort(keys).take(cutoff_idx).take(query_idx))


class _Leaf:
    """A tree leaf of nearby points. ``members`` holds their indices in the block."""

    def __init__(self, points: Located, members: np.ndarray):
        leaf_points = points.take(members)
        self.members = members
        self._low, self._centre, self._high = np.sort(leaf_points.x).T[
            [0, len(members) // 2, -1], :, None
        ]
        self._code_ranges = list(
            zip(leaf_points.codes.min(axis=1), leaf_points.codes.max(axis=1))
        )
        x, indicators, squared_norms = self._terms(leaf_points)
        self._factors = np.vstack(
            [-2 * x, -1.0 * indicators, np.ones(len(members)), squared_norms]
        )

    def gaps(self, queries: Located) -> np.ndarray:
        """Return squared distances to the bounding box, plus 1 per code outside it, summed in ``_distances`` order."""
        bounds = sum(
            np.square(x - x.clip(low, high))
            for x, (low,), (high,) in zip(queries.x, self._low, self._high)
        )
        for codes, (low, high) in zip(queries.codes, self._code_ranges):
            bounds += (codes < low) | (codes > high)
        return bounds

    def floors(
        self, queries: Located, rows: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of ``rows``, each with a matrix of distance lower bounds indexed by (row, member)."""
        x, indicators, squared_norms = self._terms(queries.take(rows))
        bias = squared_norms + (len(queries.codes) * (1 - _SLACK) - _SQUARES[0])
        factors = np.vstack([x, indicators, bias, np.ones(len(rows))]).T
        batch_size = _BLOCK_PAIRS // len(self.members) + 1
        for start in range(0, len(rows), batch_size):
            yield rows[start : start + batch_size], factors[
                start : start + batch_size
            ] @ self._factors

    def _terms(self, vectors: Located) -> tuple[np.ndarray, ...]:
        x = vectors.x - self._centre
        indicators = (vectors.codes % _CODE_SLOTS)[:, None] == np.arange(_CODE_SLOTS)[
            :, None
        ]
        squared_norms = np.square(x).sum(axis=0)
        squared_norms = np.where(
            squared_norms < _SQUARES[1], squared_norms * (1 - _SLACK), np.nan
        )
        return (
            x,
            indicators.reshape(len(vectors.codes) * _CODE_SLOTS, len(squared_norms)),
            squared_norms,
        )
