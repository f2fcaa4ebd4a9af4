"""Gradient histograms: the sufficient statistics for choosing a node's split.

The sums are integers, so they can be added in any order and subtracted without rounding error. A model therefore does
not depend on how its rows were partitioned, or on which other models were trained in the same passes.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

GRADIENT, CURVATURE, ROWS = range(3)

# A cell key packs the feature, node and bin, from high bits to low.
_NODE_BITS, _BIN_BITS = 20, 28
MAX_FEATURES = 2 ** (63 - _NODE_BITS - _BIN_BITS)
MAX_NODES = 2**_NODE_BITS
MAX_BINS = 2**_BIN_BITS

# A feature with up to this many possible cells uses a dense array. Larger ones use sorted sparse cells.
_DENSE_CELLS = 2**18

_BYTE_BINS = 2**8

# Maximum rows per batch for gradient sums to stay exact in double precision.
EXACT_ROWS = 2**15

# Minimum gain relative to the parent node's score. Smaller gains may be just rounding error.
_MIN_RELATIVE_GAIN = 1e-9


class Split(NamedTuple):
    """A node's best split, with each child's sums and ``bins`` (only the boundary bin for a numeric feature)."""

    node: int
    feature: int
    gain: float
    bins: tuple[Sequence[int], Sequence[int]]
    sums: tuple[Sequence[int], Sequence[int]]


@dataclass(frozen=True)
class Histograms:
    """Sorted non-empty ``cells`` and their ``sums``, indexed by (``GRADIENT`` | ``CURVATURE`` | ``ROWS``, cell)."""

    cells: np.ndarray
    sums: np.ndarray

    @classmethod
    def empty(cls) -> "Histograms":
        return cls(np.zeros(0, np.int64), np.zeros((3, 0), np.int64))

    @classmethod
    def total(cls, parts: Iterable["Histograms"]) -> "Histograms":
        """Sum histograms, dropping cells whose row count becomes zero."""
        parts = [part for part in parts if len(part.cells)]
        if len(parts) < 2:
            return parts[0] if parts else cls.empty()
        cells = np.concatenate([part.cells for part in parts])
        order = np.argsort(cells, kind="stable")
        cells = cells[order]
        ends = np.flatnonzero(np.append(cells[1:] != cells[:-1], True))
        prefix_sums = (
            np.hstack([part.sums for part in parts]).take(order, axis=1).cumsum(axis=1)
        )
        ends = ends[np.diff(prefix_sums[ROWS, ends], prepend=0) != 0]
        return cls(
            cells[ends], np.diff(prefix_sums.take(ends, axis=1), axis=1, prepend=0)
        )

    def moved(self, node_map: np.ndarray, sign: int = 1) -> "Histograms":
        """Remap each node's cells to ``node_map[node]`` (-1 drops them) and multiply their sums by ``sign``."""
        nodes = self.cells >> _BIN_BITS & MAX_NODES - 1
        indices = np.flatnonzero((node_map >= 0)[nodes])
        key_offsets = node_map - np.arange(len(node_map)) << _BIN_BITS
        return Histograms(
            self.cells[indices] + key_offsets[nodes[indices]],
            sign * self.sums.take(indices, axis=1),
        )

    def best_splits(
        self, n_numeric: int, min_rows: np.ndarray, min_curvature: int
    ) -> Iterator[Split]:
        """Yield each node's split with the highest Newton gain, breaking ties by lowest feature index.

        Each child needs at least ``min_rows[node]`` rows and ``min_curvature``. Features from index ``n_numeric`` are
        categorical, and their levels are sorted by Newton step before splitting. This finds the optimal subset (Fisher,
        JASA, 1958) or, if that would leave a child too small, the best valid split in this order.
        """
        if not len(self.cells):
            return
        groups = self.cells >> _BIN_BITS
        cells = self.cells.copy()
        stats = self.sums.copy()
        categorical = slice(np.searchsorted(groups, n_numeric << _NODE_BITS), None)
        order = np.lexsort(
            [
                stats[GRADIENT, categorical] / (stats[CURVATURE, categorical] + 1),
                groups[categorical],
            ]
        )
        cells[categorical], stats[:, categorical] = (
            cells[categorical][order],
            stats[:, categorical][:, order],
        )

        starts = np.flatnonzero(np.append(True, groups[1:] != groups[:-1]))
        lengths = np.diff(starts, append=len(cells))
        nodes = groups[starts] & MAX_NODES - 1
        totals = np.add.reduceat(stats, starts, axis=1)
        stats[:, starts[1:]] -= totals[:, :-1]
        left = stats.cumsum(axis=1, out=stats)
        right = np.repeat(totals, lengths, axis=1)
        right -= left
        is_valid = np.minimum(left[ROWS], right[ROWS]) >= np.repeat(
            min_rows[nodes], lengths
        )
        is_valid &= np.minimum(left[CURVATURE], right[CURVATURE]) >= min_curvature
        scores = (_score(left) + _score(right)) * is_valid

        gains = np.maximum.reduceat(scores, starts) - _score(totals)
        ranked = np.lexsort([-gains, nodes])
        best = ranked[np.diff(nodes[ranked], prepend=-1) != 0]
        for group in best[
            gains[best] > _MIN_RELATIVE_GAIN * _score(totals[:, best])
        ].tolist():
            group_slice = slice(starts[group], starts[group] + lengths[group])
            bins = cells[group_slice] & MAX_BINS - 1
            split_idx = int(scores[group_slice].argmax())
            child_sums = (
                left[:, group_slice.start + split_idx].tolist(),
                right[:, group_slice.start + split_idx].tolist(),
            )
            feature, node = divmod(int(groups[group_slice.start]), MAX_NODES)
            start, end = (
                (split_idx, split_idx + 2) if feature < n_numeric else (0, len(bins))
            )
            child_bins = (
                bins[start : split_idx + 1].tolist(),
                bins[split_idx + 1 : end].tolist(),
            )
            yield Split(node, feature, float(gains[group]), child_bins, child_sums)


class HistogramAccumulator:
    """Builds histograms incrementally from batches of rows."""

    def __init__(self):
        self._dense: dict[tuple[int, tuple[int, ...]], np.ndarray] = {}
        self._sparse = Histograms.empty()

    def add(
        self,
        nodes: tuple[int, ...],
        node_indices: np.ndarray,
        columns: Iterable[tuple[int, np.ndarray]],
        derivatives: Sequence[np.ndarray],
    ) -> None:
        """Add up to ``EXACT_ROWS`` rows to one tree's sorted ``nodes``, each row to ``nodes[node_indices[row]]``.

        ``columns`` yields (feature, bins) pairs, and ``derivatives`` holds the integer-valued gradients and curvatures.
        """
        packed = np.empty(len(node_indices), complex)
        packed.real, packed.imag = derivatives
        node_offsets = (
            node_indices.astype(np.min_scalar_type(len(nodes) * _BYTE_BINS))
            * _BYTE_BINS
        )
        for feature, bins in columns:
            if bins.dtype == np.uint8:
                n_bins = _BYTE_BINS
                indices = (node_offsets + bins).astype(np.intp)
            else:
                n_bins = int(bins.max(initial=0)) + 1
                indices = node_indices.astype(np.intp) * n_bins + bins
            if (size := len(nodes) * n_bins) > _DENSE_CELLS:
                distinct, indices = np.unique(indices, return_inverse=True)
                cells = (
                    _cell_offsets(feature, nodes)[distinct // n_bins]
                    | distinct % n_bins
                )
                self._sparse = Histograms.total(
                    [
                        self._sparse,
                        Histograms(cells, _sums(indices, packed, len(cells))),
                    ]
                )
                continue
            sums = _sums(indices, packed, size).reshape(3, len(nodes), n_bins)
            if (existing := self._dense.get((feature, nodes))) is not None:
                smaller, sums = sorted([existing, sums], key=np.size)
                sums[:, :, : smaller.shape[2]] += smaller
            self._dense[feature, nodes] = sums

    def histograms(self) -> Histograms:
        cells = [Histograms.empty().cells]
        sums = [Histograms.empty().sums]
        for (feature, nodes), dense_sums in sorted(self._dense.items()):
            nonempty = np.flatnonzero(dense_sums[ROWS] > 0)
            cells.append(
                (
                    _cell_offsets(feature, nodes)[:, None]
                    | np.arange(dense_sums.shape[2])
                ).take(nonempty)
            )
            sums.append(dense_sums.reshape(3, -1).take(nonempty, axis=1))
        return Histograms.total(
            [Histograms(np.concatenate(cells), np.hstack(sums)), self._sparse]
        )


def _sums(indices: np.ndarray, packed: np.ndarray, size: int) -> np.ndarray:
    """Sum gradient, curvature and row count per index. The first two are packed as complex numbers to take one pass."""
    totals = np.zeros(size, complex)
    sums = np.empty((3, size), np.int64)
    np.add.at(totals, indices, packed)
    sums[GRADIENT], sums[CURVATURE], sums[ROWS] = (
        totals.real,
        totals.imag,
        np.bincount(indices, minlength=size),
    )
    return sums


def _cell_offsets(feature: int, nodes: Sequence[int]) -> np.ndarray:
    return (feature << _NODE_BITS | np.array(nodes, np.int64)) << _BIN_BITS


def _score(sums: np.ndarray) -> np.ndarray:
    """Return twice the expected loss reduction of a Newton step for these sums."""
    return np.square(sums[GRADIENT], dtype=np.float64) / np.maximum(sums[CURVATURE], 1)
