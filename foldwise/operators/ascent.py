"""Coordinate ascent over class multipliers, and the bounded-size data summary it uses.

A row is classified correctly if its true class outscores every other class. Each pairwise comparison depends only on
where the ratio of the two probabilities falls among the ratios of grid values, so it has one of a few hundred
*signatures*. Rows with the same label and signatures are correct under exactly the same multipliers.
Aggregating row counts by signature is therefore lossless, and yields at most about a million groups for three classes,
regardless of table size.
"""

import math
from collections.abc import Sequence
from functools import reduce
from operator import add

import numpy as np

# Candidate multipliers for each class: 29 evenly spaced values from 0.2 to 3.
GRID = tuple(0.2 + step * (2.8 / 28) for step in range(29))

# Number of search passes over all classes.
SWEEPS = 3

# The low bits of a signature hold one outcome per grid value.
SIGNATURE_BITS = 32

# Ratios within this relative tolerance may compare either way due to floating-point rounding of the products.
_TIE_TOLERANCE = 1e-12


class CoordinateAscent:
    """Coordinate ascent on balanced accuracy, starting from multipliers of 1. Integer scores keep comparisons exact.

    Attributes:
        values: the possible multipliers (the grid and 1) in ascending order.
        point: the index in ``values`` of each class's current multiplier.
    """

    def __init__(self, class_counts: Sequence[int], grid: Sequence[float]):
        self.values = multiplier_values(grid)
        self.point = [self.values.index(1.0)] * len(class_counts)
        self._trials = [self.values.index(value) for value in grid]
        self._n_rows = sum(class_counts)
        common_denominator = math.prod(filter(None, class_counts))
        self._worth = [
            common_denominator // count if count else 0 for count in class_counts
        ]
        self._perfect = common_denominator * sum(map(bool, class_counts))
        self._raw = self._best = None
        self._classes_at_best = 0

    @property
    def settled(self) -> bool:
        """Whether the search has converged, meaning every class has been tried since the last update."""
        return self._classes_at_best >= len(self.point)

    def step(self, class_idx: int, correct_counts: Sequence[Sequence[int]]) -> None:
        """Set one class's multiplier to the best grid value (the first on ties) if that strictly improves the score.

        ``correct_counts[i][k]`` counts the correct rows of class k when ``class_idx`` has the multiplier ``values[i]``.
        """
        scores = [
            sum(count * weight for count, weight in zip(by_class, self._worth))
            for by_class in correct_counts
        ]
        if self._raw is None:
            self._raw = self._best = scores[self.point[class_idx]]
        best_idx = max(self._trials, key=scores.__getitem__)
        if scores[best_idx] > self._best:
            self.point[class_idx], self._best, self._classes_at_best = (
                best_idx,
                scores[best_idx],
                0,
            )
        self._classes_at_best += 1

    def result(self) -> dict:
        """Return ``n_rows``, ``raw_ba``, ``tuned_ba`` and the ``multipliers`` normalized to a mean of 1."""
        multipliers = [self.values[index] for index in self.point]
        mean = reduce(add, multipliers) / len(multipliers)
        return {
            "n_rows": self._n_rows,
            "raw_ba": self._raw / self._perfect,
            "tuned_ba": self._best / self._perfect,
            "multipliers": [value / mean for value in multipliers],
        }


def multiplier_values(grid: Sequence[float]) -> list[float]:
    """Return the grid values and the initial multiplier 1, deduplicated and sorted."""
    if not len(grid) or min(grid) <= 0:
        raise ValueError("the grid must hold positive multipliers")
    return sorted({1.0, *map(float, grid)})


class PairwiseComparisons:
    """Encodes comparisons of the true class with another as signatures, and evaluates them for any two multipliers.

    The multiplier ratios divide the number line into intervals: odd ones are narrow bands around a ratio, and even ones
    lie between. A signature is the interval of ``other_proba / true_proba``. In odd intervals the outcome depends on
    rounding, so the products are computed and the outcomes stored in the low bits, one per true-class multiplier.
    """

    def __init__(self, grid: Sequence[float]):
        self.values = np.array(multiplier_values(grid))
        ratios = self.values[:, None] / self.values
        sorted_ratios = np.sort(ratios, axis=None)
        distinct = sorted_ratios[
            np.r_[
                True, sorted_ratios[1:] > sorted_ratios[:-1] * (1 + _TIE_TOLERANCE / 2)
            ]
        ]
        self._borders = np.outer(
            distinct, [1 - _TIE_TOLERANCE, 1 + _TIE_TOLERANCE]
        ).ravel()
        self._pair_zone = np.searchsorted(self._borders, ratios)
        true_idx, other_idx = np.indices(ratios.shape)
        self._rival_in_zone = np.zeros((len(self._borders), len(self.values)))
        self._rival_in_zone[self._pair_zone, true_idx] = self.values[other_idx]

    @property
    def safe_ratio(self) -> float:
        """The ``other_proba / true_proba`` ratio below which the true class wins under any multipliers."""
        return self._borders[0]

    def sign(
        self, true_proba: np.ndarray, other_proba: np.ndarray, wins_ties: np.ndarray
    ) -> np.ndarray:
        """Return the signature of each comparison. A signature of 0 means the true class always wins."""
        with np.errstate(all="ignore"):
            interval = np.searchsorted(self._borders, other_proba / true_proba)
        # No multiplier changes a probability of 0.
        wins_unscaled = (true_proba > other_proba) | (
            (true_proba == other_proba) & wins_ties
        )
        interval = np.where(
            true_proba > 0, interval, np.where(wins_unscaled, 0, len(self._borders))
        )
        signatures = interval << SIGNATURE_BITS
        near_ties = np.flatnonzero(interval & 1)
        true_scores = true_proba[near_ties, None] * self.values
        other_scores = (
            other_proba[near_ties, None] * self._rival_in_zone[interval[near_ties]]
        )
        wins = (true_scores > other_scores) | (
            (true_scores == other_scores) & wins_ties[near_ties, None]
        )
        signatures[near_ties] |= wins @ (1 << np.arange(len(self.values)))
        return signatures

    def won(self, signatures: np.ndarray, true_idx, other_idx) -> np.ndarray:
        """Return whether the true class wins each comparison at the given multiplier indices, which broadcast."""
        interval = signatures >> SIGNATURE_BITS
        pair_interval = self._pair_zone[true_idx, other_idx]
        return (pair_interval > interval) | (
            (pair_interval == interval) & (signatures >> true_idx & 1 == 1)
        )
