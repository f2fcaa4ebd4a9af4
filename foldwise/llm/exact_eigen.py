"""Eigenvalues and eigenvectors of a positive semidefinite integer matrix, from its exact characteristic polynomial.

Nothing is rounded until the roots are isolated, so the rank and all multiplicities are exact, and small eigenvalues
have the same relative accuracy as the largest. Matrices are NumPy arrays of Python integers, and polynomials are
coefficient lists in ascending order of degree.
"""

import math
from collections.abc import Iterable, Sequence
from decimal import Decimal, localcontext
from fractions import Fraction
from itertools import accumulate, pairwise
from typing import NamedTuple

import numpy as np

# Products of two residues below this bound fit in 64 bits when summed over a row of the largest supported matrix.
_PRIME_BOUND = 2**26
MAX_DIMENSIONS = 2**11 - 1

# Relative width of a root's final bracket, and the relative tolerance for merging nearby roots into a repeated root.
_ROOT_WIDTH = Fraction(1, 2**96)
_ROOT_TOLERANCE = Fraction(1, 2**64)

# Each iteration shrinks the components along other eigenvectors by a factor of at least _ROOT_TOLERANCE / _ROOT_WIDTH.
_INVERSE_STEPS = 3
_DIGITS = 57


class Root(NamedTuple):
    value: Fraction
    multiplicity: int


def select_primes(matrix: np.ndarray) -> list[int]:
    """Return enough primes to uniquely reconstruct the coefficients of the characteristic polynomial.

    A coefficient is a sum of principal minors, each bounded by the product of its diagonal (Hadamard's inequality).
    """
    remaining_bound = 2 * math.prod(1 + entry for entry in matrix.diagonal())
    primes = []
    divisors = np.arange(3, math.isqrt(_PRIME_BOUND) + 1, 2)
    candidate = _PRIME_BOUND - 1
    while remaining_bound:
        if (candidate % divisors).all():
            primes.append(candidate)
            remaining_bound //= candidate
        candidate -= 2
    return primes


def polynomial_modulo(matrix: np.ndarray, prime: int) -> list[int]:
    """Compute det(xI - matrix) modulo a prime (Cohen, A Course in Computational Algebraic Number Theory, 2.2.4)."""
    h = _hessenberg((matrix % prime).astype(np.int64), prime)
    size = len(matrix)
    minors = np.zeros((size + 1, size + 1), np.int64)
    products = np.zeros(0, np.int64)
    minors[0, 0] = 1
    for k in range(size):
        # minors[k] is the polynomial of the leading k x k block; products[i] is the subdiagonal product from i to k.
        products = np.append(products * h[k, k - 1] % prime, 1)
        minors[k + 1] = (
            np.roll(minors[k], 1) - (h[: k + 1, k] * products % prime) @ minors[: k + 1]
        ) % prime
    return minors[size].tolist()


def _hessenberg(h: np.ndarray, prime: int) -> np.ndarray:
    """Reduce ``h`` to upper Hessenberg form in place, using similarity transforms modulo ``prime``."""
    for column, row in pairwise(range(len(h) - 1)):
        if len(candidates := np.flatnonzero(h[row:, column])):
            swap_indices = [row, row + candidates[0]]
            h[swap_indices] = h[swap_indices[::-1]]
            h[:, swap_indices] = h[:, swap_indices[::-1]]
            factors = h[row + 1 :, column] * pow(int(h[row, column]), -1, prime) % prime
            h[row + 1 :, column:] = (
                h[row + 1 :, column:] - np.outer(factors, h[row, column:])
            ) % prime
            h[:, row] = (h[:, row] + h[:, row + 1 :] @ factors) % prime
    return h


def chinese_remainder(
    primes: Sequence[int], residues: Iterable[Sequence[int]]
) -> list[int]:
    """Reconstruct the integers of smallest magnitude from their residues, given as one list per prime."""
    modulus = math.prod(primes)
    basis = [modulus // prime * pow(modulus // prime, -1, prime) for prime in primes]
    return [
        (math.sumprod(basis, column) + modulus // 2) % modulus - modulus // 2
        for column in zip(*residues)
    ]


def largest_roots(polynomial: Sequence[int], max_roots: int) -> list[Root]:
    """Return up to ``max_roots`` positive roots in descending order, counted with multiplicity.

    The polynomial must be monic with no negative or complex roots. Roots are isolated by bisection. Since they are all
    real, Descartes' rule of signs gives the exact count above any point. Once an interval contains a single root, the
    sign of the polynomial is enough to choose the correct half.
    """
    roots = []
    intervals = [
        (Fraction(0), Fraction(-sum(polynomial[-2:-1])), _sign_changes(polynomial), 0)
    ]
    while intervals:
        low, high, n_above_low, n_above_high = intervals.pop()
        if (count := min(n_above_low, max_roots) - n_above_high) <= 0:
            continue
        if high - low > high * _ROOT_WIDTH:
            mid = (low + high) / 2
            if n_above_low - n_above_high > 1:
                n_above_mid = _sign_changes(_shift_polynomial(polynomial, mid))
            else:
                n_above_mid = n_above_high + (
                    next(_shift_polynomial(polynomial, mid)) * (-1) ** n_above_high < 0
                )
            intervals += [
                (low, mid, n_above_low, n_above_mid),
                (mid, high, n_above_mid, n_above_high),
            ]
        elif roots and roots[-1].value - high < high * _ROOT_TOLERANCE:
            roots[-1] = Root(roots[-1].value, roots[-1].multiplicity + count)
        else:
            roots.append(Root(high, count))
    return roots


def _shift_polynomial(polynomial: Sequence[int], point: Fraction) -> Iterable[int]:
    """Yield positive multiples of the coefficients of p(x + point). ``point`` must have a power-of-two denominator."""
    bits = point.denominator.bit_length() - 1
    numerator = point.numerator
    remaining = [
        coefficient << bits * i for i, coefficient in enumerate(reversed(polynomial))
    ]
    while remaining:
        remaining = list(
            accumulate(
                remaining, lambda acc, coefficient: acc * numerator + coefficient
            )
        )
        yield remaining.pop()


def _sign_changes(coefficients: Iterable[int]) -> int:
    return sum(
        a != b
        for a, b in pairwise(
            coefficient > 0 for coefficient in coefficients if coefficient
        )
    )


def eigenvectors(matrix: np.ndarray, root: Root) -> np.ndarray:
    """Compute ``root.multiplicity`` orthonormal eigenvectors for ``root`` by inverse iteration, one per row.

    The working precision is high enough to resolve this eigenvalue relative to the largest. Signs are chosen so that
    each vector's largest-magnitude entry is positive.
    """
    with localcontext(
        prec=_DIGITS + math.ceil(math.log10(math.ceil(matrix.trace() / root.value)))
    ):
        shift = Decimal(root.value.numerator) / root.value.denominator
        shifted = matrix * Decimal(1) - shift * np.eye(len(matrix), dtype=object)
        lu, permutation = _factorise(
            shifted, least_pivot=shift / _ROOT_WIDTH.denominator
        )
        basis, rng = [], np.random.default_rng(0)
        for _ in range(root.multiplicity):
            vector = np.array(list(map(Decimal, rng.normal(size=len(matrix)))))
            for _ in range(_INVERSE_STEPS):
                vector = _solve(lu, vector[permutation])
                for basis_vector in basis:
                    vector -= (vector @ basis_vector) * basis_vector
                vector /= (vector @ vector).sqrt()
            basis.append(vector)
    rows = np.array(basis, np.float64)
    return rows * np.sign(
        np.take_along_axis(rows, np.abs(rows).argmax(axis=1, keepdims=True), axis=1)
    )


def _factorise(a: np.ndarray, least_pivot: Decimal) -> tuple[np.ndarray, np.ndarray]:
    """LU-factorise ``a`` in place with partial pivoting, and return the factors and the row permutation.

    Pivots smaller in magnitude than ``least_pivot`` are replaced by it.
    """
    permutation = np.arange(len(a))
    for k in range(len(a)):
        swap_indices = [k, k + np.abs(a[k:, k]).argmax()]
        a[swap_indices], permutation[swap_indices] = (
            a[swap_indices[::-1]],
            permutation[swap_indices[::-1]],
        )
        a[k, k] = max(a[k, k], least_pivot, key=abs)
        a[k + 1 :, k] /= a[k, k]
        a[k + 1 :, k + 1 :] -= np.outer(a[k + 1 :, k], a[k, k + 1 :])
    return a, permutation


def _solve(lu: np.ndarray, x: np.ndarray) -> np.ndarray:
    for k in range(len(x)):
        x[k + 1 :] -= lu[k + 1 :, k] * x[k]
    for k in reversed(range(len(x))):
        x[k] /= lu[k, k]
        x[:k] -= lu[:k, k] * x[k]
    return x
