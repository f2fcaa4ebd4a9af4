"""PCA whitening for embeddings: project onto the principal components and scale each to unit variance.

Vectors are quantised to integers, so their scatter matrix is computed exactly in a single pass. The result is
bit-identical for any partitioning and loses no precision when the mean is much larger than the standard deviation. Only
that matrix is collected to the driver. Its characteristic polynomial (per prime modulus) and eigenvectors (per
eigenvalue) are each computed in parallel on the executors; see :mod:`foldwise.llm.exact_eigen`.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwise.arrays import rebatch, to_matrix, to_vectors
from foldwise.functions.numeric import clip, is_finite
from foldwise.functions.sqltext import literal, quote
from foldwise.llm import exact_eigen
from foldwise.models.sums import sum_over_partitions
from foldwise.runtime import aggregate

# Quantised values are clipped to this magnitude so that their differences fit in 64 bits.
GRID_BOUND = 2.0**61

# Batch size and limb width for which sums of limb products are exact in double precision.
_EXACT_ROWS, _PIECE_BITS = 2**13, 20


def quantise(
    df: DataFrame,
    column: str = "embedding",
    steps_per_unit: float = 2.0**20,
    zero_point: int = 0,
) -> DataFrame:
    """Quantise each element c of the vectors in ``column`` to the integer floor(steps_per_unit * c) + zero_point.

    Rows whose vector is null or contains a null or non-finite element are dropped. Shorter vectors are padded with
    ``zero_point`` to the maximum length, and scaled values are clipped to +/- ``GRID_BOUND``.
    """
    vector = quote(column)
    valid_df = df.filter(f"forall({vector}, c -> ({is_finite('c')}) IS TRUE)")
    width = valid_df.selectExpr(f"coalesce(max(size({vector})), 0)").first()[0]
    expr = f"floor({clip(f'{literal(float(steps_per_unit))} * double(c)', -GRID_BOUND, GRID_BOUND)}) + {zero_point}L"
    padded = f"concat(transform({vector}, c -> {expr}), array_repeat({zero_point}L, {width} - size({vector})))"
    return valid_df.withColumn(column, F.expr(padded))


@dataclass(frozen=True)
class Whitening:
    """A fitted whitening transform for integer vectors.

    Attributes:
        sums: the element-wise sum of the ``n_rows`` training vectors.
        components: unit eigenvectors of the covariance matrix, one per row, in descending eigenvalue order.
        variances: the corresponding eigenvalues of the population covariance (divisor ``n_rows``).
        explained: the explained variance ratio of each component.
    """

    n_rows: int
    sums: Sequence[int]
    components: np.ndarray
    variances: Sequence[float]
    explained: Sequence[float]

    def _from_mean(self, vectors: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the vectors centred on the floored mean, and the remainders of ``sums`` divided by ``n_rows``."""
        mean, remainder = (
            np.array([divmod(total, self.n_rows) for total in self.sums], np.int64)
            .reshape(-1, 2)
            .T
        )
        return to_matrix(vectors) - mean, remainder

    def _project(self, vectors: pa.Array) -> np.ndarray:
        centred, remainder = self._from_mean(vectors)
        return (
            (centred - remainder / self.n_rows)
            @ self.components.T
            / np.sqrt(self.variances)
        )

    def apply(self, df: DataFrame, column: str = "embedding") -> DataFrame:
        """Add a ``whitened`` column with one value per component. Vectors must be quantised like the training data."""

        def whiten(vectors: pa.Array) -> pa.Array:
            return to_vectors(self._project(vectors))

        return df.withColumn(
            "whitened", F.arrow_udf(whiten, "ARRAY<DOUBLE>")(quote(column))
        )

    def deviation(self, column: str = "embedding") -> Column:
        """Return the exact squared distance from the mean times ``n_rows`` squared, or null on 64-bit overflow."""

        def compute_deviation(vectors: pa.Array) -> pa.Array:
            centred, remainder = self._from_mean(vectors)
            exact, approx = (
                np.square(centred * n - remainder).sum(axis=1)
                for n in (self.n_rows, float(self.n_rows))
            )
            return pa.array(exact, pa.int64(), mask=np.abs(approx - exact) > 2.0**62)

        return F.arrow_udf(compute_deviation, "BIGINT")(quote(column))

    def identity_error(self, df: DataFrame, column: str = "embedding") -> float:
        """Return the maximum absolute difference between the whitened data's covariance and the identity matrix."""
        width = len(self.variances) + 1

        def sum_moments(batches: Iterator[pa.RecordBatch]) -> dict[int, np.ndarray]:
            augmented = (
                np.column_stack([np.ones(len(batch)), self._project(batch[0])])
                for batch in batches
            )
            return {
                0: sum(
                    (block.T @ block for block in augmented), np.zeros((width, width))
                ).ravel()
            }

        vectors_df = df.selectExpr(f"{quote(column)} AS vector")
        sums = sum_over_partitions(
            vectors_df, sum_moments, vectors_df.rdd.getNumPartitions(), width**2
        )
        total = sums.get(0, np.zeros(width**2))
        means = total.reshape(width, width) / max(total[0], 1)
        covariance = means[1:, 1:] - np.outer(means[0, 1:], means[0, 1:])
        return float(np.abs(covariance - np.eye(width - 1)).max(initial=0))


def fit_whitening(
    df: DataFrame, column: str = "embedding", n_components: int = 32
) -> Whitening:
    """Fit a whitening transform on the equal-length integer vectors in ``column``, as produced by :func:`quantise`.

    Zero-variance directions cannot be whitened, so the number of components is capped at the covariance's rank, which
    is zero for an empty table or a single distinct vector. Repeated eigenvalues share an orthonormal basis of their
    eigenspace. All rows are used, including duplicates. Vectors with more than 2,047 dimensions raise an error.
    """
    moments = _compute_moments(df.selectExpr(f"{quote(column)} AS vector"))
    n_rows, sums = moments[0, 0], moments[0, 1:]
    scatter = n_rows * moments[1:, 1:] - np.outer(sums, sums)
    par_map = partial(_parallel_map, df.sparkSession)

    primes = exact_eigen.select_primes(scatter)
    polynomial = exact_eigen.chinese_remainder(
        primes, par_map(partial(exact_eigen.polynomial_modulo, scatter), primes)
    )
    roots = exact_eigen.largest_roots(polynomial, n_components)
    components = np.vstack(
        [
            np.zeros((0, len(sums))),
            *par_map(partial(exact_eigen.eigenvectors, scatter), roots),
        ]
    )
    eigenvalues = [root.value for root in roots for _ in range(root.multiplicity)]
    variances, ratios = (
        [float(value / divisor) for value in eigenvalues]
        for divisor in (n_rows**2, scatter.trace())
    )
    return Whitening(n_rows, sums.tolist(), components, variances, ratios)


def _parallel_map[T, R](
    spark: SparkSession, compute: Callable[[T], R], items: Sequence[T]
) -> list[R]:
    sc = spark.sparkContext
    return (
        sc.parallelize(items, max(1, min(len(items), sc.defaultParallelism)))
        .map(compute)
        .collect()
    )


def _compute_moments(vectors_df: DataFrame) -> np.ndarray:
    """Return the exact sum of the outer products of (1, *vector) with itself, including the row count and sums.

    Elements are split into limbs small enough for double-precision matrix multiplication to be exact.
    """

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = {}
        for batch in rebatch(batches, _EXACT_ROWS):
            values = np.column_stack(
                [np.ones(len(batch), np.int64), to_matrix(batch[0])]
            )
            if values.shape[1] > exact_eigen.MAX_DIMENSIONS + 1:
                raise ValueError(
                    f"vectors of {values.shape[1] - 1:,} dimensions are too wide to whiten exactly"
                )
            shifts = range(0, int(np.abs(values).max()).bit_length(), _PIECE_BITS)
            limbs = {
                shift: np.copysign(np.abs(values) >> shift & 2**_PIECE_BITS - 1, values)
                for shift in shifts
            }
            for a, b in product(shifts, repeat=2):
                totals[a + b] = totals.get(a + b, 0) + (limbs[a].T @ limbs[b]).astype(
                    np.int64
                ).astype(object)
        for shift, total in totals.items():
            i, j = np.triu_indices(len(total))
            decimal_totals = pa.array(total[i, j].tolist(), pa.decimal128(28))
            yield pa.record_batch(
                {
                    "i": i,
                    "j": j,
                    "shift": np.full(len(i), shift),
                    "total": decimal_totals,
                }
            )

    partial_df = vectors_df.mapInArrow(
        aggregate_partition, "i BIGINT, j BIGINT, shift BIGINT, total DECIMAL(28, 0)"
    )
    entries = (
        aggregate(partial_df, ["i", "j", "shift"], "sum(total) AS total")
        .toArrow()
        .to_pydict()
    )
    upper = np.zeros((max(entries["j"], default=0) + 1,) * 2, object)
    for i, j, shift, total in zip(*entries.values()):
        upper[i, j] += int(total) << shift
    return upper + np.triu(upper, 1).T
