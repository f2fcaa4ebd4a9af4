"""Conversions between Arrow list columns and NumPy matrices for executor-side code."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa


def to_matrix(vectors: pa.ListArray) -> np.ndarray:
    """Convert equal-length vectors to a matrix with one row per vector. Null elements become NaN."""
    values = vectors.flatten().to_numpy(zero_copy_only=False)
    return values.reshape(len(vectors), len(values) // max(len(vectors), 1))


def to_vectors(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array with one vector per row."""
    n_rows, n_cols = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(n_rows + 1, dtype=np.int32) * n_cols, matrix.ravel()
    )


def rebatch(
    batches: Iterable[pa.RecordBatch], batch_size: int
) -> Iterator[pa.RecordBatch]:
    """Yield batches of exactly ``batch_size`` rows, regardless of input batch sizes. The last may be smaller."""
    buffer = []
    for batch in batches:
        while len(batch):
            rows_needed = batch_size - sum(map(len, buffer))
            buffer.append(batch[:rows_needed])
            batch = batch[rows_needed:]
            if len(buffer[-1]) == rows_needed:
                yield pa.concat_batches(buffer)
                buffer = []
    if buffer:
        yield pa.concat_batches(buffer)
