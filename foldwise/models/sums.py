"""Sum per-partition vectors: the reduce step at the end of every training pass."""

import math
from collections.abc import Callable, Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Maximum bytes of partial sums to collect at once. Above this, executors first merge them in groups of FAN_IN.
FETCH_BYTES = 16 * 2**20
FAN_IN = 16

_SCHEMA = "key BIGINT, part BIGINT, vector BINARY"


def sum_over_partitions(
    df: DataFrame,
    partition_fn: Callable[[Iterator[pa.RecordBatch]], Mapping[int, np.ndarray]],
    n_partitions: int,
    n_values: int,
    finalize: Callable[[np.ndarray], bytes] | None = None,
) -> dict[int, np.ndarray | bytes]:
    """Sum the vectors returned by ``partition_fn`` by key, in partition order so the result is deterministic.

    Each key comes from at most ``n_partitions`` partitions, and ``n_values`` is the total vector length over all keys.
    If given, ``finalize`` converts each sum to bytes. It runs on the executors, unless the partial sums are small
    enough to collect directly.
    """

    def compute_partials(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for key, vector in partition_fn(batches).items():
            yield from _as_table(
                key, TaskContext.get().partitionId(), vector
            ).to_batches()

    def merge(group):
        ((key, total),) = _sum_partials(group.to_pylist()).items()
        return _as_table(key, min(group["part"].to_pylist()), total)

    def merge_and_finalize(group):
        ((key, total),) = _sum_partials(group.to_pylist()).items()
        return pa.table({"key": [key], "content": [finalize(total)]})

    partial_df, group_size, min_parts = (
        df.mapInArrow(compute_partials, _SCHEMA),
        1,
        FAN_IN if finalize else 1,
    )
    while (
        n_parts := math.ceil(n_partitions / group_size)
    ) > min_parts and n_parts * 8 * n_values > FETCH_BYTES:
        group_size *= FAN_IN
        partial_df = partial_df.groupBy(
            "key", F.expr(f"part div {group_size}")
        ).applyInArrow(merge, _SCHEMA)
    if finalize and n_partitions * 8 * n_values > FETCH_BYTES:
        final_df = partial_df.groupBy("key").applyInArrow(
            merge_and_finalize, "key BIGINT, content BINARY"
        )
        return dict(sorted(map(tuple, final_df.collect())))
    return {
        key: finalize(total) if finalize else total
        for key, total in _sum_partials(partial_df.collect()).items()
    }


def _as_table(key: int, partition_id: int, vector: np.ndarray) -> pa.Table:
    return pa.table(
        {
            "key": [key],
            "part": [partition_id],
            "vector": [np.asarray(vector, np.float64).tobytes()],
        }
    )


def _sum_partials(partials: list) -> dict[int, np.ndarray]:
    totals = {}
    for row in sorted(partials, key=lambda row: (row["key"], row["part"])):
        totals[row["key"]] = totals.get(row["key"], 0) + np.frombuffer(row["vector"])
    return totals
