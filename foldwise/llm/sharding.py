"""Build size-balanced shards using longest-processing-time scheduling (Graham, 1969).

Groups are assigned to the least-loaded shard in descending order of size. A single heap does not scale to billions of
groups, so the sorted groups are split into batches. The first batch holds the largest groups and starts from empty
shards. The remaining batches are scheduled in parallel, each with a heap initialised to a share of the first batch's
loads proportional to its own size. Together they compensate for exactly the imbalance left by the first batch.
"""

import heapq
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foldwise.operators.lookup import Lookup
from foldwise.operators.ranking import number_rows
from foldwise.runtime import aggregate


def assign_least_loaded(sizes: Sequence[int], loads: Sequence[float]) -> list[int]:
    """Assign each size in order to the least-loaded shard, breaking ties by lowest shard index."""
    heap = sorted((load, shard) for shard, load in enumerate(loads))
    shards = []
    for size in sizes:
        load, shard = heap[0]
        heapq.heapreplace(heap, (load + size, shard))
        shards.append(shard)
    return shards


def assign_shards(
    docs: DataFrame, n_shards: int, size: Column, group: Column, batch_depth: int = 1024
) -> DataFrame:
    """Add each row's ``size``, ``shard`` and ``slot`` (a contiguous, zero-based index within the shard).

    Rows with the same ``group`` get consecutive slots in one shard, ordered by ``doc_id``; nulls form their own group.
    Null or negative sizes count as 0, and duplicate rows each get a slot. Groups of equal size are ordered by hash, so
    the result does not depend on partitioning. A group can be spread across many tasks regardless of its size.

    Each batch holds ``batch_depth`` groups per shard. No shard exceeds the mean size by more than the largest group
    plus 1 / ``batch_depth`` of the mean.
    """
    if n_shards < 1 or batch_depth < 1:
        raise ValueError(
            "there must be at least one shard, and one group per shard in a run"
        )
    rows = docs.select(
        F.struct("*").alias("row"),
        "doc_id",
        F.greatest(size.cast("long"), F.lit(0)).alias("size"),
        F.xxhash64(group).alias("group"),
    )
    groups = aggregate(rows, ["group"], "sum(size) AS size", "count(*) AS n_rows")
    shard_lookup = Lookup.unbounded(
        _schedule_groups(groups, n_shards, n_shards * batch_depth), ["group"]
    )
    assigned = number_rows(
        shard_lookup.attach(rows, ["`group`"], "shard", spread_by="doc_id"),
        "shard",
        ["group", "doc_id"],
    )
    passthrough_cols = (
        F.col("row")[name].alias(name)
        for name in docs.drop("size", "shard", "slot").columns
    )
    return assigned.select(
        *passthrough_cols, "size", "shard", F.col("position").alias("slot")
    )


def _schedule_groups(groups: DataFrame, n_shards: int, batch_size: int) -> DataFrame:
    """Return each ``group`` with its ``n_rows`` and its assigned shard as ``value``."""
    ranked = number_rows(
        groups.selectExpr("*", "0 AS corpus", "-size AS smallness"),
        "corpus",
        ["smallness", "group"],
    )
    in_first_batch = F.col("position") < batch_size
    largest_sizes = sorted(
        (row.size for row in ranked.filter(in_first_batch).select("size").collect()),
        reverse=True,
    )
    loads = np.bincount(
        np.array(assign_least_loaded(largest_sizes, [0] * n_shards), int),
        largest_sizes,
        n_shards,
    )
    remaining_size = ranked.filter(~in_first_batch).agg(F.sum("size")).first()[0] or 1

    def schedule_batch(key, batch):
        batch = batch.sort_by("position")
        sizes = batch["size"].to_pylist()
        load_fraction = sum(sizes) / remaining_size if key[0].as_py() else 0
        shards = pa.array(
            assign_least_loaded(sizes, (loads * load_fraction).tolist()), pa.int32()
        )
        return batch.select(["group", "n_rows"]).append_column("value", shards)

    batches = ranked.selectExpr(
        "`group`", "n_rows", "size", "position", f"position div {batch_size} AS run"
    )
    return batches.groupBy("run").applyInArrow(
        schedule_batch, "`group` BIGINT, n_rows BIGINT, value INT"
    )


def write_shards(assigned: DataFrame, output_dir: str) -> None:
    """Write the result of :func:`assign_shards` to a new directory as per-shard Parquet files of consecutive slots."""
    assigned.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        output_dir
    )
