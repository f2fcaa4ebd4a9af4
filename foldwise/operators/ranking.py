"""Exact row numbering within groups of any size.

A window partitioned by the group would sort a whole class or file in one task. The operators here split each group
into ordered slices, number the rows of each slice in parallel, and offset them by the sizes of the preceding slices.
"""

import math
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from foldwise.functions.sqltext import literal, over, quote
from foldwise.runtime import aggregate, checkpoint, collect_summary, create_local_df

# At most 16^4 slices per group, which bounds the table of slice offsets.
MAX_PREFIX_DIGITS = 4


def with_shuffled_position(
    df: DataFrame, strata: Sequence[str], salt: str, counters: Mapping[str, str]
) -> DataFrame:
    """Number the rows of each stratum from 0, ordered by the MD5 of ``<salt>:<id>`` with ties broken by id.

    Args:
        strata: non-null, low-cardinality columns, such as the class.
        counters: maps each output column to the condition that a row must meet to be numbered in it. Other rows
            get null. All counters share one shuffle.
    """
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    prefix_length = min(MAX_PREFIX_DIGITS, 1 + math.ceil(math.log(n_partitions, 16)))
    digest = f"md5(concat({literal(salt + ':')}, id))"
    sliced = df.selectExpr(
        "*", f"{digest} AS _digest", f"substr({digest}, 1, {prefix_length}) AS _slice"
    )
    slice_keys = [*strata, "_slice"]

    sizes = aggregate(
        sliced,
        slice_keys,
        *(f"count_if({cond}) AS _n{i}" for i, cond in enumerate(counters.values())),
    )
    offsets = sizes.selectExpr(
        *map(quote, slice_keys),
        *(
            f"sum(_n{i}) {over(strata, '_slice')} - _n{i} AS _before{i}"
            for i in range(len(counters))
        ),
    )
    window = over(slice_keys, "_digest, id")
    positions = (
        f"IF({cond}, _before{i} + count_if({cond}) {window} - 1, NULL) AS {quote(name)}"
        for i, (name, cond) in enumerate(counters.items())
    )
    # The join and the window have the same keys, so the rows are shuffled once.
    return sliced.join(offsets, slice_keys).selectExpr(
        *map(quote, df.columns), *positions
    )


def number_rows(df: DataFrame, group: str, order: Sequence[str]) -> DataFrame:
    """Add each row's zero-based ``position`` within its group, in the given order.

    The group column must be non-null and low-cardinality (files, features, splits); groups can be any size. The sorted
    rows are checkpointed, so positions stay the same when a task is retried.
    """
    ordered = checkpoint(
        df.orderBy(*map(quote, [group, *order])).selectExpr(
            "*",
            "spark_partition_id() AS _slice",
            "monotonically_increasing_id() AS _serial",
        )
    )
    slices = aggregate(
        ordered, [group, "_slice"], "min(_serial) AS _shift", "count(*) AS _size"
    )
    running_counts, offset_rows = Counter(), []
    for key, partition_id, first_id, size in sorted(
        collect_summary(slices, "sorted slices"), key=lambda row: row[1]
    ):
        offset_rows.append((key, partition_id, running_counts[key] - first_id))
        running_counts[key] += size
    offsets = create_local_df(df.sparkSession, offset_rows, slices.schema[:3])
    return ordered.join(F.broadcast(offsets), [group, "_slice"]).selectExpr(
        *map(quote, df.columns), "_serial + _shift AS position"
    )


def with_running_total(sorted_df: DataFrame, column: str) -> DataFrame:
    """Add ``_slice``, the partition id, and ``_total``, the cumulative sum of a BIGINT column within that partition.

    A window function would shuffle and sort the rows again even though they are already sorted.
    """

    def accumulate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in filter(len, batches):
            totals = pc.cumulative_sum(batch[column], total)
            total = totals[-1].as_py()
            yield batch.append_column("_total", totals)

    sliced = sorted_df.selectExpr("*", "spark_partition_id() AS _slice")
    return sliced.mapInArrow(
        accumulate, StructType([*sliced.schema]).add("_total", "long")
    )


def with_rank(summary: DataFrame, order: str) -> DataFrame:
    """Add the one-based rank ``place`` to an already aggregated report (one row per class, feature or member)."""
    return summary.selectExpr("*", f"row_number() OVER (ORDER BY {order}) AS place")
