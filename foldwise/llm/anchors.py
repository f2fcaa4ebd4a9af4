"""Hamming distance join on 64-bit fingerprints using anchor points (Afrati et al., Fuzzy joins, 2012).

Anchors are the codewords of a covering code: every point has a *home* anchor within the covering radius. Replicating a
point to every anchor within that radius plus the distance threshold sends it to the home anchor of each of its
neighbours, so comparing points per anchor produces no false negatives.

On all 64 bits, a threshold of 3 would require over 10,000 copies of each fingerprint. However, fingerprints within
distance d are within d // 2 in at least one half, so each half is covered separately by the Hamming code of length 31
and radius 1. This gives 2^27 anchors and an average replication factor of 31 for a threshold of 3.
"""

import json
from collections.abc import Iterator
from functools import reduce
from itertools import combinations
from operator import xor

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from foldwise.functions.sqltext import literal
from foldwise.llm.components import union_components
from foldwise.llm.text import expand_ranges, slice_by_cost
from foldwise.operators.lookup import Lookup
from foldwise.runtime import aggregate

CHECK_BITS = 5
CODE_LENGTH = 2**CHECK_BITS - 1
COVERING_RADIUS = 1
MAX_DISTANCE = 7

# Skewed anchors are split into hash buckets of about this many fingerprints; a task compares two buckets at a time.
ROWS_PER_PARTITION = 16_384

# Skew is estimated from a 1-in-N sample of fingerprints. This only affects partitioning, not which matches are found.
_SAMPLING_STRIDE = 32
_COMPARISON_BATCH_SIZE = 2**20


def with_anchors(fingerprints_df: DataFrame, max_distance: int) -> DataFrame:
    """Emit one row per ``fingerprint`` and ``anchor`` in range of either half, with ``is_home`` marking home anchors."""
    # Flipping bits of a point yields a codeword if and only if the flip mask has the same syndrome as the point.
    flip_masks = [[] for _ in range(CODE_LENGTH + 1)]
    for weight in range(COVERING_RADIUS + max_distance // 2 + 1):
        for bits in combinations(range(CODE_LENGTH), weight):
            flip_masks[reduce(xor, (bit + 1 for bit in bits), 0)].append(
                sum(1 << bit for bit in bits)
            )
    parity_masks = (
        sum(1 << bit for bit in range(CODE_LENGTH) if (bit + 1) >> i & 1)
        for i in range(CHECK_BITS)
    )
    syndrome = " + ".join(
        f"bit_count(point & {mask}) % 2 * {1 << i}"
        for i, mask in enumerate(parity_masks)
    )
    halves = ", ".join(
        f"shiftright(fingerprint, {shift}) & {2**CODE_LENGTH - 1}" for shift in (0, 32)
    )
    return (
        fingerprints_df.selectExpr(
            "fingerprint", f"posexplode(array({halves})) AS (half, point)"
        )
        .selectExpr(
            "*",
            f"explode(from_json({literal(json.dumps(flip_masks))}, 'ARRAY<ARRAY<INT>>')[{syndrome}]) AS flip",
        )
        .selectExpr(
            "fingerprint",
            f"shiftleft(bigint(half), {CODE_LENGTH}) + (point ^ flip) AS anchor",
            f"bit_count(flip) <= {COVERING_RADIUS} AS is_home",
        )
    )


def link_fingerprints(
    fingerprints_df: DataFrame, max_distance: int, bucket_size: int = ROWS_PER_PARTITION
) -> DataFrame:
    """Return edges (``a``, ``b``) connecting distinct fingerprints within Hamming distance ``max_distance``.

    Each task reduces its matches to a spanning forest, which preserves the connected components without emitting
    every pair in a dense cluster.
    """
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(f"the distance must lie between 0 and {MAX_DISTANCE} bits")
    sample_df = with_anchors(
        fingerprints_df.filter(f"pmod(hash(fingerprint), {_SAMPLING_STRIDE}) = 0"),
        max_distance,
    )
    skewed_df = aggregate(
        sample_df, ["anchor"], f"count(*) * {_SAMPLING_STRIDE} AS n_rows"
    ).filter(f"n_rows > {bucket_size}")
    bucket_counts = Lookup.measure(
        skewed_df.selectExpr("*", f"ceil(n_rows / {bucket_size}) AS value"),
        ["anchor"],
        row_bytes=64,
    )
    cells_df = (
        bucket_counts.attach(
            with_anchors(fingerprints_df, max_distance),
            ["anchor"],
            "n_parts",
            spread_by="fingerprint",
        )
        .fillna(1, "n_parts")
        .selectExpr(
            "*",
            "pmod(xxhash64(fingerprint), n_parts) AS own",
            "explode(sequence(0, n_parts - 1)) AS other",
        )
        .selectExpr(
            "anchor ^ shiftleft(least(own, other) * n_parts + greatest(own, other), 32) AS cell",
            "fingerprint",
            "is_home",
        )
    )

    def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _spanning_forest(batch, max_distance) for batch in _rebatch_by_cell(batches)
        )

    return (
        cells_df.repartition("cell")
        .sortWithinPartitions("cell")
        .mapInArrow(find_edges, "a BIGINT, b BIGINT")
    )


def _rebatch_by_cell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch rows sorted by ``cell`` so that no cell spans multiple batches."""
    buffer = []
    for batch in batches:
        batch = pa.concat_batches([*buffer, batch])
        cells = batch["cell"].to_numpy()
        last_cell_start = int(np.searchsorted(cells, cells[-1]))
        buffer = [batch[last_cell_start:]]
        yield batch[:last_cell_start]
    yield from buffer


def _spanning_forest(batch: pa.RecordBatch, max_distance: int) -> pa.RecordBatch:
    fingerprints = batch["fingerprint"].to_numpy()
    _, starts, cell_idx, sizes = np.unique_all(batch["cell"].to_numpy())
    home_idx = np.flatnonzero(
        batch["is_home"].to_numpy(zero_copy_only=False) & (sizes[cell_idx] > 1)
    )
    unique_fingerprints, node_ids = np.unique(fingerprints, return_inverse=True)
    roots = np.arange(len(unique_fingerprints))
    for chunk in slice_by_cost(sizes[cell_idx[home_idx]], _COMPARISON_BATCH_SIZE):
        range_idx, right_idx = expand_ranges(
            starts[cell_idx[home_idx[chunk]]], sizes[cell_idx[home_idx[chunk]]]
        )
        left_idx = home_idx[chunk][range_idx]
        is_match = (
            np.bitwise_count(
                (fingerprints[left_idx] ^ fingerprints[right_idx]).view(np.uint64)
            )
            <= max_distance
        )
        roots = union_components(
            roots, node_ids[left_idx[is_match]], node_ids[right_idx[is_match]]
        )
    is_non_root = roots != np.arange(len(unique_fingerprints))
    return pa.record_batch(
        {
            "a": unique_fingerprints[is_non_root],
            "b": unique_fingerprints[roots[is_non_root]],
        }
    )
