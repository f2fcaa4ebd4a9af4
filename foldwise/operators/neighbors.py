"""An exact nearest-neighbour join that avoids a cross join of queries and points.

Points are partitioned into cells of about equal size. A query first searches its own cell, where the k-th nearest point
sets its search radius (``reach``), and then only the other cells whose bounding boxes are within that radius (Lu, Shen,
Chen and Ooi, VLDB 2012). The sample used to build the cells affects only performance, never the result.

Cells are large, so that each query is shuffled to only a few; tasks subdivide their cell locally. A query's neighbours
in a cell are shuffled as a single array, or not at all if no other cell is within its radius. Spaces that hold copies
of the same rows share their cells, so that a row is shuffled once for all of them.
"""

import math
from collections.abc import Callable, Collection, Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldwise.arrays import rebatch, to_matrix, to_vectors
from foldwise.functions.sqltext import array, is_in, quote
from foldwise.operators.cells import Cells
from foldwise.operators.nearby import LEAF_POINTS, Located, PointBlock
from foldwise.runtime import (
    aggregate,
    checkpoint,
    collect_summary,
    delete_checkpoint,
    create_local_df,
)

# A cell holds between this many points and twice as many, provided a sample of at most ``SAMPLE_POINTS`` is enough to
# build that many cells. Otherwise the cells grow. They shrink if a core would get fewer than ``_CELLS_PER_CORE``.
CELL_POINTS = 2**14
SAMPLE_POINTS = 2**20
_CELLS_PER_CORE = 4

# Approximate maximum block size: per space, one task compares up to this many of a cell's points with as many queries.
PIECE_ROWS = 2**15

# Queries per batch when searching for neighbours.
_SEARCHED_QUERIES = 2**13

# Queries per batch when finding the cells within their search radius.
_ROUTED_QUERIES = 256

_LIST_TYPE = "ARRAY<STRUCT<distance DOUBLE, id BIGINT, label INT>>"


class NeighborAggregator(NamedTuple):
    """An aggregation of each query's neighbours: its SQL ``type`` and a function over an array of neighbour lists."""

    type: str
    of: Callable[[pa.ListArray], pa.Array]


WHOLE_LIST = NeighborAggregator(_LIST_TYPE, lambda neighbors: neighbors)
NEAREST_ID = NeighborAggregator(
    "BIGINT",
    lambda neighbors: neighbors.values.field("id").take(neighbors.offsets[:-1]),
)


def vote_shares(n_classes: int) -> NeighborAggregator:
    """Return an aggregator for each label's vote share, weighting a neighbour at distance d by 1 / (1 + d)."""

    def compute_shares(neighbors: pa.ListArray) -> pa.ListArray:
        entries = neighbors.flatten()
        rows = np.repeat(np.arange(len(neighbors)), neighbors.value_lengths())
        weights = 1 / (1 + entries.field("distance").to_numpy())
        labels = entries.field("label").to_numpy()
        votes = np.bincount(
            rows * n_classes + labels, weights, len(neighbors) * n_classes
        ).reshape(-1, n_classes)
        return to_vectors(votes / np.bincount(rows, weights, len(neighbors))[:, None])

    return NeighborAggregator("ARRAY<DOUBLE>", compute_shares)


def nearest_neighbors(
    queries: DataFrame,
    points: DataFrame,
    numeric: Sequence[str],
    codes: Sequence[str],
    k: int,
    n_spaces: int = 1,
    kept: Mapping[str, NeighborAggregator] | None = None,
    replicate: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Find each query's ``k`` nearest points in the same ``space``, or all of them if there are fewer.

    Both tables hold a ``space`` below ``n_spaces``, an ``id`` that is unique within it, finite ``numeric`` coordinates
    and non-null integer ``codes``; points also hold a ``label``. A distance is the sum of the squared differences, plus
    1 for each code that differs. Ties are broken by the smallest id, and duplicate points count separately.

    Args:
        replicate: expands the rows of ``points`` into per-space points after the shuffle. It must copy each row into
            a set of spaces that includes the last one and does not depend on ``id`` or ``label``, and pass extra
            columns through. The copies share a cell, which is efficient if they are close together.

    Returns:
        ``space``, ``id`` and ``neighbors`` (``distance``, ``id``, ``label``), nearest first. If ``kept`` is given, one
        column per aggregator replaces ``neighbors``, which avoids storing the lists. Queries whose space has no
        points are omitted.
    """
    kept = kept or {"neighbors": WHOLE_LIST}
    axes = [f"double({quote(name)})" for name in numeric] or ["0D"]
    keys = "int(space) AS space", "bigint(id) AS id"
    projection = (
        *keys,
        f"{array(axes)} AS x",
        f"CAST({array(map(quote, codes))} AS ARRAY<INT>) AS codes",
    )
    if not replicate:
        points = points.select("space", "id", "label", *map(quote, [*numeric, *codes]))

    def to_points(df: DataFrame, extra_col: str) -> DataFrame:
        unpacked = df.selectExpr("row.*", f"{extra_col} AS _beside")
        return (replicate(unpacked) if replicate else unpacked).selectExpr(
            *projection, "label", f"_beside AS {extra_col}"
        )

    # Among duplicate points only the k smallest ids can be neighbours, so drop the rest to limit skew.
    features = ", ".join(
        quote(name) for name in points.columns if name not in ("id", "label")
    )
    pruned = checkpoint(
        _first(points, features, "bigint(id)", k).selectExpr("struct(*) AS row")
    )
    unassigned = to_points(pruned, "row")
    tree_spaces = [n_spaces - 1] if replicate else range(n_spaces)
    cells = _build_cell_trees(unassigned, tree_spaces, k)

    def assign_cell(spaces: pa.Array, vectors: pa.Array) -> pa.Array:
        return pa.array(cells.home(spaces.to_numpy(), to_matrix(vectors)), pa.int32())

    cell_col = F.arrow_udf(assign_cell, "INT")("space", "x").alias("cell")
    assigned_points = checkpoint(
        unassigned.filter(is_in("space", tree_spaces)).select("row", cell_col)
    )
    assigned_queries = checkpoint(queries.selectExpr(*projection).select("*", cell_col))
    bounds = (
        array(f"{agg}(x[{axis}])" for axis in range(len(axes)))
        for agg in ("min", "max")
    )
    n_rows = f"count_if({is_in('space', tree_spaces)})"
    cell_stats = collect_summary(
        aggregate(to_points(assigned_points, "cell"), ["cell"], n_rows, *bounds),
        "cells",
    )
    sizes = {cell: n for cell, n, *_ in cell_stats}
    partitioned = _PartitionedPoints(assigned_points, to_points)

    boxes = cells.boxed({cell: box for cell, _, *box in cell_stats}, len(axes))
    finder = _LocalNeighborFinder(
        k,
        tuple(kept.values()),
        boxes,
        {cell for cell, n in sizes.items() if n <= PIECE_ROWS},
    )
    first_pass = checkpoint(
        _search(
            assigned_queries.withColumn("reach", F.lit(math.inf)),
            partitioned,
            sizes,
            finder,
        )
    )
    resolved = (
        first_pass.filter("neighbors IS NULL")
        .drop("neighbors", "onward")
        .toDF("space", "id", *kept)
    )
    unresolved = first_pass.filter("size(neighbors) > 0").select(
        "space", "id", "neighbors"
    )

    routed = checkpoint(
        _replicate_to_nearby_cells(
            first_pass.filter("onward IS NOT NULL").select("space", "id", "onward.*"),
            boxes,
        )
    )
    candidates = unresolved.union(_search(routed, partitioned, sizes, _Finder(k)))
    neighbors = checkpoint(resolved.union(_merge_neighbors(candidates, k, kept)))
    for intermediate in (pruned, assigned_points, assigned_queries, first_pass, routed):
        delete_checkpoint(intermediate)
    return neighbors


def _first(df: DataFrame, keys: str, order: str, k: int) -> DataFrame:
    """Return the first k rows per key. Spark also applies the limit before the shuffle, which prevents hot keys."""
    ranked = df.selectExpr(
        "*", f"row_number() OVER (PARTITION BY {keys} ORDER BY {order}) AS _rank"
    )
    return ranked.filter(f"_rank <= {k}").drop("_rank")


def _build_cell_trees(points: DataFrame, tree_spaces: Sequence[int], k: int) -> Cells:
    """Build a tree per given space from a bounded sample. Each cell has at least k points unless it is the only one."""
    n_points = points.count()
    n_cores = points.sparkSession.sparkContext.defaultParallelism
    cell_size = min(
        CELL_POINTS, max(n_points // (_CELLS_PER_CORE * n_cores), 2 * LEAF_POINTS)
    )
    stride = max(cell_size // k, math.ceil(n_points / SAMPLE_POINTS), 1)
    sampled = points.filter(is_in("space", tree_spaces)).filter(
        f"pmod(xxhash64('cells', space, id), {stride}) = 0"
    )
    sample = sampled.select("space", "x").limit(2 * SAMPLE_POINTS).toArrow()
    spaces = sample["space"].to_numpy()
    coordinates = to_matrix(sample["x"].combine_chunks())
    return Cells.of_samples([coordinates[spaces == space] for space in tree_spaces], k)


def _replicate_to_nearby_cells(queries: DataFrame, cells: Cells) -> DataFrame:
    """Replicate each query to every ``cell`` within its ``reach``, excluding its own."""

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch(batches, _ROUTED_QUERIES):
            rows, cell_ids = cells.within(
                batch["space"].to_numpy(),
                to_matrix(batch["x"]),
                batch["reach"].to_numpy(),
            )
            is_other_cell = cell_ids != batch["cell"].to_numpy()[rows]
            target_cells = pa.array(cell_ids[is_other_cell], pa.int32())
            yield batch.take(rows[is_other_cell]).set_column(
                batch.schema.get_field_index("cell"), "cell", target_cells
            )

    return queries.mapInArrow(route, queries.schema)


class _PartitionedPoints(NamedTuple):
    """The (``row``, ``cell``) records to shuffle, and a function that expands them to points plus one extra column."""

    rows: DataFrame
    of: Callable[[DataFrame, str], DataFrame]


def _search(
    visits: DataFrame,
    points: _PartitionedPoints,
    sizes: Mapping[int, int],
    finder: "_Finder",
) -> DataFrame:
    """Run ``finder`` for each query in ``visits`` against each point block of its ``cell``, within its ``reach``.

    To handle skew, a large cell's points and queries are salted into blocks (``piece`` and ``party`` respectively).
    Each pair of blocks (``meeting``) runs in its own task, which searches one space at a time.
    """
    query_counts = aggregate(visits, ["cell", "space"], "count(*) AS n")
    splits, n_partitions = [], 0
    for cell, n_queries in collect_summary(
        aggregate(query_counts, ["cell"], "max(n)"), "cells"
    ):
        if cell in sizes:
            n_point_blocks, n_query_blocks = (
                math.ceil(size / PIECE_ROWS) for size in (sizes[cell], n_queries)
            )
            splits.append((cell, n_point_blocks, n_query_blocks, n_partitions))
            n_partitions += n_point_blocks * n_query_blocks
    plan = F.broadcast(
        create_local_df(
            visits.sparkSession,
            splits,
            "cell INT, n_piece INT, n_party INT, n_before INT",
        )
    )

    def salt_and_repartition(
        df: DataFrame, key: str, side: str, other: str
    ) -> DataFrame:
        salt_exprs = (
            f"int(pmod(xxhash64({key}), n_{side})) AS {side}",
            f"explode(sequence(0, n_{other} - 1)) AS {other}",
        )
        salted = df.join(plan, "cell").selectExpr("*", *salt_exprs)
        with_partition_id = salted.selectExpr(
            *df.columns, "piece", "n_before + piece * n_party + party AS meeting"
        )
        # Unlike hash partitioning, partitioning by id lets Spark also group both sides by space without a new shuffle.
        return with_partition_id.repartitionById(max(n_partitions, 1), "meeting")

    def search_block(query_block, point_block):
        return (
            finder.compare(query_block, point_block.sort_by("id"))
            if len(query_block)
            else pa.table({})
        )

    query_blocks = salt_and_repartition(visits, "id", "party", "piece").groupBy(
        "meeting", "space"
    )
    point_blocks = points.of(
        salt_and_repartition(points.rows, "row.id", "piece", "party"), "meeting"
    ).groupBy("meeting", "space")
    return query_blocks.cogroup(point_blocks).applyInArrow(search_block, finder.schema)


@dataclass(frozen=True)
class _Finder:
    """Finds up to ``k`` nearest ``neighbors`` for each query, omitting queries that have none."""

    k: int

    @property
    def schema(self) -> str:
        return f"space INT, id BIGINT, neighbors {_LIST_TYPE}"

    def compare(self, query_block: pa.Table, point_block: pa.Table) -> pa.Table:
        def extract_features(table: pa.Table) -> Located:
            return Located(
                *(
                    to_matrix(table[name].combine_chunks()).T.copy()
                    for name in ("x", "codes")
                )
            )

        points = PointBlock(extract_features(point_block), self.k)
        results = []
        for start in range(0, len(query_block), _SEARCHED_QUERIES):
            queries = query_block.slice(start, _SEARCHED_QUERIES)
            query_idx, point_idx, distances = points.nearest(
                extract_features(queries), queries["reach"].to_numpy()
            )
            offsets = np.searchsorted(query_idx, np.arange(len(queries) + 1)).astype(
                np.int32
            )
            fields = [
                pa.array(distances),
                *(
                    point_block[name].combine_chunks().take(point_idx)
                    for name in ("id", "label")
                ),
            ]
            entries = pa.StructArray.from_arrays(fields, ["distance", "id", "label"])
            results.append(
                self._rows(queries, pa.ListArray.from_arrays(offsets, entries))
            )
        return pa.concat_tables(results)

    def _rows(self, queries: pa.Table, neighbors: pa.ListArray) -> pa.Table:
        table = pa.table(
            {"space": queries["space"], "id": queries["id"], "neighbors": neighbors}
        )
        return table.filter(neighbors.value_lengths().to_numpy() > 0)


@dataclass(frozen=True)
class _LocalNeighborFinder(_Finder):
    """Finds each query's ``neighbors`` in its own cell, retaining queries that have none.

    In an ``uncut`` cell, which is searched as a single block, a result is final if no other cell is as close as the
    k-th neighbour. The neighbour list is then replaced by its ``summaries``. Other queries keep their lists, and the
    row for their first block also carries ``onward``, the state needed to search other cells.
    """

    summaries: Sequence[NeighborAggregator]
    cells: Cells
    uncut: Collection[int]

    @property
    def schema(self) -> str:
        search_state = (
            "onward STRUCT<x ARRAY<DOUBLE>, codes ARRAY<INT>, cell INT, reach DOUBLE>"
        )
        summary_fields = (
            f"summary{i} {agg.type}" for i, agg in enumerate(self.summaries)
        )
        return ", ".join([super().schema, search_state, *summary_fields])

    def _rows(self, queries: pa.Table, neighbors: pa.ListArray) -> pa.Table:
        cell, block_id = (queries[name][0].as_py() for name in ("cell", "piece"))
        x, codes, cell_ids = (
            queries[name].combine_chunks() for name in ("x", "codes", "cell")
        )
        lengths = neighbors.value_lengths().to_numpy()
        radius = np.full(len(neighbors), np.inf)
        has_k = lengths == self.k
        radius[has_k] = neighbors.values.field("distance").to_numpy()[
            lengths.cumsum()[has_k] - 1
        ]
        is_final = (
            (cell in self.uncut)
            & (lengths > 0)
            & self.cells.encloses(cell, to_matrix(x), radius)
        )

        final_idx = pa.array(is_final.cumsum() - 1, mask=~is_final)
        final_neighbors = neighbors.filter(is_final)
        state = {
            "x": x.cast(pa.list_(pa.float64())),
            "codes": codes,
            "cell": cell_ids,
            "reach": radius,
        }
        columns = {
            "neighbors": neighbors.take(
                pa.array(np.arange(len(neighbors)), mask=is_final)
            ),
            "onward": pa.StructArray.from_arrays(
                [*state.values()], [*state], mask=pa.array(is_final | (block_id > 0))
            ),
            **{
                f"summary{i}": agg.of(final_neighbors).take(final_idx)
                for i, agg in enumerate(self.summaries)
            },
        }
        return pa.table({"space": queries["space"], "id": queries["id"], **columns})


def _merge_neighbors(
    candidates: DataFrame, k: int, kept: Mapping[str, NeighborAggregator]
) -> DataFrame:
    """Merge each query's ``neighbors`` lists into its k nearest points and apply the ``kept`` aggregators."""

    def apply_aggregators(batch: pa.RecordBatch) -> pa.RecordBatch:
        columns = {name: agg.of(batch["neighbors"]) for name, agg in kept.items()}
        return pa.record_batch({"space": batch["space"], "id": batch["id"], **columns})

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Carry over the last query of each batch, as it may have more lists in the next one.
        pending = []
        for batch in filter(len, batches):
            top_k = _top_k_per_query(pa.concat_batches([*pending, batch]), k)
            pending = [top_k[-1:]]
            yield apply_aggregators(top_k[:-1])
        yield from map(apply_aggregators, pending)

    schema = ", ".join(
        [
            "space INT, id BIGINT",
            *(f"{quote(name)} {agg.type}" for name, agg in kept.items()),
        ]
    )
    return (
        candidates.repartition("space", "id")
        .sortWithinPartitions("space", "id")
        .mapInArrow(merge, schema)
    )


def _top_k_per_query(batch: pa.RecordBatch, k: int) -> pa.RecordBatch:
    """Merge consecutive rows of the same query into one row with its k nearest neighbours."""
    spaces = batch["space"].to_numpy()
    ids = batch["id"].to_numpy()
    neighbors = batch["neighbors"]
    is_first = np.append(True, (spaces[1:] != spaces[:-1]) | (ids[1:] != ids[:-1]))
    entries = neighbors.flatten()
    query_idx = np.repeat(is_first.cumsum() - 1, neighbors.value_lengths())
    # Complex numbers act as a (query, distance) sort key, and a stable sort only has to merge the presorted lists.
    keys = query_idx.astype(complex)
    keys.imag = entries.field("distance").to_numpy()
    order = np.argsort(keys, kind="stable")
    counts = np.bincount(query_idx)
    keys = keys[order]
    is_repeat = np.append(False, keys[1:] == keys[:-1])
    tied = np.flatnonzero(is_repeat | np.roll(is_repeat, -1))
    order[tied] = order[tied][
        np.lexsort(
            [entries.field("id").to_numpy()[order[tied]], np.cumsum(~is_repeat[tied])]
        )
    ]
    nearest = order[
        np.arange(len(order)) - np.repeat(counts.cumsum() - counts, counts) < k
    ]
    offsets = np.append(0, np.minimum(counts, k).cumsum()).astype(np.int32)
    merged = pa.ListArray.from_arrays(
        offsets, entries.take(nearest), type=neighbors.type
    )
    return pa.record_batch(
        [spaces[is_first], ids[is_first], merged], schema=batch.schema
    )
