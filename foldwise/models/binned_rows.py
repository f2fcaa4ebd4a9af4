"""Distributed training data for boosting: rows are binned once and stored with the margins of every run.

The data is an RDD of NumPy blocks, as in MLlib's tree implementation. Training makes thousands of passes, each with
different trees in its closure, and planning a query for each pass would take longer than executing it.

The trees of a round are assigned round-robin to *lanes* (shuffle partitions). One task per lane merges its trees'
histograms, selects their splits and caches the sums for the next level, so that only the splits are collected.
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import batched, islice
from typing import NamedTuple

import numpy as np
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame, Row

from foldwise.models.histograms import (
    EXACT_ROWS,
    HistogramAccumulator,
    Histograms,
    Split,
)
from foldwise.models.tree_arrays import (
    Trees,
    bin_features,
    is_among,
    logistic,
    softmax,
    count_trees_per_round,
)
from foldwise.operators.metrics import LOG_LOSS_MARGIN
from foldwise.runtime import broadcast_functions, delete_checkpoint, get_shared_folder
from foldwise.runtime import freeze_worker_gc as _settle_worker

# The role of a row in a run: unused, training or validation.
UNUSED, FITTED, HELD_OUT = range(3)

# Rows per block for tree evaluation, and rows that a task buffers as Python objects while building a block.
BLOCK_ROWS = 2**17
_UNPACKED_ROWS = 2**12

# Minimum number of rows that justifies the overhead of a separate task.
MIN_TASK_ROWS = 4096

# Every task emits its own histograms, so tasks outnumber cores only when each would otherwise exceed this many rows.
MAX_TASK_ROWS = 2**21

# For data that fills at most this many tasks, the histograms are so small that collecting is faster than a shuffle.
MIN_TASKS = 2

# Maximum number of partial aggregates merged at once.
FAN_IN = 8

# Checkpoint interval in rounds. The margins are cached after every round.
CHECKPOINT_ROUNDS = 10

# Fixed-point scale: losses are summed as integer multiples of 1 / LOSS_UNIT.
LOSS_UNIT = 2**42


class Block(NamedTuple):
    """A block of rows: ``bins`` by feature, ``labels``, ``roles`` by run, and ``margins`` by run and boosted class.

    A class without trees keeps its initial margin from ``starts``, which is indexed by run and class.
    """

    bins: np.ndarray
    labels: np.ndarray
    roles: np.ndarray
    margins: np.ndarray
    starts: np.ndarray

    def probability(
        self, run: int, rows: np.ndarray, labels: np.ndarray | int
    ) -> np.ndarray:
        """Return a run's predicted probabilities on the given rows, for a single label or one label per row."""
        margins = self.margins[run].take(rows, axis=1)
        if len(margins) < len(self.starts[run]):
            return logistic((margins[0] - self.starts[run, 0]) * (2.0 * labels - 1))
        return softmax(margins)[
            labels, np.arange(len(rows)) if np.ndim(labels) else slice(None)
        ]


class Tally(NamedTuple):
    """A lane's aggregates for one pass: histograms and, in the first lane, each scored run's total validation loss."""

    histograms: Histograms
    losses: Sequence[int]

    @classmethod
    def total(cls, tallies: Iterable["Tally"]) -> list["Tally"]:
        """Merge partial aggregates into a single-element list, or return an empty list if there are none."""
        merged = []
        for batch in batched(tallies, FAN_IN):
            histograms, losses = zip(*merged, *batch)
            merged = [
                cls(
                    Histograms.total(histograms),
                    [sum(run_losses) for run_losses in zip(*losses)],
                )
            ]
        return merged


@dataclass(frozen=True)
class PassRequest:
    """The histograms and losses to compute in one pass over the data.

    Attributes:
        runs: the runs being trained, in the same order as their ``trees``.
        nodes: the leaves to compute histograms for, indexed across all trees as ``tree * n_nodes + node``.
        visible: a (tree, feature) mask of the features that each tree may split on.
        unit: the fixed-point scale; gradients and Hessians are summed as integer multiples of 1 / ``unit``.
        heirs: maps each parent and requested leaf to the sibling leaf derived by histogram subtraction, or -1.
        limits: the arguments of :meth:`Histograms.best_splits`.
        scored: the runs to compute validation loss for.
    """

    runs: Sequence[int]
    trees: Trees
    nodes: np.ndarray
    n_nodes: int
    visible: np.ndarray
    unit: int
    heirs: np.ndarray
    limits: tuple[int, np.ndarray, int]
    scored: Sequence[int] = ()
    n_lanes: int = 1

    def tally(self, blocks: Iterable[Block]) -> list[Tally]:
        """Compute each lane's partial aggregates over the given blocks."""
        accumulators, losses = [HistogramAccumulator() for _ in range(self.n_lanes)], [
            0
        ] * len(self.scored)
        for block in blocks:
            self._count(block, accumulators)
            losses = [
                total + self._loss(block, run)
                for total, run in zip(losses, self.scored)
            ]
        return [
            Tally(acc.histograms(), [] if lane else losses)
            for lane, acc in enumerate(accumulators)
        ]

    def _count(
        self, block: Block, accumulators: Sequence[HistogramAccumulator]
    ) -> None:
        n_classes = block.starts.shape[1]
        tree_ids = self.nodes // self.n_nodes
        n_trees = count_trees_per_round(n_classes)
        for tree, leaves in enumerate(self.trees.leaves(block.bins)):
            if not len(nodes := self.nodes[tree_ids == tree]):
                continue
            run = self.runs[tree // n_trees]
            label = n_classes - n_trees + tree % n_trees
            leaf_ids = nodes % self.n_nodes
            slots = np.searchsorted(leaf_ids, np.arange(self.n_nodes)).astype(
                np.min_scalar_type(len(leaf_ids))
            )
            features = np.flatnonzero(self.visible[tree]).tolist()
            train_rows = np.flatnonzero(
                is_among(leaves, leaf_ids.tolist()) & (block.roles[run] == FITTED)
            )
            for start in range(0, len(train_rows), EXACT_ROWS):
                rows = train_rows[start : start + EXACT_ROWS]
                p = block.probability(run, rows, label)
                gradient = p - (block.labels.take(rows) == label)
                # When all classes are updated at once, scale each step by (K - 1) / K (Friedman, Annals of Statistics,
                # 2001).
                hessian = p * (1 - p) * (n_trees / (n_classes - 1))
                accumulators[tree % self.n_lanes].add(
                    tuple(nodes.tolist()),
                    (
                        slots.take(leaves.take(rows))
                        if len(leaf_ids) > 1
                        else np.zeros(len(rows), slots.dtype)
                    ),
                    ((feature, block.bins[feature].take(rows)) for feature in features),
                    [np.rint(gradient * self.unit), np.rint(hessian * self.unit)],
                )

    @staticmethod
    def _loss(block: Block, run: int) -> int:
        rows = np.flatnonzero(block.roles[run] == HELD_OUT)
        p = block.probability(run, rows, block.labels.take(rows))
        losses = np.rint(
            -np.log(p.clip(LOG_LOSS_MARGIN, 1 - LOG_LOSS_MARGIN)) * LOSS_UNIT
        ).astype(np.int64)
        return sum(
            int(losses[start : start + EXACT_ROWS].sum())
            for start in range(0, len(losses), EXACT_ROWS)
        )


class BinnedRows:
    """Row blocks cached on the executors. Recovery recomputes at most ``CHECKPOINT_ROUNDS`` rounds of margins."""

    def __init__(
        self,
        df: DataFrame,
        n_rows: int,
        edges: Sequence[np.ndarray],
        base_margins: np.ndarray,
    ):
        """Bin ``n_rows`` rows of (feature values, label, roles), starting from ``base_margins`` by run and class."""
        n_classes = base_margins.shape[1]
        boosted_margins = base_margins[:, -count_trees_per_round(n_classes) :]

        def bin_batch(batch: Sequence[Row]) -> tuple[np.ndarray, ...]:
            values, labels, roles = zip(*batch)
            bins = bin_features(np.array(values, np.float64), edges)
            return (
                bins,
                np.array(labels, np.min_scalar_type(n_classes)),
                np.array(roles, np.int8).T.copy(),
            )

        def build_blocks(partition: Iterator[Row]) -> Iterator[tuple]:
            batches = map(
                bin_batch, batched(partition, min(_UNPACKED_ROWS, BLOCK_ROWS))
            )
            while block_batches := list(
                islice(batches, math.ceil(BLOCK_ROWS / _UNPACKED_ROWS))
            ):
                bins, labels, roles = map(np.hstack, zip(*block_batches))
                yield bins, labels, roles, np.repeat(
                    boosted_margins[:, :, None], len(labels), axis=2
                ), base_margins

        spark = df.sparkSession
        get_shared_folder(spark)
        target_partitions = max(
            spark.sparkContext.defaultParallelism, math.ceil(n_rows / MAX_TASK_ROWS)
        )
        self._n_partitions = max(
            MIN_TASKS, min(target_partitions, n_rows // MIN_TASK_ROWS)
        )
        self._is_small = n_rows // MIN_TASK_ROWS <= MIN_TASKS
        self._cached: list[RDD] = []
        self._checkpointed: list[RDD] = []
        self._shuffled: list[RDD] = []
        self._levels: list[RDD] = []
        self._fetched_level: list[tuple] = []
        self._n_rounds = 0
        self._code = broadcast_functions(
            spark,
            {
                "tally": _tally,
                "merge": _merge_aggregates,
                "split": _find_level_splits,
                "advance": _update_margins,
            },
        )
        self._keep(df.repartition(self._n_partitions).rdd.mapPartitions(build_blocks))

    def tally(self, request: PassRequest) -> tuple[list[Split], Sequence[int]]:
        """Run one pass and return the best splits of the requested leaves and their siblings, and the total losses."""
        n_lanes = (
            1 if self._is_small else max(1, min(len(request.trees), self._n_partitions))
        )
        funcs, payload = self._code, vars(request) | {
            "trees": vars(request.trees),
            "n_lanes": n_lanes,
        }
        partials = self._cached[-1].mapPartitionsWithIndex(
            lambda index, it: funcs.value["tally"](payload, index, it)
        )
        if self._is_small:
            parts = [*_merge_aggregates(partials.collect()), *self._fetched_level]
            self._fetched_level = _find_level_splits(
                request.heirs, request.limits, parts
            )
            results = [result for _, result in self._fetched_level]
        else:
            results = self._split_by_lane(
                partials, n_lanes, request.heirs, request.limits
            )
        self._release_older(keep=1)
        return (
            sorted(Split(*split) for splits, _ in results for split in splits),
            results[0][1],
        )

    def _split_by_lane(
        self, partials: RDD, n_lanes: int, heirs: np.ndarray, limits: tuple
    ) -> list[tuple]:
        if (heirs < 0).all():
            self._release_levels()
        funcs = self._code
        shuffled = partials.partitionBy(n_lanes, int)
        merged = shuffled.mapPartitionsWithIndex(
            lambda _, it: funcs.value["merge"](it), True
        )
        # The RDDs are co-partitioned, so the union puts each lane's two records in one partition, in this order.
        combined = merged.union(self._levels[-1]) if self._levels else merged
        level = combined.mapPartitionsWithIndex(
            lambda _, it: funcs.value["split"](heirs, limits, it), True
        )
        self._shuffled.append(shuffled)
        self._levels.append(level.persist(StorageLevel.MEMORY_AND_DISK))
        return level.context.runJob(
            level, lambda it: [result for _, result in it], list(range(n_lanes))
        )

    def add(self, runs: Sequence[int], trees: Trees) -> None:
        """Update the runs' margins with one round's trees. The update is evaluated lazily during the next pass."""
        funcs, payload = self._code, vars(trees)
        self._n_rounds += 1
        self._keep(
            self._cached[-1].mapPartitionsWithIndex(
                lambda _, it: funcs.value["advance"](runs, payload, it)
            )
        )

    def close(self) -> None:
        self._release_levels()
        self._release_older(keep=0)
        self._code.destroy()

    def _keep(self, blocks: RDD) -> None:
        self._cached.append(blocks.persist(StorageLevel.MEMORY_AND_DISK))
        if self._n_rounds % CHECKPOINT_ROUNDS == 0:
            blocks.checkpoint()
            self._checkpointed.append(blocks)

    def _release_levels(self) -> None:
        while self._levels:
            self._levels.pop().unpersist()
            self._shuffled.pop().cleanShuffleDependencies()

    def _release_older(self, keep: int) -> None:
        while len(self._cached) > keep:
            self._cached.pop(0).unpersist()
        while len(self._checkpointed) > keep:
            delete_checkpoint(self._checkpointed.pop(0))


# Task functions. Blocks, trees and aggregates are serialised as plain arrays to avoid pickling their classes.


def _tally(request: dict, index: int, blocks: Iterator[tuple]) -> Iterator[tuple]:
    _settle_worker()
    pass_request = PassRequest(**request | {"trees": Trees(**request["trees"])})
    tallies = pass_request.tally(map(Block._make, blocks))
    return (
        (lane, (vars(histograms), losses))
        for lane, (histograms, losses) in enumerate(tallies)
    )


def _merge_aggregates(tallies: Iterable[tuple]) -> list[tuple]:
    _settle_worker()
    merged = Tally.total(
        Tally(Histograms(**histograms), losses) for _, (histograms, losses) in tallies
    )
    return [(vars(histograms), losses) for histograms, losses in merged]


def _find_level_splits(
    heirs: np.ndarray, limits: tuple, parts: Iterable[tuple]
) -> list[tuple]:
    """Return this level's histograms, splits and losses from a lane's aggregates and its parent level, if any."""
    _settle_worker()
    (histograms, losses), *previous_level = parts
    level = Histograms(**histograms)
    if (heirs >= 0).any():
        ((parents, _),) = previous_level
        level = Histograms.total(
            [level, Histograms(**parents).moved(heirs), level.moved(heirs, sign=-1)]
        )
    return [(vars(level), (list(map(tuple, level.best_splits(*limits))), losses))]


def _update_margins(
    runs: Sequence[int], trees: dict, blocks: Iterator[tuple]
) -> Iterator[tuple]:
    for block in map(Block._make, blocks):
        updates = Trees(**trees).values(block.bins)
        margins = block.margins.copy()
        for run, update in zip(runs, updates.reshape(len(runs), -1, len(block.labels))):
            margins[run] += update
        yield tuple(block._replace(margins=margins))
