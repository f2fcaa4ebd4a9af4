"""Tune per-class probability multipliers for balanced accuracy.

A model fitted on imbalanced classes favours the majority class, while balanced accuracy weights all classes equally.
The multipliers shift the decision boundary to compensate. They are fitted and evaluated on the same rows, so the tuned
score is slightly optimistic and is always reported alongside the raw score.

With up to three classes, any number of members or blends is tuned in a single pass: tasks pre-aggregate row counts by
signature (see :mod:`foldwise.operators.ascent`), and each search runs on its merged counts, whose size is bounded by
the grid. With more classes that bound is too loose, so each search step runs one aggregation over the rows instead.
"""

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from foldwise.arrays import rebatch, to_vectors
from foldwise.functions.probability import predict_class_index, weighted_sum
from foldwise.functions.sqltext import array, literal, quote
from foldwise.operators.ascent import (
    GRID,
    SIGNATURE_BITS,
    SWEEPS,
    CoordinateAscent,
    PairwiseComparisons,
    multiplier_values,
)
from foldwise.runtime import aggregate, cached, collect_summary, create_local_df

MAX_TALLIED_CLASSES = 3

# Number of rows a task buffers before blending and counting. Larger chunks have more duplicate signatures to combine.
CHUNK_ROWS = 200_000

# Rows containing model inputs are wider, so buffer fewer of them.
INPUT_CHUNK_ROWS = 50_000

_RESULT_FIELDS = (
    "n_rows BIGINT, raw_ba DOUBLE, tuned_ba DOUBLE, multipliers ARRAY<DOUBLE>"
)


def tune_multipliers(
    scored_df: DataFrame,
    key: str,
    n_classes: int,
    grid: Sequence[float] = GRID,
    sweeps: int = SWEEPS,
) -> DataFrame:
    """Tune multipliers per ``key``, returning ``n_rows``, ``raw_ba``, ``tuned_ba`` and ``multipliers``. Input rows
    must have a non-null key, a ``label`` and a valid, non-negative ``proba``."""
    df = scored_df.selectExpr(f"{quote(key)} AS key", "label", "proba")
    if not _can_tally(n_classes, grid):
        return _search_stepwise(df, n_classes, grid, sweeps).withColumnRenamed(
            "key", key
        )
    comparisons = PairwiseComparisons(grid)

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in in_chunks(batches):
            labels, (proba,), always_correct = unpack_members(
                chunk, comparisons, n_classes
            )
            keys = chunk["key"].dictionary_encode()
            groups = keys.indices.to_numpy() * n_classes + labels
            signatures = _compute_signatures(
                comparisons, proba[:, ~always_correct], labels[~always_correct]
            )
            (groups, *columns), counts = _count_signatures(
                np.bincount(groups[always_correct]), groups[~always_correct], signatures
            )
            yield _tally_batch(
                keys.dictionary.take(groups // n_classes),
                [groups % n_classes, *columns],
                counts,
            )

    schema = _tally_schema(df.schema["key"].dataType.simpleString(), n_classes)
    counts_df = df.selectExpr(
        "key", "label", *true_class_first(["proba"], n_classes)
    ).mapInArrow(aggregate_partition, schema)
    return _search_tallies(counts_df, n_classes, grid, sweeps).withColumnRenamed(
        "key", key
    )


def tune_blends(
    aligned_df: DataFrame,
    proba_columns: Sequence[str],
    candidates: Sequence[Sequence[float]],
    n_classes: int,
    grid: Sequence[float] = GRID,
    sweeps: int = SWEEPS,
) -> DataFrame:
    """Tune each weighted sum of ``proba_columns``; ``candidate`` is the index of its weights in ``candidates``.

    Rows that every member classifies correctly regardless of the multipliers are also correct in every blend. They are
    counted once, and only the remaining rows are blended.
    """
    if not _can_tally(n_classes, grid):
        weight_exprs = [f"weights[{index}]" for index in range(len(proba_columns))]
        blends_df = aligned_df.selectExpr(
            "*", f"posexplode({literal(list(candidates))}) AS (candidate, weights)"
        )
        scored_df = blends_df.selectExpr(
            "candidate",
            "label",
            f"{weighted_sum(proba_columns, weight_exprs, n_classes)} AS proba",
        )
        return tune_multipliers(scored_df, "candidate", n_classes, grid, sweeps)
    comparisons = PairwiseComparisons(grid)

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in in_chunks(batches):
            labels, probas, always_correct = unpack_members(
                chunk, comparisons, n_classes
            )
            n_always_correct, labels, probas = (
                np.bincount(labels[always_correct]),
                labels[~always_correct],
                probas.compress(~always_correct, axis=2),
            )
            for index, weights in enumerate(candidates):
                blend = sum(weight * proba for weight, proba in zip(weights, probas))
                columns, counts = _count_signatures(
                    n_always_correct,
                    labels,
                    _compute_signatures(comparisons, blend, labels),
                )
                yield _tally_batch(
                    np.full(len(counts), index, np.int32), columns, counts
                )

    df = aligned_df.selectExpr("label", *true_class_first(proba_columns, n_classes))
    counts_df = df.mapInArrow(aggregate_partition, _tally_schema("INT", n_classes))
    return _search_tallies(counts_df, n_classes, grid, sweeps).withColumnRenamed(
        "key", "candidate"
    )


def tune_models(
    df: DataFrame,
    predict: Callable[[pa.RecordBatch], Iterable[np.ndarray]],
    n_classes: int,
    grid: Sequence[float] = GRID,
    sweeps: int = SWEEPS,
) -> DataFrame:
    """Tune multipliers for several models, given their inputs and a ``label``; ``candidate`` is the model index.

    ``predict`` runs on executors and returns each model's probabilities for a batch, with shape (class, row). With up
    to three classes, predictions are aggregated within the task to avoid emitting every row once per model.
    """

    def iter_predictions(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        for chunk in rebatch(batches, INPUT_CHUNK_ROWS):
            labels = chunk["label"].to_numpy().astype(np.int32)
            yield from (
                (index, labels, proba) for index, proba in enumerate(predict(chunk))
            )

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for index, labels, proba in iter_predictions(batches):
            candidate = np.full_like(labels, index)
            yield pa.record_batch(
                {"candidate": candidate, "label": labels, "proba": to_vectors(proba.T)}
            )

    if not _can_tally(n_classes, grid):
        scored_df = df.mapInArrow(
            score_partition, "candidate INT, label INT, proba ARRAY<DOUBLE>"
        )
        return tune_multipliers(scored_df, "candidate", n_classes, grid, sweeps)
    comparisons = PairwiseComparisons(grid)
    other_indices = np.arange(n_classes - 1)[:, None]

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for index, labels, proba in iter_predictions(batches):
            reordered = np.take_along_axis(
                proba,
                np.vstack([labels, other_indices + (labels <= other_indices)]),
                axis=0,
            )
            always_correct = (
                reordered[1:] < reordered[0] * comparisons.safe_ratio
            ).all(axis=0)
            signatures = _compute_signatures(
                comparisons, reordered[:, ~always_correct], labels[~always_correct]
            )
            columns, counts = _count_signatures(
                np.bincount(labels[always_correct]), labels[~always_correct], signatures
            )
            yield _tally_batch(np.full(len(counts), index, np.int32), columns, counts)

    counts_df = df.mapInArrow(aggregate_partition, _tally_schema("INT", n_classes))
    return _search_tallies(counts_df, n_classes, grid, sweeps).withColumnRenamed(
        "key", "candidate"
    )


def _can_tally(n_classes: int, grid: Sequence[float]) -> bool:
    return (
        n_classes <= MAX_TALLIED_CLASSES
        and len(multiplier_values(grid)) <= SIGNATURE_BITS
    )


def in_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= CHUNK_ROWS:
            yield pa.concat_batches(buffer)
            buffer = []
    if sum(map(len, buffer)):
        yield pa.concat_batches(buffer)


def true_class_first(proba_columns: Sequence[str], n_classes: int) -> list[str]:
    """Build a projection that flattens each probability vector: the true class first, then the rest in class order."""
    order = [
        "label",
        *(
            f"{other_index} + int(label <= {other_index})"
            for other_index in range(n_classes - 1)
        ),
    ]
    exprs = (
        f"double(get({quote(column)}, {index}))"
        for column in proba_columns
        for index in order
    )
    return [f"{expr} AS p{position}" for position, expr in enumerate(exprs)]


def unpack_members(
    chunk: pa.RecordBatch, comparisons: PairwiseComparisons, n_classes: int
) -> tuple[np.ndarray, ...]:
    """Return the labels, the probabilities with shape (member, class, row), and a mask of the rows that every member
    classifies correctly regardless of the multipliers."""
    columns = chunk.columns[chunk.schema.get_field_index("label") + 1 :]
    probas = np.stack([column.to_numpy() for column in columns]).reshape(
        -1, n_classes, len(chunk)
    )
    always_correct = (probas[:, 1:] < probas[:, :1] * comparisons.safe_ratio).all(
        axis=(0, 1)
    )
    return chunk["label"].to_numpy(), probas, always_correct


def _compute_signatures(
    comparisons: PairwiseComparisons, probabilities: np.ndarray, labels: np.ndarray
) -> list[np.ndarray]:
    true_proba, *other_probas = probabilities
    return [
        comparisons.sign(true_proba, proba, wins_ties=labels <= index)
        for index, proba in enumerate(other_probas)
    ]


def _count_signatures(
    n_always_correct: np.ndarray, groups: np.ndarray, signatures: list[np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (group, *signatures) combinations, one per array column, and their row counts. Each group's
    always-correct rows are included with all-zero signatures."""
    sorted_keys = np.vstack([groups, *signatures]).take(
        np.lexsort([groups, *signatures]), axis=1
    )
    run_starts = np.flatnonzero(np.diff(sorted_keys, prepend=-1).any(axis=0))
    correct_groups = np.flatnonzero(n_always_correct)
    correct_keys = np.vstack(
        [correct_groups, np.zeros((len(signatures), len(correct_groups)), np.int64)]
    )
    counts = np.hstack(
        [n_always_correct[correct_groups], np.diff(run_starts, append=len(groups))]
    )
    return np.hstack([correct_keys, sorted_keys.take(run_starts, axis=1)]), counts


def _signature_names(n_classes: int) -> list[str]:
    return [f"rival{index}" for index in range(n_classes - 1)]


def _tally_schema(key_type: str, n_classes: int) -> str:
    return ", ".join(
        [
            f"key {key_type}",
            *(
                f"{name} BIGINT"
                for name in ["label", *_signature_names(n_classes), "n"]
            ),
        ]
    )


def _tally_batch(
    keys, columns: Sequence[np.ndarray], counts: np.ndarray
) -> pa.RecordBatch:
    return pa.record_batch(
        [keys, *columns, counts],
        names=["key", "label", *_signature_names(len(columns)), "n"],
    )


def _search_tallies(
    counts_df: DataFrame, n_classes: int, grid: Sequence[float], sweeps: int
) -> DataFrame:
    comparisons = PairwiseComparisons(grid)
    signature_columns = _signature_names(n_classes)

    def tune_group(key, table):
        labels = table["label"].to_numpy()
        counts = table["n"].to_numpy()
        signatures = np.stack([table[name].to_numpy() for name in signature_columns])
        by_class = [
            (counts[labels == k], signatures[:, labels == k]) for k in range(n_classes)
        ]
        optimizer = CoordinateAscent(
            [int(class_counts.sum()) for class_counts, _ in by_class], grid
        )
        for active_class in [*range(n_classes)] * sweeps:
            if optimizer.settled:
                break
            trial = [*optimizer.point]
            trial[active_class] = np.arange(len(optimizer.values))[:, None]
            correct_counts = []
            for k, (class_counts, class_signatures) in enumerate(by_class):
                is_correct = True
                for signature, other_index in zip(
                    class_signatures, trial[:k] + trial[k + 1 :]
                ):
                    is_correct = is_correct & comparisons.won(
                        signature, trial[k], other_index
                    )
                correct_counts.append(is_correct @ class_counts)
            optimizer.step(active_class, np.transpose(correct_counts).tolist())
        return pa.Table.from_pylist([optimizer.result()]).add_column(
            0, "key", pa.array(key)
        )

    merged_df = aggregate(
        counts_df, ["key", "label", *signature_columns], "sum(n) AS n"
    )
    return merged_df.groupBy("key").applyInArrow(tune_group, _result_schema(counts_df))


def _search_stepwise(
    df: DataFrame, n_classes: int, grid: Sequence[float], sweeps: int
) -> DataFrame:
    """Run coordinate ascent for all keys at once, scoring every grid value in one aggregation per step."""
    spark = df.sparkSession
    grid_values = multiplier_values(grid)
    points_schema = StructType(
        [df.schema["key"], *StructType.fromDDL("point ARRAY<DOUBLE>")]
    )
    with cached(df):
        counts_df = aggregate(
            df, ["key"], array(f"count_if(label = {k})" for k in range(n_classes))
        )
        optimizers = {
            key: CoordinateAscent(counts, grid)
            for key, counts in collect_summary(counts_df, "keys to tune")
        }
        for active_class in [*range(n_classes)] * sweeps:
            if all(optimizer.settled for optimizer in optimizers.values()):
                break
            points = (
                (key, [grid_values[index] for index in optimizer.point])
                for key, optimizer in optimizers.items()
            )
            joined_df = df.join(
                F.broadcast(create_local_df(spark, points, points_schema)), "key"
            )
            correct_counts = defaultdict(
                lambda: np.zeros((len(grid_values), n_classes), np.int64)
            )
            for key, label, threshold, count in collect_summary(
                _count_by_threshold(joined_df, n_classes, active_class, grid_values),
                "tuning counts",
            ):
                correct_counts[key][
                    (
                        slice(threshold, None)
                        if label == active_class
                        else slice(threshold)
                    ),
                    label,
                ] += count
            for key, optimizer in optimizers.items():
                optimizer.step(active_class, correct_counts[key].tolist())
    results = (
        (key, *optimizer.result().values()) for key, optimizer in optimizers.items()
    )
    return create_local_df(spark, results, _result_schema(df))


def _count_by_threshold(
    df: DataFrame, n_classes: int, active_class: int, grid_values: Sequence[float]
) -> DataFrame:
    """Count the rows that can be classified correctly, grouped by ``key``, ``label`` and ``turn``.

    ``turn`` is the index in ``grid_values`` at which a row's prediction switches from the best other class to
    ``active_class`` as that class's multiplier increases. This scores the whole grid without duplicating rows.
    """
    scores_expr = array(
        "double('-inf')" if k == active_class else f"proba[{k}] * point[{k}]"
        for k in range(n_classes)
    )
    comparisons_df = df.selectExpr(
        "key", "label", f"proba[{active_class}] AS own", f"{scores_expr} AS scores"
    ).selectExpr(
        "*",
        f"{predict_class_index('scores', n_classes)} AS rival",
        "array_max(scores) AS best",
    )
    below_threshold = (
        f"int(IF(rival < {active_class}, own * {v} <= best, own * {v} < best))"
        for v in map(literal, grid_values)
    )
    thresholds_df = comparisons_df.filter(
        f"label IN ({active_class}, rival)"
    ).selectExpr("key", "label", f"{' + '.join(below_threshold)} AS turn")
    return aggregate(thresholds_df, ["key", "label", "turn"], "count(*)")


def _result_schema(keyed_df: DataFrame) -> StructType:
    return StructType.fromDDL(
        f"key {keyed_df.schema['key'].dataType.simpleString()}, {_RESULT_FIELDS}"
    )
