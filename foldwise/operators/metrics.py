"""Classification metrics for imbalanced classes.

The operators take *scored* rows, which contain the true ``label`` and a valid ``proba``, and a list of grouping
``keys`` such as the member or the fold. Metrics are computed per key, with partial aggregation before the shuffle.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame

from foldwise.functions.numeric import clip, mean_ratio
from foldwise.functions.probability import predict_class_index, elements
from foldwise.functions.sqltext import aliased, literal, over, quote, unnest
from foldwise.operators.ranking import with_running_total
from foldwise.runtime import aggregate

# Probabilities are clipped by these amounts to avoid taking the logarithm of 0.
LOG_LOSS_MARGIN = 2.0**-52
SMOOTHED_LOSS_FLOOR = 1e-15

LOG_LOSS = (
    f"avg(-ln({clip('get(proba, label)', LOG_LOSS_MARGIN, 1 - LOG_LOSS_MARGIN)}))"
)

LABEL_SMOOTHING = 0.04

# A metric maps the number of classes to named SQL aggregates over ``label``, ``predicted`` and ``proba``. The one named
# ``loss`` is minimised; the others are only reported.
type Metric = Callable[[int], Mapping[str, str]]


def with_prediction(
    scored: DataFrame, n_classes: int, multipliers: Sequence[float] | None = None
) -> DataFrame:
    """Add ``predicted``, the class index predicted from each row's probabilities."""
    return scored.selectExpr(
        "*", f"{predict_class_index('proba', n_classes, multipliers)} AS predicted"
    )


def balanced_accuracy(n_classes: int) -> str:
    """Build the SQL aggregate for mean recall over the true classes present, as a decimal so that ties are exact."""
    true_positives = [
        f"count_if(label = {k} AND predicted = {k})" for k in range(n_classes)
    ]
    return mean_ratio(
        true_positives,
        [f"count_if(label = {k} AND predicted IS NOT NULL)" for k in range(n_classes)],
    )


def balanced_error(n_classes: int) -> dict[str, str]:
    """The default :data:`Metric`: 1 minus balanced accuracy."""
    score = balanced_accuracy(n_classes)
    return {"loss": f"double(1 - {score})", "balanced_accuracy": f"double({score})"}


def measure(scored: DataFrame, n_classes: int, metric: Metric = balanced_error) -> dict:
    """Evaluate a metric over all scored rows and return its values by name."""
    return (
        with_prediction(scored, n_classes)
        .selectExpr(*aliased(metric(n_classes)))
        .first()
        .asDict()
    )


def _count_by_class(
    scored: DataFrame, keys: Sequence[str], n_classes: int, *extra_aggs: str
) -> DataFrame:
    count_exprs = {"n_rows": "count(*)"}
    for k in range(n_classes):
        count_exprs[f"true{k}"] = f"count_if(label = {k})"
        count_exprs[f"picked{k}"] = f"count_if(predicted = {k})"
        count_exprs[f"hits{k}"] = f"count_if(label = {k} AND predicted = {k})"
    return aggregate(
        with_prediction(scored, n_classes), keys, *aliased(count_exprs), *extra_aggs
    )


def _metric_exprs_from_counts(n_classes: int) -> list[str]:
    tp, actual, predicted = (
        [f"{name}{k}" for k in range(n_classes)] for name in ("hits", "true", "picked")
    )
    f1 = mean_ratio(
        [f"2 * {count}" for count in tp],
        [f"{a} + {b}" for a, b in zip(actual, predicted)],
    )
    return [
        "n_rows",
        f"double({mean_ratio(tp, actual)}) AS balanced_accuracy",
        f"try_divide({' + '.join(tp)}, n_rows) AS accuracy",
        f"double({f1}) AS macro_f1",
    ]


def classification_metrics(
    scored: DataFrame, keys: Sequence[str], n_classes: int
) -> DataFrame:
    """Compute ``n_rows``, ``balanced_accuracy``, ``accuracy``, ``macro_f1`` and ``log_loss`` per key.

    Macro-F1 averages over the classes that occur as true or predicted. Probabilities are not renormalised.
    """
    counts = _count_by_class(scored, keys, n_classes, f"{LOG_LOSS} AS log_loss")
    return counts.selectExpr(
        *map(quote, keys), *_metric_exprs_from_counts(n_classes), "log_loss"
    )


def fold_metrics(scored: DataFrame, keys: Sequence[str], n_classes: int) -> DataFrame:
    """Compute metrics per key and ``fold``, plus ``pooled_ba`` and the standard deviation ``ba_std`` across folds."""
    tp, actual = (
        [f"sum({name}{k}) {over(keys)}" for k in range(n_classes)]
        for name in ("hits", "true")
    )
    scores = _count_by_class(scored, [*keys, "fold"], n_classes).selectExpr(
        *map(quote, keys),
        "fold",
        *_metric_exprs_from_counts(n_classes),
        f"double({mean_ratio(tp, actual)}) AS pooled_ba",
    )
    return scores.selectExpr(
        "*", f"stddev_pop(balanced_accuracy) {over(keys)} AS ba_std"
    )


def confusion_matrix(
    scored: DataFrame, keys: Sequence[str], classes: Sequence[str]
) -> DataFrame:
    """Compute ``n_rows`` and their ``share`` of the true class per key, ``true_class`` and ``predicted_class``,
    including empty cells."""
    indices = range(len(classes))
    cells = [(actual, pred) for actual in indices for pred in indices]
    counts = aggregate(
        with_prediction(scored, len(classes)),
        keys,
        *(
            f"count_if(label = {actual} AND predicted = {pred}) AS n{actual}_{pred}"
            for actual, pred in cells
        ),
    )

    def build_cell_exprs(actual: int, pred: int) -> dict[str, str]:
        class_total = " + ".join(f"n{actual}_{k}" for k in indices)
        return {
            "true_class": literal(classes[actual]),
            "predicted_class": literal(classes[pred]),
            "n_rows": f"n{actual}_{pred}",
            "share": f"coalesce(try_divide(n{actual}_{pred}, {class_total}), 0D)",
        }

    return counts.selectExpr(
        *map(quote, keys), unnest(build_cell_exprs(*pair) for pair in cells)
    )


def smoothed_loss(
    scored: DataFrame,
    keys: Sequence[str],
    class_weights: Sequence[float],
    smoothing: float = LABEL_SMOOTHING,
) -> DataFrame:
    """Compute ``n_rows`` and the class-weighted cross-entropy ``loss`` per key, with label smoothing that distributes
    ``smoothing`` uniformly over all classes."""
    n_classes = len(class_weights)

    def clipped_log(probability: str) -> str:
        return f"ln({clip(probability, SMOOTHED_LOSS_FLOOR, 1.0)})"

    uniform_term = f"{literal(smoothing / n_classes)} * ({' + '.join(map(clipped_log, elements('proba', n_classes)))})"
    loss = f"-({uniform_term} + {literal(1 - smoothing)} * {clipped_log('get(proba, label)')})"
    weight = f"get({literal(list(class_weights))}, label)"
    return aggregate(
        scored,
        keys,
        "count(*) AS n_rows",
        f"try_divide(sum({weight} * {loss}), sum({weight})) AS loss",
    )


def roc_auc(df: DataFrame, keys: Sequence[str], score: str, positive: str) -> DataFrame:
    """Compute ``n_positive``, ``n_negative`` and the exact ``auc`` per key. The AUC is the fraction of (positive,
    negative) pairs in which the positive row has the higher score, with ties counting as half.

    Rows are aggregated by score and then range-partitioned. Pairs within a partition are counted with a running sum
    and pairs across partitions from the partition totals, so no task has to process all of a key's scores.
    """
    key_cols = [f"_key{index}" for index in range(len(keys))]
    counts = aggregate(
        df.selectExpr(
            *aliased(dict(zip(key_cols, map(quote, keys)))),
            f"{score} AS _score",
            f"{positive} AS _positive",
        ),
        [*key_cols, "_score"],
        "count_if(_positive) AS _up",
        "count_if(NOT _positive) AS _down",
    )
    partition_totals = aggregate(
        with_running_total(
            counts.repartitionByRange(*key_cols, "_score").sortWithinPartitions(
                *key_cols, "_score"
            ),
            "_down",
        ),
        [*key_cols, "_slice"],
        # The running total includes the negatives of earlier keys in the partition, so subtract them.
        "sum(_up * (_total - _down / 2)) - double(sum(_up)) * min(_total - _down) AS _won",
        "sum(_up) AS _up",
        "sum(_down) AS _down",
    )
    auc_by_key = aggregate(
        partition_totals.selectExpr(
            "*",
            f"double(_up) * (sum(_down) {over(key_cols, '_slice')} - _down) AS _won_across",
        ),
        key_cols,
        "sum(_up)",
        "sum(_down)",
        "try_divide(sum(_won + _won_across), double(sum(_up)) * sum(_down))",
    )
    return auc_by_key.toDF(*keys, "n_positive", "n_negative", "auc")


def select_by_metric(
    scored: DataFrame, key: str, n_classes: int, metric: Metric = balanced_error
) -> DataFrame:
    """Score the candidates by ``metric`` and mark the lowest loss as ``selected``, breaking ties by the smallest key.

    Only the candidates with the highest row count are considered, as losses on different rows are not comparable.
    """
    metric_exprs = metric(n_classes)
    if "loss" not in metric_exprs:
        raise ValueError("a metric must give a figure named 'loss'")
    scores = aggregate(
        with_prediction(scored, n_classes),
        [key],
        "count(*) AS _n",
        *aliased(metric_exprs),
    )
    candidates = scores.selectExpr("*", "max(_n) OVER () AS _most").filter("_n = _most")
    is_best = f"row_number() OVER (ORDER BY loss NULLS LAST, {quote(key)}) = 1"
    return candidates.selectExpr(
        *map(quote, [key, *metric_exprs]), f"{is_best} AS selected"
    )
