"""Weighted blending of ensemble members, with weight grid search, a leaderboard and disagreement metrics."""

import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import combinations
from operator import add

from pyspark.sql import DataFrame

from foldwise.functions.probability import predict_class_index, weighted_sum
from foldwise.functions.sqltext import is_in, literal, unnest
from foldwise.operators.members import align_members, join_oof_labels, vector_columns
from foldwise.operators.ranking import with_rank
from foldwise.operators.tuning import tune_blends, tune_multipliers

BLEND_STEP = 0.05

# The grid grows combinatorially with the member count. Larger grids raise an error instead of being subsampled.
MAX_CANDIDATES = 1_000_000


@dataclass(frozen=True)
class Tuned:
    """Tuning result for one member or blend. For empty input, the scores are None and all multipliers are 1."""

    n_rows: int
    raw_ba: float | None
    tuned_ba: float | None
    multipliers: Sequence[float]

    @classmethod
    def of(cls, row) -> "Tuned":
        return cls(row.n_rows, row.raw_ba, row.tuned_ba, row.multipliers)

    @classmethod
    def untouched(cls, n_classes: int) -> "Tuned":
        return cls(0, None, None, [1.0] * n_classes)


def tune_members(
    scored_df: DataFrame, members: Sequence[str], n_classes: int
) -> dict[str, Tuned]:
    """Tune the class multipliers of each given member and collect the results in ``members`` order."""
    tuned_df = tune_multipliers(
        scored_df.filter(is_in("member", members)), "member", n_classes
    )
    results = {row.member: Tuned.of(row) for row in tuned_df.collect()}
    return {name: results.get(name, Tuned.untouched(n_classes)) for name in members}


def tune_single_member(scored_df: DataFrame, n_classes: int) -> Tuned:
    """Tune class multipliers, treating all rows as a single member."""
    return tune_members(
        scored_df.selectExpr("'all' AS member", "label", "proba"), ["all"], n_classes
    )["all"]


def blend(
    predictions: DataFrame, weights: Mapping[str, float], n_classes: int
) -> DataFrame:
    """Return the weighted sum ``proba`` per ``split`` and ``id`` where every weighted member has a valid vector."""
    blend_expr = weighted_sum(
        vector_columns(len(weights)),
        [literal(float(w)) for w in weights.values()],
        n_classes,
    )
    return align_members(predictions, list(weights), n_classes).selectExpr(
        "split", "id", f"{blend_expr} AS proba"
    )


class BlendGrid:
    """Grid of all member weight combinations that sum to 1, at a fixed step size.

    Attributes:
        steps: each candidate's integer step counts for all members but the last, in lexicographic order. The first
            candidate assigns all weight to the last member, and ties go to the earlier candidate.
        weights: each candidate's weights for all members; the last member gets the remainder.
    """

    def __init__(
        self, n_members: int, step: float = BLEND_STEP, limit: int = MAX_CANDIDATES
    ):
        if (size := grid_size(n_members, step)) > limit:
            raise ValueError(
                f"{size:,} blends are too many to try; take a coarser step or stack the members"
            )
        self.steps = list(_step_combinations(n_members - 1, round(1 / step)))
        self.weights = [step_weights(steps, round(1 / step)) for steps in self.steps]


def grid_size(n_members: int, step: float = BLEND_STEP) -> int:
    """Return the number of candidate blends in the grid."""
    if n_members < 1 or not 0 < step <= 1:
        raise ValueError("a blend needs at least one member and a step between 0 and 1")
    return math.comb(round(1 / step) + n_members - 1, n_members - 1)


def step_weights(steps: Sequence[int], n_steps: int) -> list[float]:
    """Convert step counts to weights, appending the remainder as the last member's weight."""
    weights = [step_count / n_steps for step_count in steps]
    # Use plain left-to-right addition because the built-in sum would round differently.
    return [*weights, 1 - reduce(add, weights, 0.0)]


def _step_combinations(n_parts: int, max_total: int) -> Iterator[tuple[int, ...]]:
    if not n_parts:
        yield ()
        return
    for first in range(max_total + 1):
        for rest in _step_combinations(n_parts - 1, max_total - first):
            yield first, *rest


def search_blends(
    df: DataFrame,
    vector_cols: Sequence[str],
    n_classes: int,
    step: float = BLEND_STEP,
    limit: int = MAX_CANDIDATES,
) -> DataFrame:
    """Score every blend in the grid with its own tuned multipliers, in one pass over labelled, aligned rows.

    Returns one row per blend with ``steps``, the tuning result columns and ``is_best``, true for exactly one row.
    """
    grid = BlendGrid(len(vector_cols), step, limit)
    return tune_blends(df, vector_cols, grid.weights, n_classes).selectExpr(
        f"{literal(grid.steps)}[candidate] AS steps",
        "* EXCEPT (candidate)",
        "row_number() OVER (ORDER BY tuned_ba DESC, candidate) = 1 AS is_best",
    )


def find_best_blend(
    df: DataFrame,
    vector_cols: Sequence[str],
    n_classes: int,
    step: float = BLEND_STEP,
    limit: int = MAX_CANDIDATES,
) -> tuple[list[float], Tuned] | None:
    """Return the weights and tuning result of the best blend in the grid, or None if there are no aligned rows."""
    return select_best_weights(
        df, vector_cols, BlendGrid(len(vector_cols), step, limit).weights, n_classes
    )


def select_best_weights(
    df: DataFrame,
    vector_cols: Sequence[str],
    candidates: Sequence[list[float]],
    n_classes: int,
) -> tuple[list[float], Tuned] | None:
    """Return the first candidate with the best tuned score and its tuning result, or None for empty input."""
    scores = tune_blends(df, vector_cols, candidates, n_classes)
    best = scores.orderBy(["tuned_ba", "candidate"], ascending=[False, True]).first()
    return best and (candidates[best.candidate], Tuned.of(best))


def mean_disagreement(
    df: DataFrame, vector_cols: Sequence[str], n_classes: int
) -> float | None:
    """Return the fraction of aligned rows where two members predict different classes, averaged over all pairs."""
    pred_df = df.selectExpr(
        *(
            f"{predict_class_index(col, n_classes)} AS pick{i}"
            for i, col in enumerate(vector_cols)
        )
    )
    diff_exprs = [f"int({a} != {b})" for a, b in combinations(pred_df.columns, 2)]
    return pred_df.selectExpr(
        f"try_divide(sum({' + '.join(diff_exprs) or 0}), count(*) * {len(diff_exprs)})"
    ).first()[0]


def build_leaderboard(
    predictions: DataFrame, labels: DataFrame, n_classes: int, baseline: str
) -> DataFrame:
    """Rank members by tuned score, breaking ties by name. Returns each member's ``coverage`` of the labelled rows,
    ``raw_ba``, ``tuned_ba``, ``gain`` over the baseline member and ``place``."""
    scores = tune_multipliers(
        join_oof_labels(predictions, labels, n_classes), "member", n_classes
    ).selectExpr(
        "member",
        f"try_divide(n_rows, {labels.count()}) AS coverage",
        "raw_ba",
        "tuned_ba",
        f"tuned_ba - max(IF(member = {literal(baseline)}, tuned_ba, NULL)) OVER () AS gain",
    )
    return with_rank(scores, "tuned_ba DESC, member")


def crosstab_predictions(
    predictions: DataFrame,
    labels: DataFrame,
    test: DataFrame,
    members: tuple[str, str],
    classes: Sequence[str],
) -> DataFrame:
    """Cross-tabulate two members' tuned test predictions. Returns ``class_a``, ``class_b``, ``n_rows`` and ``share``
    for every pair of classes."""
    n_classes = len(classes)
    tuned = tune_members(
        join_oof_labels(predictions, labels, n_classes), members, n_classes
    )
    a, b = (
        predict_class_index(col, n_classes, tuned[name].multipliers)
        for col, name in zip(vector_columns(2), members)
    )
    aligned_df = align_members(predictions, members, n_classes, "test").join(
        test, "id", "left_semi"
    )
    class_pairs = [(i, j) for i in range(n_classes) for j in range(n_classes)]
    counts = aligned_df.selectExpr(f"{a} AS a", f"{b} AS b").selectExpr(
        "count(*) AS total",
        *(f"count_if(a = {i} AND b = {j}) AS n{i}_{j}" for i, j in class_pairs),
    )
    return counts.selectExpr(
        unnest(
            {
                "class_a": literal(classes[i]),
                "class_b": literal(classes[j]),
                "n_rows": f"n{i}_{j}",
                "share": f"try_divide(n{i}_{j}, total)",
            }
            for i, j in class_pairs
        )
    )
