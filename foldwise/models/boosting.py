"""Multiclass gradient boosting using histograms aggregated across partitions.

Multiple *runs*, such as cross-fitting folds or hyperparameter trials, are trained together. Each pass over the data
grows one tree level for every run and class, and the first pass of a round also evaluates the previous round.
Histograms are built only for each split's smaller child; its sibling's are derived by subtraction from the parent's.
"""

import math
import time
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from fractions import Fraction

import numpy as np
from pyspark.sql import DataFrame

from foldwise.dataset import SEED
from foldwise.functions.sqltext import array, literal, quote
from foldwise.models.binned_rows import (
    FITTED,
    HELD_OUT,
    LOSS_UNIT,
    UNUSED,
    BinnedRows,
    PassRequest,
)
from foldwise.models.histograms import (
    CURVATURE,
    GRADIENT,
    MAX_BINS,
    MAX_FEATURES,
    MAX_NODES,
    ROWS,
    Split,
)
from foldwise.models.model import Inputs, Model
from foldwise.models.stages import BoostedStage
from foldwise.models.tree_arrays import NEVER, Trees, count_trees_per_round
from foldwise.operators.quantiles import exact_quantiles
from foldwise.runtime import aggregate, collect_summary

# One in this many rows is held out as the validation set for early stopping.
HOLDOUT_DIVISOR = 10

# Newton steps are unstable where the loss is nearly flat, so require a minimum Hessian per leaf and clip the step.
MIN_LEAF_HESSIAN = 1e-3
MAX_STEP = 2.0


@dataclass(frozen=True)
class BoostedTrees:
    """Newton boosting on the softmax loss, with one regression tree per class and round.

    Attributes:
        max_leaves: the maximum number of leaves per tree. Trees grow level-wise, applying the best splits first.
        max_depth: the maximum tree depth, which also bounds the number of passes per round.
        feature_share: the fraction of features sampled for each tree.
        max_bins: the maximum number of quantile bins per numeric feature. Categorical features use one per category.
        patience: stop early after this many rounds without improvement in validation log loss, and keep the best round.
            None trains on all rows for all rounds.
        min_gain: the loss must fall more than this below the best so far to count as an improvement. On perfectly
            separable classes, the loss keeps decreasing by ever smaller amounts for many rounds.
    """

    max_rounds: int = 2000
    learning_rate: float = 0.05
    max_leaves: int = 63
    max_depth: int = 6
    feature_share: float = 0.8
    min_leaf_rows: int = 20
    max_bins: int = 255
    patience: int | None = 50
    min_gain: float = 0.0
    seed: int = SEED

    def __post_init__(self):
        sizes = (
            self.max_rounds,
            self.max_leaves - 1,
            self.max_depth,
            self.min_leaf_rows,
            self.max_bins - 1,
        )
        if min(sizes) < 1 or self.patience is not None and self.patience < 1:
            raise ValueError(
                f"sizes must be positive, with two or more leaves and bins: {self}"
            )

    def fit(self, df: DataFrame, inputs: Inputs, class_counts: Sequence[int]) -> Model:
        """Fit with a 10% validation split for early stopping, or for ``patience`` rounds if there are too few rows."""
        return boost(df, inputs, plan_runs(df, len(class_counts), [(self, "true")]))[0]


@dataclass
class TrainingRun:
    """The training state of one model.

    Attributes:
        fitted: the SQL predicate selecting the training rows counted in ``class_counts``; must match at least one.
        held_out: the SQL predicate selecting the ``n_held_out`` validation rows used to evaluate each round.
        rounds: the trees of each completed round.
        losses: the validation log loss after each evaluated round.
        best_round: the 1-based round with the best validation loss.
    """

    settings: BoostedTrees
    fitted: str
    class_counts: Sequence[int]
    held_out: str = "false"
    n_held_out: int = 0
    rounds: list[Trees] = field(default_factory=list)
    losses: list[float] = field(default_factory=list)
    best_round: int = 0

    @property
    def start(self) -> np.ndarray:
        """The initial margins: log class priors, with negative infinity for absent classes."""
        return np.array(
            [
                math.log(n / sum(self.class_counts)) if n else -math.inf
                for n in self.class_counts
            ]
        )

    @property
    def is_scored(self) -> bool:
        return not self.n_held_out or len(self.losses) == len(self.rounds)

    @property
    def stopped_by(self) -> str | None:
        """The reason training stopped, or None if the run is still active."""
        if (
            len(self.losses if self.n_held_out else self.rounds) - self.best_round
            == self.settings.patience
        ):
            return "patience" if self.n_held_out else "too few rows"
        return "max_rounds" if len(self.rounds) == self.settings.max_rounds else None

    def note_loss(self, loss: float) -> None:
        self.losses.append(loss)
        if (
            not self.best_round
            or loss < self.losses[self.best_round - 1] - self.settings.min_gain
        ):
            self.best_round = len(self.losses)

    def draw_features(self, n_features: int) -> np.ndarray:
        """Sample features for the next round's trees and return them as a (tree, feature) mask."""
        rng = np.random.default_rng([self.settings.seed, len(self.rounds)])
        ranks = [
            rng.permutation(n_features)
            for _ in range(count_trees_per_round(len(self.class_counts)))
        ]
        return np.array(ranks) < max(1, round(self.settings.feature_share * n_features))


def plan_runs(
    df: DataFrame, n_classes: int, run_specs: Iterable[tuple[BoostedTrees, str]]
) -> list[TrainingRun]:
    """Create a run for each (settings, SQL predicate) pair, computing all class counts in a single aggregation.

    Runs with early stopping hold out 10% of their rows, unless that split is empty or leaves fewer than two classes.
    """
    run_specs, class_counts = list(run_specs), {}

    def build_holdout_predicate(settings: BoostedTrees, predicate: str) -> str:
        return f"(({predicate}) AND pmod(xxhash64({literal(f'stop:{settings.seed}')}, id), {HOLDOUT_DIVISOR}) = 0)"

    for settings, predicate in run_specs:
        class_counts |= {
            predicate: [0] * n_classes,
            build_holdout_predicate(settings, predicate): [0] * n_classes,
        }
    counts_df = aggregate(
        df, ["label"], array(f"count_if({condition})" for condition in class_counts)
    )
    for label, counts in collect_summary(counts_df, "classes"):
        for counts_by_label, n in zip(class_counts.values(), counts):
            counts_by_label[label] = n

    def create_run(settings: BoostedTrees, predicate: str) -> TrainingRun:
        holdout = build_holdout_predicate(settings, predicate)
        n_train = [
            n - n_held_out
            for n, n_held_out in zip(class_counts[predicate], class_counts[holdout])
        ]
        if (
            settings.patience
            and any(class_counts[holdout])
            and sum(map(bool, n_train)) > 1
        ):
            return TrainingRun(
                settings,
                f"({predicate}) AND NOT {holdout}",
                n_train,
                holdout,
                sum(class_counts[holdout]),
            )
        return TrainingRun(settings, predicate, class_counts[predicate])

    return [create_run(*spec) for spec in run_specs]


def boost(df: DataFrame, inputs: Inputs, runs: Sequence[TrainingRun]) -> list[Model]:
    """Train all runs to completion on the same DataFrame. Runs with the same ``max_bins`` share their passes."""
    models = {}
    for max_bins in {run.settings.max_bins for run in runs}:
        run_ids = [
            run_id
            for run_id, run in enumerate(runs)
            if run.settings.max_bins == max_bins
        ]
        with Booster(df, inputs, [runs[run_id] for run_id in run_ids]) as booster:
            booster.advance(dict.fromkeys(range(len(run_ids)), math.inf))
            models |= {
                run_id: booster.model(index) for index, run_id in enumerate(run_ids)
            }
    return [models[run_id] for run_id in range(len(runs))]


class Booster:
    """A trainer for runs that share data, bins and passes. Any run can be paused and resumed until the context exits.

    Bin edges are computed once on all rows, without using the labels.
    """

    def __init__(self, df: DataFrame, inputs: Inputs, runs: Sequence[TrainingRun]):
        (max_bins,) = {run.settings.max_bins for run in runs}
        self.runs = runs
        self._inputs = inputs
        self._width = count_trees_per_round(len(runs[0].class_counts))
        n_nodes = (
            self._width * len(runs) * 2 * max(run.settings.max_leaves for run in runs)
        )
        if (
            len(inputs.names) >= MAX_FEATURES
            or n_nodes > MAX_NODES
            or max([0, *inputs.codes.values()]) >= MAX_BINS
        ):
            raise ValueError("too many features, leaves or levels for one booster")
        n_rows = max(sum(run.class_counts) + run.n_held_out for run in runs)
        self._unit = 2 ** min(38, 62 - n_rows.bit_length())

        self._features = [f"double({quote(name)})" for name in inputs.names]
        numeric_df = df.selectExpr(
            *(f"double({quote(name)}) AS {quote(name)}" for name in inputs.numeric)
        )
        self._edges = _bin_edges(numeric_df, max_bins)
        roles = (
            f"IF({run.fitted}, {FITTED}, IF({run.held_out}, {HELD_OUT}, {UNUSED}))"
            for run in runs
        )
        assembled_df = df.selectExpr(
            f"{array(self._features)} AS values", "label", f"{array(roles)} AS roles"
        )
        self._rows = BinnedRows(
            assembled_df, n_rows, self._edges, np.array([run.start for run in runs])
        )

    def __enter__(self) -> "Booster":
        return self

    def __exit__(self, *_) -> None:
        self._rows.close()

    def advance(
        self, n_rounds: Mapping[int, float], deadline: float = math.inf
    ) -> None:
        """Train each run in ``n_rounds`` (keyed by run index) until it stops or reaches its target round count.

        After ``deadline`` (a ``time.monotonic`` value), no new rounds are started except a run's first.
        """
        while True:
            limits = (
                n_rounds if time.monotonic() < deadline else dict.fromkeys(n_rounds, 1)
            )
            to_train = [
                i
                for i in limits
                if len(self.runs[i].rounds) < limits[i] and not self.runs[i].stopped_by
            ]
            to_score = [i for i in limits if not self.runs[i].is_scored]
            if not to_train and not to_score:
                return
            self._round(to_train, to_score)

    def model(self, index: int) -> Model:
        """Return a run's best model so far, with metadata including ``best_round``, ``losses`` and ``stopped_by``."""
        run = self.runs[index]
        best_round = run.best_round or len(run.rounds)
        stage = BoostedStage(
            self._edges, run.start, Trees.joined(run.rounds[:best_round])
        )
        metadata = {
            "best_round": best_round,
            "stopped_by": run.stopped_by,
            "most_leaves": int(stage.trees.n_leaves.max(initial=0)),
            "losses": list(run.losses),
        }
        return Model.of_stages(
            self._features, [stage], [1], len(run.class_counts), metadata
        )

    def _round(self, to_train: list[int], to_score: list[int]) -> None:
        """Evaluate the last round of the ``to_score`` runs and add a round to the ``to_train`` runs still active."""
        runs = [self.runs[index] for index in to_train]
        n_features = len(self._features)
        feature_mask = np.array(
            [run.draw_features(n_features) for run in runs], bool
        ).reshape(-1, n_features)
        grower = _TreeGrower(
            [run.settings for run in runs for _ in range(self._width)],
            self._inputs,
            self._unit,
        )
        while len(grower.wanted) or to_score:
            splits, losses = self._rows.tally(
                grower.request(to_train, feature_mask, to_score)
            )
            for index, loss in zip(to_score, losses):
                self.runs[index].note_loss(
                    loss / (LOSS_UNIT * self.runs[index].n_held_out)
                )
            to_score = []
            grower.add_level(
                splits,
                ended=np.repeat([bool(run.stopped_by) for run in runs], self._width),
            )
        active = [i for i, run in enumerate(runs) if not run.stopped_by]
        for i in active:
            runs[i].rounds.append(grower.trees.part(i * self._width, self._width))
        if active:
            trees = Trees.joined([runs[i].rounds[-1] for i in active])
            self._rows.add([to_train[i] for i in active], trees)


def _bin_edges(numeric_df: DataFrame, max_bins: int) -> list[np.ndarray]:
    """Return the distinct upper edges of each column's quantile bins, excluding the last bin."""
    fractions = [Fraction(edge, max_bins) for edge in range(1, max_bins)]
    quantiles = exact_quantiles(numeric_df, numeric_df.columns, fractions)
    columns = (quantiles[(name,)] for name in numeric_df.columns)
    return [
        np.unique(
            [column.nearest(fraction) for fraction in fractions] if column.n else []
        )
        for column in columns
    ]


class _TreeGrower:
    """Grows one round's ``trees`` with per-tree settings; ``wanted`` lists the leaves that need histograms next."""

    def __init__(self, settings: Sequence[BoostedTrees], inputs: Inputs, scale: int):
        self._settings = settings
        self._n_numeric = len(inputs.numeric)
        self._unit = scale
        self._n_nodes = max(
            (
                2 * min(config.max_leaves, 2**config.max_depth) - 1
                for config in settings
            ),
            default=1,
        )
        self._min_rows = np.repeat(
            [config.min_leaf_rows for config in settings], self._n_nodes
        )
        self._n_leaves = [1] * len(settings)
        self._depth = 0
        self._larger_side = np.full(len(self._min_rows), -1)
        self.trees = Trees.unsplit(len(settings), self._n_nodes)
        self.wanted = np.arange(len(settings)) * self._n_nodes

    def request(
        self, runs: Sequence[int], feature_mask: np.ndarray, to_score: Sequence[int]
    ) -> PassRequest:
        trees = self.trees.trimmed()
        siblings = self._larger_side
        limits = (
            self._n_numeric,
            self._min_rows,
            math.ceil(MIN_LEAF_HESSIAN * self._unit),
        )
        return PassRequest(
            runs,
            trees,
            self.wanted,
            self._n_nodes,
            feature_mask,
            self._unit,
            siblings,
            limits,
            to_score,
        )

    def add_level(self, splits: Iterable[Split], ended: np.ndarray) -> None:
        """Apply the best split of each leaf in the deepest level, skipping trees flagged in ``ended``."""
        self._larger_side = np.full_like(self._larger_side, -1)
        self._depth += 1

        next_nodes = []
        for split in sorted(splits, key=lambda split: -split.gain):
            tree = split.node // self._n_nodes
            settings = self._settings[tree]
            if ended[tree] or self._n_leaves[tree] == settings.max_leaves:
                continue
            smaller, larger = self._apply(split, settings)
            if self._depth < settings.max_depth and any(
                self._can_split(stats, settings) for stats in split.sums
            ):
                self._larger_side[split.node] = self._larger_side[smaller] = larger
                next_nodes.append(smaller)
        can_grow = [
            n < settings.max_leaves
            for n, settings in zip(self._n_leaves, self._settings)
        ]
        self.wanted = np.array(
            sorted(node for node in next_nodes if can_grow[node // self._n_nodes]),
            np.int64,
        )

    def _can_split(self, stats: Sequence[int], settings: BoostedTrees) -> bool:
        return (
            stats[ROWS] >= 2 * settings.min_leaf_rows
            and stats[CURVATURE] >= 2 * MIN_LEAF_HESSIAN * self._unit
        )

    def _apply(self, split: Split, settings: BoostedTrees) -> tuple[int, int]:
        """Split a leaf and return the indices of its two children, ordered by ascending row count."""
        tree, node = divmod(split.node, self._n_nodes)
        bins = split.bins
        sums = split.sums
        threshold = split.bins[0][-1]
        left = 2 * self._n_leaves[tree] - 1
        if split.feature >= self._n_numeric:
            # Store the smaller child's categories, so that categories unseen at this node go to the larger child.
            if sums[0][ROWS] < sums[1][ROWS]:
                bins, sums = bins[::-1], sums[::-1]
            threshold = NEVER
            categories = np.column_stack(np.broadcast_arrays(tree, node, bins[1]))
            self.trees = Trees(
                self.trees.nodes, np.vstack([self.trees.listed, categories])
            )
        self.trees.nodes[tree, node] = (
            split.feature,
            threshold,
            left,
            split.gain / self._unit,
            0,
        )
        for child, stats in enumerate(sums, left):
            step = -settings.learning_rate * stats[GRADIENT] / stats[CURVATURE]
            self.trees.nodes["value"][tree, child] = min(max(step, -MAX_STEP), MAX_STEP)
        self._n_leaves[tree] += 1
        global_left = tree * self._n_nodes + left
        right_is_smaller = sums[1][ROWS] < sums[0][ROWS]
        return global_left + right_is_smaller, global_left + (not right_is_smaller)


def split_gain_shares(model: Model, n_features: int) -> list[float]:
    """Return a boosted model's feature importances as normalised split gain, or uniform values if it has no splits."""
    gains = sum(
        (stage.trees.gains(n_features) for stage in model.stages), np.zeros(n_features)
    )
    return (
        (gains / gains.sum()).tolist() if gains.any() else [1 / n_features] * n_features
    )
