"""Test the booster against an exhaustive split search and verify its guarantees about passes over the data."""

import gc
from dataclasses import replace
from itertools import combinations
from pathlib import Path

import numpy as np
import pytest
from pyspark import TaskContext

from foldwise.models import binned_rows, histograms, tree_arrays
from foldwise.models.binned_rows import BinnedRows
from foldwise.models.boosting import (
    BoostedTrees,
    Booster,
    TrainingRun,
    boost,
    plan_runs,
    split_gain_shares,
)
from foldwise.models.model import Inputs, Model
from foldwise.runtime import checkpoint, create_local_df
from tests.support import collect_sorted_rows, traffic

INPUTS = Inputs(["x", "y", "noise"], {"kind": 4})
SMALL_MODEL = BoostedTrees(
    max_rounds=3,
    learning_rate=0.3,
    max_depth=3,
    feature_share=1.0,
    min_leaf_rows=1,
    patience=None,
)


@pytest.fixture(scope="module")
def table() -> tuple[np.ndarray, np.ndarray]:
    """Return features and labels for 240 rows in three classes, few enough for each value to get its own bin."""
    rng = np.random.default_rng(3)
    x, y, noise = rng.normal(size=(3, 240))
    kind = rng.integers(-1, 4, 240)
    labels = np.argmax(
        [x + (kind % 2), 2 * y, -x] + rng.normal(0, 0.6, (3, 240)), axis=0
    )
    return (
        np.column_stack([x, np.where(rng.random(240) < 0.1, np.nan, y), noise, kind]),
        labels,
    )


@pytest.fixture(scope="module")
def rows(spark, table):
    records = [
        (i, *row[:3], int(row[3]), int(label))
        for i, (row, label) in enumerate(zip(*table))
    ]
    df = create_local_df(
        spark,
        records,
        "id BIGINT, x DOUBLE, y DOUBLE, noise DOUBLE, kind INT, label INT",
    )
    return checkpoint(df.repartition(3))


def fitted(df, params: BoostedTrees = SMALL_MODEL, n_classes: int = 3) -> Model:
    return params.fit(df, INPUTS, [1] * n_classes)


def probabilities(model: Model, df) -> np.ndarray:
    return np.array(
        [proba for _, proba in collect_sorted_rows(model.predict(df), "id", "proba")]
    )


def trees_equal(a: Model, b: Model) -> bool:
    return all(
        map(
            np.array_equal,
            vars(a.stages[0].trees).values(),
            vars(b.stages[0].trees).values(),
        )
    )


def enumerate_splits(features: np.ndarray):
    for column in np.nan_to_num(features[:, :3].T, nan=-np.inf):
        yield from (column <= threshold for threshold in np.unique(column))
    for size in (1, 2):
        yield from (
            np.isin(features[:, 3], categories)
            for categories in combinations(range(-1, 4), size)
        )


def brute_force_boost(
    features: np.ndarray, labels: np.ndarray, params: BoostedTrees
) -> np.ndarray:
    """Return training-set probabilities from trees built by evaluating every split of every leaf on unbinned rows."""
    one_hot = np.eye(labels.max() + 1)[labels]
    n_classes = one_hot.shape[1]
    margins = np.tile(np.log(one_hot.mean(axis=0)), (len(labels), 1))
    for _ in range(params.max_rounds):
        p = np.exp(margins) / np.exp(margins).sum(axis=1, keepdims=True)
        for k in range(n_classes) if n_classes > 2 else [1]:
            g, h = p[:, k] - one_hot[:, k], p[:, k] * (1 - p[:, k]) * (
                1.5 if n_classes == 3 else 1
            )
            final_leaves, frontier = [], [np.ones(len(labels), bool)]
            for _ in range(params.max_depth):
                splits = sorted(
                    (
                        find_best_split(features, leaf, g, h, params)
                        for leaf in frontier
                    ),
                    key=lambda s: -s[0],
                )
                leaf_budget, frontier = (
                    params.max_leaves - len(final_leaves) - len(frontier),
                    [],
                )
                for rank, (gain, leaf, children) in enumerate(splits):
                    frontier += children if gain > 1e-7 and rank < leaf_budget else []
                    final_leaves += [] if gain > 1e-7 and rank < leaf_budget else [leaf]
            for leaf in final_leaves + frontier:
                margins[leaf, k] -= params.learning_rate * g[leaf].sum() / h[leaf].sum()
    return np.exp(margins) / np.exp(margins).sum(axis=1, keepdims=True)


def find_best_split(features, leaf, g, h, params) -> tuple[float, np.ndarray, list]:
    def compute_gain(children) -> float:
        return (
            sum(g[child].sum() ** 2 / h[child].sum() for child in children)
            - g[leaf].sum() ** 2 / h[leaf].sum()
        )

    splits = (
        [leaf & left_mask, leaf & ~left_mask]
        for left_mask in enumerate_splits(features)
    )
    best = max(
        (s for s in splits if min(map(np.sum, s)) >= params.min_leaf_rows),
        key=compute_gain,
        default=[leaf],
    )
    return compute_gain(best), leaf, best


@pytest.mark.parametrize("n_classes", [2, 3])
def test_trees_match_exhaustive_search(rows, table, n_classes):
    params, (features, labels) = replace(SMALL_MODEL, max_depth=2), table
    model = fitted(
        rows.selectExpr("* EXCEPT (label)", f"label % {n_classes} AS label"),
        params,
        n_classes,
    )
    expected = brute_force_boost(features, labels % n_classes, params)
    np.testing.assert_allclose(probabilities(model, rows), expected, atol=1e-8)


def test_selects_best_numeric_splits_under_leaf_count_and_size_limits(rows, table):
    params, (features, labels) = (
        replace(SMALL_MODEL, max_leaves=6, min_leaf_rows=12),
        table,
    )
    model = params.fit(rows, Inputs(INPUTS.numeric), [1] * 3)
    expected = brute_force_boost(features * [1, 1, 1, 0], labels, params)
    np.testing.assert_allclose(probabilities(model, rows), expected, atol=1e-8)


def test_no_tree_has_more_than_63_leaves(spark):
    noisy_df = spark.range(0, 20_000, 1, 2).selectExpr(
        *("id", "id % 64 AS x", "int(id div 64 % 64) AS y", "0 AS noise", "0 AS kind"),
        "int(pmod(hash(id), 130) < x + y) AS label",
    )
    model = fitted(
        noisy_df,
        BoostedTrees(max_rounds=2, feature_share=1.0, min_leaf_rows=1, patience=None),
        2,
    )
    assert (
        model.stages[0].trees.n_leaves.tolist() == [63, 63]
        and model.facts["most_leaves"] == 63
    )


def test_model_is_independent_of_partitioning_and_other_runs_in_batch(
    rows, monkeypatch
):
    baseline = fitted(rows.coalesce(1))
    monkeypatch.setattr(binned_rows, "MIN_TASK_ROWS", 40)
    monkeypatch.setattr(binned_rows, "BLOCK_ROWS", 16)
    monkeypatch.setattr(binned_rows, "FAN_IN", 2)
    monkeypatch.setattr(histograms, "_DENSE_CELLS", 0)
    other_run = replace(SMALL_MODEL, max_rounds=1, max_depth=4, seed=1), "id < 100"
    assert trees_equal(
        boost(rows, INPUTS, plan_runs(rows, 3, [other_run, (SMALL_MODEL, "true")]))[1],
        baseline,
    )


def test_all_folds_and_classes_share_one_pass_per_level(rows, monkeypatch):
    original, passes = BinnedRows.tally, []
    monkeypatch.setattr(
        BinnedRows,
        "tally",
        lambda self, request: passes.append(request) or original(self, request),
    )
    boost(
        rows,
        INPUTS,
        plan_runs(
            rows,
            3,
            [
                (replace(SMALL_MODEL, patience=9), f"id % 5 != {fold}")
                for fold in range(5)
            ],
        ),
    )
    assert [len(request.trees) for request in passes] == [15] * 9 + [0]
    assert [len(request.scored) for request in passes] == [0, 0, 0, 5, 0, 0, 5, 0, 0, 5]
    # Histograms are aggregated for only one child of each split.
    assert [len(request.nodes) for request in passes[:2]] == [15, 15] and len(
        passes[2].nodes
    ) <= 30


def test_training_resumes_after_pause_cache_loss_and_task_failures(
    spark, rows, monkeypatch
):
    baseline = fitted(rows)
    original_tally = binned_rows._tally

    def fail_first_attempt(request, index, blocks):
        if (
            index == 1
            and TaskContext.get().attemptNumber() == 0
            and len(request["nodes"]) > 3
        ):
            raise OSError("the executor went away")
        return original_tally(request, index, blocks)

    monkeypatch.setattr(binned_rows, "_tally", fail_first_attempt)
    monkeypatch.setattr(binned_rows, "CHECKPOINT_ROUNDS", 1)
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    checkpoints_before = set(checkpoint_dir.glob("*/rdd-*"))
    with Booster(rows, INPUTS, plan_runs(rows, 3, [(SMALL_MODEL, "true")])) as booster:
        booster.advance({0: 2})
        for cached_rdd in list(spark.sparkContext._jsc.getPersistentRDDs().values()):
            cached_rdd.unpersist(True)
        booster.advance({0: 99})
        assert trees_equal(booster.model(0), baseline)
    assert set(checkpoint_dir.glob("*/rdd-*")) == checkpoints_before


@pytest.mark.parametrize(
    ("patience", "best", "n_rounds"), [(1, 2, 3), (2, 2, 4), (3, 5, 8), (4, 9, 9)]
)
def test_best_round_is_last_improvement_before_early_stopping(
    rows, monkeypatch, patience, best, n_rounds
):
    losses = [5, 4, 4, 6, 3, 7, 8, 9, 1]
    original_note_loss = TrainingRun.note_loss
    monkeypatch.setattr(
        TrainingRun,
        "note_loss",
        lambda run, _: original_note_loss(run, losses[len(run.losses)]),
    )
    run = TrainingRun(
        BoostedTrees(9, max_depth=1, patience=patience),
        "id >= 40",
        [70, 70, 60],
        "id < 40",
        40,
    )
    metadata = boost(rows, Inputs([], INPUTS.codes), [run])[0].facts
    assert (metadata["best_round"], metadata["losses"], len(run.rounds)) == (
        best,
        losses[:n_rounds],
        n_rounds,
    )


def test_stops_early_on_noise_and_best_loss_matches_final_model(rows, table):
    class_counts = np.bincount(table[1][80:]).tolist()
    run = TrainingRun(
        replace(SMALL_MODEL, max_rounds=500, patience=2),
        "id >= 80",
        class_counts,
        "id < 80",
        80,
    )
    (model,) = boost(rows, Inputs(["noise"]), [run])
    assert (
        1 <= model.facts["best_round"] < 10 and model.facts["stopped_by"] == "patience"
    )
    proba = probabilities(model, rows.filter("id < 80"))
    assert min(model.facts["losses"]) == pytest.approx(
        -np.log(proba[np.arange(80), table[1][:80]]).mean(), abs=1e-10
    )


def test_each_tree_splits_only_on_its_sampled_features(rows):
    trees = fitted(rows, replace(SMALL_MODEL, feature_share=0.25)).stages[0].trees
    used_features = [set(tree["feature"][tree["gain"] > 0]) for tree in trees.nodes]
    assert max(map(len, used_features)) == 1 and len(set().union(*used_features)) > 2


def test_split_gain_is_attributed_to_informative_features(rows):
    x, y, noise, kind = split_gain_shares(fitted(rows), 4)
    assert x + y + noise + kind == pytest.approx(1) and min(x, y) > 0.2 and noise < 0.05
    assert split_gain_shares(Model.of_priors([1, 0, 0]), 4) == [0.25] * 4


@pytest.fixture(scope="module")
def many_rows(spark):
    """Return a DataFrame large enough to populate every bin in several tasks."""
    feature_exprs = (
        f"pmod(hash(id, '{name}'), 1000) AS {name}" for name in INPUTS.numeric
    )
    label_expr = "int(pmod(x div 300 + y div 700 + int(kind = 1) + int(pmod(hash(id), 5) = 0), 3)) AS label"
    return checkpoint(
        spark.range(0, 20_000, 1, 4).selectExpr(
            "id", *feature_exprs, "int(id % 5 - 1) AS kind", label_expr
        )
    )


def test_collects_only_splits_to_driver_and_leaves_no_cached_rdds(spark, many_rows):
    cached_before = set(spark.sparkContext._jsc.getPersistentRDDs())
    with Booster(
        many_rows, INPUTS, plan_runs(many_rows, 3, [(SMALL_MODEL, "true")])
    ) as booster, traffic(spark) as metrics:
        booster.advance({0: 2})
    # Collecting the aggregated histograms for these six passes would alone take about 500,000 bytes.
    assert 0 < metrics["returned"] < 200_000
    assert set(spark.sparkContext._jsc.getPersistentRDDs()) <= cached_before


def test_large_blocks_get_same_leaf_values_without_per_row_traversal(
    rows, table, monkeypatch
):
    (stage,) = fitted(rows, replace(SMALL_MODEL, max_depth=5, feature_share=0.5)).stages
    bins = tree_arrays.bin_features(np.tile(table[0], (20, 1)), stage.edges)
    expected = stage.trees.nodes["value"].ravel()[stage.trees.route(bins)]
    monkeypatch.setattr(
        tree_arrays.Trees,
        "route",
        lambda *_: pytest.fail("rows were followed one by one"),
    )
    assert len(stage.trees.listed) and np.array_equal(
        stage.trees.values(bins), expected
    )


def test_binary_classification_stores_one_margin_and_matches_softmax_exactly(many_rows):
    binary_df = many_rows.selectExpr("* EXCEPT (label)", "label % 2 AS label")
    with Booster(
        binary_df, INPUTS, plan_runs(binary_df, 2, [(SMALL_MODEL, "true")])
    ) as booster:
        assert (
            booster._rows._cached[-1]
            .map(lambda block: sum(array.nbytes for array in block))
            .sum()
            < 15 * 20_000
        )
    margins = np.hstack(
        [
            np.random.default_rng(0).normal(0, 9, (2, 500)),
            [[0, -np.inf, 0], [0, 0, -np.inf]],
        ]
    )
    assert np.array_equal(
        tree_arrays.logistic(margins - margins[::-1]), tree_arrays.softmax(margins)
    )


def test_worker_gc_setup_runs_once_without_traversing_frozen_objects(monkeypatch):
    monkeypatch.setattr(
        gc, "get_freeze_count", lambda: pytest.fail("the frozen objects were walked")
    )
    try:
        binned_rows._settle_worker()
        monkeypatch.setattr(
            gc, "freeze", lambda: pytest.fail("the worker was settled twice")
        )
        binned_rows._settle_worker()
    finally:
        gc.unfreeze()


def test_gradient_sum_is_exact_for_full_block():
    n = binned_rows.BLOCK_ROWS
    scale = 2**38
    trees = tree_arrays.Trees.unsplit(1, 1)
    ones = np.ones((1, n), np.uint8)
    block = binned_rows.Block(
        ones,
        ones[0],
        ones,
        np.random.default_rng(0).normal(-5, 1, (1, 1, n)),
        np.zeros((1, 2)),
    )
    (result,) = binned_rows.PassRequest(
        [0], trees, np.array([0]), 1, np.ones((1, 1), bool), scale, None, None
    ).tally([block])
    gradients = np.rint((tree_arrays.logistic(block.margins[0]) - 1) * scale).astype(
        np.int64
    )
    assert result.histograms.sums[
        [histograms.GRADIENT, histograms.ROWS], 0
    ].tolist() == [gradients.sum(), n]
