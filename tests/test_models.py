from dataclasses import replace

import numpy as np
import pytest

from foldwise.dataset import Dataset, DatasetSpec
from foldwise.functions.numeric import seeded_normal
from foldwise.models import presets, sums
from foldwise.models.boosting import BoostedTrees
from foldwise.models.crossfit import Design, cross_fit, fit, tree_design
from foldwise.models.model import Inputs, Model, PriorBalanced
from tests.support import mean_recall, collect_sorted_rows

QUADRANT_SPEC = DatasetSpec(
    classes=("north east", "north west", "south east", "south west"),
    numeric=("x", "y.value", "noise"),
    categorical={"kind": "kind_code"},
    quantile_bins={"x": (12,)},
    crosses={"cell": ("x", "y.value")},
)


@pytest.fixture(scope="module")
def quadrants(spark) -> Dataset:
    """Build a four-class dataset with a dotted column name and nulls to check the library is dataset-agnostic."""
    x, y, noise = (seeded_normal(name, "id") for name in "xyz")
    df = spark.range(0, 900, 1, 2).selectExpr(
        "id",
        f"{x} AS x",
        f"{y} AS `y.value`",
        f"IF(id % 7 = 0, NULL, {noise}) AS noise",
        "IF(id % 11 = 0, NULL, string(id % 3)) AS kind",
        f"concat(IF({y} > 0.4, 'north', 'south'), IF({x} > 0, ' east', ' west')) AS class",
    )
    return Dataset(
        df.filter("id < 800"), df.filter("id >= 800").drop("class"), QUADRANT_SPEC
    )


@pytest.fixture(scope="module")
def design(quadrants) -> Design:
    return tree_design(quadrants, n_folds=2)


def kind_of(learner) -> str:
    return type(learner).__name__


def get_labels_and_probabilities(df) -> tuple[np.ndarray, np.ndarray]:
    _, labels, proba = zip(*collect_sorted_rows(df, "id", "label", "proba"))
    return np.array(labels), np.array(proba)


@pytest.mark.parametrize(
    "learner",
    [*presets.TREE_LEARNERS.values(), PriorBalanced(presets.FOREST)],
    ids=kind_of,
)
def test_holdout_predictions_are_accurate_and_unchanged_after_reload(
    spark, design, tmp_path, learner
):
    model = fit(learner, design, *design.fit_side(0))
    labels, proba = get_labels_and_probabilities(model.predict(design.valid_side(0)))
    np.testing.assert_allclose(proba.sum(axis=1), 1)
    assert mean_recall(labels, proba.argmax(axis=1)) > 0.85
    model.save(spark, str(tmp_path))
    reloaded = Model.load(spark, str(tmp_path))
    assert (
        get_labels_and_probabilities(reloaded.predict(design.valid_side(0)))[1] == proba
    ).all()


@pytest.mark.parametrize(
    "learner", [presets.BOOSTER, presets.OBLIQUE_FOREST], ids=kind_of
)
def test_unseen_classes_get_zero_probability(design, learner):
    two_class_df = design.train.filter("label IN (1, 3) AND id < 12")
    _, proba = get_labels_and_probabilities(
        fit(learner, design, two_class_df).predict(design.train)
    )
    assert (proba[:, [0, 2]] == 0).all() and np.allclose(proba.sum(axis=1), 1)
    assert fit(learner, design, design.train.filter("label = 2")).predict(
        design.test
    ).first().proba == [0, 0, 1, 0]


def test_out_of_fold_predictions_have_no_label_leakage(design):
    flipped_labels_df = design.train.selectExpr(
        "* EXCEPT (label)", "IF(fold = 0, 3 - label, label) AS label"
    )
    predictions = [
        collect_sorted_rows(
            cross_fit(presets.BOOSTER, replace(design, train=df), [0]).out_of_fold(df),
            "id",
            "proba",
        )
        for df in (design.train, flipped_labels_df)
    ]
    assert predictions[0] == predictions[1]


STUMPS = [
    BoostedTrees(
        1, learning_rate=1.0, max_depth=1, min_leaf_rows=1, max_bins=32, patience=None
    ),
    replace(presets.FOREST, n_trees=25, max_depth=1, min_leaf_rows=1, max_bins=32),
]


@pytest.mark.parametrize("n_rows", [100, 3000])
@pytest.mark.parametrize("learner", STUMPS, ids=kind_of)
def test_high_cardinality_feature_is_treated_as_categorical(spark, learner, n_rows):
    df = spark.range(0, n_rows, 1, 1).selectExpr(
        "id", "int(id % 300) AS code", "int(id % 2) AS label"
    )
    model = learner.fit(df, Inputs([], {"code": 300}), [n_rows // 2] * 2)
    labels, proba = get_labels_and_probabilities(model.predict(df))
    # This requires a categorical split: no numeric threshold separates odd codes from even ones.
    assert mean_recall(labels, proba.argmax(axis=1)) > 0.9
