"""Tests for selecting ensemble members and distinguishing score gains from sampling noise."""

import numpy as np
import pytest

from foldwise.operators.members import MissingMemberError
from foldwise.plans.assessment import score_noise
from foldwise.queries import evaluation, roster, training
from foldwise.runtime import create_local_df
from foldwise.sources.tables import SCHEMAS, Tables
from tests.support import mean_recall, collect_sorted_rows, brute_force_tune


def test_exports_best_pair_of_accepted_members_with_base_models(
    spark, sample_dir, workspace
):
    result = (
        training.choose_stack_members(spark, sample_dir, workspace.folder)
        .toPandas()
        .set_index("member")
    )
    accepted = result[result.accepted]
    report = workspace.read_report("choice")
    first, second = sorted(result.index[result.chosen])
    assert (result.partner[first], result.pair_ba[first], result.pair_ba[second]) == (
        second,
        *[accepted.pair_ba.max()] * 2,
    )
    assert (
        accepted[["stack_ba", "pair_ba"]].min(axis=None) > 0.95
        and np.ptp(accepted.stack_ba - accepted.gain) < 1e-12
    )
    assert accepted.notna().all(axis=None)
    assert (
        result[~result.accepted].loc[:, "disagreement":"pair_ba"].isna().all(axis=None)
    )
    assert set(report["refused"]) == set(result.index) - set(accepted.index) and all(
        report["refused"].values()
    )
    assert accepted.gain[report["by_gain"]].is_monotonic_decreasing
    exported_counts = dict(
        collect_sorted_rows(workspace.chosen.read().groupBy("member").count())
    )
    n_objects = Tables(spark, sample_dir).dataset().both().count()
    assert exported_counts == dict.fromkeys(
        [*report["bases"], first, second], n_objects
    )


def test_score_noise_matches_stratified_bootstrap(spark):
    rng = np.random.default_rng(0)
    labels = np.repeat([0, 1, 2], [60, 25, 15])
    members = {name: np.eye(3)[labels] * 0.7 + rng.random((100, 3)) for name in "ab"}
    members["twin"] = members["a"]
    rows = [
        (name, "oof", key, vector)
        for name, proba in members.items()
        for key, vector in enumerate(proba.tolist())
    ]
    predictions_df = create_local_df(spark, rows, SCHEMAS["member_predictions"])
    labels_df = create_local_df(
        spark, enumerate(labels.tolist()), "id BIGINT, label INT"
    )
    result = score_noise(predictions_df, list(members), labels_df, 3).toPandas()

    predicted = [
        (proba * brute_force_tune(labels, proba)[2]).argmax(axis=1)
        for proba in members.values()
    ]
    class_indices = [np.flatnonzero(labels == k) for k in range(3)]
    resamples = [
        np.concatenate([rng.choice(idx, len(idx)) for idx in class_indices])
        for _ in range(3000)
    ]
    scores = np.array(
        [
            [float(mean_recall(labels[idx], y_pred[idx])) for y_pred in predicted]
            for idx in resamples
        ]
    )
    wins = scores == scores.max(axis=1, keepdims=True)
    np.testing.assert_allclose(result.ba_std, scores.std(axis=0), rtol=0.05)
    np.testing.assert_allclose(
        result.gain_std, (scores - scores[:, :1]).std(axis=0), rtol=0.05
    )
    np.testing.assert_allclose(
        result.win_chance,
        (wins / wins.sum(axis=1, keepdims=True)).mean(axis=0),
        atol=0.03,
    )
    assert result.equals(
        score_noise(
            predictions_df.repartition(5), list(members), labels_df, 3
        ).toPandas()
    )
    assert score_noise(predictions_df, ["a", "absent"], labels_df, 3).count() == 0


def test_score_noise_compares_top_members_with_baseline(spark, sample_dir):
    result = evaluation.score_noise(spark, sample_dir).toPandas().set_index("member")
    assert len(result) == 9 and result.win_chance.sum() == pytest.approx(1)
    assert result.gain[roster.BASELINE] == result.gain_std[roster.BASELINE] == 0
