"""Tests for the model training jobs, covering held-out accuracy and the artifacts written to the workspace."""

import logging
from dataclasses import replace
from pathlib import Path

import numpy as np
import pandas as pd
import pytest

from foldwise import sky
from foldwise.models import presets
from foldwise.models.boosting import BoostedTrees
from foldwise.queries import roster, training
from foldwise.queries.features_sql import STRATIFIED_FOLDS
from tests.odd_tables import make_edge_case_tables, write_tables
from tests.support import (
    csv_lines,
    mean_recall,
    collect_sorted_rows,
    run_sql,
    brute_force_tune,
)

PROBABILITY_COLUMNS = ["p_galaxy", "p_qso", "p_star"]


def check_member(
    result_df,
    data_dir: str,
    workspace,
    name: str,
    min_score: float,
    tolerance: float = 0,
) -> pd.DataFrame:
    """Validate a published member's outputs and return its predictions. Only rescored rows need a tolerance."""
    predictions = result_df.toPandas().sort_values(["split", "id"], ignore_index=True)
    proba = predictions[PROBABILITY_COLUMNS].to_numpy()
    test_predictions = predictions[predictions.split == "test"]
    folds = run_sql(f"{STRATIFIED_FOLDS} ORDER BY id", data_dir).to_pandas()
    oof_predictions = predictions[predictions.split == "oof"]
    assert (
        oof_predictions.id.equals(folds.id)
        and (oof_predictions.fold == folds.fold).all()
    )
    assert (
        test_predictions.id.tolist()
        == run_sql("SELECT id FROM sky_test ORDER BY id", data_dir)["id"].to_pylist()
    )
    assert test_predictions.fold.isna().all()
    assert ((proba >= 0) & (proba <= 1)).all() and np.allclose(
        proba.sum(axis=1), 1, atol=1e-12
    )

    raw_ba, tuned_ba, multipliers = brute_force_tune(
        folds["class"].map(sky.CLASSES.index), proba[: len(folds)]
    )
    assert (
        predictions.predicted
        == np.array(sky.CLASSES)[(proba * multipliers).argmax(axis=1)]
    ).all()
    assert mean_recall(folds["class"], oof_predictions.predicted) >= min_score

    report = workspace.read_report(name)
    assert (report["raw_ba"], report["tuned_ba"], report["multipliers"]) == (
        raw_ba,
        tuned_ba,
        multipliers,
    )
    assert {"accuracy", "macro_f1", "log_loss", "confusion_matrix"} <= report.keys()
    stored_rows = collect_sorted_rows(
        workspace.members.read().where(f"member = '{name}'"), "split", "id", "proba"
    )
    np.testing.assert_allclose(
        [vector for *_, vector in stored_rows], proba, rtol=0, atol=tolerance
    )
    headers, lines = csv_lines(workspace.path("submissions", name))
    assert headers == {"id,class"} and sorted(lines) == sorted(
        test_predictions.id.astype(str) + "," + test_predictions.predicted
    )
    return predictions


def check_ranking(ranking: pd.DataFrame, baseline: str, min_score: float) -> None:
    ranking = ranking.set_index(ranking.columns[0]).sort_values("place")
    assert (
        ranking.place.tolist() == list(range(1, len(ranking) + 1))
        and ranking.tuned_ba.is_monotonic_decreasing
    )
    assert (
        ranking.tuned_ba >= ranking.raw_ba
    ).all() and ranking.tuned_ba.min() >= min_score
    assert (
        ranking.gain == ranking.tuned_ba - ranking.tuned_ba[baseline]
    ).all() and ranking.n_rows.nunique() == 1


def count_distinct_members(predictions_df) -> int:
    fingerprints_df = (
        predictions_df.selectExpr("member", "hash(id, proba) AS print")
        .groupBy("member")
        .sum("print")
    )
    return fingerprints_df.drop("member").distinct().count()


def test_boosted_member(spark, sample_dir, workspace):
    result_df = training.train_boosted_member(spark, sample_dir, workspace.folder)
    check_member(result_df, sample_dir, workspace, "boosted_trees", 0.93)
    folds = workspace.read_report("boosted_trees")["folds"].values()
    assert [fold["stopped_by"] for fold in folds] == ["patience"] * 5
    for fold in folds:
        assert 1 < fold["best_round"] == len(fold["losses"]) - presets.BOOSTER.patience
        assert (
            fold["losses"][fold["best_round"] - 1]
            <= min(fold["losses"]) + presets.BOOSTER.min_gain
        )


def test_booster_stops_early_with_default_settings(spark, sample_dir, workspace):
    loss_curve = training.boosting_loss_curve(
        spark, sample_dir, workspace.folder
    ).toPandas()
    report = workspace.read_report("boosted_traced")
    assert BoostedTrees(**report["settings"]) == BoostedTrees(
        2000, 0.05, 63, feature_share=0.8, patience=50, seed=42
    )
    assert (
        loss_curve.is_best.sum() == 5
        and max(fold["most_leaves"] for fold in report["folds"].values()) <= 63
    )
    for _, rounds in loss_curve.groupby("fold"):
        best = rounds.loc[rounds.log_loss.idxmin()]
        assert best.is_best and best["round"] > 10 and best.log_loss < 0.15
        assert rounds["round"].tolist() == list(range(1, best["round"] + 51))


def test_neural_member(spark, sample_dir, workspace):
    result_df = training.train_neural_member(spark, sample_dir, workspace.folder)
    check_member(result_df, sample_dir, workspace, "network", 0.93)


def test_training_on_given_folds_logs_every_epoch_and_keeps_best(
    spark, sample_dir, workspace
):
    predictions = training.train_on_given_folds(
        spark, sample_dir, workspace.folder
    ).toPandas()
    given_folds = run_sql(
        "SELECT id, class, min(fold) AS fold FROM epoch_predictions JOIN sky_train USING (id) "
        "WHERE config = 'ref' AND split = 'oof' AND fold >= 0 GROUP BY ALL",
        sample_dir,
    ).to_pandas()
    predictions = predictions.assign(
        predicted=predictions[PROBABILITY_COLUMNS].to_numpy().argmax(axis=1)
    ).merge(given_folds)
    predictions["label"] = predictions["class"].map(sky.CLASSES.index)
    assert len(predictions) == 6 * len(given_folds)
    for _, fold_rows in predictions.groupby("fold"):
        scores = [
            float(mean_recall(group.label, group.predicted))
            for _, group in fold_rows.groupby("epoch")
        ]
        assert (
            fold_rows.balanced_accuracy == np.take(scores, fold_rows.epoch - 1)
        ).all()
        assert (fold_rows.is_kept == (fold_rows.epoch == np.argmax(scores) + 1)).all()
    best_epoch_rows = predictions[predictions.is_kept].sort_values("id")
    stored_rows = collect_sorted_rows(
        workspace.members.read().where("split = 'oof'"), "id", "proba"
    )
    assert [proba for _, proba in stored_rows] == best_epoch_rows[
        PROBABILITY_COLUMNS
    ].values.tolist()
    assert (
        brute_force_tune(best_epoch_rows.label, best_epoch_rows[PROBABILITY_COLUMNS])[1]
        > 0.93
    )
    assert (
        len(workspace.read_report("network_given_folds_epochs")["epochs"])
        == 6 * given_folds.fold.nunique()
    )


def test_seed_ensemble(spark, sample_dir, workspace):
    result_df = training.train_seed_ensemble(spark, sample_dir, workspace.folder)
    predictions = check_member(
        result_df, sample_dir, workspace, "network_ensemble", 0.93
    )
    assert set(zip(predictions.split, predictions.n_models)) == {
        ("oof", 8),
        ("test", 40),
    }
    assert (
        len(
            {
                (fit["seed"], fit["fold"])
                for fit in workspace.read_report("network_ensemble")["fits"]
            }
        )
        == 40
    )


def test_capped_forest_and_neighbor_members_with_disagreement_report(
    spark, sample_dir, workspace
):
    result_df = training.train_capped_member(spark, sample_dir, workspace.folder)
    forest_pdf = check_member(result_df, sample_dir, workspace, "capped", 0.92)
    assert set(forest_pdf.fit_rows) == {(forest_pdf.split == "oof").sum() // 2}

    result_df = training.train_neighbor_member(spark, sample_dir, workspace.folder)
    knn_pdf = check_member(result_df, sample_dir, workspace, "neighbors", 0.85)
    knn_labels, forest_labels = (
        pdf[pdf.split == "oof"][PROBABILITY_COLUMNS].to_numpy().argmax(axis=1)
        for pdf in (knn_pdf, forest_pdf)
    )
    assert workspace.read_report("neighbors_disagreement") == {
        "capped": (knn_labels != forest_labels).mean()
    }


def test_selected_member(spark, sample_dir, workspace):
    result_df = training.auto_select_member(spark, sample_dir, workspace.folder)
    search_report = workspace.read_report("search")
    winner = search_report["winner"]["learner"]
    assert search_report["winner"] == min(
        search_report["trials"], key=lambda trial: trial["loss"]
    )
    assert {trial["learner"] for trial in search_report["trials"]} == set(
        presets.TREE_LEARNERS
    )
    assert set(
        check_member(
            result_df, sample_dir, workspace, f"selected_{winner}", 0.93
        ).learner
    ) == {winner}


def test_logistic_stack(spark, sample_dir, workspace):
    result_df = training.stack_logistic(spark, sample_dir, workspace.folder)
    predictions = check_member(result_df, sample_dir, workspace, "stack_logistic", 0.95)
    accepted_members = [
        row
        for row in workspace.read_report("bases")["members"]
        if row["status"] == "accepted"
    ]
    assert (
        set(predictions.n_bases)
        == {len(accepted_members) + 2}
        == {len(workspace.read_report("stack_logistic")["base_tuned_ba"])}
    )


def test_nonlinear_stack(spark, sample_dir, workspace):
    result_df = training.stack_nonlinear(spark, sample_dir, workspace.folder)
    check_member(result_df, sample_dir, workspace, "stack_nonlinear", 0.95)
    assert workspace.read_report("stack_nonlinear")["logistic_tuned_ba"] > 0.95


def test_direct_stack_mostly_agrees_with_base_model_average(
    spark, sample_dir, workspace
):
    submission = (
        training.stack_direct_submission(spark, sample_dir, workspace.folder)
        .toPandas()
        .sort_values("id")
    )
    mean_proba = run_sql(
        "SELECT avg(proba[1]), avg(proba[2]), avg(proba[3]) FROM member_predictions "
        f"WHERE split = 'test' AND member IN {roster.STACK_BASES} GROUP BY id ORDER BY id",
        sample_dir,
    )
    assert (
        submission["class"]
        == np.array(sky.CLASSES)[mean_proba.to_pandas().to_numpy().argmax(axis=1)]
    ).mean() > 0.95
    assert (
        workspace.read_report("stack_direct")["predicted_classes"]
        == submission["class"].value_counts().to_dict()
    )
    assert (
        len(csv_lines(workspace.path("submissions", "stack_direct"))[1])
        == workspace.members.read().count()
    )


def test_direct_stack_writes_only_reports_when_base_models_fail_validation(
    spark, tmp_path, workspace
):
    assert (
        training.stack_direct_submission(
            spark, write_tables(tmp_path, make_edge_case_tables()), workspace.folder
        ).count()
        > 0
    )
    assert set(workspace.read_report("stack_direct")["failed_checks"]) == set(
        roster.STACK_BASES
    )
    assert [path.name for path in Path(workspace.folder).iterdir()] == ["reports"]


@pytest.mark.parametrize(
    ("job", "name"),
    [
        (training.train_neural_member, "network"),
        (training.train_bagged_stack, "bagged_stack"),
    ],
    ids=["network", "trees"],
)
def test_predicts_all_edge_case_rows(spark, tmp_path, workspace, job, name):
    data_dir = write_tables(tmp_path, make_edge_case_tables(classes=("QSO", "STAR")))
    check_member(job(spark, data_dir, workspace.folder), data_dir, workspace, name, 0)
