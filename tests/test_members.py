import logging

import numpy as np
import pytest

from foldwise.dataset import with_label
from foldwise.operators import members, metrics
from foldwise.queries import evaluation
from foldwise.runtime import create_local_df
from tests.support import collect_sorted_rows

STORE_SCHEMA = "member STRING, split STRING, id BIGINT, proba ARRAY<DOUBLE>"


def one_hot(label: int) -> list[float]:
    return np.eye(3)[label].tolist()


def test_classification_metrics_match_hand_computed_values(spark):
    rows = zip([0, 0, 0, 1, 2], map(one_hot, [0, 0, 1, 1, 0]))
    scores = metrics.classification_metrics(
        create_local_df(spark, rows, "label INT, proba ARRAY<DOUBLE>"), [], 3
    ).first()
    assert tuple(scores) == pytest.approx(
        (5, 5 / 9, 3 / 5, 4 / 9, 2 * 52 * np.log(2) / 5)
    )


def test_roc_auc_matches_pairwise_computation(scattered):
    rng = np.random.default_rng(0)
    is_positive = rng.random(900) < 0.3
    scores = np.where(rng.random(900) < 0.4, 1.0, np.round(rng.normal(is_positive), 2))
    df = create_local_df(
        scattered,
        zip(scores.tolist(), is_positive.tolist()),
        "score DOUBLE, positive BOOLEAN",
    )
    expected = (
        np.mean(np.sign(scores[is_positive][:, None] - scores[~is_positive]) + 1) / 2
    )
    assert metrics.roc_auc(df, [], "score", "positive").first().auc == pytest.approx(
        expected, abs=1e-12
    )


def test_member_selection_supports_custom_metric(spark, tiny_dir):
    def build_star_metrics(_n_classes):
        return {
            "loss": "count_if(label = 2 AND predicted != 2)",
            "stars": "count_if(label = 2)",
        }

    result_pdf = (
        evaluation.custom_metric_selection(spark, tiny_dir, build_star_metrics)
        .toPandas()
        .sort_values(["loss", "member"])
    )
    assert list(result_pdf.columns) == ["member", "loss", "stars", "selected"]
    assert result_pdf.selected.tolist() == [True] + [False] * (len(result_pdf) - 1)
    with pytest.raises(ValueError, match="loss"):
        evaluation.custom_metric_selection(
            spark, tiny_dir, lambda _: {"score": "count(*)"}
        )


def test_validate_members_rejects_invalid_predictions(spark):
    label_rows = [("oof", key, key % 3) for key in range(30)] + [("test", 0, None)]
    valid_rows = [(split, key, one_hot(key % 3)) for split, key, _ in label_rows]
    cases = {
        "sound": valid_rows,
        "missing id": valid_rows[1:],
        "repeated id": [*valid_rows, valid_rows[0]],
        "one id in place of another": [valid_rows[3], *valid_rows[1:]],
        "unknown id": [*valid_rows, ("test", 1, one_hot(0))],
        "too wide": [*valid_rows[:-1], ("test", 0, [0.25] * 4)],
        "swapped classes": [
            (split, key, proba[::-1]) for split, key, proba in valid_rows
        ],
        "exactly at the limit": [
            (split, key, one_hot((key + (key < 3)) % 3)) for split, key, _ in valid_rows
        ],
    }
    predictions_df = create_local_df(
        spark,
        [(name, *row) for name, rows in cases.items() for row in rows],
        STORE_SCHEMA,
    )
    validation_df = members.validate_members(
        predictions_df,
        create_local_df(spark, label_rows, "split STRING, id BIGINT, label INT"),
        3,
    )
    assert dict(collect_sorted_rows(validation_df, "member", "accepted")) == {
        name: name == "sound" for name in cases
    }


def test_missing_member_uses_fallback_or_raises_with_member_name(caplog):
    assert members.resolve_members({"a", "b"}, ["b", "a"], "spare") == (
        ["b", "a"],
        False,
    )
    with caplog.at_level(logging.WARNING):
        assert members.resolve_members({"a", "spare"}, ["a", "lost"], "spare") == (
            ["spare"],
            True,
        )
    assert "lost" in caplog.text and "spare" in caplog.text
    with pytest.raises(members.MissingMemberError, match="lost"):
        members.resolve_members({"a"}, ["a", "lost"], "spare")


def test_unknown_class_fails_job(spark):
    with pytest.raises(Exception, match="unknown class: COMET"):
        with_label(
            create_local_df(spark, [("COMET",)], "class STRING"), ["STAR", "QSO"]
        ).collect()


def test_accuracy_ceiling_is_between_best_member_and_upper_bound(spark, sample_dir):
    (row,) = evaluation.accuracy_ceiling_estimate(spark, sample_dir).collect()
    assert 0.9 < row.best_member_ba <= row.ceiling_ba <= row.upper_bound_ba < 1
    assert row.n_members > 1 and row.worthwhile == (
        row.headroom > 2 * row.standard_error
    )
