"""Tests for error correlation between ensemble members: row filtering and shuffle volume."""

import math

import numpy as np
import pytest

from foldwise.operators import members
from foldwise.runtime import checkpoint, create_local_df
from foldwise.sources.tables import SCHEMAS
from tests.support import traffic

CLASSES = ["no", "yes"]
LABELS = [(0, 0), (1, 1), (2, 1), (3, 0), (None, 1)]
ROWS = [
    *(
        ("a", "oof", key, [p, 1 - p])
        for key, p in [(0, 0.9), (1, 0.3), (2, 0.6), (None, 0.5), (9, 0.1), (9, 0.1)]
    ),
    *(
        ("A", "oof", key, [p, 1 - p])
        for key, p in [(0, 0.2), (1, 0.1), (2, 0.7), (3, math.nan)]
    ),
    ("", "oof", 3, [0.5, 0.5]),
    (None, "oof", 9, [0.5, 0.5]),
    ("unlabelled", "oof", 9, [0.5, 0.5]),
    ("test only", "test", 0, [0.5, 0.5]),
    *(
        ("unusable", "oof", key, proba)
        for key, proba in enumerate([None, [1.0], [None, 1.0], [0.2, 0.3, 0.5]])
    ),
]


def compute_error_correlations(
    spark, rows: list[tuple], labels: list[tuple] = LABELS
) -> dict:
    input_dfs = create_local_df(
        spark, rows, SCHEMAS["member_predictions"]
    ), create_local_df(spark, labels, "id BIGINT, label INT")
    return {
        row[:4]: row[4:]
        for row in members.error_correlation(*input_dfs, CLASSES).collect()
    }


@pytest.mark.parametrize("max_series", [members.MAX_SERIES, 6])
def test_excludes_members_without_scored_rows(spark, monkeypatch, max_series):
    monkeypatch.setattr(members, "MAX_SERIES", max_series)
    actual = compute_error_correlations(spark, ROWS)
    assert len(actual) == 36 and {key[0] for key in actual} == {"a", "A", ""}
    assert actual["a", "no", "A", "no"] == pytest.approx(
        (3, np.corrcoef([-0.1, 0.3, 0.6], [-0.8, 0.1, 0.7])[0, 1])
    )
    assert actual["a", "no", "", "no"] == (0, None) and actual["", "no", "", "no"] == (
        1,
        None,
    )


def test_empty_inputs_return_no_pairs(spark):
    assert (
        compute_error_correlations(spark, [])
        == compute_error_correlations(spark, ROWS, [])
        == {}
    )


@pytest.mark.parametrize("times", [2, 2_000])
def test_rejects_duplicate_scored_ids_within_member(spark, times):
    with pytest.raises(Exception, match="more than one value for the same id"):
        compute_error_correlations(spark, ROWS * times)


def test_predictions_are_shuffled_and_sorted_once(scattered, monkeypatch):
    n_ids, checkpointed_jdfs = 5_000, []
    monkeypatch.setattr(
        members,
        "checkpoint",
        lambda df: checkpointed_jdfs.append(df._jdf) or checkpoint(df),
    )
    labels_df = scattered.range(0, n_ids, 1, 2).selectExpr(
        "id + 1 AS id", "int(id % 2) AS label"
    )
    predictions_df = scattered.range(0, 3 * n_ids, 1, 2).selectExpr(
        "string(id % 3) AS member",
        "'oof' AS split",
        "id div 3 + 1 AS id",
        "array(sin(id), cos(id)) AS proba",
    )
    with traffic(scattered) as job_metrics:
        assert {
            row.n_rows
            for row in members.error_correlation(
                predictions_df, labels_df, CLASSES
            ).collect()
        } == {n_ids}
    assert 0 < job_metrics["records"] < 4.2 * n_ids
    final_plan = (
        checkpointed_jdfs[0]
        .queryExecution()
        .executedPlan()
        .toString()
        .partition("Initial Plan")[0]
    )
    assert (
        final_plan.count("Sort [id#") == 2 and "ObjectHashAggregate" not in final_plan
    )
