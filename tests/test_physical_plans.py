"""Regression tests for the physical plan properties that keep jobs efficient on large tables."""

import re

import pytest

from foldwise.operators import lookup, quantiles
from foldwise.operators.encoding import fit_sorted, with_codes
from foldwise.operators.metrics import roc_auc
from foldwise.queries import evaluation, features, profiling
from foldwise.runtime import checkpoint, create_local_df
from foldwise.sources.tables import SCHEMAS


def get_physical_plan(df, capsys) -> str:
    capsys.readouterr()
    df.explain("formatted")
    return capsys.readouterr().out


def extract_shuffle_keys(plan: str) -> list[str]:
    return [
        re.sub(r"#\d+L?", "", keys)
        for keys in re.findall(r"hashpartitioning\((.*), \d+\)", plan)
    ]


@pytest.mark.parametrize(
    "job",
    [
        profiling.correlation_matrix,
        profiling.category_drift,
        features.fold_splits,
        evaluation.confusion_matrix,
        evaluation.member_disagreement,
        evaluation.zone_auc,
        evaluation.batch_score,
    ],
)
def test_plan_has_no_cross_joins_or_row_at_a_time_python_udfs(
    scattered, tiny_dir, capsys, job
):
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|BatchEvalPython",
        get_physical_plan(job(scattered, tiny_dir), capsys),
    )


def test_stratified_folds_avoid_sorting_entire_class_in_one_window(
    scattered, tiny_dir, capsys
):
    plan = re.sub(
        r"#\d+L?",
        "",
        get_physical_plan(features.stratified_folds(scattered, tiny_dir), capsys),
    )
    assert re.findall(r"windowspecdefinition\((.*?) ASC", plan) == [
        "class, _slice",
        "class, _slice, _digest",
    ]


@pytest.mark.parametrize(
    "job", [features.sample_stratified, features.quantile_bins, features.robust_scale]
)
def test_fitted_thresholds_are_applied_without_shuffle(
    scattered, tiny_dir, capsys, job
):
    assert "Exchange" not in get_physical_plan(job(scattered, tiny_dir), capsys)


def test_member_filter_uses_partition_pruning(spark, workspace, capsys):
    workspace.members.write(
        create_local_df(spark, [("a", "oof", 1, [1.0])], SCHEMAS["member_predictions"])
    )
    plan = get_physical_plan(workspace.members.read().filter("member = 'a'"), capsys)
    assert re.search(r"PartitionFilters: .*member.* = a", plan)


def test_roc_auc_does_not_reshuffle_scores_after_range_partitioning(scattered, capsys):
    df = scattered.range(9).selectExpr(
        "id % 2 AS zone", "id / 9 AS score", "id > 4 AS good"
    )
    plan = get_physical_plan(roc_auc(df, ["zone"], "score", "good"), capsys)
    assert (
        extract_shuffle_keys(plan) == ["_key0, _score", "_key0, _slice", "_key0"]
        and plan.count("rangepartitioning") == 1
    )
    assert plan.count("windowspecdefinition") == 1


def test_quartile_queries_do_not_scan_fold_expanded_rows(
    scattered, tiny_dir, monkeypatch
):
    summary_dfs = []
    monkeypatch.setattr(
        quantiles,
        "collect_summary",
        lambda df, _: summary_dfs.append(df) or df.collect(),
    )
    features.fold_feature_matrix(scattered, tiny_dir)
    assert summary_dfs and not any(
        "side#" in df._jdf.queryExecution().analyzed().toString() for df in summary_dfs
    )


def test_lookup_tables_in_one_plan_share_broadcast_budget(
    scattered, capsys, monkeypatch
):
    df = scattered.range(100).selectExpr(
        "id", "id % 10 AS a", "id % 11 AS b", "id % 12 AS c"
    )
    dictionaries = fit_sorted(df, {f"{name}_code": name for name in "abc"})
    monkeypatch.setattr(
        lookup, "BROADCAST_BYTES", 2 * dictionaries["c_code"].codes.n_bytes
    )
    assert (
        len(
            re.findall(
                r"\(\d+\) SortMergeJoin",
                get_physical_plan(with_codes(df, dictionaries), capsys),
            )
        )
        == 1
    )
