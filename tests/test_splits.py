import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from foldwise.operators import splits
from foldwise.queries import features
from tests.support import collect_sorted_rows


def objects(spark, n_rows=1003, partitions=3):
    return spark.range(0, n_rows, 1, partitions).selectExpr(
        "id * 7 - 100 AS id",
        "CASE WHEN id = 0 THEN 'lone' WHEN id % 5 = 0 THEN 'small' ELSE 'large' END AS class",
    )


def test_stratified_folds_are_balanced_and_independent_of_row_order(spark):
    folds_df = splits.stratified_folds(objects(spark))
    fold_sizes = (
        folds_df.toPandas().groupby(["class", "fold"]).size().unstack(fill_value=0)
    )
    assert (fold_sizes.max(axis=1) - fold_sizes.min(axis=1) <= 1).all()
    assert collect_sorted_rows(folds_df) == collect_sorted_rows(
        splits.stratified_folds(objects(spark, partitions=1).orderBy("class"))
    )
    assert collect_sorted_rows(folds_df) != collect_sorted_rows(
        splits.stratified_folds(objects(spark), seed=1)
    )


def test_small_input_produces_fewer_folds(spark):
    df = objects(spark, 4)
    folds_df = splits.stratified_folds(df)
    assert (
        splits.count_folds(folds_df)
        == splits.count_nonempty_folds(splits.value_counts(df, "class"))
        == 3
    )
    assert splits.expand_fold_splits(folds_df, 3).where("side = 'valid'").count() == 4


def test_rejects_single_fold(spark):
    with pytest.raises(ValueError, match="two folds"):
        splits.stratified_folds(objects(spark), n_folds=1)


@given(
    st.dictionaries(st.text(max_size=2), st.integers(1, 10**13), max_size=6),
    st.integers(0, 10**13),
)
def test_quotas_sum_to_sample_size_and_are_proportional_within_one_row(counts, size):
    quotas = splits.proportional_quotas(counts, size)
    total = sum(counts.values())
    assert sum(quotas.values()) == min(size, total)
    assert all(
        abs(quotas[name] * total - min(size, total) * count) < total
        for name, count in counts.items()
    )


def test_quota_remainder_ties_are_broken_by_name():
    assert splits.proportional_quotas({"b": 5, "a": 5, "c": 5}, 4) == {
        "a": 2,
        "b": 1,
        "c": 1,
    }


@pytest.mark.parametrize("size", [0, 1, 500, 1002, 5000])
def test_samples_match_requested_size(scattered, size):
    df = objects(scattered)
    quotas = splits.proportional_quotas(splits.value_counts(df, "class"), size)
    sampled_counts = splits.value_counts(
        df.where(splits.stratified_sample_condition(df, "class", size)), "class"
    )
    assert sampled_counts == {name: quota for name, quota in quotas.items() if quota}
    assert df.where(splits.uniform_sample_condition(df, size)).count() == min(
        size, 1003
    )


def test_sample_depends_on_seed_but_not_row_order(spark):
    condition = splits.uniform_sample_condition(objects(spark), 100)
    assert condition == splits.uniform_sample_condition(
        objects(spark, partitions=7).orderBy("class"), 100
    )
    assert condition != splits.uniform_sample_condition(objects(spark), 100, seed=1)


def test_uniform_sample_is_unbiased_across_classes_and_id_ranges(spark, sample_dir):
    sample_pdf = features.sample_exact(spark, sample_dir).toPandas().sort_values("id")
    assert sample_pdf.sampled.sum() == len(sample_pdf) // 2
    for group_key in (
        sample_pdf["class"],
        np.arange(len(sample_pdf)) * 4 // len(sample_pdf),
    ):
        groups = sample_pdf.groupby(group_key).sampled
        assert (
            abs(groups.sum() - groups.size() / 2) < 4 * np.sqrt(groups.size()) / 2
        ).all()


def test_stratified_sample_matches_class_quotas(spark, sample_dir):
    sample_pdf = features.sample_stratified(spark, sample_dir).toPandas()
    assert sample_pdf.kept.sum() == len(sample_pdf) * 9 // 10
    assert (sample_pdf.groupby("class").kept.transform("sum") == sample_pdf.quota).all()
