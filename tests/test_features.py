import math

import numpy as np
import pandas as pd
import pytest

from foldwise import sky
from foldwise.operators import encoding, lookup, scaling
from foldwise.operators.derived import balanced_weights
from foldwise.operators.splits import expand_fold_splits, stratified_folds
from foldwise.queries import features, features_sql, profiling
from foldwise.runtime import checkpoint, create_local_df
from tests.odd_tables import make_edge_case_tables, write_tables
from tests.support import assert_same_table, collect_sorted_rows, run_sql


def test_ordinal_encoding_uses_first_seen_or_sorted_order(spark):
    train_df = create_local_df(
        spark, [(3, "b"), (2, "a"), (1, "b"), (0, None)], "id BIGINT, level STRING"
    )
    test_df = create_local_df(
        spark, [(7, "a"), (8, "b"), (9, "c")], "id BIGINT, level STRING"
    )

    def fit_and_encode(fit_fn):
        return [
            code
            for *_, code in collect_sorted_rows(
                encoding.with_codes(test_df, fit_fn(train_df, {"code": "level"}))
            )
        ]

    assert fit_and_encode(encoding.fit_first_seen) == [1, 0, -1]
    assert fit_and_encode(encoding.fit_sorted) == [0, 1, -1]


def test_feature_matrix_matches_sql_with_broadcast_disabled(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(lookup, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(lookup, "HOT_KEYS", 2)
    data_dir = write_tables(tmp_path, make_edge_case_tables())
    matrix = features.fold_feature_matrix(spark, data_dir).toArrow()
    assert_same_table(matrix, run_sql(features_sql.FOLD_FEATURE_MATRIX, data_dir))


def test_balanced_weights_equalise_observed_classes():
    assert balanced_weights([6, 3, 1, 0]) == pytest.approx([5 / 9, 10 / 9, 10 / 3, 0])


def test_robust_scaling_falls_back_to_half_range_when_iqr_is_zero(spark):
    df = create_local_df(
        spark,
        [(0.0, 3.0, None)] * 4 + [(10.0, 3.0, None)],
        "spike DOUBLE, flat DOUBLE, empty DOUBLE",
    )
    scaled_df = scaling.robust_scale(df.fillna(1.0), scaling.fit_scales(df, df.columns))
    assert collect_sorted_rows(scaled_df) == [(0.0, 0.0, None)] * 4 + [(2.0, 0.0, None)]


def test_preprocess_applies_steps_in_order_and_rejects_unknown_steps(spark):
    df = create_local_df(spark, [(7.0, 9.0), (1.0, 1.0)], "x DOUBLE, y DOUBLE")
    scales = dict.fromkeys(["x", "y"], scaling.Scale(median=1.0, spread=2.0))
    steps = ["median_center", "robust_scale"]
    assert collect_sorted_rows(
        scaling.preprocess(df, scales, [*steps, "l2_normalize"])
    ) == [(0.0, 0.0), (0.6, 0.8)]
    assert collect_sorted_rows(scaling.preprocess(df, scales, [*steps, "smooth_clip"]))[
        1
    ] == pytest.approx((3 / 2**0.5, 2.4))
    with pytest.raises(ValueError, match="unknown step"):
        scaling.preprocess(df, scales, ["whiten"])


def test_periodic_frequencies_and_phases_are_fixed_per_feature(spark, tiny_dir):
    periodic_pdf = features.periodic_features(spark, tiny_dir).toPandas()
    scaled_pdf = (
        features.robust_scale(spark, tiny_dir)
        .toPandas()
        .melt(["split", "id"], var_name="feature", value_name="y")
    )
    assert len(periodic_pdf) == 4 * len(scaled_pdf)
    assert (
        len(periodic_pdf[["feature", "wave", "frequency", "phase"]].drop_duplicates())
        == periodic_pdf.frequency.nunique()
        == 32
    )
    assert (
        periodic_pdf.phase.abs().max() <= math.pi
        and 3 < periodic_pdf.frequency.std() < 7
    )
    joined_pdf = periodic_pdf.merge(scaled_pdf)
    expected = np.cos(
        2 * np.pi * (joined_pdf.y * joined_pdf.frequency + joined_pdf.phase)
    )
    np.testing.assert_allclose(joined_pdf.value, expected, atol=1e-9)


def brute_force_neighbor_estimate(values: np.ndarray, labels: np.ndarray) -> float:
    """Compute the k-NN mutual information estimate from the full pairwise distance matrix."""
    class_sizes = np.bincount(labels)[labels]
    values = values[class_sizes > 1]
    labels = labels[class_sizes > 1]
    class_sizes = class_sizes[class_sizes > 1]
    digamma = np.cumsum([0, -np.euler_gamma, *(1 / np.arange(1, len(values) + 1))])
    distances = abs(values[:, None] - values)
    k = np.minimum(3, class_sizes - 1)
    radius = np.sort(np.where(labels[:, None] == labels, distances, np.inf))[
        np.arange(len(values)), k
    ]
    n_within_radius = (distances < radius[:, None]).sum(axis=1)
    return max(
        0,
        digamma[len(values)]
        + np.mean(digamma[k] - digamma[class_sizes] - digamma[n_within_radius]),
    )


def test_knn_mutual_information_matches_brute_force(spark, sample_dir):
    result_pdf = (
        profiling.mutual_information_neighbors(spark, sample_dir)
        .toPandas()
        .set_index("feature")
    )
    train_pdf = run_sql("SELECT *, g - r AS g_r FROM sky_train", sample_dir).to_pandas()
    assert len(result_pdf) == 12
    for feature in ("redshift", "delta", "g_r"):
        non_null_pdf = train_pdf.dropna(subset=feature)
        values = non_null_pdf[feature].to_numpy() + np.random.default_rng(0).normal(
            0, 1e-10, len(non_null_pdf)
        )
        expected = brute_force_neighbor_estimate(
            values, non_null_pdf["class"].factorize()[0]
        )
        assert result_pdf.n_rows[feature] == len(non_null_pdf)
        assert result_pdf.mutual_info[feature] == pytest.approx(expected, abs=0.01)


def test_approximate_quantiles_are_within_rank_tolerance(spark, sample_dir):
    tables = {
        split: run_sql(f"SELECT * FROM sky_{split}", sample_dir).to_pandas()
        for split in ("train", "test")
    }
    approx_quantiles = profiling.approx_numeric_quantiles(spark, sample_dir).collect()
    assert len(approx_quantiles) == 2 * len(sky.MEASUREMENTS) * 5
    for split, feature, pct, n_values, value in approx_quantiles:
        values = tables[split][feature].dropna()
        tolerance = 0.001 * n_values + 1
        assert n_values == len(values) and (values == value).any()
        assert (
            (values < value).sum() + 1 - tolerance
            <= n_values * pct / 100
            <= (values <= value).sum() + tolerance
        )


def test_approximate_distinct_counts_are_within_tolerance(spark, sample_dir):
    floored_pdf = np.floor(
        run_sql("SELECT * FROM sky_train", sample_dir).to_pandas()[
            list(sky.MEASUREMENTS)
        ]
    )
    approx_counts = profiling.approx_level_counts(spark, sample_dir).collect()
    assert len(approx_counts) == 10
    for feature, n_rows, n_levels in approx_counts:
        levels_pdf = floored_pdf[feature.split("_")].dropna()
        assert (n_rows, n_levels) == (
            len(levels_pdf),
            pytest.approx(len(levels_pdf.drop_duplicates()), rel=0.03),
        )
