import hashlib
from fractions import Fraction

import numpy as np
import pandas as pd
import pytest

from foldwise.operators import lookup, quantiles
from foldwise.operators.binning import (
    fit_approximate_bins,
    fit_quantile_bins,
    with_bins,
)
from foldwise.operators.lookup import Lookup
from foldwise.operators.quantiles import exact_quantiles
from foldwise.operators.ranking import number_rows, with_shuffled_position
from foldwise.runtime import create_local_df
from tests.support import collect_sorted_rows

FRACTIONS = [Fraction(step, 14) for step in range(15)]


def make_edge_case_columns(n_rows: int = 3000) -> pd.DataFrame:
    rng = np.random.default_rng(1)
    return pd.DataFrame(
        {
            "group": rng.choice(["a", "a", "b", None], n_rows),
            "spread": rng.normal(size=n_rows) * 10.0 ** rng.integers(-300, 300, n_rows),
            "crowded": 1e9 + rng.random(n_rows) * 1e-3,
            "hot": np.where(
                rng.random(n_rows) < 0.6, 37.5, 37.5 + rng.normal(size=n_rows) * 1e-6
            ),
            "gaps": np.where(
                rng.random(n_rows) < 0.5, np.nan, rng.integers(-2, 3, n_rows)
            ),
        }
    )


@pytest.mark.parametrize("sortable_rows", [quantiles.SORTABLE_ROWS, 3])
def test_exact_quantiles_match_full_sort(scattered, monkeypatch, sortable_rows):
    monkeypatch.setattr(quantiles, "SORTABLE_ROWS", sortable_rows)
    monkeypatch.setattr(quantiles, "CELL_PARTS", 16)
    pdf = make_edge_case_columns()
    columns = list(pdf.columns[1:])
    actual = exact_quantiles(
        scattered.createDataFrame(pdf), columns, FRACTIONS, by=["group"]
    )
    for group in ("a", "b", None):
        for column in columns:
            values = np.sort(
                pdf[column][[name == group for name in pdf.group]].dropna()
            )
            order_stats = actual[group, column]
            assert order_stats.n == len(values)
            assert all(
                values[rank] == value for rank, value in order_stats.values.items()
            )
            expected = np.quantile(values, list(map(float, FRACTIONS)))
            assert list(map(order_stats.linear, FRACTIONS)) == pytest.approx(
                expected, rel=1e-9, abs=1e-9
            )


def test_out_of_fold_and_weighted_quantiles_match_expanded_rows(scattered, monkeypatch):
    monkeypatch.setattr(quantiles, "SORTABLE_ROWS", 100)
    pdf = make_edge_case_columns().assign(
        fold=lambda x: x.index % 4 - 1, n=lambda x: x.index % 5 + 1
    )
    df = scattered.createDataFrame(pdf)
    columns = ["crowded", "hot", "gaps"]
    actual = quantiles.out_of_fold_quantiles(df, columns, FRACTIONS, 3)
    actual |= exact_quantiles(df, columns, FRACTIONS, weight="n")
    for column in columns:
        oof_values = {
            (fold, column): pdf[column][pdf.fold != fold] for fold in range(3)
        }
        for key, values in (
            oof_values | {(column,): pdf[column].repeat(pdf.n)}
        ).items():
            values = np.sort(values.dropna())
            assert actual[key].n == len(values) and None not in map(
                actual[key].linear, FRACTIONS
            )
            assert all(
                values[rank] == value for rank, value in actual[key].values.items()
            )


def test_all_null_column_has_no_quantiles(spark):
    actual = exact_quantiles(
        create_local_df(spark, [(None,)], "x DOUBLE"), ["x"], FRACTIONS
    )[("x",)]
    assert (actual.n, actual.linear(FRACTIONS[3]), actual.nearest(FRACTIONS[3])) == (
        0,
        None,
        None,
    )


def test_rows_are_numbered_across_partitions(scattered):
    df = scattered.range(0, 999, 1, 7).selectExpr(
        "IF(id % 9 = 0, 'rare', 'hot') AS file", "id * 37 % 1000 AS place"
    )
    numbered_df = number_rows(df, "file", ["place"])
    pdf = numbered_df.toPandas()
    assert (pdf.position == pdf.groupby("file").place.rank() - 1).all()
    assert (
        numbered_df.where("file = 'hot'")
        .selectExpr("spark_partition_id()")
        .distinct()
        .count()
        > 4
    )


@pytest.mark.parametrize("partitions", ["1", "300"])
def test_shuffled_positions_follow_hash_order_regardless_of_partition_count(
    spark, partitions
):
    df = spark.range(-50, 400).selectExpr("id", "id % 3 = 0 AS stratum")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    try:
        pdf = with_shuffled_position(
            df, ["stratum"], "7", {"every": "true", "even": "id % 2 = 0"}
        ).toPandas()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    pdf = pdf.sort_values(
        "id",
        key=lambda ids: ids.map(
            lambda key: hashlib.md5(f"7:{key}".encode()).hexdigest()
        ),
    )
    even_pdf = pdf[pdf.id % 2 == 0]
    assert (pdf.every == pdf.groupby("stratum").cumcount()).all()
    assert (even_pdf.even == even_pdf.groupby("stratum").cumcount()).all()
    assert pdf.even.count() == len(even_pdf)


def test_out_of_range_values_are_clamped_to_edge_bins(spark):
    fitted_bins = fit_quantile_bins(
        spark.range(1, 6).selectExpr("double(id) AS x"), {"bin": ("x", 2)}
    )
    binned_df = with_bins(
        create_local_df(spark, [(None,), (0.0,), (3.0,), (9.0,)], "x DOUBLE"),
        fitted_bins,
    )
    assert collect_sorted_rows(binned_df) == [(None, -1), (0.0, 0), (3.0, 1), (9.0, 1)]


def test_approximate_bins_match_quantiles_on_skewed_data(spark):
    pdf = make_edge_case_columns(20_000)[["hot"]]
    df = spark.createDataFrame(pdf)
    binned_pdf = (
        with_bins(df, {"bin": fit_approximate_bins(df, "hot", 100)})
        .toPandas()
        .sort_values("hot")
    )
    min_pct_rank, max_pct_rank = (
        binned_pdf.hot.rank(method=method) / len(binned_pdf)
        for method in ("min", "max")
    )
    assert binned_pdf.bin.is_monotonic_increasing
    assert (binned_pdf.bin / 100 <= max_pct_rank + 0.001).all() and (
        (binned_pdf.bin + 1) / 100 >= min_pct_rank - 0.001
    ).all()
    assert fit_approximate_bins(df.where("false"), "hot", 100) is None


def test_large_lookup_uses_shuffle_join_without_hot_key_skew(scattered, monkeypatch):
    monkeypatch.setattr(lookup, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(lookup, "HOT_KEYS", 2)
    df = scattered.range(6000).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 5 WHEN 1 THEN int(id) END AS key"
    )
    key_counts_df = df.where("key < 3000").groupBy("key").count()
    lookup_df = key_counts_df.selectExpr(
        "bigint(key)", "count AS n_rows", "-key AS value"
    )
    joined_df = Lookup.measure(lookup_df, ["key"], 8).attach(df, ["key"], "found")
    result_pdf = joined_df.selectExpr("*", "spark_partition_id() AS task").toPandas()
    assert len(result_pdf) == 6000
    assert result_pdf.found.equals(-result_pdf.key.where(result_pdf.key < 3000))
    assert result_pdf.task.value_counts().max() < 1000
