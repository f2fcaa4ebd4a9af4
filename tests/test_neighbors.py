"""Tests for the k-NN join against a brute-force reference."""

import re

import numpy as np
import pytest

from foldwise.operators import nearby, neighbors
from foldwise.operators.neighbors import nearest_neighbors
from foldwise.runtime import checkpoint, create_local_df
from tests.support import traffic

SCHEMA = "space INT, id BIGINT, x DOUBLE, `y.value` DOUBLE, code INT, label INT"
AXES = ["x", "y.value"]


def make_synthetic_points(seed: int, n_points: int) -> list[tuple]:
    """Generate points with duplicates, distance ties and a few outliers.

    One third share the same coordinates and one third lie on an integer grid. Space 2 has only three points.
    """
    rng, rows = np.random.default_rng(seed), []
    for key in rng.permutation(n_points).tolist():
        coords = [
            (0.5, 0.5),
            rng.integers(-3, 4, 2),
            rng.normal(size=2) * (1e6 if key % 50 == 2 else 1),
        ][key % 3]
        rows.append(
            (
                2 if key < 3 else key % 2,
                key,
                *map(float, coords),
                int(rng.integers(-1, 2)),
                key % 4,
            )
        )
    return rows


def brute_force_knn(queries, points, k: int) -> dict:
    def rank_by_distance(space, _, x, y, code, label):
        candidates = (point for point in points if point[0] == space)
        return sorted(
            (
                (x - p[2]) * (x - p[2]) + (y - p[3]) * (y - p[3]) + (code != p[4]),
                p[1],
                p[5],
            )
            for p in candidates
        )

    return {
        query[:2]: nearest
        for query in queries
        if (nearest := rank_by_distance(*query)[:k])
    }


@pytest.mark.parametrize(
    ("cell_points", "piece_rows"), [(512, 2**15), (8, 2**15), (64, 40)]
)
def test_knn_join_matches_brute_force_regardless_of_partitioning(
    scattered, monkeypatch, cell_points, piece_rows
):
    monkeypatch.setattr(neighbors, "CELL_POINTS", cell_points)
    monkeypatch.setattr(neighbors, "PIECE_ROWS", piece_rows)
    queries = [*make_synthetic_points(1, 300), (3, 0, 0.0, 0.0, 0, 0)]
    points = make_synthetic_points(2, 900)
    input_dfs = (
        create_local_df(scattered, rows, SCHEMA).repartition(3)
        for rows in (queries, points)
    )
    actual = nearest_neighbors(*input_dfs, AXES, ["code"], k=5, n_spaces=4).collect()
    assert {
        (row.space, row.id): list(map(tuple, row.neighbors)) for row in actual
    } == brute_force_knn(queries, points, 5)


def test_knn_join_prunes_candidate_pairs_and_avoids_cross_joins(spark, monkeypatch):
    checkpointed_jdfs = []
    pair_counts = []
    original_search = neighbors._search

    def count_pairs(probes_df, points_df, cell_sizes, k):
        pair_counts.extend(
            cell_sizes[cell] * n
            for cell, n in probes_df.groupBy("cell").count().collect()
        )
        return original_search(probes_df, points_df, cell_sizes, k)

    monkeypatch.setattr(neighbors, "CELL_POINTS", 64)
    monkeypatch.setattr(neighbors, "_search", count_pairs)
    monkeypatch.setattr(
        neighbors,
        "checkpoint",
        lambda df: checkpointed_jdfs.append(df._jdf) or checkpoint(df),
    )
    input_df = spark.range(0, 12_000, 1, 4).selectExpr(
        *("0 AS space", "id", "0 AS label"),
        *(
            f"IF(id % 3 = 0, 0, xxhash64(id, '{name}') / 1e19) AS `{name}`"
            for name in AXES
        ),
    )
    assert nearest_neighbors(input_df, input_df, AXES, [], k=3).count() == 12_000
    assert sum(pair_counts) < 0.03 * 12_000**2
    plans = [
        jdf.queryExecution().executedPlan().toString() for jdf in checkpointed_jdfs
    ]
    assert "WindowGroupLimit" in plans[0] and not re.search(
        "CartesianProduct|NestedLoopJoin", "".join(plans)
    )


def test_empty_inputs_return_no_rows(spark):
    df = create_local_df(spark, make_synthetic_points(1, 9), SCHEMA)
    for queries_df, points_df in ((df, df.filter("false")), (df.filter("false"), df)):
        assert (
            nearest_neighbors(
                queries_df, points_df, AXES, ["code"], k=2, n_spaces=3
            ).count()
            == 0
        )


def test_knn_join_shuffles_fewer_than_k_records_per_query(spark):
    axes = [f"x{axis}" for axis in range(4)]
    coord_exprs = (f"xxhash64(id, '{name}') / 1e19 AS {name}" for name in axes)
    df = spark.range(0, 4_000, 1, 2).selectExpr(
        "0 AS space", "id", "0 AS label", *coord_exprs
    )
    with traffic(spark) as job_metrics:
        assert (
            nearest_neighbors(df, df, axes, [], k=30)
            .filter("size(neighbors) = 30")
            .count()
            == 4_000
        )
    assert 0 < job_metrics["records"] < 20 * 4_000


@pytest.mark.parametrize(
    ("scale", "shift"), [(1, 0), (1e-170, 0), (1e-3, 1e9), (1e153, 0)]
)
def test_search_is_exact_despite_rounding_and_category_code_collisions(
    monkeypatch, scale, shift
):
    monkeypatch.setattr(nearby, "LEAF_POINTS", 32)
    monkeypatch.setattr(nearby, "_HELD_PAIRS", 500)
    rng = np.random.default_rng(5)
    x = rng.integers(-3, 4, (3, 900)) * scale + shift
    codes = rng.integers(-1, 20, (1, 900))
    points = nearby.Located(x, codes)
    _, neighbor_indices, neighbor_distances = nearby.PointBlock(points, 7).nearest(
        points, np.full(900, np.inf)
    )
    distances = sum(np.square(axis[:, None] - axis) for axis in x) + (codes.T != codes)
    assert np.array_equal(
        neighbor_indices.reshape(-1, 7), np.argsort(distances, kind="stable")[:, :7]
    )
    assert np.array_equal(neighbor_distances.reshape(-1, 7), np.sort(distances)[:, :7])


def test_neighbor_lists_resolved_within_one_cell_are_not_shuffled(spark):
    df = spark.range(0, 8_000, 1, 2).selectExpr(
        "0 AS space", "id", "0 AS label", "xxhash64(id) / 1e19 AS x"
    )
    with traffic(spark) as job_metrics:
        assert (
            nearest_neighbors(df, df, ["x"], [], k=50)
            .filter("size(neighbors) = 50")
            .count()
            == 8_000
        )
    # Shuffling every neighbor list would cost this many bytes for the distances alone.
    assert 0 < job_metrics["shuffled"] < 8_000 * 50 * 8


@pytest.mark.parametrize(("cell_points", "piece_rows"), [(64, 2**15), (64, 40)])
def test_neighbor_aggregations_match_brute_force(
    spark, monkeypatch, cell_points, piece_rows
):
    monkeypatch.setattr(neighbors, "CELL_POINTS", cell_points)
    monkeypatch.setattr(neighbors, "PIECE_ROWS", piece_rows)
    queries = make_synthetic_points(1, 300)
    points = make_synthetic_points(2, 900)
    input_dfs = (create_local_df(spark, rows, SCHEMA) for rows in (queries, points))
    aggregations = {"shares": neighbors.vote_shares(4), "nearest": neighbors.NEAREST_ID}
    actual = nearest_neighbors(
        *input_dfs, AXES, ["code"], k=5, n_spaces=3, kept=aggregations
    ).collect()
    expected = brute_force_knn(queries, points, 5)
    assert sorted((row.space, row.id) for row in actual) == sorted(expected)
    for row in actual:
        distances, ids, labels = map(np.array, zip(*expected[row.space, row.id]))
        votes = np.bincount(labels, 1 / (1 + distances), 4)
        assert row.nearest == ids[0] and row.shares == pytest.approx(
            votes / votes.sum(), rel=1e-12
        )


def test_search_prunes_leaves_with_different_category_codes(monkeypatch):
    rng = np.random.default_rng(3)
    compute_lower_bounds = nearby._Leaf.floors
    pair_counts = []

    def count_pairs(leaf, queries, rows):
        pair_counts.append(len(leaf.members) * len(rows))
        return compute_lower_bounds(leaf, queries, rows)

    monkeypatch.setattr(nearby._Leaf, "floors", count_pairs)
    points = nearby.Located(
        rng.normal(0, 0.1, (8, 6000)), rng.integers(0, 8, (1, 6000))
    )
    query_indices, neighbor_indices, _ = nearby.PointBlock(points, 5).nearest(
        points, np.full(6000, np.inf)
    )
    assert len(query_indices) == 5 * 6000 and np.array_equal(
        points.codes[0, query_indices], points.codes[0, neighbor_indices]
    )
    assert sum(pair_counts) < 6000**2 / 4


def test_neighbors_are_ordered_by_double_precision_distance():
    x = 1 + np.random.default_rng(4).permutation(100) * 1e-12
    points, query = (
        nearby.Located(np.array([coords]), np.zeros((0, len(coords)), int))
        for coords in (x, [0.0])
    )
    assert np.array_equal(
        nearby.PointBlock(points, 3).nearest(query, np.array([4.0]))[1],
        np.argsort(x)[:3],
    )
