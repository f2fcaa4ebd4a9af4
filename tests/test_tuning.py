import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from foldwise.operators import blending, tuning
from foldwise.operators.ascent import GRID, PairwiseComparisons
from foldwise.operators.blending import (
    BlendGrid,
    find_best_blend,
    search_blends,
    tune_single_member,
)
from foldwise.runtime import create_local_df
from tests.support import brute_force_tune

CONTESTS = PairwiseComparisons(GRID)
PROBABILITIES = st.one_of(
    st.floats(1e-300, 1), st.integers(0, 60).map(lambda n: n / 60)
)


def make_noisy_vectors(rng, labels, n_classes, decimals):
    """Generate noisy probability vectors, rounded so that exact ties and exact ratios of grid values are common."""
    weights = rng.random((len(labels), n_classes)) ** 3 + np.eye(n_classes)[
        labels
    ] * rng.random((len(labels), 1))
    return np.round(weights / weights.sum(axis=1, keepdims=True), decimals)


@settings(max_examples=500, deadline=None, database=None)
@given(
    PROBABILITIES,
    PROBABILITIES,
    st.sampled_from(GRID),
    st.sampled_from(GRID),
    st.integers(-3, 3),
    st.booleans(),
)
def test_signature_reproduces_all_pairwise_comparisons(
    proba, other_proba, a, b, ulp_offset, wins_ties
):
    boundary = proba * a / b
    other_probas = np.array(
        [other_proba, boundary + (ulp_offset * np.spacing(boundary) if proba else 0)]
    )
    signatures = CONTESTS.sign(np.full(2, proba), other_probas, np.full(2, wins_ties))
    grid_index, other_grid_index = np.indices((29, 29))[..., None]
    scores = proba * CONTESTS.values[grid_index]
    other_scores = other_probas * CONTESTS.values[other_grid_index]
    assert (
        CONTESTS.won(signatures, grid_index, other_grid_index)
        == (scores >= other_scores if wins_ties else scores > other_scores)
    ).all()


@pytest.mark.parametrize(
    ("n_classes", "grid"), [(2, GRID), (3, GRID), (3, [2.5, 0.3, 0.75]), (4, GRID)]
)
def test_tuning_matches_brute_force(scattered, n_classes, grid):
    rng = np.random.default_rng(n_classes)
    members = {}
    for index, (n_rows, decimals) in enumerate(
        [(1, 1), (2, 0), (9, 1), (60, 1), (200, 2), (200, 12)]
    ):
        labels = rng.choice([0, 0, *range(n_classes)], n_rows)
        members[f"m{index}"] = labels, make_noisy_vectors(
            rng, labels, n_classes, decimals
        )
    rows = [
        (name, int(y), p.tolist())
        for name, (labels, proba) in members.items()
        for y, p in zip(labels, proba)
    ]
    scored_df = create_local_df(
        scattered, rows, "member STRING, label INT, proba ARRAY<DOUBLE>"
    ).repartition(3)
    tuned_rows = tuning.tune_multipliers(scored_df, "member", n_classes, grid).collect()
    assert len(tuned_rows) == len(members)
    for row in tuned_rows:
        assert (row.raw_ba, row.tuned_ba, row.multipliers) == brute_force_tune(
            *members[row.member], grid
        )


def test_perfect_predictions_keep_multipliers_of_one(spark):
    scored_df = create_local_df(
        spark, [(0, [0.9, 0.1]), (1, [0.2, 0.8])], "label INT, proba ARRAY<DOUBLE>"
    )
    assert tune_single_member(scored_df, 2) == blending.Tuned(2, 1.0, 1.0, [1.0, 1.0])
    assert tune_single_member(scored_df.filter("false"), 2) == blending.Tuned(
        0, None, None, [1.0, 1.0]
    )


@pytest.mark.parametrize("n_classes", [3, 4])
def test_blend_tuning_matches_brute_force(spark, n_classes):
    rng = np.random.default_rng(5)
    labels = rng.integers(0, n_classes, 120)
    members = [make_noisy_vectors(rng, labels, n_classes, 2) for _ in range(3)]
    for member in members:
        member[:40] = np.eye(n_classes)[labels[:40]]
    rows = zip(labels.tolist(), *(member.tolist() for member in members))
    aligned_df = create_local_df(
        spark, rows, "label INT, a ARRAY<DOUBLE>, b ARRAY<DOUBLE>, c ARRAY<DOUBLE>"
    )
    blends = sorted(
        search_blends(aligned_df, ["a", "b", "c"], n_classes, step=0.25).collect()
    )
    assert len(blends) == 15
    for row in blends:
        weight_a, weight_b = (steps / 4 for steps in row.steps)
        blended_proba = (
            weight_a * members[0]
            + weight_b * members[1]
            + (1 - (weight_a + weight_b)) * members[2]
        )
        assert (row.raw_ba, row.tuned_ba, row.multipliers) == brute_force_tune(
            labels, blended_proba
        )
    assert [row for row in blends if row.is_best] == [
        max(blends, key=lambda row: row.tuned_ba)
    ]


def test_blend_tie_break_assigns_all_weight_to_last_member(spark):
    rows = [(0, [1.0, 0.0], [1.0, 0.0]), (1, [0.0, 1.0], [0.0, 1.0])]
    aligned_df = create_local_df(
        spark, rows, "label INT, a ARRAY<DOUBLE>, b ARRAY<DOUBLE>"
    )
    assert find_best_blend(aligned_df, ["a", "b"], 2)[0] == [0.0, 1.0]
    assert find_best_blend(aligned_df.filter("false"), ["a", "b"], 2) is None


def test_blend_grid_is_exhaustive_or_raises_when_too_large():
    assert [len(BlendGrid(n).weights) for n in (1, 2, 3, 4)] == [1, 21, 231, 1771]
    with pytest.raises(ValueError, match="coarser step"):
        BlendGrid(12)
