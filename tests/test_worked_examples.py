"""Jobs on a few rows whose results were worked out by hand."""

from datetime import timedelta
from math import log, nan

import pytest

from foldwise import sky
from foldwise.plans.assessment import holdout_gap
from foldwise.queries import evaluation, features, profiling, roster
from foldwise.runtime import create_local_df
from tests.odd_tables import START, write_tables
from tests.support import collect_sorted_rows

GALAXY = [1.0, 0.0, 0.0]
QSO = [0.0, 1.0, 0.0]
STAR = [0.0, 0.0, 1.0]


def make_sky_object(key: int, *name: str, **known) -> tuple:
    return key, *map(known.get, [*sky.MEASUREMENTS, *sky.CATEGORICALS]), *name


def logged(run: int, replica: int, epoch: int, vectors: dict[int, list]) -> list[tuple]:
    return [
        (run, "net", replica, 0, epoch, "oof", key, vector, START)
        for key, vector in vectors.items()
    ]


FOUR_OBJECTS = [
    make_sky_object(key, name, redshift=key / 4)
    for key, name in enumerate(["GALAXY"] * 3 + ["QSO"], 1)
]


@pytest.fixture
def result(spark, tmp_path):
    def run(job, **tables) -> list[tuple]:
        return collect_sorted_rows(
            job(
                spark,
                write_tables(
                    tmp_path / job.__name__, {"sky_train": FOUR_OBJECTS} | tables
                ),
            )
        )

    return run


def test_batch_scores_average_the_heads(result):
    # For u - g = 3 the first head has odds of 1 : 3 : 1, and without it 1 : 1 : 1. The second always has 1 : 1 : 2.
    weights = [
        (0, "u_g", 1.0, 0.5, 0.0, log(3), 0.0),
        (1, "bias", 0.0, 1.0, 0.0, 0.0, log(2)),
    ]
    objects = [make_sky_object(1, u=20.0, g=17.0), make_sky_object(2, u=20.0)]
    measured, missing = result(
        evaluation.batch_score, model_weights=weights, sky_test=objects
    )
    assert measured == pytest.approx((1, 0.225, 0.425, 0.35, "QSO"))
    assert missing == pytest.approx((2, 7 / 24, 7 / 24, 10 / 24, "STAR"))


def test_the_best_checkpoint_is_the_earliest_by_mean_recall_not_by_hits(result):
    balanced = {1: GALAXY, 2: QSO, 3: QSO, 4: QSO}
    rows = (
        logged(7, 0, 1, dict.fromkeys(balanced, GALAXY))
        + logged(7, 0, 3, balanced)
        + logged(7, 0, 2, balanced) * 2
    )
    expected = [(7, key, 2, 2 / 3, *vector) for key, vector in balanced.items()]
    assert result(evaluation.best_checkpoint, epoch_predictions=rows) == expected


def test_copies_hold_the_same_vectors_under_the_same_ids(result):
    members = {
        "b": [QSO, [nan]],
        "a": [QSO, [nan]],
        "swapped": [[nan], QSO],
        "short": [QSO],
    }
    rows = [
        (name, "oof", key, vector)
        for name, vectors in members.items()
        for key, vector in enumerate(vectors)
    ]
    found = [
        (name, *rest)
        for name, _, *rest in result(
            evaluation.duplicate_members, member_predictions=rows
        )
    ]
    assert found == [
        ("a", 2, "a", 2),
        ("b", 2, "a", 2),
        ("short", 1, "short", 1),
        ("swapped", 2, "swapped", 1),
    ]


def test_one_right_member_is_enough_for_the_oracle_and_against_a_consensus_error(
    result,
):
    lone, *others = roster.STACK_BASES
    votes = {lone: [GALAXY, QSO, QSO, STAR]} | dict.fromkeys(
        others, [STAR, STAR, QSO, QSO]
    )
    rows = [
        (name, "oof", key, vector)
        for name, vectors in votes.items()
        for key, vector in enumerate(vectors, 1)
    ]
    bound = [("GALAXY", 3, 1, 1 / 3, 2 / 3), ("QSO", 1, 1, 1.0, 2 / 3)]
    assert result(evaluation.oracle_bound, member_predictions=rows) == bound
    assert result(evaluation.consensus_errors, member_predictions=rows) == [
        (b, 2, 0.5, 0.625) for b in (False, True)
    ]


def test_a_value_on_the_fence_is_a_whisker_and_one_beyond_it_an_outlier(result):
    # The quartiles are 2 and 6, so the fences lie at -4 and 12.
    stars = [
        make_sky_object(key, "STAR", redshift=z)
        for key, z in enumerate([-5, 1, 2, 3, 4, 5, 6, 12, 13, None])
    ]
    assert result(profiling.box_summary, sky_train=stars) == [
        ("STAR", 9, 2, 4, 6, 1, 12, 2)
    ]


def test_the_latest_scored_submission_is_set_against_the_tuned_score(result):
    hours = [(3, 0, 0.1), (1, 1, 0.2), (2, 1, 0.75), (4, 2, None)]
    submissions = [
        (number, "m", START + timedelta(hours=hour), score, None)
        for number, hour, score in hours
    ]
    rows = [("m", "oof", key, GALAXY) for key in range(1, 5)]
    gaps = result(
        evaluation.public_score_gap,
        submission_scores=submissions,
        member_predictions=rows,
    )
    assert gaps == [("m", 3, 2, 0.75, 0.5, 0.25)]


def test_multipliers_that_fit_noise_lose_on_the_holdout(spark):
    doubtful = [0.55, 0.45, 0.0]
    rows = [
        ("m", 0, GALAXY, 1),
        ("m", 1, doubtful, 1),
        ("m", 0, doubtful, 0),
        ("m", 0, GALAXY, 0),
        ("m", 1, QSO, 0),
    ]
    scored = create_local_df(
        spark, rows, "member STRING, label INT, proba ARRAY<DOUBLE>, fold INT"
    )
    assert collect_sorted_rows(holdout_gap(scored, "fold = 0", 3)) == [
        ("m", 1.0, 3, 0.75, -0.25)
    ]


def test_colour_cells_are_named_by_their_lower_edges(result):
    bands = [
        ("QSO", 18.25, 18.0625),
        ("STAR", 18.28125, 18.0625),
        ("STAR", 18.25, 18.0),
        ("STAR", None, 18.0),
    ]
    objects = [
        make_sky_object(key, name, g=g, r=18.0, i=i)
        for key, (name, g, i) in enumerate(bands)
    ]
    cells = [
        (0.2, -0.1, "QSO", 1, 0.5),
        (0.2, -0.1, "STAR", 1, 0.5),
        (0.2, 0.0, "STAR", 1, 1.0),
    ]
    assert result(profiling.color_color_density, sky_train=objects) == cells


def test_levels_of_both_tables_are_coded_by_code_point(result):
    train = [
        make_sky_object(key, "STAR", spectral_type=level)
        for key, level in enumerate(["m", "M", None])
    ]
    test = [
        make_sky_object(key, spectral_type=level)
        for key, level in enumerate(["M", "A/F"])
    ]
    levels = [
        level
        for _, *level in result(features.level_union, sky_train=train, sky_test=test)
    ]
    assert levels == [["A/F", 0, 1], ["M", 1, 2], ["m", 2, 1]]
