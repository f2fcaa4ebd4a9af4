"""Tests that jobs succeed on empty tables and on tables with too few rows to populate every fold."""

import pytest
from foldwise.queries import training
from foldwise.sources.tables import Tables
from tests.odd_tables import make_edge_case_tables, write_tables


@pytest.fixture(
    scope="module", params=[(0, 25), (1, 0)], ids=["no labelled rows", "a single row"]
)
def sparse_dir(request, spark, tmp_path_factory):
    n_train, n_test = request.param
    return write_tables(
        tmp_path_factory.mktemp("sparse"),
        make_edge_case_tables(n_train=n_train, n_test=n_test),
    )


def test_learner_falls_back_to_class_priors(spark, sparse_dir):
    rows = training.train_boosted_member(spark, sparse_dir).collect()
    assert rows and all(
        row.p_galaxy + row.p_qso + row.p_star == pytest.approx(1) for row in rows
    )


def test_model_selection_and_loss_curve_handle_insufficient_training_data(
    spark, sparse_dir
):
    assert training.boosting_loss_curve(spark, sparse_dir).isEmpty()
    assert training.cross_validated_settings(spark, sparse_dir).isEmpty()
    assert (
        training.auto_select_member(spark, sparse_dir).count()
        == Tables(spark, sparse_dir).dataset().both().count()
    )
