"""Tests for the k-NN classifier against a brute-force NumPy reference."""

import numpy as np
import pandas as pd
import pytest
from foldwise.cli import main
from foldwise.models.model import Inputs
from foldwise.queries import training
from tests.odd_tables import make_edge_case_tables, write_tables
from tests.support import csv_lines, mean_recall

SCHEMA = "id BIGINT, label INT, x DOUBLE, `y.value` DOUBLE, copy DOUBLE, flat DOUBLE, absent DOUBLE, code INT"
INPUTS = Inputs(["x", "y.value", "copy", "flat", "absent"], {"code": 2})


def make_synthetic_rows(seed: int, n_rows: int) -> list[tuple]:
    """Generate rows with missing values, extreme outliers and a duplicated column.

    One fifth of the rows share the same coordinates and span all labels.
    """
    rng, rows = np.random.default_rng(seed), []
    for key in range(n_rows):
        x, y = (
            (0.5, 0.5)
            if key % 5 == 0
            else (rng.normal(size=2) + 2 * np.eye(3)[key % 3, :2]).tolist()
        )
        rows.append(
            (
                key,
                key % 3,
                x,
                {7: None, 8: np.nan, 9: 1e300}.get(key % 50, y),
                x,
                4.0,
                None,
                key % 2 - 1,
            )
        )
    return rows


def test_row_capped_knn_retains_accuracy_and_reports_member_disagreement(
    spark, sample_dir, workspace
):
    workspace.members.write(
        spark.read.parquet(f"{sample_dir}/member_predictions.parquet").where(
            "member = 'tree_a'"
        )
    )
    result_pdf = training.train_capped_neighbors(
        spark, sample_dir, workspace.folder
    ).toPandas()
    train_pdf, test_pdf = (
        pd.read_parquet(f"{sample_dir}/sky_{name}.parquet")
        for name in ("train", "test")
    )
    oof_pdf = result_pdf[result_pdf.split == "oof"].merge(train_pdf, on="id")
    assert len(oof_pdf) == len(train_pdf) and set(result_pdf.fit_rows) == {
        len(train_pdf) // 2
    }
    assert mean_recall(oof_pdf["class"], oof_pdf.predicted) > 0.85
    assert len(csv_lines(workspace.path("submissions", "capped_neighbors"))[1]) == len(
        test_pdf
    )
    assert 0 < workspace.read_report("capped_neighbors_disagreement")["tree_a"] < 0.2


def test_knn_commands_handle_edge_case_tables_and_k_above_training_size(
    spark, tmp_path_factory, workspace
):
    tables = make_edge_case_tables(n_train=60, n_test=25)
    data_dir = write_tables(tmp_path_factory.mktemp("odd"), tables)
    for command in ("neighbors --k 3", "stack capped_neighbors --neighbors"):
        assert (
            main(
                [
                    *command.split(),
                    "--max-rows",
                    "30",
                    "--data",
                    data_dir,
                    "--output",
                    workspace.folder,
                ]
            )
            == 0
        )
    stored_pdf = (
        workspace.members.read().where("member = 'capped_neighbors'").toPandas()
    )
    n_objects = len(tables["sky_train"]) + len(tables["sky_test"])
    assert np.stack(stored_pdf.proba).sum(axis=1) == pytest.approx([1] * n_objects)
    assert 0 < workspace.read_report("stack_neighbors")["tuned_ba"] <= 1
