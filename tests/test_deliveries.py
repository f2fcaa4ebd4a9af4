"""Tests for header-based ingestion of delivered CSV files and batch inference with a saved model."""

import numpy as np
import pytest

from foldwise import sky
from foldwise.queries import storage_sql, training
from tests.support import csv_lines, mean_recall, run_sql

HEADER = ",".join(["id", *sky.MEASUREMENTS, *sky.CATEGORICALS])
MEASUREMENT_VALUES = "1,2,3,4,5,6,7,8"


def test_reloaded_model_predicts_labels_for_unseen_delivery(
    spark, sample_dir, workspace
):
    result_pdf = training.label_delivery_with_saved_model(
        spark, sample_dir, workspace.folder
    ).toPandas()
    assert sorted(result_pdf.id) == sorted(
        run_sql(storage_sql.INGEST_CATALOG_CSV, sample_dir)["id"].to_pylist()
    )
    proba, multipliers = (
        result_pdf.filter(regex=f"^{prefix}_").to_numpy() for prefix in "pm"
    )
    assert (
        np.allclose(proba.sum(axis=1), 1)
        and not result_pdf.duplicated(["split", "piece", "line_no"]).any()
    )
    assert (
        result_pdf.predicted
        == np.array(sky.CLASSES)[(proba * multipliers).argmax(axis=1)]
    ).all()
    labelled_pdf = result_pdf[result_pdf.split == "train"]
    report = workspace.read_report("delivery")
    assert report["delivered_ba"] == pytest.approx(
        mean_recall(labelled_pdf["class"], labelled_pdf.predicted)
    )
    assert min(report["delivered_ba"], report["tuned_oof_ba"]) > 0.92
    assert len(csv_lines(workspace.path("submissions", "delivery"))[1]) == len(
        result_pdf
    ) - len(labelled_pdf)
