"""Tests for jobs on a non-astronomy dataset: binary classification with integer features and no categoricals."""

from dataclasses import replace

import pytest

from foldwise.dataset import Dataset, DatasetSpec
from foldwise.plans.submission import submit_blend

SPEC = DatasetSpec(classes=("churned", "stayed"), numeric=("age", "value"))


@pytest.fixture
def customers(spark) -> Dataset:
    df = spark.range(0, 1500, 1, 2).selectExpr(
        "id", "pmod(hash(id), 60) AS age", "pmod(xxhash64(id), 500) AS value"
    )
    labelled_df = df.selectExpr(
        "*", "IF(5 * age + value < 250, 'churned', 'stayed') AS class"
    )
    return Dataset(labelled_df.filter("id < 1200"), df.filter("id >= 1200"), SPEC)


def test_rejects_invalid_dataset_specs():
    with pytest.raises(ValueError, match="two or more classes"):
        DatasetSpec(classes=("same", "same"), numeric=("x",))
    with pytest.raises(ValueError, match="fold, label"):
        DatasetSpec(classes=("a", "b"), numeric=("Label", "fold"))
