"""Shared test helpers: reference metric implementations and result comparison against DuckDB."""

import math
import uuid
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from fractions import Fraction
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa

from foldwise.sources.tables import SCHEMAS

MULTIPLIER_GRID = [0.2 + step * (2.8 / 28) for step in range(29)]


def mean_recall(labels, predicted) -> Fraction:
    labels, predicted = np.asarray(labels), np.asarray(predicted)
    recalls = [
        Fraction(int((predicted[labels == k] == k).sum()), int((labels == k).sum()))
        for k in set(labels)
    ]
    return sum(recalls) / len(recalls)


def brute_force_tune(
    labels, proba, grid=MULTIPLIER_GRID
) -> tuple[float, float, list[float]]:
    """Return the raw score, tuned score and class multipliers, rescoring every row for each candidate."""
    proba = np.asarray(proba, float)

    def score(multipliers):
        return mean_recall(labels, (proba * multipliers).argmax(axis=1))

    best = initial = [1.0] * proba.shape[1]
    for k in list(range(proba.shape[1])) * 3:
        best = max(
            [best, *([*best[:k], value, *best[k + 1 :]] for value in grid)], key=score
        )
    return (
        float(score(initial)),
        float(score(best)),
        (np.array(best) / np.mean(best)).tolist(),
    )


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as conn:
        conn.execute("SET TimeZone = 'UTC'")
        for name in SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            if path.exists():
                conn.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(name)
        return conn.sql(sql).to_arrow_table()


def _is_close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-11)
    return a == b


def _sorted_rows(table: pa.Table) -> list[tuple]:
    def sort_key(row):
        non_floats = [repr(value) for value in row if not isinstance(value, float)]
        return non_floats, [
            round(value, 7) for value in row if isinstance(value, float)
        ]

    return sorted(zip(*(column.to_pylist() for column in table.columns)), key=sort_key)


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, ignoring row order and floating-point rounding error."""
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert all(map(_is_close, actual_row, expected_row)), (actual_row, expected_row)


def collect_sorted_rows(df, *columns) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, sorted by those columns."""
    selected_df = df.select(*columns) if columns else df
    return [
        tuple(row)
        for row in selected_df.orderBy(
            *range(1, len(selected_df.columns) + 1)
        ).collect()
    ]


def csv_lines(output_dir) -> tuple[set[str], list[str]]:
    """Return the distinct headers and all data lines of the CSV files in a Spark output directory."""
    files = [
        path.read_text().splitlines() for path in sorted(Path(output_dir).glob("*.csv"))
    ]
    return {lines[0] for lines in files}, [
        line for lines in files for line in lines[1:]
    ]


@contextmanager
def traffic(spark) -> Iterator[Counter]:
    """Collect task metrics for the Spark jobs run inside the ``with`` block.

    The yielded counter is populated only after the block exits, with ``returned`` (task result bytes),
    ``shuffled`` (shuffle write bytes) and ``records`` (shuffle write records).
    """
    sc = spark.sparkContext
    group_id = uuid.uuid4().hex
    metrics = Counter()
    sc.setLocalProperty("spark.jobGroup.id", group_id)
    try:
        yield metrics
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    for stage in {
        stage
        for job in tracker.getJobIdsForGroup(group_id)
        for stage in tracker.getJobInfo(job).stageIds
    }:
        if tracker.getStageInfo(stage):
            attempt = sc._jsc.sc().statusStore().lastStageAttempt(stage)
            metrics.update(
                shuffled=attempt.shuffleWriteBytes(),
                records=attempt.shuffleWriteRecords(),
                returned=attempt.resultSize(),
            )
