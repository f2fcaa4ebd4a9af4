"""Check that every job with a SQL equivalent returns the same result as its reference query."""

from importlib import import_module

import pytest

from tests.odd_tables import make_edge_case_tables, write_tables
from tests.support import assert_same_table, run_sql


def _jobs_with_sql():
    for topic in (
        "profiling",
        "features",
        "storage",
        "evaluation",
        "ensembles",
        "training",
        "streams",
    ):
        job_module, sql_module = (
            import_module(f"foldwise.queries.{name}")
            for name in (topic, f"{topic}_sql")
        )
        for name, job in vars(job_module).items():
            if callable(job) and hasattr(sql_module, name.upper()):
                yield pytest.param(job, getattr(sql_module, name.upper()), id=name)


JOBS = list(_jobs_with_sql())


@pytest.fixture(scope="module")
def odd_dir(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("odd"), make_edge_case_tables())


@pytest.mark.parametrize(("job", "sql"), JOBS)
def test_matches_sql_on_sample_tables(spark, sample_dir, job, sql):
    assert_same_table(job(spark, sample_dir).toArrow(), run_sql(sql, sample_dir))


@pytest.mark.parametrize(("job", "sql"), JOBS)
def test_matches_sql_on_edge_cases_with_many_partitions(scattered, odd_dir, job, sql):
    assert_same_table(job(scattered, odd_dir).toArrow(), run_sql(sql, odd_dir))
