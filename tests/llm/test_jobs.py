"""Check job results against reference SQL and verify their physical plans."""

import re

import duckdb
import pandas as pd
import pytest

from foldwise.llm import queries, queries_sql
from tests.support import assert_same_table
from tests.test_physical_plans import get_physical_plan


@pytest.mark.parametrize("job", [queries.rule_verdicts, queries.deduplicated_lines])
def test_job_matches_reference_sql(spark, sample_dir, job):
    with duckdb.connect() as conn:
        conn.read_parquet(f"{sample_dir}/documents.parquet").create_view("documents")
        expected = conn.sql(getattr(queries_sql, job.__name__.upper())).to_arrow_table()
    assert_same_table(job(spark, sample_dir).toArrow(), expected)


def test_rule_verdicts_match_labels_for_documents_passing_base_rules(spark, sample_dir):
    verdicts = (
        queries.rule_verdicts(spark, sample_dir)
        .toPandas()
        .merge(pd.read_parquet(f"{sample_dir}/labels.parquet"))
    )
    base_passed = verdicts[~verdicts.base_failed]
    assert (base_passed.kept == base_passed.quality).mean() > 0.99 and not verdicts[
        verdicts.base_failed
    ].kept.any()


@pytest.mark.parametrize(
    "job", [queries.personal_data, queries.rule_verdicts, queries.deduplicated_lines]
)
def test_native_sql_jobs_avoid_python_udfs_and_cross_joins(
    spark, tiny_dir, capsys, job
):
    assert not re.search(
        "EvalPython|InArrow|InPandas|Cartesian|NestedLoop",
        get_physical_plan(job(spark, tiny_dir), capsys),
    )


SCAN_JOBS = [queries.license_matches, queries.token_digests, queries.secret_spans]


@pytest.mark.parametrize("job", [*SCAN_JOBS, queries.benchmark_overlap])
def test_scan_jobs_prune_columns_and_run_one_udf_without_shuffle(
    spark, tiny_dir, capsys, job
):
    plan = get_physical_plan(job(spark, tiny_dir), capsys)
    assert (
        "Exchange" not in plan
        and "ReadSchema: struct<doc_id:bigint,text:string>" in plan
    )
    assert (
        len(re.findall(r"\(\d+\) ArrowEvalPython", plan)) == 1
        and "pythonUDF1" not in plan
    )


@pytest.mark.parametrize(
    "job", [*SCAN_JOBS, queries.personal_data, queries.rule_verdicts]
)
def test_jobs_tolerate_invalid_utf8(spark, tmp_path, job):
    # The text deliberately contains invalid UTF-8, and the email address is fake.
    text_expr = (
        "concat(id, ' ab', string(X'FFE282'), 'cd ef ann@example.org ', string(X'F0'))"
    )
    spark.range(3).selectExpr("id AS doc_id", f"{text_expr} AS text").write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert len(job(spark, str(tmp_path)).collect()) == 3
