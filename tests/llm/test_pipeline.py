import hashlib
import re

import pandas as pd
import pytest

import corpus_pipeline
from foldwise.runtime import create_local_df
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.test_physical_plans import get_physical_plan


def write_tables(spark, data_dir, doc_rows, labels, benchmark_items) -> str:
    docs = with_conflicting_columns(
        documents(spark, doc_rows),
        "score",
        "kept",
        "removed_lines",
        "matches",
        "ids",
        "trip",
    )
    docs.selectExpr("*", "bigint(length(text)) AS n_chars").write.parquet(
        f"{data_dir}/documents.parquet"
    )
    create_local_df(spark, labels, "doc_id BIGINT, quality INT").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    create_local_df(
        spark, enumerate(benchmark_items), "item_id BIGINT, text STRING"
    ).write.parquet(f"{data_dir}/benchmark.parquet")
    return str(data_dir)


def read(path) -> pd.DataFrame:
    """Read a Parquet table, preserving its types and filling null doc_id values with 99."""
    return pd.read_parquet(path, dtype_backend="pyarrow").fillna({"doc_id": 99})


def test_each_stage_removes_only_expected_documents(spark, tmp_path):
    clean = [(n, generate_text(n)) for n in range(20)]
    # These texts are corrupted on purpose.
    low_quality = [
        (n, generate_text(n).upper().replace(" ", "!! ")) for n in range(20, 30)
    ]
    long_line = generate_text(40, 3000, 3000)
    benchmark_item = generate_text(41, 30)
    duplicates = [
        (30, generate_text(1)),
        (31, f"{generate_text(31)}\n{generate_text(2)}"),
        (32, long_line),
        (33, f"{long_line} More."),
    ]
    input_rows = [
        *clean,
        *low_quality,
        *duplicates,
        (34, f"{generate_text(34)} {benchmark_item}"),
        *EDGE_CASE_ROWS[:-1],
    ]
    labels = [(n, int(n < 20)) for n in range(10, 30)] + [(32, 1), (-1, 1)]
    data_dir = write_tables(spark, tmp_path, input_rows, labels, [benchmark_item])
    tokens = corpus_pipeline.run(spark, data_dir, str(tmp_path / "out")).toPandas()

    before, removed_by_stage = read(tmp_path / "documents.parquet"), []
    for name, _ in corpus_pipeline.STAGES[:-1]:
        after = read(tmp_path / "out" / name)
        assert after.dtypes.equals(before.dtypes) and all(
            (after[column] == column).all() for column in CONFLICTING_COLUMNS
        )
        count_diff = before.doc_id.value_counts().sub(
            after.doc_id.value_counts(), fill_value=0
        )
        before, removed_by_stage = after, [
            *removed_by_stage,
            sorted(count_diff[count_diff > 0].index),
        ]
    assert removed_by_stage == [[-5, -4, -3, *range(20, 30), 99], [30], [-2, 33], [34]]
    assert (
        before.set_index("doc_id").text[31] == generate_text(31)
        and (before.n_chars == before.text.str.len()).all()
    )
    assert sorted(tokens.decoded_sha256) == sorted(
        hashlib.sha256(text.encode()).hexdigest() for text in before.text
    )
    assert (tokens.n_tokens == tokens.ids.map(len)).all()


@pytest.mark.parametrize(
    ("stage", "n_kept"), list(zip(corpus_pipeline.STAGES[1:], [10, 6, 9, 10]))
)
def test_downstream_stages_handle_edge_case_rows_in_isolation(
    spark, tmp_path, stage, n_kept
):
    """The four texts without words form one near-duplicate cluster, and the duplicated row forms another."""
    data_dir = write_tables(
        spark, tmp_path, EDGE_CASE_ROWS, [], [generate_text(903, 30), None, ""]
    )
    assert (
        stage[1](spark, spark.read.parquet(f"{data_dir}/documents.parquet"), data_dir)
        .toArrow()
        .num_rows
        == n_kept
    )


def test_handles_empty_tables(spark, tmp_path):
    result = corpus_pipeline.run(spark, write_tables(spark, tmp_path, [], [], []))
    assert (
        result.columns == ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256", "ids"]
        and result.count() == 0
    )


def test_encoding_and_decoding_share_one_python_worker(spark, tmp_path, capsys):
    plan = get_physical_plan(
        corpus_pipeline.encode_tokens(
            spark, documents(spark, [generate_text(1)]), str(tmp_path)
        ),
        capsys,
    )
    assert (
        len(re.findall(r"\(\d+\) ArrowEvalPython", plan)) == 1
        and "pythonUDF1" not in plan
    )
