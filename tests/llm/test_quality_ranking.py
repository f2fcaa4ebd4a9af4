import zlib

import numpy as np
import pandas as pd
import pytest

from foldwise.llm import queries
from foldwise.llm.quality_ranking import (
    calibrate_at_quantile,
    fit_ranker,
    preferences_from_labels,
    train_classifier,
)
from foldwise.runtime import create_local_df
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    collect_and_check_columns,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows

LABELS_SCHEMA = "doc_id BIGINT, quality INT"


def make_corrupted_prose(seed: int, fraction: float) -> str:
    """Generate text with the given fraction of its words deliberately corrupted."""
    words = generate_text(seed).split(" ")
    return " ".join(
        f"{word}###" if i < fraction * len(words) else word
        for i, word in enumerate(words)
    )


def test_predicts_held_out_labels_without_leakage(spark, sample_dir, tmp_path):
    labels = pd.read_parquet(f"{sample_dir}/labels.parquet")
    scores = (
        queries.quality_scores(spark, sample_dir)
        .toPandas()
        .sort_values("doc_id", ignore_index=True)
    )
    assert (
        scores.held_out
        == [zlib.crc32(str(doc_id).encode()) % 5 == 0 for doc_id in scores.doc_id]
    ).all()
    assert (
        scores.score.between(0, 1).all()
        and (scores.predicted == (scores.score >= 0.3)).all()
    )
    holdout = scores[scores.held_out].merge(labels)
    assert (
        holdout.quality.nunique() == 2
        and (holdout.predicted == holdout.quality).mean() > 0.97
    )

    labels.loc[labels.doc_id.isin(holdout.doc_id), "quality"] ^= 1
    labels.to_parquet(tmp_path / "labels.parquet")
    docs_without_metadata = pd.read_parquet(
        f"{sample_dir}/documents.parquet", columns=["doc_id", "text"]
    )
    docs_without_metadata.to_parquet(tmp_path / "documents.parquet")
    rerun_scores = (
        queries.quality_scores(spark, str(tmp_path))
        .toPandas()
        .sort_values("doc_id", ignore_index=True)
    )
    assert rerun_scores.equals(scores)


def test_ranker_learns_preference_order_and_rejects_bottom_quantile(spark):
    docs = documents(
        spark, [make_corrupted_prose(doc_id, doc_id / 40) for doc_id in range(41)]
    )
    preferences = create_local_df(
        spark,
        [(n, n + 8) for n in range(33)] + [(None, 3), (0, 99)],
        "winner LONG, loser LONG",
    )
    classifier = calibrate_at_quantile(fit_ranker(docs, preferences), docs, 0.25)
    ids, scores, keep_mask = map(
        np.array,
        zip(*collect_sorted_rows(classifier.classify(docs), "doc_id", "score", "kept")),
    )
    assert np.corrcoef(ids, scores.argsort().argsort())[0, 1] < -0.95
    assert (~keep_mask).sum() == 10 and np.sort(scores)[10] == 0.3


def test_preference_pairs_are_capped_and_favor_high_quality_documents(spark):
    labels = spark.range(5000).selectExpr("id AS doc_id", "int(id % 3 > 0) AS quality")
    pairs = collect_sorted_rows(preferences_from_labels(labels, max_pairs=400))
    assert 300 < len(pairs) <= 400 and all(
        winner % 3 and not loser % 3 for winner, loser in pairs
    )
    assert (
        collect_sorted_rows(
            preferences_from_labels(labels.repartition(5), max_pairs=400)
        )
        == pairs
    )


def test_handles_edge_case_rows_and_labels(spark):
    input_rows = [
        (doc_id, make_corrupted_prose(doc_id, doc_id % 2)) for doc_id in range(40)
    ] + EDGE_CASE_ROWS
    labels = [(doc_id, 1 - doc_id % 2) for doc_id in range(30)] + [
        (None, 1),
        (31, None),
        (33, 7),
        (-5, 1),
        (0, 1),
    ]
    docs = with_conflicting_columns(documents(spark, input_rows), "score", "kept")
    classifier = train_classifier(
        docs, with_conflicting_columns(create_local_df(spark, labels, LABELS_SCHEMA))
    )
    rows = collect_and_check_columns(classifier.classify(docs))
    assert len(rows) == len(input_rows) and len(
        {(row.text, row.score) for row in rows}
    ) == len({row.text for row in rows})
    assert all(
        row.kept == (row.doc_id % 2 == 0) for row in rows if row.doc_id in range(40)
    )
    assert {row.score for row in rows if not (row.text or "").strip()} == {0}
    assert {row.kept for row in classifier.filter(docs).collect()} == {"kept"}


@pytest.mark.parametrize(
    "texts",
    [[], [generate_text(1), generate_text(2), None]],
    ids=["no documents", "no labels"],
)
def test_keeps_all_nonempty_documents_without_training_data(spark, texts):
    docs = documents(spark, texts)
    classifier = train_classifier(docs, create_local_df(spark, [], LABELS_SCHEMA))
    assert collect_sorted_rows(classifier.classify(docs), "doc_id", "kept") == [
        (n, bool(text)) for n, text in enumerate(texts)
    ]
