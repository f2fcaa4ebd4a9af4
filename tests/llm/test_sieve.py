"""The Bloom prefilter may change which rows are shuffled, but must never change results."""

from collections import Counter

import pytest

from foldwise.llm import sieve, simhash
from foldwise.llm.frames import row_key
from foldwise.llm.line_dedup import remove_repeated_windows
from foldwise.llm.sieve import sift
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    collect_and_check_columns,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows
from tests.test_physical_plans import get_physical_plan, extract_shuffle_keys


def select_row_keys(docs):
    return docs.selectExpr(f"{row_key()} AS key")


def test_sift_matches_all_keys_with_few_false_positives_and_no_text_shuffle(
    scattered, capsys
):
    docs = scattered.range(20_000).selectExpr("id AS doc_id", "string(id % 7) AS text")
    candidates, unmatched = sift(docs, select_row_keys(docs.filter("doc_id % 10 = 0")))
    candidate_ids, unmatched_ids = (
        {row.doc_id for row in df.collect()} for df in (candidates, unmatched)
    )
    assert (
        candidate_ids >= set(range(0, 20_000, 10))
        and len(candidate_ids) < 2000 + 0.01 * 18_000
    )
    assert unmatched_ids == set(range(20_000)) - candidate_ids
    assert set(extract_shuffle_keys(get_physical_plan(unmatched, capsys))) == {"word"}


@pytest.mark.parametrize(
    "listed", [[], EDGE_CASE_ROWS[::2], EDGE_CASE_ROWS], ids=["none", "some", "all"]
)
def test_sift_emits_each_edge_case_row_exactly_once(spark, listed):
    splits = sift(
        with_conflicting_columns(
            documents(spark, EDGE_CASE_ROWS), "hash", "word", "bits"
        ),
        select_row_keys(documents(spark, listed)),
    )
    candidates, unmatched = (
        Counter((row.doc_id, row.text) for row in collect_and_check_columns(df))
        for df in splits
    )
    assert candidates + unmatched == Counter(
        EDGE_CASE_ROWS
    ) and not unmatched.keys() & set(listed)


@pytest.mark.parametrize("most_keys", [32, 1], ids=["crowded filter", "too many keys"])
def test_false_positive_rows_are_unchanged(scattered, monkeypatch, most_keys):
    monkeypatch.setattr(sieve, "MAX_WORDS", 1)
    monkeypatch.setattr(sieve, "MAX_KEYS_PER_WORD", most_keys)
    originals = [(n, generate_text(n)) for n in range(60)]
    docs = documents(
        scattered, [*originals, *((60 + n, generate_text(n)) for n in range(30))]
    )
    assert sift(docs, select_row_keys(docs.filter("doc_id >= 60")))[0].count() > 40
    assert collect_sorted_rows(simhash.drop_near_duplicates(docs)) == originals
    assert collect_sorted_rows(remove_repeated_windows(docs), "doc_id", "text") == [
        *originals,
        *((n, "") for n in range(60, 90)),
    ]


def test_unchanged_documents_bypass_shuffle_in_line_and_simhash_dedup(
    spark, monkeypatch
):
    candidate_counts = []

    def sift_spy(docs, keys):
        splits = sift(docs, keys)
        candidate_counts.append(splits[0].count())
        return splits

    for module in (sieve, simhash):
        monkeypatch.setattr(module, "sift", sift_spy)
    docs = documents(spark, [generate_text(n % 190) for n in range(200)])
    assert (
        remove_repeated_windows(docs).count(),
        simhash.drop_near_duplicates(docs).count(),
    ) == (200, 190)
    assert len(candidate_counts) == 2 and all(10 <= n <= 15 for n in candidate_counts)
