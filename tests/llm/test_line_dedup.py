from random import Random

import pytest

from foldwise.llm.line_dedup import remove_repeated_windows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    collect_and_check_columns,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows


def reference_dedup(texts: list[str], width: int) -> list[str]:
    seen, results = set(), []
    for text in texts:
        lines, removed_indices = text.split("\n"), set()
        nonblank_indices = [i for i, line in enumerate(lines) if line.strip()]
        for start in range(len(nonblank_indices) - width + 1):
            window = tuple(
                lines[i].strip() for i in nonblank_indices[start : start + width]
            )
            if window in seen:
                removed_indices.update(
                    range(
                        nonblank_indices[start], nonblank_indices[start + width - 1] + 1
                    )
                )
            seen.add(window)
        results.append(
            "\n".join(line for i, line in enumerate(lines) if i not in removed_indices)
        )
    return results


@pytest.mark.parametrize("width", [1, 3])
def test_dedup_matches_sequential_reference(scattered, width):
    rng = Random(2)
    lines = [*"abcdefg", "ab", " a", "b\r", "", " "]
    texts = ["\n".join(rng.choices(lines, k=rng.randrange(25))) for _ in range(120)]
    result = remove_repeated_windows(documents(scattered, texts), width)
    assert collect_sorted_rows(result, "doc_id", "text") == list(
        enumerate(reference_dedup(texts, width))
    )


def test_merges_removed_lines_into_ranges(spark):
    texts = [
        "a\nb\nc\nd",
        "x\ny\nz",
        "new\na\nb\n\nc\nd\nx\ny\nz\nkept\na\nb\nc",
        "a\nb\nother",
        "ab\nc\nd",
    ]
    rows = collect_sorted_rows(remove_repeated_windows(documents(spark, texts)))
    assert rows[2] == (2, "new\nkept", [(1, 9), (10, 13)], 11)
    assert [row for row in rows if row[0] != 2] == [
        (n, texts[n], [], 0) for n in (0, 1, 3, 4)
    ]


def test_keeps_only_first_occurrence_of_heavily_duplicated_passage(scattered):
    docs = scattered.range(9000).selectExpr(
        "id AS doc_id", "concat(id, IF(id % 3 = 1, '\\nx\\ny\\nz', '')) AS text"
    )
    assert collect_sorted_rows(
        remove_repeated_windows(docs).filter("text != string(doc_id)"), "text"
    ) == [("1\nx\ny\nz",)]


def test_handles_edge_case_rows(scattered):
    input_rows = [
        *EDGE_CASE_ROWS,
        (5, generate_text(901)),
        (6, generate_text(902)),
        (6, generate_text(902)),
        (7, "same\n" * 50_000),
    ]
    docs = with_conflicting_columns(
        documents(scattered, input_rows), "removed_lines", "n_removed_lines"
    )
    rows = [
        (row.doc_id, row.text)
        for row in collect_and_check_columns(remove_repeated_windows(docs))
    ]
    expected_changes = {
        (None, generate_text(901)): (None, ""),
        input_rows[-2]: (6, ""),
        input_rows[-1]: (7, "same\n"),
    }
    assert sorted(rows, key=str) == sorted(
        (expected_changes.get(row, row) for row in input_rows), key=str
    )
    assert remove_repeated_windows(documents(scattered, [])).count() == 0
