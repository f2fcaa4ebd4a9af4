import re
from random import Random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from foldwise.llm import queries
from foldwise.llm.license_templates import TEMPLATES, Template
from foldwise.llm.licenses import align, find_licenses, winnow
from foldwise.llm.text import Words
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    collect_and_check_columns,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows

TEMPLATE_TEXTS = {
    (template.license, template.form): template.text for template in TEMPLATES
}


def scan(spark, texts, **options) -> list[list]:
    return [
        matches
        for _, matches in collect_sorted_rows(
            find_licenses(documents(spark, texts), **options), "doc_id", "licenses"
        )
    ]


@given(st.lists(st.integers(0, 5), min_size=4), st.integers(1, 4))
def test_winnow_selects_rightmost_minimum_hash_per_window(hashes, window_size):
    windows = [
        range(start, start + window_size)
        for start in range(len(hashes) - window_size + 1)
    ]
    assert set(winnow(np.array(hashes), window_size)) == {
        min(indices, key=lambda i: (hashes[i], -i)) for indices in windows
    }


@given(
    st.text("abc", min_size=1, max_size=8),
    st.text("abcd", min_size=1),
    st.integers(-3, 6),
    st.integers(0, 4),
)
def test_banded_alignment_score_matches_reference_dp(template, text, origin, band):
    dp = {}
    for i, letter in enumerate(template):
        for j in range(origin + i - band, origin + i + band + 1):
            diagonal = max(dp.get((i - 1, j - 1), 0), 0) + (
                2 if 0 <= j < len(text) and text[j] == letter else -1
            )
            dp[i, j] = max(
                diagonal, dp.get((i - 1, j), 0) - 1, dp.get((i, j - 1), 0) - 1
            )
    words = Words.of(["a b c", " ".join(text), "c b a"])
    ((score, *_),) = align(
        Words.of([" ".join(template)]).ids,
        words,
        np.array([1]),
        np.array([origin + 3]),
        band,
    )
    assert score == max(0, *dp.values())


def test_each_template_matches_only_itself_with_full_coverage(spark):
    texts = [
        f"\U0001f600 {generate_text(n)} {template.text}\n{generate_text(-n, 20)}"
        for n, template in enumerate(TEMPLATES, 1)
    ]
    for template, text, (match,) in zip(TEMPLATES, texts, scan(spark, texts)):
        assert (match.license, match.form, match.coverage) == (
            template.license,
            template.form,
            1,
        )
        assert text[match.start : match.end] == template.text.rstrip("./")


def test_matching_of_edited_truncated_and_repeated_licenses(spark):
    words = re.findall(r"\w+", TEMPLATE_TEXTS["MIT", "text"])
    edited = [
        *words[:30],
        "by",
        "the",
        "Example",
        "Guild",
        *words[30:70],
        "changed",
        *words[71:100],
        *words[106:],
    ]
    commented = "\n# ".join(edited).upper()
    (match,), truncated, unsupported, reworded, repeated = scan(
        spark,
        [
            commented,
            " ".join(words[:60]),
            "Released under the Zlib License. Licensed under the Apache License, Version 1.1.",
            "This program is distributed under the GNU General Public License version 2",
            "All rights reserved. All rights reserved.",
        ],
    )
    assert (match.license, match.n_matched, match.start, match.end) == (
        "MIT",
        len(words) - 7,
        0,
        len(commented),
    )
    assert truncated == unsupported == [] and [m.license for m in reworded] == [
        "GPL-2.0"
    ]
    assert [(m.start, m.end) for m in repeated] == [(0, 19), (21, 40)]


def test_identifies_full_licenses_with_ten_percent_of_words_edited(spark):
    rng = Random(0)
    full_templates = [
        template
        for template in TEMPLATES
        if template.form == "text" and not template.key
    ]

    def perturb_word(word: str) -> str:
        return rng.choice(["", "other", f"{word} more"]) if rng.random() < 0.1 else word

    results = scan(
        spark,
        [
            " ".join(map(perturb_word, template.text.split()))
            for template in full_templates
        ],
    )
    assert [
        [match.license for match in matches if match.form == "text"]
        for matches in results
    ] == [[template.license] for template in full_templates]


def test_license_title_requires_grant_phrase(spark):
    title = "the GNU Affero General Public License, version 3"
    texts = [
        f"We never use {title}.",
        "I dislike the MIT License.",
        f"Offered under the terms of {title}.",
    ]
    assert [[match.license for match in matches] for matches in scan(spark, texts)] == [
        [],
        [],
        ["AGPL-3.0"],
    ]


def test_finds_thousands_of_notices_in_one_document(spark):
    (matches,) = scan(spark, ["All rights reserved. " * 2500])
    assert [match.start for match in matches] == list(range(0, 21 * 2500, 21))


def test_custom_templates_match_and_require_minimum_length(spark):
    custom_templates = [Template("House", "notice", "for members of the guild only")]
    assert [
        len(matches)
        for matches in scan(
            spark,
            ["For Members of the Guild ONLY!", generate_text(1)],
            templates=custom_templates,
        )
    ] == [1, 0]
    with pytest.raises(ValueError, match="3 words"):
        scan(spark, [], templates=[Template("Short", "notice", "two words")])


def test_handles_edge_case_rows(spark):
    input_rows = [
        (doc_id, text and f"{text}\nAll rights reserved")
        for doc_id, text in EDGE_CASE_ROWS
    ]
    rows = collect_and_check_columns(
        find_licenses(
            with_conflicting_columns(documents(spark, input_rows), "licenses")
        )
    )
    assert len(rows) == len(input_rows) and scan(spark, []) == []
    assert all(
        [match.end for match in row.licenses] == ([len(row.text)] if row.text else [])
        for row in rows
    )


def test_job_reports_exactly_the_sample_documents_with_license_text(spark, sample_dir):
    docs = queries.read_table(spark, sample_dir, "documents")
    matched_ids = (
        queries.license_matches(spark, sample_dir)
        .filter("license IS NOT NULL")
        .select("doc_id")
        .distinct()
    )
    assert collect_sorted_rows(matched_ids) == collect_sorted_rows(
        docs.filter("text RLIKE '(?i)licensed|MIT License|rights reserved'"), "doc_id"
    )
