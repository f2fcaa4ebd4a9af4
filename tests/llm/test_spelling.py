import re
from collections import Counter
from itertools import permutations
from random import Random

import pytest

from foldwise.llm import spelling
from foldwise.llm.spelling import group_spellings, extract_words
from foldwise.runtime import checkpoint, create_local_df
from tests.llm.corpus import EDGE_CASE_ROWS, documents, with_conflicting_columns
from tests.support import collect_sorted_rows


def one_edit_apart(a: str, b: str) -> bool:
    shorter, longer = sorted((a, b), key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(longer) == len(shorter) + 1 and any(
        longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer))
    )


def brute_force_corrections(
    counts: dict[str, int], min_length: int = 6, min_count: int = 5
) -> list[tuple]:
    counts = {
        word: n
        for word, n in counts.items()
        if len(word) >= min_length and n >= min_count
    }
    neighbors = {
        word: [other for other in counts if one_edit_apart(word, other)]
        for word in counts
    }
    best_neighbor = {
        word: min(others, key=lambda other: (-counts[other], other))
        for word, others in neighbors.items()
        if others
    }
    corrections = {
        word: candidate
        for word, candidate in best_neighbor.items()
        if counts[candidate] >= 5 * counts[word]
    }

    def find_root(word: str) -> str:
        return find_root(corrections[word]) if word in corrections else word

    return sorted(
        (
            w,
            corrections.get(w),
            find_root(w),
            n,
            len(neighbors[w]),
            counts.get(corrections.get(w)),
        )
        for w, n in counts.items()
    )


def make_words_df(spark, counts: dict):
    return create_local_df(spark, counts.items(), "w STRING, n INT").selectExpr(
        "explode(array_repeat(w, n)) AS word"
    )


@pytest.mark.parametrize(("product_words", "tile_words"), [(400, 1024), (30, 25)])
def test_groups_match_brute_force_across_tile_sizes(
    scattered, monkeypatch, product_words, tile_words
):
    monkeypatch.setattr(spelling, "PRODUCT_WORDS", product_words)
    monkeypatch.setattr(spelling, "TILE_WORDS", tile_words)
    checkpointed_jdfs, rng = [], Random(4)
    monkeypatch.setattr(
        spelling,
        "checkpoint",
        lambda df: checkpointed_jdfs.append(df._jdf) or checkpoint(df),
    )
    # The letters a, m and y share a class, and anagrams share a blocking key, producing a skewed block.
    random_words = (
        "".join(rng.choices("amyb￮\U0001f600", k=rng.randint(1, 5))) for _ in range(500)
    )
    counts = {
        word: rng.choice([1, 1, 2, 5, 10, 50])
        for word in [*random_words, *map("".join, permutations("amybc"))]
    }
    result = group_spellings(
        make_words_df(scattered, counts), min_length=1, min_count=1
    )
    assert collect_sorted_rows(result) == brute_force_corrections(counts, 1, 1)
    assert not any(
        re.search(
            "Cartesian|NestedLoop", jdf.queryExecution().executedPlan().toString()
        )
        for jdf in checkpointed_jdfs
    )


def test_handles_correction_chains_ties_and_very_long_words(spark):
    chain = {"spelling"[: 8 - n] + "_" * n: 5 ** (n + 1) for n in range(7)}
    ties = {
        "colour": 5,
        "colors": 25,
        "colou": 99,
        "dolour": 25,
        "colours": 25,
        "cxlour": 4,
        "kolors": 6,
    }
    long_words = {"ab" * 3000: 25, "ab" * 1500 + "b" + "ab" * 1499: 5, "ba" * 3000: 5}
    result = group_spellings(
        make_words_df(spark, chain | ties | long_words | {None: 9, "": 9})
    )
    assert collect_sorted_rows(result) == brute_force_corrections(
        chain | ties | long_words
    )
    assert collect_sorted_rows(
        result.filter("word IN ('colour', 'spelling')"), "form", "root"
    ) == [
        ("colours", "colours"),
        ("spellin_", "sp______"),
    ]


def test_handles_edge_case_rows_conflicting_columns_and_empty_input(spark):
    input_rows = [
        *EDGE_CASE_ROWS,
        *[(1, "RÉSUMÉS, RéSUMéS2résumés\nrésumé × a×b÷cdef")] * 5,
        (2, "Résumés " * 15),
    ]
    tokens = (
        token
        for _, text in input_rows
        for token in re.findall("[A-Za-zÀ-ÿ]+", text or "")
    )
    counts = Counter(token.encode().lower().decode() for token in tokens)
    docs = with_conflicting_columns(documents(spark, input_rows), "word", "run", "n")
    rows = collect_sorted_rows(group_spellings(extract_words(docs)))
    assert (
        rows == brute_force_corrections(counts)
        and ("résumé", "résumés", "résumés", 5, 1, 25) in rows
    )
    assert group_spellings(extract_words(docs.filter("false"))).count() == 0
