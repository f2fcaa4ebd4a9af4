import re
from itertools import accumulate

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from foldwise.llm.frames import prefix_scan
from foldwise.llm.text import InvertedIndex, Words, slice_by_cost
from foldwise.runtime import create_local_df


@given(st.lists(st.text("aAbé1 .\n\U0001f600", max_size=12), max_size=5))
def test_tokenizes_alphanumeric_words_without_hash_collisions(texts):
    words = Words.of(texts)
    expected = [
        (text_idx, *m.span())
        for text_idx, text in enumerate(texts)
        for m in re.finditer(r"\w+", text)
    ]
    assert list(zip(words.owner, words.starts, words.ends)) == expected
    tokens = [texts[text_idx][start:end].lower() for text_idx, start, end in expected]
    assert len(set(tokens)) == len(set(words.ids)) == len(set(zip(tokens, words.ids)))
    positions, hashes = words.grams(2)
    assert positions.tolist() == [
        i for i in range(len(expected) - 1) if expected[i][0] == expected[i + 1][0]
    ]
    assert len(set(hashes)) == len({tuple(tokens[i : i + 2]) for i in positions})


@given(*[st.lists(st.sampled_from([0, 1, 2, 2**63, 2**64 - 1]), max_size=8)] * 2)
def test_inverted_index_lookup_matches_equi_join(indexed, probes):
    index = InvertedIndex(np.arange(len(indexed)), np.array(indexed, np.uint64))
    matches = [
        (i, j)
        for i, probe in enumerate(probes)
        for j, value in enumerate(indexed)
        if probe == value
    ]
    assert list(zip(*index.join(np.array(probes, np.uint64)))) == matches
    assert index.hits(np.array(probes, np.uint64)).tolist() == sorted(
        {i for i, _ in matches}
    )


@given(st.lists(st.integers(0, 30)))
def test_slice_by_cost_covers_input_with_bounded_batches(costs):
    batches = [
        costs[batch_slice] for batch_slice in slice_by_cost(np.array(costs, int), 10)
    ]
    assert sum(batches, []) == costs and all(sum(batch[1:]) < 10 for batch in batches)


def test_prefix_scan_computes_cumulative_sum_and_max_for_any_length(spark):
    arrays = [
        np.random.default_rng(n).integers(0, 1000, n).tolist()
        for n in (0, 1, 19, 20, 21, 44, 5000)
    ]
    df = create_local_df(spark, zip(arrays), "xs ARRAY<INT>")
    for xs, totals, maxima in df.selectExpr(
        "xs", prefix_scan("xs"), prefix_scan("xs", "greatest({}, {})")
    ).collect():
        assert totals == list(accumulate(xs, initial=0)) and maxima == list(
            accumulate(xs, max, initial=0)
        )
