import hashlib
import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from foldwise.llm import queries
from foldwise.llm.bpe import compile_tokenizer, frequent_words
from foldwise.llm.transducer import N_SYMBOLS, Transducer
from foldwise.llm.vocabulary import Vocabulary
from foldwise.runtime import create_local_df
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    collect_and_check_columns,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows

TEXT_FRAGMENTS = [
    *" \n\t\r\xa0\x1c'sStd1½!é中\U0001f600́",
    "  ",
    "'re",
    "'ll",
    "the",
    "<|endoftext|>",
    "<|",
    "aaa",
]
TEXTS = st.lists(
    st.lists(st.sampled_from(TEXT_FRAGMENTS) | st.text(max_size=2), max_size=12).map(
        "".join
    ),
    max_size=4,
)


@pytest.fixture(scope="module")
def definition() -> Path:
    return Path(os.environ["TOKENIZER_DIR"], queries.TOKENIZER_FILE)


@pytest.fixture(scope="module")
def library(definition) -> tokenizers.Tokenizer:
    return tokenizers.Tokenizer.from_file(str(definition))


@pytest.fixture(scope="module")
def vocabulary(definition) -> Vocabulary:
    return Vocabulary.from_json(definition.read_text())


@settings(max_examples=500, deadline=None)
@given(TEXTS)
def test_split_and_merge_match_tokenizers_library(vocabulary, library, texts):
    words, offsets = vocabulary.split(texts)
    word_indices, ids = vocabulary.merge(words)
    ids_by_word = [
        [50256] if w.as_py() == b"<|endoftext|>" else ids[word_indices == i].tolist()
        for i, w in enumerate(words)
    ]
    for text, start, end in zip(texts, offsets, offsets[1:]):
        assert (
            sum(ids_by_word[start:end], [])
            == library.encode(text, add_special_tokens=False).ids
        )


@settings(deadline=None)
@given(
    st.lists(
        st.lists(st.integers(0, 300) | st.integers(0, 50_300), max_size=9), max_size=3
    )
)
def test_decoding_arbitrary_ids_matches_tokenizers_library(
    vocabulary, library, id_lists
):
    decoded = vocabulary.spell(pa.array(id_lists, pa.list_(pa.int32())))
    assert decoded.to_pylist() == [
        library.decode(ids, skip_special_tokens=False) for ids in id_lists
    ]


WORDS = st.lists(st.sampled_from([0, 1, 255]), min_size=1, max_size=4).map(bytes)


@given(
    st.dictionaries(WORDS, st.lists(st.integers(0, 2), min_size=1, max_size=3)),
    st.lists(WORDS),
)
def test_transducer_lookup_matches_only_compiled_entries(entries, extra_words):
    query_words = [*entries, *extra_words]
    found, word_indices, ids = Transducer.compile(entries).look_up(
        pa.array(query_words, pa.binary())
    )
    assert found.tolist() == [word in entries for word in query_words]
    assert [ids[word_indices == i].tolist() for i in range(len(query_words))] == [
        entries.get(word, []) for word in query_words
    ]


def test_transducer_shares_suffix_states_and_loads_zero_copy(tmp_path):
    suffixes = {b"": [], b"ed": [8], b"ing": [9]}
    entries = {
        stem + suffix: [stem[0], *ids]
        for stem in (b"walk", b"talk", b"balk")
        for suffix, ids in suffixes.items()
    }
    (tmp_path / "lexicon").write_bytes(Transducer.compile(entries).to_bytes())
    allocated_before = pa.total_allocated_bytes()
    transducer = Transducer.memory_mapped(str(tmp_path / "lexicon"))
    assert pa.total_allocated_bytes() <= allocated_before
    # The start state, four states along "alk", one inside "ed", two inside "ing", and one shared final state.
    assert len(set(transducer.arcs["key"].to_numpy() // N_SYMBOLS)) == 9
    assert transducer.look_up(pa.array([b"talking"]))[2].tolist() == [ord("t"), 9]


def test_frequent_words_returns_top_words_within_limit(spark, vocabulary):
    docs = documents(spark, [" a b c d e", " a b c d", " a b", " a"])
    assert [
        b"".join(sorted(frequent_words(docs, vocabulary, limit))) for limit in (3, 9)
    ] == [b" a b", b" a b c d"]


@pytest.mark.parametrize("lexicon_words", [0, 1000])
def test_edge_case_rows_round_trip_with_and_without_lexicon(
    spark, definition, library, lexicon_words
):
    long_words = [
        "a" * 5001,
        "=" * 700 + " " * 900,
        generate_text(3, 900).replace(" ", "").replace(".", ""),
        "中文" * 200,
    ]
    texts = [
        *EDGE_CASE_ROWS,
        *enumerate([*long_words, "one<|endoftext|> it's <|endoftext|>"]),
    ]
    docs = with_conflicting_columns(documents(spark, texts))
    tokenizer = compile_tokenizer(docs, str(definition), lexicon_words)
    encoded_df = docs.withColumn("ids", tokenizer.encode("text"))
    rows = collect_and_check_columns(
        encoded_df.withColumn("back", tokenizer.decode("ids"))
    )
    assert len(rows) == len(texts) and all(row.back == (row.text or "") for row in rows)
    assert all(
        row.ids == library.encode(row.text or "", add_special_tokens=False).ids
        for row in rows
    )


def test_handles_empty_input_and_null_or_invalid_ids(spark, definition):
    tokenizer = compile_tokenizer(documents(spark, []), str(definition))
    assert documents(spark, []).select(tokenizer.encode("text")).collect() == []
    ids_df = create_local_df(
        spark, [(None,), ([],), ([64, None, -1, 10**9, 65],)], "ids ARRAY<INT>"
    )
    assert collect_sorted_rows(ids_df.select(tokenizer.decode("ids"))) == [
        ("",),
        ("",),
        ("ab",),
    ]


def test_rejects_non_byte_level_tokenizer(definition):
    with pytest.raises(ValueError, match="byte-level"):
        Vocabulary.from_json(definition.with_name("word_bpe_49k.json").read_text())


def test_token_digests_match_tokenizers_library(spark, sample_dir, library):
    expected = []
    for doc_id, text in collect_sorted_rows(
        queries.read_table(spark, sample_dir, "documents"), "doc_id", "text"
    ):
        ids = np.array(library.encode(text, add_special_tokens=False).ids, "<u4")
        expected.append(
            (
                doc_id,
                len(ids),
                hashlib.sha256(ids).hexdigest(),
                hashlib.sha256(text.encode()).hexdigest(),
            )
        )
    assert collect_sorted_rows(queries.token_digests(spark, sample_dir)) == expected
