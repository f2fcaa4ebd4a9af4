import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from foldwise.llm import decontamination, queries
from foldwise.llm.decontamination import (
    INDEXED_BYTES,
    Tiler,
    Tiling,
    drop_contaminated,
    find_contamination,
    greedy_tiles,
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

BOTH_JOIN_STRATEGIES = pytest.mark.parametrize(
    "indexed_bytes", [INDEXED_BYTES, -1], ids=["broadcast", "shuffle"]
)
BENCHMARK_ITEM = generate_text(100, 40).split()


def benchmark(spark, items):
    return create_local_df(spark, items, "item_id BIGINT, text STRING")


def reference_tiles(
    item: list, text: list, min_match: int
) -> list[tuple[int, int, int]]:
    item, text, tiles = list(item), list(text), []
    for length in range(len(item), min_match - 1, -1):
        for item_pos in range(len(item) - length + 1):
            for text_pos in range(len(text) - length + 1):
                if (
                    item[item_pos : item_pos + length]
                    == text[text_pos : text_pos + length]
                ):
                    (
                        item[item_pos : item_pos + length],
                        text[text_pos : text_pos + length],
                    ) = ["marked"] * length, ["used"] * length
                    tiles.append((item_pos, text_pos, length))
    return tiles


@settings(max_examples=400, deadline=None)
@given(
    st.lists(st.integers(1, 3), max_size=25),
    st.lists(st.integers(1, 3), max_size=40),
    st.integers(1, 4),
)
def test_greedy_tiling_matches_reference_implementation(item, text, min_match):
    tiles = greedy_tiles(
        np.array(item, np.uint64), np.array(text, np.uint64), min_match
    )
    assert tiles == reference_tiles(item, text, min_match)
    assert (
        Tiler(np.array(text, np.uint64), min_match).tiles(np.array(item, np.uint64))
        == tiles
    )


def test_tiles_do_not_span_skipped_text():
    item = np.array([1, 2, 0, 3, 4, 1, 2, 3, 4], np.uint64)
    text = np.array([1, 2, 9, 9, 3, 4], np.uint64)
    assert Tiler(text, 2).tiles(item) == [(0, 0, 2), (3, 4, 2)]


def test_text_containing_entire_benchmark_is_scanned_once(monkeypatch):
    items = np.arange(20_000, dtype=np.uint64).reshape(-1, 40)
    scanned = []
    monkeypatch.setattr(
        decontamination,
        "greedy_tiles",
        lambda *args: scanned.append(args[1]) or greedy_tiles(*args),
    )
    tiler = Tiler(items.ravel(), 4)
    assert [tiler.tiles(item) for item in items] == [
        [(0, offset, 40)] for offset in range(0, items.size, 40)
    ]
    assert sum(map(len, scanned)) == items.size


@BOTH_JOIN_STRATEGIES
def test_detects_reordered_and_edited_passages_but_ignores_fragments(
    scattered, indexed_bytes
):
    chunks = [" ".join(BENCHMARK_ITEM[start : start + 5]) for start in range(0, 40, 5)]
    texts = [
        f"\U0001f600 {generate_text(1)} {' '.join(BENCHMARK_ITEM).upper().replace('.', ' ;')} {generate_text(2)}",
        " and then ".join(reversed(chunks)),
        " ".join(
            "other" if index % 8 == 7 else word
            for index, word in enumerate(BENCHMARK_ITEM)
        ),
        " ".join(BENCHMARK_ITEM[:20]),
        " ".join(BENCHMARK_ITEM[:19] * 3),
        " ".join(reversed(BENCHMARK_ITEM)),
        " so ".join(
            " ".join(BENCHMARK_ITEM[start : start + 3]) for start in range(0, 40, 3)
        ),
    ]
    items = benchmark(
        scattered, [(7, " ".join(BENCHMARK_ITEM)), (8, generate_text(101, 40))]
    )
    rows = sorted(
        find_contamination(
            documents(scattered, texts), items, indexed_bytes=indexed_bytes
        ).collect()
    )
    coverage = [
        [(match.item_id, match.coverage, len(match.tiles)) for match in row.matches]
        for row in rows
    ]
    assert coverage == [
        [(7, 1, 1)],
        [(7, 1, 8)],
        [(7, 0.875, 5)],
        [(7, 0.5, 1)],
        [],
        [],
        [],
    ]
    assert [row.contaminated for row in rows] == [True] * 4 + [False] * 3
    tiles = [
        (texts[1][tile.start : tile.end], tile.item_word)
        for tile in rows[1].matches[0].tiles
    ]
    assert (
        tiles
        == [(chunk.rstrip("."), 5 * index) for index, chunk in enumerate(chunks)][::-1]
    )


@BOTH_JOIN_STRATEGIES
def test_detects_short_and_cjk_items_and_logs_items_below_min_length(
    spark, indexed_bytes, caplog
):
    chinese = "小明有五个苹果。他吃了两个，还剩几个？"
    items = benchmark(spark, [(1, "Who wrote Hamlet?"), (2, chinese), (3, "Yes")])
    docs = documents(
        spark,
        [
            "Yes, and who wrote HAMLET then",
            "Who wrote it? Hamlet",
            f"第3题是{chinese}答案",
            "小明有猫",
        ],
    )

    def collect_matches(tiling: Tiling) -> list:
        return collect_sorted_rows(
            find_contamination(docs, items, tiling, indexed_bytes),
            "doc_id",
            "matches.item_id",
        )

    assert collect_matches(Tiling()) == [(0, [1]), (1, []), (2, [2]), (3, [])]
    assert "1 benchmark items have under 3 words" in caplog.text
    assert collect_matches(Tiling(min_item_words=1))[0] == (0, [1, 3])


@BOTH_JOIN_STRATEGIES
def test_handles_edge_case_rows_and_empty_inputs(scattered, indexed_bytes):
    items = [(1, generate_text(902, 20))] * 2 + [
        (None, generate_text(901, 30)),
        (2, None),
        (3, ""),
        (4, "end"),
        (5, "o " * 900),
    ]
    docs = with_conflicting_columns(
        documents(scattered, [*EDGE_CASE_ROWS, (1, "o " * 50_000)]),
        "matches",
        "contaminated",
    )
    result_df = find_contamination(
        docs,
        with_conflicting_columns(benchmark(scattered, items), "doc_id"),
        indexed_bytes=indexed_bytes,
    )
    rows = collect_and_check_columns(result_df)
    pairs = [(row.doc_id, match.item_id) for row in rows for match in row.matches]
    assert len(rows) == len(EDGE_CASE_ROWS) + 1 and sorted(pairs, key=str) == [
        (-2, 1),
        (-2, 1),
        (1, 5),
        (None, None),
    ]
    for texts, items in (([], items), (["a b c d"], [])):
        input_dfs = documents(scattered, texts), benchmark(scattered, items)
        result_df = find_contamination(*input_dfs, indexed_bytes=indexed_bytes)
        assert collect_sorted_rows(result_df, "contaminated") == [(False,)] * len(texts)


def test_drops_only_sample_documents_containing_benchmark_items(spark, sample_dir):
    docs, items = (
        queries.read_table(spark, sample_dir, name)
        for name in ("documents", "benchmark")
    )
    passages = [
        " ".join(text.split()) for (text,) in collect_sorted_rows(items, "text")
    ]
    expected = [
        (doc_id, any(passage in " ".join(text.split()) for passage in passages))
        for doc_id, text in collect_sorted_rows(docs, "doc_id", "text")
    ]
    assert (
        collect_sorted_rows(
            queries.benchmark_overlap(spark, sample_dir), "doc_id", "contaminated"
        )
        == expected
    )
    assert collect_sorted_rows(drop_contaminated(docs, items), "doc_id") == [
        (doc_id,) for doc_id, contaminated in expected if not contaminated
    ]
