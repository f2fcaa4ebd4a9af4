"""Detect benchmark items in documents using greedy string tiling (Wise, 1993), which also matches reordered passages.

A *seed* is the hash of an n-gram of ``min_match`` words. Every tile consists of seeds shared by both sides, so joining
on seeds finds all candidate pairs that can reach the required coverage, and only those are tiled.
"""

import logging
from collections import defaultdict, deque
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from foldwise.dataset import union
from foldwise.llm.frames import row_key, with_struct_fields, join_findings
from foldwise.llm.seed_join import find_candidate_pairs
from foldwise.llm.text import InvertedIndex, KarpRabin, Words, map_texts, to_valid_utf8
from foldwise.runtime import aggregate, checkpoint

log = logging.getLogger(__name__)

# The index for a benchmark of this size uses about 100 MB per worker and takes about 700 MB to build.
INDEXED_BYTES = 16 * 2**20

TILE = pa.struct(
    {
        "start": pa.int32(),
        "end": pa.int32(),
        "item_word": pa.int32(),
        "n_words": pa.int32(),
    }
)
MATCH = pa.struct(
    {"item_id": pa.int64(), "coverage": pa.float64(), "tiles": pa.list_(TILE)}
)


def greedy_tiles(
    item: np.ndarray, text: np.ndarray, min_match: int
) -> list[tuple[int, int, int]]:
    """Repeatedly mark the longest common run of unmarked words, breaking ties by earliest item, then text position.

    Returns ``(item_start, text_start, length)`` for each tile. The longest match is found by binary search on its
    length, comparing Karp-Rabin hashes of the unmarked runs, so repetitive texts cost no more than others.
    """
    sides = [(KarpRabin(words), np.zeros(len(words), bool)) for words in (item, text)]
    (_, item_marks), (_, text_marks) = sides

    def find_common_runs(length: int) -> list[tuple[np.ndarray, np.ndarray]]:
        runs = []
        for hasher, marks in sides:
            cumulative_marks = np.cumulative_sum(marks, include_initial=True)
            starts = np.flatnonzero(
                cumulative_marks[length:] == cumulative_marks[:-length]
            )
            runs.append((starts, hasher.between(starts, starts + length)))
        starts, hashes = runs[1]
        is_common = np.isin(hashes, runs[0][1])
        return (
            [runs[0], (starts[is_common], hashes[is_common])] if is_common.any() else []
        )

    tiles, max_length = [], min(len(item), len(text))
    while max_length >= min_match and (runs := find_common_runs(min_match)):
        length, probe_length = min_match, max_length
        while length < max_length:
            if probe_runs := find_common_runs(probe_length):
                length, runs = probe_length, probe_runs
            else:
                max_length = probe_length - 1
            probe_length = (length + max_length + 1) // 2
        text_starts_by_hash = defaultdict(deque)
        for start, run_hash in zip(*(column.tolist() for column in runs[1])):
            text_starts_by_hash[run_hash].append(start)
        for start, run_hash in zip(*(column.tolist() for column in runs[0])):
            # Earlier tiles are at least as long as this run, so any overlapping tile covers one of its endpoints.
            while text_starts_by_hash[run_hash] and not (
                item_marks[start] or item_marks[start + length - 1]
            ):
                text_start = text_starts_by_hash[run_hash].popleft()
                is_unmarked = not (
                    text_marks[text_start] or text_marks[text_start + length - 1]
                )
                if is_unmarked and np.array_equal(
                    item[start : start + length], text[text_start : text_start + length]
                ):
                    item_marks[start : start + length] = text_marks[
                        text_start : text_start + length
                    ] = True
                    tiles.append((start, text_start, length))
        max_length = length - 1
    return tiles


class Tiler:
    """Index one text by its seeds so it can be tiled against any number of items.

    Each item is compared only with the words covered by shared seeds, so a text containing an entire benchmark is
    scanned once rather than once per item.
    """

    def __init__(self, text: np.ndarray, min_match: int):
        self._text, self._min_match = text, min_match
        self._index = InvertedIndex(*self._seeds(text))

    def tiles(self, item: np.ndarray) -> list[tuple[int, int, int]]:
        """Return the same tiles as running :func:`greedy_tiles` on the full text."""
        starts = self._index.join(np.unique(self._seeds(item)[1]))[1]
        positions = np.unique(starts[:, None] + np.arange(self._min_match))
        # Replace each skipped span with a sentinel word absent from the item, so no tile can cross the gap.
        gaps = np.flatnonzero(np.diff(positions) > 1) + 1
        sentinel = np.setdiff1d(np.arange(len(item) + 1, dtype=np.uint64), item)[0]
        excerpt, positions = np.insert(
            self._text[positions], gaps, sentinel
        ), np.insert(positions, gaps, -1)
        return [
            (start, int(positions[offset]), n)
            for start, offset, n in greedy_tiles(item, excerpt, self._min_match)
        ]

    def _seeds(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        starts = np.arange(len(words) - self._min_match + 1)
        return starts, KarpRabin(words).between(starts, starts + self._min_match)


@dataclass(frozen=True)
class Tiling:
    """Thresholds for contamination detection.

    A document is contaminated if tiles of at least ``min_match`` words cover ``min_coverage`` of an item's words. Items
    shorter than ``min_match`` must match in full. Items with fewer than ``min_item_words`` words, such as "Yes", would
    cause false positives, so they are skipped and their count is logged as a warning.
    """

    min_match: int = 4
    min_coverage: float = 0.5
    min_item_words: int = 3

    def __post_init__(self):
        if (
            min(self.min_match, self.min_item_words) < 1
            or not 0 < self.min_coverage <= 1
        ):
            raise ValueError(
                "a tile needs at least one word, and the coverage must be above 0 and at most 1"
            )

    def widths(self, items: Words) -> np.ndarray:
        """Return each item's seed width in words, or 0 for skipped items."""
        lengths = np.diff(items.bounds)
        return np.minimum(lengths, self.min_match) * (lengths >= self.min_item_words)

    def warn_of_short_items(self, n_items: int) -> None:
        if n_items:
            log.warning(
                "%d benchmark items have under %d words and cannot match",
                n_items,
                self.min_item_words,
            )

    def matches(
        self, items: Iterable[tuple[int | None, np.ndarray]], words: Words, text: int
    ) -> list[tuple]:
        """Return the id, coverage and tiles of each item that reaches ``min_coverage`` in the text at index ``text``."""
        get_tiler = cache(partial(Tiler, words.ids_of(text)))
        results = []
        starts = words.starts[words.bounds[text] :]
        ends = words.ends[words.bounds[text] :]
        for item_id, item in items:
            word_tiles = get_tiler(min(len(item), self.min_match)).tiles(item)
            tiles = sorted(
                (starts[text_start], ends[text_start + n - 1], start, n)
                for start, text_start, n in word_tiles
            )
            if (coverage := sum(n for *_, n in tiles) / len(item)) >= self.min_coverage:
                results.append((item_id, coverage, tiles))
        return results


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    tiling: Tiling = Tiling(),
    indexed_bytes: int = INDEXED_BYTES,
) -> DataFrame:
    """Add ``matches``, the ``benchmark`` items (``item_id``, ``text``) found in each text, and a ``contaminated`` flag.

    Texts are tokenized by :class:`Words`. Matches are sorted by ``item_id`` and include ``coverage`` and ``tiles``.
    Each tile holds a text span, the first matched ``item_word`` and ``n_words``. Null and empty texts match nothing,
    and long texts are not truncated. Items are deduplicated, null item ids are reported as null, duplicate documents
    each get a result, and an empty benchmark produces no matches.

    For benchmarks up to ``indexed_bytes``, seeds are broadcast and joined map-side in one pass without a shuffle.
    Larger benchmarks use a shuffle join on seeds, and the texts are shuffled once. Both strategies give the same results.
    """
    items = (
        benchmark.where("text IS NOT NULL")
        .selectExpr("bigint(item_id) AS item_id", "text")
        .distinct()
    )
    if (
        aggregate(items, [], "coalesce(sum(octet_length(text) + 16), 0)").first()[0]
        <= indexed_bytes
    ):
        matches = map_texts(
            "text", _ItemIndex(items.collect(), tiling).matches, pa.list_(MATCH)
        )
    else:
        docs = join_findings(
            docs, _candidates_by_shuffle(docs, items, tiling), "matches"
        )
        matches = _tile_candidates(F.col("matches"), tiling)
    annotated_docs = with_struct_fields(
        docs, F.struct(F.sort_array(matches).alias("matches")), ["matches"]
    )
    return annotated_docs.withColumn("contaminated", F.size("matches") > 0)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, tiling: Tiling = Tiling()
) -> DataFrame:
    """Drop the rows flagged by :func:`find_contamination` and return the rest unchanged."""
    annotated_docs = find_contamination(
        docs.select("doc_id", "text", F.struct("*").alias("row")), benchmark, tiling
    )
    return annotated_docs.where("NOT contaminated").select("row.*")


class _ItemIndex:
    def __init__(self, items: Sequence[tuple[int | None, str]], tiling: Tiling):
        self.tiling = tiling
        self.item_ids = [item_id for item_id, _ in items]
        self.items = Words.of([text for _, text in items])
        self.lengths = np.diff(self.items.bounds)
        self.seeds, widths = {}, tiling.widths(self.items)
        tiling.warn_of_short_items(np.count_nonzero(widths == 0))
        for width in set(widths.tolist()) - {0}:
            positions, seeds = self.items.grams(width)
            width_mask = widths[self.items.owner[positions]] == width
            self.seeds[width] = InvertedIndex(positions[width_mask], seeds[width_mask])

    def matches(self, texts: list[str]) -> list[list[tuple]]:
        words = Words.of(texts)
        results = [[] for _ in texts]
        for width, index in self.seeds.items():
            positions, seeds = words.grams(width)
            hits = index.hits(seeds)
            text_indices, offsets = np.unique(
                words.owner[positions[hits]], return_index=True
            )
            for text_index, shared_seeds in zip(
                text_indices.tolist(), np.split(seeds[hits], offsets[1:])
            ):
                items = [
                    (self.item_ids[k], self.items.ids_of(k))
                    for k in self._candidates(np.unique(shared_seeds), width)
                ]
                results[text_index] += self.tiling.matches(items, words, text_index)
        return results

    def _candidates(self, seeds: np.ndarray, width: int) -> list[int]:
        """Return the indices of items for which ``seeds`` cover at least ``min_coverage`` of the words."""
        starts = np.sort(self.seeds[width].join(seeds)[1])
        item_indices, offsets = np.unique(self.items.owner[starts], return_index=True)
        n_covered = np.add.reduceat(
            np.minimum(np.diff(starts, append=starts[-1] + width), width), offsets
        )
        return item_indices[
            n_covered / self.lengths[item_indices] >= self.tiling.min_coverage
        ].tolist()


def _candidates_by_shuffle(
    docs: DataFrame, items: DataFrame, tiling: Tiling
) -> DataFrame:
    """For each document ``key``, collect into ``value`` the items whose shared seeds could reach ``min_coverage``."""
    items = checkpoint(
        items.selectExpr(
            f"{row_key('item_id')} AS item", "item_id", "make_valid_utf8(text) AS text"
        )
    )
    texts = docs.selectExpr(f"{row_key()} AS key", "text")
    items_with_width = items.withColumn(
        "width",
        map_texts("text", lambda batch: tiling.widths(Words.of(batch)), pa.int64()),
    )
    counts = dict(
        map(tuple, aggregate(items_with_width, ["width"], "count(*)").collect())
    )
    tiling.warn_of_short_items(counts.pop(0, 0))
    items_by_width = {
        width: items_with_width.where(F.col("width") == width)
        for width in counts or [tiling.min_match]
    }
    pairs = union(
        [
            find_candidate_pairs(texts, group, width, tiling.min_coverage)
            for width, group in items_by_width.items()
        ]
    )
    return aggregate(
        pairs.join(items, "item"),
        ["key"],
        "collect_list(struct(item_id, text)) AS value",
    )


def _tile_candidates(candidates: Column, tiling: Tiling) -> Column:
    """Match ``text`` against its candidate items. Texts without candidates are not sent to the Python worker."""

    def match_text(text: str, items: list[dict]) -> list[tuple]:
        words = Words.of([text, *(item["text"] for item in items)])
        return tiling.matches(
            ((item["item_id"], words.ids_of(k)) for k, item in enumerate(items, 1)),
            words,
            0,
        )

    def match_batch(texts: pa.Array, item_lists: pa.Array) -> pa.Array:
        results = (
            match_text(text.as_py(), items.as_py()) if items.is_valid else []
            for text, items in zip(texts, item_lists)
        )
        return pa.array(results, pa.list_(MATCH))

    text_to_match = F.when(candidates.isNotNull(), to_valid_utf8("text"))
    return F.arrow_udf(match_batch, from_arrow_type(pa.list_(MATCH)))(
        text_to_match, candidates
    )
