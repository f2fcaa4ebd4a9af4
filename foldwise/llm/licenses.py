"""Detect license text in documents, including reformatted or edited copies.

Templates are fingerprinted by winnowing (Schleimer, Wilkerson and Aiken, 2003) and stored in an inverted index that is
shipped to every task. Each index hit gives a candidate start position, and a banded local alignment around that
position measures template coverage. Runs in a single pass with no shuffle.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from foldwise.llm.license_templates import TEMPLATES, Template
from foldwise.llm.text import InvertedIndex, Words, map_texts

MATCH_TYPE = pa.struct(
    {
        "license": pa.string(),
        "form": pa.string(),
        "coverage": pa.float64(),
        "n_matched": pa.int32(),
        "start": pa.int32(),
        "end": pa.int32(),
    }
)

# Each alignment cell packs three fields into one integer: the score, the matched word count and the offset of the first
# matched word. A plain maximum then selects the best path along with its metadata, so no traceback is needed.
_FIELD = 2**21
_MATCHED, _POINT = _FIELD, _FIELD**2
_GAIN, _PENALTY = 2 * _POINT + _MATCHED, _POINT

# The total template word count must fit in the packed fields. This also bounds the index shipped to each task.
MAX_TEMPLATE_WORDS = _FIELD // 4

# A text can produce a candidate at every word, so candidates are aligned in batches.
_ALIGNMENT_BATCH_SIZE = 1024

# A candidate is aligned only if it has one hit per this many template fingerprints (minimum one), because any English
# text shares a few phrases with a long license.
_FINGERPRINTS_PER_HIT = 50

# A grant phrase may start up to this many words before its match, as in "under the terms of the ...".
_MAX_GRANT_DISTANCE = 4


def find_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    min_coverage: float = 0.6,
    ngram_size: int = 3,
    window: int = 4,
    band: int = 16,
) -> DataFrame:
    """Add a ``licenses`` column of matches, ordered by position. Case, punctuation and layout are ignored.

    Each match has the template's ``license`` and ``form``, the count (``n_matched``) and fraction (``coverage``) of
    template words aligned, and the span from ``start`` to ``end``. Overlaps are resolved by alignment score, then
    coverage, then template order. Null or empty texts have no matches. Each row is scanned independently and in full,
    and empty input produces empty output.

    Args:
        ngram_size, window: alignment is guaranteed if a text shares ``ngram_size + window - 1`` consecutive words with
            a template of up to 100 fingerprints. Longer templates need one such run per 50 fingerprints.
        band: maximum shift in words from insertions and deletions; capped at half the template length.
    """
    scanner = _LicenseScanner(templates, min_coverage, ngram_size, window, band)
    return docs.withColumn(
        "licenses", map_texts("text", scanner.scan, pa.list_(MATCH_TYPE))
    )


def winnow(hashes: np.ndarray, window: int) -> np.ndarray:
    """Return the distinct indices of each sliding window's minimum hash, taking the rightmost on ties."""
    reversed_windows = sliding_window_view(hashes, window)[:, ::-1]
    return np.unique(
        np.arange(len(reversed_windows)) + window - 1 - reversed_windows.argmin(axis=1)
    )


def align(
    template: np.ndarray,
    words: Words,
    text_ids: np.ndarray,
    origins: np.ndarray,
    band: int,
) -> np.ndarray:
    """Run vectorised, banded Smith-Waterman alignments of one template against candidates, each within its own text.

    A matched word scores +2; a substitution, insertion or deletion scores -1. Returns one row per candidate: the score,
    the matched word count, and the positions of the first and last matched words.
    """
    offsets = np.arange(2 * band + 1)
    low = words.bounds[text_ids, None]
    high = words.bounds[text_ids + 1, None]
    cells = np.full((len(origins), len(offsets)), -1)
    best, last = np.zeros((2, len(origins)), np.int64)
    for row, word in enumerate(template):
        positions = origins[:, None] - band + row + offsets
        is_match = (
            (words.ids.take(positions, mode="clip") == word)
            & (positions >= low)
            & (positions < high)
        )
        prev_cells = cells
        cells = np.maximum(cells, row + offsets) + np.where(is_match, _GAIN, -_PENALTY)
        cells[:, :-1] = np.maximum(cells[:, :-1], prev_cells[:, 1:] - _PENALTY)
        cells = (
            np.maximum.accumulate(cells + offsets * _PENALTY, axis=1)
            - offsets * _PENALTY
        )
        row_max = cells.max(axis=1)
        best, last = np.maximum(best, row_max), np.where(
            row_max > best, row + cells.argmax(axis=1), last
        )
    return np.column_stack(
        [
            best // _POINT,
            best // _MATCHED % _FIELD,
            origins - band + best % _FIELD,
            origins - band + last,
        ]
    )


class _LicenseScanner:
    def __init__(
        self,
        templates: Sequence[Template],
        min_coverage: float,
        ngram_size: int,
        window: int,
        band: int,
    ):
        self.templates = templates
        self.min_coverage = min_coverage
        self.gram_words = ngram_size
        self.band = band
        self.words = Words.of([template.text for template in templates])
        self.phrases = Words.of(
            [
                phrase
                for template in templates
                for phrase in (template.key, template.grant)
            ]
        )
        if (
            len(self.words.ids) > MAX_TEMPLATE_WORDS
            or (np.diff(self.words.bounds) < ngram_size).any()
        ):
            raise ValueError(
                f"templates need {ngram_size} words each and may have {MAX_TEMPLATE_WORDS:,} in all"
            )
        positions, hashes = self.words.grams(ngram_size)
        template_ids = self.words.owner[positions]
        selected = np.zeros(len(positions), bool)
        for template_id in range(len(templates)):
            indices = np.flatnonzero(template_ids == template_id)
            # Use a narrower window for short notices so that a single edited word cannot change every fingerprint.
            selected[
                indices[winnow(hashes[indices], max(1, min(window, len(indices) // 4)))]
            ] = True
        self.index = InvertedIndex(positions[selected], hashes[selected])
        self.min_hits = (
            np.bincount(template_ids[selected], minlength=len(templates))
            // _FINGERPRINTS_PER_HIT
        )

    def scan(self, texts: list[str]) -> list[list[tuple]]:
        words = Words.of(texts)
        matches_by_text = [[] for _ in texts]
        covered = np.zeros(len(words.ids), bool)
        ranked = sorted(
            self._alignments(words),
            key=lambda alignment: (-alignment[0], -alignment[1]),
        )
        for _, coverage, template, n_matched, first, last in ranked:
            if not covered[first : last + 1].any():
                covered[first : last + 1] = True
                match = (
                    template.license,
                    template.form,
                    coverage,
                    n_matched,
                    words.starts[first],
                    words.ends[last],
                )
                matches_by_text[words.owner[first]].append(match)
        return [
            sorted(matches, key=lambda match: match[-1]) for matches in matches_by_text
        ]

    def _alignments(self, words: Words) -> Iterator[tuple]:
        positions, hashes = words.grams(self.gram_words)
        hits = self.index.hits(hashes)
        probe_indices, template_pos = self.index.join(hashes[hits])
        text_pos = positions[hits[probe_indices]]
        template_ids = self.words.owner[template_pos]
        hit_origins = np.column_stack(
            [
                words.owner[text_pos],
                text_pos - (template_pos - self.words.bounds[template_ids]),
            ]
        )
        for template_id in np.unique(template_ids).tolist():
            template = self.words.ids_of(template_id)
            key, grant = (
                self.phrases.ids_of(i).tobytes()
                for i in (2 * template_id, 2 * template_id + 1)
            )
            band = min(self.band, len(template) // 2)
            candidates = _filter_by_min_hits(
                hit_origins[template_ids == template_id],
                band,
                self.min_hits[template_id],
            )
            for start in range(0, len(candidates), _ALIGNMENT_BATCH_SIZE):
                alignments = align(
                    template,
                    words,
                    *candidates[start : start + _ALIGNMENT_BATCH_SIZE].T,
                    band,
                )
                qualifying = alignments[
                    alignments[:, 1] / len(template) >= self.min_coverage
                ]
                for score, n_matched, first, last in qualifying.tolist():
                    grant_start = max(
                        first - _MAX_GRANT_DISTANCE, words.bounds[words.owner[first]]
                    )
                    if (
                        key in words.ids[first : last + 1].tobytes()
                        and grant in words.ids[grant_start : last + 1].tobytes()
                    ):
                        yield score, n_matched / len(template), self.templates[
                            template_id
                        ], n_matched, first, last


def _filter_by_min_hits(hits: np.ndarray, band: int, min_hits: int) -> np.ndarray:
    """Return the distinct (text, origin) candidates with at least ``min_hits`` hits within ``band`` words."""
    candidates = np.unique(hits, axis=0)
    origins = np.sort(hits[:, 1])
    n_hits = np.searchsorted(
        origins, candidates[:, 1] + band, "right"
    ) - np.searchsorted(origins, candidates[:, 1] - band)
    return candidates[n_hits >= min_hits]
