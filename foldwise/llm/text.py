"""Executor-side utilities that represent text as NumPy arrays of characters, words and hashes.

Tasks process Arrow batches in chunks of whole texts, so memory usage scales with the longest text rather than the
partition size.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

CHUNK_BYTES = 2**19

# Any odd base is invertible modulo 2^64. This one is 2^64 divided by the golden ratio.
_HASH_BASE = 0x9E3779B97F4A7C15
_INVERSE_HASH_BASE = pow(_HASH_BASE, -1, 2**64)


def slice_by_cost(costs: np.ndarray, limit: int) -> Iterator[slice]:
    """Split a sequence into one or more slices, each costing less than ``limit`` excluding its first element."""
    split_points = np.flatnonzero(np.diff(np.cumsum(costs) // limit)) + 1
    return (
        slice(start, end)
        for start, end in pairwise([0, *split_points.tolist(), len(costs)])
    )


def chunk_texts(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[pa.Array]:
    """Split an array of non-null texts into chunks of about ``chunk_bytes`` bytes."""
    return (
        texts[chunk]
        for chunk in slice_by_cost(pc.binary_length(texts).to_numpy() + 1, chunk_bytes)
    )


def expand_ranges(
    starts: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand ranges into parallel arrays of range indices and positions, with one entry per position."""
    range_idx = np.repeat(np.arange(len(starts)), lengths)
    return (
        range_idx,
        np.arange(len(range_idx)) + (starts - np.cumsum(lengths) + lengths)[range_idx],
    )


def to_valid_utf8(text: Column | str) -> Column:
    """Replace nulls with empty strings and invalid UTF-8 with U+FFFD so that Python can decode the column."""
    return F.make_valid_utf8(F.coalesce(text, F.lit("")))


def map_texts(
    text: Column | str, func: Callable[[list[str]], Sequence], return_type: pa.DataType
) -> Column:
    """Apply ``func`` to chunks of a text column in an Arrow UDF. It must return one value per text."""

    def map_batch(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                pa.array(func(chunk.to_pylist()), return_type)
                for chunk in chunk_texts(texts)
            ]
        )

    return F.arrow_udf(map_batch, from_arrow_type(return_type))(to_valid_utf8(text))


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(np.intp)


def map_characters(
    codes: np.ndarray, func: Callable[[str], int], dtype: type
) -> np.ndarray:
    """Map each character to an integer, calling ``func`` once per distinct character."""
    counts = np.bincount(codes)
    lookup = np.zeros(len(counts), dtype)
    distinct_codes = np.flatnonzero(counts)
    lookup[distinct_codes] = [func(chr(code)) for code in distinct_codes.tolist()]
    return lookup.take(codes)


class KarpRabin:
    """Constant-time polynomial hashing of any range of a sequence. Ranges with equal contents have equal hashes."""

    def __init__(self, values: np.ndarray):
        self._sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(
            values * np.cumprod(np.full(len(values), _HASH_BASE, np.uint64)),
            out=self._sums[1:],
        )
        self._inverse_powers = np.cumprod(
            np.full(len(values), _INVERSE_HASH_BASE, np.uint64)
        )

    def between(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        hashes = (self._sums[ends] - self._sums[starts]) * self._inverse_powers[starts]
        # Mix the bits to break linearity, so these hashes can be the input to another polynomial hash.
        hashes = (hashes ^ hashes >> 32) * np.uint64(_HASH_BASE)
        return hashes ^ hashes >> 29


# Code point ranges of scripts written without spaces: Thai and Lao, Myanmar, Khmer, kana, and Han ideographs.
_UNSPACED_SCRIPTS = (
    *(
        range(0x0E00, 0x0F00),
        range(0x1000, 0x10A0),
        range(0x1780, 0x1800),
        range(0x3005, 0x3100),
    ),
    *(
        range(0x3400, 0xA000),
        range(0xF900, 0xFB00),
        range(0xFF66, 0xFFA0),
        range(0x20000, 0x40000),
    ),
)

# Flags a character from one of these scripts. The bit lies above the highest code point.
_SINGLE_CHAR_WORD_FLAG = 2**21


def _case_fold_char(character: str) -> int:
    if not character.isalnum():
        return 0
    return ord(character.lower()[0]) + _SINGLE_CHAR_WORD_FLAG * any(
        ord(character) in script for script in _UNSPACED_SCRIPTS
    )


@dataclass(frozen=True)
class Words:
    """The words of a batch of texts, flattened into one sequence. A word is a case-insensitive run of letters and
    digits, or a single character from a script written without spaces.

    Word i has the hash ``ids[i]`` and spans ``starts[i]:ends[i]`` of text ``owner[i]``. Text t contains the words
    ``bounds[t]:bounds[t + 1]``.
    """

    ids: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    owner: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: Sequence[str]) -> "Words":
        text_offsets = np.cumsum([0, *(len(text) + 1 for text in texts)])
        codes = map_characters(code_points(" ".join(texts)), _case_fold_char, np.uint32)
        boundaries = np.flatnonzero(
            np.diff(
                (codes != 0) & (codes < _SINGLE_CHAR_WORD_FLAG),
                prepend=False,
                append=False,
            )
        )
        if len(single_char_starts := np.flatnonzero(codes >= _SINGLE_CHAR_WORD_FLAG)):
            boundaries = np.sort(
                np.r_[boundaries, single_char_starts, single_char_starts + 1]
            )
        starts, ends = boundaries[::2], boundaries[1::2]
        bounds = np.searchsorted(starts, text_offsets)
        text_idx = np.repeat(np.arange(len(texts), dtype=np.int32), np.diff(bounds))
        spans = (
            (positions - text_offsets[text_idx]).astype(np.int32)
            for positions in (starts, ends)
        )
        return cls(KarpRabin(codes).between(starts, ends), *spans, text_idx, bounds)

    def ids_of(self, text_idx: int) -> np.ndarray:
        return self.ids[self.bounds[text_idx] : self.bounds[text_idx + 1]]

    def grams(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start position and hash of every word n-gram that lies within a single text."""
        end_text_idx = self.owner[n - 1 :]
        positions = np.flatnonzero(self.owner[: len(end_text_idx)] == end_text_idx)
        return positions, KarpRabin(self.ids).between(positions, positions + n)


class InvertedIndex:
    """An index from hashes to the positions where they occur."""

    def __init__(self, positions: np.ndarray, hashes: np.ndarray):
        order = np.argsort(hashes, kind="stable")
        self._positions = positions[order].astype(np.int32)
        self._hashes = hashes[order]
        # Most probes miss, so prefilter on the leading hash bits to avoid a binary search.
        prefix_bits = max(len(hashes).bit_length() + 2, 18)
        self._shift = 64 - prefix_bits
        self._occupied = np.zeros(2**prefix_bits, bool)
        self._occupied[hashes >> self._shift] = True

    def hits(self, hashes: np.ndarray) -> np.ndarray:
        """Return the indices of the ``hashes`` that are present in the index."""
        candidates = np.flatnonzero(self._occupied[hashes >> self._shift])
        nearest = self._hashes.take(
            np.searchsorted(self._hashes, hashes[candidates]), mode="clip"
        )
        return candidates[nearest == hashes[candidates]]

    def join(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the index into ``hashes`` and the stored position for every match."""
        starts, ends = (
            np.searchsorted(self._hashes, hashes, side) for side in ("left", "right")
        )
        probe_idx, entry_idx = expand_ranges(starts, ends - starts)
        return probe_idx, self._positions[entry_idx]
