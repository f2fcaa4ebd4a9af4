"""Group spelling variants by mapping each rare word to a much more frequent word at edit distance 1.

A single edit changes a word's character count vector by a squared distance of at most 2, and its length by at most 1.
One matrix multiplication computes these distances for a whole block of words, and only the candidate pairs that pass
this filter are verified character by character.

Blocking on length alone would produce oversized blocks, so the blocking key is a *profile*: the character counts summed
into 12 character classes. Each word is assigned to the block for its own profile and to the blocks for that profile
with one character removed. Any two words at edit distance 1 are matched in exactly one of these blocks, so no pair is
missed or duplicated.
"""

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldwise.functions.sqltext import literal
from foldwise.llm.text import code_points, expand_ranges, slice_by_cost
from foldwise.operators.lookup import Lookup
from foldwise.runtime import aggregate, checkpoint, delete_checkpoint

WORD = r"[A-Za-zÀ-ÿ]+"
MIN_LENGTH = 6
MIN_COUNT = 5

# A word's canonical form must be at least this many times as frequent as the word.
FORM_RATIO = 5

# Number of character classes in a profile, and the width of the bit field for each count. Overflow into the next field
# is harmless because it can only merge blocks.
_CLASSES, _CLASS_BITS = 12, 5
_WHOLE = -1

# Small blocks are batched into one matrix multiplication of about this many words. Blocks larger than ``TILE_WORDS``
# are split into tiles, and each pair of tiles is multiplied independently, so it can run in any task.
PRODUCT_WORDS = 400
TILE_WORDS = 1024

# Number of characters compared per batch when verifying candidate pairs.
_VERIFIED_LETTERS = 2**20


def extract_words(docs: DataFrame, pattern: str = WORD) -> DataFrame:
    """Return one (``doc_id``, ``word``) row per regex match in each document's full text, with A-Z lowercased."""
    matches = docs.selectExpr(
        "doc_id", f"explode(regexp_extract_all(text, {literal(pattern)}, 0)) AS run"
    )
    lowercase_expr = (
        "translate(run, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
    )
    return matches.selectExpr(
        "doc_id", f"IF(run RLIKE '[A-Z]', {lowercase_expr}, run) AS word"
    )


def group_spellings(
    words: DataFrame,
    min_length: int = MIN_LENGTH,
    min_count: int = MIN_COUNT,
    ratio: int = FORM_RATIO,
) -> DataFrame:
    """Map each distinct word that meets ``min_length`` and ``min_count`` to its canonical spelling.

    The input has one row per occurrence of a ``word``, so duplicate rows determine the frequency. Null and empty words
    are dropped, there is no maximum word length, other columns are ignored, and empty input returns no rows.

    Returns:
        One row per ``word`` with: ``form``, the most frequent word one code point insertion, deletion or substitution
        away (the smallest on ties) if it is at least ``ratio`` times as frequent, otherwise null; ``root``, the last
        word in the chain of forms; ``n``, the word's frequency; ``n_near``, the number of words at edit distance 1; and
        ``form_n``, the form's frequency.
    """
    if ratio < 2:
        raise ValueError(
            "a form must be at least twice as frequent, or forms could run in circles"
        )
    eligible_words = words.select("word").filter(F.length("word") >= max(min_length, 1))
    vocabulary = checkpoint(
        aggregate(eligible_words, ["word"], "count(*) AS n").filter(
            F.col("n") >= min_count
        )
    )
    best_neighbour_expr = "min(struct(-near_n AS rank, near)) AS best"
    neighbour_stats = aggregate(
        find_edit_neighbours(vocabulary),
        ["word"],
        "count(*) AS n_near",
        best_neighbour_expr,
    )
    has_form = f"-best.rank >= {ratio} * n"
    with_forms = checkpoint(
        vocabulary.join(neighbour_stats, "word", "left").selectExpr(
            *("word", f"IF({has_form}, best.near, NULL) AS form", "n"),
            *(
                "coalesce(n_near, 0) AS n_near",
                f"IF({has_form}, -best.rank, NULL) AS form_n",
            ),
        )
    )
    delete_checkpoint(vocabulary)
    with_roots = with_forms.join(
        _resolve_roots(with_forms.filter("form IS NOT NULL"), ratio), "word", "left"
    )
    return with_roots.selectExpr(
        "word", "form", "coalesce(root, word) AS root", "n", "n_near", "form_n"
    )


def _resolve_roots(variants: DataFrame, ratio: int) -> DataFrame:
    """Resolve roots by pointer jumping. Each hop multiplies frequency by at least ``ratio``, which bounds the depth."""
    max_count_ratio = variants.selectExpr(
        "coalesce(max(form_n) div min(n), 0)"
    ).first()[0]
    roots = variants.selectExpr("word", "form AS root")
    stride = 1
    while ratio ** (stride + 1) <= max_count_ratio:
        root_counts = aggregate(roots, ["root"], "count(*) AS n_rows")
        next_hops = root_counts.join(
            roots.selectExpr("word AS root", "root AS next"), "root", "left"
        )
        lookup = Lookup.unbounded(
            next_hops.selectExpr("root", "n_rows", "coalesce(next, root) AS value"),
            ["root"],
        )
        roots = checkpoint(
            lookup.attach(roots, ["root"], "next", spread_by="word").selectExpr(
                "word", "next AS root"
            )
        )
        delete_checkpoint(lookup.table)
        stride *= 2
    return roots


def find_edit_neighbours(vocabulary: DataFrame) -> DataFrame:
    """Pair each ``word`` with every ``near`` word at edit distance 1 and its count ``near_n``. The input must have one
    row per distinct ``word``, with its count ``n``."""
    members = checkpoint(
        vocabulary.mapInArrow(
            _emit_blocking_keys,
            "word STRING, n BIGINT, profile BIGINT, left_out BIGINT",
        )
    )
    n_buckets = max(1, math.ceil(members.count() / PRODUCT_WORDS))
    bucketed = members.selectExpr(
        "*", f"pmod(xxhash64(profile), {n_buckets}) AS product"
    )
    bucket_sizes = aggregate(
        bucketed,
        ["product"],
        "count(*) AS n_rows",
        f"int(ceil(count(*) / {TILE_WORDS})) AS value",
    )
    skewed_buckets = Lookup.measure(
        bucket_sizes.filter("value > 1"), ["product"], row_bytes=64
    )
    tiled = (
        skewed_buckets.attach(bucketed, ["product"], "n_tiles", spread_by="word")
        .selectExpr("*", "int(pmod(xxhash64(word), coalesce(n_tiles, 1))) AS tile")
        .selectExpr(
            "* EXCEPT (n_tiles)",
            "explode(sequence(0, coalesce(n_tiles, 1) - 1)) AS other",
        )
        .selectExpr(
            "* EXCEPT (other)",
            "least(tile, other) AS low",
            "greatest(tile, other) AS high",
        )
    )
    pairs = checkpoint(
        tiled.groupBy("product", "low", "high").applyInArrow(
            _find_near_pairs, "word STRING, near STRING, near_n BIGINT"
        )
    )
    delete_checkpoint(members)
    delete_checkpoint(skewed_buckets.table)
    return pairs


class _EncodedWords:
    """Words as a flat ``codes`` array, with per-word ``starts`` and ``lengths`` and each character's ``owner`` word."""

    def __init__(self, words: Sequence[str]):
        self.codes = code_points("".join(words))
        self.lengths = np.array(list(map(len, words)), np.int64)
        self.starts, self.owner = np.cumsum(self.lengths) - self.lengths, np.repeat(
            np.arange(len(words)), self.lengths
        )

    def counts(self, columns: np.ndarray, n_columns: int) -> np.ndarray:
        """Return a (word, column) matrix of character counts, given the column index of each character."""
        return np.bincount(
            self.owner * n_columns + columns, minlength=len(self.lengths) * n_columns
        ).reshape(-1, n_columns)

    def one_edit_apart(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Return whether each pair of distinct words is at edit distance 1.

        This holds when the common prefix and suffix cover all but at most one character of the longer word.
        """
        min_lengths, max_lengths = np.sort([self.lengths[a], self.lengths[b]], axis=0)
        pair_idx, offsets = expand_ranges(np.zeros_like(min_lengths), min_lengths)
        last_positions = self.starts + self.lengths - 1
        affix_lengths = 0
        for origin, steps in ((self.starts, offsets), (last_positions, -offsets)):
            is_mismatch = (
                self.codes[origin[a][pair_idx] + steps]
                != self.codes[origin[b][pair_idx] + steps]
            )
            match_lengths = min_lengths.copy()
            np.minimum.at(match_lengths, pair_idx[is_mismatch], offsets[is_mismatch])
            affix_lengths += match_lengths
        return (max_lengths - min_lengths <= 1) & (affix_lengths >= max_lengths - 1)


def _emit_blocking_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Emit each word with its full ``profile``, and once per character class it contains with that count decremented."""
    weights = np.append(1 << _CLASS_BITS * np.arange(_CLASSES), 0)
    for batch in batches:
        encoded = _EncodedWords(batch["word"].to_pylist())
        counts = encoded.counts(encoded.codes % _CLASSES, _CLASSES)
        rows, left_out = np.nonzero(np.column_stack([np.ones(len(batch)), counts]))
        profiles = (counts @ weights[:_CLASSES])[rows] - weights[left_out + _WHOLE]
        yield pa.record_batch(
            [*batch.take(rows), profiles, left_out + _WHOLE],
            ["word", "n", "profile", "left_out"],
        )


def _find_near_pairs(members):
    """Return the pairs at edit distance 1, in both directions, within one tile or across two tiles of ``members``."""
    encoded = _EncodedWords(members["word"].to_pylist())
    alphabet, columns = np.unique(encoded.codes, return_inverse=True)
    exact_dtype = (
        np.float32 if 4 * int(encoded.lengths.max()) ** 2 < 2**24 else np.float64
    )
    counts = encoded.counts(columns, len(alphabet)).astype(exact_dtype)
    tile, low, high, profile, left_out = (
        members[n].to_numpy() for n in ("tile", "low", "high", "profile", "left_out")
    )
    left_idx = np.flatnonzero(tile == low)
    right_idx = np.flatnonzero(tile == high)
    norms = np.square(counts).sum(axis=1)

    distances = (-2 * counts[left_idx]) @ counts[right_idx].T
    distances += norms[left_idx, None]
    distances += norms[right_idx]
    rows, cols = np.divmod(np.flatnonzero(distances <= 2), max(len(right_idx), 1))
    a, b = left_idx[rows], right_idx[cols]
    # Words with the same profile share every block, so match them only in the full-profile block to avoid duplicates.
    is_candidate = (profile[a] == profile[b]) & (
        (left_out[a] != left_out[b]) | (left_out[a] == _WHOLE)
    )
    is_candidate &= (np.abs(encoded.lengths[a] - encoded.lengths[b]) <= 1) & (
        (a < b) | (low[0] != high[0])
    )
    a, b = a[is_candidate], b[is_candidate]
    is_match = np.concatenate(
        [
            encoded.one_edit_apart(a[s], b[s])
            for s in slice_by_cost(encoded.lengths[a], _VERIFIED_LETTERS)
        ]
    )
    word_idx = np.r_[a[is_match], b[is_match]]
    near_idx = np.r_[b[is_match], a[is_match]]
    words = members["word"]
    return pa.table(
        {
            "word": words.take(word_idx),
            "near": words.take(near_idx),
            "near_n": members["n"].take(near_idx),
        }
    )
