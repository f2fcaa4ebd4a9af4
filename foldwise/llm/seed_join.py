"""Join texts to the items of a benchmark too large to broadcast, using *seeds* (word n-gram hashes) as the join key.

Two filters reduce the join size without false negatives. A bitmap filter drops most seeds that occur in no item before
the shuffle. Prefix filtering (Chaudhuri, Ganti and Kaushik, 2006) skips n-grams shared by many items, such as the
opening of a question, as long as those alone cannot reach the item's coverage threshold.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foldwise.functions.sqltext import literal, over
from foldwise.llm.text import Words, map_texts
from foldwise.operators.lookup import Lookup
from foldwise.runtime import aggregate, checkpoint

# A seed is common if it occurs more than this many times in the benchmark.
COMMON_SEED = 16

# Cap the bitmap at 2^28 bits (32 MB). Beyond that, more seeds only raise the false positive rate.
MAX_SIEVE_BITS = 28


@dataclass(frozen=True)
class Sieve:
    """A bitmap filter for approximate membership tests. Each known seed sets the bit at index ``seed >> shift``."""

    cells: np.ndarray
    shift: int

    @classmethod
    def of(cls, df: DataFrame) -> "Sieve":
        """Build a filter from the ``seed`` column. Below the size cap, the false positive rate is under 1 in 128."""
        index_bits = min(df.count().bit_length() + 7, MAX_SIEVE_BITS)
        bit_positions = df.selectExpr(
            f"shiftrightunsigned(seed, {64 - index_bits}) AS place",
            "int(place div 64) AS cell",
        )
        cell_masks = aggregate(
            bit_positions, ["cell"], "bit_or(shiftleft(1L, int(place % 64))) AS flags"
        ).toArrow()
        cells = np.zeros(2**index_bits // 64, np.int64)
        cells[cell_masks["cell"].to_numpy()] = cell_masks["flags"].to_numpy()
        return cls(cells.view(np.uint64), 64 - index_bits)

    def passes(self, seeds: np.ndarray) -> np.ndarray:
        bit_positions = seeds >> self.shift
        return (self.cells[bit_positions >> 6] >> (bit_positions & 63) & 1).astype(bool)


def find_candidate_pairs(
    texts: DataFrame, items: DataFrame, ngram_size: int, min_coverage: float
) -> DataFrame:
    """Return the pairs of text ``key`` and ``item`` whose shared seeds may cover ``min_coverage`` of the item.

    Both inputs need a ``text`` column, and each seed spans ``ngram_size`` words. Both sides of the join read directly
    from a shuffle, which lets adaptive query execution split skewed seeds.
    """
    probes = checkpoint(select_probe_seeds(items, ngram_size, min_coverage))
    text_seeds = texts.select(
        "key",
        F.explode(F.array_distinct(_seeds(ngram_size, Sieve.of(probes)))).alias("seed"),
    )
    max_coverage = f"(max(granted) + sum(n) * {ngram_size}) / max(n_words) AS at_most"
    pairs = aggregate(text_seeds.join(probes, "seed"), ["key", "item"], max_coverage)
    return pairs.filter(F.col("at_most") >= min_coverage).select("key", "item")


def select_probe_seeds(
    items: DataFrame, ngram_size: int, min_coverage: float
) -> DataFrame:
    """Return each ``seed`` an ``item`` joins on, with its occurrence count ``n`` and the item's length ``n_words``.

    Common seeds are pruned, most frequent first, while their combined coverage stays below ``min_coverage``, so a
    matching text must contain a remaining seed. ``granted`` counts the pruned words, assumed to match every text.
    """
    item_seeds = items.select("item", _seeds(ngram_size).alias("seeds"))
    n_words = f"size(seeds) + {ngram_size - 1} AS n_words"
    occurrences = checkpoint(
        item_seeds.selectExpr("item", n_words, "posexplode(seeds) AS (start, seed)")
    )
    common_seeds = aggregate(
        occurrences, ["seed"], "count(*) AS value", "count(*) AS n_rows"
    ).filter(f"n_rows > {COMMON_SEED}")
    order = "n_uses DESC NULLS LAST, start"
    added_words = f"least({ngram_size}, abs(start - lag(start) OVER (PARTITION BY item ORDER BY {order})))"
    flagged_seeds = (
        Lookup.unbounded(common_seeds, ["seed"])
        .attach(occurrences, ["seed"], "n_uses", spread_by="item")
        .selectExpr("*", f"{added_words} AS added")
        .selectExpr("*", f"sum(added) {over(['item'], order)} AS covered")
        .selectExpr(
            "*",
            f"n_uses IS NOT NULL AND covered / n_words < {literal(float(min_coverage))} AS left_out",
        )
        .selectExpr("*", f"max(IF(left_out, covered, 0)) {over(['item'])} AS granted")
    )
    return aggregate(
        flagged_seeds.filter("NOT left_out"),
        ["item", "n_words", "granted", "seed"],
        "count(*) AS n",
    )


def _seeds(ngram_size: int, seed_filter: Sieve | None = None) -> Column:
    """Return the seeds of ``text`` in order, keeping only those that pass ``seed_filter`` if one is given."""

    def extract_seeds(texts: list[str]) -> pa.ListArray:
        words = Words.of(texts)
        positions, seeds = words.grams(ngram_size)
        mask = seed_filter.passes(seeds) if seed_filter else slice(None)
        return pa.ListArray.from_arrays(
            np.searchsorted(positions[mask], words.bounds), seeds[mask].view(np.int64)
        )

    return map_texts("text", extract_seeds, pa.list_(pa.int64()))
