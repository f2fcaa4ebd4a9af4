"""Prefilter documents so that only possible join matches are shuffled, using only built-in SQL functions.

This uses a blocked Bloom filter (Putze, Sanders and Singler, 2007), in which each key sets three bits of one 64-bit
word. The filter is an ordinary table with at most one row per word, built by aggregation and probed by broadcast join.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldwise.llm.frames import row_key, join_findings
from foldwise.runtime import aggregate

# Maximum number of rows (two integers each) in the broadcast filter. Must be a power of two.
MAX_WORDS = 2**21

# Target and maximum load. The false positive rate is under 1% at the target and nearly 50% at the maximum, where the
# shuffle savings no longer justify a second scan.
KEYS_PER_WORD, MAX_KEYS_PER_WORD = 4, 32

_MASK = " | ".join(
    f"shiftleft(1L, int(shiftrightunsigned(hash, {shift}) & 63))"
    for shift in (46, 52, 58)
)


def sift(docs: DataFrame, keys: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split ``docs`` into candidates, which include every row whose row key is in ``keys.key``, and unmatched rows.

    Each row is returned exactly once, unchanged. Both inputs are read twice, so ``keys`` should be checkpointed. If
    there are too many keys for the largest filter, all rows are candidates.
    """
    n_keys = keys.count()
    if n_keys > MAX_WORDS * MAX_KEYS_PER_WORD:
        return docs, docs.filter("false")
    word_index = (
        f"hash & {min(MAX_WORDS, 1 << (n_keys // KEYS_PER_WORD).bit_length()) - 1}"
    )
    hashed_keys = keys.selectExpr("xxhash64(key) AS hash").selectExpr(
        "hash", f"{word_index} AS word"
    )
    bloom_filter = F.broadcast(
        aggregate(hashed_keys, ["word"], f"bit_or({_MASK}) AS bits")
    )
    hashed_docs = docs.select(
        F.xxhash64(F.expr(row_key())).alias("hash"), F.struct("*").alias("row")
    )
    might_contain = F.expr(f"({word_index}) = word AND (({_MASK}) & ~bits) = 0")
    candidates, unmatched = (
        hashed_docs.join(bloom_filter, might_contain, how).select("row.*")
        for how in ("left_semi", "left_anti")
    )
    return candidates, unmatched


def join_sparse_findings(docs: DataFrame, findings: DataFrame, name: str) -> DataFrame:
    """Return the same result as :func:`join_findings`, shuffling only the candidate rows from :func:`sift`."""
    candidates, unmatched = sift(docs.drop(name), findings)
    return join_findings(candidates, findings, name).union(
        unmatched.withColumn(name, F.lit(None))
    )
