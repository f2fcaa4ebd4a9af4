"""Near-duplicate detection using SimHash (Charikar, 2002).

Fingerprints are deduplicated before the similarity search, so the search cost does not depend on how many copies of a
text there are.
"""

from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foldwise.llm.anchors import link_fingerprints
from foldwise.llm.components import connected_components
from foldwise.llm.frames import row_key
from foldwise.llm.sieve import sift
from foldwise.llm.text import map_texts
from foldwise.operators.lookup import Lookup
from foldwise.runtime import aggregate, checkpoint, delete_checkpoint

SEED = 42


def fingerprint(text: Column | str, shingle_words: int = 3) -> Column:
    """Return a text's 64-bit SimHash as a BIGINT: the bits set in over half of its shingles' XXH64 hashes.

    Words are split on ASCII whitespace, and only A to Z are lowercased. Repeated shingles are all counted. A text with
    fewer than ``shingle_words`` words forms a single shingle. Null texts and texts with no words hash to 0.
    """
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")

    def hash_text(text: str) -> bytes:
        words = text.encode().lower().split()
        shingles = map(
            b" ".join,
            zip(*(words[shift:] for shift in range(min(shingle_words, len(words))))),
        )
        hashes = np.frombuffer(
            b"".join(map(xxhash.xxh64_digest, shingles, repeat(SEED))), np.uint8
        )
        bits = np.unpackbits(hashes).reshape(-1, 64)
        return np.packbits(bits.sum(axis=0, dtype=np.int32) > len(bits) // 2).tobytes()

    def hash_batch(texts: list[str]) -> np.ndarray:
        return np.frombuffer(b"".join(map(hash_text, texts)), ">i8").astype(np.int64)

    return map_texts(text, hash_batch, pa.int64())


def cluster_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Cluster near duplicates and return each row's ``doc_id``, ``fingerprint`` and ``component_id``.

    Fingerprints within Hamming distance ``max_distance`` are linked, and each connected component is labelled with its
    smallest id. Null and empty texts have fingerprint 0 and are linked as usual. Duplicate rows are all returned. The
    label is null only if all ids in the component are null. Texts are not truncated; empty input gives empty output.
    """
    fingerprints = _compute_fingerprints(docs, shingle_words)
    clusters = checkpoint(_cluster_fingerprints(fingerprints, max_distance))
    representatives = Lookup.unbounded(
        aggregate(clusters, ["root"], "min(first) AS value", "count(*) AS n_rows"),
        ["root"],
    )
    labels = Lookup.unbounded(
        representatives.attach(
            clusters.drop("first"), ["root"], "value", "fingerprint"
        ),
        ["fingerprint"],
    )
    members = labels.attach(
        fingerprints, ["fingerprint"], "first", spread_by="doc_id, text_hash"
    )
    return members.selectExpr("doc_id", "fingerprint", "first.doc_id AS component_id")


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep exactly one unchanged row per cluster from :func:`cluster_near_duplicates`: the one with the smallest id.

    Null ids sort last. Ties are broken by text hash, then arbitrarily. A Bloom filter lets rows that are certain to be
    kept bypass the shuffle.
    """
    fingerprints = _compute_fingerprints(docs, shingle_words)
    representatives = aggregate(
        _cluster_fingerprints(fingerprints, max_distance),
        ["root"],
        "min(first) AS first",
    )
    retained_keys = representatives.selectExpr(
        f"{row_key('first.doc_id', 'first.text_hash')} AS key", "true AS stays"
    )
    flagged_keys = retained_keys.union(
        fingerprints.selectExpr(row_key(text_hash="text_hash"), "false")
    )
    key_stats = aggregate(
        flagged_keys,
        ["key"],
        "bool_or(stays) AS is_kept",
        "count_if(NOT stays) AS n_rows",
    )
    duplicate_keys = checkpoint(key_stats.filter("NOT is_kept OR n_rows > 1"))
    delete_checkpoint(fingerprints)

    candidates, unaffected = sift(docs, duplicate_keys)
    deduplicated = candidates.select(
        F.expr(row_key()).alias("key"), F.struct("*").alias("row")
    ).dropDuplicates(["key"])
    return unaffected.union(
        deduplicated.join(
            duplicate_keys.filter("NOT is_kept"), "key", "left_anti"
        ).select("row.*")
    )


def _compute_fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    hash_cols = F.xxhash64("text").alias("text_hash"), fingerprint(
        "text", shingle_words
    ).alias("fingerprint")
    return checkpoint(docs.select("doc_id", *hash_cols))


def _cluster_fingerprints(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return each distinct ``fingerprint`` with its ``n_rows``, its ``first`` document and its cluster's ``root``."""
    first_doc = "min(struct(doc_id IS NULL AS unnamed, doc_id, text_hash)) AS first"
    distinct = checkpoint(
        aggregate(fingerprints, ["fingerprint"], first_doc, "count(*) AS n_rows")
    )
    roots = connected_components(
        link_fingerprints(distinct, max_distance)
    ).withColumnRenamed("node", "fingerprint")
    return distinct.join(roots, "fingerprint", "left").withColumn(
        "root", F.coalesce("root", "fingerprint")
    )
