import re
from random import Random

import numpy as np
import pytest
import xxhash

from foldwise.llm import queries
from foldwise.llm.anchors import link_fingerprints, with_anchors
from foldwise.llm.components import connected_components
from foldwise.llm.simhash import drop_near_duplicates, cluster_near_duplicates
from foldwise.runtime import create_local_df
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    collect_and_check_columns,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows


def plain_fingerprint(text: str | None) -> int:
    words = re.findall(
        "[^ \t-\r]+", re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    )
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def reference_cluster_roots(fingerprints: list[int], max_distance: int) -> list[int]:
    """Return the smallest index in each fingerprint's connected component, using all-pairs Hamming distances."""
    bits = np.array([value % 2**64 for value in fingerprints], np.uint64)
    adjacency = np.bitwise_count(bits[:, None] ^ bits) <= max_distance
    roots = np.arange(len(bits))
    while not np.array_equal(
        next_roots := np.where(adjacency, roots, len(bits)).min(axis=1), roots
    ):
        roots = next_roots
    return roots.tolist()


def make_clustered_fingerprints() -> list[int]:
    """Generate fingerprints from random walks that flip up to six bits per step, plus one dense cluster."""
    rng, fingerprints = Random(5), {0, -1}
    for _ in range(150):
        value = rng.getrandbits(64)
        for _ in range(6):
            value ^= sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 6)))
            fingerprints.add(value - 2**63)
    return sorted(
        fingerprints | {12345 + (rng.getrandbits(22) << 36) for _ in range(600)}
    )


@pytest.mark.parametrize(
    ("max_distance", "part_rows"), [(1, 16_384), (3, 16_384), (3, 100), (4, 16_384)]
)
def test_anchor_components_match_brute_force(scattered, max_distance, part_rows):
    fingerprints = make_clustered_fingerprints()
    edges = link_fingerprints(
        create_local_df(scattered, zip(fingerprints), "fingerprint BIGINT"),
        max_distance,
        part_rows,
    )
    roots = dict(collect_sorted_rows(connected_components(edges)))
    assert [roots.get(value, value) for value in fingerprints] == [
        fingerprints[i] for i in reference_cluster_roots(fingerprints, max_distance)
    ]


def test_anchors_are_hamming_codewords_within_two_bits_of_each_half(spark):
    for row in with_anchors(
        spark.range(200).selectExpr("xxhash64(id) AS fingerprint"), 3
    ).collect():
        half, codeword = divmod(row.anchor, 2**31)
        distance = ((row.fingerprint >> 32 * half) % 2**31 ^ codeword).bit_count()
        assert (
            np.bitwise_xor.reduce([bit + 1 for bit in range(31) if codeword >> bit & 1])
            == 0
        )
        assert distance <= 2 and row.is_home == (distance <= 1)


def test_dense_cluster_produces_bounded_edge_count(spark):
    dense_cluster = spark.range(4096).selectExpr("shiftleft(id, 40) AS fingerprint")
    assert link_fingerprints(dense_cluster, 3).count() < 20 * 4096


def test_connected_chain_and_star_form_one_component(scattered):
    chain_edges = scattered.range(300).selectExpr(
        "xxhash64(id) AS a", "xxhash64(id + 1) AS b"
    )
    star_edges = scattered.range(3000).selectExpr("xxhash64(7L) AS a", "id AS b")
    assert [
        n
        for _, n in collect_sorted_rows(
            connected_components(chain_edges.union(star_edges)).groupBy("root").count()
        )
    ] == [3300]


def test_job_matches_reference_implementation(spark, sample_dir, tmp_path):
    docs = queries.read_table(spark, sample_dir, "documents").select("doc_id", "text")
    docs = docs.union(
        docs.filter("doc_id % 9 = 0").selectExpr(
            "-1 - doc_id", "concat(text, ' One more')"
        )
    )
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    ids, texts = zip(*collect_sorted_rows(docs))
    fingerprints = list(map(plain_fingerprint, texts))
    expected = [
        (ids[i], f"{fingerprints[i]:016x}", ids[root])
        for i, root in enumerate(reference_cluster_roots(fingerprints, 3))
    ]
    assert (
        collect_sorted_rows(queries.simhash_classes(spark, str(tmp_path))) == expected
    )
    assert len({root for *_, root in expected}) < len(set(fingerprints))


def test_handles_edge_case_rows(scattered):
    long_text = generate_text(7, 3000)
    input_rows = [
        *EDGE_CASE_ROWS,
        (9, long_text),
        (8, f"{long_text} more"),
        (7, "Two WORDS"),
        (None, "two\twords"),
        (6, "É"),
    ]
    docs = with_conflicting_columns(documents(scattered, input_rows))
    clustered_rows = cluster_near_duplicates(docs).collect()
    assert sorted(row.fingerprint % 2**64 for row in clustered_rows) == sorted(
        plain_fingerprint(text) for _, text in input_rows
    )
    duplicates = {
        (row.doc_id, row.component_id)
        for row in clustered_rows
        if row.doc_id != row.component_id
    }
    assert duplicates == {(-4, -5), (-3, -5), (None, -5), (9, 8), (None, 7)}

    retained_ids = [
        row.doc_id for row in collect_and_check_columns(drop_near_duplicates(docs))
    ]
    assert sorted(retained_ids, key=str) == sorted(
        [-5, None, -2, -2, -1, 2**62, 8, 7, 6], key=str
    )
    empty_docs = documents(scattered, [])
    assert (
        cluster_near_duplicates(empty_docs).count()
        == drop_near_duplicates(empty_docs).count()
        == 0
    )
