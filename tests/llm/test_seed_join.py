from random import Random

import numpy as np
import pytest

from foldwise.llm import seed_join
from foldwise.llm.decontamination import Tiling, find_contamination
from foldwise.llm.seed_join import Sieve, find_candidate_pairs, select_probe_seeds
from foldwise.runtime import create_local_df
from tests.llm.corpus import documents, generate_text
from tests.llm.test_decontamination import benchmark, reference_tiles
from tests.support import collect_sorted_rows


def test_seed_filter_has_no_false_negatives_few_false_positives_and_bounded_size(
    spark, monkeypatch
):
    seeds_df = spark.range(5000).selectExpr("xxhash64(id) AS seed")
    inserted_seeds = seeds_df.toArrow()["seed"].to_numpy().view(np.uint64)
    seed_filter = Sieve.of(seeds_df)
    absent_seeds = np.random.default_rng(1).integers(
        2**64, size=100_000, dtype=np.uint64
    )
    assert (
        seed_filter.passes(inserted_seeds).all()
        and seed_filter.passes(absent_seeds).mean() < 1 / 128
    )
    assert not Sieve.of(seeds_df.filter("false")).passes(inserted_seeds).any()

    monkeypatch.setattr(seed_join, "MAX_SIEVE_BITS", 13)
    capped_filter = Sieve.of(seeds_df)
    assert (
        capped_filter.passes(inserted_seeds).all()
        and capped_filter.cells.nbytes == 1024
    )


def test_common_prefix_is_excluded_from_join_keys_but_counts_towards_coverage(
    scattered,
):
    prefix = generate_text(1, 8)
    suffixes = [generate_text(100 + i, 12) for i in range(50)]
    items = create_local_df(
        scattered,
        enumerate(f"{prefix} {suffix}" for suffix in suffixes),
        "item INT, text STRING",
    )
    probes = select_probe_seeds(items, 4, 0.5)
    assert collect_sorted_rows(probes.select("granted", "n_words").distinct()) == [
        (8, 20)
    ]
    assert (
        probes.groupBy("seed")
        .count()
        .filter(f"count > {seed_join.COMMON_SEED}")
        .isEmpty()
    )

    texts = [prefix, f"{prefix} {' '.join(suffixes[7].split()[:2])}"]
    candidates = find_candidate_pairs(
        create_local_df(scattered, enumerate(texts), "key INT, text STRING"),
        items,
        4,
        0.5,
    )
    assert {key for key, _ in collect_sorted_rows(candidates)} == {1} and (
        1,
        7,
    ) in collect_sorted_rows(candidates)


@pytest.mark.parametrize(
    "tiling", [Tiling(3, 0.5), Tiling(2, 1.0)], ids=["half", "whole"]
)
def test_finds_all_matches_when_most_seeds_are_common(scattered, tiling):
    rng = Random(3)
    sequences = [
        rng.choices("abcd", [5, 3, 2, 1], k=rng.randint(3, 18)) for _ in range(175)
    ]
    items, texts = sequences[:150], sequences[150:]
    expected = [
        (doc_id, item_id, coverage)
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(items)
        if (
            coverage := sum(
                n for *_, n in reference_tiles(item, text, tiling.min_match)
            )
            / len(item)
        )
        >= tiling.min_coverage
    ]
    tables = documents(scattered, map(" ".join, texts)), benchmark(
        scattered, enumerate(map(" ".join, items))
    )
    matches = find_contamination(*tables, tiling, indexed_bytes=-1).selectExpr(
        "doc_id", "inline(matches)"
    )
    assert (
        len(expected) > 100
        and collect_sorted_rows(matches, "doc_id", "item_id", "coverage") == expected
    )
