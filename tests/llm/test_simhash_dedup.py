"""Tests for SimHash grouping and vantage-point trees against a brute-force pairwise comparison."""

import re
from itertools import combinations

import numpy as np
import pytest
import xxhash

from snapfold.llm.queries import simhash_near_duplicates
from snapfold.llm.simhash_dedup import drop_near_duplicates, fingerprint, simhash_groups
from snapfold.llm.vantage import VantageTree, find_close_pairs, build_bit_fields
from tests.brute_force import component_roots
from tests.helpers import bag
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    replace_words,
    make_prose,
    with_clashing_columns,
)


def reference_fingerprint(text: str | None) -> int:
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    starts = range(max(1, len(words) - 3) if words else 0)
    hashes = [
        xxhash.xxh64_intdigest(" ".join(words[i : i + 4]).encode(), 42) for i in starts
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def brute_force_dedup(rows):
    fingerprints = [reference_fingerprint(row[1]) for row in rows]
    edges = [
        pair
        for pair in combinations(set(fingerprints), 2)
        if (pair[0] ^ pair[1]).bit_count() <= 4
    ]
    roots = component_roots([*edges, *zip(fingerprints, fingerprints)])
    members = [
        (row[0], roots[fp]) for row, fp in zip(rows, fingerprints) if row[0] is not None
    ]
    min_id_by_root = {root: doc_id for doc_id, root in sorted(members, reverse=True)}
    return [
        (row[0], f"{fp:016x}", min_id_by_root.get(roots[fp]))
        for row, fp in zip(rows, fingerprints)
    ]


@pytest.mark.parametrize(
    "text",
    [
        "",
        "One",
        "a b c",
        "a b c d",
        "A b c d e",
        "É É x\x1cy\x0bz\x0c w\r\nv",
        "a " * 9,
    ],
)
def test_fingerprint_handles_short_texts_ties_and_unusual_whitespace(text):
    assert fingerprint(text.encode(), 4) == reference_fingerprint(text)


@pytest.mark.parametrize("max_distance", [0, 3, 4, 7])
def test_vantage_trees_find_all_pairs_within_hamming_distance(max_distance):
    rng = np.random.default_rng(max_distance)
    points = np.repeat(
        rng.integers(2**64, size=500, dtype=np.uint64), [900, *[4] * 499]
    )
    for _ in range(3):
        points ^= np.uint64(1) << rng.integers(64, size=len(points), dtype=np.uint64)
    actual = {
        frozenset(pair)
        for field in build_bit_fields(max_distance)
        for pair_indices in find_close_pairs(points, field, max_distance)
        for pair in zip(*map(np.ndarray.tolist, pair_indices))
    }
    is_close = np.triu(np.bitwise_count(points[:, None] ^ points) <= max_distance, 1)
    assert actual == set(map(frozenset, np.argwhere(is_close).tolist()))


def test_vantage_trees_prune_most_candidate_pairs():
    points = np.random.default_rng(0).integers(2**64, size=50_000, dtype=np.uint64)
    leaves_per_tree = [
        VantageTree.fit(points, field, 256).route(points)[1]
        for field in build_bit_fields(4)
    ]
    assert (
        sum((np.bincount(leaf_ids) ** 2).sum() for leaf_ids in leaves_per_tree)
        < 0.06 * len(points) ** 2
    )


@pytest.mark.parametrize("shard_rows", [8, 10_000])
def test_groups_match_brute_force_regardless_of_shard_size(spark, shard_rows):
    texts = [make_prose(seed, 300) for seed in range(60)]
    texts += [replace_words(texts[0], seed, 1 + seed % 3) for seed in range(150)]
    texts += [*[texts[1]] * 40, *(replace_words(text, 7) for text in texts[2:40])]
    rows = list(enumerate(texts))[::-1]
    expected = brute_force_dedup(rows)
    assert len({row[2] for row in expected}) < len({row[1] for row in expected}) - 50
    assert bag(simhash_groups(documents(spark, rows), shard_rows=shard_rows)) == bag(
        expected
    )


def test_handles_edge_case_rows_and_clashing_columns(spark):
    docs = with_clashing_columns(documents(spark, EDGE_CASE_ROWS))
    assert bag(simhash_groups(docs)) == bag(brute_force_dedup(EDGE_CASE_ROWS))

    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    expected = [EDGE_CASE_ROWS[i][:2] for i in (0, 3, 4, 7, 8, 10)]
    assert bag(deduped_df.select("doc_id", "text")) == bag(expected)


def test_handles_empty_input(spark):
    assert simhash_groups(documents(spark, [])).isEmpty()


def test_query_matches_brute_force_on_sample_data(spark, sample_root):
    data_dir = str(sample_root / "sf0.001")
    rows = spark.read.parquet(f"{data_dir}/documents.parquet").collect()
    assert bag(simhash_near_duplicates(spark, data_dir)) == bag(brute_force_dedup(rows))
