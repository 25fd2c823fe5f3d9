"""Test benchmark leak detection against a brute-force comparison of all windows and items."""

import random
import re
from collections import Counter

import pytest

from snapfold.llm.decontamination import (
    LeakSearchConfig,
    drop_contaminated,
    find_leaks,
    join_within_radius,
)
from snapfold.llm.queries import benchmark_leaks
from snapfold.operators import joins
from tests.helpers import bag, table
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    replace_words,
    make_prose,
    with_clashing_columns,
)

ITEM_SCHEMA = "item_id long, text string"
ITEMS = [(size, make_prose(size, size)) for size in (3, 5, 14, 40, 70, 120)]
ITEMS += [
    (200, "la " * 12 + make_prose(200, 9)),
    (201, make_prose(40, 40)),
    (202, None),
    (203, "?!"),
]


def tokens(text):
    return re.findall(r"[^\W_]+", (text or "").lower())


def weights(words):
    return Counter(
        tuple(words[start : start + 5]) for start in range(max(1, len(words) - 4))
    )


def brute_force_best_windows(rows, items=ITEMS):
    """Yield the best window for each document-item pair that meets the similarity threshold."""
    for doc_id, text in rows:
        words = tokens(text)
        for item_id, item in items:
            size, item_shingles = len(tokens(item)), weights(tokens(item))
            windows = [
                weights(words[i : i + size])
                for i in range(max(1, len(words) - size + 1))
            ]
            scores = [
                (item_shingles & window).total() / (item_shingles | window).total()
                for window in windows
            ]
            if size and max(scores) >= 0.8:
                yield doc_id, item_id, max(scores), scores.index(max(scores)), size


def make_contaminated_rows():
    passages = [item for _, item in ITEMS if item]
    passages += [passage.upper().replace(" ", ",\n") for passage in passages]
    passages += [
        replace_words(make_prose(size, size), seed)
        for size in (40, 70, 120)
        for seed in range(8)
    ]
    passages += [make_prose(70, length) for length in (30, 58, 66)] + ["la " * 40]
    texts = [
        f"{make_prose(500 + n, n)} {passage} {make_prose(600 + n, 9)}"
        for n, passage in enumerate(passages)
    ]
    return list(
        enumerate([*texts, *passages, f"{passages[2]} {passages[3]} {passages[2]}"])
    )


def listed(result):
    return bag((row.doc_id, *leak) for row in result.collect() for leak in row.leaks)


@pytest.mark.parametrize("large_benchmark", [False, True])
def test_wide_radius_matches_brute_force(spark, monkeypatch, large_benchmark):
    if large_benchmark:
        monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    rows = make_contaminated_rows()
    config = LeakSearchConfig(radius=31, blocks=16)
    actual = find_leaks(
        documents(spark, rows), table(spark, ITEM_SCHEMA, ITEMS), config
    )
    assert listed(actual) == bag(brute_force_best_windows(rows))


def test_default_radius_has_high_recall_and_no_false_positives(spark):
    rows = make_contaminated_rows()
    actual = listed(
        find_leaks(documents(spark, rows), table(spark, ITEM_SCHEMA, ITEMS))
    )
    actual, expected = (
        {leak[:2] for leak in leaks}
        for leaks in (actual, brute_force_best_windows(rows))
    )
    assert actual <= expected and len(actual) >= 0.97 * len(expected)


def test_default_radius_matches_brute_force_at_threshold(spark):
    items = [(seed, make_prose(seed, 49)) for seed in range(300, 320)]
    rows = list(
        enumerate(replace_words(item, seed) for _, item in items for seed in range(30))
    )
    expected = list(brute_force_best_windows(rows, items))
    assert sum(leak[2] == 0.8 for leak in expected) > 400
    actual = find_leaks(documents(spark, rows), table(spark, ITEM_SCHEMA, items))
    assert actual.filter("contaminated").count() == len(rows)
    assert listed(actual) == bag(expected)


@pytest.mark.parametrize("large_benchmark", [False, True])
def test_finds_leaks_outside_search_radius(spark, monkeypatch, large_benchmark):
    if large_benchmark:
        monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    similar_items = [
        (seed, f"{make_prose(400, 27)} {make_prose(seed, 7)}")
        for seed in range(401, 407)
    ]
    # Worst case: these omit the rarest shingles, and as many as the threshold allows.
    truncated_rows = [
        (item_id, " ".join(item.split()[:28])) for item_id, item in similar_items
    ]
    rows = [*make_contaminated_rows(), *truncated_rows]
    items = [*ITEMS, *similar_items]
    expected = list(brute_force_best_windows(rows, items))
    assert all(
        (item_id, item_id, 0.8, 0, 34) in expected for item_id, _ in similar_items
    )
    actual = find_leaks(
        documents(spark, rows),
        table(spark, ITEM_SCHEMA, items),
        LeakSearchConfig(radius=0),
    )
    assert listed(actual) == bag(expected)


@pytest.mark.parametrize("radius, blocks", [(3, 4), (15, 8), (23, 8), (9, 4)])
def test_join_returns_each_pair_within_hamming_radius_once(spark, radius, blocks):
    rng = random.Random(radius)
    items = [rng.getrandbits(64) for _ in range(10)]
    bit_flips = (rng.sample(range(64), radius + rng.randint(-2, 1)) for _ in range(500))
    windows = {rng.choice(items) ^ sum(1 << bit for bit in bits) for bits in bit_flips}
    actual = join_within_radius(
        table(
            spark,
            "size int, fingerprint long",
            [(1, value - 2**63) for value in windows],
        ),
        table(
            spark, "size int, item_print long", [(1, value - 2**63) for value in items]
        ),
        radius,
        blocks,
    )
    pairs = [(a, b) for a in windows for b in items if (a ^ b).bit_count() <= radius]
    expected = bag((a - 2**63, b - 2**63) for a, b in pairs)
    assert bag(actual.select("fingerprint", "item_print")) == expected


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    leak = make_prose(14, 14)
    contaminated_rows = [
        (1, f"{make_prose(1, 150_000)} {leak}"),
        (None, leak),
        (905, leak),
        *[(2, leak)] * 2,
    ]
    docs = with_clashing_columns(
        documents(spark, [*EDGE_CASE_ROWS, *contaminated_rows])
    )
    benchmark = with_clashing_columns(
        table(spark, ITEM_SCHEMA, [*ITEMS, *ITEMS, (None, leak)])
    )

    flags = find_leaks(docs, benchmark).selectExpr(
        "doc_id", "contaminated", "size(leaks)"
    )
    expected = [(row[0], False, 0) for row in EDGE_CASE_ROWS] + [
        (row[0], True, 2) for row in contaminated_rows
    ]
    assert bag(flags) == bag(expected)
    clean_docs = with_clashing_columns(documents(spark, EDGE_CASE_ROWS))
    assert bag(drop_contaminated(docs, benchmark)) == bag(clean_docs)


def test_handles_empty_inputs(spark):
    assert find_leaks(documents(spark, []), table(spark, ITEM_SCHEMA, ITEMS)).isEmpty()
    assert (
        not find_leaks(documents(spark, [(1, "a")]), table(spark, ITEM_SCHEMA, []))
        .first()
        .contaminated
    )


def test_query_flags_documents_containing_benchmark_items(spark, sample_dir):
    docs, items = (
        dict(
            row[:2]
            for row in spark.read.parquet(f"{sample_dir}/{name}.parquet").collect()
        )
        for name in ("documents", "benchmark")
    )
    expected_ids = {
        doc_id
        for doc_id, text in docs.items()
        if any(item in text for item in items.values())
    }
    flagged = benchmark_leaks(spark, sample_dir).filter("contaminated").collect()
    assert expected_ids and {row.doc_id for row in flagged} == expected_ids
