"""Tests for line deduplication against a brute-force pairwise comparison."""

import random
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from snapfold.llm import line_dedup
from snapfold.llm.line_dedup import LINE_COLUMNS, dedup_lines
from snapfold.llm.minhash import MinHash
from snapfold.operators import joins
from tests.brute_force import component_roots
from tests.helpers import bag, table
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    replace_words,
    make_prose,
    with_clashing_columns,
)


def shingles(line: str) -> set[str]:
    return {line[start : start + 8] for start in range(max(1, len(line) - 7))}


def jaccard(left: set, right: set) -> float:
    return len(left & right) / len(left | right)


def band_keys(spark, lines) -> dict[str, set[int]]:
    lines = sorted(lines)
    keys_df = MinHash().band_keys(
        table(spark, "node long, line string", enumerate(lines))
    )
    return {lines[row.node]: set(row["keys"]) for row in keys_df.collect()}


def expected_texts(spark, rows):
    """Yield deduplicated documents by comparing every pair of lines that shares an LSH band."""
    keys = band_keys(
        spark, {line.strip().lower() for _, text in rows for line in text.split("\n")}
    )
    shingle_sets = {line: shingles(line) for line in keys}
    edges = [
        (left, right)
        for left, right in combinations(keys, 2)
        if keys[left] & keys[right]
        and jaccard(shingle_sets[left], shingle_sets[right]) >= 0.8
    ]
    roots = component_roots([*edges, *zip(keys, keys)])
    seen = set()
    for doc_id, text in sorted(rows):
        retained_lines = []
        for line in text.split("\n"):
            if not line.strip() or roots[line.strip().lower()] not in seen:
                retained_lines.append(line)
            seen.add(roots[line.strip().lower()])
        yield doc_id, "\n".join(retained_lines)


@pytest.mark.parametrize("crowded", [False, True])
def test_dedup_matches_brute_force_within_lsh_buckets(
    spark, monkeypatch, configure, crowded
):
    if crowded:
        monkeypatch.setattr(line_dedup, "_BLOCK_ROWS", 5)
        monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
        configure("spark.sql.autoBroadcastJoinThreshold", -1)
    rng = random.Random(4)
    lines = [make_prose(seed, rng.choice([1, 3, 30, 200])) for seed in range(80)]
    lines += [
        replace_words(make_prose(99, 36), seed, 1 + seed % 4) for seed in range(160)
    ]
    for seed in range(40):
        lines.append(replace_words(lines[-1], seed))
    lines += [
        *(f" {line.upper()}\r" for line in lines[:20]),
        *[lines[3]] * 90,
        *["", " "] * 9,
    ]
    rng.shuffle(lines)
    rows = [(doc_id, "\n".join(lines[doc_id::60])) for doc_id in range(60)]
    deduped_df = dedup_lines(documents(spark, rows))
    assert bag(deduped_df.select("doc_id", "text")) == bag(expected_texts(spark, rows))


def test_lsh_recall_is_high_just_above_threshold(spark):
    originals = [make_prose(seed, [22, 45, 90, 400][seed % 4]) for seed in range(1200)]
    pairs = [
        (line, replace_words(line, 1, round(line.count(" ") / 21)))
        for line in originals
    ]
    pairs = [pair for pair in pairs if 0.8 <= jaccard(*map(shingles, pair)) < 0.85]
    periodic_pairs = [("-" * 300, "-" * 9000), ("ab cd " * 80, "ab cd " * 4000)]
    keys = band_keys(spark, {line for pair in pairs + periodic_pairs for line in pair})
    assert len(pairs) > 500
    assert sum(bool(keys[left] & keys[right]) for left, right in pairs) >= 0.98 * len(
        pairs
    )
    assert all(keys[left] == keys[right] for left, right in periodic_pairs)


@pytest.mark.parametrize("shortest, longest", [(15, 25), (26, 40)])
def test_lsh_recall_on_short_lines_matches_independent_minhashes(
    spark, shortest, longest
):
    rng = random.Random(shortest)
    originals = [
        make_prose(seed, 20)[: rng.randint(shortest, longest)] for seed in range(4000)
    ]
    pairs = [(line, line[:-n] + "#" * n) for line in originals for n in (1, 2, 3)]
    scores = {
        pair: score for pair in pairs if (score := jaccard(*map(shingles, pair))) >= 0.8
    }
    keys = band_keys(spark, {line for pair in scores for line in pair})
    actual_matches = sum(bool(keys[left] & keys[right]) for left, right in scores)
    expected_matches = sum(1 - (1 - score**4) ** 8 for score in scores.values())
    assert len(scores) > 3000
    assert actual_matches >= 0.995 * expected_matches


def repetitive_pairs():
    """Yield synthetic line pairs that repeat a word around a phrase, with different repeat counts."""
    for seed in range(40):
        word = f"w{seed}ord "
        phrase = f"{make_prose(seed, 4).lower()} "
        yield f"{word * 400}{phrase}{word * 400}end", f"{word * 400}{phrase}{word * 380}end"


def test_lines_with_equal_shingles_are_duplicates_regardless_of_repetition(spark):
    pairs = list(repetitive_pairs())
    assert all(shingles(left) == shingles(right) for left, right in pairs)
    keys = band_keys(spark, {line for pair in pairs for line in pair})
    assert sum(keys[left] == keys[right] for left, right in pairs) == len(pairs)
    deduped_df = dedup_lines(documents(spark, enumerate(map("\n".join, pairs))))
    assert [row.removed_lines for row in deduped_df.collect()] == [[1]] * len(pairs)


def test_handles_edge_case_rows_and_clashing_columns(spark):
    rows = [
        *EDGE_CASE_ROWS,
        (None, f"{make_prose(906)}\n\nonly here"),
        (909, replace_words(EDGE_CASE_ROWS[3][1], 1)),
    ]
    docs = with_clashing_columns(documents(spark, rows))
    deduped_df = dedup_lines(docs)
    assert deduped_df.columns == [*docs.drop("n_lines").columns, *LINE_COLUMNS]

    changed_df = deduped_df.filter(F.col("n_removed") > 0).select(
        "doc_id", "text", "n_lines"
    )
    assert bag(changed_df) == bag(
        [(906, "", 1), (None, "\nonly here", 3), (909, "", 1)]
    )
    unchanged_df = deduped_df.filter(F.col("n_removed") == 0).select(
        "doc_id", "text", "source"
    )
    assert bag(unchanged_df) == bag(EDGE_CASE_ROWS[:6] + EDGE_CASE_ROWS[7:])


def test_handles_empty_input(spark):
    assert dedup_lines(documents(spark, [])).isEmpty()
