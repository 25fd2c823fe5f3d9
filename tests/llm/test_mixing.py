"""Tests for Poisson resampling: copy counts, source proportions and shuffle order."""

import math
from collections import Counter
from itertools import accumulate, count, pairwise

import pytest
from pyspark.sql import functions as F

from snapfold.llm.mixing import MIX_COLUMNS, mix_sources, poisson_quantile
from snapfold.llm.queries import mixed_sources
from tests.brute_force import group_rows
from tests.helpers import bag, table
from tests.llm.corpus import EDGE_CASE_ROWS, documents, with_clashing_columns

SOURCES = [*["web"] * 16, "books", "books", None, "spam"]
ROWS = [
    (doc_id, "x" * (9 + doc_id % 7), SOURCES[doc_id % 20]) for doc_id in range(20_000)
]


def reference_quantile(mean: float, probability: float) -> int:
    pmf = (math.exp(k * math.log(mean) - mean - math.lgamma(k + 1)) for k in count())
    return next(k for k, cdf in enumerate(accumulate(pmf)) if cdf > probability)


def source_shares(rows) -> dict:
    sizes = Counter()
    for row in rows:
        sizes[row.source] += len(row.text) + 1
    return {source: size / sizes.total() for source, size in sizes.items()}


def test_poisson_quantile_matches_reference_for_extreme_means(spark):
    cases = [
        (m, p)
        for m in (1e-6, 0.3, 1.0, 7.5, 900.0, 2e4)
        for p in (1e-9, 0.2, 0.5, 1 - 1e-7)
    ]
    input_df = table(spark, "mean double, p double", [*cases, (0.0, 0.999)])
    result_df = input_df.withColumn("k", poisson_quantile(F.col("mean"), F.col("p")))
    assert bag(result_df) == bag(
        [*((*case, reference_quantile(*case)) for case in cases), (0.0, 0.999, 0)]
    )


def test_mix_matches_weights_with_poisson_counts_and_shuffled_order(spark):
    weights = {"web": 2, "books": 5, None: 3, "absent": 9}
    mixed_rows = mix_sources(documents(spark, ROWS), weights).collect()
    assert source_shares(mixed_rows) == pytest.approx(
        {"web": 0.2, "books": 0.5, None: 0.3}, abs=0.015
    )
    assert len(mixed_rows) == pytest.approx(len(ROWS), rel=0.03)

    book_copy_counts = Counter(
        row.doc_id for row in mixed_rows if row.source == "books"
    )
    assert sum(n * n for n in book_copy_counts.values()) / 2000 - 25 == pytest.approx(
        5, abs=1.5
    )
    assert [row.shuffle_key for row in mixed_rows] == sorted(
        row.shuffle_key for row in mixed_rows
    )
    assert source_shares(mixed_rows[:2000]) == pytest.approx(
        source_shares(mixed_rows), abs=0.04
    )
    assert sum(prev.doc_id == curr.doc_id for prev, curr in pairwise(mixed_rows)) < 20


def test_result_depends_on_seed_not_partitioning(spark):
    docs = documents(spark, ROWS[:2000])
    mixed_rows = mix_sources(docs).collect()
    assert source_shares(mixed_rows)["web"] == pytest.approx(
        4 / (6 + math.sqrt(2)), abs=0.04
    )
    assert mix_sources(docs.repartition(7)).collect() == mixed_rows
    assert mix_sources(docs, seed=1).collect() != mixed_rows


def test_handles_edge_case_rows_and_heavy_upsampling(spark):
    docs = with_clashing_columns(
        documents(spark, [*EDGE_CASE_ROWS, (1, "x" * 99, "tiny")])
    )
    mixed_df = mix_sources(
        docs, {"tiny": 1, "web": 0.1, None: 0.1, "books": 30}, epochs=12
    )
    assert mixed_df.columns == [*docs.drop(*MIX_COLUMNS).columns, *MIX_COLUMNS]
    copies_by_doc = group_rows(mixed_df.collect(), "doc_id", "text")
    assert set(copies_by_doc) == {(1, "x" * 99), *(row[:2] for row in EDGE_CASE_ROWS)}
    assert len(copies_by_doc[1, "x" * 99]) > 3000
    for (doc_id, _), rows in copies_by_doc.items():
        expected_copy_numbers = [*range(1, rows[0].copies + 1)] * (
            2 if doc_id == 905 else 1
        )
        assert sorted(row["copy"] for row in rows) == sorted(expected_copy_numbers)


def test_handles_empty_input_and_empty_or_negative_weights(spark):
    assert mix_sources(documents(spark, [])).isEmpty()
    assert mix_sources(documents(spark, ROWS[:50]), {}).isEmpty()
    with pytest.raises(ValueError, match="not negative"):
        mix_sources(documents(spark, []), {"web": -1})


def test_query_samples_about_one_epoch(spark, sample_dir):
    doc_count = spark.read.parquet(f"{sample_dir}/documents.parquet").count()
    assert mixed_sources(spark, sample_dir).count() == pytest.approx(
        doc_count, rel=0.15
    )
