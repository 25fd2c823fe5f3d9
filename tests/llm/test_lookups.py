"""Tests that salted joins, and the operators built on them, match their broadcast equivalents."""

from datetime import UTC, datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from snapfold.llm import lookups, warc
from snapfold.llm.decontamination import find_leaks
from snapfold.llm.embedding_dedup import embedding_groups
from snapfold.llm.line_dedup import dedup_lines
from snapfold.llm.lookups import SkewHint, join_lookup
from snapfold.llm.mixing import mix_sources
from snapfold.llm.secret_scan import scan_secrets
from snapfold.llm.sharding import assign_shards
from snapfold.llm.simhash_dedup import drop_near_duplicates
from snapfold.operators import joins
from snapfold.sources.workspace import new_workspace
from tests.helpers import bag, physical_plan, table
from tests.llm.corpus import documents, replace_words, make_prose


@pytest.fixture
def shrink_limits(monkeypatch, configure):
    """Return a callable that disables broadcasts and sets the hot-key threshold to ten narrow rows."""

    def apply_limits() -> None:
        monkeypatch.setattr(joins, "BROADCAST_BYTES", -1)
        monkeypatch.setattr(lookups, "TASK_BYTES", 10 * lookups.ROW_BYTES)
        configure("spark.sql.autoBroadcastJoinThreshold", -1)

    return apply_limits


@pytest.fixture(scope="module")
def skewed(spark):
    """Return a skewed DataFrame where a third of the join keys are 7 and another third are null."""
    join_key = F.expr("CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id END")
    return spark.range(0, 1200, 1, 40).select(join_key.alias("key"))


@pytest.fixture(scope="module")
def notes(spark):
    """Return a lookup table with int rather than long keys, including a duplicate and a null."""
    return table(spark, "note long, key int", enumerate([None, 7, *range(0, 700, 7)]))


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(skewed, notes, shrink_limits, how):
    expected = bag(skewed.join(notes, "key", how))
    shrink_limits()
    joined_df = join_lookup(skewed, notes, ["key"], how)
    assert "_salt" in physical_plan(joined_df)
    assert bag(joined_df) == expected


def test_hot_keys_are_split_across_partitions(skewed, notes, shrink_limits, configure):
    shrink_limits()
    configure("spark.sql.adaptive.enabled", False)
    configure("spark.sql.shuffle.partitions", 20)
    joined_df = join_lookup(skewed, notes, ["key"], "left")
    assert (
        max(bag(joined_df.select("key", F.spark_partition_id(), "note")).values())
        <= 100
    )


def test_preserves_rows_with_wrong_skew_hint_and_too_many_hot_keys(
    skewed, notes, shrink_limits, monkeypatch
):
    expected = bag(skewed.join(notes, "key", "left"))
    shrink_limits()
    monkeypatch.setattr(lookups, "MAX_HOT_KEYS", 1)
    for skew_hint in None, SkewHint(notes, 5000), SkewHint(skewed.limit(0)):
        assert bag(join_lookup(skewed, notes, ["key"], "left", skew_hint)) == expected


def leaks(docs):
    benchmark_rows = [(1, make_prose(1, 30)), (2, make_prose(2, 30))]
    return find_leaks(
        docs, table(docs.sparkSession, "item_id long, text string", benchmark_rows)
    )


def shards(docs):
    return assign_shards(docs, 2000)


def archived(docs):
    spark = docs.sparkSession
    raw_dir, seekable_dir = (
        f"{new_workspace(spark, 'test')}/archives" for _ in range(2)
    )
    pages_df = docs.select("doc_id", "source", "text").toDF("page_id", "url", "html")
    warc.write_pages(pages_df, raw_dir, datetime(2025, 5, 1, tzinfo=UTC))
    warc.normalise_archives(spark, raw_dir, seekable_dir)
    return warc.compute_page_digests(
        warc.fetch_records(warc.read_index(spark, seekable_dir), seekable_dir)
    )


def vector_groups(docs):
    rng = np.random.default_rng(0)
    vectors = [
        *np.ones((30, 8)),
        *rng.normal(1, 0.02, (30, 8)),
        *rng.normal(0, 1, (30, 8)),
    ]
    rows = [(i, vector.tolist(), i % 4 > 0 or None) for i, vector in enumerate(vectors)]
    schema = "vec_id long, embedding array<double>, label boolean"
    return embedding_groups(table(docs.sparkSession, schema, rows))


OPERATORS = dedup_lines, drop_near_duplicates, mix_sources, scan_secrets


@pytest.mark.parametrize(
    "operator", [*OPERATORS, leaks, shards, archived, vector_groups]
)
def test_operators_return_same_rows_with_salted_joins(spark, shrink_limits, operator):
    # The token is a fake credential for this test.
    shared_text = f"{make_prose(1, 30)}\n{make_prose(3, 80)}\ntoken = q8Zr2Lw9Xc4Vb7Nm"
    texts = [shared_text] * 30 + [None] * 15
    texts += [replace_words(shared_text, seed) for seed in range(30)] + [
        make_prose(seed) for seed in range(10, 25)
    ]
    rows = [
        (i, text, ("web", None, f"site {i}")[i % 3]) for i, text in enumerate(texts)
    ]
    docs = documents(spark, rows)

    def run_operator():
        return bag(operator(docs).select(F.to_json(F.struct("*"))))

    expected = run_operator()
    shrink_limits()
    assert run_operator() == expected
