"""Test Bloom filter joins against plain joins."""

import pytest
from pyspark.sql import functions as F

from snapfold.llm import findings
from snapfold.llm.findings import join_findings
from snapfold.operators import joins
from tests.helpers import bag, physical_plan, table


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("route", ["broadcast", "sieve", "shuffle"])
def test_each_join_strategy_matches_plain_join(spark, monkeypatch, route, how):
    if route != "broadcast":
        monkeypatch.setattr(joins, "BROADCAST_BYTES", -1)
    if route == "shuffle":
        monkeypatch.setattr(findings, "MAX_WORDS", 1)
    df = table(
        spark, "place long, key long", enumerate([None, *[7] * 200, *range(-200, 200)])
    )
    findings_df = table(
        spark, "note long, key long", enumerate([None, 7, *range(0, 700, 7)])
    )
    joined_df = join_findings(df, findings_df, "key", how)
    assert ("_seen" in physical_plan(joined_df)) == (route == "sieve")
    assert bag(joined_df) == bag(df.join(findings_df, "key", how))


def test_bloom_filter_join_handles_empty_inputs(spark, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", -1)
    non_empty_df = spark.range(5)
    empty_df = spark.range(0)
    assert bag(join_findings(non_empty_df, empty_df, "id", "left_anti")) == bag(
        non_empty_df
    )
    assert join_findings(non_empty_df, empty_df, "id").isEmpty()
    assert join_findings(empty_df, non_empty_df, "id", "left_anti").isEmpty()


def test_bloom_filter_has_low_false_positive_rate(spark):
    docs = spark.range(100_000).select(
        F.struct("id", F.xxhash64("id").alias("hash")).alias("doc")
    )
    candidate_df, unmatched_df = findings._split_by_bloom_filter(
        docs, docs.filter("doc.id < 4000"), "doc", words=1000
    )
    assert 4000 <= candidate_df.count() < 5500
    assert candidate_df.count() + unmatched_df.count() == 100_000
