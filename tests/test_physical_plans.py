"""Tests for the physical plan properties that the jobs rely on to scale."""

import re
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from snapfold.operators import joins
from snapfold.plans.generate import JournalConfig, generate_journal
from snapfold.plans.queries import current_table_merge, enrich_delta
from snapfold.plans.refresh import refresh
from snapfold.plans.standard_plans import standard_plans
from snapfold.quality.queries import daily_key_sample
from snapfold.sources.stores import create_stores
from snapfold.streaming import queries as streaming
from tests.helpers import physical_plan


def count_shuffles_after_scan(
    df, scan_substring: str = "customer_last_name"
) -> list[int]:
    """Count the exchanges downstream of each Parquet scan that matches `scan_substring`."""
    counts, ancestors = [], {}
    for indent, node in re.findall(
        r"^([ :]*)[+:]- (.*)", physical_plan(df), re.MULTILINE
    ):
        depth = len(indent)
        ancestors = {
            level: name for level, name in ancestors.items() if level < depth
        } | {depth: node}
        if node.startswith("FileScan parquet") and scan_substring in node:
            counts.append(
                sum(name.startswith("Exchange") for name in ancestors.values())
            )
    return counts


@pytest.mark.parametrize(
    "query, state",
    [
        (current_table_merge, "/batch="),
        (streaming.stream_snapshot_upsert, "/batch="),
        (streaming.stream_account_events, "/last_records/"),
    ],
)
def test_incremental_state_is_never_shuffled(
    spark, odd_dir, monkeypatch, configure, query, state
):
    shuffle_counts = []
    original_init = DataFrameWriter.__init__

    def spy_init(writer, df):
        shuffle_counts.extend(count_shuffles_after_scan(df, state))
        original_init(writer, df)

    monkeypatch.setattr(joins, "BROADCAST_KEYS", 0)
    monkeypatch.setattr(DataFrameWriter, "__init__", spy_init)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.maxMetadataStringLength", 1000)
    query(spark, odd_dir)
    assert len(shuffle_counts) >= 2 and set(shuffle_counts) == {0}


def test_watermark_filter_is_pushed_down_to_unpartitioned_journal_scan(
    spark, odd_dir, configure
):
    configure("spark.sql.maxMetadataStringLength", 1000)
    plan = physical_plan(enrich_delta(spark, odd_dir))
    assert "GreaterThan(journal_date,2025-03-12)" in plan
    assert "landed_at" not in plan


def test_daily_sample_applies_partial_limit_before_shuffle(spark, odd_dir):
    assert "100, Partial" in physical_plan(daily_key_sample(spark, odd_dir))
