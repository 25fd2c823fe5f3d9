"""Tests that streaming jobs neither lose nor duplicate data, regardless of restarts or batching."""

import json
import os
from datetime import datetime, timedelta
from functools import partial
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from snapfold.sources.batches import BatchTable
from snapfold.streaming import accounts, bursts, monitors, queries, runner
from tests.brute_force import group_rows
from tests.helpers import assert_matches_sql, bag, may_date, table


@pytest.fixture
def crashing(monkeypatch):
    """Simulate a crash after each drain by deleting the last commit file and rerunning that batch."""
    original_drain = runner.StreamJob.drain

    def drain_twice(job, checkpoint_dir):
        batch_id = original_drain(job, checkpoint_dir).lastProgress["batchId"]
        for commit_file in Path(checkpoint_dir, "commits").iterdir():
            if commit_file.name.lstrip(".").split(".")[0] == str(batch_id):
                commit_file.unlink()
        return original_drain(job, checkpoint_dir)

    monkeypatch.setattr(runner.StreamJob, "drain", drain_twice)


def test_account_events_match_sql_with_hot_keys_and_batch_retries(
    spark, odd_dir, crashing, tiny_slices
):
    assert_matches_sql(spark, queries.stream_account_events, odd_dir)


def test_account_events_match_sql_across_full_and_incremental_state_snapshots(
    spark, odd_dir, monkeypatch
):
    monkeypatch.setattr(accounts, "FULL_MEMORY_EVERY", 3)
    monkeypatch.setattr(queries, "replay", partial(runner.replay, count=7))
    assert_matches_sql(spark, queries.stream_account_events, odd_dir)


def test_daily_counts_include_all_rows_within_watermark(
    spark, odd_dir, odd_rows, known_plans, crashing
):
    journal = odd_rows["registers"]

    def is_within_watermark(row):
        seen_dates = (
            other["journal_date"]
            for other in journal
            if other["landed_at"] <= row["landed_at"]
        )
        return max(seen_dates) - row["journal_date"] <= timedelta(days=3)

    rows = queries.stream_daily_plan_counts(spark, odd_dir).collect()
    counts = {row[:2]: row[2:] for row in rows}
    assert len(counts) == len(rows)
    matched_rows = (row for row in journal if row["subscription"] in known_plans)
    for group_key, records in group_rows(
        matched_rows, "journal_date", "subscription"
    ).items():
        row_count, active_count = counts.pop(group_key, (0, 0))
        active_records = [row for row in records if row["active"]]
        assert sum(map(is_within_watermark, records)) <= row_count <= len(records)
        assert (
            sum(map(is_within_watermark, active_records))
            <= active_count
            <= len(active_records)
        )
    assert not counts


def test_state_store_limits_partitions_and_evicts_expired_dates(
    spark, odd_tables, tmp_path, configure
):
    configure("spark.sql.shuffle.partitions", 500)
    schema = "journal_date date, subscription string, active boolean"
    input_dir = str(tmp_path / "in")
    counts_table = BatchTable(
        spark, str(tmp_path / "counts"), monitors.DAILY_COUNT_SCHEMA
    )
    for days in ([1, 2, 5], [1, 2]):
        batch_df = table(spark, schema, [(may_date(day), "Fir", True) for day in days])
        batch_df.write.mode("append").parquet(input_dir)
        stream_df = spark.readStream.schema(schema).parquet(input_dir)
        job = monitors.daily_counts_job(stream_df, odd_tables.plans, counts_table)
        progress = job.drain(str(tmp_path / "progress")).lastProgress

    state_metrics = progress["stateOperators"][0]
    assert (state_metrics["numRowsTotal"], state_metrics["numShufflePartitions"]) == (
        2,
        4,
    )
    assert spark.conf.get("spark.sql.shuffle.partitions") == "500"
    counts_by_date = dict(
        counts_table.read_newest().select("journal_date", "row_count").collect()
    )
    assert counts_by_date == {may_date(1): 1, may_date(2): 2, may_date(5): 1}


def test_late_record_merges_two_sessions_across_midnight(spark, tmp_path):
    start = datetime(2025, 5, 1, 23, 30)
    session_gap = timedelta(minutes=30)
    next_session_start = start + 3 * session_gap + timedelta(microseconds=1)
    arrivals = [
        (start, 1),
        (start + 2 * session_gap, 1),
        (next_session_start, 1),
        (start + session_gap, 2),
    ]
    events_df = table(
        spark, "landed_at timestamp_ntz, batch int", arrivals
    ).withColumns({"id": F.lit(1).cast("long"), "active": F.col("batch") == 1})
    sessions = bursts.sessions_table(spark, str(tmp_path))
    runner.replay(
        events_df,
        F.col("batch"),
        lambda stream_df: bursts.bursts_job(stream_df, sessions),
        count=2,
    )
    assert bag(bursts.read_bursts(sessions)) == bag(
        [(1, start, start + 2 * session_gap, 3, 1)]
    )
