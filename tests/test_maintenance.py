"""Tests for the persisted output and idempotency of the load and maintenance jobs."""

from datetime import date, timedelta
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from snapfold.catalog import discover_queries, get_query_parameters
from snapfold.maintenance import repairs
from snapfold.maintenance.backfill import backfill, weekly_versions
from snapfold.maintenance.compaction import compact_journal
from snapfold.operators.days import filter_latest_version
from snapfold.plans import daily
from snapfold.plans.current_table import CURRENT_ROW_SCHEMA, merge_batch
from snapfold.schema import SNAPSHOT_FIELDS
from snapfold.sources.batches import BatchTable
from snapfold.sources.snapshots import SnapshotStore
from snapfold.sources.stores import create_stores
from tests.brute_force import sort_oldest_first
from tests.helpers import bag, file_mtimes

QUERIES_WITH_PATH = {
    name: query
    for name, query in discover_queries().items()
    if "path" in [param.name for param in get_query_parameters(query)]
}


def rebuilt(records, plans):
    """Compute the expected snapshot rows from journal records in plain Python."""
    plans_by_name = {plan["subscription"]: plan for plan in plans}
    matched_rows = (
        row
        for row in sort_oldest_first(records)
        if row["subscription"] in plans_by_name
    )
    latest_by_id = {
        row["id"]: row | plans_by_name[row["subscription"]] for row in matched_rows
    }
    return bag([row[name] for name in SNAPSHOT_FIELDS] for row in latest_by_id.values())


def snapshot_rows(df):
    return bag(df.select(*SNAPSHOT_FIELDS))


@pytest.fixture
def store(spark, tmp_path) -> SnapshotStore:
    return SnapshotStore(spark, str(tmp_path))


def test_resumed_backfill_writes_only_uncommitted_versions(odd_tables, odd_rows, store):
    versions = weekly_versions(odd_tables.journal)[-3:]
    assert backfill(store, odd_tables.journal, odd_tables.plans, versions) == versions
    Path(store.root, f"date={versions[1]}", "_SUCCESS").unlink()
    committed_mtimes = file_mtimes(Path(store.root, f"date={versions[2]}"))

    assert backfill(store, odd_tables.journal, odd_tables.plans, versions) == [
        versions[1]
    ]
    assert backfill(store, odd_tables.journal, odd_tables.plans, versions) == []
    assert committed_mtimes.items() <= file_mtimes(store.root).items()
    for version in versions:
        records = [
            row for row in odd_rows["registers"] if row["journal_date"] <= version
        ]
        assert snapshot_rows(store.read(version)) == rebuilt(
            records, odd_rows["subscriptions"]
        )


def test_backfill_carries_forward_rows_from_previous_version(odd_tables, store):
    store.write(
        odd_tables.leftovers.limit(1).withColumn("id", F.lit(10**10)), date(2025, 3, 1)
    )
    backfill(
        store,
        odd_tables.journal,
        odd_tables.plans,
        [date(2025, 2, 1), date(2025, 3, 9)],
    )
    account_versions_df = (
        store.history().filter(F.col("id") == 10**10).select("snapshot_date")
    )
    assert bag(account_versions_df) == bag([(date(2025, 3, 1),), (date(2025, 3, 9),)])


def test_long_backfill_avoids_write_sort_and_limits_split_size(
    odd_tables, odd_rows, store, monkeypatch
):
    conf = store.spark.conf
    writes = []
    original_write = SnapshotStore.write_unmarked
    conf_keys = (
        "spark.sql.maxConcurrentOutputFileWriters",
        "spark.sql.files.maxPartitionBytes",
    )
    original_conf = [conf.get(key) for key in conf_keys]

    def spy_on_write(target_store, df):
        partitions = df.select("snapshot_date").distinct().count()
        writes.append(
            (partitions, *(int(conf.get(key).rstrip("b")) for key in conf_keys))
        )
        original_write(target_store, df)

    monkeypatch.setattr(SnapshotStore, "write_unmarked", spy_on_write)
    latest_version = weekly_versions(odd_tables.journal)[-1]
    versions = [latest_version - timedelta(days) for days in range(19, -1, -1)]
    assert backfill(store, odd_tables.journal, odd_tables.plans, versions) == versions

    # Spark sorts a task's rows by output partition unless the writer limit exceeds the partition count.
    assert writes and all(
        partitions < max_writers and split_bytes <= 2**24
        for partitions, max_writers, split_bytes in writes
    )
    assert [conf.get(key) for key in conf_keys] == original_conf
    for version in versions:
        records = [
            row for row in odd_rows["registers"] if row["journal_date"] <= version
        ]
        assert snapshot_rows(store.read(version)) == rebuilt(
            records, odd_rows["subscriptions"]
        )


@pytest.mark.parametrize("name", QUERIES_WITH_PATH)
def test_job_is_idempotent_on_same_path(spark, odd_dir, tmp_path, name):
    first_run, second_run = (
        bag(QUERIES_WITH_PATH[name](spark, odd_dir, path=f"{tmp_path}/kept"))
        for _ in range(2)
    )
    if name == "current_table_merge":
        assert {(*row[1:3], *row[4:]) for row in second_run} == {
            (0, 0, *max(first_run)[4:])
        }
    else:
        assert first_run and second_run == first_run


def test_late_record_repair_patches_copy_of_latest_version(odd_tables, store):
    history_df = odd_tables.history
    patches_df = repairs.repair_late_records(
        history_df, odd_tables.journal, odd_tables.plans, store
    )
    existing_rows = snapshot_rows(filter_latest_version(history_df))
    expected_by_id = {
        row[0]: row for row in [*existing_rows, *snapshot_rows(patches_df)]
    }
    assert not patches_df.isEmpty()
    assert snapshot_rows(store.read(date(2025, 3, 12))) == bag(expected_by_id.values())


def test_reissue_overwrites_latest_version(odd_tables, odd_rows, store):
    reissues = odd_rows["register_reissues"]
    reissue_dates = {row["journal_date"] for row in reissues}
    store.write(odd_tables.leftovers, max(reissue_dates))
    repairs.rebuild_after_reissue(
        odd_tables.journal, odd_tables.reissues, odd_tables.plans, store
    )

    records = reissues + [
        row for row in odd_rows["registers"] if row["journal_date"] not in reissue_dates
    ]
    assert snapshot_rows(store.history()) == rebuilt(records, odd_rows["subscriptions"])


def test_reenriching_its_own_output_updates_nothing(spark, odd_tables, tmp_path):
    first_store, second_store = (
        SnapshotStore(spark, str(tmp_path / name)) for name in ("first", "second")
    )
    first_df = repairs.reenrich(odd_tables.history, odd_tables.plans, first_store)
    second_df = repairs.reenrich(first_store.history(), odd_tables.plans, second_store)

    assert {row.plan_status for row in first_df.collect()} == {
        "current",
        "updated",
        "retired",
    }
    assert {row.plan_status for row in second_df.collect()} == {"current", "retired"}
    assert snapshot_rows(second_store.history()) == snapshot_rows(first_df)
    with pytest.raises(FileExistsError):
        repairs.reenrich(first_store.history(), odd_tables.plans, first_store)


def test_compacted_journal_rebuilds_same_snapshot_for_any_plans(odd_tables, odd_rows):
    watermark = date(2025, 3, 12)
    compacted_df = compact_journal(odd_tables.journal, watermark)
    compacted_rows = [row.asDict() for row in compacted_df.collect()]
    assert len(compacted_rows) < 0.7 * len(odd_rows["registers"])
    assert bag(compact_journal(compacted_df, watermark)) == bag(compacted_df)
    for plan_names in (["Fir"], ["Alder", "Retired", ""], ["Birch", "alder", "Érable"]):
        plans = [
            {"subscription": name, "number_of_channels": 1, "extras": None}
            for name in plan_names
        ]
        assert rebuilt(compacted_rows, plans) == rebuilt(odd_rows["registers"], plans)


def test_merge_batch_is_atomic_and_idempotent(spark, odd_tables, odd_rows, tmp_path):
    current_table = BatchTable(spark, str(tmp_path), CURRENT_ROW_SCHEMA)
    journal_df = odd_tables.journal
    plans_df = odd_tables.plans
    is_recent = F.col("journal_date") > date(2025, 3, 15)
    merge_batch(current_table, journal_df.filter(is_recent), plans_df, 0)
    with pytest.raises(Exception, match="disk full"):
        failing_df = journal_df.withColumn(
            "cost", F.raise_error("disk full").cast("long")
        )
        merge_batch(current_table, failing_df, plans_df, 1)
    assert current_table.newest() == 0

    late_stats, replay_stats = (
        merge_batch(current_table, journal_df.filter(~is_recent), plans_df, n)
        for n in (1, 2)
    )
    assert late_stats.inserted_keys > 0 and late_stats.replaced_keys == 0
    assert replay_stats.stale_keys == late_stats.inserted_keys + late_stats.stale_keys
    expected = rebuilt(odd_rows["registers"], odd_rows["subscriptions"])
    assert snapshot_rows(current_table.read_newest()) == expected


def test_retried_daily_load_matches_uninterrupted_run(spark, odd_tables):
    deliveries = [odd_tables.journal, odd_tables.reissues]
    failing_df = odd_tables.reissues.withColumn(
        "cost", F.raise_error("disk full").cast("long")
    )
    baseline_paths, retry_paths = (
        create_stores(spark, history=odd_tables.history) for _ in range(2)
    )

    report = daily.load_day(spark, baseline_paths, odd_tables.editions, deliveries)
    with pytest.raises(Exception, match="disk full"):
        daily.load_day(
            spark, retry_paths, odd_tables.editions, [odd_tables.journal, failing_df]
        )
    assert daily.load_day(spark, retry_paths, odd_tables.editions, deliveries) == report
    baseline_store, retry_store = (
        SnapshotStore(spark, paths.snapshots) for paths in (baseline_paths, retry_paths)
    )
    assert bag(baseline_store.history()) == bag(retry_store.history())
