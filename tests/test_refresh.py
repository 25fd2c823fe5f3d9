"""End-to-end refresh tests against on-disk stores. All accounts and corrupt lines are synthetic."""

import random
from dataclasses import replace
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from snapfold.errors import (
    MissingColumnsError,
    InvalidDimensionError,
    IncompleteFolderError,
)
from snapfold.plans.refresh import RefreshOutcome, RefreshReport, refresh
from snapfold.plans.subscriptions import publish_plans
from snapfold.schema import PLAN_SCHEMA, SNAPSHOT_FIELDS
from snapfold.sources.dated import NULL_PARTITION
from snapfold.sources.filesystem import write_folder
from snapfold.sources.journal import Journal
from snapfold.sources.snapshots import SnapshotStore
from snapfold.sources.stores import StorePaths
from tests.helpers import values_by_id, file_mtimes, may_date, table, write_day

PLANS = [("Alder", 10, {}), ("Birch", 20, {"arts": "2", "zoo": "1"})]


def record(key, cost=50, **fields) -> dict:
    return {"id": key, "active": True, "subscription": "Birch", "cost": cost} | fields


@pytest.fixture
def paths(spark, tmp_path) -> StorePaths:
    paths = StorePaths.under(str(tmp_path))
    publish_plans(table(spark, PLAN_SCHEMA.toDDL(), PLANS), paths.dimension)
    return paths


@pytest.fixture
def store(spark, paths) -> SnapshotStore:
    return SnapshotStore(spark, paths.snapshots)


def test_refresh_without_new_data_writes_nothing(spark, paths, tmp_path):
    assert refresh(spark, paths).outcome == RefreshOutcome.IDLE
    assert not Path(paths.snapshots).exists()

    write_day(paths.journal, may_date(1), [record(1)])
    Path(paths.snapshots).mkdir()
    assert refresh(spark, paths).outcome == RefreshOutcome.BOOTSTRAP
    mtimes_before = file_mtimes(paths.snapshots)

    write_day(paths.journal, may_date(2), ["", "  "])
    assert refresh(spark, paths) == RefreshReport(
        RefreshOutcome.UP_TO_DATE, may_date(1), may_date(1)
    )
    no_journal_paths = replace(paths, journal=str(tmp_path / "missing"))
    assert refresh(spark, no_journal_paths) == RefreshReport(
        RefreshOutcome.NO_JOURNAL, may_date(1), may_date(1)
    )
    assert file_mtimes(paths.snapshots) == mtimes_before


def test_upsert_replaces_whole_row_and_never_deletes_keys(spark, paths, store):
    expired = record(2, active=False, end_date=date(2001, 1, 1))
    write_day(paths.journal, may_date(1), [record(1, start_date=may_date(20)), expired])
    refresh(spark, paths)
    write_day(
        paths.journal,
        may_date(2),
        [record(1, None, subscription="Alder", start_date=may_date(3))],
    )
    refresh(spark, paths)

    rows = {row.id: row for row in store.read_as_of().collect()}
    assert (rows[1].cost, rows[1].start_date, rows[1].extras) == (None, may_date(3), {})
    assert (rows[2].active, rows[2].end_date) == (False, date(2001, 1, 1))


def test_carried_forward_rows_keep_previous_plan_attributes(spark, paths, store):
    write_day(
        paths.journal,
        may_date(1),
        [record(1), record(2), record(3, subscription="Alder")],
    )
    refresh(spark, paths)
    publish_plans(
        table(spark, PLAN_SCHEMA.toDDL(), [("Birch", 99, None)]), paths.dimension
    )
    write_day(paths.journal, may_date(2), [record(2)])
    refresh(spark, paths)
    assert values_by_id(store.read_as_of(), "number_of_channels") == {
        1: 20,
        2: 99,
        3: 10,
    }


def test_late_arriving_records_require_rebuild(spark, paths, store):
    write_day(paths.journal, may_date(1), [record(1)])
    refresh(spark, paths)
    write_day(paths.journal, may_date(1), [record(2)], name="late.json")
    write_day(paths.journal, may_date(2), [record(3)])
    refresh(spark, paths)
    assert set(values_by_id(store.read_as_of(), "cost")) == {1, 3}

    assert refresh(spark, paths, rebuild=True).outcome == RefreshOutcome.REBUILD
    assert set(values_by_id(store.read(may_date(2)), "cost")) == {1, 2, 3}


def test_null_dates_rank_last_and_invalid_partitions_are_ignored(spark, paths, store):
    write_day(paths.journal, NULL_PARTITION, [record(1, 0), record(2, 0)])
    write_day(paths.journal, "spare", [record(3, 0)])
    write_day(paths.journal, may_date(1), [record(1, 1)])
    assert refresh(spark, paths).version == may_date(1)
    write_day(paths.journal, may_date(2), [record(4, 2)])
    refresh(spark, paths, rebuild=True)
    assert values_by_id(store.read_as_of(), "cost") == {1: 1, 2: 0, 4: 2}


def test_rejects_committed_version_with_missing_column(spark, paths, store):
    write_day(paths.journal, may_date(1), [record(1)])
    refresh(spark, paths)
    renamed = store.read(may_date(1)).withColumnRenamed(
        "number_of_channels", "numberOfChannels"
    )
    write_folder(renamed, f"{paths.snapshots}/date={may_date(2)}")
    write_day(paths.journal, may_date(3), [record(2)])
    with pytest.raises(MissingColumnsError, match="number_of_channels"):
        refresh(spark, paths)
    assert store.versions() == [may_date(1), may_date(2)]


def test_rejects_externally_written_dimension_with_duplicate_plans(spark, paths):
    write_folder(table(spark, PLAN_SCHEMA.toDDL(), PLANS * 2), paths.dimension)
    write_day(paths.journal, may_date(1), [record(1)])
    with pytest.raises(InvalidDimensionError, match="repeating a subscription"):
        refresh(spark, paths)


def test_multi_day_refresh_writes_one_version_with_same_columns(spark, paths, store):
    write_day(paths.journal, may_date(1), [record(1, 1)])
    refresh(spark, paths)
    first_version_mtimes = file_mtimes(paths.snapshots)
    for day in (2, 3, 5):
        write_day(paths.journal, may_date(day), [record(1, day)])
    refresh(spark, paths)

    assert store.versions() == [may_date(1), may_date(5)]
    assert values_by_id(store.read_as_of(), "cost") == {1: 5}
    assert first_version_mtimes.items() <= file_mtimes(paths.snapshots).items()
    files = Path(paths.snapshots).rglob("*.parquet")
    assert {tuple(pq.read_schema(file).names) for file in files} == {SNAPSHOT_FIELDS}


def test_deduplication_keeps_last_line_of_day_across_files_and_splits(
    spark, paths, store, configure
):
    configure("spark.sql.files.maxPartitionBytes", 2000)
    write_day(
        paths.journal,
        may_date(1),
        [record(n % 3, n) for n in range(300)],
        name="part-9.json",
    )
    write_day(paths.journal, may_date(1), [record(0, -1)], name="part-10.json")
    refresh(spark, paths)
    assert values_by_id(store.read_as_of(), "cost") == {0: -1, 1: 298, 2: 299}


def test_null_ids_are_treated_as_one_key(spark, paths, store):
    write_day(
        paths.journal, may_date(1), [record(None, 1), record(None, 2), record(0, 3)]
    )
    refresh(spark, paths)
    write_day(paths.journal, may_date(2), [record(None, 4)])
    assert refresh(spark, paths).replaced_rows == 1
    assert values_by_id(store.read_as_of(), "cost") == {None: 4, 0: 3}


def test_journal_with_only_malformed_lines_produces_empty_version(spark, paths, store):
    write_day(paths.journal, may_date(1), ["{cut off"])
    assert refresh(spark, paths) == RefreshReport(
        RefreshOutcome.BOOTSTRAP, None, may_date(1), 1, 1
    )
    assert store.read(may_date(1)).isEmpty()


def test_partition_arriving_mid_run_is_deferred_to_next_run(
    spark, paths, store, monkeypatch
):
    write_day(paths.journal, may_date(1), [record(1, 1)])
    original_newest_day = Journal.newest_day

    def add_partition_after_lookup(journal):
        latest_date = original_newest_day(journal)
        write_day(paths.journal, may_date(2), [record(1, 2)])
        return latest_date

    monkeypatch.setattr(Journal, "newest_day", add_partition_after_lookup)
    assert refresh(spark, paths).version == may_date(1)
    assert values_by_id(store.read_as_of(), "cost") == {1: 1}


def test_task_retries_do_not_duplicate_rows_or_inflate_counts(
    spark, paths, store, monkeypatch
):
    @F.udf("boolean")
    def fail_first_attempt(key):
        if key == 250 and TaskContext.get().attemptNumber() == 0:
            raise OSError("executor lost")
        return True

    def flaky_write(self, df, version, **options):
        original_write(self, df.filter(fail_first_attempt("id")), version, **options)

    original_write = SnapshotStore.write
    monkeypatch.setattr(SnapshotStore, "write", flaky_write)
    write_day(paths.journal, may_date(1), [record(key) for key in range(300)])
    assert refresh(spark, paths) == RefreshReport(
        RefreshOutcome.BOOTSTRAP, None, may_date(1), 300, 0, 300
    )
    assert values_by_id(store.read_as_of(), "cost") == dict.fromkeys(range(300), 50)


def test_rejects_incomplete_dimension(spark, paths, store):
    write_folder(
        table(spark, PLAN_SCHEMA.toDDL(), PLANS[:1]), paths.dimension, finished=False
    )
    write_day(paths.journal, may_date(1), [record(1)])
    with pytest.raises(IncompleteFolderError):
        refresh(spark, paths)
    assert store.versions() == []
