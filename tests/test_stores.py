"""Tests for write, retention and validation behavior of file-based stores, using synthetic data."""

import json
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from snapfold.errors import InvalidDimensionError, IncompleteFolderError
from snapfold.plans.standard_plans import STANDARD_PLANS, standard_plans
from snapfold.plans.subscriptions import publish_plans, submit_editions
from snapfold.schema import PLAN_SCHEMA, RECORD_FIELDS, build_schema
from snapfold.sources import filesystem
from snapfold.sources.batches import BatchTable, DailyBatchTable
from snapfold.sources.buckets import Buckets, bucket_count
from snapfold.sources.dimension import read_dimension
from snapfold.sources.journal import LINE_POSITION, READ_MODES, Journal
from snapfold.sources.snapshots import SnapshotStore
from snapfold.sources.workspace import ScratchSpace, materialize, new_workspace
from tests.helpers import bag, file_mtimes, may_date, table, write_day

ID_SCHEMA = build_schema(id=LongType())


def make_dated_ids(spark, date_column, *id_day_pairs):
    return table(
        spark,
        f"id long, {date_column} date",
        [(key, may_date(day)) for key, day in id_day_pairs],
    )


class TestJournal:
    def test_values_round_trip_in_all_read_modes(self, spark, odd_tables, tmp_path):
        journal = Journal(spark, str(tmp_path))
        journal.write(odd_tables.reissues, ["id"])
        expected = bag(odd_tables.reissues.select(*RECORD_FIELDS, "journal_date"))
        for mode in READ_MODES:
            assert bag(journal.records(mode=mode).drop(LINE_POSITION)) == expected

    def test_files_contain_record_fields_sorted_by_id(
        self, spark, odd_tables, tmp_path
    ):
        Journal(spark, str(tmp_path)).write(
            odd_tables.reissues.dropna(subset="id"), ["id"]
        )
        partition_dirs = list(tmp_path.glob("date=????-??-??"))
        assert len(partition_dirs) == 4
        for partition_dir in partition_dirs:
            files = sorted(partition_dir.glob("*.json"))
            records = [
                json.loads(line)
                for file in files
                for line in file.read_bytes().splitlines()
            ]
            assert {tuple(record) for record in records} == {RECORD_FIELDS}
            assert [record["id"] for record in records] == sorted(
                record["id"] for record in records
            )

    def test_large_partition_preserves_sort_order_across_files(
        self, spark, tmp_path, configure
    ):
        configure("spark.sql.adaptive.coalescePartitions.enabled", False)
        ids_df = spark.range(999, -1, -1).withColumn("journal_date", F.lit(may_date(1)))
        journal = Journal(spark, str(tmp_path), ID_SCHEMA)
        journal.write(ids_df, ["id"])
        records_df = journal.records().orderBy(LINE_POSITION)
        assert len(records_df.inputFiles()) > 1
        assert [row.id for row in records_df.collect()] == list(range(1000))

    def test_write_overwrites_only_affected_partitions(self, spark, tmp_path):
        journal = Journal(spark, str(tmp_path), ID_SCHEMA)
        journal.write(make_dated_ids(spark, "journal_date", (1, 1), (2, 2)), ["id"])
        mtimes_before = file_mtimes(tmp_path / "date=2025-05-01")
        journal.write(make_dated_ids(spark, "journal_date", (3, 2), (4, 3)), ["id"])

        expected = [(1, may_date(1)), (3, may_date(2)), (4, may_date(3))]
        assert bag(journal.records().drop(LINE_POSITION)) == bag(expected)
        assert file_mtimes(tmp_path / "date=2025-05-01") == mtimes_before

    def test_newest_day_skips_empty_and_blank_partitions(self, spark, tmp_path):
        journal = Journal(spark, str(tmp_path))
        assert journal.newest_day() is None
        for day, lines in {1: [{"id": 1}], 2: ["not json"], 3: [" "], 4: []}.items():
            write_day(tmp_path, may_date(day), lines)
        assert journal.newest_day() == may_date(2)
        assert journal.days(after=may_date(1), through=may_date(3)) == [
            may_date(2),
            may_date(3),
        ]

    def test_write_fails_on_null_journal_date(self, spark, tmp_path):
        null_date_df = table(spark, "id long, journal_date date", [(1, None)])
        with pytest.raises(Exception, match="has no folder to go to"):
            Journal(spark, str(tmp_path), ID_SCHEMA).write(null_date_df, ["id"])


class TestDimension:
    def test_round_trip_preserves_schema_and_maps(self, spark, tmp_path):
        publish_plans(standard_plans(spark), str(tmp_path))
        stored_df = read_dimension(spark, str(tmp_path))
        assert stored_df.schema == PLAN_SCHEMA
        assert bag(stored_df) == bag(STANDARD_PLANS)

    def test_dimension_can_be_overwritten_in_place(self, spark, tmp_path):
        path = str(tmp_path / "plan list")
        publish_plans(standard_plans(spark), path)
        publish_plans(
            read_dimension(spark, path).filter("number_of_channels > 150"), path
        )
        assert bag(read_dimension(spark, path)) == bag(
            p for p in STANDARD_PLANS if p[1] > 150
        )

    def test_invalid_dimension_is_rejected_with_all_reasons(self, spark, tmp_path):
        publish_plans(standard_plans(spark), str(tmp_path))
        mtimes_before = file_mtimes(tmp_path)
        rows = [
            ("Elm", 1, {}),
            ("Elm", 1, {}),
            ("elm", None, {}),
            (None, 1, {}),
            (None, 2, {}),
        ]
        with pytest.raises(InvalidDimensionError) as exc_info:
            publish_plans(table(spark, PLAN_SCHEMA.toDDL(), rows), str(tmp_path))
        assert exc_info.value.reasons == [
            "2 row(s) without subscription",
            "1 row(s) without number_of_channels",
            "1 row(s) repeating a subscription",
        ]
        assert file_mtimes(tmp_path) == mtimes_before

    def test_failed_write_preserves_previous_version(self, spark, tmp_path):
        path = str(tmp_path / "plans")
        plans_df = standard_plans(spark)
        publish_plans(plans_df, path)
        mtimes_before = file_mtimes(path)
        error_expr = F.when(F.col("number_of_channels") > 0, F.raise_error("disk full"))
        failing_df = read_dimension(spark, path).withColumn(
            "extras", F.coalesce(error_expr, "extras")
        )
        with pytest.raises(Exception, match="disk full"):
            publish_plans(failing_df, path)
        assert file_mtimes(path) == mtimes_before
        assert bag(read_dimension(spark, path)) == bag(plans_df)

    def test_new_version_is_readable_after_interrupted_swap(
        self, spark, tmp_path, monkeypatch
    ):
        path = str(tmp_path / "plans")
        plans_df = standard_plans(spark)
        original_write = filesystem.write_folder

        def fail_during_swap(df, folder):
            if folder != path:
                return original_write(df, folder)
            original_write(df.limit(1), folder, finished=False)
            raise OSError("disk full")

        publish_plans(plans_df.limit(3), path)
        monkeypatch.setattr(filesystem, "write_folder", fail_during_swap)
        with pytest.raises(OSError, match="disk full"):
            publish_plans(plans_df, path)
        assert bag(read_dimension(spark, path)) == bag(plans_df)

    def test_validates_editions_in_bulk_and_logs_rejections(
        self, odd_tables, tmp_path, caplog
    ):
        sc = odd_tables.spark.sparkContext
        sc.setJobGroup("editions", "submit five plan lists")
        try:
            submit_editions(
                odd_tables.editions, str(tmp_path / "plans"), str(tmp_path / "audit")
            )
        finally:
            sc.setLocalProperty("spark.jobGroup.id", None)
        assert len(sc.statusTracker().getJobIdsForGroup("editions")) <= 9
        assert "2025-02-10: 1 row(s) repeating a subscription" in caplog.text
        assert {entry.name for entry in tmp_path.iterdir()} == {"plans", "audit"}


class TestSnapshotStore:
    @pytest.fixture
    def store(self, spark, tmp_path):
        """Return a store with committed snapshots for May 2 and 4 and an uncommitted one for May 6."""
        store = SnapshotStore(spark, str(tmp_path), ID_SCHEMA)
        store.write_missing(
            make_dated_ids(spark, "snapshot_date", (2, 2), (4, 4)),
            [may_date(2), may_date(4)],
        )
        store.write_unmarked(make_dated_ids(spark, "snapshot_date", (6, 6)))
        return store

    def test_only_committed_partitions_are_versions(self, spark, store):
        assert bag(store.history()) == bag([(2, may_date(2)), (4, may_date(4))])
        assert (store.newest(), store.unfinished()) == (may_date(4), [may_date(6)])
        with pytest.raises(IncompleteFolderError):
            store.read(may_date(6))
        assert SnapshotStore(
            spark, store.root, ID_SCHEMA, require_marker=False
        ).newest() == may_date(6)

    def test_read_as_of_scans_single_partition(self, store):
        snapshot_df = store.read_as_of(may_date(3))
        assert bag(snapshot_df) == bag([(2, may_date(2))])
        assert {Path(file).parent.name for file in snapshot_df.inputFiles()} == {
            "date=2025-05-02"
        }
        assert store.read_as_of(may_date(1)).isEmpty()

    def test_overwriting_committed_version_requires_replace_flag(self, spark, store):
        with pytest.raises(FileExistsError):
            store.write(spark.range(1), may_date(4))
        store.write(spark.range(1), may_date(4), replace=True)
        assert bag(store.history()) == bag([(2, may_date(2)), (0, may_date(4))])

    def test_failed_overwrite_preserves_existing_version(self, spark, store):
        failing_df = spark.range(1).select(
            F.raise_error("disk full").cast("long").alias("id")
        )
        with pytest.raises(Exception, match="disk full"):
            store.write(failing_df, may_date(4), replace=True)
        assert bag(store.read_as_of()) == bag([(4, may_date(4))])

    def test_version_can_be_overwritten_with_empty_snapshot(self, spark, store):
        store.write(spark.range(9).filter("id < 0"), may_date(4), replace=True)
        assert store.versions() == [may_date(2), may_date(4)]
        assert store.read(may_date(4)).isEmpty()

    def test_empty_version_discards_uncommitted_data(self, spark, store):
        df = make_dated_ids(spark, "snapshot_date", (0, 4), (8, 8))
        assert store.write_missing(df, [may_date(4), may_date(6), may_date(8)]) == [
            may_date(6),
            may_date(8),
        ]
        assert bag(store.history()) == bag(
            [(2, may_date(2)), (4, may_date(4)), (8, may_date(8))]
        )

    def test_bucketed_write_replaces_uncommitted_data_with_plain_parquet(
        self, spark, store
    ):
        bucketed_store = SnapshotStore(
            spark, store.root, ID_SCHEMA, buckets=Buckets(3, ("id",))
        )
        bucketed_store.write(spark.range(100, 130), may_date(6))
        assert len(store.read(may_date(6)).inputFiles()) == 3
        expected = bag((key, may_date(6)) for key in range(100, 130))
        assert (
            bag(store.read(may_date(6)))
            == bag(bucketed_store.read(may_date(6)))
            == expected
        )
        assert spark.catalog.listTables() == []

    def test_bucket_count_uses_default_parallelism_when_size_is_unknown(self, spark):
        unknown_size_df = spark.createDataFrame([(1,)], ID_SCHEMA)
        assert bucket_count(unknown_size_df) == spark.sparkContext.defaultParallelism


class TestBatchTables:
    def test_retried_batch_overwrites_previous_attempt(self, spark, tmp_path):
        batches = BatchTable(spark, str(tmp_path), ID_SCHEMA)
        for key, batch_id in [(1, 9), (2, 10), (3, 10)]:
            batches.write(spark.range(key, key + 1), batch_id)
        assert bag(batches.read_all()) == bag([(1,), (3,)])
        assert bag(batches.read_newest(before=10)) == bag([(1,)])
        with pytest.raises(ValueError, match="cannot go back"):
            batches.write(spark.range(1), 9)

    def test_expire_deletes_only_batches_from_current_run(self, spark, tmp_path):
        BatchTable(spark, str(tmp_path), ID_SCHEMA).write(spark.range(1), 0)
        batches = BatchTable(spark, str(tmp_path), ID_SCHEMA)
        for batch_id in (1, 2, 3):
            batches.write(spark.range(1), batch_id)
        assert batches.expire(before=3) == [f"{tmp_path}/batch=0"]
        assert {entry.name for entry in tmp_path.iterdir()} == {"batch=0", "batch=3"}

    def test_daily_table_reads_only_requested_dates(self, spark, tmp_path):
        batches = DailyBatchTable(spark, str(tmp_path), ID_SCHEMA, "day")
        batches.write(make_dated_ids(spark, "day", (1, 1), (2, 2)), 0)
        for _ in range(2):
            batches.write(make_dated_ids(spark, "day", (3, 2)), 1)
        assert bag(batches.read_all([may_date(2), may_date(9)])) == bag(
            [(2, may_date(2)), (3, may_date(2))]
        )
        assert bag(batches.read_newest()) == bag([(1, may_date(1)), (3, may_date(2))])
        assert bag(batches.read_newest(before=1)) == bag(
            [(1, may_date(1)), (2, may_date(2))]
        )


class TestWorkspace:
    def test_workspace_is_created_in_checkpoint_dir(self, spark):
        workspace_dir = Path(new_workspace(spark, "test"))
        assert workspace_dir.is_dir()
        assert workspace_dir.parent == Path(spark.conf.get("spark.checkpoint.dir"))

    def test_scratch_tables_are_deleted_on_release_or_failure(self, spark):
        checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
        with pytest.raises(ZeroDivisionError), ScratchSpace(spark, "trial") as scratch:
            first_df, count = scratch.counted(spark.range(9), F.col("id") < 4)
            second_df = scratch.table(first_df.filter("id > 6"))
            scratch.release(first_df)
            assert (
                count,
                second_df.count(),
                len(list(checkpoint_dir.glob("snapfold-trial-*"))),
            ) == (4, 2, 1)
            raise ZeroDivisionError
        assert not list(checkpoint_dir.glob("snapfold-trial-*"))

    def test_materialize_does_not_overwrite_its_input(self, spark, tmp_path):
        materialized_df = materialize(spark.range(3), "ids", str(tmp_path))
        with pytest.raises(FileExistsError):
            materialize(materialized_df, "ids", str(tmp_path))

    def test_cluster_requires_checkpoint_dir(self):
        fake_sc = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
        with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
            new_workspace(SimpleNamespace(conf={}, sparkContext=fake_sc), "test")
