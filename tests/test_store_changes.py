"""Tests for dry runs, key recovery, schema migration and PII erasure. All data is synthetic."""

import gzip
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from snapfold.errors import InconsistentHistoryError
from snapfold.maintenance.erasure import erase_names
from snapfold.maintenance.migration import add_field
from snapfold.maintenance.queries import account_erasure
from snapfold.maintenance.recovery import validate_history_keys, recover_keys
from snapfold.operators.days import filter_latest_version
from snapfold.plans.pending import dry_run
from snapfold.plans.refresh import refresh
from snapfold.sources.journal import Journal
from snapfold.sources.snapshots import SnapshotStore
from snapfold.sources.stores import StorePaths, create_stores
from tests.helpers import (
    bag,
    values_by_id,
    file_mtimes,
    may_date,
    physical_plan,
    write_day,
)

FIRST_DAY_LINES = [
    '{"id": 2, "subscription": "Fir", "customer_last_name": "Ash", "points": 5}',
    '{"customer_last_name" : "A\\"sh", "id": 1, "subscription": "Fir", "points": 7}',
    '{"id": 1, "subscription": "Elm", "customer_first_nam\\u0065": "Bo", "points": 8}',
    "{cut off",
]
SECOND_DAY_LINES = ['{"id": 2, "subscription": "Fir", "customer_last_name": "Ash"}']


@pytest.fixture
def paths(spark, odd_tables) -> StorePaths:
    """Create stores with two daily journal partitions and a snapshot version for each."""
    paths = create_stores(spark, dimension=odd_tables.plans)
    for day, lines in ((1, FIRST_DAY_LINES), (2, SECOND_DAY_LINES)):
        write_day(paths.journal, may_date(day), lines)
        refresh(spark, paths)
    return paths


def read_stored_lines(paths, day) -> list[str]:
    files = sorted(Path(paths.journal, f"date={day}").glob("part-*"))
    return [line for file in files for line in file.read_text().splitlines()]


def test_dry_run_is_sorted_and_writes_nothing(spark, paths):
    lines = [{"id": key, "subscription": "Fir"} for key in (3, 2, None, 2)]
    write_day(paths.journal, may_date(3), lines)
    mtimes_before = file_mtimes(Path(paths.journal).parent)
    actions = [(row.id, row.row_action) for row in dry_run(spark, paths).collect()]
    assert actions == [
        (None, "inserted"),
        (2, "superseded"),
        (2, "replaced"),
        (3, "inserted"),
    ]
    assert file_mtimes(Path(paths.journal).parent) == mtimes_before


def test_recovered_history_has_no_missing_keys(spark, odd_tables, tmp_path):
    first, second = (
        SnapshotStore(spark, str(tmp_path / name)) for name in ("first", "second")
    )
    restored = recover_keys(
        odd_tables.history, odd_tables.journal, odd_tables.plans, first
    )
    added = restored.select(*odd_tables.history.columns)
    assert bag(first.history()) == bag(odd_tables.history) + bag(added)
    assert recover_keys(
        first.history(), odd_tables.journal, odd_tables.plans, second
    ).isEmpty()
    with pytest.raises(InconsistentHistoryError):
        validate_history_keys(odd_tables.history, first.versions())


def test_add_field_backfills_from_latest_matched_line_as_of_each_version(
    spark, paths, tmp_path
):
    mtimes_before = file_mtimes(paths.snapshots)
    migrated = add_field(spark, paths, str(tmp_path), "points", LongType())
    assert values_by_id(migrated.read(may_date(1)), "points") == {1: 7, 2: 5}
    assert values_by_id(migrated.read(may_date(2)), "points") == {1: 7, 2: None}
    assert file_mtimes(paths.snapshots) == mtimes_before


def test_erasure_changes_only_names_and_is_idempotent(spark, paths):
    untouched_mtimes = file_mtimes(Path(paths.journal, f"date={may_date(2)}"))
    erase_names(spark.range(1, 2), paths.journal, paths.snapshots)

    lines = read_stored_lines(paths, may_date(1))
    assert lines[:2] == [
        FIRST_DAY_LINES[0],
        FIRST_DAY_LINES[1].replace('"A\\"sh"', "null"),
    ]
    assert "Elm" in lines[2] and "Bo" not in lines[2] and lines[3] == FIRST_DAY_LINES[3]
    names = (
        SnapshotStore(spark, paths.snapshots)
        .history()
        .select("id", "customer_last_name")
    )
    assert bag(names) == {(1, None): 2, (2, "Ash"): 2}

    mtimes = file_mtimes(Path(paths.journal).parent)
    erase_names(spark.range(1, 2), paths.journal, paths.snapshots)
    assert (
        untouched_mtimes.items()
        <= mtimes.items()
        == file_mtimes(Path(paths.journal).parent).items()
    )
    assert not any("_erasure" in file for file in mtimes)


def test_interrupted_erasure_resumes_and_restores_lost_version(
    spark, paths, monkeypatch
):
    original_write = SnapshotStore.write_unmarked

    def fail_mid_write(store, df):
        if store.root != paths.snapshots:
            return original_write(store, df)
        df.limit(0).write.mode("overwrite").parquet(f"{store.root}/date={may_date(1)}")
        Path(store.root, f"date={may_date(1)}", "_SUCCESS").unlink()
        raise OSError("disk full")

    with monkeypatch.context() as patched, pytest.raises(OSError, match="disk full"):
        patched.setattr(SnapshotStore, "write_unmarked", fail_mid_write)
        erase_names(spark.range(1, 2), paths.journal, paths.snapshots)
    erase_names(spark.range(1, 3), paths.journal, paths.snapshots)

    names = (
        SnapshotStore(spark, paths.snapshots)
        .history()
        .select("id", "customer_last_name")
    )
    assert bag(names) == {(1, None): 2, (2, None): 2}
    [staging_dir] = Path(paths.snapshots).glob("_erasure-*")
    staged = SnapshotStore(spark, str(staging_dir)).history()
    assert set(bag(staged.select("customer_last_name"))) == {(None,)}


def make_customer_lines(ids, nameless=()) -> list[str]:
    names = {key: "null" if key in nameless else '"Ash"' for key in ids}
    return [
        f'{{"id": {key}, "customer_last_name": {name}}}' for key, name in names.items()
    ]


def test_erasure_preserves_compression_and_line_order_per_partition(spark, tmp_path):
    paths = StorePaths.under(str(tmp_path))
    ids = range(300, 0, -1)
    write_day(paths.journal, may_date(1), make_customer_lines(ids))
    gzip_dir = Path(paths.journal, f"date={may_date(2)}")
    gzip_dir.mkdir()
    for file_number, file_ids in ((9, ids[:20]), (10, ids[20:250]), (11, ids[250:])):
        text = "\n".join(make_customer_lines(file_ids))
        (gzip_dir / f"{file_number}.json.gz").write_bytes(gzip.compress(text.encode()))
    erase_names(spark.range(7, 9), paths.journal, paths.snapshots)

    texts = (
        gzip.decompress(file.read_bytes()).decode()
        for file in sorted(gzip_dir.glob("[!_.]*"))
    )
    assert "".join(texts).splitlines() == make_customer_lines(ids, nameless=(7, 8))
    assert read_stored_lines(paths, may_date(1)) == make_customer_lines(
        ids, nameless=(7, 8)
    )


def test_erasure_shuffles_lines_once_and_writes_no_uncompressed_copy(
    odd_tables, tmp_path, monkeypatch
):
    closure_columns = {
        "active": F.lit(False),
        "end_date": F.lit(may_date(1)),
        "snapshot_date": F.lit(may_date(2)),
    }
    closed_accounts = filter_latest_version(odd_tables.history).withColumns(
        closure_columns
    )
    closed_accounts.write.parquet(f"{tmp_path}/snapshots.parquet")
    odd_tables.journal.write.parquet(f"{tmp_path}/registers.parquet")
    plans = []
    original_init = DataFrameWriter.__init__

    def spy_init(writer, df):
        if "raw_line" in df.columns:
            plans.append(physical_plan(df))
        original_init(writer, df)

    monkeypatch.setattr(DataFrameWriter, "__init__", spy_init)
    files = account_erasure(odd_tables.spark, str(tmp_path)).inputFiles()
    assert [plan.count("- Exchange") for plan in plans] == [0, 1]
    assert {Path(file).suffix for file in files} == {".gz", ".parquet"}


def test_lost_journal_partition_is_restored_from_compressed_staged_copy(
    spark, tmp_path, monkeypatch
):
    paths = StorePaths.under(str(tmp_path))
    ids = range(5000, 0, -1)
    write_day(paths.journal, may_date(1), make_customer_lines(ids))
    file = Path(paths.journal, f"date={may_date(1)}", "data.json")
    original_size = file.stat().st_size

    def fail_mid_write(journal, lines, order):
        file.unlink()
        raise OSError("disk full")

    with monkeypatch.context() as patched, pytest.raises(OSError, match="disk full"):
        patched.setattr(Journal, "write_lines", fail_mid_write)
        erase_names(spark.range(1, 2), paths.journal, paths.snapshots)
    erase_names(spark.range(1, 3), paths.journal, paths.snapshots)

    expected = make_customer_lines(ids, nameless=(1, 2))
    assert read_stored_lines(paths, may_date(1)) == expected
    staged_files = list(Path(paths.journal).glob("_erasure-*/**/part-*"))
    assert sum(part.stat().st_size for part in staged_files) < original_size / 4
    staged_lines = spark.read.parquet(*map(str, staged_files)).select("raw_line")
    assert bag(staged_lines) == bag((line,) for line in expected)


def test_lost_journal_partition_is_restored_from_staged_text(spark, tmp_path):
    paths = StorePaths.under(str(tmp_path))
    staging_dir = Path(paths.journal, "_erasure-0a1b")
    write_day(staging_dir, may_date(1), make_customer_lines([3, 1, 2], nameless=[1]))
    (staging_dir / "_STAGED").touch()
    erase_names(spark.range(1, 3), paths.journal, paths.snapshots)

    expected = make_customer_lines([3, 1, 2], nameless=(1, 2))
    assert read_stored_lines(paths, may_date(1)) == expected
    staged_lines = Journal(spark, str(staging_dir)).lines().select("raw_line")
    assert bag(staged_lines) == bag((line,) for line in expected)
