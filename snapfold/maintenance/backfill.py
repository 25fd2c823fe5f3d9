"""Backfill historical snapshot versions, publishing several per scan of the journal."""

from calendar import FRIDAY
from collections.abc import Sequence
from datetime import date, timedelta
from functools import reduce
from itertools import groupby

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from snapfold.errors import VersionAheadOfJournalError
from snapfold.functions.dates import count_dates_before, date_at, is_after
from snapfold.operators.days import day_range
from snapfold.operators.joins import enrich
from snapfold.operators.latest import latest_per_key
from snapfold.plans.refresh import enrich_new_rows
from snapfold.plans.spec import ACCOUNTS, NUMBERED_ACCOUNTS, SnapshotSpec
from snapfold.sources.dated import MAX_CONCURRENT_WRITERS
from snapfold.sources.snapshots import SnapshotStore
from snapfold.sources.stores import StorePaths
from snapfold.sources.workspace import limit_split_size

# Each task sorts all the records it reads, which take about ten times their Parquet size in memory.
SPLIT_BYTES = 16 * 1024 * 1024


def weekly_versions(journal: DataFrame, weekday: int = FRIDAY) -> list[date]:
    """Return one date per week of the journal, followed by its latest date."""
    first, last = day_range(journal, "journal_date")
    if first is None:
        return []
    days = (first + timedelta(days=offset) for offset in range((last - first).days))
    return [*(day for day in days if day.weekday() == weekday), last]


def build_snapshots_as_of(
    spec: SnapshotSpec,
    base_snapshot: DataFrame,
    journal: DataFrame,
    dimension: DataFrame,
    versions: Sequence[date],
) -> DataFrame:
    """Build the snapshot rows, with ``snapshot_date``, for each of the ascending ``versions``.

    The journal is deduplicated to the latest record per key between consecutive versions. Each
    record is then carried forward to every version until the key's next record. A ``base_snapshot``
    row is carried forward until the key's first journal record.
    """
    first_version_no = F.coalesce(
        count_dates_before(F.col(spec.day), versions), F.lit(0)
    )
    records = (
        enrich(journal, dimension.select(*spec.join_keys), spec.join_keys)
        .select(*dict.fromkeys([*spec.record.names, *spec.recency]))
        .withColumns({"first_no": first_version_no, "is_new": F.lit(True)})
        .filter(F.col("first_no") < len(versions))
    )
    base_rows = base_snapshot.select(
        *spec.snapshot_schema.names, F.lit(0).alias("first_no")
    )
    combined = records.unionByName(base_rows, allowMissingColumns=True)
    key_window = Window.partitionBy(*spec.keys).orderBy("first_no")
    intervals = latest_per_key(
        combined, [*spec.keys, "first_no"], ["is_new", *spec.recency]
    ).withColumn(
        "last_no", F.lead("first_no", default=len(versions)).over(key_window) - 1
    )
    snapshot_date = date_at(F.col("version_no"), versions).alias("snapshot_date")
    return (
        enrich_new_rows(spec, intervals, dimension, F.col("is_new"))
        .withColumn("version_no", F.explode(F.sequence("first_no", "last_no")))
        .select(*spec.snapshot_schema.names, snapshot_date)
    )


def backfill(
    store: SnapshotStore,
    journal: DataFrame,
    dimension: DataFrame,
    versions: Sequence[date],
    spec: SnapshotSpec = NUMBERED_ACCOUNTS,
) -> list[date]:
    """Publish the requested versions that are not yet committed, and return their dates.

    Each builds on the preceding committed version, if any, so keys from expired journal days are
    kept. Each batch is limited to the number of versions a task can write concurrently, so no task
    has to buffer a row's copies for all versions, however many are requested.
    """
    missing = sorted(set(versions) - set(store.versions()))
    for start in range(0, len(missing), MAX_CONCURRENT_WRITERS):
        batch = missing[start : start + MAX_CONCURRENT_WRITERS]
        snapshots = []
        for base_version, group in groupby(batch, key=store.newest):
            updates = journal.filter(is_after(F.col(spec.day), base_version))
            snapshots.append(
                build_snapshots_as_of(
                    spec, store.read(base_version), updates, dimension, list(group)
                )
            )
        with limit_split_size(store.spark, SPLIT_BYTES):
            store.write_missing(reduce(DataFrame.union, snapshots), batch)
    return missing


def backfill_stores(
    spark: SparkSession,
    paths: StorePaths,
    versions: Sequence[date],
    spec: SnapshotSpec = ACCOUNTS,
) -> list[date]:
    """Backfill from the stored journal, reading only the daily partitions that the versions need."""
    journal = spec.journal(spark, paths.journal)
    store = spec.store(spark, paths.snapshots)
    if not versions:
        return []
    if max(versions) > (journal.newest_day() or date.min):
        raise VersionAheadOfJournalError(
            f"The journal has not reached {max(versions)} yet."
        )
    days = journal.span(after=store.newest(min(versions)), through=max(versions))
    records = journal.records(days, spec.read_mode)
    return backfill(
        store, records, spec.dimension(spark, paths.dimension), versions, spec
    )
