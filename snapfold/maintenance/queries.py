"""Named queries that run the maintenance jobs on the flat tables.

Jobs write to ``path`` if given, otherwise to a temporary workspace scoped to the application.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from snapfold.maintenance.backfill import backfill, weekly_versions
from snapfold.maintenance.compaction import (
    compact_history,
    compact_journal,
    expand_history,
)
from snapfold.maintenance.erasure import find_closed_accounts, erase_names
from snapfold.maintenance.migration import add_field
from snapfold.maintenance.recovery import recover_keys
from snapfold.maintenance.repairs import (
    rebuild_after_reissue,
    reenrich,
    repair_late_records,
)
from snapfold.maintenance.takeover import write_unmarked_stores, onboard_stores
from snapfold.operators.compare import maps_as_json
from snapfold.operators.days import distinct_days, newest_day
from snapfold.operators.joins import enrich_with_match_flag
from snapfold.schema import SEQUENCED_RECORD_SCHEMA, RECORD_FIELDS, SNAPSHOT_FIELDS
from snapfold.sources.journal import Journal
from snapfold.sources.snapshots import SnapshotStore
from snapfold.sources.stores import create_stores
from snapfold.sources.tables import Tables
from snapfold.sources.workspace import materialize, new_workspace


def snapshot_backfill(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Publish a version for every Friday in the journal's date range and for its latest date."""
    tables = Tables(spark, data_dir)
    store = SnapshotStore(spark, path or new_workspace(spark, "backfill"))
    backfill(store, tables.journal, tables.plans, weekly_versions(tables.journal))
    return store.history().select(
        "snapshot_date", "id", "active", "subscription", "cost", "number_of_channels"
    )


def snapshot_late_repair(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Upsert late-arriving records into a copy of the latest version."""
    tables = Tables(spark, data_dir)
    target = SnapshotStore(spark, path or new_workspace(spark, "repaired"))
    return repair_late_records(
        tables.history, tables.journal, tables.plans, target
    ).select(
        *RECORD_FIELDS,
        "number_of_channels",
        "journal_date",
        "due_version",
        "row_action"
    )


def snapshot_reissue_rebuild(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Rebuild the snapshot with the reissued partitions and return the affected accounts."""
    tables = Tables(spark, data_dir)
    store = SnapshotStore(spark, path or new_workspace(spark, "rebuilt"))
    return rebuild_after_reissue(tables.journal, tables.reissues, tables.plans, store)


def snapshot_reenrich(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Write a copy of the latest version with current plan terms, and return each row's status."""
    tables = Tables(spark, data_dir)
    target = SnapshotStore(spark, path or new_workspace(spark, "reenriched"))
    enriched = maps_as_json(reenrich(tables.history, tables.plans, target))
    return enriched.select(
        "id", "subscription", "number_of_channels", "extras_json", "plan_status"
    )


def snapshot_history_compaction(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Store the snapshot history as a Parquet table with one row per validity interval."""
    history = Tables(spark, data_dir).history
    intervals = compact_history(history, distinct_days(history, "snapshot_date"))
    return maps_as_json(materialize(intervals, "compacted-history", path))


def snapshot_history_restore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the snapshot history, then expand it back into a full snapshot per version."""
    history = Tables(spark, data_dir).history
    versions = distinct_days(history, "snapshot_date")
    intervals = materialize(compact_history(history, versions), "compacted-history")
    return maps_as_json(expand_history(intervals, versions))


def journal_compaction(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Write a compacted journal that rebuilds the same snapshot, and read it back."""
    tables = Tables(spark, data_dir)
    retained_records = compact_journal(
        tables.journal, newest_day(tables.history, "snapshot_date")
    )
    compacted = Journal(
        spark,
        path or new_workspace(spark, "compacted-journal"),
        SEQUENCED_RECORD_SCHEMA,
    )
    compacted.write(retained_records, ["id", "seq"], across_files=False)
    return compacted.records(mode="FAILFAST").select(
        "seq", *RECORD_FIELDS, "journal_date"
    )


def snapshot_key_recovery(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Write a copy of the history with missing accounts restored, and return the restored rows."""
    tables = Tables(spark, data_dir)
    target = SnapshotStore(spark, path or new_workspace(spark, "recovered"))
    return maps_as_json(
        recover_keys(tables.history, tables.journal, tables.plans, target)
    )


def snapshot_schema_migration(
    spark: SparkSession,
    data_dir: str,
    field: str = "promo_code",
    path: str | None = None,
) -> DataFrame:
    """Copy each version with a new string field, backfilled from the raw journal as of its date."""
    tables = Tables(spark, data_dir)
    paths = create_stores(
        spark, lines=tables.lines, dimension=tables.plans, history=tables.history
    )
    store = add_field(
        spark, paths, path or new_workspace(spark, "migrated"), field, StringType()
    )
    return maps_as_json(store.history().select("snapshot_date", *store.schema.names))


def account_erasure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Erase the names of closed accounts from both stores, and return all rows of both stores."""
    tables = Tables(spark, data_dir)
    paths = create_stores(
        spark, records=tables.journal, history=tables.history, compression="gzip"
    )
    closed_ids = materialize(
        find_closed_accounts(tables.history, tables.journal), "closed"
    )
    erase_names(closed_ids, paths.journal, paths.snapshots)

    def with_source_columns(df: DataFrame, store_name: str, date_col: str) -> DataFrame:
        return df.withColumns(
            {"store_name": F.lit(store_name), "folder_date": F.col(date_col)}
        )

    records = Journal(spark, paths.journal).records(mode="FAILFAST")
    history = SnapshotStore(spark, paths.snapshots).history()
    combined = with_source_columns(records, "journal", "journal_date").unionByName(
        with_source_columns(history, "snapshots", "snapshot_date"),
        allowMissingColumns=True,
    )
    result = maps_as_json(
        combined.select("store_name", "folder_date", *SNAPSHOT_FIELDS)
    )
    return enrich_with_match_flag(result, closed_ids, ["id"], "is_erased")
