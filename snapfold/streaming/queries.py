"""Named queries that replay the flat tables through the streaming jobs.

Each table is split into several deliveries, and the job is restarted for each one.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from snapfold.operators.compare import maps_as_json
from snapfold.operators.days import day_range, filter_version
from snapfold.plans.current_table import CURRENT_ROW_SCHEMA
from snapfold.schema import RECENCY_COLUMNS
from snapfold.sources.batches import BatchTable
from snapfold.sources.buckets import bucket_count
from snapfold.sources.journal import Journal
from snapfold.sources.tables import Tables
from snapfold.sources.workspace import new_workspace
from snapfold.streaming import accounts, bursts, monitors
from snapfold.streaming.runner import NUM_DELIVERIES, assign_deliveries, replay


def stream_snapshot_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed a table from the earliest snapshot and upsert journal records as they arrive."""
    tables = Tables(spark, data_dir)
    table = BatchTable(spark, new_workspace(spark, "current"), CURRENT_ROW_SCHEMA)
    earliest_date, _ = day_range(tables.history, "snapshot_date")
    accounts.seed_snapshot(table, filter_version(tables.history, earliest_date))
    replay(
        tables.journal,
        _arrival_epoch_seconds(),
        lambda stream: accounts.upsert_job(
            stream, tables.plans, table, since=earliest_date
        ),
    )
    return maps_as_json(table.read_newest())


def stream_account_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit events for account openings, cancellations, reactivations and plan or price changes."""
    tables = Tables(spark, data_dir)
    path = new_workspace(spark, "events")
    journal = tables.journal.select(
        "id", *RECENCY_COLUMNS, "active", "subscription", "cost"
    )
    replay(
        journal,
        F.col("seq"),
        lambda stream: accounts.events_job(stream, tables.plans, path),
    )
    return accounts.events_table(spark, path).read_all()


def stream_feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monitor the feed's hourly volume, late records, null ids and unknown plans."""
    tables = Tables(spark, data_dir)
    table = BatchTable(
        spark, new_workspace(spark, "health"), monitors.HOURLY_HEALTH_SCHEMA
    )
    replay(
        tables.journal.select("id", "subscription", "journal_date", "landed_at"),
        _arrival_epoch_seconds(),
        lambda stream: monitors.health_job(stream, tables.plans, table),
    )
    return table.read_newest()


def stream_daily_plan_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records per day and plan, using a three-day watermark to bound state."""
    tables = Tables(spark, data_dir)
    table = BatchTable(
        spark, new_workspace(spark, "counts"), monitors.DAILY_COUNT_SCHEMA
    )
    replay(
        tables.journal.select("active", "subscription", "journal_date", "landed_at"),
        _arrival_epoch_seconds(),
        lambda stream: monitors.daily_counts_job(stream, tables.plans, table),
    )
    return table.read_newest()


def stream_update_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect per-account bursts of records, which suggest a retry loop or a shared id."""
    table = bursts.sessions_table(spark, new_workspace(spark, "runs"))
    journal = Tables(spark, data_dir).journal.select("id", "active", "landed_at")
    replay(
        journal,
        _arrival_epoch_seconds(),
        lambda stream: bursts.bursts_job(stream, table),
    )
    return bursts.read_bursts(table)


def _arrival_epoch_seconds() -> Column:
    """Return ``landed_at`` as epoch seconds, independent of the session time zone."""
    epoch = F.lit("1970-01-01").cast("timestamp_ntz")
    return F.timestamp_diff("SECOND", epoch, F.col("landed_at"))
