"""Named queries that run the batch jobs against stores built from the flat input tables.

Jobs write to ``path`` if given, otherwise to a temporary workspace scoped to the application.
"""

from dataclasses import asdict, fields, replace
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType

from snapfold.operators.compare import maps_as_json
from snapfold.operators.days import filter_after_watermark, newest_day, filter_version
from snapfold.operators.latest import latest_per_key
from snapfold.operators.ordering import ORIGIN_COLUMN, with_origin
from snapfold.operators.running import with_row_number
from snapfold.plans import ingest
from snapfold.plans.current_table import CURRENT_ROW_SCHEMA, MergeReport, merge_by_month
from snapfold.plans.daily import load_day, replay_refreshes, build_run_log
from snapfold.plans.generate import JournalConfig, generate_journal
from snapfold.plans.pending import dry_run
from snapfold.plans.refresh import publish_series, refresh, read_traced_version
from snapfold.plans.subscriptions import (
    filter_known_plans,
    submit_editions,
    with_plan_terms,
)
from snapfold.schema import RECENCY_COLUMNS, RECORD_FIELDS, build_schema
from snapfold.sources.batches import BatchTable
from snapfold.sources.buckets import bucket_count
from snapfold.sources.literals import from_rows
from snapfold.sources.snapshots import SnapshotStore
from snapfold.sources.stores import create_stores
from snapfold.sources.tables import Tables
from snapfold.sources.workspace import new_workspace

# Dates of the replayed end-of-day refreshes; None simulates a run with no journal.
REPLAY_DAYS = (
    None,
    date(2025, 2, 16),
    date(2025, 2, 18),
    date(2025, 3, 9),
    None,
    date.max,
)


def current_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's latest record on a known plan, with plan terms. Writes nothing."""
    tables = Tables(spark, data_dir)
    records = filter_known_plans(tables.journal, tables.plans).select(
        *RECORD_FIELDS, *RECENCY_COLUMNS
    )
    return with_plan_terms(
        latest_per_key(records, ["id"], RECENCY_COLUMNS), maps_as_json(tables.plans)
    )


def latest_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's latest record as delivered, whether or not its plan is known."""
    return latest_per_key(Tables(spark, data_dir).journal, ["id"], RECENCY_COLUMNS)


def enriched_journal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the input to an initial load: all records on a known plan, with plan terms."""
    tables = Tables(spark, data_dir)
    records = tables.journal.select(*RECORD_FIELDS, *RECENCY_COLUMNS)
    return with_plan_terms(records, maps_as_json(tables.plans))


def refresh_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the input to the next refresh: the union of the latest snapshot and pending records.

    Snapshot rows have null ``journal_date`` and ``seq``.
    """
    history = Tables(spark, data_dir).history
    watermark = newest_day(history, "snapshot_date")
    snapshot = maps_as_json(filter_version(history, watermark)).drop("snapshot_date")
    pending = filter_after_watermark(enriched_journal(spark, data_dir), watermark)
    return snapshot.unionByName(pending, allowMissingColumns=True)


def enrich_delta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records the next refresh would merge, with plan terms, sorted by account."""
    tables = Tables(spark, data_dir)
    delta = filter_after_watermark(
        tables.journal, newest_day(tables.history, "snapshot_date")
    )
    # The extra sort columns avoid skew by spreading hot accounts and duplicates across tasks.
    return (
        with_plan_terms(with_origin(delta), maps_as_json(tables.plans))
        .orderBy("id", "seq", ORIGIN_COLUMN)
        .select(*RECORD_FIELDS, "number_of_channels", "extras_json", "journal_date")
    )


def refresh_dry_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw journal's pending records with the action the next refresh would take."""
    tables = Tables(spark, data_dir)
    paths = create_stores(
        spark, lines=tables.lines, dimension=tables.plans, history=tables.history
    )
    return maps_as_json(dry_run(spark, paths))


def snapshot_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the store from raw JSON journal files and return its latest version."""
    tables = Tables(spark, data_dir)
    paths = create_stores(
        spark, lines=tables.lines, dimension=tables.plans, history=tables.history
    )
    report = refresh(spark, paths)
    return maps_as_json(SnapshotStore(spark, paths.snapshots).read(report.version))


def snapshot_refresh_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay six refreshes over a growing journal and return each run's outcome and metrics."""
    tables = Tables(spark, data_dir)
    paths = create_stores(spark, dimension=tables.plans)
    reports = replay_refreshes(spark, paths, tables.journal, REPLAY_DAYS)
    return build_run_log(SnapshotStore(spark, paths.snapshots), reports)


def dimension_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Submit plan editions oldest first, recording each result and the dimension's state."""
    editions = Tables(spark, data_dir).editions
    audit = submit_editions(
        editions, create_stores(spark).dimension, new_workspace(spark, "audit")
    )
    return maps_as_json(audit).select(
        "edition_date", "subscription", "accepted", "number_of_channels", "extras_json"
    )


def journal_generate(
    spark: SparkSession,
    data_dir: str,
    seed: int = 0,
    first_day: date = date(2025, 1, 1),
) -> DataFrame:
    """Generate the next three journal days, each covering 40% of the accounts.

    The account count comes from the existing journal, with the generator default as a minimum.
    If the journal is empty, generation starts on ``first_day``.
    """
    tables = Tables(spark, data_dir)
    id_count, last_day = tables.journal.agg(
        F.count_distinct("id"), F.max("journal_date")
    ).first()
    account_count = max(id_count, JournalConfig.accounts)
    config = JournalConfig(
        start=last_day + timedelta(days=1) if last_day else first_day,
        accounts=account_count,
        records_per_day=2 * account_count // 5,
        seed=seed,
    )
    journal = generate_journal(
        spark, create_stores(spark).journal, config, tables.plans
    )
    records = journal.records(mode="FAILFAST").select("journal_date", *RECORD_FIELDS)
    numbered = with_row_number(records, ["journal_date"], ["id"], "line_no")
    return numbered.select("journal_date", "line_no", *RECORD_FIELDS)


def daily_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the latest valid plan edition, write the journal and its reissues, then refresh."""
    tables = Tables(spark, data_dir)
    paths = create_stores(spark, dimension=tables.plans, history=tables.history)
    trace_path = new_workspace(spark, "trace")
    report = load_day(
        spark, paths, tables.editions, [tables.journal, tables.reissues], trace_path
    )
    is_carried = (F.col("row_action") == "carried").alias("is_carried")
    traced = read_traced_version(
        SnapshotStore(spark, paths.snapshots), report, trace_path
    )
    return traced.select(
        *RECORD_FIELDS, "number_of_channels", "snapshot_date", is_carried
    )


def journal_ingest(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Parse raw lines into a date-partitioned table, flagging malformed ones instead of failing."""
    path = path or new_workspace(spark, "typed")
    ingest.ingest_lines(Tables(spark, data_dir).lines, path)
    parsed = ingest.read_daily_lines(spark, path, ingest.TYPED_LINE_SCHEMA)
    return parsed.select("line_id", *RECORD_FIELDS, "journal_date", "is_broken")


def journal_quarantine(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Validate raw lines before a refresh and return quarantined lines with rejection reasons."""
    tables = Tables(spark, data_dir)
    path = path or new_workspace(spark, "screened")
    ingest.validate_and_store_lines(
        tables.lines, tables.plans, f"{path}/journal", f"{path}/quarantine"
    )
    rejected = ingest.read_daily_lines(
        spark, f"{path}/quarantine", ingest.REJECTED_LINE_SCHEMA
    )
    return rejected.select("line_id", "journal_date", "reason", "raw_line")


def current_table_merge(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Merge the journal into a current-state table by month and return per-batch metrics."""
    tables = Tables(spark, data_dir)
    table = BatchTable(
        spark, path or new_workspace(spark, "current"), CURRENT_ROW_SCHEMA
    )
    reports = merge_by_month(table, tables.journal, tables.plans)
    metric_types = {field.name: LongType() for field in fields(MergeReport)}
    rows = [
        asdict(report) | {"batch_month": month} for month, report in reports.items()
    ]
    return from_rows(spark, rows, build_schema(batch_month=DateType(), **metric_types))
