"""Run the daily load and replay refreshes over historical journal data."""

from collections.abc import Sequence
from dataclasses import asdict
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, IntegerType, LongType, StringType

from snapfold.functions.dates import is_after
from snapfold.plans.refresh import RefreshReport, refresh
from snapfold.plans.spec import NUMBERED_ACCOUNTS
from snapfold.plans.subscriptions import (
    edition_plans,
    publish_plans,
    list_valid_editions,
)
from snapfold.schema import build_schema
from snapfold.sources.literals import from_rows
from snapfold.sources.snapshots import SnapshotStore
from snapfold.sources.stores import StorePaths
from snapfold.sources.workspace import new_workspace

_RUN_LOG_SCHEMA = build_schema(
    run_no=IntegerType(),
    outcome=StringType(),
    delta_rows=LongType(),
    dropped_rows=LongType(),
    mark_date=DateType(),
)


def load_day(
    spark: SparkSession,
    paths: StorePaths,
    editions: DataFrame,
    batches: Sequence[DataFrame],
    trace: str | None = None,
) -> RefreshReport:
    """Publish the latest valid plan edition, write the journal batches in order, then refresh.

    If no edition is valid, the dimension is unchanged. Each batch overwrites the date partitions
    it contains. Every step is idempotent, so a failed run can be restarted from the beginning.
    """
    valid_editions = list_valid_editions(editions)
    if valid_editions:
        publish_plans(edition_plans(editions, valid_editions[-1]), paths.dimension)
    journal = NUMBERED_ACCOUNTS.journal(spark, paths.journal)
    for batch in batches:
        journal.write(batch, ["id", "seq"], across_files=False)
    return refresh(spark, paths, NUMBERED_ACCOUNTS, trace=trace)


def replay_refreshes(
    spark: SparkSession,
    paths: StorePaths,
    records: DataFrame,
    run_dates: Sequence[date | None],
) -> list[RefreshReport]:
    """Run a refresh for each run date, using the records that had landed by the end of that day.

    The journal at ``paths`` starts empty and is appended to between runs. A run date of ``None``
    simulates an outage, in which the refresh sees an empty journal.
    """
    journal = NUMBERED_ACCOUNTS.journal(spark, paths.journal)
    outage_paths = StorePaths(
        new_workspace(spark, "outage"), paths.dimension, paths.snapshots
    )
    landed_date = F.to_date("landed_at")
    watermark = None
    reports = []
    for day in run_dates:
        if day is not None:
            batch = records.filter(
                is_after(landed_date, watermark) & (landed_date <= F.lit(day))
            )
            journal.write(batch, ["id", "seq"], append=True, across_files=False)
            watermark = day
        reports.append(
            refresh(spark, outage_paths if day is None else paths, NUMBERED_ACCOUNTS)
        )
    return reports


def build_run_log(store: SnapshotStore, reports: Sequence[RefreshReport]) -> DataFrame:
    """Return one numbered row per refresh with the resulting version's row count and total cost."""
    runs = [
        asdict(report) | {"run_no": run_no, "mark_date": report.version}
        for run_no, report in enumerate(reports, start=1)
    ]
    versions = store.history().groupBy(F.col("snapshot_date").alias("mark_date"))
    totals = versions.agg(
        F.count("*").alias("snapshot_rows"), F.sum("cost").alias("total_cost")
    )
    run_log = from_rows(store.spark, runs, _RUN_LOG_SCHEMA).join(
        totals, "mark_date", "left"
    )
    return run_log.select(*_RUN_LOG_SCHEMA.names, "snapshot_rows", "total_cost").fillna(
        0
    )
