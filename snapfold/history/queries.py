"""Named queries for account and snapshot history."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from snapfold.history import changes, records
from snapfold.operators.compare import maps_as_json
from snapfold.operators.days import distinct_days
from snapfold.sources.tables import Tables
from snapfold.sources.workspace import materialize


def recency_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each account's records from newest to oldest, with the date each was superseded."""
    return records.rank_by_recency(Tables(spark, data_dir).journal)


def account_history(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Write the SCD Type 2 history of each account's status, plan and cost to Parquet."""
    tables = Tables(spark, data_dir)
    periods = records.build_scd2_history(tables.journal, tables.plans)
    return materialize(periods, "account-history", path)


def snapshot_restatement(
    spark: SparkSession, data_dir: str, closing_day: date = date(2025, 2, 28)
) -> DataFrame:
    """Compare the month-end state as known at close with the state including late-arriving data."""
    tables = Tables(spark, data_dir)
    return records.restate(tables.journal, tables.plans, closing_day)


def enrich_as_of_edition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each record with the plan terms in effect on its journal date."""
    tables = Tables(spark, data_dir)
    return records.join_plan_terms_as_of(tables.journal, tables.editions)


def snapshot_compare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the symmetric difference of the two latest snapshot versions."""
    history = Tables(spark, data_dir).history
    *_, old_date, new_date = [None, None, *distinct_days(history, "snapshot_date")]
    return maps_as_json(changes.compare_versions(history, old_date, new_date))


def snapshot_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the history of full snapshots into a feed of inserts, updates and deletes."""
    return changes.build_change_feed(Tables(spark, data_dir).history)
