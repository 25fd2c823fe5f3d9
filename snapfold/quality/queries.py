"""Named data quality queries for the journal, the plans and the snapshot store."""

from pyspark.sql import DataFrame, SparkSession

from snapfold.operators.compare import maps_as_json
from snapfold.operators.days import distinct_days
from snapfold.quality import contents, deliveries, plan_matching, stores
from snapfold.sources.tables import Tables


def store_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List journal partitions and snapshot versions with their row counts and pending status."""
    tables = Tables(spark, data_dir)
    return stores.build_inventory(tables.journal, tables.history)


def snapshot_preview(
    spark: SparkSession, data_dir: str, count: int = 1000
) -> DataFrame:
    """Return all fields of the first ``count`` accounts in the latest snapshot, ordered by id."""
    return maps_as_json(stores.preview_accounts(Tables(spark, data_dir).history, count))


def refresh_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the input and output row counts of the next refresh, by plan."""
    tables = Tables(spark, data_dir)
    return stores.reconcile_refresh(tables.journal, tables.plans, tables.history)


def snapshot_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each snapshot version for missing accounts and count its suspect rows."""
    tables = Tables(spark, data_dir)
    return stores.check_version_integrity(tables.history, tables.plans)


def upsert_rebuild_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the accounts that differ between the incremental snapshot and a full rebuild."""
    tables = Tables(spark, data_dir)
    return stores.find_rebuild_drift(tables.journal, tables.plans, tables.history)


def journal_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the journal's date coverage for missing and unusually low-volume days."""
    return deliveries.calendar_coverage(Tables(spark, data_dir).journal)


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure arrival delays per day and count the records that arrived after their snapshot."""
    tables = Tables(spark, data_dir)
    return deliveries.arrival_delays(
        tables.journal, distinct_days(tables.history, "snapshot_date")
    )


def same_day_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify an account's multiple same-day rows as harmless duplicates or conflicts."""
    return deliveries.find_same_day_duplicates(Tables(spark, data_dir).journal)


def journal_reissue_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview what reissued partitions would add and remove before they replace the originals."""
    tables = Tables(spark, data_dir)
    return deliveries.diff_reissues(tables.journal, tables.reissues)


def daily_key_sample(
    spark: SparkSession, data_dir: str, per_day: int = 100, seed: int = 0
) -> DataFrame:
    """Sample a fixed number of distinct accounts per journal date for spot checks."""
    return deliveries.sample_daily_ids(Tables(spark, data_dir).journal, per_day, seed)


def journal_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the keys and value types observed in the raw JSON lines, and when they appeared."""
    return contents.profile_json_fields(Tables(spark, data_dir).lines)


def journal_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each record field per day to help detect bad deliveries."""
    return contents.profile_fields(Tables(spark, data_dir).journal)


def cost_outliers(
    spark: SparkSession, data_dir: str, threshold: float = 10
) -> DataFrame:
    """Flag the records whose cost is an outlier for their plan."""
    tables = Tables(spark, data_dir)
    return contents.find_cost_outliers(tables.journal, tables.plans, threshold)


def unmatched_plans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the plan names that enrichment drops, each with its closest known name."""
    tables = Tables(spark, data_dir)
    return plan_matching.find_unknown_plan_names(tables.journal, tables.plans)


def masked_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accounts whose latest record is excluded from the snapshot due to an unknown plan."""
    tables = Tables(spark, data_dir)
    return plan_matching.find_masked_accounts(tables.journal, tables.plans)


def dimension_change_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the upcoming plan list with the published one and count the affected accounts."""
    tables = Tables(spark, data_dir)
    return plan_matching.upcoming_plan_impact(
        tables.editions, tables.plans, tables.history
    )
