"""Named approximate queries backed by sketches."""

from pyspark.sql import DataFrame, SparkSession

from snapfold.operators.bloom import build_filter
from snapfold.operators.days import filter_after_watermark, newest_day, filter_version
from snapfold.plans.subscriptions import filter_valid_records, filter_known_plans
from snapfold.sketches import accounts, costs
from snapfold.sources.tables import Tables
from snapfold.sources.workspace import materialize


def approx_snapshot_growth(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Materialize daily account id sketches and use them to estimate snapshot growth."""
    tables = Tables(spark, data_dir)
    sketches = accounts.daily_id_sketches(
        filter_valid_records(tables.journal, tables.plans)
    )
    return accounts.estimate_id_growth(materialize(sketches, "daily-sketches", path))


def approx_cost_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate cost quantiles per plan and month."""
    tables = Tables(spark, data_dir)
    return costs.monthly_cost_quantiles(
        filter_known_plans(tables.journal, tables.plans)
    )


def approx_hot_keys(
    spark: SparkSession, data_dir: str, share: float = 0.005
) -> DataFrame:
    """Find the heavy-hitter account ids in each month of the journal, using bounded memory."""
    return accounts.find_hot_ids(Tables(spark, data_dir).journal, share)


def approx_new_keys(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Materialize a Bloom filter of the latest snapshot's ids and probe it with pending ids."""
    tables = Tables(spark, data_dir)
    watermark = newest_day(tables.history, "snapshot_date")
    bloom_filter = build_filter(filter_version(tables.history, watermark), "id")
    stored_filter = materialize(bloom_filter, "id-filter", path)
    return accounts.probe_bloom_filter(
        filter_after_watermark(tables.journal, watermark), stored_filter
    )
