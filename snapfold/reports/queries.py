"""Named queries for the business reports."""

from pyspark.sql import DataFrame, SparkSession

from snapfold.operators.days import newest_day, filter_version
from snapfold.reports import customers, plan_usage, retention, revenue
from snapfold.sources.tables import Tables


def plan_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total the accounts and recurring cost of every snapshot version, by plan and overall."""
    return revenue.totals_by_plan(Tables(spark, data_dir).history)


def revenue_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each version's change in recurring cost to gained, lost and repriced accounts."""
    return revenue.cost_movements(Tables(spark, data_dir).history)


def terms_in_force(
    spark: SparkSession, data_dir: str, horizon_days: int = 365
) -> DataFrame:
    """Project the latest snapshot's active and expiring terms over the next ``horizon_days``."""
    history = Tables(spark, data_dir).history
    as_of_date = newest_day(history, "snapshot_date")
    return revenue.project_active_terms(
        filter_version(history, as_of_date), as_of_date, horizon_days
    )


def daily_active_base(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily account counts and cost per plan, as daily snapshots would report them."""
    tables = Tables(spark, data_dir)
    return plan_usage.daily_plan_totals(tables.journal, tables.plans)


def extras_uptake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the active accounts with each add-on in every snapshot version."""
    return plan_usage.add_on_uptake(Tables(spark, data_dir).history)


def plan_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count transitions between plans and classify them as upgrade, downgrade or level."""
    tables = Tables(spark, data_dir)
    return plan_usage.plan_transition_matrix(tables.journal, tables.plans)


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention by week for each weekly cohort of new accounts."""
    return retention.weekly_cohorts(Tables(spark, data_dir).journal)


def time_to_cancel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate per plan how long accounts stay active before they first cancel."""
    tables = Tables(spark, data_dir)
    return retention.survival_curves(tables.journal, tables.plans)


def linked_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group accounts into customers by matching on name and start date."""
    return customers.customer_groups(Tables(spark, data_dir).journal)
