"""Cohort retention and survival analysis for accounts."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from snapfold.functions.dates import day_literal, week_start
from snapfold.history.records import build_daily_states
from snapfold.operators.balances import sum_over_intervals
from snapfold.operators.days import newest_day
from snapfold.operators.latest import latest_per_key
from snapfold.schema import RECENCY_COLUMNS


def weekly_cohorts(journal: DataFrame) -> DataFrame:
    """Return the share of each weekly cohort of new accounts active at the end of every week.

    An account's status is forward-filled over weeks without records, and accounts may reactivate.
    """

    def week_offset(day: Column) -> Column:
        return F.floor(F.datediff(day, "cohort_week") / 7).cast("int")

    week = week_start(F.col("journal_date")).alias("week")
    records = journal.filter(F.col("id").isNotNull()).select(
        "id", week, *RECENCY_COLUMNS, "active"
    )
    account_window = Window.partitionBy("id").orderBy("week")
    intervals = (
        latest_per_key(records, ["id", "week"], RECENCY_COLUMNS)
        .withColumn("cohort_week", F.min("week").over(account_window))
        .select(
            "cohort_week",
            week_offset(F.col("week")).alias("opens"),
            week_offset(F.lead("week").over(account_window)).alias("closes"),
            F.lit(1).alias("cohort_size"),
            F.when(F.col("active"), 1).alias("active_ids"),
        )
    )
    max_offset = week_offset(day_literal(newest_day(journal, "journal_date")))
    cohorts = records.select(F.col("week").alias("cohort_week")).distinct()
    week_spine = cohorts.withColumn(
        "week_no", F.explode(F.sequence(F.lit(0), max_offset))
    )
    return (
        sum_over_intervals(
            intervals,
            week_spine,
            "cohort_week",
            "week_no",
            ["cohort_size", "active_ids"],
        )
        .filter(F.col("cohort_size") > 0)
        .select("cohort_week", "week_no", "cohort_size", "active_ids")
        .withColumn("retention", F.col("active_ids") / F.col("cohort_size"))
    )


def survival_curves(journal: DataFrame, plans: DataFrame) -> DataFrame:
    """Estimate Kaplan-Meier survival curves, grouping accounts by their first active plan.

    An account that hasn't cancelled by the latest journal date is right-censored on that date.
    """
    journal_date = F.col("journal_date")
    is_active = F.col("active")
    first_active_date = F.min(F.when(is_active, journal_date)).over(
        Window.partitionBy("id")
    )
    accounts = (
        build_daily_states(journal.filter(is_active.isNotNull()), plans)
        .withColumn("started", first_active_date)
        .filter(journal_date >= F.col("started"))
        .groupBy("id", "started")
        .agg(
            F.min_by("subscription", journal_date).alias("subscription"),
            F.min(F.when(~is_active, journal_date)).alias("cancelled"),
        )
    )
    exit_date = F.coalesce(
        "cancelled", day_literal(newest_day(journal, "journal_date"))
    )
    duration = F.datediff(exit_date, "started").alias("duration_days")
    event_table = accounts.groupBy("subscription", duration).agg(
        F.count("cancelled").alias("cancelled_ids"),
        F.count_if(F.col("cancelled").isNull()).alias("censored_ids"),
    )
    plan_window = Window.partitionBy("subscription")
    exit_count = F.col("cancelled_ids") + F.col("censored_ids")
    conditional_survival = 1 - F.col("cancelled_ids") / F.col("at_risk")
    return (
        event_table.withColumn(
            "at_risk",
            F.sum(exit_count).over(plan_window.orderBy(F.desc("duration_days"))),
        )
        .select(
            "subscription", "duration_days", "at_risk", "cancelled_ids", "censored_ids"
        )
        .withColumn(
            "survival",
            F.product(conditional_survival).over(plan_window.orderBy("duration_days")),
        )
    )
