"""Reports on plan usage, add-on uptake and transitions between plans."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from snapfold.functions.dates import day_literal, explode_date_range
from snapfold.functions.text import whole_number
from snapfold.history.records import build_daily_states, find_plan_changes
from snapfold.operators.balances import sum_over_intervals
from snapfold.operators.days import day_range
from snapfold.operators.joins import enrich


def daily_plan_totals(journal: DataFrame, plans: DataFrame) -> DataFrame:
    """Total accounts, active accounts and active cost per plan for each journal calendar day."""
    first_date, last_date = map(day_literal, day_range(journal, "journal_date"))
    account_window = Window.partitionBy("id").orderBy("journal_date")
    measures = {
        "account_count": F.lit(1),
        "active_count": F.when(F.col("active"), 1),
        "active_cost": F.when(F.col("active"), F.col("cost")),
    }
    bounds = {
        "opens": F.col("journal_date"),
        "closes": F.lead("journal_date").over(account_window),
    }
    intervals = build_daily_states(journal, plans).withColumns(bounds | measures)
    date_spine = plans.select(
        "subscription", explode_date_range(first_date, last_date).alias("state_date")
    )
    return sum_over_intervals(
        intervals, date_spine, "subscription", "state_date", list(measures)
    )


def add_on_uptake(history: DataFrame) -> DataFrame:
    """Return the active accounts, plan count and total amount per snapshot version and add-on.

    Amounts that are not plain whole numbers are counted in ``unreadable_rows``.
    """
    add_on_counts = (
        history.filter("active")
        .select(
            "snapshot_date",
            "subscription",
            F.explode("extras").alias("extra_name", "amount"),
        )
        .groupBy("snapshot_date", "extra_name", "subscription", "amount")
        .agg(F.count("*").alias("rows"))
    )
    amount = whole_number(F.col("amount"))
    row_count = F.col("rows")
    return add_on_counts.groupBy("snapshot_date", "extra_name").agg(
        F.sum(row_count).alias("active_rows"),
        F.count_distinct("subscription").alias("plan_count"),
        F.zeroifnull(F.sum(amount * row_count)).alias("total_amount"),
        F.sum(F.when(amount.isNull(), row_count).otherwise(0)).alias("unreadable_rows"),
    )


def plan_transition_matrix(journal: DataFrame, plans: DataFrame) -> DataFrame:
    """Count transitions between plans and classify each by its change in channel count."""
    transitions = (
        find_plan_changes(journal, plans)
        .groupBy("from_subscription", "to_subscription")
        .agg(F.count("*").alias("move_count"), F.count_distinct("id").alias("id_count"))
    )
    outgoing_total = F.sum("move_count").over(Window.partitionBy("from_subscription"))
    transitions = transitions.withColumn(
        "move_share", F.col("move_count") / outgoing_total
    )
    enriched = transitions
    for side in ("from", "to"):
        channels = plans.select("subscription", "number_of_channels")
        lookup = channels.toDF(f"{side}_subscription", f"{side}_channels")
        enriched = enrich(enriched, lookup, [f"{side}_subscription"])
    direction = (
        F.when(F.col("to_channels") > F.col("from_channels"), "upgrade")
        .when(F.col("to_channels") < F.col("from_channels"), "downgrade")
        .otherwise("level")
    )
    return enriched.select(*transitions.columns, direction.alias("direction"))
