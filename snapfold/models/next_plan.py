"""Suggest the plans that an account is most likely to switch to."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from snapfold.history.records import find_plan_changes
from snapfold.operators.joins import broadcast_if_small
from snapfold.plans.subscriptions import filter_valid_records
from snapfold.schema import RECENCY_COLUMNS
from snapfold.sources.workspace import materialize

CHOICES = ("choice_1", "choice_2", "choice_3")


def learn_top_transitions(journal: DataFrame, plans: DataFrame) -> DataFrame:
    """Return the most common destination plans for each ``current_subscription``.

    Each account counts once per transition, so frequent switchers cannot skew the ranking. The most
    popular destinations overall break ties and are the fallback for plans with too few transitions.
    """
    grouped_changes = find_plan_changes(journal, plans).groupBy(
        "from_subscription", "to_subscription"
    )
    transitions = materialize(
        grouped_changes.agg(F.count_distinct("id").alias("movers")), "routes"
    )
    popularity = (
        plans.select(F.col("subscription").alias("to_subscription"))
        .join(transitions, "to_subscription", "left")
        .groupBy("to_subscription")
        .agg(F.sum("movers").alias("arrivals"))
    )
    top_rows = popularity.orderBy(F.desc("arrivals"), "to_subscription").take(
        len(CHOICES) + 1
    )
    top_plans = F.lit([row.to_subscription for row in top_rows]).cast("array<string>")
    fallbacks = plans.select(
        F.col("subscription").alias("from_subscription"),
        F.posexplode(top_plans).alias("favour", "to_subscription"),
    ).filter(F.col("from_subscription") != F.col("to_subscription"))

    rank_window = Window.partitionBy("from_subscription").orderBy(
        F.desc_nulls_last("movers"), F.asc_nulls_last("favour"), "to_subscription"
    )
    choice_exprs = [
        F.max(F.when(F.col("place") == rank, F.col("to_subscription"))).alias(choice)
        for rank, choice in enumerate(CHOICES, start=1)
    ]
    return (
        transitions.join(fallbacks, ["from_subscription", "to_subscription"], "full")
        .withColumn("place", F.row_number().over(rank_window))
        .groupBy(F.col("from_subscription").alias("current_subscription"))
        .agg(*choice_exprs)
    )


def get_current_and_next_plans(
    journal: DataFrame, plans: DataFrame, cutoff: date
) -> DataFrame:
    """Return each account's plan at the cutoff and the first different plan after it, if any."""
    sort_key = F.struct(*RECENCY_COLUMNS)
    is_past = F.col("journal_date") <= F.lit(cutoff)
    account_plans = (
        filter_valid_records(journal, plans)
        .groupBy("id", "subscription")
        .agg(
            F.max(F.when(is_past, sort_key)).alias("last_before"),
            F.min(F.when(~is_past, sort_key)).alias("first_after"),
        )
    )
    current_plan = F.max_by("subscription", "last_before").over(
        Window.partitionBy("id")
    )
    switch_order = F.when(
        F.col("subscription") != F.col("current_subscription"), F.col("first_after")
    )
    return (
        account_plans.withColumn("current_subscription", current_plan)
        .filter(F.col("current_subscription").isNotNull())
        .groupBy("id", "current_subscription")
        .agg(F.min_by("subscription", switch_order).alias("next_subscription"))
    )


def suggest_plans(journal: DataFrame, plans: DataFrame, cutoff: date) -> DataFrame:
    """Return three suggestions per account, trained up to the cutoff, and its actual next plan."""
    choices = learn_top_transitions(
        journal.filter(F.col("journal_date") <= F.lit(cutoff)), plans
    )
    accounts = get_current_and_next_plans(journal, plans, cutoff)
    suggestions = accounts.join(
        broadcast_if_small(choices, plans), "current_subscription", "left"
    )
    return suggestions.select(*accounts.columns, *CHOICES)


def hit_rate(suggestions: DataFrame) -> float | None:
    """Return the share of plan changes that matched a suggestion, or ``None`` without changes."""
    next_plan = F.col("next_subscription")
    hits = F.count_if(next_plan.isin(*map(F.col, CHOICES)))
    return suggestions.agg(F.try_divide(hits, F.count(next_plan))).first()[0]
