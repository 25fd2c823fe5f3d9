"""Data quality checks on the journal-to-plan join, where enrichment silently drops rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapfold.functions.structs import flatten_struct
from snapfold.operators.days import filter_latest_version
from snapfold.operators.joins import join_salted
from snapfold.operators.latest import latest_per_key, newest
from snapfold.operators.spelling import with_nearest_name
from snapfold.plans.subscriptions import (
    edition_plans,
    flag_known_plan,
    list_valid_editions,
)
from snapfold.sources.workspace import materialize


def find_unknown_plan_names(
    journal: DataFrame, plans: DataFrame, max_edits: int = 2
) -> DataFrame:
    """Return each unmatched plan name with its dropped row count and closest known name."""
    unmatched_stats = (
        flag_known_plan(journal, plans)
        .filter(~F.col("has_plan"))
        .groupBy("subscription")
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("id").alias("id_count"),
            F.min("journal_date").alias("first_day"),
            F.max("journal_date").alias("last_day"),
        )
    )
    return with_nearest_name(unmatched_stats, plans, "subscription", max_edits)


def find_masked_accounts(journal: DataFrame, plans: DataFrame) -> DataFrame:
    """Find accounts whose ``newest`` record has an unknown plan, with the older ``kept`` record.

    ``hidden_records`` counts the distinct records newer than the kept one.
    """
    order_cols = ["date", "seq"]
    output_cols = ["date", "subscription", "active"]
    records = flag_known_plan(journal.filter(F.col("id").isNotNull()), plans)
    records = records.withColumnRenamed("journal_date", "date")
    # Deduplicate in one pass to each account's latest matched and distinct unmatched records.
    dedup_key = F.when(~F.col("has_plan"), F.col("seq")).alias("apart")
    records = records.select("id", *output_cols, "seq", "has_plan", dedup_key)
    records = materialize(
        latest_per_key(records, ["id", "apart"], order_cols), "masking-records"
    )
    accounts = records.groupBy("id").agg(
        newest([*output_cols, "has_plan"], order_cols).alias("newest"),
        newest([*output_cols, "seq"], order_cols, F.col("has_plan")).alias("kept"),
    )
    masked = accounts.filter(~F.col("newest.has_plan"))
    unmatched = records.filter(~F.col("has_plan")).select("id", *order_cols)
    is_hidden = F.col("kept").isNull() | (
        F.struct(*order_cols) > F.struct("kept.date", "kept.seq")
    )
    return (
        join_salted(unmatched, masked, ["id"], spread=F.col("seq"))
        .groupBy(
            "id",
            *flatten_struct("newest", output_cols),
            *flatten_struct("kept", output_cols),
        )
        .agg(F.count_if(is_hidden).alias("hidden_records"))
    )


def diff_plans(old_plans: DataFrame, new_plans: DataFrame) -> DataFrame:
    """Return one row per plan in either list, with its channel and add-on changes."""

    def select_for_diff(plans: DataFrame, side: str) -> DataFrame:
        channels = F.col("number_of_channels").alias(f"{side}_channels")
        return plans.select(
            "subscription", channels, F.map_entries("extras").alias(side)
        )

    def count_left_only(left: Column, right: Column) -> Column:
        return F.size(
            F.array_except(F.coalesce(left, F.array()), F.coalesce(right, F.array()))
        )

    added = count_left_only(F.col("new.key"), F.col("old.key"))
    removed = count_left_only(F.col("old.key"), F.col("new.key"))
    changed = count_left_only(F.col("new"), F.col("old")) - added
    old_channels = F.col("old_channels")
    new_channels = F.col("new_channels")
    change_kind = (
        F.when(old_channels.isNull(), "added")
        .when(new_channels.isNull(), "removed")
        .when(
            (old_channels != new_channels) | (added + removed + changed > 0), "changed"
        )
        .otherwise("same")
    )
    joined = select_for_diff(old_plans, "old").join(
        select_for_diff(new_plans, "new"), "subscription", "full"
    )
    return joined.select(
        "subscription",
        change_kind.alias("change_kind"),
        old_channels,
        new_channels,
        added.alias("extras_added"),
        removed.alias("extras_removed"),
        changed.alias("extras_changed"),
    )


def upcoming_plan_impact(
    editions: DataFrame, plans: DataFrame, history: DataFrame
) -> DataFrame:
    """Diff the latest valid edition against the published plans and count affected accounts."""
    latest_edition = max(list_valid_editions(editions), default=None)
    account_counts = (
        filter_latest_version(history)
        .groupBy("subscription")
        .agg(
            F.count("*").alias("account_rows"),
            F.count_if("active").alias("active_rows"),
        )
    )
    changes = diff_plans(plans, edition_plans(editions, latest_edition))
    impact = changes.join(account_counts, "subscription", "left")
    return (
        impact.fillna(0, ["account_rows", "active_rows"])
        if latest_edition
        else impact.limit(0)
    )
