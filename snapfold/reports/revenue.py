"""Recurring cost reports: totals, movements between snapshot versions and projections."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapfold.functions.dates import day_literal
from snapfold.operators.balances import sum_over_intervals
from snapfold.operators.days import distinct_days
from snapfold.operators.joins import join_null_safe
from snapfold.operators.medians import histogram_median
from snapfold.operators.versions import version_transitions
from snapfold.sources.workspace import materialize


def totals_by_plan(history: DataFrame) -> DataFrame:
    """Return account counts, active cost and exact median cost per version, by plan and overall.

    The history is scanned once to build a cost histogram, from which all metrics are derived.
    """
    active_cost = F.when(F.col("active"), F.col("cost")).alias("cost")
    plan_histogram = history.groupBy("snapshot_date", "subscription", active_cost).agg(
        F.count("*").alias("rows"), F.count_if("active").alias("active")
    )
    detail_cols = ["snapshot_date", "subscription", "cost"]
    with_totals = plan_histogram.groupingSets(
        [detail_cols, ["snapshot_date", "cost"]], *detail_cols
    ).agg(
        (F.grouping("subscription") == 1).alias("is_total"),
        F.sum("rows").alias("rows"),
        F.sum("active").alias("active"),
    )
    histogram = materialize(with_totals, "costs")

    keys = ["snapshot_date", "subscription", "is_total"]
    totals = histogram.groupBy(*keys).agg(
        F.sum("rows").alias("account_rows"),
        F.sum("active").alias("active_rows"),
        F.zeroifnull(F.sum(F.col("cost") * F.col("active"))).alias("active_cost"),
    )
    medians = histogram_median(histogram, keys, "cost", "active", "median_cost")
    return join_null_safe(totals, medians, keys, "left")


def cost_movements(history: DataFrame) -> DataFrame:
    """Break down each version's change in active cost by account movement type."""
    versions = distinct_days(history, "snapshot_date")
    is_active = F.col("active").eqNullSafe(True)
    amount = F.when(is_active, F.zeroifnull("cost")).otherwise(0)
    accounts = history.filter(F.col("id").isNotNull()).select(
        "id", "snapshot_date", is_active.alias("active"), amount.alias("amount")
    )
    before, after = F.col("before"), F.col("after")
    movement = (
        F.when(before.isNull(), "new")
        .when(after.isNull(), "lost")
        .when(~before["active"], "returned")
        .when(~after["active"], "cancelled")
        .when(after["amount"] > before["amount"], "raised")
        .when(after["amount"] < before["amount"], "lowered")
        .otherwise("unchanged")
    )
    return (
        version_transitions(accounts, versions, ["id"], ["active", "amount"])
        .filter((F.col("version_no") > 0) & (before["active"] | after["active"]))
        .groupBy("snapshot_date", movement.alias("movement"))
        .agg(
            F.count("*").alias("id_count"),
            F.zeroifnull(F.sum(before["amount"])).alias("old_amount"),
            F.zeroifnull(F.sum(after["amount"])).alias("new_amount"),
        )
        .withColumn("amount_change", F.col("new_amount") - F.col("old_amount"))
    )


def project_active_terms(
    snapshot: DataFrame, as_of_date: date | None, horizon_days: int
) -> DataFrame:
    """Project active and expiring terms per plan for each future day, assuming no renewals."""

    def clamped_day_offset(date_col: str) -> Column:
        offset = F.datediff(date_col, day_literal(as_of_date))
        return F.least(F.greatest(offset, F.lit(0)), F.lit(horizon_days + 1))

    def build_interval(start_offset: Column, is_last_day: bool) -> Column:
        return F.struct(
            start_offset.alias("opens"), F.lit(is_last_day).alias("is_last_day")
        )

    terms = snapshot.filter(
        F.col("active") & (F.col("start_date") <= F.col("end_date"))
    )
    start = clamped_day_offset("start_date")
    end = clamped_day_offset("end_date")
    is_expiring = F.col("is_last_day")
    measures = {
        "running_terms": F.when(~is_expiring, 1),
        "running_cost": F.when(~is_expiring, F.col("cost")),
        "ending_terms": F.when(is_expiring, 1),
        "ending_cost": F.when(is_expiring, F.col("cost")),
    }
    interval_starts = F.inline(
        F.array(build_interval(start, False), build_interval(end, True))
    )
    intervals = terms.select(
        "subscription", "cost", (end + 1).alias("closes"), interval_starts
    )
    day_offsets = F.explode(F.sequence(F.lit(1), F.lit(horizon_days)))
    day_spine = terms.select("subscription").distinct().withColumn("ahead", day_offsets)
    totals = sum_over_intervals(
        intervals.withColumns(measures),
        day_spine,
        "subscription",
        "ahead",
        list(measures),
    )
    term_date = F.date_add(day_literal(as_of_date), "ahead").alias("term_date")
    return totals.select(term_date, "subscription", *measures)
