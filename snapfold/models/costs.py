"""Impute missing costs from other accounts on the same plan."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapfold.functions.dates import day_literal
from snapfold.operators.days import newest_day, filter_version
from snapfold.operators.joins import broadcast_if_small
from snapfold.operators.medians import histogram_median, overall_median
from snapfold.sources.workspace import materialize


def hold_out_new_accounts(history: DataFrame) -> DataFrame:
    """Return the latest version's accounts, flagging new ones with a cost as ``is_held_out``."""
    version = newest_day(history, "snapshot_date")
    accounts = history.filter(F.col("id").isNotNull())
    prior_ids = (
        accounts.filter(F.col("snapshot_date") < day_literal(version))
        .select("id")
        .distinct()
    )
    is_held_out = F.col("cost").isNotNull() & F.col("known").isNull()
    return (
        filter_version(accounts, version)
        .join(prior_ids.withColumn("known", F.lit(True)), "id", "left")
        .select("id", "subscription", "cost", is_held_out.alias("is_held_out"))
    )


def estimate_costs(accounts: DataFrame) -> DataFrame:
    """Add ``estimated_cost``, and ``filled_cost``, which uses the estimate where the cost is null.

    The estimate is the plan's median cost, which minimises absolute error and is robust to
    outliers. Plans with no costs fall back to the global median. Held-out rows are excluded from
    training.
    """
    training = accounts.filter(~F.col("is_held_out"))
    histogram = materialize(training.groupBy("subscription", "cost").count(), "costs")
    plan_medians = histogram_median(
        histogram, ["subscription"], "cost", "count", "plan_cost"
    )
    estimate = F.coalesce(
        "plan_cost", F.lit(overall_median(histogram, "cost", "count") or 0.0)
    )
    enriched = accounts.join(
        broadcast_if_small(plan_medians, histogram), "subscription", "left"
    )
    return enriched.select(
        *accounts.columns,
        estimate.alias("estimated_cost"),
        F.coalesce(F.col("cost").cast("double"), estimate).alias("filled_cost"),
    )


def held_out_error(estimates: DataFrame) -> float | None:
    """The median absolute error on the held-out rows; ``None`` if there are none."""
    error = F.abs(F.col("cost") - F.col("estimated_cost")).alias("error")
    errors = estimates.filter("is_held_out").select(error, F.lit(1).alias("rows"))
    return overall_median(errors, "error", "rows")
