"""Forecast the plan mix with a Markov chain over (plan, status) states."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from snapfold.operators.days import distinct_days
from snapfold.operators.joins import broadcast_if_small
from snapfold.operators.versions import version_transitions
from snapfold.sources.workspace import materialize


def compute_transition_probabilities(history: DataFrame) -> DataFrame:
    """Compute the probability (``chance``) of moving from ``before`` to ``after`` in one version.

    Every observed state has a self-transition row, whose ``accounts`` is the state's account count
    in the latest version. States with no observed transitions from them are treated as absorbing.
    """
    versions = distinct_days(history, "snapshot_date")
    is_active = F.col("active").eqNullSafe(True)
    accounts = history.filter(F.col("id").isNotNull()).withColumn(
        "is_active", is_active
    )
    before, after = F.col("before"), F.col("after")
    counts = (
        version_transitions(accounts, versions, ["id"], ["subscription", "is_active"])
        .filter(after.isNotNull())
        .groupBy(before, after)
        .agg(
            F.count(before).alias("moves"),
            F.count_if(F.col("version_no") == len(versions) - 1).alias("accounts"),
        )
    )
    zero = F.lit(0).cast("long")
    transition_row = F.struct(
        F.coalesce(before, after).alias("before"), "moves", zero.alias("accounts")
    )
    self_transition_row = F.struct(
        after.alias("before"), zero.alias("moves"), "accounts"
    )
    transitions = (
        counts.select(after, F.inline(F.array(transition_row, self_transition_row)))
        .groupBy(before, after)
        .agg(F.sum("moves").alias("moves"), F.sum("accounts").alias("accounts"))
    )
    observed_rate = F.try_divide(
        "moves", F.sum("moves").over(Window.partitionBy(before))
    )
    probability = F.coalesce(observed_rate, F.lit(1.0))
    return transitions.select(before, after, probability.alias("chance"), "accounts")


def forecast_plan_mix(probabilities: DataFrame, steps: int) -> DataFrame:
    """Return expected accounts per state for the latest version (``step_no`` 0) and each step.

    Each step joins the account counts to the transition probabilities. A state's counts so far
    (``path``) propagate through its self-transition, so the query plan grows by one join per step.
    """
    probabilities = materialize(probabilities, "chances")
    is_self_transition = F.col("before") == F.col("after")
    paths = probabilities.filter(is_self_transition).select(
        "before", F.array(F.col("accounts").cast("double")).alias("path")
    )
    inflow = F.sum(F.element_at("path", -1) * F.col("chance"))
    extended_path = F.array_append(
        F.max(F.when(is_self_transition, F.col("path"))), inflow
    ).alias("path")
    transitions = broadcast_if_small(probabilities)
    for _ in range(steps):
        next_paths = (
            paths.join(transitions, "before").groupBy("after").agg(extended_path)
        )
        paths = next_paths.withColumnRenamed("after", "before")
    forecast = paths.select(
        "before", F.posexplode("path").alias("step_no", "expected_accounts")
    )
    return forecast.select("step_no", "before.*", "expected_accounts")
