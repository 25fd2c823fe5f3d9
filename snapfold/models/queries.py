"""Named queries that fit a model to the flat tables, log evaluation metrics and apply it."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from snapfold.models import churn, costs, next_plan, plan_mix, segments
from snapfold.sources.tables import Tables
from snapfold.sources.workspace import materialize

log = logging.getLogger(__name__)

# Models are trained on journal records up to this date and evaluated on later records.
CUTOFF = date(2025, 2, 28)


def churn_scores(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Return churn scores for active accounts, along with their actual outcomes."""
    journal = Tables(spark, data_dir).journal
    scores = churn.score_churn(journal, cutoff)
    outcomes = materialize(churn.with_outcomes(scores, journal, cutoff), "churn-scores")
    log.info(
        "Area under the ROC curve after %s: %s", cutoff, churn.area_under_roc(outcomes)
    )
    return outcomes


def cost_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing costs in the latest version, evaluating the estimates on its new accounts."""
    accounts = materialize(
        costs.hold_out_new_accounts(Tables(spark, data_dir).history), "accounts"
    )
    estimates = costs.estimate_costs(accounts)
    log.info(
        "Median absolute error on new accounts: %s", costs.held_out_error(estimates)
    )
    return estimates


def next_plan_suggestions(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Return three suggested plans per account, along with its actual next plan."""
    tables = Tables(spark, data_dir)
    suggestions = materialize(
        next_plan.suggest_plans(tables.journal, tables.plans, cutoff), "advice"
    )
    log.info(
        "Share of the moves after %s foreseen: %s",
        cutoff,
        next_plan.hit_rate(suggestions),
    )
    return suggestions


def account_segments(spark: SparkSession, data_dir: str, count: int = 5) -> DataFrame:
    """Segment accounts by frequency, recency and status."""
    return segments.assign_segments(
        segments.build_account_features(Tables(spark, data_dir).journal), count
    )


def plan_mix_forecast(spark: SparkSession, data_dir: str, steps: int = 12) -> DataFrame:
    """Forecast the distribution of accounts by plan and status over future versions."""
    return plan_mix.forecast_plan_mix(
        plan_mix.compute_transition_probabilities(Tables(spark, data_dir).history),
        steps,
    )
