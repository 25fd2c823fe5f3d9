"""Predict which active accounts will cancel.

A logistic regression is trained on account features computed up to a few weeks before the cutoff.
The label is whether the account cancelled between that date and the cutoff.
"""

from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapfold.operators.days import day_range
from snapfold.operators.joins import broadcast_if_small
from snapfold.operators.latest import newest
from snapfold.operators.medians import histogram_median
from snapfold.schema import RECENCY_COLUMNS
from snapfold.sources.workspace import materialize

HORIZON_DAYS = 28

# Each plan's inactive share is smoothed towards the prior share, using this pseudo-count.
_PRIOR_ACCOUNTS = 100
_PRIOR_INACTIVE_SHARE = 0.15


def score_churn(journal: DataFrame, cutoff: date) -> DataFrame:
    """Return the churn probability, ``churn_score``, for each account active at the cutoff.

    Only records dated on or before the cutoff are read.
    """
    records = journal.filter(
        F.col("id").isNotNull() & (F.col("journal_date") <= F.lit(cutoff))
    )
    first_day = day_range(records, "journal_date")[0] or cutoff
    horizon = max(1, min(HORIZON_DAYS, (cutoff - first_day).days // 2))
    as_of_dates = [cutoff - timedelta(days=horizon), cutoff]
    accounts = materialize(_accounts_as_of(records, as_of_dates), "accounts")
    baselines = broadcast_if_small(
        materialize(_compute_plan_baselines(accounts), "plan-norms")
    )
    active = accounts.filter("active").join(
        baselines, ["as_of", "subscription"], "left"
    )

    is_current = F.col("as_of") == F.lit(cutoff)
    probability = _fit_churn_model(
        active.filter(~is_current), _build_features(first_day)
    )
    return active.filter(is_current).select("id", probability.alias("churn_score"))


def with_outcomes(scores: DataFrame, journal: DataFrame, cutoff: date) -> DataFrame:
    """Add a ``cancelled`` label indicating whether each account cancelled after the cutoff."""
    inactive_records = journal.filter(
        (F.col("journal_date") > F.lit(cutoff)) & ~F.col("active")
    )
    cancellations = (
        inactive_records.select("id").distinct().withColumn("cancelled", F.lit(True))
    )
    return scores.join(cancellations, "id", "left").fillna({"cancelled": False})


def area_under_roc(outcomes: DataFrame) -> float | None:
    """Return the ROC AUC of the churn scores, or ``None`` unless both classes are present."""
    if outcomes.select("cancelled").distinct().count() < 2:
        return None
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="churn_score")
    return evaluator.evaluate(
        outcomes.withColumn("label", F.col("cancelled").cast("double"))
    )


def _accounts_as_of(records: DataFrame, as_of_dates: list[date]) -> DataFrame:
    """Return each account's state, record counts and future churn label per ``as_of`` date."""
    is_past = F.col("journal_date") <= F.col("as_of")
    is_inactive = F.col("active").eqNullSafe(False)
    state_cols = ["active", "subscription", "cost", "start_date", "end_date"]
    accounts = (
        records.withColumn("as_of", F.explode(F.lit(as_of_dates)))
        .groupBy("id", "as_of")
        .agg(
            newest(state_cols, RECENCY_COLUMNS, is_past).alias("state"),
            F.count_if(is_past).alias("records"),
            F.count_if(is_past & is_inactive).alias("inactive_records"),
            F.bool_or(~is_past & is_inactive).cast("double").alias("label"),
        )
    )
    return accounts.filter(F.col("records") > 0).select("*", "state.*").drop("state")


def _compute_plan_baselines(accounts: DataFrame) -> DataFrame:
    """Compute each plan's median cost and smoothed inactive share per ``as_of`` date."""
    group_keys = ["as_of", "subscription"]
    smoothed_inactive_count = (
        F.count_if(~F.col("active")) + _PRIOR_ACCOUNTS * _PRIOR_INACTIVE_SHARE
    )
    attrition = accounts.groupBy(*group_keys).agg(
        (smoothed_inactive_count / (F.count("*") + _PRIOR_ACCOUNTS)).alias(
            "plan_attrition"
        )
    )
    histogram = accounts.groupBy(*group_keys, "cost").count()
    return attrition.join(
        histogram_median(histogram, group_keys, "cost", "count", "plan_cost"),
        group_keys,
        "left",
    )


def _build_features(first_day: date) -> list[Column]:
    """Build bounded features: activity, inactive share, term length, cost ratio, plan attrition."""
    records_per_week = (
        7 * F.col("records") / (F.datediff("as_of", F.lit(first_day)) + 1)
    )
    return [
        F.log(_clip(records_per_week, 0.01, 50, missing=1)),
        F.col("inactive_records") / F.col("records"),
        F.log(_clip(F.datediff("end_date", "start_date"), 14, 730, missing=180)),
        _clip(F.try_divide("cost", "plan_cost"), 0.8, 1.2, missing=1),
        F.coalesce("plan_attrition", F.lit(_PRIOR_INACTIVE_SHARE)),
    ]


def _fit_churn_model(training: DataFrame, features: list[Column]) -> Column:
    """Fit a logistic regression on ``label`` and return its prediction as a column expression.

    Weights are rounded to five decimals to mask nondeterministic floating-point summation order
    across tasks. Falls back to a smoothed base rate unless both classes are present.
    """
    num_rows, num_positives = training.agg(
        F.count("*"), F.count_if(F.col("label") == 1)
    ).first()
    if num_positives in (0, num_rows):
        return F.lit((num_positives + 1) / (num_rows + 2))
    vectors = training.select(
        "label", array_to_vector(F.array(*features)).alias("features")
    )
    model = LogisticRegression(regParam=1 / num_rows, tol=1e-4).fit(vectors)
    intercept, *weights = (
        round(float(w), 5) for w in [model.intercept, *model.coefficients]
    )
    terms = (
        feature * weight for feature, weight in zip(features, weights, strict=True)
    )
    return 1 / (1 + F.exp(-sum(terms, F.lit(intercept))))


def _clip(value: Column, low: float, high: float, missing: float) -> Column:
    return F.least(
        F.greatest(F.coalesce(value, F.lit(missing)), F.lit(low)), F.lit(high)
    )
