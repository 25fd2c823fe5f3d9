"""Reconstruct account history from journal records."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from snapfold.functions.dates import last_on_or_before
from snapfold.functions.structs import flatten_struct
from snapfold.operators.joins import enrich_with_match_flag
from snapfold.operators.latest import latest_per_key, newest
from snapfold.operators.running import (
    key_sum,
    max_before,
    min_before,
    sum_before,
    with_running_aggregates,
)
from snapfold.plans.subscriptions import (
    filter_valid_records,
    filter_known_plans,
    list_valid_editions,
    with_plan_terms,
)
from snapfold.schema import RECENCY_COLUMNS

STATE_COLUMNS = ("active", "subscription", "cost")


def rank_by_recency(journal: DataFrame) -> DataFrame:
    """Rank each account's distinct records by recency; rank 1 is the latest and takes precedence.

    ``key_records`` is the account's record count, and ``superseded_on`` is the date of the next
    newer record. Null ids are ranked as one group.
    """
    records = journal.select("seq", "id", "journal_date")
    aggregates = {
        "recency": sum_before(F.lit(1)),
        "key_records": key_sum(F.lit(1)),
        "superseded_on": min_before(F.col("journal_date")),
    }
    ranked_records = with_running_aggregates(
        records.distinct(),
        ["id"],
        RECENCY_COLUMNS,
        aggregates,
        descending=True,
        measured_on=records,
    )
    return ranked_records.withColumn("recency", F.col("recency") + 1)


def build_daily_states(journal: DataFrame, plans: DataFrame) -> DataFrame:
    """Return each account's end-of-day status, plan and cost for every date it has a record.

    Even hot keys are reduced to one row per day, so per-account window partitions stay small.
    """
    records = filter_valid_records(journal, plans).select(
        "id", *RECENCY_COLUMNS, *STATE_COLUMNS
    )
    return latest_per_key(records, ["id", "journal_date"], ["seq"]).drop("seq")


def build_scd2_history(journal: DataFrame, plans: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with one row per period of unchanged status, plan and cost.

    ``valid_to`` is the start of the next period, or null for the current period.
    """
    account_window = Window.partitionBy("id").orderBy("journal_date")
    state = F.struct(*STATE_COLUMNS)
    is_period_start = ~state.eqNullSafe(F.lag(state).over(account_window))
    periods = (
        build_daily_states(journal, plans)
        .withColumn("opens", is_period_start)
        .filter("opens")
        .select(
            "id",
            F.row_number().over(account_window).alias("period_no"),
            F.col("journal_date").alias("valid_from"),
            F.lead("journal_date").over(account_window).alias("valid_to"),
            *STATE_COLUMNS,
        )
    )
    return with_plan_terms(periods, plans.select("subscription", "number_of_channels"))


def find_plan_changes(journal: DataFrame, plans: DataFrame) -> DataFrame:
    """Return one row per pair of consecutive account records with different known plans."""
    records = filter_valid_records(journal, plans).select(
        "id", *RECENCY_COLUMNS, "subscription"
    )
    aggregates = {"previous": max_before(F.struct(*RECENCY_COLUMNS, "subscription"))}
    return (
        with_running_aggregates(
            records.distinct(), ["id"], RECENCY_COLUMNS, aggregates, measured_on=records
        )
        .filter(F.col("previous.subscription") != F.col("subscription"))
        .select(
            "id",
            F.col("previous.subscription").alias("from_subscription"),
            F.col("subscription").alias("to_subscription"),
        )
    )


def restate(journal: DataFrame, plans: DataFrame, closing_day: date) -> DataFrame:
    """Return each account's state on ``closing_day``, as ``known`` that day and as ``final``.

    ``is_restated`` flags accounts whose status, plan or cost was changed by late-arriving records.
    """
    cutoff = F.lit(closing_day)
    fields = ["seq", "subscription", "active", "cost"]
    records = filter_known_plans(journal.filter(F.col("journal_date") <= cutoff), plans)
    states = records.groupBy("id").agg(
        newest(fields, RECENCY_COLUMNS, F.to_date("landed_at") <= cutoff).alias(
            "known"
        ),
        newest(fields, RECENCY_COLUMNS).alias("final"),
    )
    is_unchanged = (
        F.col("known").dropFields("seq").eqNullSafe(F.col("final").dropFields("seq"))
    )
    return states.select(
        "id",
        *flatten_struct("known", fields),
        *flatten_struct("final", fields),
        (~is_unchanged).alias("is_restated"),
    )


def join_plan_terms_as_of(journal: DataFrame, editions: DataFrame) -> DataFrame:
    """Join each distinct record to the plan edition and channel count as of its journal date.

    Each edition fully replaces the previous one, so ``is_offered`` is false for plans it omits.
    The edition date is resolved by an expression, which turns the as-of join into an equi-join.
    """
    valid_edition_dates = list_valid_editions(editions)
    records = (
        journal.select("seq", "id", "journal_date", "subscription")
        .distinct()
        .withColumn(
            "edition_date",
            last_on_or_before(F.col("journal_date"), valid_edition_dates),
        )
    )
    join_keys = ["edition_date", "subscription"]
    plan_terms = editions.filter(
        F.col("edition_date").isin(valid_edition_dates)
    ).select(*join_keys, "number_of_channels")
    enriched_records = enrich_with_match_flag(
        records, plan_terms, join_keys, "is_offered"
    )
    return enriched_records.select(*records.columns, "is_offered", "number_of_channels")
