"""Restore accounts that are missing from stored snapshot versions."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from snapfold.errors import InconsistentHistoryError
from snapfold.functions.dates import count_dates_before, date_at
from snapfold.operators.days import distinct_days
from snapfold.operators.joins import broadcast_if_small, join_null_safe
from snapfold.operators.latest import latest_per_key
from snapfold.plans.subscriptions import filter_known_plans, with_plan_terms
from snapfold.schema import RECENCY_COLUMNS, RECORD_FIELDS, SNAPSHOT_FIELDS
from snapfold.sources.snapshots import SnapshotStore
from snapfold.sources.workspace import materialize

_RESTORED = ("snapshot_date", *SNAPSHOT_FIELDS, "last_version", "restored_from")


def recover_keys(
    history: DataFrame, journal: DataFrame, plans: DataFrame, target: SnapshotStore
) -> DataFrame:
    """Write the history plus its missing accounts to ``target``, and return the restored rows.

    Nothing is published unless each id then appears exactly once per version from its first onward.
    """
    versions = distinct_days(history, "snapshot_date")
    restored = materialize(
        build_missing_rows(history, journal, plans, versions), "restored"
    )
    repaired = history.unionByName(restored.select(*history.columns))
    validate_history_keys(repaired, versions)
    target.write_missing(repaired, versions)
    return restored


def build_missing_rows(
    history: DataFrame, journal: DataFrame, plans: DataFrame, versions: Sequence[date]
) -> DataFrame:
    """Build a row wherever a version is missing an account that was already known at its date.

    Uses the account's latest journal record since its ``last_version``, falling back to its row in
    that version.
    """
    gaps = materialize(
        _find_version_gaps(history, filter_known_plans(journal, plans), versions),
        "gaps",
    )
    from_journal = with_plan_terms(
        gaps.filter(F.col("restored_from") == "journal"), plans
    )
    snapshot_gaps = gaps.filter(F.col("restored_from") == "snapshot").drop(
        *RECORD_FIELDS[1:]
    )
    prior_rows = history.withColumnRenamed("snapshot_date", "last_version")
    from_snapshot = join_null_safe(
        prior_rows, broadcast_if_small(snapshot_gaps), ["id", "last_version"], "inner"
    )
    return from_journal.select(*_RESTORED).union(from_snapshot.select(*_RESTORED))


def validate_history_keys(history: DataFrame, versions: Sequence[date]) -> None:
    """Check that each id appears exactly once per version from its first onward.

    Raises ``InconsistentHistoryError`` if an id is duplicated or missing.
    """
    expected_count = len(versions) - count_dates_before(
        F.min("snapshot_date"), versions
    )
    is_valid = (F.count("*") == expected_count) & (
        F.count_distinct("snapshot_date") == expected_count
    )
    if (
        violation := history.groupBy("id")
        .agg(is_valid.alias("whole"))
        .filter(~F.col("whole"))
        .first()
    ):
        raise InconsistentHistoryError(
            f"Account {violation.id} is repeated in a version or missing from one."
        )


def _find_version_gaps(
    history: DataFrame, records: DataFrame, versions: Sequence[date]
) -> DataFrame:
    """Find the versions missing each account and forward-fill them from its latest observation.

    Only the keys of the stored rows are shuffled.
    """
    is_stored = F.col("restored_from") == "snapshot"
    stored_keys = history.select("id", F.col("snapshot_date").alias("journal_date"))
    observations = (
        records.select(
            *RECORD_FIELDS, *RECENCY_COLUMNS, F.lit("journal").alias("restored_from")
        )
        .unionByName(stored_keys.withColumn("restored_from", F.lit("snapshot")), True)
        .withColumns(
            {
                "number": count_dates_before(F.col("journal_date"), versions),
                "held": is_stored,
            }
        )
        .filter(F.col("number") < len(versions))
    )
    account_window = Window.partitionBy("id").orderBy("number")
    intervals = latest_per_key(
        observations, ["id", "number"], ["held", *RECENCY_COLUMNS]
    ).withColumns(
        {
            "first": F.col("number") + is_stored.cast("int"),
            "last": F.lead("number", default=len(versions)).over(account_window) - 1,
            "last_version": F.max(F.when(is_stored, F.col("journal_date"))).over(
                account_window
            ),
        }
    )
    missing_index = F.explode(
        F.when(F.col("first") <= F.col("last"), F.sequence("first", "last"))
    )
    version = date_at(F.col("lacking"), versions).alias("snapshot_date")
    gaps = intervals.withColumn("lacking", missing_index)
    return gaps.select(version, *RECORD_FIELDS, "last_version", "restored_from")
