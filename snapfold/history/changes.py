"""Diffs and change feeds between stored snapshot versions."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapfold.operators.compare import multiset_diff
from snapfold.operators.days import distinct_days, filter_version
from snapfold.operators.versions import version_transitions
from snapfold.schema import SNAPSHOT_FIELDS, SNAPSHOT_VALUE_FIELDS


def compare_versions(
    history: DataFrame, old_date: date | None, new_date: date | None
) -> DataFrame:
    """Return the rows that differ between two versions; ``side`` is only_old or only_new."""
    snapshots = (
        filter_version(history, version).select(*SNAPSHOT_FIELDS)
        for version in (old_date, new_date)
    )
    side = F.when(F.col("old_copies") > F.col("new_copies"), "only_old").otherwise(
        "only_new"
    )
    return multiset_diff(*snapshots).select(side.alias("side"), *SNAPSHOT_FIELDS)


def build_change_feed(history: DataFrame) -> DataFrame:
    """Build a change feed of the inserts, updates and deletes between consecutive versions.

    Updates list their changed columns. All rows in the first version are inserts.
    """
    transitions = version_transitions(
        history, distinct_days(history, "snapshot_date"), ["id"], SNAPSHOT_VALUE_FIELDS
    )
    before, after = F.col("before"), F.col("after")
    change_kind = (
        F.when(before.isNull(), "insert")
        .when(after.isNull(), "delete")
        .otherwise("update")
    )
    changed_columns = [
        F.when(~before[name].eqNullSafe(after[name]), name)
        for name in SNAPSHOT_VALUE_FIELDS
    ]
    return transitions.filter(~before.eqNullSafe(after)).select(
        "snapshot_date",
        "id",
        change_kind.alias("change_kind"),
        F.when(change_kind == "update", F.concat_ws(",", *changed_columns)).alias(
            "changed_columns"
        ),
        before["subscription"].alias("old_subscription"),
        after["subscription"].alias("new_subscription"),
        before["cost"].alias("old_cost"),
        after["cost"].alias("new_cost"),
    )
