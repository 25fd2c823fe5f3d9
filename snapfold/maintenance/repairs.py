"""Apply changes that a snapshot refresh skips: late records, reissues and updated plan terms."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapfold.functions.dates import first_on_or_after
from snapfold.functions.maps import sorted_entries
from snapfold.functions.structs import flatten_struct
from snapfold.operators.days import distinct_days, newest_day, filter_version
from snapfold.operators.joins import (
    broadcast_if_small,
    join_null_safe,
    enrich_with_match_flag,
)
from snapfold.operators.latest import latest_per_key, newest
from snapfold.plans.subscriptions import filter_known_plans, with_plan_terms
from snapfold.schema import (
    PLAN_TERMS_SCHEMA,
    RECENCY_COLUMNS,
    RECORD_FIELDS,
    SNAPSHOT_FIELDS,
)
from snapfold.sources.filesystem import reads_from
from snapfold.sources.snapshots import SnapshotStore
from snapfold.sources.workspace import materialize


def missed_records(
    journal: DataFrame, plans: DataFrame, versions: Sequence[date]
) -> DataFrame:
    """Return the enriched records that belong in the latest version but arrived too late.

    A record's ``due_version`` is the first version on or after its journal date. Late records
    superseded by a newer record are excluded.
    """
    due_version = first_on_or_after(F.col("journal_date"), versions)
    eligible = filter_known_plans(journal.filter(due_version.isNotNull()), plans)
    latest = latest_per_key(eligible, ["id"], RECENCY_COLUMNS).withColumn(
        "due_version", due_version
    )
    return with_plan_terms(
        latest.filter(F.to_date("landed_at") > F.col("due_version")), plans
    )


def repair_late_records(
    history: DataFrame, journal: DataFrame, plans: DataFrame, target: SnapshotStore
) -> DataFrame:
    """Upsert late-arriving records into a copy of the latest version and write it to ``target``.

    Returns the upserted records, each with its ``row_action``.
    """
    versions = distinct_days(history, "snapshot_date")
    version = max(versions, default=None)
    snapshot = filter_version(history, version).select(*SNAPSHOT_FIELDS)
    upserts = materialize(missed_records(journal, plans, versions), "patches")
    upsert_ids = broadcast_if_small(upserts.select("id"))
    if version:
        unchanged = join_null_safe(snapshot, upsert_ids, ["id"], "left_anti")
        _write_copy(
            unchanged.unionByName(upserts.select(*SNAPSHOT_FIELDS)), version, target
        )
    existing_ids = snapshot.select("id", F.lit("replaced").alias("row_action"))
    replaced_ids = join_null_safe(existing_ids, upsert_ids, ["id"], "left_semi")
    return join_null_safe(upserts, replaced_ids, ["id"], "left").fillna(
        {"row_action": "inserted"}
    )


def rebuild_after_reissue(
    journal: DataFrame, reissues: DataFrame, plans: DataFrame, store: SnapshotStore
) -> DataFrame:
    """Publish a snapshot rebuilt with reissued journal partitions, and return affected accounts.

    The version takes the latest journal date and overwrites any version with that date. The result
    has one row per added, removed or changed account. A single aggregation finds the latest record
    per account both before and after the reissue.
    """
    reissued_days = distinct_days(reissues, "journal_date")
    is_retained = ~F.col("journal_date").isin(reissued_days)
    combined = journal.withColumns(
        {"in_old": F.lit(True), "in_new": is_retained}
    ).unionByName(reissues.withColumns({"in_old": F.lit(False), "in_new": F.lit(True)}))
    agg_exprs = [
        newest(
            [*RECORD_FIELDS, "journal_date"], RECENCY_COLUMNS, F.col(f"in_{side}")
        ).alias(side)
        for side in ("old", "new")
    ]
    latest = materialize(
        filter_known_plans(combined, plans).groupBy("id").agg(*agg_exprs), "winners"
    )

    old, new = F.col("old"), F.col("new")
    if version := newest_day(combined, "journal_date"):
        rebuilt = latest.filter(new.isNotNull()).select("new.*")
        store.write(with_plan_terms(rebuilt, plans), version, replace=True)

    change_kind = (
        F.when(old.isNull(), "added").when(new.isNull(), "removed").otherwise("changed")
    )
    output_cols = ["journal_date", "subscription", "active", "cost"]
    is_unchanged = old.dropFields("journal_date").eqNullSafe(
        new.dropFields("journal_date")
    )
    return latest.filter(~is_unchanged).select(
        "id",
        change_kind.alias("change_kind"),
        *flatten_struct("old", output_cols),
        *flatten_struct("new", output_cols),
    )


def with_current_terms(snapshot: DataFrame, plans: DataFrame) -> DataFrame:
    """Apply the current plan terms to snapshot rows and add a ``plan_status`` column.

    The status is ``current`` if nothing changed and ``updated`` otherwise. Rows whose plan is no
    longer in ``plans`` are ``retired`` and keep their existing terms.
    """
    plan_lookup = plans.select(
        "subscription", F.struct(*PLAN_TERMS_SCHEMA.names).alias("offer")
    )
    is_matched = F.col("listed")
    plan_terms = F.col("offer")
    same_channels = plan_terms["number_of_channels"].eqNullSafe(
        F.col("number_of_channels")
    )
    same_extras = sorted_entries(plan_terms["extras"]).eqNullSafe(
        sorted_entries("extras")
    )
    status = F.when(~is_matched, "retired").when(same_channels & same_extras, "current")
    updates = {
        name: F.when(is_matched, plan_terms[name]).otherwise(F.col(name))
        for name in PLAN_TERMS_SCHEMA.names
    }
    return (
        enrich_with_match_flag(snapshot, plan_lookup, ["subscription"], "listed")
        .withColumn("plan_status", status.otherwise("updated"))
        .withColumns(updates)
        .drop("offer", "listed")
    )


def reenrich(history: DataFrame, plans: DataFrame, target: SnapshotStore) -> DataFrame:
    """Write the latest version with current plan terms to ``target``, and return its rows."""
    version = newest_day(history, "snapshot_date")
    enriched = with_current_terms(filter_version(history, version), plans)
    if version:
        _write_copy(enriched, version, target)
    return enriched


def _write_copy(df: DataFrame, version: date, target: SnapshotStore) -> None:
    """Write a version, overwriting a copy from an earlier run but never the source version."""
    target.write(df, version, replace=not reads_from(df, target.root))
