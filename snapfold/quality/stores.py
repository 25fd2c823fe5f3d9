"""Data quality checks on the snapshot store and its next refresh."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from snapfold.functions.dates import folder_label, is_after
from snapfold.operators.compare import normalize_maps
from snapfold.operators.days import (
    filter_after_watermark,
    newest_day,
    filter_latest_version,
    filter_version,
)
from snapfold.operators.joins import join_null_safe
from snapfold.operators.latest import latest_per_key
from snapfold.plans.subscriptions import (
    flag_known_plan,
    filter_known_plans,
    with_plan_terms,
)
from snapfold.schema import PLAN_TERMS_SCHEMA, RECENCY_COLUMNS, RECORD_FIELDS


def build_inventory(journal: DataFrame, history: DataFrame) -> DataFrame:
    """List both stores' partitions with row counts, flagging the latest and pending ones."""

    def count_by_partition(df: DataFrame, date_col: str, store_name: str) -> DataFrame:
        counts = df.groupBy(F.col(date_col).alias("folder_date")).agg(
            F.count("*").alias("row_count")
        )
        return counts.withColumn("store_name", F.lit(store_name))

    folder_date = F.col("folder_date")
    is_journal = F.col("store_name") == "journal"
    is_pending = is_journal & is_after(
        folder_date, newest_day(history, "snapshot_date")
    )
    partitions = count_by_partition(journal, "journal_date", "journal").unionByName(
        count_by_partition(history, "snapshot_date", "snapshots")
    )
    return partitions.select(
        "store_name",
        folder_date,
        folder_label(folder_date).alias("folder_name"),
        "row_count",
        (
            folder_date == F.max(folder_date).over(Window.partitionBy("store_name"))
        ).alias("is_newest"),
        is_pending.alias("is_pending"),
    )


def preview_accounts(history: DataFrame, count: int) -> DataFrame:
    """Return the first ``count`` accounts by id in the latest snapshot, numbered as ``row_no``."""
    preview = (
        filter_latest_version(history).drop("snapshot_date").orderBy("id").limit(count)
    )
    return preview.select(
        F.row_number().over(Window.orderBy("id")).alias("row_no"), *preview.columns
    )


def reconcile_refresh(
    journal: DataFrame, plans: DataFrame, history: DataFrame
) -> DataFrame:
    """Reconcile the input and output row counts of the next refresh, by plan name.

    previous + delta - dropped = combined = kept + superseded
    """
    watermark = newest_day(history, "snapshot_date")
    delta = flag_known_plan(
        filter_after_watermark(journal, watermark).select(
            "id", "subscription", *RECENCY_COLUMNS
        ),
        plans,
    )
    snapshot = filter_version(history, watermark).select("id", "subscription")
    inputs = delta.unionByName(snapshot, allowMissingColumns=True)

    # Snapshot rows have a null journal_date, so any journal record takes precedence.
    is_stored = F.col("journal_date").isNull()
    latest = latest_per_key(
        inputs.filter(is_stored | F.col("has_plan")), ["id"], RECENCY_COLUMNS
    )
    output_counts = latest.groupBy("subscription").agg(F.count("*").alias("kept_rows"))
    input_counts = inputs.groupBy("subscription").agg(
        F.count_if(is_stored).alias("previous_rows"),
        F.count_if(~is_stored).alias("delta_rows"),
        F.count_if(~F.col("has_plan")).alias("dropped_rows"),
        F.count_if(is_stored | F.col("has_plan")).alias("combined_rows"),
    )
    return (
        input_counts.join(output_counts, "subscription", "left")
        .fillna(0, ["kept_rows"])
        .withColumn("superseded_rows", F.col("combined_rows") - F.col("kept_rows"))
    )


def check_version_integrity(history: DataFrame, plans: DataFrame) -> DataFrame:
    """Check that no snapshot version drops an account, and count suspect rows per version.

    ``lost_ids`` counts ids dropped since the previous version, and ``missing_ids`` since any
    earlier one. Both are derived from id overlap counts between versions, avoiding a join.
    """
    has_id = F.col("id").isNotNull()
    last_seen_date = F.col("seen_last")
    account_window = Window.partitionBy("id").orderBy("snapshot_date")
    overlap_counts = (
        flag_known_plan(history, plans)
        .withColumn("is_reversed", F.col("end_date") < F.col("start_date"))
        .withColumn("seen_last", F.lag("snapshot_date").over(account_window))
        .groupBy("snapshot_date", last_seen_date)
        .agg(
            F.count("*").alias("rows"),
            F.count_if(has_id).alias("ids"),
            F.count_if(~F.col("has_plan")).alias("unknown"),
            F.count_if("is_reversed").alias("reversed"),
        )
    )
    # The unpartitioned windows below process at most one row per pair of versions.
    version_window = Window.orderBy(F.unix_date("snapshot_date"))
    preceding_window = version_window.rangeBetween(Window.unboundedPreceding, -1)
    previous_version = F.max("snapshot_date").over(preceding_window)
    id_count = F.col("ids")
    version_stats = (
        overlap_counts.withColumn("predecessor", previous_version)
        .groupBy("snapshot_date")
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("rows", "ids", "unknown", "reversed")
            ),
            F.sum(F.when(last_seen_date.isNull(), id_count).otherwise(0)).alias(
                "new_ids"
            ),
            F.sum(
                F.when(last_seen_date == F.col("predecessor"), id_count).otherwise(0)
            ).alias("stayed"),
        )
    )
    return version_stats.select(
        "snapshot_date",
        F.col("rows").alias("row_count"),
        (F.col("rows") - id_count).alias("null_id_rows"),
        "new_ids",
        (F.lag(id_count, default=0).over(version_window) - F.col("stayed")).alias(
            "lost_ids"
        ),
        (F.sum("new_ids").over(version_window) - id_count).alias("missing_ids"),
        F.col("unknown").alias("unknown_plan_rows"),
        F.col("reversed").alias("reversed_term_rows"),
    ).withColumn("passed", F.col("missing_ids") == 0)


def find_rebuild_drift(
    journal: DataFrame, plans: DataFrame, history: DataFrame
) -> DataFrame:
    """Find and classify per-account differences between the next upsert and a full rebuild.

    Both select the same row for an account with a pending record, so it is enough to compare the
    rebuild with the stored snapshot for all other accounts.
    """

    def select_for_diff(df: DataFrame, side: str, *extra_cols: str) -> DataFrame:
        record = F.struct(*RECORD_FIELDS).alias(side)
        terms = F.struct(*PLAN_TERMS_SCHEMA.names).alias(f"{side}_terms")
        return normalize_maps(df).select("id", record, terms, *extra_cols)

    watermark = newest_day(history, "snapshot_date")
    records = filter_known_plans(journal, plans).select(
        *RECORD_FIELDS, *RECENCY_COLUMNS
    )
    rebuilt = with_plan_terms(latest_per_key(records, ["id"], RECENCY_COLUMNS), plans)
    snapshot = select_for_diff(filter_version(history, watermark), "upsert")
    joined = join_null_safe(
        snapshot, select_for_diff(rebuilt, "rebuild", "journal_date"), ["id"], "full"
    )

    upsert = F.col("upsert")
    rebuild = F.col("rebuild")
    drift_kind = (
        F.when(rebuild.isNull(), "only_upsert")
        .when(is_after(F.col("journal_date"), watermark), None)
        .when(upsert.isNull(), "only_rebuild")
        .when(upsert != rebuild, "record")
        .when(F.col("upsert_terms") != F.col("rebuild_terms"), "plan_terms")
    )
    return joined.select(
        "id",
        drift_kind.alias("drift_kind"),
        upsert["subscription"].alias("upsert_subscription"),
        rebuild["subscription"].alias("rebuild_subscription"),
        upsert["cost"].alias("upsert_cost"),
        rebuild["cost"].alias("rebuild_cost"),
    ).filter(F.col("drift_kind").isNotNull())
