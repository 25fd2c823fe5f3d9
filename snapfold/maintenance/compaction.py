"""Compact the journal and the snapshot history while keeping the data needed to rebuild snapshots."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from snapfold.functions.dates import count_dates_before, date_at, is_after
from snapfold.operators.latest import latest_per_key
from snapfold.operators.versions import version_transitions
from snapfold.schema import (
    RECENCY_COLUMNS,
    RECORD_FIELDS,
    SNAPSHOT_FIELDS,
    SNAPSHOT_VALUE_FIELDS,
)


def compact_journal(journal: DataFrame, watermark: date | None) -> DataFrame:
    """Keep only the latest record per account and plan name, up to and including the watermark.

    Whichever plan names a dimension lists, each account's latest matching record is retained, so a
    rebuild gives the same snapshot. Days after the watermark have not been refreshed yet, so only
    their duplicate rows are removed.
    """
    pending_seq = F.when(
        is_after(F.col("journal_date"), watermark), F.col("seq")
    ).alias("pending")
    records = journal.select(*RECORD_FIELDS, *RECENCY_COLUMNS, pending_seq)
    return latest_per_key(
        records, ["id", "subscription", "pending"], RECENCY_COLUMNS
    ).drop("pending")


def compact_history(history: DataFrame, versions: Sequence[date]) -> DataFrame:
    """Collapse each account's consecutive unchanged versions into one validity interval (SCD Type 2).

    An interval starts at ``valid_from``, spans ``version_count`` versions and ends at
    ``valid_to`` (exclusive), which is null while the row is current.
    """
    transitions = version_transitions(history, versions, ["id"], SNAPSHOT_VALUE_FIELDS)
    changes = transitions.filter(~F.col("before").eqNullSafe(F.col("after")))
    account_window = Window.partitionBy("id").orderBy("version_no")
    return (
        changes.withColumn(
            "end_no", F.lead("version_no", default=len(versions)).over(account_window)
        )
        .filter(F.col("after").isNotNull())
        .select(
            "id",
            "after.*",
            F.col("snapshot_date").alias("valid_from"),
            date_at(F.col("end_no"), versions).alias("valid_to"),
            (F.col("end_no") - F.col("version_no")).alias("version_count"),
        )
        .withColumn("extras", F.map_from_entries("extras"))
    )


def expand_history(intervals: DataFrame, versions: Sequence[date]) -> DataFrame:
    """Expand a compacted history back into a full snapshot per version."""
    first_version_no = count_dates_before(F.col("valid_from"), versions)
    version_no = F.explode(
        F.sequence(first_version_no, first_version_no + F.col("version_count") - 1)
    )
    return intervals.withColumn("version_no", version_no).select(
        *SNAPSHOT_FIELDS, date_at(F.col("version_no"), versions).alias("snapshot_date")
    )
