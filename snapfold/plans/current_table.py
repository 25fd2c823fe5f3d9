"""A current-state table that accepts out-of-order records.

Unlike a snapshot, it stores each row's journal date and sequence number, so late-arriving records
can be detected: they can insert a missing key but never overwrite a newer row.
"""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType

from snapfold.operators.latest import latest_per_key
from snapfold.operators.upsert import upsert
from snapfold.plans.subscriptions import filter_known_plans, with_plan_terms
from snapfold.schema import (
    RECENCY_COLUMNS,
    RECORD_FIELDS,
    SNAPSHOT_SCHEMA,
    build_schema,
)
from snapfold.sources import dated
from snapfold.sources.batches import BatchTable
from snapfold.sources.workspace import new_workspace

CURRENT_ROW_SCHEMA = build_schema(
    SNAPSHOT_SCHEMA, journal_date=DateType(), seq=LongType()
)

# Retain the latest version, the previous one for batch retries, and one more for slow readers.
RETAINED_BATCHES = 3

_ACTIONS = ("inserted", "replaced", "stale")


@dataclass(frozen=True)
class MergeReport:
    """A batch's key counts by merge action, and the table's resulting row count and total cost."""

    inserted_keys: int
    replaced_keys: int
    stale_keys: int
    table_rows: int
    total_cost: int


def merge_batch(
    table: BatchTable, records: DataFrame, plans: DataFrame, batch_id: int
) -> MergeReport:
    """Enrich records, upsert them into the previous table version and publish it as ``batch_id``.

    The write is atomic. Records that are already stored count as stale, so the merge is idempotent.
    Versions are bucketed by id, so only the incoming records are shuffled. Of the versions written
    by this run, the latest ``RETAINED_BATCHES`` are kept.
    """
    buckets = table.buckets_by(("id",), before=batch_id)
    target = table.read_newest(batch_id, buckets)
    buckets = buckets.holding(target)
    enriched = with_plan_terms(records, plans).select(*CURRENT_ROW_SCHEMA.names)
    action = F.col("row_action")
    observation = Observation()
    merged = upsert(
        target, enriched, ["id"], RECENCY_COLUMNS, buckets=buckets.count
    ).observe(
        observation,
        *(F.count_if(action == name).alias(f"{name}_keys") for name in _ACTIONS),
        F.count("*").alias("table_rows"),
        F.coalesce(F.sum("cost"), F.lit(0)).alias("total_cost"),
    )
    table.write(merged, batch_id, buckets)
    table.expire(before=batch_id + 1 - RETAINED_BATCHES)
    return MergeReport(**observation.get)


def merge_by_month(
    table: BatchTable, journal: DataFrame, plans: DataFrame
) -> dict[date, MergeReport]:
    """Merge a journal into the table in one batch per arrival month, oldest first.

    The journal is scanned once, and the latest record per account and month is staged.
    """
    spark = table.spark
    month = F.trunc(F.to_date("landed_at"), "month").alias("month")
    records = filter_known_plans(journal, plans).select(
        *RECORD_FIELDS, *RECENCY_COLUMNS, month
    )
    staging = new_workspace(spark, "months")
    dated.write_days_without_shuffle(
        latest_per_key(records, ["id", "month"], RECENCY_COLUMNS), staging, "month"
    )

    latest_batch_id = table.newest()
    schema = records.drop("month").schema
    reports = {}
    first_batch_id = 0 if latest_batch_id is None else latest_batch_id + 1
    for batch_id, month_start in enumerate(
        dated.list_days(spark, staging), first_batch_id
    ):
        month_records = dated.read_parquet_days(
            spark, staging, schema, "month", [month_start]
        )
        reports[month_start] = merge_batch(table, month_records, plans, batch_id)
    return reports
