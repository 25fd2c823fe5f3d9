"""Track each account's state as its records arrive.

State is stored in Parquet tables because per-key stateful callbacks would send all of a hot
account's records to one task. The tables are bucketed by id, so a micro-batch never shuffles them.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DateType, LongType, StringType

from snapfold.operators.days import filter_after_watermark
from snapfold.operators.latest import latest_per_key
from snapfold.operators.running import key_max, max_before, with_running_aggregates
from snapfold.plans.current_table import CURRENT_ROW_SCHEMA, merge_batch
from snapfold.plans.subscriptions import filter_valid_records
from snapfold.schema import RECENCY_COLUMNS, RECORD_FIELDS, build_schema
from snapfold.sources.batches import BatchTable
from snapfold.sources.buckets import Buckets, bucket_count
from snapfold.sources.workspace import ScratchSpace
from snapfold.streaming.runner import StreamJob

FULL_MEMORY_EVERY = 16

_RECORD_KEY_SCHEMA = build_schema(
    seq=LongType(), id=LongType(), journal_date=DateType()
)
_LAST_RECORD_SCHEMA = build_schema(
    _RECORD_KEY_SCHEMA, active=BooleanType(), subscription=StringType(), cost=LongType()
)
_EVENT_SCHEMA = build_schema(
    _RECORD_KEY_SCHEMA,
    event_kind=StringType(),
    subscription=StringType(),
    cost=LongType(),
    old_subscription=StringType(),
    old_cost=LongType(),
)


def seed_snapshot(table: BatchTable, snapshot: DataFrame) -> None:
    """Seed an empty current-state table from a snapshot. Any record supersedes a seeded row."""
    if table.newest() is None:
        table.write(
            snapshot.to(CURRENT_ROW_SCHEMA), 0, Buckets(bucket_count(snapshot), ("id",))
        )


def upsert_job(
    records: DataFrame, plans: DataFrame, table: BatchTable, since: date | None
) -> StreamJob:
    """Build a job that upserts records dated after ``since`` into a seeded table.

    Records may arrive out of order. Every micro-batch publishes a full new version of the table.
    """

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        merge_batch(table, batch_df, plans, batch_id + 1)

    pending = filter_after_watermark(records, since).select(
        *RECORD_FIELDS, *RECENCY_COLUMNS
    )
    return StreamJob(pending.writeStream.foreachBatch(upsert_batch))


def events_table(spark: SparkSession, path: str) -> BatchTable:
    """Return the events table that ``events_job`` writes under ``path``."""
    return BatchTable(spark, f"{path}/events", _EVENT_SCHEMA)


def events_job(records: DataFrame, plans: DataFrame, path: str) -> StreamJob:
    """Build a job that appends account change events. Records must arrive in ``seq`` order.

    Each micro-batch writes a state delta with the latest record for each of its accounts.
    Periodically it writes a full state snapshot instead, which bounds how far back later batches
    must read and allows older state to expire.
    """
    events = events_table(plans.sparkSession, path)
    state_table = BatchTable(
        plans.sparkSession, f"{path}/last_records", _LAST_RECORD_SCHEMA
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        valid_df = filter_valid_records(batch_df, plans).fillna({"active": False})
        snapshot_batch_id = (batch_id - 1) // FULL_MEMORY_EVERY * FULL_MEMORY_EVERY
        buckets = state_table.buckets_by(("id",), before=batch_id)
        prior_state = state_table.read_all(snapshot_batch_id, batch_id, buckets)
        latest_df = buckets.divide(latest_per_key(valid_df, ["id"], RECENCY_COLUMNS))
        with ScratchSpace(state_table.spark, "accounts") as scratch:
            affected_state = scratch.table(
                prior_state.join(latest_df, "id", "left_semi")
            )
            events.write(detect_events(valid_df, affected_state), batch_id)
        if batch_id % FULL_MEMORY_EVERY:
            state_table.write(latest_df, batch_id, buckets)
        else:
            full_state = latest_per_key(
                latest_df.unionByName(prior_state), ["id"], RECENCY_COLUMNS
            )
            state_table.write(full_state, batch_id, buckets.holding(prior_state))
        state_table.expire(before=snapshot_batch_id)

    return StreamJob(
        records.select(*_LAST_RECORD_SCHEMA.names).writeStream.foreachBatch(
            process_batch
        )
    )


def detect_events(records: DataFrame, prior_state: DataFrame) -> DataFrame:
    """Compare each record with its account's previous state and classify the change.

    The previous state is the latest preceding record, including those in ``prior_state``. A record
    dated before it is stale, and one whose ``seq`` does not exceed the account's ``seq`` in
    ``prior_state`` is a duplicate; neither emits an event.
    """
    combined = records.withColumn("remembered", F.lit(None).cast("long")).unionByName(
        prior_state.withColumn("remembered", F.col("seq"))
    )
    deduped = combined.groupBy(*_LAST_RECORD_SCHEMA.names).agg(
        F.max("remembered").alias("remembered")
    )
    aggregates = {
        "old": max_before(F.struct(*RECENCY_COLUMNS, "active", "subscription", "cost")),
        "resume_after": key_max(F.col("remembered")),
    }
    with_state = with_running_aggregates(
        deduped, ["id"], ["seq"], aggregates, measured_on=records
    )

    old, active = F.col("old"), F.col("active")
    event_kind = (
        F.when(F.col("seq") <= F.col("resume_after"), None)
        .when(F.col("journal_date") < old["journal_date"], None)
        .when(old.isNull(), "opened")
        .when(old["active"] & ~active, "cancelled")
        .when(~old["active"] & active, "reactivated")
        .when(old["subscription"] != F.col("subscription"), "plan_changed")
        .when(~old["cost"].eqNullSafe(F.col("cost")), "repriced")
    )
    event_cols = {
        "event_kind": event_kind,
        "old_subscription": old["subscription"],
        "old_cost": old["cost"],
    }
    return (
        with_state.withColumns(event_cols)
        .filter(F.col("event_kind").isNotNull())
        .select(*_EVENT_SCHEMA.names)
    )
