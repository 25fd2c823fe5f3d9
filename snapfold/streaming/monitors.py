"""Streaming metrics for monitoring feed health.

Both jobs are streaming aggregations, so rows are partially aggregated before the shuffle and the
state has one entry per hour, or per open day and plan.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StringType, TimestampNTZType

from snapfold.operators.latest import latest_per_key
from snapfold.plans.subscriptions import flag_known_plan, filter_known_plans
from snapfold.schema import build_schema
from snapfold.sources.batches import BatchTable
from snapfold.streaming.runner import StreamJob

HOURLY_HEALTH_SCHEMA = build_schema(
    hour_start=TimestampNTZType(),
    row_count=LongType(),
    late_rows=LongType(),
    null_id_rows=LongType(),
    unmatched_rows=LongType(),
    oldest_day=DateType(),
)
DAILY_COUNT_SCHEMA = build_schema(
    journal_date=DateType(),
    subscription=StringType(),
    row_count=LongType(),
    active_rows=LongType(),
)

_SECONDS_PER_DAY = 86_400
_STATE_PARTITIONS = 4


def health_job(records: DataFrame, plans: DataFrame, table: BatchTable) -> StreamJob:
    """Build a job that rewrites hourly total, late, null-id and unmatched row counts each batch."""
    hourly_metrics = (
        flag_known_plan(records, plans)
        .groupBy(F.window("landed_at", "1 hour"))
        .agg(
            F.count("*").alias("row_count"),
            F.count_if(F.to_date("landed_at") > F.col("journal_date")).alias(
                "late_rows"
            ),
            F.count_if(F.col("id").isNull()).alias("null_id_rows"),
            F.count_if(~F.col("has_plan")).alias("unmatched_rows"),
            F.min("journal_date").alias("oldest_day"),
        )
        .withColumn("hour_start", F.col("window.start"))
    )
    writer = hourly_metrics.writeStream.outputMode("complete").foreachBatch(table.write)
    return StreamJob(writer, _STATE_PARTITIONS)


def daily_counts_job(
    records: DataFrame,
    plans: DataFrame,
    table: BatchTable,
    allowed_lateness_days: int = 3,
) -> StreamJob:
    """Build a job that counts records per journal date and plan, with a watermark to bound state.

    A day stays open until a record more than ``allowed_lateness_days`` newer arrives. Its state is
    then evicted and further records for it are dropped. The output table includes open days.
    """

    def upsert_counts(batch_df: DataFrame, batch_id: int) -> None:
        combined = table.read_newest(before=batch_id).unionByName(batch_df)
        table.write(
            latest_per_key(combined, ["journal_date", "subscription"], ["row_count"]),
            batch_id,
        )

    # Spark aligns daily windows to midnight UTC regardless of the session time zone.
    midnight_utc = F.timestamp_seconds(
        F.unix_date("journal_date").cast("long") * _SECONDS_PER_DAY
    )
    counts = (
        filter_known_plans(records, plans)
        .withColumn("midnight", midnight_utc)
        .withWatermark("midnight", f"{allowed_lateness_days} days")
        .groupBy(F.window("midnight", "1 day"), "journal_date", "subscription")
        .agg(F.count("*").alias("row_count"), F.count_if("active").alias("active_rows"))
        .drop("window")
    )
    writer = counts.writeStream.outputMode("update").foreachBatch(upsert_counts)
    return StreamJob(writer, _STATE_PARTITIONS)
