"""Detect per-account bursts by sessionizing records that may arrive out of order.

Lateness is unbounded, so a watermark cannot close a session. Sessions are instead stored by
arrival date. Each micro-batch extends and merges the sessions of the affected dates, and sessions
that span midnight are merged on read.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, TimestampNTZType

from snapfold.operators.days import distinct_days
from snapfold.schema import build_schema
from snapfold.sources.batches import DailyBatchTable
from snapfold.streaming.runner import StreamJob

SESSION_GAP = "30 minutes"

_SESSION_SCHEMA = build_schema(
    id=LongType(),
    burst_start=TimestampNTZType(),
    burst_end=TimestampNTZType(),
    row_count=LongType(),
    inactive_rows=LongType(),
)


def sessions_table(spark: SparkSession, path: str) -> DailyBatchTable:
    """Return the table in which ``bursts_job`` stores each day's sessions."""
    return DailyBatchTable(spark, path, _SESSION_SCHEMA, "landed_on")


def bursts_job(records: DataFrame, table: DailyBatchTable) -> StreamJob:
    """Build a job that sessionizes each account's records with a maximum gap of ``SESSION_GAP``."""

    def update_sessions(batch_df: DataFrame, batch_id: int) -> None:
        # Records in one SESSION_GAP tumbling window always share a session, so even the hottest
        # account is pre-aggregated to a few dozen rows per day before the shuffle.
        windowed = batch_df.groupBy(
            "id", "landed_on", F.window("burst_start", SESSION_GAP)
        )
        existing = table.read_newest(
            distinct_days(batch_df, "landed_on"), before=batch_id
        )
        sessions = existing.unionByName(
            windowed.agg(*_session_aggregates()).drop("window")
        )
        table.write(_merge_sessions(sessions, ["id", "landed_on"]), batch_id)

    single_record_sessions = records.filter(F.col("id").isNotNull()).select(
        "id",
        F.to_date("landed_at").alias("landed_on"),
        F.col("landed_at").alias("burst_start"),
        F.col("landed_at").alias("burst_end"),
        F.lit(1).alias("row_count"),
        F.when(~F.col("active"), 1).otherwise(0).alias("inactive_rows"),
    )
    return StreamJob(single_record_sessions.writeStream.foreachBatch(update_sessions))


def read_bursts(table: DailyBatchTable, min_rows: int = 3) -> DataFrame:
    """Return sessions with at least ``min_rows`` records, including those that may still grow."""
    is_burst = F.col("row_count") >= min_rows
    padded_start = F.col("burst_start") - _gap_interval()
    padded_end = F.col("burst_end") + _gap_interval()
    candidates = table.read_newest().filter(
        is_burst | (F.to_date(padded_start) < F.to_date(padded_end))
    )
    return _merge_sessions(candidates, ["id"]).filter(is_burst)


def _merge_sessions(sessions: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge each key's sessions that overlap or are at most ``SESSION_GAP`` apart."""
    window_spec = Window.partitionBy(*keys).orderBy("burst_start")
    merge_cutoff = (
        F.max("burst_end").over(window_spec.rowsBetween(Window.unboundedPreceding, -1))
        + _gap_interval()
    )
    return (
        sessions.withColumn("breaks", F.col("burst_start") > merge_cutoff)
        .withColumn("run_no", F.count_if("breaks").over(window_spec))
        .groupBy(*keys, "run_no")
        .agg(*_session_aggregates())
        .drop("run_no")
    )


def _session_aggregates() -> list[Column]:
    return [
        F.min("burst_start").alias("burst_start"),
        F.max("burst_end").alias("burst_end"),
        F.sum("row_count").alias("row_count"),
        F.sum("inactive_rows").alias("inactive_rows"),
    ]


def _gap_interval() -> Column:
    return F.expr(f"INTERVAL {SESSION_GAP}")
