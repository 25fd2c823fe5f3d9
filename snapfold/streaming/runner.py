"""Run streaming jobs and replay static tables as streams."""

from collections.abc import Callable
from dataclasses import dataclass
from threading import Lock

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from snapfold.sources import filesystem
from snapfold.sources.workspace import new_workspace

NUM_DELIVERIES = 3

_SHUFFLE_PARTITIONS_CONF = "spark.sql.shuffle.partitions"
_START_LOCK = Lock()


@dataclass(frozen=True)
class StreamJob:
    """A streaming job that has not been started yet.

    A job restarted with the same ``checkpoint_dir`` resumes where it stopped. Spark opens one
    state store per shuffle partition, so a job whose state stays small regardless of input volume
    sets its own number of ``state_partitions``.
    """

    writer: DataStreamWriter
    state_partitions: int | None = None

    def drain(self, checkpoint_dir: str) -> StreamingQuery:
        """Process all data that has arrived since the last run, then stop."""
        query = self._start(checkpoint_dir, availableNow=True)
        try:
            query.awaitTermination()
        finally:
            query.stop()
        return query

    def follow(self, checkpoint_dir: str, interval: str = "1 minute") -> StreamingQuery:
        """Process new data at the given trigger interval until the query is stopped."""
        return self._start(checkpoint_dir, processingTime=interval)

    def _start(self, checkpoint_dir: str, **trigger: str | bool) -> StreamingQuery:
        writer = self.writer.option("checkpointLocation", checkpoint_dir).trigger(
            **trigger
        )
        if self.state_partitions is None:
            return writer.start()
        # A streaming query copies the session config at startup.
        conf = SparkSession.active().conf
        with _START_LOCK:
            original_partitions = conf.get(_SHUFFLE_PARTITIONS_CONF)
            conf.set(_SHUFFLE_PARTITIONS_CONF, self.state_partitions)
            try:
                return writer.start()
            finally:
                conf.set(_SHUFFLE_PARTITIONS_CONF, original_partitions)


def assign_deliveries(
    rows: DataFrame, arrival: Column, count: int = NUM_DELIVERIES
) -> DataFrame:
    """Add a zero-based ``delivery`` column that splits rows into arrival ranges of similar size.

    ``arrival`` must be numeric and non-null. Rows with the same value share a delivery.
    """
    position = arrival.cast("double")
    probabilities = [i / count for i in range(1, count)]
    bounds = rows.select(position.alias("position")).approxQuantile(
        "position", probabilities, 0.01
    )
    delivery_id = sum(((position > bound).cast("int") for bound in bounds), F.lit(0))
    return rows.withColumn("delivery", delivery_id)


def replay(
    rows: DataFrame,
    arrival: Column,
    make_job: Callable[[DataFrame], StreamJob],
    count: int = NUM_DELIVERIES,
) -> None:
    """Replay a table through a file source, restarting the job for each delivery.

    All deliveries are staged in a single pass, then moved into the source one directory at a time.
    """
    spark = rows.sparkSession
    staging_dir = new_workspace(spark, "staging")
    source_dir = new_workspace(spark, "inbox")
    assign_deliveries(rows, arrival, count).write.parquet(
        staging_dir, "append", "delivery"
    )
    stream = spark.readStream.schema(rows.schema).parquet(
        source_dir, recursiveFileLookup=True
    )
    job = make_job(stream)
    checkpoint_dir = new_workspace(spark, "progress")
    for delivery_id in sorted(
        filesystem.list_partition_values(spark, staging_dir, "delivery"), key=int
    ):
        filesystem.move(
            spark,
            f"{staging_dir}/delivery={delivery_id}",
            f"{source_dir}/{delivery_id}",
        )
        job.drain(checkpoint_dir)
