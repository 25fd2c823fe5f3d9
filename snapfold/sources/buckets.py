"""Parquet folders bucketed by key, so they can be merged without a shuffle.

Spark only supports bucketed reads and writes through its catalog, so the folder is registered as
an external table for the duration of the call. Other readers see plain Parquet.
"""

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from snapfold.operators.joins import estimated_bytes
from snapfold.sources import filesystem

_BUCKET_BYTES = 256 * 1024 * 1024

# Spark reports exabytes for a table whose size it does not know.
_UNKNOWN_BYTES = 1 << 56


def bucket_count(rows: DataFrame) -> int:
    """Choose a bucket count from the estimated data size and the cluster's parallelism."""
    spark = rows.sparkSession
    size_bytes = estimated_bytes(rows)
    count_for_size = size_bytes // _BUCKET_BYTES if size_bytes < _UNKNOWN_BYTES else 0
    target_count = max(spark.sparkContext.defaultParallelism, count_for_size)
    return min(
        target_count, int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
    )


@dataclass(frozen=True)
class Buckets:
    """A bucket spec that hashes rows by ``keys`` into ``count`` buckets."""

    count: int
    keys: tuple[str, ...]

    @classmethod
    def found_in(
        cls, spark: SparkSession, folder: str, keys: tuple[str, ...]
    ) -> "Buckets | None":
        """Return the folder's bucket spec, or ``None`` if it has no bucket marker for ``keys``."""
        for name in filesystem.list_names(spark, folder, "_BUCKETS-*"):
            if (buckets := cls(int(name.split("-")[1]), keys)).marker == name:
                return buckets
        return None

    def divide(self, rows: DataFrame) -> DataFrame:
        """Repartition by bucket. Spark skips the shuffle if the partitioning already matches."""
        return rows.repartition(self.count, *self.keys)

    def write(self, rows: DataFrame, folder: str) -> None:
        """Overwrite a folder with bucketed ``rows``, then write the bucket and success markers."""
        spark = rows.sparkSession
        writer = filesystem.folder_writer(self.divide(rows), finished=False)
        location = filesystem.qualify_path(spark, folder)
        with _temporary_table(spark) as table:
            writer.bucketBy(self.count, *self.keys).saveAsTable(table, path=location)
        filesystem.write_marker(spark, folder, self.marker)
        filesystem.write_marker(spark, folder)

    def divides(self, spark: SparkSession, folder: str) -> bool:
        """Return whether a folder was written with this exact bucket spec."""
        return filesystem.has_marker(spark, folder, self.marker)

    def read(self, spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
        """Read a folder written with this bucket spec, with one partition per bucket."""
        with self.as_table(spark, folder, schema) as table:
            return spark.table(table)

    def holding(self, stored_df: DataFrame) -> "Buckets":
        """Return this spec, or a resized one if the buckets average over twice the target size."""
        needs_resize = estimated_bytes(stored_df) > 2 * self.count * _BUCKET_BYTES
        return Buckets(bucket_count(stored_df), self.keys) if needs_resize else self

    @contextmanager
    def as_table(
        self,
        spark: SparkSession,
        folder: str,
        schema: StructType,
        partition_columns: Sequence[str] = (),
    ) -> Iterator[str]:
        """Yield the name of a temporary table over a folder, with dynamic partition overwrite."""
        quoted_keys = ", ".join(f"`{key}`" for key in self.keys)
        partition_clause = (
            f"PARTITIONED BY ({', '.join(partition_columns)})"
            if partition_columns
            else ""
        )
        with _temporary_table(spark) as table:
            spark.sql(
                f"CREATE TABLE {table} ({schema.toDDL()}) USING parquet "
                f"OPTIONS (partitionOverwriteMode 'dynamic') {partition_clause} "
                f"CLUSTERED BY ({quoted_keys}) INTO {self.count} BUCKETS LOCATION :folder",
                {"folder": filesystem.qualify_path(spark, folder)},
            )
            yield table

    @property
    def marker(self) -> str:
        """The name of the marker file that records this bucket spec."""
        return f"_BUCKETS-{self.count}-{'-'.join(self.keys)}"


@contextmanager
def _temporary_table(spark: SparkSession) -> Iterator[str]:
    """Yield a unique name for an external table and drop the table on exit, keeping its files."""
    table = f"snapfold_{uuid.uuid4().hex}"
    try:
        yield table
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table}")
