"""Helpers for the ``root/date=yyyy-MM-dd`` layout shared by all date-partitioned stores."""

import logging
from collections.abc import Iterable, Sequence
from contextlib import AbstractContextManager
from datetime import date

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructType

from snapfold.operators.ordering import ORIGIN_COLUMN, with_origin
from snapfold.schema import build_schema
from snapfold.sources.filesystem import list_partition_values
from snapfold.sources.literals import empty_table
from snapfold.sources.workspace import session_setting

log = logging.getLogger(__name__)

PARTITION_COLUMN = "date"

# The partition value that Spark and Hive use for rows with a null date.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Maximum partitions a task writes at once in ``concurrent_writers``. Each needs a Parquet buffer.
MAX_CONCURRENT_WRITERS = 16


def partition_path(root: str, day: date | None) -> str:
    """Return the path of a date partition, or of the null partition if ``day`` is ``None``."""
    return f"{root}/{PARTITION_COLUMN}={day or NULL_PARTITION}"


def partition_date_from_path(path: Column) -> Column:
    """Extract the partition date from a file path."""
    path_suffix = F.substring_index(path, f"/{PARTITION_COLUMN}=", -1)
    return F.substring_index(path_suffix, "/", 1).try_cast("date")


def list_days(spark: SparkSession, root: str) -> list[date]:
    """List the partition dates, oldest first, without reading any data."""
    days = []
    for value in list_partition_values(spark, root, PARTITION_COLUMN):
        try:
            days.append(date.fromisoformat(value))
        except ValueError:
            if value != NULL_PARTITION:
                log.warning(
                    "Passing over the folder of %r in %s, which is no day.", value, root
                )
    return days


def truncate_partitions(
    spark: SparkSession,
    root: str,
    days: Iterable[date],
    schema: StructType,
    file_format: str,
) -> None:
    """Truncate the existing partitions for ``days``, which a dynamic overwrite cannot do."""
    for day in set(days) & set(list_days(spark, root)):
        empty_table(spark, schema).write.save(
            partition_path(root, day), file_format, "overwrite"
        )


def with_partition_column(rows: DataFrame, day: str) -> DataFrame:
    """Replace the ``day`` column with the partition column. A null date fails the write."""
    non_null_date = F.coalesce(
        F.col(day), F.raise_error(f"A row without {day} has no folder to go to.")
    )
    data_columns = [name for name in rows.columns if name != day]
    return rows.select(*data_columns, non_null_date.alias(PARTITION_COLUMN))


def dynamic_overwrite_writer(
    rows: DataFrame, *subpartition_columns: str
) -> DataFrameWriter:
    """Return a writer that overwrites only the partitions present in ``rows``."""
    writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    return writer.partitionBy(PARTITION_COLUMN, *subpartition_columns)


def rebalance_by_day(rows: DataFrame, day: str) -> DataFrame:
    """Rebalance rows by date for writing, splitting large partitions and coalescing small ones."""
    return with_partition_column(rows, day).hint("rebalance", PARTITION_COLUMN)


def sort_by_day(rows: DataFrame, day: str, order: Sequence[str]) -> DataFrame:
    """Sort globally for writing, so file number and row number preserve each date's order."""
    prepared_df = with_partition_column(with_origin(rows), day)
    return prepared_df.orderBy(PARTITION_COLUMN, *order, ORIGIN_COLUMN).drop(
        ORIGIN_COLUMN
    )


def sort_within_files(rows: DataFrame, day: str, order: Sequence[str]) -> DataFrame:
    """Sort rows within each output file. Unlike ``sort_by_day``, this scans the input only once."""
    return rebalance_by_day(rows, day).sortWithinPartitions(PARTITION_COLUMN, *order)


def write_parquet_days(rows: DataFrame, root: str, day: str) -> None:
    """Write Parquet partitioned by ``day``, overwriting only the dates present in ``rows``."""
    dynamic_overwrite_writer(rebalance_by_day(rows, day)).parquet(root)


def write_days_without_shuffle(
    rows: DataFrame, root: str, day: str, compression: str | None = None
) -> None:
    """Write like ``write_parquet_days``, but without a shuffle.

    Intended for a few large partitions, since each gets one file per task.
    """
    dynamic_overwrite_writer(with_partition_column(rows, day)).parquet(
        root, compression=compression
    )


def concurrent_writers(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily let each task keep one file open per date instead of sorting its rows by date.

    A task that sees more than ``MAX_CONCURRENT_WRITERS`` dates falls back to sorting the remaining
    rows, so do not use this for writes that must preserve row order.
    """
    return session_setting(
        spark,
        "spark.sql.maxConcurrentOutputFileWriters",
        str(MAX_CONCURRENT_WRITERS + 1),
    )


def read_parquet_days(
    spark: SparkSession, root: str, schema: StructType, day: str, days: Sequence[date]
) -> DataFrame:
    """Read the given dates with an explicit schema and add the partition date as column ``day``.

    Other partitions are neither listed nor read.
    """
    if not days:
        return empty_table(spark, build_schema(schema, **{day: DateType()}))
    reader = spark.read.schema(build_schema(schema, **{PARTITION_COLUMN: DateType()}))
    df = reader.option("basePath", root).parquet(
        *(partition_path(root, d) for d in days)
    )
    return df.withColumnRenamed(PARTITION_COLUMN, day)
