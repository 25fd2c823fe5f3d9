"""Parquet tables partitioned by batch id and written one batch at a time.

Writes are idempotent: retrying a failed batch overwrites the partitions of the earlier attempt.
This makes these tables exactly-once sinks for ``foreachBatch``.
"""

from collections.abc import Sequence
from dataclasses import dataclass, field
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructType

from snapfold.schema import build_schema
from snapfold.sources import dated, filesystem
from snapfold.sources.buckets import Buckets, bucket_count
from snapfold.sources.filesystem import FolderTracker
from snapfold.sources.literals import empty_table

_BATCH_COLUMN = "batch"


@dataclass(frozen=True)
class BatchTable:
    """A table partitioned as ``root/batch=N``. A batch is visible only once it is committed."""

    spark: SparkSession
    root: str
    schema: StructType
    _own: FolderTracker = field(
        default_factory=FolderTracker, init=False, repr=False, compare=False
    )

    def write(
        self, rows: DataFrame, batch_id: int, buckets: Buckets | None = None
    ) -> None:
        """Write a batch, optionally bucketed. Only the latest batch may be overwritten."""
        latest_id = self.newest()
        if latest_id is not None and latest_id > batch_id:
            raise ValueError(
                f"{self.root} is at batch {latest_id} and cannot go back to {batch_id}."
            )
        path = self._own.claim(self.spark, _folder(self.root, batch_id))
        write_fn = buckets.write if buckets else filesystem.write_folder
        write_fn(rows.select(*self.schema.names), path)

    def newest(self, before: int | None = None) -> int | None:
        """Return the latest committed batch id, considering only ids below ``before`` if given."""
        batch_ids = reversed(_list_batches(self.spark, self.root, before))
        return next(filter(self._is_finished, batch_ids), None)

    def buckets_by(self, keys: tuple[str, ...], before: int | None = None) -> Buckets:
        """Return the latest batch's bucket spec, or derive one from its size if none is found."""
        latest_path = _folder(self.root, self.newest(before) or 0)
        existing_buckets = Buckets.found_in(self.spark, latest_path, keys)
        return existing_buckets or Buckets(bucket_count(self.read_newest(before)), keys)

    def read_newest(
        self, before: int | None = None, buckets: Buckets | None = None
    ) -> DataFrame:
        """Read the latest batch, for tables where each batch is a full snapshot."""
        latest_id = self.newest(before)
        return self._read([] if latest_id is None else [latest_id], buckets)

    def read_all(
        self, since: int = 0, before: int | None = None, buckets: Buckets | None = None
    ) -> DataFrame:
        """Read all batches, or a range of them, for append-only tables.

        If all were written with the given ``buckets``, each bucket is read as one partition.
        """
        batch_ids = [
            batch_id
            for batch_id in _list_batches(self.spark, self.root, before)
            if batch_id >= since
        ]
        return self._read(list(filter(self._is_finished, batch_ids)), buckets)

    def expire(self, before: int) -> list[str]:
        """Delete the batches with ids below ``before`` that this instance wrote.

        Returns the paths of expired batches left by earlier runs, for the caller to delete.
        """
        self._own.remove(self.spark, self._folders(before))
        return self._folders(before)

    def _folders(self, before: int) -> list[str]:
        return [
            _folder(self.root, batch_id)
            for batch_id in _list_batches(self.spark, self.root, before)
        ]

    def _is_finished(self, batch_id: int) -> bool:
        return filesystem.has_marker(self.spark, _folder(self.root, batch_id))

    def _read(self, batch_ids: Sequence[int], buckets: Buckets | None) -> DataFrame:
        if not batch_ids:
            return empty_table(self.spark, self.schema)
        paths = [_folder(self.root, batch_id) for batch_id in batch_ids]
        if buckets and all(buckets.divides(self.spark, path) for path in paths):
            batch_dfs = (buckets.read(self.spark, path, self.schema) for path in paths)
            return reduce(DataFrame.union, map(buckets.divide, batch_dfs))
        return self.spark.read.schema(self.schema).parquet(*paths)


@dataclass(frozen=True)
class DailyBatchTable:
    """A table partitioned as ``root/date=D/batch=N``, so a batch reads only the dates it affects.

    Rows have the columns of ``schema`` plus the date column named by ``day``.
    """

    spark: SparkSession
    root: str
    schema: StructType
    day: str

    def write(self, rows: DataFrame, batch_id: int) -> None:
        """Write a batch to each date partition that it has rows for."""
        rebalanced = dated.rebalance_by_day(
            rows.select(*self.schema.names, self.day), self.day
        )
        dated.dynamic_overwrite_writer(
            rebalanced.withColumn(_BATCH_COLUMN, F.lit(batch_id)), _BATCH_COLUMN
        ).parquet(self.root)

    def read_all(
        self, days: Sequence[date] | None = None, before: int | None = None
    ) -> DataFrame:
        """Read all batches for the given dates, for append-only tables."""
        return self._read(
            [path for paths in self._folders(days, before) for path in paths]
        )

    def read_newest(
        self, days: Sequence[date] | None = None, before: int | None = None
    ) -> DataFrame:
        """Read the latest batch per date, for tables where a batch replaces its date partitions."""
        return self._read([paths[-1] for paths in self._folders(days, before) if paths])

    def _folders(
        self, days: Sequence[date] | None, before: int | None
    ) -> list[list[str]]:
        stored_days = dated.list_days(self.spark, self.root)
        selected_days = (
            stored_days if days is None else sorted(set(days) & set(stored_days))
        )
        date_paths = [dated.partition_path(self.root, day) for day in selected_days]
        return [
            [
                _folder(date_path, batch_id)
                for batch_id in _list_batches(self.spark, date_path, before)
            ]
            for date_path in date_paths
        ]

    def _read(self, paths: Sequence[str]) -> DataFrame:
        if not paths:
            return empty_table(
                self.spark, build_schema(self.schema, **{self.day: DateType()})
            )
        reader = self.spark.read.schema(
            build_schema(self.schema, **{dated.PARTITION_COLUMN: DateType()})
        )
        df = reader.option("basePath", self.root).parquet(*paths)
        return df.select(
            *self.schema.names, F.col(dated.PARTITION_COLUMN).alias(self.day)
        )


def _folder(parent_path: str, batch_id: int) -> str:
    return f"{parent_path}/{_BATCH_COLUMN}={batch_id}"


def _list_batches(
    spark: SparkSession, parent_path: str, before: int | None = None
) -> list[int]:
    batch_ids = map(
        int, filesystem.list_partition_values(spark, parent_path, _BATCH_COLUMN)
    )
    return sorted(
        batch_id for batch_id in batch_ids if before is None or batch_id < before
    )
