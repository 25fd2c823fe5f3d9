"""An append-only, date-partitioned table bucketed so that identical rows share a bucket.

Each date is stored as ``root/date=D/batches=FIRST-LAST`` partitions, one per batch range. A batch
writes its own partition or, once the date reaches the compaction threshold, one that compacts
them all. Retrying a batch overwrites the previous attempt, so this is an exactly-once sink.
"""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType, StructType

from snapfold.schema import build_schema
from snapfold.sources import dated, filesystem
from snapfold.sources.buckets import Buckets
from snapfold.sources.filesystem import FolderTracker
from snapfold.sources.literals import empty_table

COMPACTION_THRESHOLD = 16

_BATCHES_COLUMN = "batches"
_PARTITION_SCHEMA = build_schema(
    **{dated.PARTITION_COLUMN: DateType(), _BATCHES_COLUMN: StringType()}
)

AppendFn = Callable[[DataFrame, Column], None]


class _Part(NamedTuple):
    day: date
    first: int
    last: int

    @property
    def label(self) -> str:
        return f"{self.first}-{self.last}"


@dataclass(frozen=True)
class BucketedDays:
    """A bucketed table at ``root`` with the columns of ``schema`` and the date column ``day``."""

    spark: SparkSession
    root: str
    schema: StructType
    day: str
    buckets: Buckets
    _own: FolderTracker = field(
        default_factory=FolderTracker, init=False, repr=False, compare=False
    )

    @classmethod
    def at(
        cls, spark: SparkSession, root: str, schema: StructType, day: str, count: int
    ) -> "BucketedDays":
        """Open a table with its existing bucket spec, or with ``count`` buckets if it has none."""
        keys = tuple(schema.names)
        buckets = Buckets.found_in(spark, root, keys) or Buckets(count, keys)
        return cls(spark, root, schema, day, buckets)

    def read_all(self) -> DataFrame:
        """Read all rows, skipping partitions superseded by compaction."""
        days = dated.list_days(self.spark, self.root)
        folders = [
            self._folder(part)
            for day in days
            for part in _active_parts(self._parts(day))
        ]
        if not folders:
            return self._rows(
                empty_table(self.spark, build_schema(self.schema, _PARTITION_SCHEMA))
            )
        reader = self.spark.read.schema(build_schema(self.schema, _PARTITION_SCHEMA))
        return self._rows(reader.option("basePath", self.root).parquet(*folders))

    @contextmanager
    def appending(
        self, days: Sequence[date], batch_id: int
    ) -> Iterator[tuple[DataFrame, AppendFn]]:
        """Yield the bucketed rows written to ``days`` before this batch, and an append function.

        ``append`` takes both the existing and new rows for those days, plus a predicate that
        selects the new ones. On successful exit, partitions that this run created and earlier
        batches have since compacted are deleted.
        """
        prior_parts = {
            day: [part for part in self._parts(day) if part.last < batch_id]
            for day in days
        }
        active_parts = {day: _active_parts(parts) for day, parts in prior_parts.items()}
        days_to_compact = [
            day for day in days if len(active_parts[day]) >= COMPACTION_THRESHOLD
        ]
        source_parts = {part for parts in active_parts.values() for part in parts}
        for day in days:
            output_part = _Part(
                day, 0 if day in days_to_compact else batch_id, batch_id
            )
            self._own.claim(self.spark, self._folder(output_part))

        def append(df: DataFrame, is_new: Column) -> None:
            needs_compaction = F.col(self.day).isin(days_to_compact)
            batch_range = F.when(needs_compaction, f"0-{batch_id}").otherwise(
                f"{batch_id}-{batch_id}"
            )
            output_df = self.buckets.divide(df.filter(is_new | needs_compaction))
            output_df.select(
                *self.schema.names, self.day, batch_range
            ).write.insertInto(target, True)

        filesystem.write_marker(self.spark, self.root, self.buckets.marker)
        with self._as_table(source_parts) as source, self._as_table(set()) as target:
            yield self.buckets.divide(self._rows(self.spark.table(source))), append
        superseded_parts = {
            part for parts in prior_parts.values() for part in parts
        } - source_parts
        self._own.remove(self.spark, map(self._folder, superseded_parts))

    @contextmanager
    def _as_table(self, parts: set[_Part]) -> Iterator[str]:
        schema = build_schema(self.schema, _PARTITION_SCHEMA)
        with self.buckets.as_table(
            self.spark, self.root, schema, _PARTITION_SCHEMA.names
        ) as table:
            partition_specs = " ".join(
                f"PARTITION ({dated.PARTITION_COLUMN} = '{part.day}', {_BATCHES_COLUMN} = '{part.label}')"
                for part in parts
            )
            if partition_specs:
                self.spark.sql(f"ALTER TABLE {table} ADD {partition_specs}")
            yield table

    def _parts(self, day: date) -> list[_Part]:
        batch_ranges = filesystem.list_partition_values(
            self.spark, dated.partition_path(self.root, day), _BATCHES_COLUMN
        )
        return [
            _Part(day, *map(int, batch_range.split("-")))
            for batch_range in batch_ranges
        ]

    def _folder(self, part: _Part) -> str:
        return f"{dated.partition_path(self.root, part.day)}/{_BATCHES_COLUMN}={part.label}"

    def _rows(self, stored_df: DataFrame) -> DataFrame:
        return stored_df.select(
            *self.schema.names, F.col(dated.PARTITION_COLUMN).alias(self.day)
        )


def _active_parts(parts: list[_Part]) -> list[_Part]:
    """Return the partitions of one date that have not been superseded by compaction."""
    compacted_through = max((part.last for part in parts if part.first == 0), default=0)
    return [part for part in parts if part.last >= compacted_through]
