"""Versioned snapshot storage, with one full snapshot per Parquet date partition."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from snapfold.errors import MissingColumnsError, IncompleteFolderError
from snapfold.schema import SNAPSHOT_SCHEMA
from snapfold.sources import dated, filesystem
from snapfold.sources.buckets import Buckets
from snapfold.sources.literals import empty_table


@dataclass(frozen=True)
class SnapshotStore:
    """Snapshot versions stored under ``root``. Concurrent writers are not supported.

    A partition counts as a version only once it has a success marker, so readers never see partial
    writes. Disable ``require_marker`` for stores written without markers. If ``buckets`` is set,
    versions are bucketed by key; versions written with another layout remain readable.
    """

    spark: SparkSession
    root: str
    schema: StructType = SNAPSHOT_SCHEMA
    require_marker: bool = True
    buckets: Buckets | None = None

    def versions(self) -> list[date]:
        """List the dates of all published versions, oldest first."""
        return [day for day in self._folders() if self._is_version(day)]

    def unfinished(self, after: date | None = None) -> list[date]:
        """List the dates of incomplete partitions, optionally only those after a given date."""
        candidates = (day for day in self._folders() if after is None or day > after)
        return [day for day in candidates if not self._is_version(day)]

    def newest(self, on_or_before: date = date.max) -> date | None:
        """Return the date of the latest version, optionally as of a given date."""
        candidates = (day for day in reversed(self._folders()) if day <= on_or_before)
        return next(filter(self._is_version, candidates), None)

    def read(self, version: date | None) -> DataFrame:
        """Read one version with its ``snapshot_date``, or return an empty DataFrame for ``None``.

        Missing columns raise an error, since they would otherwise propagate as nulls.
        """
        if version is None:
            return self._read([])
        if not self._is_version(version):
            raise IncompleteFolderError(
                f"{self.root} has no finished version of {version}."
            )
        folder = self._folder(version)
        self._check_columns(folder)
        if self.buckets and self.buckets.divides(self.spark, folder):
            df = self.buckets.read(self.spark, folder, self.schema)
            return df.withColumn("snapshot_date", F.lit(version))
        return self._read([version])

    def read_as_of(self, as_of_date: date = date.max) -> DataFrame:
        """Read the snapshot as of a given date, defaulting to the latest version."""
        return self.read(self.newest(as_of_date))

    def history(self) -> DataFrame:
        """Read all versions as one DataFrame, with ``snapshot_date``."""
        return self._read(self.versions())

    def read_folders(self, days: Sequence[date] | None = None) -> DataFrame:
        """Read some or all partitions, including incomplete ones, for jobs that rewrite them."""
        days = self._folders() if days is None else days
        for day in days:
            self._check_columns(self._folder(day))
        return self._read(days)

    def write(self, rows: DataFrame, version: date, *, replace: bool = False) -> None:
        """Publish one version, overwriting any incomplete attempt.

        Overwriting a published version requires ``replace``. The existing data stays in place
        until the new rows are fully written.
        """
        if not self._is_version(version):
            write_fn = self.buckets.write if self.buckets else filesystem.write_folder
            write_fn(rows.select(*self.schema.names), self._folder(version))
        elif replace:
            self._swap_in(rows, version)
        else:
            raise FileExistsError(f"{self.root} already has a version dated {version}.")

    def write_missing(self, rows: DataFrame, versions: Sequence[date]) -> list[date]:
        """Backfill any of ``versions`` missing from the store and return their dates.

        ``rows`` must include ``snapshot_date``. A single job writes all versions, and its tasks
        avoid sorting as long as they see at most ``dated.MAX_CONCURRENT_WRITERS`` versions.
        """
        missing = sorted(set(versions) - set(self.versions()))
        if not missing:
            return []
        # An empty version would otherwise retain stale files from an earlier attempt.
        for version in set(missing) & set(self._folders()):
            self._write_empty(version)
        with dated.concurrent_writers(self.spark):
            self.write_unmarked(rows.filter(rows["snapshot_date"].isin(missing)))
        for version in missing:
            filesystem.write_marker(self.spark, self._folder(version))
        return missing

    def write_unmarked(self, rows: DataFrame) -> None:
        """Write rows partitioned by ``snapshot_date`` without adding success markers."""
        output_df = rows.select(*self.schema.names, "snapshot_date")
        dated.write_days_without_shuffle(output_df, self.root, "snapshot_date")

    def adopt(self) -> None:
        """Add a success marker to every partition of an existing store known to be complete."""
        for day in self._folders():
            filesystem.write_marker(self.spark, self._folder(day))

    def _check_columns(self, folder: str) -> None:
        if filesystem.holds_data(self.spark, folder):
            stored_columns = self.spark.read.parquet(folder).columns
            if missing := [
                name for name in self.schema.names if name not in stored_columns
            ]:
                raise MissingColumnsError(f"{folder} lacks {', '.join(missing)}.")

    def _swap_in(self, rows: DataFrame, version: date) -> None:
        """Replace a published version using dynamic partition overwrite.

        Spark stages the write and swaps the partition in last, but only if there are rows. The
        result is not bucketed, so the next refresh shuffles it once.
        """
        observation = Observation()
        observed_df = rows.observe(observation, F.count("*").alias("rows"))
        self.write_unmarked(observed_df.withColumn("snapshot_date", F.lit(version)))
        if not observation.get["rows"]:
            self._write_empty(version)
        filesystem.write_marker(self.spark, self._folder(version))

    def _write_empty(self, version: date) -> None:
        empty_df = empty_table(self.spark, self.schema)
        filesystem.write_folder(empty_df, self._folder(version), finished=False)

    def _folders(self) -> list[date]:
        return dated.list_days(self.spark, self.root)

    def _folder(self, version: date) -> str:
        return dated.partition_path(self.root, version)

    def _is_version(self, day: date) -> bool:
        folder = self._folder(day)
        if filesystem.has_marker(self.spark, folder):
            return True
        return not self.require_marker and filesystem.holds_data(self.spark, folder)

    def _read(self, versions: Sequence[date]) -> DataFrame:
        return dated.read_parquet_days(
            self.spark, self.root, self.schema, "snapshot_date", versions
        )
