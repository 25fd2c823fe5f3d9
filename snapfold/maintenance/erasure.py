"""Erase account holders' names from the journal and the snapshots, in place, keeping all keys."""

import logging
import re
from collections import defaultdict
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from datetime import date
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from snapfold.functions.json_lines import parse_field_tokens
from snapfold.operators.days import filter_after_watermark, newest_day, filter_version
from snapfold.operators.joins import enrich_with_match_flag
from snapfold.operators.parsing import parse_lines
from snapfold.plans.spec import ACCOUNTS, SnapshotSpec
from snapfold.sources import dated, filesystem
from snapfold.sources.journal import LINE_POSITION, POSITIONED_LINE_SCHEMA, Journal
from snapfold.sources.snapshots import SnapshotStore
from snapfold.sources.workspace import ScratchSpace

log = logging.getLogger(__name__)

NAME_FIELDS = ("customer_first_name", "customer_last_name")

_STAGING_PREFIX = "_erasure"
_PARQUET_STAGING = re.compile(rf"/{_STAGING_PREFIX}-[0-9a-f]+\.parquet$")
_STAGED, _RESTORED = "_STAGED", "_RESTORED"
_NAME_FIELD_PATTERN = r'("customer_(?:first|last)_name"\s*:\s*)"(?:[^"\\]++|\\.)*+"'


def find_closed_accounts(history: DataFrame, journal: DataFrame) -> DataFrame:
    """Return ids that are inactive and expired in the latest version and have no later records."""
    watermark = newest_day(history, "snapshot_date")
    is_closed = ~F.col("active") & (F.col("end_date") < F.col("snapshot_date"))
    closed_ids = (
        filter_version(history, watermark)
        .filter(is_closed & F.col("id").isNotNull())
        .select("id")
    )
    return closed_ids.join(
        filter_after_watermark(journal, watermark).select("id").distinct(),
        "id",
        "left_anti",
    )


def erase_names(
    ids: DataFrame,
    journal_path: str,
    snapshots_path: str,
    spec: SnapshotSpec = ACCOUNTS,
) -> None:
    """Null the names of the given ids in the journal and all versions, including incomplete ones.

    Idempotent: only partitions that still contain a name to erase are rewritten. Journal lines keep
    their order and other JSON keys. Malformed lines have no id and are left unchanged.
    Compressed journal partitions are rewritten with their original codec.
    """
    spark = ids.sparkSession
    with ScratchSpace(spark, "erasure") as scratch:
        ids = scratch.table(ids.select("id").distinct())
        _make_journal_rewriter(spec.journal(spark, journal_path)).erase(ids)
        _make_snapshot_rewriter(spec.store(spark, snapshots_path)).erase(ids)


@dataclass(frozen=True)
class _PartitionRewriter:
    """Rewrites a store's partitions in a staging directory, then copies them into place.

    If a run fails between deleting a partition and writing its replacement, no data is lost: the
    next run restores the partition from the staged rows, which are already redacted.
    ``read`` returns the rows as stored, and ``with_fields`` exposes their id and name columns.
    """

    spark: SparkSession
    root: str
    day: str
    read: Callable[[str, Sequence[date | None] | None], DataFrame]
    write: Callable[[DataFrame, str, Sequence[date]], None]
    blanked: dict[str, Column]
    with_fields: Callable[[DataFrame], DataFrame] = lambda df: df

    def erase(self, ids: DataFrame) -> None:
        """Rewrite the partitions that contain a name for any of the given ids."""
        self._finish_stopped_runs(ids)
        needs_redaction = F.col("listed") & F.coalesce(*NAME_FIELDS).isNotNull()
        matches = self._flagged(ids, None).filter(needs_redaction)
        if not (
            days := [row[0] for row in matches.select(self.day).distinct().collect()]
        ):
            return
        redacted = self._flagged(ids, days).withColumns(
            {
                name: F.when(needs_redaction, expr).otherwise(F.col(name))
                for name, expr in self.blanked.items()
            }
        )

        tracker = filesystem.FolderTracker()
        staging_path = tracker.claim(
            self.spark, f"{self.root}/{_STAGING_PREFIX}-{uuid4().hex}.parquet"
        )
        self._put(redacted, days, self.root, staging_path)
        filesystem.write_marker(self.spark, staging_path, _STAGED)
        self._put(self.read(staging_path, days), days, staging_path, self.root)
        tracker.remove(self.spark, [staging_path])

    def _flagged(self, ids: DataFrame, days: Sequence[date] | None) -> DataFrame:
        return enrich_with_match_flag(
            self.with_fields(self.read(self.root, days)), ids, ["id"], "listed"
        )

    def _finish_stopped_runs(self, ids: DataFrame) -> None:
        """Restore partitions lost by interrupted runs, and redact the ids in their staged data."""
        for name in filesystem.list_names(
            self.spark, self.root, f"{_STAGING_PREFIX}-*"
        ):
            staging_path = f"{self.root}/{name}"
            markers = filesystem.list_names(self.spark, staging_path, "_*")
            if _STAGED in markers and _RESTORED not in markers:
                days = dated.list_days(self.spark, staging_path)
                lost_days = [day for day in days if self._is_lost(day, staging_path)]
                self._put(
                    self.read(staging_path, lost_days),
                    lost_days,
                    staging_path,
                    self.root,
                )
                filesystem.write_marker(self.spark, staging_path, _RESTORED)
            replace(self, root=staging_path).erase(ids)
            log.warning(
                "A stopped run left %s behind, which is no longer needed.", staging_path
            )

    def _put(
        self, df: DataFrame, days: Sequence[date], source: str, target: str
    ) -> None:
        self.write(df, target, days)
        for day in days:
            if filesystem.has_marker(self.spark, dated.partition_path(source, day)):
                filesystem.write_marker(self.spark, dated.partition_path(target, day))

    def _is_lost(self, day: date, staging_path: str) -> bool:
        """Return whether a partition lacks data or a success marker that its staged copy has."""
        partition = dated.partition_path(self.root, day)
        staged_copy = dated.partition_path(staging_path, day)
        checks = filesystem.holds_data, filesystem.has_marker
        return any(
            check(self.spark, staged_copy) and not check(self.spark, partition)
            for check in checks
        )


def _make_journal_rewriter(journal: Journal) -> _PartitionRewriter:
    """Build a rewriter that stages journal lines and their positions as compressed Parquet.

    Lines are sorted only when written back to the journal. A staging directory without the
    ``.parquet`` suffix contains text, like the journal itself.
    """
    spark = journal.spark
    partition_col = "journal_date"

    def read(root: str, days: Sequence[date | None] | None) -> DataFrame:
        if not _PARQUET_STAGING.search(root):
            return replace(journal, root=root).lines(days)
        days = dated.list_days(spark, root) if days is None else days
        return dated.read_parquet_days(
            spark, root, POSITIONED_LINE_SCHEMA, partition_col, days
        )

    def write(lines: DataFrame, root: str, days: Sequence[date]) -> None:
        if not _PARQUET_STAGING.search(root):
            return _overwrite_journal_days(replace(journal, root=root), lines, days)
        with dated.concurrent_writers(spark):
            dated.write_days_without_shuffle(
                lines.select(*POSITIONED_LINE_SCHEMA.names, partition_col),
                root,
                partition_col,
                "zstd",
            )

    def with_fields(lines: DataFrame) -> DataFrame:
        return parse_lines(lines, journal.schema)

    redactions = {"raw_line": _redact_line(journal.schema)}
    return _PartitionRewriter(
        spark, journal.root, partition_col, read, write, redactions, with_fields
    )


def _overwrite_journal_days(
    journal: Journal, lines: DataFrame, days: Sequence[date]
) -> None:
    """Overwrite the given daily partitions, preserving line order and compression codec."""
    days_by_codec = defaultdict(list)
    for day in days:
        days_by_codec[journal.compression_of(day)].append(day)
    for codec, codec_days in days_by_codec.items():
        codec_lines = lines.filter(F.col("journal_date").isin(codec_days))
        replace(journal, compression=codec).write_lines(codec_lines, [LINE_POSITION])


def _make_snapshot_rewriter(store: SnapshotStore) -> _PartitionRewriter:
    def read(root: str, days: Sequence[date] | None) -> DataFrame:
        return replace(store, root=root).read_folders(days)

    def write(df: DataFrame, root: str, _days: Sequence[date]) -> None:
        with dated.concurrent_writers(store.spark):
            replace(store, root=root).write_unmarked(df)

    redactions = dict.fromkeys(NAME_FIELDS, F.lit(None))
    return _PartitionRewriter(
        store.spark, store.root, "snapshot_date", read, write, redactions
    )


def _redact_line(schema: StructType) -> Column:
    """Null the names in a raw JSON line, reserializing its fields if the regex misses a name."""
    redacted = F.regexp_replace("raw_line", _NAME_FIELD_PATTERN, "$1null")
    remaining_names = parse_field_tokens(redacted, list(NAME_FIELDS))
    null_string = F.lit(None).cast(StringType())
    fields = (
        null_string.alias(name) if name in NAME_FIELDS else name
        for name in schema.names
    )
    reserialized = F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})
    return F.when(F.to_json(remaining_names) == "{}", redacted).otherwise(reserialized)
