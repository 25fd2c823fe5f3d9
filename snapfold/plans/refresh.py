"""Incrementally refresh the snapshot store from the journal.

    no version yet      version D = latest record per key in the whole journal
    journal is ahead    version D = version M, upserted with the days in (M, D]
    otherwise           nothing is written

M is the latest committed version and D the latest journal date. Records are matched to the
dimension before deduplication, so an unmatched record never supersedes a matched one. Keys are
never deleted.
"""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from enum import StrEnum
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from snapfold.functions.dates import is_after
from snapfold.operators.days import newest_day
from snapfold.operators.joins import is_broadcastable, enrich_with_match_flag
from snapfold.operators.latest import latest_per_key
from snapfold.operators.upsert import upsert
from snapfold.plans.spec import ACCOUNTS, SnapshotSpec
from snapfold.schema import build_schema
from snapfold.sources.snapshots import SnapshotStore
from snapfold.sources.stores import StorePaths
from snapfold.sources.workspace import materialize

log = logging.getLogger(__name__)

_ACTIONS = ("inserted", "replaced", "carried")
_COUNT_COLUMNS = ("delta_rows", "dropped_rows")


class RefreshOutcome(StrEnum):
    """The action taken by a refresh."""

    IDLE = "idle"
    NO_JOURNAL = "no_journal"
    BOOTSTRAP = "bootstrap"
    UP_TO_DATE = "up_to_date"
    UPSERT = "upsert"
    REBUILD = "rebuild"


@dataclass(frozen=True)
class RefreshReport:
    """The outcome and metrics of one refresh.

    ``base`` is the starting version and ``version`` is the latest version after the run.
    ``delta_rows`` counts the journal records read and ``dropped_rows`` those without a match
    in the dimension. The other counts describe the rows of the written version.
    """

    outcome: RefreshOutcome
    base: date | None
    version: date | None
    delta_rows: int = 0
    dropped_rows: int = 0
    inserted_rows: int = 0
    replaced_rows: int = 0
    carried_rows: int = 0


def refresh(
    spark: SparkSession,
    paths: StorePaths,
    spec: SnapshotSpec = ACCOUNTS,
    *,
    rebuild: bool = False,
    trace: str | None = None,
) -> RefreshReport:
    """Publish at most one new snapshot version. All state is in the stores, so reruns are safe.

    Late-arriving records for an already processed day are not picked up. ``rebuild`` recovers them
    by reprocessing every day still in the journal; keys from expired days are carried forward as
    usual. Undated records are included only in the initial load, where they rank below all others.

    Versions don't store ``row_action``. To inspect it, pass a directory as ``trace`` and read it
    with ``read_traced_version``.
    """
    journal = spec.journal(spark, paths.journal)
    store = spec.store(spark, paths.snapshots)
    base = store.newest()
    target = journal.newest_day()
    for day in store.unfinished(after=base):
        log.warning(
            "Passing over the unfinished version of %s in %s.", day, paths.snapshots
        )
    if target is None:
        report = RefreshReport(
            RefreshOutcome.NO_JOURNAL if base else RefreshOutcome.IDLE, base, base
        )
    elif base and (target < base or (target == base and not rebuild)):
        report = RefreshReport(RefreshOutcome.UP_TO_DATE, base, base)
    else:
        days = (
            journal.days(through=target)
            if rebuild and base
            else journal.span(base, target)
        )
        inputs = journal.records(days, spec.read_mode), spec.dimension(
            spark, paths.dimension
        )
        report = publish_version(
            spec,
            store,
            *inputs,
            base=base,
            version=target,
            rebuild=rebuild,
            trace=trace,
        )
    log.info("Refreshed %s: %s", paths.snapshots, report)
    return report


def publish_version(
    spec: SnapshotSpec,
    store: SnapshotStore,
    delta: DataFrame,
    dimension: DataFrame,
    *,
    base: date | None,
    version: date,
    rebuild: bool = False,
    trace: str | None = None,
) -> RefreshReport:
    """Upsert journal records into version ``base`` and write the result as ``version``.

    Metrics are observed in the final stage of the write, where Spark counts each partition once
    even if tasks are retried. Only a ``rebuild`` may overwrite a committed version.
    """
    action = F.col("row_action")
    metrics = Observation()
    merged = merge_delta(spec, store.read(base), delta, dimension).observe(
        metrics,
        *(F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in _COUNT_COLUMNS),
        *(F.count_if(action == name).alias(f"{name}_rows") for name in _ACTIONS),
    )
    rows = merged.filter(action.isNotNull()).drop(*_COUNT_COLUMNS)
    store.write(
        materialize(rows, "trace", trace) if trace else rows, version, replace=rebuild
    )
    outcome = RefreshOutcome.REBUILD if rebuild else RefreshOutcome.UPSERT
    return RefreshReport(
        outcome if base else RefreshOutcome.BOOTSTRAP, base, version, **metrics.get
    )


def publish_series(
    spec: SnapshotSpec,
    store: SnapshotStore,
    journal: DataFrame,
    dimension: DataFrame,
    cutoff_dates: Sequence[date],
) -> list[RefreshReport]:
    """Backfill an empty store from a journal table, publishing one version per cutoff date.

    A final version is added for the latest journal date if no cutoff covers it. Each version builds
    on the previous one. Undated records are included in the first version.
    """
    day = F.col(spec.day)
    last_day = newest_day(journal, spec.day)
    versions = sorted(cutoff_dates)
    if last_day and not (versions and last_day <= versions[-1]):
        versions.append(last_day)
    reports = []
    for base, version in pairwise([None, *versions]):
        delta = journal.filter(
            is_after(day, base) & (day.isNull() | (day <= F.lit(version)))
        )
        reports.append(
            publish_version(spec, store, delta, dimension, base=base, version=version)
        )
    return reports


def merge_delta(
    spec: SnapshotSpec, snapshot: DataFrame, delta: DataFrame, dimension: DataFrame
) -> DataFrame:
    """Merge ``delta`` into ``snapshot`` and return one row per key with its ``row_action``.

    The latest matched record replaces the entire existing row. ``row_action`` is inserted, replaced
    or carried, or null for a new key with no matched record. For keys in the delta, ``delta_rows``
    counts their records and ``dropped_rows`` counts the unmatched ones.
    """
    columns = dict.fromkeys([*spec.record.names, *spec.recency])
    records = delta.select(*columns, F.lit(1).alias("delta_rows"))
    lookup = dimension.select(*spec.join_keys, *spec.terms.names)
    if is_broadcastable(lookup):
        # Match on the join keys alone so dimension attributes are added only after deduplication.
        merged = _upsert_matched(
            spec, snapshot, records, lookup.select(*spec.join_keys), delta
        )
        return enrich_new_rows(spec, merged, lookup, F.col("row_action") != "carried")
    # Deduplicate before the shuffle join. Older records with the same key and join key can never
    # be selected, regardless of the dimension's contents.
    grain = list(dict.fromkeys([*spec.keys, *spec.join_keys]))
    records = latest_per_key(records, grain, spec.recency, summed=["delta_rows"])
    return _upsert_matched(spec, snapshot, records, lookup, delta)


def enrich_new_rows(
    spec: SnapshotSpec, df: DataFrame, dimension: DataFrame, is_new: Column
) -> DataFrame:
    """Set dimension attributes on rows where ``is_new`` is true. Other rows keep their values."""
    lookup = dimension.select(
        *spec.join_keys, F.struct(*spec.terms.names).alias("_offer")
    )
    attrs = F.col("_offer")
    updates = {
        name: F.when(is_new, attrs[name]).otherwise(F.col(name))
        for name in spec.terms.names
    }
    return (
        enrich_with_match_flag(df, lookup, spec.join_keys, "_listed")
        .withColumns(updates)
        .select(*df.columns)
    )


def read_traced_version(
    store: SnapshotStore, report: RefreshReport, trace: str
) -> DataFrame:
    """Read the latest version as of a traced refresh, including each row's ``row_action``."""
    if report.outcome in (
        RefreshOutcome.IDLE,
        RefreshOutcome.NO_JOURNAL,
        RefreshOutcome.UP_TO_DATE,
    ):
        return store.read(report.version).withColumn("row_action", F.lit("carried"))
    rows = store.spark.read.schema(
        build_schema(store.schema, row_action=StringType())
    ).parquet(trace)
    version = F.lit(report.version).alias("snapshot_date")
    return rows.select(*store.schema.names, version, "row_action")


def _upsert_matched(
    spec: SnapshotSpec,
    snapshot: DataFrame,
    records: DataFrame,
    dimension: DataFrame,
    delta: DataFrame,
) -> DataFrame:
    flagged = enrich_with_match_flag(records, dimension, spec.join_keys, "_matched")
    dropped_count = F.when(F.col("_matched"), 0).otherwise(F.col("delta_rows"))
    return upsert(
        snapshot.select(*spec.snapshot_schema.names),
        flagged.withColumn("dropped_rows", dropped_count),
        spec.keys,
        # Snapshot rows lack _matched, so every journal record outranks them, even an undated one.
        order=["_matched", *spec.recency],
        usable="_matched",
        summed=_COUNT_COLUMNS,
        buckets=spec.buckets,
        keys_from=delta,
    )
