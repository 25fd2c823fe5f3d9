"""Migrate stored versions to include a journal field that the fixed schema has been dropping."""

from dataclasses import replace
from datetime import date

from pyspark.sql import SparkSession
from pyspark.sql.types import DataType

from snapfold.maintenance.backfill import build_snapshots_as_of
from snapfold.operators.joins import broadcast_if_small, join_null_safe
from snapfold.plans.spec import ACCOUNTS, SnapshotSpec
from snapfold.schema import build_schema
from snapfold.sources.snapshots import SnapshotStore
from snapfold.sources.stores import StorePaths
from snapfold.sources.workspace import ScratchSpace


def add_field(
    spark: SparkSession,
    paths: StorePaths,
    target_root: str,
    name: str,
    data_type: DataType,
    spec: SnapshotSpec = ACCOUNTS,
) -> SnapshotStore:
    """Copy every version to a new store with one column appended, and return that store.

    The value comes from the key's latest matched record as of the version date. It is null if that
    record has no value, even if older records do. A rerun writes only the incomplete versions.
    """
    store = spec.store(spark, paths.snapshots)
    field_schema = build_schema(**{name: data_type})
    versions = store.versions()
    extended_spec = replace(spec, record=build_schema(spec.record, field_schema))
    target = SnapshotStore(spark, target_root, build_schema(store.schema, field_schema))

    journal = extended_spec.journal(spark, paths.journal)
    records = journal.records(
        journal.span(through=max(versions, default=date.min)), spec.read_mode
    )
    dimension = spec.dimension(spark, paths.dimension)
    snapshots = build_snapshots_as_of(
        extended_spec, target.read(None), records, dimension, versions
    )
    join_keys = [*spec.keys, "snapshot_date"]
    with ScratchSpace(spark, "migration") as scratch:
        values = broadcast_if_small(
            scratch.table(snapshots.select(*join_keys, name).dropna(subset=name))
        )
        target.write_missing(
            join_null_safe(store.history(), values, join_keys, "left"), versions
        )
    return target
