"""Onboard stores created by another tool and continue processing them in place."""

from calendar import FRIDAY
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from snapfold.maintenance.backfill import backfill_stores
from snapfold.operators.days import day_range, filter_version
from snapfold.plans.refresh import RefreshReport, refresh
from snapfold.plans.spec import SnapshotSpec
from snapfold.plans.subscriptions import publish_plans
from snapfold.sources.filesystem import write_folder
from snapfold.sources.snapshots import SnapshotStore
from snapfold.sources.stores import StorePaths, create_stores
from snapfold.sources.tables import Tables
from snapfold.streaming.ingest import ingest_job


def onboard_stores(
    spark: SparkSession,
    paths: StorePaths,
    spec: SnapshotSpec,
    plans: DataFrame,
    ingest_root: str,
) -> RefreshReport:
    """Publish the plans dimension, ingest the journal, backfill the pending Fridays and refresh.

    ``spec`` comes from ``account_spec`` and defines the stores' markers, naming and ordering. Typed
    records are written to ``ingest_root/table``. Existing versions are left unchanged, and reruns
    are idempotent.
    """
    publish_plans(plans, paths.dimension, channels_column=spec.terms.names[0])
    journal = spec.journal(spark, paths.journal)
    dimension = spec.dimension(spark, paths.dimension)
    if latest_day := journal.newest_day():
        job = ingest_job(
            journal.stream_lines(), dimension, f"{ingest_root}/table", spec
        )
        job.drain(f"{ingest_root}/progress")
        watermark = spec.store(spark, paths.snapshots).newest() or journal.days()[
            0
        ] - timedelta(days=1)
        pending = (
            watermark + timedelta(offset)
            for offset in range(1, (latest_day - watermark).days)
        )
        backfill_stores(
            spark, paths, [day for day in pending if day.weekday() == FRIDAY], spec
        )
    return refresh(spark, paths, spec)


def write_unmarked_stores(tables: Tables, spec: SnapshotSpec) -> StorePaths:
    """Write the flat tables as stores without success markers, using the spec's column names.

    The oldest version has the join key (the plan name) as its first column, as join output does.
    """
    paths = create_stores(tables.spark, records=tables.journal)
    rename_args = "number_of_channels", spec.terms.names[0]
    write_folder(
        tables.plans.withColumnRenamed(*rename_args), paths.dimension, finished=False
    )

    history = tables.history.withColumnRenamed(*rename_args)
    oldest_version, _ = day_range(history, "snapshot_date")
    reordered_fields = sorted(
        spec.snapshot_schema, key=lambda field: field.name not in spec.join_keys
    )
    reordered_store = SnapshotStore(
        tables.spark, paths.snapshots, StructType(reordered_fields)
    )
    reordered_store.write_unmarked(filter_version(history, oldest_version))
    later_snapshots = history.filter(F.col("snapshot_date") > F.lit(oldest_version))
    spec.store(tables.spark, paths.snapshots).write_unmarked(later_snapshots)
    return paths
