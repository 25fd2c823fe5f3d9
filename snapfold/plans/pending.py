"""Preview the records pending for the next refresh without modifying any store."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapfold.operators.joins import enrich, join_null_safe
from snapfold.operators.latest import latest_per_key
from snapfold.plans.spec import ACCOUNTS, SnapshotSpec
from snapfold.sources.journal import LINE_POSITION
from snapfold.sources.stores import StorePaths
from snapfold.sources.workspace import materialize


def read_enriched_delta(
    journal_path: str,
    dimension: DataFrame,
    watermark: date | None,
    spec: SnapshotSpec = ACCOUNTS,
) -> DataFrame:
    """Read the journal partitions after ``watermark`` and inner join the dimension attributes.

    Only those partitions are scanned, and no shuffle is needed if the dimension can be broadcast.
    """
    journal = spec.journal(dimension.sparkSession, journal_path)
    records = journal.records(journal.span(watermark), spec.read_mode)
    return enrich(
        records, dimension.select(*spec.join_keys, *spec.terms.names), spec.join_keys
    )


def dry_run(
    spark: SparkSession, paths: StorePaths, spec: SnapshotSpec = ACCOUNTS
) -> DataFrame:
    """Return the next refresh's enriched delta, sorted by key, with each record's ``row_action``.

    The latest record per key would be inserted or replace the existing row. Others are superseded.
    """
    store = spec.store(spark, paths.snapshots)
    watermark = store.newest()
    delta = read_enriched_delta(
        paths.journal, spec.dimension(spark, paths.dimension), watermark, spec
    )
    delta = materialize(delta, "pending")

    line_keys = ["journal_date", LINE_POSITION]
    order_columns = list(dict.fromkeys([*spec.recency, *line_keys]))
    latest = latest_per_key(
        delta.select(*spec.keys, *order_columns), spec.keys, order_columns
    )
    existing = store.read(watermark).select(
        *spec.keys, F.lit("replaced").alias("row_action")
    )
    actions = join_null_safe(latest, existing, spec.keys, "left").fillna(
        {"row_action": "inserted"}
    )
    # Join on the line position rather than the record key to avoid skew from hot keys.
    return (
        delta.join(actions.select(*line_keys, "row_action"), line_keys, "left")
        .fillna({"row_action": "superseded"})
        .orderBy(*spec.keys, *order_columns)
        .select(*spec.snapshot_schema.names, "journal_date", "row_action")
    )
