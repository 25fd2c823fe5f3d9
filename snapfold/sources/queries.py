"""Named queries that write a store and read it back."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapfold.functions.dates import day_literal
from snapfold.operators.compare import maps_as_json
from snapfold.sources.dimension import read_dimension, write_dimension
from snapfold.sources.journal import LINE_POSITION, Journal
from snapfold.sources.snapshots import SnapshotStore
from snapfold.sources.stores import create_stores
from snapfold.sources.tables import Tables


def journal_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the journal as JSON Lines, overwrite the reissued date partitions and read it back."""
    tables = Tables(spark, data_dir)
    journal = Journal(spark, create_stores(spark).journal)
    for batch_df in (tables.journal, tables.reissues):
        journal.write(batch_df, ["id", "seq"])
    return journal.records(mode="FAILFAST").drop(LINE_POSITION)


def journal_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse raw journal files with the record schema, taking each date from its partition."""
    paths = create_stores(spark, lines=Tables(spark, data_dir).lines)
    return Journal(spark, paths.journal).records().drop(LINE_POSITION)


def snapshot_history_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all snapshot versions as one DataFrame, taking each date from its partition."""
    paths = create_stores(spark, history=Tables(spark, data_dir).history)
    return maps_as_json(SnapshotStore(spark, paths.snapshots).history())


def snapshot_version_read(
    spark: SparkSession, data_dir: str, as_of_date: date = date(2025, 2, 10)
) -> DataFrame:
    """Read the snapshot as of a given date, scanning only that version's partition."""
    paths = create_stores(spark, history=Tables(spark, data_dir).history)
    return maps_as_json(SnapshotStore(spark, paths.snapshots).read_as_of(as_of_date))


def store_marks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the latest snapshot and journal dates, and the backlog for the next refresh."""
    tables = Tables(spark, data_dir)
    paths = create_stores(spark, lines=tables.lines, history=tables.history)
    journal = Journal(spark, paths.journal)
    latest_snapshot_date = SnapshotStore(spark, paths.snapshots).newest()
    return journal.lines(journal.days(after=latest_snapshot_date)).agg(
        day_literal(latest_snapshot_date).alias("latest_snapshot_date"),
        day_literal(journal.newest_day()).alias("latest_journal_date"),
        F.count_distinct("journal_date").alias("pending_days"),
        F.count("*").alias("pending_records"),
    )


def dimension_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate, publish and read back the customer dimension, which scales with the dataset."""
    path = create_stores(spark).dimension
    write_dimension(Tables(spark, data_dir).read("customer"), path, keys=["c_custkey"])
    return read_dimension(spark, path)
