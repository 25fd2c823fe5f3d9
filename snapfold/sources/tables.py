"""Source tables for the named queries: subscription data exported as flat Parquet tables."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    ArrayType,
    DateType,
    LongType,
    StringType,
    StructType,
    TimestampNTZType,
)

from snapfold.schema import PLAN_SCHEMA, RECORD_SCHEMA, SNAPSHOT_SCHEMA, build_schema

DELIVERED_RECORD_SCHEMA = build_schema(
    RECORD_SCHEMA, journal_date=DateType(), seq=LongType(), landed_at=TimestampNTZType()
)
RAW_LINE_SCHEMA = build_schema(
    line_id=LongType(), journal_date=DateType(), raw_line=StringType()
)
EDITION_ROW_SCHEMA = build_schema(
    row_id=LongType(),
    edition_date=DateType(),
    subscription=StringType(),
    number_of_channels=LongType(),
    extras=ArrayType(build_schema(extra=StringType(), amount=StringType())),
)
HISTORY_ROW_SCHEMA = build_schema(SNAPSHOT_SCHEMA, snapshot_date=DateType())


@dataclass(frozen=True)
class Tables:
    """The source tables in ``folder``, each a file or folder named ``<table>.parquet``."""

    spark: SparkSession
    folder: str

    def read(self, name: str, schema: StructType | None = None) -> DataFrame:
        """Read a table by name. Passing ``schema`` avoids a schema inference job."""
        return self.spark.read.load(f"{self.folder}/{name}.parquet", "parquet", schema)

    @property
    def journal(self) -> DataFrame:
        """Typed journal records with their date, sequence number and arrival timestamp."""
        return self.read("registers", DELIVERED_RECORD_SCHEMA)

    @property
    def reissues(self) -> DataFrame:
        """Journal date partitions that were redelivered in full."""
        return self.read("register_reissues", DELIVERED_RECORD_SCHEMA)

    @property
    def lines(self) -> DataFrame:
        """Unparsed journal text, one row per line."""
        return self.read("register_lines", RAW_LINE_SCHEMA)

    @property
    def plans(self) -> DataFrame:
        """The published plan dimension."""
        return self.read("subscriptions", PLAN_SCHEMA)

    @property
    def editions(self) -> DataFrame:
        """Past and future versions of the plan list, as received and not yet validated."""
        return self.read("subscription_editions", EDITION_ROW_SCHEMA)

    @property
    def history(self) -> DataFrame:
        """All published snapshot versions."""
        return self.read("snapshots", HISTORY_ROW_SCHEMA)

    @property
    def leftovers(self) -> DataFrame:
        """Rows from an incomplete snapshot write."""
        return self.read("snapshot_leftovers", HISTORY_ROW_SCHEMA)
