"""Tiebreakers for sorting tables with many duplicate rows."""

from contextlib import suppress

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ORIGIN_COLUMN = "_origin"


def with_origin(df: DataFrame) -> DataFrame:
    """Add ``ORIGIN_COLUMN``, a final sort key that distributes duplicate rows across tasks.

    It holds the Parquet row index if available, otherwise the input partition ID. Unlike a random
    number or a row counter, both are deterministic across task retries.
    """
    return df.withColumn(
        ORIGIN_COLUMN, file_row_index(df, otherwise=F.spark_partition_id())
    )


def file_row_index(df: DataFrame, otherwise: Column) -> Column:
    """Return the per-file row index if ``df`` is read directly from Parquet, else ``otherwise``."""
    with suppress(AnalysisException):
        metadata = df.metadataColumn("_metadata")
        if "row_index" in df.select(metadata).schema[0].dataType.names:
            return metadata["row_index"]
    return otherwise
