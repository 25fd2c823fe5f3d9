"""Dimension tables: a single Parquet folder with one row per key, overwritten in full."""

import time
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from snapfold.errors import (
    MissingColumnsError,
    InvalidDimensionError,
    IncompleteFolderError,
)
from snapfold.operators.joins import coalesce_if_small
from snapfold.sources import filesystem


def validation_errors(keys: Sequence[str], required: Sequence[str]) -> Column:
    """Build an aggregate that lists null and duplicate-key errors, empty for a valid dimension."""
    counts = {f"without {name}": F.count_if(F.col(name).isNull()) for name in required}
    non_null_key_count = F.call_function("count", *map(F.col, keys))
    counts[f"repeating a {', '.join(keys)}"] = non_null_key_count - F.count_distinct(
        *keys
    )
    errors = [
        F.when(count > 0, F.concat(count.cast("string"), F.lit(f" row(s) {violation}")))
        for violation, count in counts.items()
    ]
    return F.array_compact(F.array(*errors))


def validate_dimension(
    df: DataFrame, keys: Sequence[str], required: Sequence[str] = ()
) -> None:
    """Raise ``InvalidDimensionError`` on duplicate keys or nulls in a ``required`` column."""
    if (
        errors := coalesce_if_small(df)
        .agg(validation_errors(keys, required))
        .first()[0]
    ):
        raise InvalidDimensionError(errors)


def write_dimension(
    df: DataFrame, path: str, keys: Sequence[str], required: Sequence[str] = ()
) -> None:
    """Overwrite the dimension at ``path``, or raise ``InvalidDimensionError`` without writing."""
    validate_dimension(df, keys, [*keys, *required])
    replace_dimension(df, path)


def replace_dimension(df: DataFrame, path: str) -> None:
    """Overwrite a dimension with validated rows, keeping a complete copy readable on failure.

    ``df`` may be derived from the existing dimension and is first written to a sibling staging
    folder. Readers fall back to that copy during the overwrite, and it is kept if the overwrite
    fails.
    """
    spark = df.sparkSession
    if not filesystem.holds_data(spark, path):
        filesystem.write_folder(df, path)
        return
    parent, prefix = _staging_location(spark, path)
    tracker = filesystem.FolderTracker()
    staging_path = tracker.claim(spark, f"{parent}/{prefix}={time.time_ns()}")
    try:
        filesystem.write_folder(df, staging_path)
    except Exception:
        tracker.remove(spark, [staging_path])
        raise
    filesystem.write_folder(spark.read.schema(df.schema).parquet(staging_path), path)
    tracker.remove(spark, [staging_path])


def read_dimension(
    spark: SparkSession,
    path: str,
    *,
    keys: Sequence[str] = (),
    columns: Sequence[str] = (),
    require_marker: bool = True,
) -> DataFrame:
    """Read the published dimension with its stored schema.

    A success marker is required by default, because joining against a partially written dimension
    silently drops rows. Since another tool may have written the data, the read also fails if any
    of ``columns`` is missing or ``keys`` are not unique.
    """
    df = spark.read.parquet(_resolve_readable_path(spark, path, require_marker))
    if missing := [name for name in (*keys, *columns) if name not in df.columns]:
        raise MissingColumnsError(f"{path} lacks {', '.join(missing)}.")
    if keys:
        validate_dimension(df, keys)
    return df


def _resolve_readable_path(spark: SparkSession, path: str, require_marker: bool) -> str:
    if (filesystem.has_marker if require_marker else filesystem.holds_data)(
        spark, path
    ):
        return path
    parent, prefix = _staging_location(spark, path)
    for timestamp in sorted(
        filesystem.list_partition_values(spark, parent, prefix), key=int, reverse=True
    ):
        if filesystem.has_marker(
            spark, staging_path := f"{parent}/{prefix}={timestamp}"
        ):
            return staging_path
    raise IncompleteFolderError(f"{path} holds no finished dimension.")


def _staging_location(spark: SparkSession, path: str) -> tuple[str, str]:
    parent, _, name = filesystem.qualify_path(spark, path).rpartition("/")
    return parent, f"{name}.staged"
