"""Compare tables that may contain map columns and duplicate rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import MapType

from snapfold.functions.maps import sorted_entries, sorted_json


def get_map_columns(df: DataFrame) -> list[str]:
    """Return the names of the top-level map columns."""
    return [field.name for field in df.schema if isinstance(field.dataType, MapType)]


def normalize_maps(df: DataFrame) -> DataFrame:
    """Replace each map with its sorted entries, so that whole rows can be compared."""
    return df.withColumns({name: sorted_entries(name) for name in get_map_columns(df)})


def maps_as_json(df: DataFrame) -> DataFrame:
    """Replace each map column ``x`` with ``x_json``, a JSON string with sorted entries."""
    map_cols = get_map_columns(df)
    serialized = df.withColumns({name: sorted_json(name) for name in map_cols})
    return serialized.withColumnsRenamed({name: f"{name}_json" for name in map_cols})


def multiset_diff(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the distinct rows whose counts differ between two tables.

    Computes the multiset difference in both directions with one shuffle, and reports the counts as
    ``old_copies`` and ``new_copies``. The comparison is null-safe and ignores map entry order.
    """
    combined = old.withColumn("_new", F.lit(False)).unionByName(
        new.withColumn("_new", F.lit(True))
    )
    return (
        normalize_maps(combined)
        .groupBy(*old.columns)
        .agg(
            F.count_if(~F.col("_new")).alias("old_copies"),
            F.count_if("_new").alias("new_copies"),
        )
        .filter(F.col("old_copies") != F.col("new_copies"))
        .withColumns({name: F.map_from_entries(name) for name in get_map_columns(old)})
    )
