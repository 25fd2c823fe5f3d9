"""Expressions for map columns, which Spark can store but not compare, group or sort."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def sorted_entries(mapping: Column | str) -> Column:
    """Return a map's entries sorted by key so equal maps compare equal; null only for null maps."""
    return F.sort_array(F.map_entries(mapping))


def sorted_json(mapping: Column | str) -> Column:
    """Serialize a map to compact JSON with keys in code point order, preserving null values."""
    return F.to_json(F.map_from_entries(sorted_entries(mapping)))


def map_from_pairs(pairs: Column, key_field: str, value_field: str) -> Column:
    """Build a map from an array of structs that may contain duplicate or null keys.

    Pairs with a null key are dropped and the last occurrence of a duplicate key is kept,
    regardless of ``spark.sql.mapKeyDedupPolicy``.
    """

    def is_last_occurrence(pair: Column, index: Column) -> Column:
        distance_from_end = F.array_position(
            F.reverse(pairs[key_field]), pair[key_field]
        )
        return distance_from_end == F.size(pairs) - index

    deduplicated_pairs = F.filter(pairs, is_last_occurrence)
    return F.map_from_arrays(
        deduplicated_pairs[key_field], deduplicated_pairs[value_field]
    )
