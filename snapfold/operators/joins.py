"""Joins that choose a strategy based on input size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from snapfold.sources.workspace import materialize

BROADCAST_BYTES = 10 * 1024 * 1024
BROADCAST_KEYS = 2_000_000
BROADCAST_KEY_BYTES = 64 * 1024 * 1024
NUM_SALTS = 4096

# Minimum table-to-changes size ratio that justifies rescanning the changes for their keys.
_MIN_SIZE_RATIO = 5


def estimated_bytes(rows: DataFrame) -> int:
    """Return Spark's size estimate for a table, based on its input files, without running a job.

    The estimate tends to be high: filters and aggregations don't reduce it, joins inflate it and
    an unknown size is treated as very large.
    """
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def is_broadcastable(rows: DataFrame) -> bool:
    """Return whether a table is small enough to broadcast."""
    return estimated_bytes(rows) <= BROADCAST_BYTES


def broadcast_if_small(
    rows: DataFrame, bounded_by: DataFrame | None = None
) -> DataFrame:
    """Add a broadcast hint if a join side is small; otherwise leave it to a shuffle join.

    ``bounded_by`` is a table known to have at least as many rows. Pass it when the estimate for
    ``rows`` is unreliable, such as for a per-plan aggregate of the whole journal. Above the
    threshold, adaptive query execution splits the skewed partitions of the shuffle join.
    """
    return (
        F.broadcast(rows)
        if is_broadcastable(rows if bounded_by is None else bounded_by)
        else rows
    )


def coalesce_if_small(rows: DataFrame) -> DataFrame:
    """Coalesce a small table to one partition so that aggregations need no shuffle."""
    return rows.coalesce(1) if is_broadcastable(rows) else rows


def enrich(rows: DataFrame, dimension: DataFrame, on: Sequence[str]) -> DataFrame:
    """Add a dimension's columns with an inner join, dropping rows with null or unmatched keys."""
    dimension_cols = [name for name in dimension.columns if name not in on]
    return rows.join(broadcast_if_small(dimension), list(on)).select(
        *rows.columns, *dimension_cols
    )


def enrich_with_match_flag(
    rows: DataFrame, dimension: DataFrame, on: Sequence[str], flag: str
) -> DataFrame:
    """Left-join a dimension and add a ``flag`` column that is true for matched rows."""
    flagged = broadcast_if_small(dimension.withColumn(flag, F.lit(True)))
    dimension_cols = [name for name in dimension.columns if name not in on]
    joined = rows.join(flagged, list(on), "left")
    return joined.select(
        *rows.columns, *dimension_cols, F.col(flag).isNotNull().alias(flag)
    )


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join two tables using null-safe equality. Each join key column appears once in the result."""
    aliases = {key: f"_right_{key}" for key in keys}
    condition = [F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()]
    joined = left.join(right.withColumnsRenamed(aliases), condition, how)
    if how in ("full", "right"):
        joined = joined.withColumns(
            {key: F.coalesce(key, alias) for key, alias in aliases.items()}
        )
    return joined.drop(*aliases.values())


def join_salted(
    rows: DataFrame, lookup: DataFrame, on: Sequence[str], spread: Column
) -> DataFrame:
    """Inner-join rows that may have hot keys to a large lookup table with one row per key.

    Rows are salted with a hash of ``spread`` to distribute each key across tasks. A lookup row is
    replicated only for the salts that its key uses, which avoids needless copies of rare keys.
    """
    salted = rows.withColumn("_salt", F.pmod(F.xxhash64(spread), F.lit(NUM_SALTS)))
    replicated = salted.select(*on, "_salt").distinct().join(lookup, list(on))
    return salted.join(replicated, [*on, "_salt"]).drop("_salt")


def split_by_changed_keys(
    target: DataFrame, changes: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``target`` into rows that ``changes`` may affect and rows known to be unaffected.

    When the target is large relative to the changes, the changed keys are materialized and, if
    their count and byte size are within the limits, broadcast. Unaffected rows can then be written
    without a shuffle. Otherwise every row is treated as potentially affected.
    """
    min_bytes = max(BROADCAST_BYTES, _MIN_SIZE_RATIO * estimated_bytes(changes))
    if estimated_bytes(target) <= min_bytes:
        return target, target.limit(0)
    observation = Observation()
    key_bytes = F.octet_length(F.struct(*keys).cast("string"))
    metrics = F.count("*").alias("keys"), F.coalesce(F.sum(key_bytes), F.lit(0)).alias(
        "bytes"
    )
    changed_keys = materialize(
        changes.select(*keys).distinct().observe(observation, *metrics), "keys"
    )
    if (
        observation.get["keys"] > BROADCAST_KEYS
        or observation.get["bytes"] > BROADCAST_KEY_BYTES
    ):
        return target, target.limit(0)
    changed_keys = F.broadcast(changed_keys)
    return (
        join_null_safe(target, changed_keys, keys, "left_semi"),
        join_null_safe(target, changed_keys, keys, "left_anti"),
    )
