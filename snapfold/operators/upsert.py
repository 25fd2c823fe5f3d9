"""Upsert changes into a target table that has one row per key.

The target is usually far larger than the changes, so shuffling it dominates the cost:

    few changes      the changed keys are broadcast, and unaffected rows skip the shuffle
    bucketed table   only the changes are shuffled, to match the target's bucketing
    otherwise        both sides are shuffled once

In every case, partial aggregation reduces a hot key to one row per task before the shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapfold.operators.joins import split_by_changed_keys
from snapfold.operators.latest import latest_per_key, newest


def upsert(
    target: DataFrame,
    changes: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    *,
    usable: str | None = None,
    summed: Sequence[str] = (),
    buckets: int | None = None,
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Return one row per key in either table, with the columns of ``target`` and a ``row_action``.

    The latest row by ``order`` is kept in full. Ties keep the target row, and order columns missing
    from the target are treated as null. The action is ``inserted`` or ``replaced`` if a change is
    applied, ``stale`` if no change is newer than the target row, and ``carried`` if the key has no
    changes.

    Args:
        usable: A boolean column of ``changes`` marking the rows eligible to be applied. A new key
            with no eligible rows gets null values and a null action.
        summed: Columns of ``changes`` to sum per key, including over ineligible rows.
        buckets: The number of buckets, if ``target`` is bucketed by its keys.
        keys_from: The changes before any join, so that Spark can still estimate their size.
    """
    value_cols = [name for name in target.columns if name not in keys]
    is_usable = F.col(usable).eqNullSafe(True) if usable else F.lit(True)
    changes = changes.withColumn("_usable", is_usable)
    if buckets:
        changes = latest_per_key(changes, keys, ["_usable", *order], summed)
        changes = changes.repartition(buckets, *keys)
        # Spark skips this repartitioning when the files are already bucketed that way.
        affected = target.repartition(buckets, *keys)
        unaffected = target.limit(0)
    else:
        key_source = changes if keys_from is None else keys_from
        affected, unaffected = split_by_changed_keys(target, key_source, keys)

    is_target = F.col("_stored")
    latest_row = newest(
        [*value_cols, "_stored"], [*order, "_stored"], is_target | F.col("_usable")
    )
    merged = (
        changes.unionByName(affected, allowMissingColumns=True)
        .withColumn("_stored", F.col("_usable").isNull())
        .groupBy(*keys)
        .agg(
            latest_row.alias("_winner"),
            F.bool_or(is_target).alias("_known"),
            F.bool_or("_usable").alias("_contested"),
            *(F.sum(name).alias(name) for name in summed),
        )
    )
    change_applied = ~F.col("_winner._stored")
    key_exists = F.col("_known")
    action = (
        F.when(change_applied & key_exists, "replaced")
        .when(change_applied, "inserted")
        .when(F.col("_contested"), "stale")
        .when(key_exists, "carried")
    )
    return (
        merged.select(*keys, "_winner.*", action.alias("row_action"), *summed)
        .unionByName(
            unaffected.withColumn("row_action", F.lit("carried")),
            allowMissingColumns=True,
        )
        .select(*target.columns, "row_action", *summed)
    )
