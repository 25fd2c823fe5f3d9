"""Deduplicate by keeping the latest row for each key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def newest(
    columns: Sequence[str], order: Sequence[str], where: Column | None = None
) -> Column:
    """Build an aggregate that returns a struct of ``columns`` from the latest row by ``order``.

    Nulls sort first. If ``where`` is given, only matching rows are considered, and the result is
    null if the group has none.
    """
    sort_key = F.struct(*order)
    return F.max_by(
        F.struct(*columns), sort_key if where is None else F.when(where, sort_key)
    )


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], summed: Sequence[str] = ()
) -> DataFrame:
    """Return the latest row by ``order`` for each key, including null keys.

    The ``summed`` columns are instead summed over all rows of the key. Partial aggregation runs
    before the shuffle, so each task shuffles one row per key regardless of skew.
    """
    value_cols = [name for name in df.columns if name not in (*keys, *summed)]
    latest = df.groupBy(*keys).agg(
        newest(value_cols, order).alias("_winner"),
        *(F.sum(name).alias(name) for name in summed)
    )
    return latest.select(*keys, "_winner.*", *summed).select(*df.columns)
