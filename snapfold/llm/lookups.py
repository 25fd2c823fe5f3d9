"""Skew-aware joins to lookup tables of any size, even when one key holds a third of the rows.

If the lookup table is too large to broadcast, hot keys are salted: their rows are spread over a
number of tasks proportional to their size in bytes, and the matching lookup rows are replicated to
each. The salt comes from the input partition id, so identical rows are also spread out and a
retried task assigns the same salts.
"""

from collections.abc import Sequence
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapfold.operators.joins import is_broadcastable
from snapfold.sources.workspace import materialize

# Estimated shuffle size of a row without text, and the target bytes per task for a single key.
ROW_BYTES = 64
TASK_BYTES = 64 << 20

# The hottest keys are broadcast as (hash, salt count). Any other holds under 1/262,144 of the load.
MAX_HOT_KEYS = 1 << 18

_SAMPLES_PER_TASK = 64

JoinType = Literal["inner", "left", "left_semi", "left_anti"]


class SkewHint(NamedTuple):
    """A DataFrame containing the join keys, and the estimated bytes each of its rows represents.

    Used only to detect hot keys, so an inaccurate hint affects performance but never correctness.
    """

    rows: DataFrame
    size: Column | int = ROW_BYTES


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: JoinType = "inner",
    load: SkewHint | None = None,
) -> DataFrame:
    """Return the equivalent of ``rows.join(lookup, keys, how)``, salting hot keys if needed.

    ``lookup`` should be materialized and have few rows per key. If it is small, it is broadcast.
    Otherwise, detecting hot keys takes an extra scan of ``rows``, unless ``load`` provides a
    cheaper source.
    """
    if is_broadcastable(lookup):
        return rows.join(F.broadcast(lookup), list(keys), how)

    # Cast keys to the same types, since equal numbers of different widths hash differently.
    dtypes = dict(rows.dtypes)
    key_hash = F.xxhash64(*(F.col(name).try_cast(dtypes[name]) for name in keys))
    hot_keys = _find_hot_keys(load or SkewHint(rows), key_hash)
    if hot_keys.isEmpty():
        return rows.join(lookup, list(keys), how)

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        joined = df.join(F.broadcast(hot_keys), key_hash == F.col("_hot_key"), "left")
        return joined.withColumn("_salt", salt).drop(*hot_keys.columns)

    n_salts = F.coalesce("_salts", F.lit(1))
    salted_rows = add_salt(rows, F.spark_partition_id() % n_salts)
    replicated_lookup = add_salt(lookup, F.explode(F.sequence(F.lit(0), n_salts - 1)))
    return salted_rows.join(replicated_lookup, [*keys, "_salt"], how).drop("_salt")


def _find_hot_keys(load: SkewHint, key: Column) -> DataFrame:
    """Return each ``_hot_key`` and the number of ``_salts`` it needs.

    Row sizes are stochastically rounded to whole megabytes, so few rows reach the shuffle.
    """
    n_samples = F.floor(F.lit(load.size) * (_SAMPLES_PER_TASK / TASK_BYTES) + F.rand(0))
    hot_keys = (
        load.rows.select(key.alias("_hot_key"), n_samples.alias("draws"))
        .filter(F.col("draws") > 0)
        .groupBy("_hot_key")
        .agg(F.ceil(F.sum("draws") / _SAMPLES_PER_TASK).cast("int").alias("_salts"))
        .filter(F.col("_salts") > 1)
    )
    return materialize(
        hot_keys.orderBy(F.desc("_salts")).limit(MAX_HOT_KEYS), "hot-keys"
    )
