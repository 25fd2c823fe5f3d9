"""Deterministic sampling without replacement."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from snapfold.functions.barriers import evaluate_once
from snapfold.functions.draws import random_int
from snapfold.operators.running import with_row_number

_PERMUTATION_ROUNDS = 16


def sample_distinct(
    df: DataFrame, group: str, key: str, size: int, seed: int
) -> DataFrame:
    """Sample ``size`` distinct non-null keys from each group, or all of them if it has fewer.

    The keys with the smallest seeded hashes are selected, so a key's probability is independent of
    its row count. Spark applies the rank limit in every task before the shuffle for sizes up to
    ``spark.sql.optimizer.windowGroupLimitThreshold``; for larger ones, groups are ranked in slices.
    ``population`` is the number of distinct non-null keys in the group.
    """
    candidates = df.filter(F.col(key).isNotNull()).select(group, key).distinct()
    hashed = candidates.withColumn("_draw", F.xxhash64(F.lit(seed), group, key))
    if size <= int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        window = Window.partitionBy(group).orderBy("_draw", key)
        ranked = hashed.withColumn("_lot", F.row_number().over(window))
    else:
        ranked = with_row_number(hashed, [group], ["_draw"], "_lot")
    sampled = ranked.filter(F.col("_lot") <= size)
    populations = candidates.groupBy(group).agg(F.count("*").alias("population"))
    return sampled.join(populations, group).drop("_draw", "_lot")


def permute(df: DataFrame, column: str, size: int, seed: Column) -> DataFrame:
    """Apply a seeded permutation to a column of integers in ``[0, size)``.

    Permuting 0 to k - 1 samples exactly k distinct values without a sort or a Spark shuffle. This
    uses the swap-or-not algorithm (Hoang, Morris and Rogaway, 2012): each round pairs up the values
    and uses a seeded hash to decide whether to swap each pair.
    """
    value, partner = F.col(column), F.col("_partner")
    df = df.withColumn("_seed", seed)
    for round_no in range(_PERMUTATION_ROUNDS):
        pivot = random_int(F.col("_seed"), f"pivot {round_no}", 0, size - 1)
        should_swap = (
            F.xxhash64("_seed", F.lit(round_no), F.greatest(value, partner)) < 0
        )
        df = df.withColumn("_partner", F.pmod(pivot - value, F.lit(size)))
        df = df.withColumn(column, F.when(should_swap, partner).otherwise(value))
    # Block predicate pushdown: the filter expression would quadruple in size with each round.
    return df.withColumn(column, evaluate_once(value)).drop("_seed", "_partner")
