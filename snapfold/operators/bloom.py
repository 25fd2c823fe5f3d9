"""A distributed Bloom filter, stored as a table so that it can scale beyond one machine.

The filter is split into blocks of eight 64-bit words, one row per block. A key hashes to one block
and sets one bit in each of its words (Putze, Sanders and Singler, 2007). Building is an aggregation
and probing is a join on the block index.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapfold.operators.joins import enrich_with_match_flag

_WORD_COLUMNS = [f"word_{i}" for i in range(8)]


def build_filter(df: DataFrame, key: str, bits_per_key: int = 12) -> DataFrame:
    """Build a Bloom filter on ``key``. Twelve bits per key give about 0.5% false positives."""
    num_blocks = max(
        1, math.ceil(df.count() * bits_per_key / (64 * len(_WORD_COLUMNS)))
    )
    return (
        df.groupBy(_block_index(key, num_blocks).alias("block"))
        .agg(*(F.bit_or(_bit_mask(key, word)).alias(word) for word in _WORD_COLUMNS))
        .withColumn("block_count", F.lit(num_blocks).cast("long"))
    )


def probe_filter(df: DataFrame, bloom: DataFrame, key: str, flag: str) -> DataFrame:
    """Add a ``flag`` column that is false only for keys that are definitely not in the filter."""
    metadata = bloom.select("block_count").first()
    probes = df.withColumn(
        "block", _block_index(key, metadata.block_count if metadata else 1)
    )
    might_contain = F.col(flag)
    for word in _WORD_COLUMNS:
        might_contain &= F.col(word).bitwiseAND(_bit_mask(key, word)) != 0
    return enrich_with_match_flag(probes, bloom, ["block"], flag).select(
        *df.columns, might_contain.alias(flag)
    )


def _block_index(key: str, num_blocks: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(num_blocks))


def _bit_mask(key: str, word: str) -> Column:
    position = F.pmod(F.xxhash64(F.lit(word), key), F.lit(64)).cast("int")
    return F.call_function("shiftleft", F.lit(1).cast("long"), position)
