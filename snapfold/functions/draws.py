"""Deterministic, hash-based random values.

Unlike ``rand(seed)``, each result depends only on the values in its seed column, so it is stable
across repartitioning and task retries.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def random_int(seed: Column, salt: str, low: int, high: int) -> Column:
    """Sample an integer from ``low`` to ``high`` inclusive, independently for each salt."""
    return F.pmod(F.xxhash64(F.lit(salt), seed), F.lit(high - low + 1)) + low


def random_choice(seed: Column, salt: str, choices: Sequence) -> Column:
    """Sample uniformly from the literal values in ``choices``."""
    index = random_int(seed, salt, 0, len(choices) - 1)
    return F.get(F.lit(list(choices)), index.cast("int"))
