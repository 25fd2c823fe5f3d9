"""Join a corpus to findings for a subset of its rows without shuffling the whole corpus.

When the findings are too large to broadcast, the corpus is prefiltered with a blocked Bloom filter
in which each key sets three bits of one 64-bit word. Rows rejected by the filter have no match and
skip the shuffle. The remaining rows go through a shuffle join, so the result is exact.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapfold.llm.lookups import JoinType, SkewHint, join_lookup
from snapfold.operators.joins import is_broadcastable

# Maximum Bloom filter size in words (one row of two longs each), regardless of the findings' size.
MAX_WORDS = 1 << 22

# The false positive rate is about 1% at the target load and about one in six at the maximum.
_KEYS_PER_WORD = 4
_MAX_KEYS_PER_WORD = 16


def join_findings(
    rows: DataFrame,
    findings: DataFrame,
    key: str,
    how: JoinType = "inner",
    load: SkewHint | None = None,
) -> DataFrame:
    """Return the equivalent of ``rows.join(findings, key, how)`` for materialized ``findings``.

    Small findings are broadcast. Larger ones use a Bloom filter unless they would saturate it. A
    left or anti join through the filter scans ``rows`` twice. Pass a skew hint as ``load`` if many
    rows may share a key, so that hot keys are salted.
    """
    if is_broadcastable(findings):
        return rows.join(F.broadcast(findings), key, how)

    def shuffle_join(df: DataFrame) -> DataFrame:
        if load is None:
            return df.join(findings, key, how)
        return join_lookup(df, findings, [key], how, load)

    count = findings.count()
    if count > MAX_WORDS * _MAX_KEYS_PER_WORD:
        return shuffle_join(rows)
    candidates, unmatched = _split_by_bloom_filter(
        rows, findings, key, min(count // _KEYS_PER_WORD + 1, MAX_WORDS)
    )
    if how in ("left", "left_anti"):
        return shuffle_join(candidates).unionByName(unmatched, allowMissingColumns=True)
    return shuffle_join(candidates)


def _split_by_bloom_filter(
    rows: DataFrame, findings: DataFrame, key: str, words: int
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into possible matches and definite non-matches against ``findings``."""
    key_hash = F.xxhash64(key)
    one = F.lit(1).cast("long")
    word_idx = F.pmod(key_hash, F.lit(words)).alias("_word")
    positions = (
        F.shiftright(key_hash, shift).bitwiseAND(63).cast("int")
        for shift in (40, 46, 52)
    )
    first, second, third = (F.call_function("shiftleft", one, pos) for pos in positions)
    mask = first.bitwiseOR(second).bitwiseOR(third)

    bloom = findings.groupBy(word_idx).agg(F.bit_or(mask).alias("_seen"))
    probed = rows.select("*", word_idx).join(F.broadcast(bloom), "_word", "left")
    may_match = F.col("_seen").bitwiseAND(mask).eqNullSafe(mask)
    return probed.filter(may_match).drop(*bloom.columns), probed.filter(
        ~may_match
    ).drop(*bloom.columns)
