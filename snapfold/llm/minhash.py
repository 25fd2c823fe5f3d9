"""MinHash signatures, LSH band keys and exact Jaccard similarity over character shingles."""

import random
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapfold.functions.barriers import evaluate_once

_CHAR_BYTES = 4
_RANK_BITS = 24
_PARITY_WORDS = 16


@dataclass(frozen=True)
class MinHash:
    """MinHash LSH with ``bands`` bands of ``band_rows`` minimum hash values each.

    Two lines of similarity ``s`` share a band with probability ``1 - (1 - s**band_rows)**bands``.
    With the defaults, that is 0.985 at similarity 0.8 and 0.9998 at 0.9.
    """

    shingle_chars: int = 8
    bands: int = 8
    band_rows: int = 4

    def band_keys(self, lines: DataFrame) -> DataFrame:
        """Return the row count (``copies``) and LSH band ``keys`` of each ``node``'s ``line``.

        Uses one-permutation hashing (Li, Owen and Zhang, 2012): each shingle is hashed once to a
        bin and a rank, and each bin keeps its minimum rank. An empty bin is densified from the
        first non-empty bin in a per-bin random order (Shrivastava, 2017). This keeps the bands of
        a short line, whose bins are mostly empty, from all repeating the same few values.
        """
        bin_cols = [
            f"bin_{bin_index}" for bin_index in range(self.bands * self.band_rows)
        ]
        min_ranks = (
            F.expr(f"min(rank) FILTER (WHERE bin = {bin_index})").alias(name)
            for bin_index, name in enumerate(bin_cols)
        )
        copies = F.count_if("first").alias("copies")
        signatures = (
            self._ranked_shingles(lines).groupBy("node").agg(copies, *min_ranks)
        )

        def densify_bin(bin_index: int) -> Column:
            fallback_cols = bin_cols[:bin_index] + bin_cols[bin_index + 1 :]
            random.Random(bin_index).shuffle(fallback_cols)
            return F.coalesce(bin_cols[bin_index], *fallback_cols)

        def hash_band(band: int) -> Column:
            return F.xxhash64(
                F.lit(band), *map(densify_bin, range(band, len(bin_cols), self.bands))
            )

        # Inlining the keys into the aggregation generates a method too large for the JVM to compile.
        keys = evaluate_once(F.array(*map(hash_band, range(self.bands))))
        return signatures.select("node", "copies", keys.alias("keys"))

    def shingle_set(self, line: Column) -> Column:
        """Return the distinct 64-bit hashes of a line's shingles."""

        def hash_shingles(chars: Column) -> Column:
            return F.transform(
                self._offsets(chars), lambda offset: self._hash_at(chars, offset)
            )

        # Bind the bytes to a lambda argument: unlike a binary column, it isn't copied on each read.
        return F.array_distinct(
            F.transform(F.array(_code_points(line)), hash_shingles)[0]
        )

    def _ranked_shingles(self, lines: DataFrame) -> DataFrame:
        """Return each shingle's ``bin`` and ``rank``, flagging the ``first`` shingle per line."""
        num_bins = self.bands * self.band_rows
        shingles = (
            lines.withColumn("chars", _code_points(F.col("line")))
            .withColumn("at", F.explode(self._offsets(F.col("chars"))))
            .withColumn("hash", self._hash_at(F.col("chars"), F.col("at")))
        )
        rank = F.col("hash").bitwiseAND((1 << _RANK_BITS) - 1)
        is_first = F.col("at") == 1
        bin_index = F.shiftrightunsigned("hash", _RANK_BITS) % num_bins
        return shingles.select("node", is_first, bin_index, rank).toDF(
            "node", "first", "bin", "rank"
        )

    def _offsets(self, chars: Column) -> Column:
        """Return shingle byte offsets. A line shorter than the shingle size yields one shingle."""
        last_offset = F.greatest(
            F.length(chars) - self.shingle_chars * _CHAR_BYTES + 1, F.lit(1)
        )
        return F.sequence(F.lit(1), last_offset, F.lit(_CHAR_BYTES))

    def _hash_at(self, chars: Column, offset: Column) -> Column:
        return F.xxhash64(F.substring(chars, offset, self.shingle_chars * _CHAR_BYTES))


def meets_jaccard_threshold(left: Column, right: Column, threshold: float) -> Column:
    """Check whether two shingle sets have a Jaccard similarity of at least ``threshold``."""
    symmetric_diff_size = (
        2 * F.size(F.array_except(left, right)) + F.size(right) - F.size(left)
    )
    return symmetric_diff_size <= _max_symmetric_difference(
        F.size(left) + F.size(right), threshold
    )


def compute_parity_sketches(shingle_sets: DataFrame) -> DataFrame:
    """Build a 1,024-bit ``parity`` sketch per ``node``, with the shingle count appended."""
    bits = shingle_sets.select(
        "node", F.explode_outer("shingles").alias("hash")
    ).selectExpr(
        "node",
        "shiftleft(1L, int(hash & 63)) AS bit",
        f"(hash >>> 6) % {_PARITY_WORDS} AS word",
    )
    words = (
        F.expr(f"bit_xor(bit) FILTER (WHERE word = {i})") for i in range(_PARITY_WORDS)
    )
    parity = F.array(*map(F.zeroifnull, words), F.count("*"))
    return bits.groupBy("node").agg(parity.alias("parity"))


def passes_parity_filter(left: Column, right: Column, threshold: float) -> Column:
    """Prefilter a pair by its parity sketches, rejecting only pairs below the Jaccard threshold.

    The sketches' Hamming distance and the difference in set sizes are both lower bounds on the
    size of the symmetric difference.
    """
    sizes = left[_PARITY_WORDS], right[_PARITY_WORDS]
    max_diff = _max_symmetric_difference(sizes[0] + sizes[1], threshold)
    hamming_distance = sum(
        F.bit_count(left[i].bitwiseXOR(right[i])) for i in range(_PARITY_WORDS)
    )
    return (F.abs(sizes[0] - sizes[1]) <= max_diff) & (hamming_distance <= max_diff)


def _max_symmetric_difference(total_size: Column, threshold: float) -> Column:
    """Return the largest symmetric difference that meets the threshold for a combined set size."""
    return total_size * ((1 - threshold) / (1 + threshold)) + 1e-6


def _code_points(line: Column) -> Column:
    """Encode text as fixed-width UTF-32 so shingles can be sliced by offset without scanning."""
    return F.encode(line, "UTF-32")
