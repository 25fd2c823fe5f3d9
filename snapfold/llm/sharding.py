"""Assign documents to size-bounded shards using extendible hashing (Fagin et al., 1979).

A bucket holds the keys whose hash starts with its prefix. The bucket id is that prefix with a
leading 1 bit, so the root bucket is 1 and bucket ``n`` splits into ``2n`` and ``2n + 1``.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapfold.llm.lookups import ROW_BYTES, SkewHint, join_lookup
from snapfold.llm.rows import quoted_col, pack_row, text_or_empty
from snapfold.sources.workspace import ScratchSpace, materialize

SHARD_BYTES = 64 << 20
SHARD_COLUMNS = ("shard_id", "shard_depth", "shard_bytes")

_HASH_BITS = 62
_BITS_PER_PASS = 8


def assign_shards(
    docs: DataFrame,
    max_bytes: int = SHARD_BYTES,
    *,
    keys: Sequence[str | Column] = ("doc_id",),
    text_col: str = "text",
) -> DataFrame:
    """Append each row's ``shard_id``, plus the shard's prefix length and UTF-8 text size in bytes.

    Only buckets over ``max_bytes`` are split, so other shards keep their ids and rows as the corpus
    grows. The texts are not shuffled unless the directory is too large to broadcast.

    Rows with equal keys, including null keys, share a shard if they fit in one. Otherwise they are
    rehashed on a unique row id and distributed across overflow shards, which have negative ids. A
    single text over the limit is kept intact in its own shard. Null text counts as zero bytes.
    Input columns with the same names as the appended columns are replaced. Empty input produces
    empty output.
    """
    if max_bytes < 1:
        raise ValueError("A shard must be allowed at least one byte.")
    packed_df = docs.select(
        pack_row(docs, *SHARD_COLUMNS),
        _hash(
            *(quoted_col(key) if isinstance(key, str) else key for key in keys)
        ).alias("hash"),
        F.octet_length(text_or_empty(text_col)).cast("long").alias("bytes"),
    )
    directory, depth = _build_directory(packed_df, max_bytes)
    sharded_df = _join_shard_directory(packed_df, directory, depth)

    is_overflow = (F.col("shard_bytes") > max_bytes) & (F.col("shard_rows") > 1)
    if not directory.filter(is_overflow).isEmpty():
        row_id_hash = _hash(F.monotonically_increasing_id()).alias("hash")
        overflow_df = materialize(
            sharded_df.filter(is_overflow).select("row", row_id_hash, "bytes"),
            "overflow",
        )
        resharded_df = _join_shard_directory(
            overflow_df, *_build_directory(overflow_df, max_bytes)
        )
        resharded_df = resharded_df.withColumn("shard_id", -F.col("shard_id"))
        sharded_df = sharded_df.filter(~is_overflow).unionByName(resharded_df)
    return sharded_df.select("row.*", *SHARD_COLUMNS)


def repartition_by_shard(sharded_df: DataFrame) -> DataFrame:
    """Repartition and sort so that each shard's rows are contiguous within one partition."""
    return sharded_df.repartition("shard_id").sortWithinPartitions("shard_id")


def write_shards(sharded_df: DataFrame, folder: str) -> None:
    """Write one Parquet file per shard to a new folder, partitioned as ``shard_id=N``."""
    repartition_by_shard(sharded_df).write.partitionBy("shard_id").parquet(folder)


def _build_directory(df: DataFrame, max_bytes: int) -> tuple[DataFrame, int]:
    """Return the directory mapping each ``slot`` to its buckets, and the slot prefix length.

    There are a few slots per shard. A bucket with a longer prefix is listed under the slot matching
    its leading bits, so two large texts with similar hashes don't repeatedly double the directory.
    """
    with ScratchSpace(df.sparkSession, "sharding") as scratch:
        sizes, row_count = scratch.counted(df.select("hash", "bytes"))
        total_bytes = sizes.agg(F.sum("bytes")).first()[0] or 0
        depth = min(total_bytes // max_bytes, row_count).bit_length() + 1

        suffix_bits = F.greatest(depth - F.col("shard_depth"), F.lit(0))
        prefix = _shift_right(
            "shard_id", F.greatest(F.col("shard_depth") - depth, F.lit(0))
        )
        start, stop = (
            F.call_function("shiftleft", bound, suffix_bits)
            for bound in (prefix, prefix + 1)
        )
        buckets = _find_leaf_buckets(sizes, max_bytes, depth, scratch)
        slots = buckets.withColumn("slot", F.explode(F.sequence(start, stop - 1)))
        return materialize(slots, "shard-directory"), depth


def _find_leaf_buckets(
    sizes: DataFrame, max_bytes: int, depth: int, scratch: ScratchSpace
) -> DataFrame:
    """Return the unsplit buckets that are either the root or children of a split bucket.

    Each pass sizes several levels. Later passes process only the rows of still-oversized buckets.
    """
    pass_results, depths = [], range(depth + 1)
    while True:
        pass_results.append(
            scratch.table(_compute_bucket_sizes(sizes, depths, max_bytes))
        )
        oversized_df = pass_results[-1].filter(
            F.col("splits") & (F.col("shard_depth") == depths[-1])
        )
        if oversized_df.isEmpty():
            break
        bucketed_df = sizes.withColumn("shard_id", _bucket(F.lit(depths[-1])))
        remaining_df = join_lookup(bucketed_df, oversized_df, ["shard_id"], "left_semi")
        sizes = scratch.table(remaining_df.drop("shard_id"))
        depths = range(depths.stop, min(depths.stop + _BITS_PER_PASS, _HASH_BITS + 1))

    buckets = reduce(DataFrame.unionByName, pass_results)
    child_ids = F.explode(F.array(F.col("shard_id") * 2, F.col("shard_id") * 2 + 1))
    reachable_ids = (
        buckets.filter("splits")
        .select(child_ids)
        .union(sizes.sparkSession.range(1, 2, 1, 1))
    )
    leaves = buckets.filter(~F.col("splits")).join(
        reachable_ids.toDF("shard_id"), "shard_id", "left_semi"
    )
    return leaves.drop("splits")


def _compute_bucket_sizes(sizes: DataFrame, depths: range, max_bytes: int) -> DataFrame:
    """Compute each bucket's byte size, row count and ``splits`` flag at the given depths."""
    deepest_buckets = sizes.groupBy(_bucket(F.lit(depths[-1]))).agg(
        F.sum("bytes").alias("bytes"),
        F.count("*").alias("rows"),
        F.min("hash").alias("hash"),
        F.max("hash").alias("last_hash"),
    )
    should_split = (F.sum("bytes") > max_bytes) & (F.min("hash") < F.max("last_hash"))
    return (
        deepest_buckets.withColumn("shard_depth", F.explode(F.lit(list(depths))))
        .groupBy(_bucket(F.col("shard_depth")).alias("shard_id"), "shard_depth")
        .agg(
            F.sum("bytes").alias("shard_bytes"),
            F.sum("rows").alias("shard_rows"),
            should_split.alias("splits"),
        )
    )


def _join_shard_directory(df: DataFrame, directory: DataFrame, depth: int) -> DataFrame:
    num_slots = F.pow(2, F.greatest(depth - F.col("shard_depth"), F.lit(0)))
    skew_hint = SkewHint(
        directory, (F.col("shard_bytes") + F.col("shard_rows") * ROW_BYTES) / num_slots
    )
    keyed_df = df.withColumn("slot", _bucket(F.lit(depth)))
    in_bucket = _bucket(F.col("shard_depth")) == F.col("shard_id")
    return join_lookup(keyed_df, directory, ["slot"], load=skew_hint).filter(in_bucket)


def _hash(*keys: Column) -> Column:
    """Hash the key columns and prepend a sentinel 1 bit."""
    bits = F.shiftrightunsigned(F.xxhash64(*keys), 64 - _HASH_BITS)
    return bits.bitwiseOR(1 << _HASH_BITS)


def _bucket(depth: Column) -> Column:
    return _shift_right("hash", _HASH_BITS - depth)


def _shift_right(column: str, bits: Column) -> Column:
    return F.call_function("shiftright", F.col(column), bits)
