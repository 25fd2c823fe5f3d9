"""Mix sources to target proportions by Poisson resampling their documents."""

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapfold.llm.lookups import SkewHint, join_lookup
from snapfold.llm.rows import quoted_col, pack_row, text_or_empty
from snapfold.operators.ordering import file_row_index
from snapfold.sources.workspace import materialize

MIX_COLUMNS = ("rate", "copies", "copy", "shuffle_key")

# Documents with more copies than this are replicated across multiple tasks.
_COPIES_PER_TASK = 1024

# The Poisson tail mass beyond this many standard deviations is below a 53-bit sample's resolution.
_MAX_STD_DEVIATIONS = 9


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    *,
    smoothing: float = 0.5,
    epochs: float = 1.0,
    seed: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """Upsample or downsample each source to its target proportion and shuffle the result.

    ``weights`` gives each source's relative share of the output; unlisted sources are dropped. By
    default, a source's weight is its size raised to the power ``smoothing``, which upweights small
    sources. The expected output size is ``epochs`` times the input size. A document's size is its
    UTF-8 byte length plus one separator byte, so null and empty texts also count.

    The result contains the input columns, the source's sampling ``rate``, the document's number of
    ``copies``, a 1-based ``copy`` index, and the ``shuffle_key`` used to sort the rows. Counts and
    order derive from hashes of the seed, id and text, so they don't depend on partitioning or
    retries.

    Null sources and ids are treated as regular values, and long texts are not truncated. Rows with
    the same id and text get the same random value and tie in the sort order. Input columns with the
    same names as the appended columns are replaced. Empty input produces empty output.
    """
    if not all(0 <= value < math.inf for value in (epochs, *(weights or {}).values())):
        raise ValueError("Weights and epochs must be finite and not negative.")
    packed_df = docs.select(
        pack_row(docs, *MIX_COLUMNS),
        # Wrap the source in a struct to make the join key null-safe.
        F.struct(quoted_col(source_col).alias("name")).alias("source"),
        (F.octet_length(text_or_empty(text_col)).cast("long") + 1).alias("size"),
        F.xxhash64(F.lit(seed), quoted_col(id_col), quoted_col(text_col)).alias("draw"),
        file_row_index(docs, otherwise=F.spark_partition_id()).alias("origin"),
    )
    rates, max_rate = _compute_sampling_rates(packed_df, weights, smoothing, epochs)
    uniform = F.shiftrightunsigned("draw", 11) / float(1 << 53)
    sampled_df = join_lookup(
        packed_df.drop("size"), rates, ["source"], load=SkewHint(rates, F.col("size"))
    )
    sampled_df = sampled_df.withColumn(
        "copies", poisson_quantile(F.col("rate"), uniform)
    )

    chunk_starts = F.sequence(F.lit(1), "copies", F.lit(_COPIES_PER_TASK))
    chunks = sampled_df.withColumn(
        "first", F.explode(F.when(F.col("copies") > 0, chunk_starts))
    )
    if max_rate > _COPIES_PER_TASK:
        num_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        chunks = chunks.repartition(num_partitions, "draw", "first", "origin")
    chunk_end = F.least("copies", F.col("first") + _COPIES_PER_TASK - 1)
    return (
        chunks.withColumn("copy", F.explode(F.sequence("first", chunk_end)))
        .withColumn("shuffle_key", F.xxhash64("draw", "copy"))
        .orderBy("shuffle_key", "origin")
        .select("row.*", *MIX_COLUMNS)
    )


def poisson_quantile(mean: Column, probability: Column) -> Column:
    """Return the smallest count whose Poisson CDF exceeds ``probability``.

    Probability masses are computed by recurrence over the counts near the mean and then normalised.
    For large means, this avoids both underflow and iterating all the way from zero.
    """
    half_width = _MAX_STD_DEVIATIONS * (F.sqrt(mean) + 1)
    min_count = F.greatest(F.floor(mean - half_width), F.lit(0))
    counts = F.sequence(min_count + 1, F.ceil(mean + half_width))

    def accumulate_until(limit: Column) -> Column:
        """Sum masses from the minimum count upward until the total exceeds ``limit``."""

        def add_mass(acc: Column, count: Column) -> Column:
            mass = acc["mass"] * mean / count
            next_acc = _poisson_accumulator(
                count, mass, acc["total"] + mass, acc["limit"]
            )
            return F.when(acc["total"] > acc["limit"], acc).otherwise(next_acc)

        return F.aggregate(
            counts,
            _poisson_accumulator(min_count, F.lit(1.0), F.lit(1.0), limit),
            add_mass,
        )

    return accumulate_until(probability * accumulate_until(F.lit(math.inf))["total"])[
        "count"
    ]


def _poisson_accumulator(
    count: Column, mass: Column, total: Column, limit: Column
) -> Column:
    fields = {"count": count, "mass": mass, "total": total, "limit": limit}
    return F.struct(*(value.alias(name) for name, value in fields.items()))


def _compute_sampling_rates(
    df: DataFrame,
    weights: Mapping[str | None, float] | None,
    smoothing: float,
    epochs: float,
) -> tuple[DataFrame, float]:
    """Return each source's ``size`` and ``rate`` (mean copies per document), and the max rate."""
    weight = (
        F.pow("size", smoothing) if weights is None else _configured_weight(weights)
    )
    sources = df.groupBy("source").agg(F.sum("size").alias("size"))
    sources = materialize(sources.withColumn("weight", weight), "source-sizes")
    raw_rate = F.col("weight") / F.col("size")
    total_size, total_weight, max_raw_rate = sources.agg(
        F.sum("size"), F.sum("weight"), F.max(raw_rate)
    ).first()
    scale = epochs * total_size / total_weight if total_weight else 0.0
    return (
        sources.select("source", "size", (raw_rate * scale).alias("rate")),
        (max_raw_rate or 0.0) * scale,
    )


def _configured_weight(weights: Mapping[str | None, float]) -> Column:
    named_weights = {
        source: float(weight)
        for source, weight in weights.items()
        if source is not None
    }
    source_names = F.lit(list(named_weights)).cast("array<string>")
    weight_map = F.map_from_arrays(
        source_names, F.lit(list(named_weights.values())).cast("array<double>")
    )
    source_name = F.col("source.name")
    weight = F.coalesce(
        F.try_element_at(weight_map, source_name.cast("string")), F.lit(0.0)
    )
    return F.when(source_name.isNull(), float(weights.get(None, 0))).otherwise(weight)
