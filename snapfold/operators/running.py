"""Skew-tolerant window aggregates.

A regular window sorts all rows of a key in one task, which stalls when one key holds a third of the
data. ``with_running_aggregates`` splits hot keys into slices of consecutive rows, applies the
window within each slice, and merges in the partial aggregates of the key's other slices. The result
is exact: sampling determines only the slice boundaries.
"""

import operator
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from snapfold.functions.barriers import evaluate_once
from snapfold.operators.joins import (
    broadcast_if_small,
    estimated_bytes,
    is_broadcastable,
    join_salted,
)
from snapfold.sources.workspace import ScratchSpace, materialize

# A key is hot if it fills at least two slices, regardless of table size. Slices average SLICE_ROWS
# rows, or more if the key would otherwise need more than MAX_SLICES slices.
# Tables smaller than MIN_SLICES slices are not worth splitting.
SLICE_ROWS = 50_000
MIN_SLICES = 8
MAX_SLICES = 131_072
SAMPLES_PER_SLICE = 100

# Slice identifier. The struct makes joins null-safe; the range index speeds up the sort.
_SLICE_COLUMNS = ["_range", "_slice"]


@dataclass(frozen=True)
class MergeableAggregate:
    """An aggregate whose partial results can be merged across slices.

    ``combine`` merges the result from the key's other slices with that from the row's own slice.
    """

    value: Column
    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]
    whole_key: bool = False
    if_empty: int | None = None

    def over(self, value: Column, window: WindowSpec) -> Column:
        """Aggregate ``value`` over the preceding rows, or the whole partition if ``whole_key``."""
        frame_end = Window.unboundedFollowing if self.whole_key else -1
        frame = window.rowsBetween(Window.unboundedPreceding, frame_end)
        return F.coalesce(self.aggregate(value).over(frame), F.lit(self.if_empty))


def sum_before(value: Column) -> MergeableAggregate:
    """Build a sum over the key's preceding rows; 0 for the first row."""
    return MergeableAggregate(value, F.sum, operator.add, if_empty=0)


def max_before(value: Column) -> MergeableAggregate:
    """Build a maximum over the key's preceding rows; null for the first row.

    For a struct that starts with the ordering columns, this is equivalent to ``lag``.
    """
    return MergeableAggregate(value, F.max, F.greatest)


def min_before(value: Column) -> MergeableAggregate:
    """Build a minimum over the key's preceding rows; null for the first row."""
    return MergeableAggregate(value, F.min, F.least)


def key_sum(value: Column) -> MergeableAggregate:
    """Build a sum over all rows of the key."""
    return MergeableAggregate(value, F.sum, F.coalesce, whole_key=True)


def key_min(value: Column) -> MergeableAggregate:
    """Build a minimum over all rows of the key."""
    return MergeableAggregate(value, F.min, F.coalesce, whole_key=True)


def key_max(value: Column) -> MergeableAggregate:
    """Build a maximum over all rows of the key."""
    return MergeableAggregate(value, F.max, F.coalesce, whole_key=True)


def with_running_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    aggregates: Mapping[str, MergeableAggregate],
    *,
    descending: bool = False,
    measured_on: DataFrame | None = None,
) -> DataFrame:
    """Add one column per window aggregate, partitioned by ``keys`` and sorted by ``order``.

    The last ``order`` column must be numeric, non-null and unique within a key, so deduplicate
    first. Hot key detection counts and samples the input. To avoid recomputing an expensive step
    such as that deduplication, pass the step's input as ``measured_on``.
    """
    direction = F.desc if descending else F.asc
    window = Window.partitionBy(*keys).orderBy(*map(direction, order))
    boundaries = _find_slice_boundaries(
        rows if measured_on is None else measured_on, keys, order[-1]
    )
    if boundaries is None:
        return _apply_window_aggregates(rows, aggregates, window)
    hot_rows, other_rows = (
        rows.join(
            broadcast_if_small(boundaries), F.xxhash64(*keys) == F.col("_hash"), how
        )
        for how in ("left_semi", "left_anti")
    )
    slices = _assign_slices(hot_rows, keys, order, boundaries)
    hot_results = _aggregate_slices(slices, aggregates, order, direction)
    return _apply_window_aggregates(other_rows, aggregates, window).unionByName(
        hot_results
    )


def with_row_number(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], name: str
) -> DataFrame:
    """Add a 1-based, 64-bit row number within each key."""
    numbered = with_running_aggregates(rows, keys, order, {name: sum_before(F.lit(1))})
    return numbered.withColumn(name, F.col(name) + 1)


def _apply_window_aggregates(
    rows: DataFrame, aggregates: Mapping[str, MergeableAggregate], window: WindowSpec
) -> DataFrame:
    return rows.withColumns(
        {name: agg.over(agg.value, window) for name, agg in aggregates.items()}
    )


def _assign_slices(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], boundaries: DataFrame
) -> DataFrame:
    """Assign each row a slice ID made of its key and a sort key that preserves row order."""
    rows = rows.withColumn("_hash", F.xxhash64(*keys))
    position = F.col(order[-1])
    if is_broadcastable(boundaries):
        rows = rows.join(F.broadcast(boundaries), "_hash")
    else:
        rows = join_salted(rows, boundaries, ["_hash"], spread=position)
    key = F.struct(*keys).alias("key")
    sort_key = F.struct(*order[:-1], "_range").alias("place")
    indexed = _with_range_index(rows, position).drop(*boundaries.columns)
    return indexed.withColumn("_slice", F.struct(key, sort_key))


def _with_range_index(rows: DataFrame, position: Column) -> DataFrame:
    """Add ``_range``, the count of ``_cuts`` <= ``position``, by a code-generated binary search."""
    rows = rows.withColumn("_range", F.lit(0))
    index = F.col("_range")
    for bit in reversed(range(MAX_SLICES.bit_length())):
        next_index = index + (1 << bit)
        can_advance = F.get("_cuts", next_index - 1) <= position
        rows = rows.withColumn(
            "_range", F.when(can_advance, next_index).otherwise(index)
        )
    # Prevent inlining: the join key expression would triple in size with each iteration.
    return rows.withColumn("_range", evaluate_once(index))


def _aggregate_slices(
    rows: DataFrame,
    aggregates: Mapping[str, MergeableAggregate],
    order: Sequence[str],
    direction: Callable[[str], Column],
) -> DataFrame:
    """Apply the window within each slice and across slice totals, then combine the results."""
    within_slice = Window.partitionBy(*_SLICE_COLUMNS).orderBy(*map(direction, order))
    across_slices = Window.partitionBy("_slice.key").orderBy(direction("_slice.place"))
    totals = [agg.aggregate(agg.value).alias(name) for name, agg in aggregates.items()]
    cross_slice_cols = [
        agg.over(F.col(name), across_slices).alias(name)
        for name, agg in aggregates.items()
    ]
    cross_slice_df = (
        rows.groupBy(*_SLICE_COLUMNS)
        .agg(*totals)
        .select(*_SLICE_COLUMNS, F.struct(*cross_slice_cols).alias("_others"))
    )
    combined = {
        name: agg.combine(F.col("_others")[name], F.col(name))
        for name, agg in aggregates.items()
    }
    # An inner join would push a filter into one side, preventing the two from sharing their input.
    joined = _apply_window_aggregates(rows, aggregates, within_slice).join(
        cross_slice_df, _SLICE_COLUMNS, "left"
    )
    return joined.withColumns(combined).drop(*_SLICE_COLUMNS, "_others")


def _find_slice_boundaries(
    rows: DataFrame, keys: Sequence[str], position: str
) -> DataFrame | None:
    """Return each hot key's ``_hash`` and sorted boundaries (``_cuts``), or None if no key is hot.

    Boundaries are sampled per key, so a key whose rows cluster in a narrow range is split as
    finely as one that is spread over the whole table.
    """
    # Size in bytes is an upper bound on the row count, so small tables can skip the count.
    min_rows = MIN_SLICES * SLICE_ROWS
    if estimated_bytes(rows) < min_rows or rows.count() < min_rows:
        return None
    samples_per_slice = min(SAMPLES_PER_SLICE, SLICE_ROWS)
    positions = rows.select(F.xxhash64(*keys), position).toDF("_hash", "place")
    with ScratchSpace(rows.sparkSession, "slices") as scratch:
        sample = scratch.table(
            positions.sample(fraction=samples_per_slice / SLICE_ROWS, seed=0)
        )
        hot_keys = scratch.table(
            sample.groupBy("_hash")
            .count()
            .filter(F.col("count") >= 2 * samples_per_slice)
        )
        if hot_keys.isEmpty():
            return None
        spacing = F.greatest(
            F.lit(samples_per_slice), F.ceil(F.col("count") / MAX_SLICES)
        )
        boundaries = (
            sample.join(broadcast_if_small(hot_keys), "_hash")
            .filter(F.xxhash64("_hash", "place") % spacing == 0)
            .groupBy("_hash")
            .agg(F.sort_array(F.collect_set("place")).alias("_cuts"))
        )
        return materialize(boundaries, "cuts")
