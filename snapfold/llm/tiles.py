"""Run all-pairs comparisons within each group using tasks of bounded size.

Each group is hash-partitioned into blocks, and each pair of blocks forms a tile. Every pair of rows
in a group is compared in exactly one tile, so groups of any size can be searched exhaustively with
no task holding more than two blocks.
"""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapfold.llm.lookups import ROW_BYTES, SkewHint, join_lookup
from snapfold.sources.workspace import ScratchSpace

_TILE_KEYS = ("group", "first_block", "second_block")


class Tile(NamedTuple):
    """A tile's two blocks as batch row slices, which are equal if a block is paired with itself."""

    first: slice
    second: slice

    @property
    def rows(self) -> slice:
        """The slice covering all rows of the tile."""
        return slice(self.first.start, self.second.stop)


TileSearch = Callable[[pa.RecordBatch, list[Tile]], pa.RecordBatch]


def assign_tiles(df: DataFrame, block_rows: int, scratch: ScratchSpace) -> DataFrame:
    """Replicate each (``group``, ``node``) row to its tiles, dropping single-row groups."""
    num_blocks = F.ceil(F.col("count") / block_rows).cast("int").alias("blocks")
    block_counts = (
        df.groupBy("group")
        .count()
        .filter(F.col("count") > 1)
        .select("group", num_blocks)
    )
    block_counts = scratch.table(block_counts)
    skew_hint = SkewHint(
        block_counts, F.col("blocks").cast("long") * block_rows * ROW_BYTES
    )
    return (
        join_lookup(df, block_counts, ["group"], load=skew_hint)
        .withColumn("block", F.pmod(F.hash("node"), F.col("blocks")))
        .withColumn("partner", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumn("first_block", F.least("block", "partner"))
        .withColumn("second_block", F.greatest("block", "partner"))
        .drop("blocks", "partner")
    )


def search_tiles(tiled_df: DataFrame, search_fn: TileSearch, schema: str) -> DataFrame:
    """Repartition by tile and apply ``search_fn`` to batches of complete tiles."""

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _rebatch_by_tile(batches):
            yield search_fn(batch, list(_iter_tiles(batch)))

    partitioned_df = tiled_df.repartition(*_TILE_KEYS).sortWithinPartitions(
        *_TILE_KEYS, "block"
    )
    return partitioned_df.mapInArrow(search_partition, schema)


def _rebatch_by_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Realign sorted batches on tile boundaries so that no tile spans two batches."""
    buffer = []
    for batch in batches:
        batch = pa.concat_batches([*buffer, batch])
        last_tile_start = _tile_starts(batch)[-1]
        if last_tile_start:
            yield batch.slice(0, last_tile_start)
        buffer = [batch.slice(last_tile_start)]
    yield from buffer


def _tile_starts(batch: pa.RecordBatch) -> list[int]:
    keys = np.stack([batch[name].to_numpy() for name in _TILE_KEYS])
    key_changed = (keys[:, 1:] != keys[:, :-1]).any(axis=0)
    return [0, *(np.flatnonzero(key_changed) + 1).tolist()]


def _iter_tiles(batch: pa.RecordBatch) -> Iterator[Tile]:
    first_block, second_block, block = (
        batch[name].to_numpy() for name in (*_TILE_KEYS[1:], "block")
    )
    starts = _tile_starts(batch)
    for start, stop in zip(starts, [*starts[1:], batch.num_rows], strict=True):
        if first_block[start] == second_block[start]:
            yield Tile(slice(start, stop), slice(start, stop))
        else:
            boundary = start + int(
                np.searchsorted(block[start:stop], second_block[start])
            )
            yield Tile(slice(start, boundary), slice(boundary, stop))
