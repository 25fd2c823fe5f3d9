"""Group near-duplicate documents by SimHash Hamming distance using vantage-point trees."""

import math
from collections.abc import Iterator
from functools import partial
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapfold.llm.findings import join_findings
from snapfold.llm.rows import document_key, sample_by_hash, pack_row, encode_utf8
from snapfold.llm.tiles import Tile, assign_tiles, search_tiles
from snapfold.llm.union_find import find_roots, with_component_ids
from snapfold.llm.vantage import VantageTree, build_bit_fields, spanning_links
from snapfold.sources.workspace import ScratchSpace, materialize

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
SHARD_ROWS = 32_768
SAMPLE_ROWS = 1_000_000

_HASH_SEED = 42
_SHINGLES_PER_BATCH = 65_535
_SAMPLE_PER_SHARD = 64


def simhash_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    shard_rows: int = SHARD_ROWS,
    sample_rows: int = SAMPLE_ROWS,
) -> DataFrame:
    """Find connected components of documents within SimHash Hamming distance ``max_distance``.

    Returns one row per input row with its id, its ``fingerprint`` as 16 hex digits, and
    ``component_id``, the minimum id in its component. The search has no false negatives.

    Trees fitted on at most ``sample_rows`` fingerprints route all distinct fingerprints to
    overlapping shards of about ``shard_rows`` rows. Each shard is searched with its own tree, and
    oversized shards are split into tiles. Sampling affects only performance, never the result.

    Null and blank texts have fingerprint zero and are matched normally; long texts are not
    truncated. Duplicate rows get identical results. A null id is never chosen to represent a
    component. Other columns are ignored. Empty input produces empty output.
    """
    with ScratchSpace(docs.sparkSession, "simhash") as scratch:
        fingerprints = scratch.table(
            _compute_fingerprints(docs, shingle_words, id_col, text_col)
        )
        result = _assign_components(
            fingerprints, max_distance, shard_rows, sample_rows, scratch
        ).select(
            F.col("id").alias(id_col),
            F.format_string("%016x", "node").alias("fingerprint"),
            "component_id",
        )
        return materialize(result, "simhash-groups")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    shard_rows: int = SHARD_ROWS,
    sample_rows: int = SAMPLE_ROWS,
) -> DataFrame:
    """Keep exactly one row, with all its columns, per group found by ``simhash_groups``.

    The row with the smallest id is kept, with nulls sorted last. Exact duplicates are also removed.
    """
    with ScratchSpace(docs.sparkSession, "simhash") as scratch:
        fingerprints = scratch.table(
            _compute_fingerprints(docs, shingle_words, id_col, text_col)
        )
        sort_key = F.struct(F.col("id").isNull().alias("last"), "doc")
        keyed_df = fingerprints.select(sort_key.alias("id"), "node")
        doc_counts = (
            _assign_components(keyed_df, max_distance, shard_rows, sample_rows, scratch)
            .groupBy("id.doc", (F.col("id") == F.col("component_id")).alias("stays"))
            .count()
        )
        duplicates = materialize(
            doc_counts.filter(~F.col("stays") | (F.col("count") > 1)), "duplicates"
        )

    packed_df = docs.select(pack_row(docs), document_key(id_col, text_col))
    deduped_df = join_findings(packed_df, duplicates, "doc", "left_anti")
    exact_duplicate_keys = duplicates.filter("stays")
    if not exact_duplicate_keys.isEmpty():
        exact_duplicates = join_findings(
            packed_df, exact_duplicate_keys, "doc", "left_semi"
        )
        deduped_df = deduped_df.unionByName(exact_duplicates.dropDuplicates(["doc"]))
    return deduped_df.select("row.*")


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Compute a text's SimHash, setting each bit that is set in over half of its shingles' XXH64.

    Words are split on ASCII whitespace, and only ASCII letters are lowercased. A text with fewer
    than ``shingle_words`` words forms a single shingle; a text with no words has fingerprint zero.
    """
    words = text.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(width)))
    )
    hashes = map(xxhash.xxh64_intdigest, shingles, repeat(_HASH_SEED))
    bit_counts = np.zeros(64, np.int64)
    while len(batch := np.fromiter(islice(hashes, _SHINGLES_PER_BATCH), np.uint64)):
        bit_counts += (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
    return int(np.packbits(2 * bit_counts > len(words) - width + 1).view(np.uint64)[0])


def _compute_fingerprints(
    docs: DataFrame, shingle_words: int, id_col: str, text_col: str
) -> DataFrame:
    """Return each row's ``doc`` key, ``id`` and ``node`` (its fingerprint as a signed long)."""

    @F.arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        values = [fingerprint(text.as_py(), shingle_words) for text in texts]
        return pa.array(np.array(values, np.uint64).view(np.int64))

    fingerprints = docs.select(
        document_key(id_col, text_col), simhash(encode_utf8(text_col)).alias("node")
    )
    return fingerprints.select("doc", "doc.id", "node")


def _assign_components(
    fingerprints: DataFrame,
    max_distance: int,
    shard_rows: int,
    sample_rows: int,
    scratch: ScratchSpace,
) -> DataFrame:
    nodes, num_nodes = scratch.counted(fingerprints.select("node").distinct())
    # Increase the shard size if the sample is too small to define enough shards for the corpus.
    shard_rows = max(shard_rows, math.ceil(num_nodes * _SAMPLE_PER_SHARD / sample_rows))
    sampled_df = sample_by_hash(
        nodes, ["node"], num_nodes * _SAMPLE_PER_SHARD // shard_rows, num_nodes
    )
    sample = sampled_df.toArrow()["node"].to_numpy().view(np.uint64)
    bit_fields = build_bit_fields(max_distance)
    trees = [
        VantageTree.fit(sample, bit_field, _SAMPLE_PER_SHARD)
        for bit_field in bit_fields
    ]

    sharded_df = nodes.mapInArrow(
        partial(_route_to_shards, trees=trees), "group long, node long"
    )
    search_fn = partial(_find_links_in_tiles, max_distance=max_distance)
    tiled_df = assign_tiles(sharded_df, 2 * shard_rows, scratch)
    edges = search_tiles(tiled_df, search_fn, "left long, right long")
    return with_component_ids(fingerprints, find_roots(edges, scratch), scratch)


def _route_to_shards(
    batches: Iterator[pa.RecordBatch], trees: list[VantageTree]
) -> Iterator[pa.RecordBatch]:
    """Route fingerprints to shards. A shard id modulo the number of trees gives its tree index."""
    for batch in batches:
        nodes = batch["node"].to_numpy()
        for tree_index, tree in enumerate(trees):
            indices, leaves = tree.route(nodes.view(np.uint64))
            yield pa.record_batch(
                {"group": leaves * len(trees) + tree_index, "node": nodes[indices]}
            )


def _find_links_in_tiles(
    batch: pa.RecordBatch, tiles: list[Tile], max_distance: int
) -> pa.RecordBatch:
    bit_fields = build_bit_fields(max_distance)
    nodes = batch["node"].to_numpy()
    shard_ids = batch["group"].to_numpy()
    roots = nodes.copy()
    for tile in tiles:
        tile_nodes = nodes[tile.rows]
        bit_field = bit_fields[shard_ids[tile.rows.start] % len(bit_fields)]
        child_indices, root_indices = spanning_links(
            tile_nodes.view(np.uint64), bit_field, max_distance
        )
        roots[tile.rows][child_indices] = tile_nodes[root_indices]
    return pa.record_batch({"left": roots, "right": nodes}).filter(roots != nodes)
