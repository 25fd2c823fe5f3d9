"""Group near-duplicate embeddings using binary-code retrieval and exact cosine reranking."""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapfold.llm.binary_codes import CodeIndex, fit_index, l2_normalize
from snapfold.llm.lookups import SkewHint, join_lookup
from snapfold.llm.rows import sample_by_hash, quoted_col
from snapfold.llm.tiles import Tile, assign_tiles, search_tiles
from snapfold.llm.union_find import LocalUnionFind, find_roots, with_component_ids
from snapfold.sources.workspace import ScratchSpace, materialize

# Extra hash key bits beyond the bit length of the row count, to keep random collisions rare.
_SPARE_KEY_BITS = 4
_MAX_KEY_BITS = 32


def embedding_groups(
    embeddings: DataFrame,
    threshold: float = 0.98,
    *,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str | None = "label",
    recall: float = 0.995,
    sample_rows: int = 8192,
    block_rows: int = 256,
    seed: int = 0,
) -> DataFrame:
    """Link same-label vectors with cosine similarity >= ``threshold`` into connected components.

    Returns one row per input row with its id, ``n_links`` (the number of other rows linked to it),
    ``component_id`` (the minimum id in its component) and ``kept`` (whether it has that id).

    Binary codes are fitted on at most ``sample_rows`` vectors, then every vector is indexed.
    Vectors that share a key in any hash table are compared in double precision, so there are no
    false positives. A pair exactly at the threshold is found with probability ``recall``. Exact
    duplicates are compared once, and large buckets are searched in tiles of ``block_rows`` that
    return link counts and spanning links.

    A vector has no links if it is null, empty or all zeros, contains a null or non-finite element,
    or has a null label. Vectors of different dimensions are never linked. Duplicate rows link to
    each other. Null ids are ignored when choosing ``component_id`` and are kept only if their
    component has no other id. Other columns are ignored, and empty input returns an empty result.
    """
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1.")
    label = F.lit(0) if label_col is None else quoted_col(label_col)
    vector = quoted_col(vector_col)
    rows = embeddings.select(
        quoted_col(id_col).alias("id"),
        F.when(
            label.isNotNull() & _is_finite_nonzero(vector), F.xxhash64(label, vector)
        ).alias("node"),
        F.xxhash64(label, F.size(vector)).alias("space"),
        vector.alias("vector"),
    )
    with ScratchSpace(embeddings.sparkSession, "embedding-dedup") as scratch:
        by_node = rows.filter(F.col("node").isNotNull()).groupBy(
            "node", "space", "vector"
        )
        nodes, n_nodes = scratch.counted(by_node.agg(F.count("*").alias("copies")))

        sample = sample_by_hash(nodes, ["node"], sample_rows, n_nodes).toArrow()[
            "vector"
        ]
        key_bits = min(_MAX_KEY_BITS, n_nodes.bit_length() + _SPARE_KEY_BITS)
        indexes = {
            vectors.shape[1]: fit_index(
                l2_normalize(vectors), key_bits, threshold, recall, seed
            )
            for _, vectors in _group_by_dimension(sample.combine_chunks())
        }

        similarity_links = _find_similarity_links(
            nodes, indexes, threshold, block_rows, scratch
        )
        duplicate_links = nodes.select(
            "node", (F.col("copies") - 1).alias("links")
        ).filter("links > 0")
        counts = (
            similarity_links.select("node", "links")
            .unionByName(duplicate_links)
            .groupBy("node")
        )
        counts = scratch.table(counts.agg(F.sum("links").alias("links")))
        roots = find_roots(
            similarity_links.select("root", "node").toDF("left", "right"), scratch
        )

        members = scratch.table(rows.select("id", "node"))
        components = with_component_ids(members, roots, scratch)
        result = join_lookup(
            components, counts, ["node"], "left", SkewHint(members)
        ).select(
            F.col("id").alias(id_col),
            F.coalesce("links", F.lit(0)).alias("n_links"),
            "component_id",
            F.col("id").eqNullSafe(F.col("component_id")).alias("kept"),
        )
        return materialize(result, "embedding-groups")


def _is_finite_nonzero(vector: Column) -> Column:
    is_finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return is_finite & F.exists(vector, lambda x: x != 0)


def _find_similarity_links(
    nodes: DataFrame,
    indexes: dict[int, CodeIndex],
    threshold: float,
    block_rows: int,
    scratch: ScratchSpace,
) -> DataFrame:
    """Return the link count and local component ``root`` for each linked ``node`` in each tile."""
    keys_udf = F.arrow_udf(
        lambda vectors: _compute_hash_keys(vectors, indexes), "array<int>"
    )
    indexed = nodes.withColumn("keys", keys_udf.asNondeterministic()("vector"))
    entries = indexed.select(
        "node", "space", F.posexplode("keys").alias("table", "key")
    )
    entries = entries.select(
        "node", "table", F.xxhash64("space", "table", "key").alias("group")
    )
    tiled = assign_tiles(entries, block_rows, scratch).join(
        indexed.drop("space"), "node"
    )
    rerank = partial(_rerank, threshold=threshold)
    return scratch.table(
        search_tiles(tiled, rerank, "node long, root long, links long")
    )


def _compute_hash_keys(vectors: pa.Array, indexes: dict[int, CodeIndex]) -> pa.Array:
    """Compute each vector's hash keys. Dimensions not in the sample use one table with one key."""
    keys = [np.zeros(1, np.int32)] * len(vectors)
    for rows, matrix in _group_by_dimension(vectors):
        if index := indexes.get(matrix.shape[1]):
            for row, row_keys in zip(
                rows, index.keys(l2_normalize(matrix)).astype(np.int32), strict=True
            ):
                keys[row] = row_keys
    return pa.array(keys, pa.list_(pa.int32()))


def _rerank(
    batch: pa.RecordBatch, tiles: list[Tile], threshold: float
) -> pa.RecordBatch:
    """Compare vectors within each tile, counting a pair only in its first matching hash table."""
    nodes, tables, copies = (
        batch[name].to_numpy() for name in ("node", "table", "copies")
    )
    vectors, keys = batch["vector"], batch["keys"]
    link_counts = np.zeros_like(copies)
    roots = nodes.copy()
    for tile in tiles:
        left, right = tile
        if left.start == left.stop or right.start == right.stop:
            continue
        matches = (
            _cosine_similarities(
                _scale_vectors(vectors[left]), _scale_vectors(vectors[right])
            )
            >= threshold
        )
        if left == right:
            matches = np.triu(matches, 1)
        if not matches.any():
            continue
        left_keys = _to_matrix(keys[left])
        right_keys = _to_matrix(keys[right])
        for earlier_table in range(tables[left.start]):
            matches &= left_keys[:, earlier_table, None] != right_keys[:, earlier_table]
        link_counts[left] += matches @ copies[right]
        link_counts[right] += copies[left] @ matches

        left_idx, right_idx = np.nonzero(matches)
        union_find = LocalUnionFind(right.stop - left.start)
        union_find.union(left_idx, right_idx + right.start - left.start)
        child_idx, root_idx = union_find.spanning_links()
        roots[tile.rows][child_idx] = nodes[tile.rows][root_idx]
    return pa.record_batch({"node": nodes, "root": roots, "links": link_counts}).filter(
        link_counts > 0
    )


def _cosine_similarities(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    squared_norm_products = np.outer(
        (left * left).sum(axis=1), (right * right).sum(axis=1)
    )
    return left @ right.T / np.sqrt(squared_norm_products)


def _group_by_dimension(vectors: pa.Array) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return the row indices and scaled vectors for each distinct vector dimension."""
    dims = vectors.value_lengths().to_numpy()
    groups = (np.flatnonzero(dims == dim) for dim in np.unique(dims))
    return [(rows, _scale_vectors(vectors.take(rows))) for rows in groups]


def _scale_vectors(vectors: pa.Array) -> np.ndarray:
    """Cast vectors to float64 and scale each by a power of two to avoid overflow when squaring."""
    matrix = _to_matrix(vectors).astype(np.float64)
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _to_matrix(lists: pa.Array) -> np.ndarray:
    return lists.flatten().to_numpy().reshape(len(lists), -1)
