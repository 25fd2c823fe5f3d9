"""Tests for union-find and tiling against pure Python reference implementations."""

import random
from collections import Counter
from itertools import combinations, pairwise, product
from pathlib import Path

import numpy as np
import pyarrow as pa

from snapfold.llm.tiles import assign_tiles, search_tiles
from snapfold.llm.union_find import LocalUnionFind, find_roots
from snapfold.sources.workspace import ScratchSpace
from tests.brute_force import component_roots
from tests.helpers import bag, table

RNG = random.Random(1)
EDGES = [
    *pairwise(RNG.sample(range(-60, 60), 120)),
    *pairwise(range(500, 540)),
    *((199, leaf) for leaf in range(100, 200)),
    *(tuple(RNG.sample(range(300, 400), 2)) for _ in range(70)),
]
EXPECTED_ROOTS = {
    node: root for node, root in component_roots(EDGES).items() if node != root
}


def test_find_roots_matches_reference_and_cleans_up_intermediate_tables(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    with ScratchSpace(spark, "forest") as scratch:
        roots_df = find_roots(table(spark, "left long, right long", EDGES), scratch)
        assert bag(roots_df) == bag(EXPECTED_ROOTS.items())
        assert len(list(checkpoint_dir.glob("snapfold-forest-*"))) <= 2
    assert not list(checkpoint_dir.glob("snapfold-forest-*"))


def test_local_union_find_matches_reference_with_batched_edges():
    union_find = LocalUnionFind(700)
    edges = np.array(EDGES) + 100
    for batch in np.array_split(edges, 7):
        union_find.union(*batch.T)
    nodes, roots = union_find.spanning_links()
    assert dict(zip(nodes - 100, roots - 100, strict=True)) == EXPECTED_ROOTS


def test_each_pair_in_skewed_group_appears_in_exactly_one_bounded_tile(
    spark, configure
):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    groups = {1: range(100), 2: range(100, 103), 3: [200]}
    rows = [(group, node) for group, nodes in groups.items() for node in nodes]

    def list_pairs(batch, tiles):
        nodes, pairs = batch["node"].to_pylist(), []
        for left, right in tiles:
            tile_pairs = combinations(nodes[left], 2)
            tile_pairs = (
                tile_pairs if left == right else product(nodes[left], nodes[right])
            )
            pairs += [
                {"pair": sorted(pair), "rows": right.stop - left.start}
                for pair in tile_pairs
            ]
        schema = pa.schema({"pair": pa.list_(pa.int64()), "rows": pa.int64()})
        return pa.RecordBatch.from_pylist(pairs, schema)

    with ScratchSpace(spark, "tiles") as scratch:
        tiled_df = assign_tiles(
            table(spark, "group long, node long", rows), 10, scratch
        )
        pair_rows = search_tiles(
            tiled_df, list_pairs, "pair array<long>, rows long"
        ).collect()
    expected = Counter(
        pair for nodes in groups.values() for pair in combinations(nodes, 2)
    )
    assert Counter(tuple(row.pair) for row in pair_rows) == expected
    assert max(row.rows for row in pair_rows) < 40
