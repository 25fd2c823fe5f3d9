"""Union-find for connected components: distributed on DataFrames and task-local on arrays."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapfold.llm.lookups import SkewHint, join_lookup
from snapfold.sources.workspace import ScratchSpace


def find_roots(edges: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Return the ``root`` of every non-root ``node`` in the graph of ``left``-``right`` edges.

    Each iteration attaches every root to its smallest adjacent root, compresses the paths, and
    contracts the edges onto the remaining roots. Two iterations at least halve the roots in a
    component, and the edge count never grows. The root of a component is its smallest node.
    """
    edges, edge_count = scratch.counted(_normalize_edges(edges))
    forest = None
    while edge_count:
        parents = edges.groupBy(F.col("right").alias("node")).agg(
            F.min("left").alias("root")
        )
        parents = _compress_paths(scratch.table(parents), scratch)
        stale_tables = [edges]
        contracted = replace_with_roots(
            replace_with_roots(edges, "left", parents),
            "right",
            parents,
            SkewHint(edges),
        )
        edges, edge_count = scratch.counted(_normalize_edges(contracted))
        if forest is not None:
            stale_tables += [forest, parents]
            parents = scratch.table(merge_roots(forest, parents))
        forest = parents
        scratch.release(*stale_tables)
    return edges.toDF("node", "root") if forest is None else forest


def replace_with_roots(
    df: DataFrame, column: str, roots: DataFrame, skew_hint: SkewHint | None = None
) -> DataFrame:
    """Replace the nodes in ``column`` with their roots."""
    lookup = roots.select("node", "root").toDF(column, "_root")
    joined = join_lookup(df, lookup, [column], "left", skew_hint)
    return joined.withColumn(column, F.coalesce("_root", column)).select(*df.columns)


def merge_roots(previous_roots: DataFrame, new_roots: DataFrame) -> DataFrame:
    """Merge two node-to-root mappings, where ``new_roots`` remaps the roots in ``previous_roots``."""
    return replace_with_roots(previous_roots, "root", new_roots).unionByName(new_roots)


def with_component_ids(
    members: DataFrame, roots: DataFrame, scratch: ScratchSpace
) -> DataFrame:
    """Append ``component_id``, the minimum ``id`` among members whose ``node`` has the same root.

    Several members may share a node. A member with a null node forms a singleton component.
    """
    with_roots = scratch.table(
        replace_with_roots(members.withColumn("root", F.col("node")), "root", roots)
    )
    component_ids = scratch.table(
        with_roots.filter(F.col("root").isNotNull())
        .groupBy("root")
        .agg(F.min("id").alias("component_id"), F.count("*").alias("members"))
        .filter(F.col("members") > 1)
        .drop("members")
    )
    joined = join_lookup(with_roots, component_ids, ["root"], "left")
    return joined.select(
        *members.columns, F.coalesce("component_id", "id").alias("component_id")
    )


class LocalUnionFind:
    """In-memory union-find over the rows of one batch, reducing its edges to at most one per row."""

    def __init__(self, size: int) -> None:
        self._root = np.arange(size)

    def union(self, left: np.ndarray, right: np.ndarray) -> None:
        """Merge the sets containing ``left[i]`` and ``right[i]`` for every ``i``."""
        while (roots_differ := self._root[left] != self._root[right]).any():
            left = self._root[left[roots_differ]]
            right = self._root[right[roots_differ]]
            np.minimum.at(self._root, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(
                grandparents := self._root[self._root], self._root
            ):
                self._root = grandparents

    def spanning_links(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the non-root rows and their roots."""
        non_roots = np.flatnonzero(self._root != np.arange(len(self._root)))
        return non_roots, self._root[non_roots]


def _normalize_edges(edges: DataFrame) -> DataFrame:
    endpoints = F.least("left", "right").alias("left"), F.greatest(
        "left", "right"
    ).alias("right")
    return edges.filter(F.col("left") != F.col("right")).select(*endpoints).distinct()


def _compress_paths(parents: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Resolve every node to its root by pointer jumping, halving the longest path each iteration."""
    while True:
        non_roots = parents.select(F.col("node").alias("root"))
        if join_lookup(parents, non_roots, ["root"], "left_semi").isEmpty():
            return parents
        grandparents = scratch.table(replace_with_roots(parents, "root", parents))
        scratch.release(parents)
        parents = grandparents
