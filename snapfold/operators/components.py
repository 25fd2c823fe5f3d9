"""Connected components of a graph of any diameter."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapfold.operators.running import key_min, with_running_aggregates
from snapfold.sources.workspace import ScratchSpace, materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each node to the minimum node in its connected component.

    ``edges`` has the numeric columns ``node`` and ``parent``, with ``parent < node``. The result
    has the same columns and one row per node, excluding each component's minimum.

    Large-star and small-star steps alternate until convergence (Kiveris et al., 2014). Each
    iteration halves the length of a chain and never increases the edge count. Iterations are
    checkpointed to the shared workspace, so losing an executor only requires recomputing its part
    of the current iteration. Each checkpoint is deleted once the next is written.
    """
    with ScratchSpace(edges.sparkSession, "edges") as scratch:
        edges, changed = scratch.table(edges.select("node", "parent").distinct()), True
        while changed:
            previous = edges
            edges, changed = scratch.counted(
                _small_star(_large_star(edges), edges), F.col("moved")
            )
            scratch.release(previous)
        return materialize(edges.drop("moved"), "components")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    both_directions = F.array(
        F.struct(F.col("node").alias("centre"), F.col("parent").alias("neighbour")),
        F.struct(F.col("parent").alias("centre"), F.col("node").alias("neighbour")),
    )
    adjacency = edges.select(F.inline(both_directions))
    min_node = F.least("centre", "least")
    new_edges = (
        _with_min_neighbour(adjacency, adjacency)
        .filter(F.col("neighbour") > F.col("centre"))
        .select("neighbour", min_node, min_node != F.col("centre"))
    )
    return _distinct_edges(new_edges)


def _small_star(edges: DataFrame, previous: DataFrame) -> DataFrame:
    """Connect each node and all its parents to its minimum parent.

    A large-star step changes only parents, so hot nodes can be detected from the materialized
    ``previous`` edges.
    """
    renames = {"node": "centre", "parent": "neighbour"}
    adjacency = _with_min_neighbour(
        edges.withColumnsRenamed(renames), previous.withColumnsRenamed(renames)
    )
    is_min_parent = F.col("neighbour") == F.col("least")
    node = F.when(is_min_parent, F.col("centre")).otherwise(F.col("neighbour"))
    return _distinct_edges(
        adjacency.select(node, "least", F.col("moved") | ~is_min_parent)
    )


def _with_min_neighbour(adjacency: DataFrame, measured_on: DataFrame) -> DataFrame:
    neighbour_hash = F.hash("neighbour")
    return with_running_aggregates(
        adjacency.withColumn("spread", neighbour_hash),
        ["centre"],
        ["spread"],
        {"least": key_min(F.col("neighbour"))},
        measured_on=measured_on.withColumn("spread", neighbour_hash),
    )


def _distinct_edges(edges: DataFrame) -> DataFrame:
    renamed = edges.toDF("node", "parent", "moved")
    return renamed.groupBy("node", "parent").agg(F.bool_or("moved").alias("moved"))
