"""Entity resolution: group the accounts that belong to the same customer."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapfold.functions.text import normalize_text
from snapfold.operators.components import connected_components
from snapfold.operators.running import key_min, key_sum, with_running_aggregates

_IDENTITY_COLUMNS = ("last_name", "first_name", "start_date")


def customer_groups(journal: DataFrame) -> DataFrame:
    """Return each account with its group id (the group's minimum account id) and group size.

    Accounts are linked when they share a name and a start date in any of their records. Each
    group is a connected component of the resulting graph.
    """
    records = journal.filter(F.col("id").isNotNull())
    components = (
        connected_components(_links(records))
        .select("node", "parent")
        .toDF("id", "group_id")
    )
    roots = components.select(F.col("group_id").alias("id"), "group_id").distinct()
    members = with_running_aggregates(
        components.unionByName(roots),
        ["group_id"],
        ["id"],
        {"group_size": key_sum(F.lit(1))},
        measured_on=components,
    )
    accounts = records.select("id").distinct().join(members, "id", "left")
    return accounts.withColumns(
        {
            "group_id": F.coalesce("group_id", "id"),
            "group_size": F.coalesce("group_size", F.lit(1)),
        }
    )


def _links(records: DataFrame) -> DataFrame:
    """Link each account to the minimum id sharing its identity: n - 1 edges, not all pairs."""
    identities = records.select(
        F.col("id").alias("node"),
        normalize_text(F.col("customer_first_name")).alias("first_name"),
        normalize_text(F.col("customer_last_name")).alias("last_name"),
        "start_date",
    ).filter(
        (F.col("first_name") != "")
        & (F.col("last_name") != "")
        & F.isnotnull("start_date")
    )
    aggregates = {"parent": key_min(F.col("node"))}
    edges = with_running_aggregates(
        identities.distinct(),
        _IDENTITY_COLUMNS,
        ["node"],
        aggregates,
        measured_on=identities,
    )
    return edges.filter(F.col("node") != F.col("parent"))
