"""Compute running balances for each calendar period from dated deltas."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def sum_over_intervals(
    intervals: DataFrame,
    grid: DataFrame,
    group: str,
    period: str,
    measures: Sequence[str],
) -> DataFrame:
    """Sum the measures of the intervals that cover each (``group``, ``period``) in ``grid``.

    An interval runs from ``opens`` (inclusive) to ``closes`` (exclusive), and is open-ended if
    ``closes`` is null. It emits one delta at each boundary, so the cost is independent of its
    length, and the running sum processes one row per group and period.
    """

    def build_delta(boundary: str, sign: int):
        return F.struct(
            F.col(boundary).alias(period),
            *((F.col(m) * sign).alias(m) for m in measures)
        )

    deltas = intervals.select(
        group, F.inline(F.array(build_delta("opens", 1), build_delta("closes", -1)))
    )
    net_deltas = (
        deltas.filter(F.col(period).isNotNull())
        .unionByName(grid.withColumn("_wanted", F.lit(True)), allowMissingColumns=True)
        .groupBy(group, period)
        .agg(
            F.bool_or("_wanted").alias("_wanted"),
            *(F.sum(m).alias(m) for m in measures)
        )
    )
    window = Window.partitionBy(group).orderBy(period)
    balances = net_deltas.withColumns(
        {m: F.zeroifnull(F.sum(m).over(window)) for m in measures}
    )
    return balances.filter("_wanted").select(period, group, *measures)
