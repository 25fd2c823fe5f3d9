"""Compute exact medians without collecting a group's values in one place."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapfold.operators.running import key_sum, sum_before, with_running_aggregates


def histogram_median(
    histogram: DataFrame, keys: Sequence[str], value: str, weight: str, output_col: str
) -> DataFrame:
    """Return the median of ``value`` for each key, using ``weight`` as each row's frequency.

    An even count gives the mean of the two middle values. Null values are ignored. The histogram
    is scanned more than once, so materialize it first if it is expensive to compute.
    """
    valid_bins = histogram.filter(F.col(value).isNotNull() & (F.col(weight) > 0))
    cumulative = with_running_aggregates(
        valid_bins.select(*keys, value, weight),
        keys,
        [value],
        {"_below": sum_before(F.col(weight)), "_total": key_sum(F.col(weight))},
    )
    lower_rank = F.col("_below")
    upper_rank = F.col("_below") + F.col(weight)
    median_bins = cumulative.filter(
        F.col("_total").between(2 * lower_rank, 2 * upper_rank)
    )
    return median_bins.groupBy(*keys).agg(F.avg(value).alias(output_col))


def overall_median(df: DataFrame, value: str, weight: str) -> float | None:
    """Return the median of ``value`` weighted by ``weight``, or ``None`` if there are no values."""
    histogram = df.groupBy(F.lit(0).alias("_all"), value).agg(
        F.sum(weight).alias(weight)
    )
    median = histogram_median(histogram, ["_all"], value, weight, "median").first()
    return median["median"] if median else None
