"""Approximate cost quantiles."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PERCENTILES = (10, 50, 90, 99)
# The relative rank error of an estimate is at most 1 / _ACCURACY.
_ACCURACY = 1000


def monthly_cost_quantiles(records: DataFrame) -> DataFrame:
    """Return the exact count, min and max and approximate cost percentiles per month and plan."""
    probabilities = [percentile / 100 for percentile in PERCENTILES]
    monthly_stats = (
        records.filter(F.col("cost").isNotNull())
        .groupBy(
            F.trunc("journal_date", "month").alias("journal_month"), "subscription"
        )
        .agg(
            F.count("*").alias("row_count"),
            F.min("cost").alias("min_cost"),
            F.max("cost").alias("max_cost"),
            F.percentile_approx("cost", probabilities, _ACCURACY).alias("estimates"),
        )
    )
    percentile_cols = {
        f"p{p}_cost": F.col("estimates")[index] for index, p in enumerate(PERCENTILES)
    }
    return monthly_stats.withColumns(percentile_cols).drop("estimates")
