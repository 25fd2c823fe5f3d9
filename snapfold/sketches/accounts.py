"""Sketches of account ids for distinct counts, new id detection and heavy hitters."""

import math
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from snapfold.operators.bloom import probe_filter

# 2^14 buckets take about 8 KB per day and give a standard error of 0.8%.
_LOG_BUCKETS = 14
# This many counters keep the frequency error below 0.03% of the row count.
_MAX_ITEMS_TRACKED = 10_000


def daily_id_sketches(records: DataFrame) -> DataFrame:
    """Return one row per day with its ``row_count`` and a HyperLogLog ``sketch`` of its ids."""
    return records.groupBy("journal_date").agg(
        F.count("*").alias("row_count"),
        F.hll_sketch_agg("id", _LOG_BUCKETS).alias("sketch"),
    )


def estimate_distinct_ids(
    sketches: DataFrame, first_date: date, last_date: date
) -> int:
    """Estimate the distinct id count for an inclusive date range by merging daily sketches."""
    sketches_in_range = sketches.filter(
        F.col("journal_date").between(first_date, last_date)
    )
    return sketches_in_range.agg(
        F.hll_sketch_estimate(F.hll_union_agg("sketch"))
    ).first()[0]


def estimate_id_growth(sketches: DataFrame) -> DataFrame:
    """Estimate daily, rolling 7-day and cumulative distinct id counts.

    The unpartitioned windows process only one small sketch per day.
    """
    date_window = Window.orderBy(F.unix_date("journal_date"))

    def estimate_ids_since(offset: int) -> Column:
        return F.hll_sketch_estimate(
            F.hll_union_agg("sketch").over(date_window.rangeBetween(offset, 0))
        )

    return sketches.select(
        "journal_date",
        "row_count",
        F.hll_sketch_estimate("sketch").alias("day_ids"),
        estimate_ids_since(-6).alias("week_ids"),
        estimate_ids_since(Window.unboundedPreceding).alias("total_ids"),
    )


def find_hot_ids(journal: DataFrame, share: float) -> DataFrame:
    """Find ids with at least ``share`` of a month's rows, using a frequent-items sketch.

    The threshold is 75% of ``share``, so estimation error neither excludes an id that reaches
    ``share`` nor includes one below half of it.
    """
    threshold = 0.75 * share
    k = math.ceil(1 / threshold)
    num_counters = max(_MAX_ITEMS_TRACKED, 20 * k)
    top_ids = F.call_function(
        "approx_top_k", F.col("id"), F.lit(k), F.lit(num_counters)
    )
    monthly_stats = (
        journal.filter(F.col("id").isNotNull())
        .groupBy(F.trunc("journal_date", "month").alias("journal_month"))
        .agg(top_ids.alias("leaders"), F.count("*").alias("month_rows"))
    )
    return monthly_stats.select(
        "journal_month", F.inline("leaders").alias("id", "estimated_rows"), "month_rows"
    ).filter(F.col("estimated_rows") >= threshold * F.col("month_rows"))


def probe_bloom_filter(delta: DataFrame, bloom_filter: DataFrame) -> DataFrame:
    """Return each delta id with its row count and whether the Bloom filter might contain it."""
    id_counts = (
        delta.filter(F.col("id").isNotNull())
        .groupBy("id")
        .agg(F.count("*").alias("delta_rows"))
    )
    return probe_filter(id_counts, bloom_filter, "id", "maybe_stored")
