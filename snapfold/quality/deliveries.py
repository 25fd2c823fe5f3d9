"""Data quality checks on journal delivery: gaps, late arrivals, duplicates and reissues."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from snapfold.functions.dates import explode_date_range, first_on_or_after
from snapfold.operators.compare import multiset_diff
from snapfold.operators.days import distinct_days
from snapfold.operators.sampling import sample_distinct
from snapfold.schema import RECORD_FIELDS


def calendar_coverage(journal: DataFrame) -> DataFrame:
    """Return one row per calendar day of the journal to expose missing and low-volume days.

    ``gap_days`` is the length of the gap containing a missing day, and ``week_before_rows`` is the
    row count seven days earlier. The unpartitioned windows process only one row per day.
    """
    date_window = Window.orderBy("journal_date")
    daily_counts = journal.groupBy("journal_date").agg(
        F.count("*").alias("row_count"), F.count_distinct("id").alias("id_count")
    )
    gap_after = F.zeroifnull(
        F.datediff(F.lead("journal_date").over(date_window), "journal_date") - 1
    )
    day = F.col("journal_date")
    has_data = F.col("day") == day
    return (
        daily_counts.withColumn("gap", gap_after)
        .withColumn("day", explode_date_range(day, F.date_add(day, "gap")))
        .select(
            F.col("day").alias("journal_date"),
            F.when(has_data, F.col("row_count")).otherwise(0).alias("row_count"),
            F.when(has_data, F.col("id_count")).otherwise(0).alias("id_count"),
            F.when(has_data, 0).otherwise(F.col("gap")).alias("gap_days"),
        )
        .withColumn("week_before_rows", F.lag("row_count", 7).over(date_window))
    )


def arrival_delays(journal: DataFrame, versions: Sequence[date]) -> DataFrame:
    """Return daily arrival delay statistics and how many records missed their snapshot version.

    Delays are measured in days over distinct records. The exact 99th percentile is computed from a
    histogram with one row per day and delay.
    """
    delay, count = F.col("delay"), F.col("records")
    days_late = F.greatest(F.datediff(F.to_date("landed_at"), "journal_date"), F.lit(0))
    histogram = journal.groupBy("journal_date", days_late.alias("delay")).agg(
        F.count_distinct("seq").alias("records")
    )
    window = Window.partitionBy("journal_date")
    reaches_p99 = (
        F.sum(count).over(window.orderBy(delay)) * 100 >= F.sum(count).over(window) * 99
    )
    due_version = first_on_or_after(F.col("journal_date"), versions)
    is_missed = F.date_add("journal_date", delay) > F.col("due_version")
    return (
        histogram.withColumns({"covers_99": reaches_p99, "due_version": due_version})
        .groupBy("journal_date")
        .agg(
            F.sum(count).alias("record_count"),
            F.sum(F.when(delay > 0, count).otherwise(0)).alias("late_records"),
            F.min(F.when(F.col("covers_99"), delay)).alias("p99_delay_days"),
            F.max(delay).alias("max_delay_days"),
            F.max("due_version").alias("due_version"),
            F.sum(F.when(is_missed, count).otherwise(0)).alias("missed_records"),
        )
    )


def find_same_day_duplicates(journal: DataFrame) -> DataFrame:
    """Find accounts with multiple rows on the same day and report whether the tie-breaker matters.

    ``conflict_kind`` is conflict if the payloads differ, resent if the same payload arrived with
    multiple sequence numbers, and stored_twice if the rows are duplicates of a single delivery.
    """
    payloads = (
        journal.filter(F.col("id").isNotNull())
        .groupBy("journal_date", *RECORD_FIELDS)
        .agg(
            F.count("*").alias("rows"),
            F.count_distinct("seq").alias("records"),
            F.max("seq").alias("last_seq"),
        )
    )
    daily_counts = payloads.groupBy("id", "journal_date").agg(
        F.sum("rows").alias("row_count"),
        F.sum("records").alias("record_count"),
        F.count("*").alias("image_count"),
        F.max("last_seq").alias("winner_seq"),
    )
    kind = F.when(F.col("image_count") > 1, "conflict").when(
        F.col("record_count") > 1, "resent"
    )
    duplicates = daily_counts.filter(F.col("row_count") > 1)
    return duplicates.withColumn("conflict_kind", kind.otherwise("stored_twice"))


def diff_reissues(journal: DataFrame, reissues: DataFrame) -> DataFrame:
    """Return the payloads that reissued days would add or remove, with counts before and after."""
    original = journal.filter(
        F.col("journal_date").isin(distinct_days(reissues, "journal_date"))
    )
    columns = ["journal_date", *RECORD_FIELDS]
    return multiset_diff(original.select(*columns), reissues.select(*columns))


def sample_daily_ids(journal: DataFrame, per_day: int, seed: int) -> DataFrame:
    """Return a deterministic sample of accounts per day, numbered in id order.

    ``day_ids`` is the number of distinct ids the day's sample was taken from.
    """
    sampled = sample_distinct(journal, "journal_date", "id", per_day, seed)
    row_number = F.row_number().over(Window.partitionBy("journal_date").orderBy("id"))
    return sampled.select(
        "journal_date",
        row_number.alias("pick_no"),
        "id",
        F.col("population").alias("day_ids"),
    )
