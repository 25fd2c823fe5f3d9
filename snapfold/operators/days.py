"""Look up the days that a table covers.

These run a job and return Python values. The calendar bounds their size, whatever the table's is,
and as literals they let later filters reach the scan.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapfold.functions.dates import day_literal, is_after


def distinct_days(rows: DataFrame, day: Column | str) -> list[date]:
    """The days that hold at least one row, oldest first."""
    return sorted(row[0] for row in rows.select(day).dropna().distinct().collect())


def day_range(rows: DataFrame, day: str) -> tuple[date | None, date | None]:
    """The oldest and the newest day; both are ``None`` for an empty table."""
    first, last = rows.agg(F.min(day), F.max(day)).first()
    return first, last


def newest_day(rows: DataFrame, day: str) -> date | None:
    """The newest day, or ``None`` for an empty table."""
    return day_range(rows, day)[1]


def filter_version(history: DataFrame, version: date | None) -> DataFrame:
    """The rows of one version of a snapshot history; none if there is no version."""
    return history.filter(F.col("snapshot_date") == day_literal(version))


def filter_latest_version(history: DataFrame) -> DataFrame:
    """The rows of a snapshot history's newest version."""
    return filter_version(history, newest_day(history, "snapshot_date"))


def filter_after_watermark(journal: DataFrame, mark: date | None) -> DataFrame:
    """The journal rows that a snapshot dated ``mark`` has not folded in."""
    return journal.filter(is_after(F.col("journal_date"), mark))
