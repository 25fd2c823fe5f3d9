"""Date expressions."""

import json
from bisect import bisect_left
from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

_ISO_DAY = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def day_literal(day: date | None) -> Column:
    """Return a date literal, or a date-typed null if ``day`` is None."""
    return F.lit(day).cast("date")


def parse_day(text: Column) -> Column:
    """Parse a ``yyyy-MM-dd`` string, returning null for other formats and invalid dates."""
    return F.when(text.rlike(_ISO_DAY), text.try_cast("date"))


def folder_label(day: Column) -> Column:
    """Return the partition directory name for a date, such as ``date=2025-01-31``."""
    return F.concat(F.lit("date="), day.cast("string"))


def is_after(day: Column, watermark: date | None) -> Column:
    """Return whether ``day`` is after the watermark; always true if the watermark is None."""
    return F.lit(True) if watermark is None else day > F.lit(watermark)


def week_start(day: Column) -> Column:
    """Return the Monday of the week containing ``day``."""
    return F.date_sub(day, F.weekday(day))


def explode_date_range(start: Column, end: Column) -> Column:
    """Generate one row per date from ``start`` to ``end``, inclusive."""
    return F.explode(F.when(start <= end, F.sequence(start, end)))


def count_dates_before(day: Column, dates: Sequence[date]) -> Column:
    """Count the entries in ``dates`` (sorted ascending) that are before ``day``.

    Uses a literal lookup array with one entry per day from the first date to the last, so the
    per-row cost does not grow with the number of dates.
    """
    if not dates:
        return F.lit(0)
    start = dates[0]
    num_days = (dates[-1] - dates[0]).days + 1
    counts = [
        *(bisect_left(dates, start + timedelta(i)) for i in range(num_days)),
        len(dates),
    ]
    offset = F.datediff(day, F.lit(start))
    clamped_offset = (
        F.when(offset < 0, 0).when(offset > num_days, num_days).otherwise(offset)
    )
    return F.get(_array_literal(counts, "int"), clamped_offset)


def date_at(index: Column, dates: Sequence[date]) -> Column:
    """Return the date at a zero-based index, or null if the index is out of bounds."""
    return F.get(_array_literal(dates, "date"), index)


def first_on_or_after(day: Column, dates: Sequence[date]) -> Column:
    """Look up the earliest of ``dates`` (sorted ascending) on or after ``day``, without a join."""
    return date_at(count_dates_before(day, dates), dates)


def last_on_or_before(day: Column, dates: Sequence[date]) -> Column:
    """Look up the latest of ``dates`` (sorted ascending) on or before ``day``, without a join."""
    return date_at(count_dates_before(F.date_add(day, 1), dates) - 1, dates)


def _array_literal(values: Sequence, element_type: str) -> Column:
    """Build a large array as a single constant; ``lit`` would create one expression per element."""
    return F.from_json(
        F.lit(json.dumps(list(values), default=str)), f"array<{element_type}>"
    )
