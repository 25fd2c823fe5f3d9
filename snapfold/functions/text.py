"""Text expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def normalize_text(text: Column) -> Column:
    """Trim spaces and lowercase the text, without stripping accents or normalizing Unicode."""
    return F.lower(F.trim(text))


def whole_number(text: Column) -> Column:
    """Parse a string of one to nine ASCII digits as a long, returning null for anything else."""
    return F.when(text.rlike(r"\A[0-9]{1,9}\z"), text.try_cast("long"))
