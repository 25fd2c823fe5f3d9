"""Expressions for struct columns."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def flatten_struct(
    struct_col: str, fields: Sequence[str], prefix: str | None = None
) -> list[Column]:
    """Flatten fields into ``<prefix>_<field>`` columns. The prefix defaults to ``struct_col``."""
    return [
        F.col(struct_col)[field].alias(f"{prefix or struct_col}_{field}")
        for field in fields
    ]
