"""Optimization barriers that stop Catalyst from duplicating expensive expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def evaluate_once(expr: Column) -> Column:
    """Wrap an expression in a generator so it cannot be inlined into downstream filters."""
    return F.explode(F.array(expr))
