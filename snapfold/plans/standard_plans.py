"""Seed data for the plan dimension of a new installation."""

from pyspark.sql import DataFrame, SparkSession

from snapfold.schema import PLAN_SCHEMA
from snapfold.sources.literals import from_rows

# The standard TV plans: name, number of channels, and the amount of each add-on.
STANDARD_PLANS = (
    ("Basic", 50, {}),
    ("Premium", 100, {"HBO": "4", "Cinemax": "3"}),
    (
        "Ultimate",
        200,
        {"HBO": "5", "Cinemax": "4", "Showtime": "3", "Sports Package": "2"},
    ),
    ("Sports", 75, {"Sports Package": "5"}),
    ("Entertainment", 75, {"Showtime": "4", "Kids Package": "3"}),
    ("News", 50, {"CNN": "5", "Fox News": "3"}),
    ("Movies", 100, {"HBO": "5", "Cinemax": "4", "Showtime": "3"}),
    ("Family", 75, {"Kids Package": "5", "DVR": "3"}),
    (
        "Premium Plus",
        200,
        {
            "HBO": "5",
            "Cinemax": "4",
            "Showtime": "4",
            "Sports Package": "3",
            "DVR": "2",
        },
    ),
    ("Custom", 150, {}),
)


def standard_plans(spark: SparkSession) -> DataFrame:
    """Return the standard plans as typed dimension rows, rebalanced to write a single file."""
    rows = [dict(zip(PLAN_SCHEMA.names, plan, strict=True)) for plan in STANDARD_PLANS]
    return from_rows(spark, rows, PLAN_SCHEMA).hint("rebalance")
