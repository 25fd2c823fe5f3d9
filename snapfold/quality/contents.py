"""Data quality checks on record contents: JSON keys, types, distributions and cost outliers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapfold.functions.json_lines import (
    parse_member_tokens,
    string_content,
    token_type,
)
from snapfold.functions.maps import map_from_pairs
from snapfold.operators.joins import broadcast_if_small
from snapfold.operators.medians import histogram_median
from snapfold.plans.subscriptions import filter_known_plans
from snapfold.schema import RECORD_FIELDS
from snapfold.sources.workspace import materialize


def profile_json_fields(lines: DataFrame) -> DataFrame:
    """Return the line count and first and last date seen for each top-level key and JSON type.

    Lines that aren't a single JSON object are skipped, and duplicate keys use the last value.
    Most lines share a few schemas, so lines are aggregated by schema before fields are exploded.
    """

    def describe_field(member: Column) -> Column:
        name = string_content(member["key"])
        json_type = token_type(member["value"])
        return F.struct(name.alias("name"), json_type.alias("kind"))

    line_schema = F.transform(parse_member_tokens(F.col("raw_line")), describe_field)
    fields = F.explode(map_from_pairs(F.col("shape"), "name", "kind"))
    return (
        lines.groupBy("journal_date", line_schema.alias("shape"))
        .count()
        .select("journal_date", "count", fields.alias("field_name", "json_type"))
        .groupBy("field_name", "json_type")
        .agg(
            F.sum("count").alias("line_count"),
            F.min("journal_date").alias("first_day"),
            F.max("journal_date").alias("last_day"),
        )
        .withColumn("in_schema", F.col("field_name").isin(*RECORD_FIELDS))
    )


def profile_fields(journal: DataFrame) -> DataFrame:
    """Return the null count, exact distinct count and most frequent value per day and field.

    All fields are counted in a single pass, and only distinct values are cast to strings.
    """
    grouping_sets = [["journal_date", name] for name in RECORD_FIELDS]
    field_name = F.coalesce(
        *(F.when(F.grouping(name) == 0, name) for name in RECORD_FIELDS)
    )
    frequencies = (
        journal.groupingSets(grouping_sets, "journal_date", *RECORD_FIELDS)
        .agg(field_name.alias("field_name"), F.count("*").alias("rows"))
        .withColumn(
            "value", F.coalesce(*(F.col(name).cast("string") for name in RECORD_FIELDS))
        )
    )
    row_count, value = F.col("rows"), F.col("value")
    most_frequent = F.min(
        F.when(value.isNotNull(), F.struct((-row_count).alias("rank"), value))
    )
    return frequencies.groupBy("journal_date", "field_name").agg(
        F.sum(row_count).alias("row_count"),
        F.sum(F.when(value.isNull(), row_count).otherwise(0)).alias("null_count"),
        F.count(value).alias("distinct_count"),
        most_frequent["value"].alias("top_value"),
        F.zeroifnull(-most_frequent["rank"]).alias("top_count"),
    )


def find_cost_outliers(
    journal: DataFrame, plans: DataFrame, threshold: float
) -> DataFrame:
    """Return distinct records whose cost is more than ``threshold`` MADs from their plan's median.

    The median absolute deviation (MAD) is floored at 1 and returned as ``spread``. Both medians are
    exact, robust to outliers, and computed from a single cost histogram per plan.
    """
    plan_key = ["subscription"]
    costs = journal.filter(F.col("cost").isNotNull()).select(
        "seq", "id", "journal_date", "subscription", "cost"
    )
    grouped = filter_known_plans(costs, plans).groupBy(*plan_key, "cost")
    histogram = materialize(
        grouped.agg(F.count_distinct("seq").alias("records")), "costs"
    )
    medians = histogram_median(histogram, plan_key, "cost", "records", "median_cost")

    deviation = F.abs(F.col("cost") - F.col("median_cost"))
    deviations = (
        histogram.join(broadcast_if_small(medians, bounded_by=plans), plan_key)
        .groupBy(*plan_key, "median_cost", deviation.alias("deviation"))
        .agg(F.sum("records").alias("records"))
    )
    stats = histogram_median(
        deviations, [*plan_key, "median_cost"], "deviation", "records", "spread"
    )
    stats = stats.withColumn("spread", F.greatest("spread", F.lit(1.0)))
    joined = costs.join(broadcast_if_small(stats, bounded_by=plans), plan_key)
    outliers = joined.filter(deviation > threshold * F.col("spread"))
    return outliers.select(*costs.columns, "median_cost", "spread").distinct()
