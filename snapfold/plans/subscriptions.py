"""Validate and publish editions of the plan dimension, and join records to it."""

import logging
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DateType

from snapfold.functions.dates import day_literal
from snapfold.functions.maps import map_from_pairs
from snapfold.operators.joins import (
    broadcast_if_small,
    enrich,
    enrich_with_match_flag,
    coalesce_if_small,
)
from snapfold.schema import PLAN_SCHEMA, build_schema
from snapfold.sources.batches import BatchTable
from snapfold.sources.dimension import (
    validation_errors,
    read_dimension,
    replace_dimension,
    write_dimension,
)
from snapfold.sources.filesystem import has_marker
from snapfold.sources.literals import from_rows

log = logging.getLogger(__name__)

_KEY = ["subscription"]
_REQUIRED = [*_KEY, "number_of_channels"]
_AUDIT_ROW_SCHEMA = build_schema(
    PLAN_SCHEMA, edition_date=DateType(), accepted=BooleanType()
)


def with_plan_terms(records: DataFrame, plans: DataFrame) -> DataFrame:
    """Inner join records to plans on the exact plan name, adding the plan's terms."""
    return enrich(records, plans, _KEY)


def filter_known_plans(records: DataFrame, plans: DataFrame) -> DataFrame:
    """Return the records whose subscription exactly matches a known plan."""
    matched = records.join(broadcast_if_small(plans.select(*_KEY)), _KEY, "left_semi")
    return matched.select(*records.columns)


def flag_known_plan(records: DataFrame, plans: DataFrame) -> DataFrame:
    """Add a ``has_plan`` flag that is true when the subscription exactly matches a known plan."""
    return enrich_with_match_flag(records, plans.select(*_KEY), _KEY, "has_plan")


def filter_valid_records(records: DataFrame, plans: DataFrame) -> DataFrame:
    """Return the records that have a non-null account id and a known plan."""
    return filter_known_plans(records.filter(F.col("id").isNotNull()), plans)


def publish_plans(
    plans: DataFrame, path: str, channels_column: str = "number_of_channels"
) -> None:
    """Overwrite the plan dimension, or raise ``InvalidDimensionError`` and leave it unchanged.

    Every plan must have a unique name and a channel count, which is stored as ``channels_column``.
    """
    rows = plans.select(*PLAN_SCHEMA.names).withColumnRenamed(
        "number_of_channels", channels_column
    )
    write_dimension(rows, path, _KEY, [channels_column])


def edition_plans(editions: DataFrame, edition_date: date | None) -> DataFrame:
    """Return one plan edition as dimension rows, converting its add-on entries to a map."""
    extras = map_from_pairs(F.col("extras"), "extra", "amount")
    plans = editions.filter(F.col("edition_date") == day_literal(edition_date))
    return plans.withColumn("extras", extras).select(*PLAN_SCHEMA.names)


def validate_editions(editions: DataFrame) -> dict[date, list[str]]:
    """Return each plan edition's validation errors, oldest first, using a single aggregation."""
    errors = (
        coalesce_if_small(editions)
        .groupBy("edition_date")
        .agg(validation_errors(_KEY, _REQUIRED))
    )
    return dict(sorted(errors.dropna().collect()))


def list_valid_editions(editions: DataFrame) -> list[date]:
    """Return the dates of the plan editions that pass validation, oldest first."""
    return [
        edition for edition, errors in validate_editions(editions).items() if not errors
    ]


def submit_editions(editions: DataFrame, path: str, audit_path: str) -> DataFrame:
    """Submit all plan editions, oldest first, and return the audit trail stored at ``audit_path``.

    Rejected editions are logged with their errors. The audit trail records each validation result
    with the resulting dimension, or with a row of nulls if none has been published yet. Only an
    accepted edition changes the dimension, so it is batched with the rejected editions that follow
    it and the dimension is read once per batch.
    """
    spark, batches = editions.sparkSession, []
    for edition, errors in validate_editions(editions).items():
        if errors:
            log.warning("Rejected the plan list of %s: %s", edition, "; ".join(errors))
        if not (errors and batches):
            batches.append({})
        batches[-1][edition] = not errors

    audit = BatchTable(spark, audit_path, _AUDIT_ROW_SCHEMA)
    for batch_id, results in enumerate(batches):
        if results[first_edition := min(results)]:
            replace_dimension(edition_plans(editions, first_edition), path)
        is_published = has_marker(spark, path)
        plans = (
            read_dimension(spark, path)
            if is_published
            else from_rows(spark, [{}], PLAN_SCHEMA)
        )
        result_map = F.map_from_arrays(
            F.lit(list(results)), F.lit(list(results.values()))
        )
        audit.write(
            plans.select("*", F.explode(result_map).alias("edition_date", "accepted")),
            batch_id,
        )
    return audit.read_all()
