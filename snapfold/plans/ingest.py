"""Parse raw journal lines and quarantine those that a refresh would drop or corrupt."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StringType, StructType

from snapfold.functions.json_lines import is_blank
from snapfold.operators.parsing import parse_lines, drop_blank_lines
from snapfold.plans.subscriptions import flag_known_plan
from snapfold.schema import RECORD_SCHEMA, build_schema
from snapfold.sources import dated
from snapfold.sources.journal import Journal
from snapfold.sources.workspace import ScratchSpace

log = logging.getLogger(__name__)

TYPED_LINE_SCHEMA = build_schema(
    build_schema(line_id=LongType()), RECORD_SCHEMA, is_broken=BooleanType()
)
REJECTED_LINE_SCHEMA = build_schema(
    line_id=LongType(), reason=StringType(), raw_line=StringType()
)


@dataclass(frozen=True)
class ValidationReport:
    """Line counts by validation result. The three counts sum to the number of input lines."""

    accepted: int
    rejected: int
    blank: int


def ingest_lines(lines: DataFrame, path: str) -> None:
    """Write one typed row per non-blank line to Parquet, partitioned by journal date."""
    non_blank = dated.with_partition_column(drop_blank_lines(lines), "journal_date")
    # Range partitioning balances parsing even when dates are skewed, and writes few files per day.
    balanced = non_blank.repartitionByRange(dated.PARTITION_COLUMN, "line_id")
    parsed = parse_lines(balanced, RECORD_SCHEMA).select(
        *TYPED_LINE_SCHEMA.names, dated.PARTITION_COLUMN
    )
    dated.dynamic_overwrite_writer(parsed).parquet(path)


def with_rejection_reason(lines: DataFrame, plans: DataFrame) -> DataFrame:
    """Add a ``reason`` column with each line's first failed check, or null if the line is valid."""
    reason = (
        F.when(is_blank(F.col("raw_line")), "blank")
        .when(F.col("is_broken"), "broken")
        .when(F.col("is_mistyped"), "bad_field")
        .when(F.col("id").isNull(), "no_id")
        .when(F.col("subscription").isNull(), "no_plan")
        .when(~F.col("has_plan"), "unknown_plan")
    )
    parsed = flag_known_plan(parse_lines(lines, RECORD_SCHEMA), plans)
    return parsed.select(*lines.columns, reason.alias("reason"))


def validate_and_store_lines(
    lines: DataFrame, plans: DataFrame, journal_path: str, quarantine_path: str
) -> ValidationReport:
    """Write valid lines unchanged to the journal and quarantine rejected lines with a reason.

    Every date partition in the input is overwritten in both outputs, even if it ends up empty. A
    line accepted on a rerun, e.g. after its plan is added, is therefore removed from quarantine.
    """
    spark = lines.sparkSession
    reason = F.col("reason")
    conditions = is_accepted, is_rejected, _ = (
        reason.isNull(),
        reason != "blank",
        reason == "blank",
    )
    journal = Journal(spark, journal_path)
    with ScratchSpace(spark, "screening") as scratch:
        validated = scratch.table(with_rejection_reason(lines, plans))
        counts = (
            validated.groupBy("journal_date")
            .agg(*map(F.count_if, conditions))
            .collect()
        )
        journal.write_lines(validated.filter(is_accepted), ["line_id"])
        dated.write_parquet_days(
            validated.filter(is_rejected), quarantine_path, "journal_date"
        )
    journal.empty(day for day, accepted, _, _ in counts if not accepted)
    clean_days = (day for day, _, rejected, _ in counts if not rejected)
    dated.truncate_partitions(
        spark, quarantine_path, clean_days, REJECTED_LINE_SCHEMA, "parquet"
    )
    report = ValidationReport(
        *(sum(row[index] for row in counts) for index in (1, 2, 3))
    )
    log.info("Screened lines into %s: %s", journal_path, report)
    return report


def read_daily_lines(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the parsed or quarantined lines at ``path``, including their ``journal_date``."""
    days = dated.list_days(spark, path)
    return dated.read_parquet_days(spark, path, schema, "journal_date", days)
