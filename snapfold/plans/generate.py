"""Generate synthetic journal data at any scale for demos and load tests."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from snapfold.functions.draws import random_int, random_choice
from snapfold.operators.joins import broadcast_if_small, coalesce_if_small
from snapfold.operators.running import with_row_number
from snapfold.operators.sampling import permute
from snapfold.plans.standard_plans import STANDARD_PLANS
from snapfold.sources.journal import Journal

# Inclusive ranges for random values. Date ranges are day offsets from the anchor date.
COST_RANGE = (50, 100)
START_RANGE = (-30, 30)
END_RANGE = (30, 365)

_SYLLABLES = "al be cor da el fi gan hal is jo ka lu mer no ra sen ti ul va wyn".split()
_ROWS_PER_TASK = 2_000_000


@dataclass(frozen=True)
class JournalConfig:
    """Generator settings. The same config produces the same records regardless of cluster size.

    Generates ``records_per_day`` records for each of ``days`` days from ``start``. Each day's ids
    are sampled without replacement from 1 to ``accounts``. Subscription start and end dates are
    relative to ``anchor``, which defaults to ``start``.
    """

    start: date
    days: int = 3
    accounts: int = 250
    records_per_day: int = 100
    plans: Sequence[str] = tuple(name for name, _, _ in STANDARD_PLANS)
    seed: int = 0
    anchor: date | None = None

    def __post_init__(self) -> None:
        if not 0 < self.records_per_day <= self.accounts:
            raise ValueError(
                "records_per_day must lie between 1 and the number of accounts."
            )
        if not self.plans:
            raise ValueError("At least one plan is needed.")


def generate_journal(
    spark: SparkSession,
    path: str,
    config: JournalConfig,
    plans: DataFrame | None = None,
) -> Journal:
    """Write synthetic records to the journal at ``path``, overwriting only their partitions."""
    journal = Journal(spark, path)
    journal.write(generate_records(spark, config, plans), ["id"], across_files=False)
    return journal


def generate_records(
    spark: SparkSession, config: JournalConfig, plans: DataFrame | None = None
) -> DataFrame:
    """Return synthetic records with their ``journal_date``. Random values require no shuffle.

    If provided, the ``plans`` table overrides ``config.plans`` and can be of any size.
    """
    seed = F.xxhash64(F.lit(config.seed), "journal_date", "id")
    anchor = F.lit(config.anchor or config.start)

    def random_date(name: str, offsets: tuple[int, int]) -> Column:
        return F.date_add(anchor, random_int(seed, name, *offsets).cast("int")).alias(
            name
        )

    records = _sample_daily_ids(spark, config).select(
        "id",
        random_choice(seed, "active", [True, False]).alias("active"),
        random_choice(seed, "subscription", sorted(config.plans)).alias("subscription"),
        _random_name(seed, "customer_first_name", syllables=2),
        _random_name(seed, "customer_last_name", syllables=3),
        random_int(seed, "cost", *COST_RANGE).alias("cost"),
        random_date("start_date", START_RANGE),
        random_date("end_date", END_RANGE),
        "journal_date",
    )
    return records if plans is None else _with_random_plan(records, plans, seed)


def _with_random_plan(records: DataFrame, plans: DataFrame, seed: Column) -> DataFrame:
    """Assign each record a plan by joining a random index to the plans, numbered by name hash."""
    plan_count = coalesce_if_small(plans).count()
    if not plan_count:
        raise ValueError("At least one plan is needed.")
    names = plans.select("subscription", F.xxhash64("subscription").alias("hash"))
    lookup = with_row_number(
        names.withColumn("list", F.lit("all")), ["list"], ["hash"], "number"
    )
    plan_index = random_int(seed, "subscription", 1, plan_count)
    indexed = records.drop("subscription").withColumn("number", plan_index)
    return indexed.join(broadcast_if_small(lookup, plans), "number").select(
        *records.columns
    )


def _sample_daily_ids(spark: SparkSession, config: JournalConfig) -> DataFrame:
    """Sample ids without replacement by taking a prefix of a different permutation each day."""
    total_rows = config.days * config.records_per_day
    num_partitions = max(
        spark.sparkContext.defaultParallelism, total_rows // _ROWS_PER_TASK
    )
    day_offset = F.call_function(
        "div", F.col("id"), F.lit(config.records_per_day)
    ).cast("int")
    indices = spark.range(total_rows, numPartitions=num_partitions).select(
        F.date_add(F.lit(config.start), day_offset).alias("journal_date"),
        (F.col("id") % config.records_per_day).alias("place"),
    )
    permuted = permute(
        indices,
        "place",
        config.accounts,
        F.xxhash64(F.lit(config.seed), "journal_date"),
    )
    return permuted.select("journal_date", (F.col("place") + 1).alias("id"))


def _random_name(seed: Column, name: str, syllables: int) -> Column:
    parts = [
        random_choice(seed, f"{name} {index}", _SYLLABLES)
        for index in range(1, syllables)
    ]
    first = random_choice(
        seed, name, [syllable.capitalize() for syllable in _SYLLABLES]
    )
    return F.concat(first, *parts).alias(name)
