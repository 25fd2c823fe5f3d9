"""Fixed schemas for the subscription stores, and column names shared across jobs."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
)


def build_schema(*schemas: StructType, **columns: DataType) -> StructType:
    """Concatenate schemas and append the named nullable columns."""
    base_fields = [field for schema in schemas for field in schema]
    return StructType(
        base_fields + [StructField(name, dtype) for name, dtype in columns.items()]
    )


# A record holds the full state of an account; all fields are nullable.
RECORD_SCHEMA = build_schema(
    id=LongType(),
    active=BooleanType(),
    subscription=StringType(),
    customer_first_name=StringType(),
    customer_last_name=StringType(),
    cost=LongType(),
    start_date=DateType(),
    end_date=DateType(),
)
SEQUENCED_RECORD_SCHEMA = build_schema(RECORD_SCHEMA, seq=LongType())
PLAN_TERMS_SCHEMA = build_schema(
    number_of_channels=LongType(), extras=MapType(StringType(), StringType())
)
PLAN_SCHEMA = build_schema(build_schema(subscription=StringType()), PLAN_TERMS_SCHEMA)
SNAPSHOT_SCHEMA = build_schema(RECORD_SCHEMA, PLAN_TERMS_SCHEMA)

RECORD_FIELDS = tuple(RECORD_SCHEMA.names)
SNAPSHOT_FIELDS = tuple(SNAPSHOT_SCHEMA.names)
SNAPSHOT_VALUE_FIELDS = tuple(name for name in SNAPSHOT_FIELDS if name != "id")

# The newer record has the later journal date; ties go to the higher delivery sequence number.
RECENCY_COLUMNS = ("journal_date", "seq")
