"""Parse raw JSON lines into typed records without failing on malformed input."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    NumericType,
    StringType,
    StructType,
)

from snapfold.functions.barriers import evaluate_once
from snapfold.functions.dates import parse_day
from snapfold.functions.json_lines import (
    PARSE_ERROR,
    parse_field_tokens,
    is_blank,
    parse_fields,
    string_content,
    token_text,
    token_type,
)
from snapfold.schema import build_schema

# Possible first characters when Spark's parser stringifies a number or an array that may hold one.
_NUMBER_STARTS = [ord(char) for char in '0123456789-"[']


def drop_blank_lines(lines: DataFrame) -> DataFrame:
    """Drop rows whose ``raw_line`` is empty or contains only whitespace."""
    return lines.filter(~is_blank(F.col("raw_line")))


def parse_lines(lines: DataFrame, schema: StructType) -> DataFrame:
    """Parse ``raw_line`` and append the fields of ``schema`` plus two validation flags.

    ``is_broken`` marks a line that is not exactly one JSON object; all its fields are null.
    ``is_mistyped`` marks an object with a type mismatch in a numeric, boolean or date field; only
    that field is null. Keys are case-sensitive, unknown keys are ignored, and duplicate keys take
    the last value. A string field stores non-string values as JSON text, preserving the original
    formatting of numbers.

    Flat, well-typed lines take a fast path and are parsed once. Only the rest are parsed again.
    """
    line = F.col("raw_line")
    types = {field.name: field.dataType for field in schema}
    date_cols = [name for name, dtype in types.items() if isinstance(dtype, DateType)]
    string_cols = [
        name for name, dtype in types.items() if isinstance(dtype, StringType)
    ]
    scalar_cols = [
        name
        for name, dtype in types.items()
        if isinstance(dtype, NumericType | BooleanType)
    ]

    fast_parse = parse_fields(
        line, build_schema(**types | dict.fromkeys(date_cols, StringType()))
    )
    fields = F.col("_fields")
    tokens = F.col("_tokens")
    fast_path = F.col("_plain")
    is_flat = line.endswith("}") & (
        F.octet_length(F.substring_index(line, "}", 1)) == F.octet_length(line) - 1
    )
    is_simple = fields.isNotNull() & fields[PARSE_ERROR].isNull() & is_flat
    for name in string_cols:
        is_simple &= fields[name].isNull() | ~F.ascii(fields[name]).isin(_NUMBER_STARTS)
    parsed = lines.withColumn("_fields", evaluate_once(fast_parse)).withColumn(
        "_plain", is_simple
    )
    fallback_parse = F.when(
        ~fast_path, parse_field_tokens(line, [*scalar_cols, *string_cols, *date_cols])
    )
    parsed = parsed.withColumn("_tokens", evaluate_once(fallback_parse))

    is_object = fast_path | tokens.isNotNull()
    values = {name: F.when(is_object, fields[name]) for name in types}
    for name in [*string_cols, *date_cols]:
        values[name] = F.when(fast_path, fields[name]).otherwise(
            token_text(tokens[name])
        )
    raw_values = {name: values[name] for name in date_cols} | {
        name: tokens[name] for name in scalar_cols
    }
    for name in date_cols:
        values[name] = parse_day(values[name])
    for name in scalar_cols:
        values[name] = F.when(fast_path, fields[name]).otherwise(
            _parse_scalar(tokens[name], types[name])
        )

    is_mistyped = F.lit(False)
    for name, raw_value in raw_values.items():
        is_mistyped |= raw_value.isNotNull() & values[name].isNull()
    return parsed.select(
        *lines.columns,
        *(value.alias(name) for name, value in values.items()),
        (~is_object).alias("is_broken"),
        is_mistyped.alias("is_mistyped"),
    )


def _parse_scalar(token: Column, dtype: DataType) -> Column:
    if isinstance(dtype, BooleanType):
        return F.when(token.isin("true", "false"), token == "true")
    is_number = token_type(token).isin("integer", "fraction")
    return F.when(is_number, string_content(token).try_cast(dtype))
