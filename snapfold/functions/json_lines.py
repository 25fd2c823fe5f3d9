"""Strict parsing of JSON Lines text with built-in expressions.

Spark's JSON reader is too permissive for an external feed: it ignores text after the closing
brace, expands an array into multiple records, parses dates leniently, and reports truncated
lines and type mismatches in the same way. These expressions distinguish between those cases.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StringType, StructType

from snapfold.schema import build_schema

PARSE_ERROR = "_parse_error"

_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": PARSE_ERROR,
}
_STRING_TAG = " "
_NUMBER_TAG = "#"
_END_MARKER = "end"

# Captures the next number that is not inside a string or in key position, and the text before it.
_NEXT_NUMBER = (
    r'\G((?:[^"0-9-]++|"[^"]*+")*+)'
    r"((?>-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?))(?!\s*:)"
)
_TAGGED_VALUE = rf'("){_STRING_TAG}((?:[^"\\]++|\\.)*+")|"{_NUMBER_TAG}([^"]*+)"'


def is_blank(line: Column) -> Column:
    """Return whether a line is empty or contains only whitespace."""
    return F.btrim(line, F.lit(" \t\n\x0b\f\r")) == ""


def parse_fields(line: Column, schema: StructType) -> Column:
    """Parse a line into a struct whose ``PARSE_ERROR`` field is set on any parse failure."""
    return F.from_json(
        line, build_schema(schema, **{PARSE_ERROR: StringType()}), _OPTIONS
    )


def parse_field_tokens(line: Column, field_names: list[str]) -> Column:
    """Parse the given fields into a struct of tokens; null unless the line is one JSON object.

    A token is a string's content or a number's raw text, prefixed with a type tag, or else JSON
    text whose nested values are tagged the same way. This keeps ``7`` and ``"7"`` distinct and
    avoids rounding numbers or rejecting them as too long.
    """
    tagged_schema = build_schema(
        **{
            key: StringType()
            for key in [*(_STRING_TAG + name for name in field_names), _END_MARKER]
        }
    )
    output_schema = build_schema(
        **{key: StringType() for key in [*field_names, f"_{_END_MARKER}"]}
    )
    return _parse_tagged(line, tagged_schema).cast(output_schema)


def parse_member_tokens(line: Column) -> Column:
    """Return a JSON object's (key, value) tokens in source order, or null for any other line."""
    return F.map_entries(_parse_tagged(line, MapType(StringType(), StringType())))


def string_content(token: Column) -> Column:
    """Return the unescaped text of a string token, or the raw text of a number token."""
    return F.substr(token, F.lit(len(_STRING_TAG) + 1))


def token_text(token: Column) -> Column:
    """Return the content of a string token, or the JSON text of any other token."""
    untagged = F.regexp_replace(token, _TAGGED_VALUE, "$1$2$3")
    is_scalar = token.startswith(_STRING_TAG) | token.startswith(_NUMBER_TAG)
    return F.when(is_scalar, string_content(token)).otherwise(untagged)


def token_type(token: Column) -> Column:
    """Return a token's JSON type, classifying numbers as ``integer`` or ``fraction``."""
    return (
        F.when(token.isNull(), "null")
        .when(token.startswith(_STRING_TAG), "string")
        .when(token.isin("true", "false"), "boolean")
        .when(token.startswith("["), "array")
        .when(token.startswith("{"), "object")
        .when(token.rlike(rf"\A{_NUMBER_TAG}-?[0-9]+\z"), "integer")
        .otherwise("fraction")
    )


def _tag_values(line: Column) -> Column:
    """Insert a space after every unescaped quote and convert each number to a tagged string.

    After an opening quote the space tags the string; after a closing quote it is just whitespace.
    """
    for old, new in ((r"\\", r"\u005c"), (r"\"", r"\u0022"), ('"', f'"{_STRING_TAG}')):
        line = F.replace(line, F.lit(old), F.lit(new))
    return F.regexp_replace(line, _NEXT_NUMBER, f'$1"{_NUMBER_TAG}$2"')


def _parse_tagged(line: Column, object_type: DataType) -> Column:
    """Tag a line's values and parse it as exactly one JSON object, returning null on failure.

    The line is wrapped in an array, followed by an end marker. The marker parses as the second
    element only if the line is a single complete value. Input cannot spoof the marker because all
    input keys are tagged.
    """
    wrapped = F.concat(
        F.lit('{"items":['), _tag_values(line), F.lit(f',{{"{_END_MARKER}":""}}]}}')
    )

    def is_single_object(parsed: Column) -> Column:
        return (
            parsed[PARSE_ERROR].isNull()
            & F.get(parsed["items"], 1)[_END_MARKER].isNotNull()
        )

    # Filter a single-element array so validation and extraction share one parse.
    parsed = F.array(parse_fields(wrapped, build_schema(items=ArrayType(object_type))))
    return F.get(F.get(F.filter(parsed, is_single_object), 0)["items"], 0)
