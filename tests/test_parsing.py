"""Tests for strict parsing of journal lines. All lines, valid or corrupted, are synthetic."""

import json
import random
import re
from datetime import date

import pytest
from pyspark.sql import functions as F

from snapfold.operators.parsing import parse_lines
from snapfold.plans import ingest
from snapfold.quality.contents import profile_json_fields
from snapfold.schema import RECORD_SCHEMA, RECORD_FIELDS
from snapfold.sources.journal import READ_MODES, Journal
from tests.helpers import bag, may_date, table

VALID_LINE = (
    '{"id": 17, "active": true, "subscription": "F\\u0069r", "customer_first_name": "Zoé \\"}",'
    ' "customer_last_name": null, "cost": -60, "start_date": "2024-02-29", "tags": [{"id": 1.5}]}'
)
EDGE_CASE_LINES = [
    '{"id": 1, "id": 2}',
    '{"id": "x", "id": 2, "cost": 3, "cost": "y"}',
    '{"id": 1, "id": null, "subscription": "a", "subscription": "b"}',
    '{"id": 9223372036854775807, "cost": -9223372036854775809}',
    '{"id": 1e2, "cost": -0, "active": "true"}',
    '{"id": 01}',
    '{"id": 1,}',
    '{"id": NaN}',
    '{"id": "", "active": "", "subscription": "", "start_date": ""}',
    '{"id": [1], "cost": {"cost": 2}, "subscription": "Fir"}',
    '{"\\u0069d": 5, "ID": 6, "end": "", "_parse_error": "x"}',
    '{"id": 1}, {"end": ""}',
    '{"id": 1}]}',
    '{" id": 1, "cost": " 2", "note": {"a\\\\": "\\\\\\""}}',
    '{"start_date": "2023-02-29", "end_date": "2023-01-01T00:00"}',
    '{"start_date": " 2023-01-01", "end_date": "0000-01-01"}',
    '{"start_date": "0001-01-01", "end_date": "9999-12-31"}\r',
    '{"id": 1, "note": %s, "cost": 2}' % ("9" * 1200),
    '{"id": %s, "subscription": "Fir", "end_date": "2025-01-01"}' % ("9" * 1200),
    '{"id": 1, 2: 3}',
    '{"id": 1., "cost": {}}',
    '{"id": -, "cost": {}}',
    '{"id": "#1", "subscription": "#2", "customer_last_name": "3rd \\"#4\\""}',
    "[]",
    "true",
]


def expected_row(line: str) -> tuple:
    """Parse a line with Python's JSON parser, applying the same type rules as `parse_lines`."""

    def reject_constant(constant):
        raise ValueError(constant)

    try:
        fields = json.loads(line, parse_constant=reject_constant)
    except ValueError:
        fields = None
    if not isinstance(fields, dict):
        return (line, *[None] * len(RECORD_FIELDS), True, False)
    values = {name: typed(name, fields.get(name)) for name in RECORD_FIELDS}
    is_mistyped = any(
        values[name] is None and fields.get(name) is not None for name in values
    )
    return (line, *values.values(), False, is_mistyped)


def typed(name: str, value):
    if name in ("id", "cost"):
        return value if type(value) is int and -(2**63) <= value < 2**63 else None
    if name == "active":
        return value if isinstance(value, bool) else None
    if name.endswith("_date"):
        try:
            return (
                date.fromisoformat(value)
                if re.fullmatch(r"\d{4}-\d\d-\d\d", value)
                else None
            )
        except (TypeError, ValueError):
            return None
    return value if value is None or isinstance(value, str) else json.dumps(value)


def make_corrupted_lines() -> list[str]:
    """Corrupt VALID_LINE at each position by truncating it or deleting or inserting a character."""
    rng = random.Random(0)
    positions = range(1, len(VALID_LINE) + 1)
    noise_chars = '{}[]",:\\ 0.e'
    return [
        *(VALID_LINE[:pos] for pos in positions),
        *(VALID_LINE[: pos - 1] + VALID_LINE[pos:] for pos in positions),
        *(
            VALID_LINE[:pos] + rng.choice(noise_chars) + VALID_LINE[pos:]
            for pos in positions
        ),
    ]


@pytest.mark.parametrize(
    "lines", [EDGE_CASE_LINES, make_corrupted_lines()], ids=["awkward", "damaged"]
)
def test_parse_lines_matches_python_json_parser(spark, lines):
    parsed = parse_lines(table(spark, "raw_line string", zip(lines)), RECORD_SCHEMA)
    assert bag(parsed) == bag(map(expected_row, lines))


def test_string_fields_keep_non_string_values_as_json_text(spark):
    line = '{"subscription": ["Fir"], "customer_first_name": 12, "customer_last_name": {"a":true}}'
    row = parse_lines(table(spark, "raw_line string", [(line,)]), RECORD_SCHEMA).first()
    values = (row.subscription, row.customer_first_name, row.customer_last_name)
    assert values == ('["Fir"]', "12", '{"a":true}')


def test_string_fields_preserve_numeric_literals(spark):
    values = ["1e2", "12345678901234567890.123", "1e400", "-0", "1.50", "9" * 1200]
    values += ['[1e2,"#3"," a\\"",1.0]', '{"k":[1E+2,null]}']
    lines = [(f'{{"id": 7, "customer_last_name": {value}}}',) for value in values]
    parsed = parse_lines(table(spark, "raw_line string", lines), RECORD_SCHEMA)
    actual = parsed.select("id", "customer_last_name", "is_broken", "is_mistyped")
    assert bag(actual) == bag((7, value, False, False) for value in values)


def test_profile_uses_last_type_of_duplicate_key(spark):
    lines = [
        (may_date(1), '{"a": 1, "b": 1.0, "a": "1"}'),
        (may_date(2), '{"a": "x"}'),
        (may_date(3), "[1]"),
    ]
    profile = profile_json_fields(
        table(spark, "journal_date date, raw_line string", lines)
    )
    assert bag(profile) == bag(
        [
            ("a", "string", 2, may_date(1), may_date(2), False),
            ("b", "fraction", 1, may_date(1), may_date(1), False),
        ]
    )


def test_profile_preserves_quotes_backslashes_and_spaces_in_keys(spark):
    keys = ['"', '" a', "\\", '\\"', " id", "", "end", "é"]
    line = json.dumps(dict.fromkeys(keys, '\\"'))
    profile = profile_json_fields(
        table(spark, "journal_date date, raw_line string", [(may_date(1), line)])
    )
    assert bag(profile.select("field_name", "json_type")) == bag(
        (key, "string") for key in keys
    )


def test_validation_stores_every_non_blank_line_unchanged(
    spark, odd_tables, odd_rows, tmp_path
):
    journal = str(tmp_path / "journal")
    quarantine = str(tmp_path / "quarantine")
    report = ingest.validate_and_store_lines(
        odd_tables.lines, odd_tables.plans, journal, quarantine
    )

    accepted = bag(Journal(spark, journal).lines().select("journal_date", "raw_line"))
    quarantined = ingest.read_daily_lines(
        spark, quarantine, ingest.REJECTED_LINE_SCHEMA
    )
    rejected = bag(quarantined.select("journal_date", "raw_line"))
    lines = [
        (row["journal_date"], row["raw_line"]) for row in odd_rows["register_lines"]
    ]
    non_blank = bag(line for line in lines if line[1].strip())
    assert accepted + rejected == non_blank
    blank_count = len(lines) - non_blank.total()
    assert report == ingest.ValidationReport(
        accepted.total(), rejected.total(), blank_count
    )


def test_rerun_moves_lines_between_journal_and_quarantine(spark, odd_tables, tmp_path):
    journal = Journal(spark, str(tmp_path / "journal"))
    quarantine = str(tmp_path / "quarantine")
    rows = [(1, may_date(1), '{"id": 1,\n"subscription": "Fir"}')]
    lines = table(spark, "line_id long, journal_date date, raw_line string", rows)
    for plan_exists in (False, True, False):
        plans = odd_tables.plans.filter(F.lit(plan_exists))
        ingest.validate_and_store_lines(lines, plans, journal.root, quarantine)
        quarantined = ingest.read_daily_lines(
            spark, quarantine, ingest.REJECTED_LINE_SCHEMA
        )
        assert quarantined.count() == (not plan_exists)
        for mode in READ_MODES:
            assert [row.id for row in journal.records(mode=mode).collect()] == [
                1
            ] * plan_exists
