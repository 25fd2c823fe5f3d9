"""Small test tables covering the data quality issues that the jobs must handle.

All names, records and defects are synthetic.
"""

import json
import random
from datetime import date, datetime, time, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DoubleType, LongType, StringType, TimestampNTZType

from snapfold.schema import PLAN_SCHEMA, RECORD_FIELDS, build_schema
from snapfold.sources.tables import (
    DELIVERED_RECORD_SCHEMA,
    EDITION_ROW_SCHEMA,
    HISTORY_ROW_SCHEMA,
    RAW_LINE_SCHEMA,
)

SCHEMAS = {
    "registers": DELIVERED_RECORD_SCHEMA,
    "register_reissues": DELIVERED_RECORD_SCHEMA,
    "register_lines": RAW_LINE_SCHEMA,
    "subscriptions": PLAN_SCHEMA,
    "subscription_editions": EDITION_ROW_SCHEMA,
    "snapshots": HISTORY_ROW_SCHEMA,
    "snapshot_leftovers": HISTORY_ROW_SCHEMA,
    "customer": build_schema(
        c_custkey=LongType(), c_name=StringType(), c_mktsegment=StringType()
    ),
    "orders": build_schema(
        o_orderkey=LongType(),
        o_custkey=LongType(),
        o_orderstatus=StringType(),
        o_totalprice=DoubleType(),
        o_orderdate=TimestampNTZType(),
        o_orderpriority=StringType(),
    ),
}

_PLANS = {
    "Alder": (10, {}),
    "Birch": (20, {"zoo": "007", "arts": "2", "Éclair": None}),
    "Cedar Max": (20, None),
    "Érable": (40, {"arts": "many", 'say "hi"': "1234567890"}),
    "Fir": (5, {"arts": "3"}),
    "Unsold": (99, {"zoo": "1"}),
}
_PLAN_NAMES = [
    *list(_PLANS)[:-1] * 6,
    None,
    "",
    "alder",
    " Birch",
    "Cedr Max",
    "Retired",
]
_NAMES = [
    "Ana",
    " ana ",
    "ANA",
    "Bo",
    "Zoé",
    "Zoé",
    "李",
    'O"Neil\t}',
    "a\nb\\",
    "😀",
    "",
    None,
]
_IDS = [*range(1, 70), *[7] * 30, None, None, 0, -3, 2**63 - 1, -(2**63)]
_COSTS = [50, 50, 51, 55, 60, 60, 61, 64] * 3 + [None, None, 0, -5, 6000, 9_999_999_999]
_TERM_DAYS = [None, date(1970, 1, 1), date(2099, 12, 31)] + [
    date(2025, 1, 1) + timedelta(days=days) for days in range(0, 500, 5)
]
_JOURNAL_DAYS = [
    date(2025, 1, 20) + timedelta(days=days)
    for days in range(66)
    if days % 11 not in (3, 4, 9)
]
_VERSIONS = [date(2025, 1, 25), date(2025, 2, 9), date(2025, 2, 20), date(2025, 3, 12)]
_MALFORMED_LINES = [
    "",
    " \t ",
    "not json",
    "null",
    "42",
    '"text"',
    "{}",
    '[{"id": 1, "subscription": "Fir"}]',
    '{"id": 2, "subscription": "Fir"',
    '{"id": 3, "subscription": "Fir"} trailing',
    '{"id": 4, "subscription": "Fir"}{"id": 5, "subscription": "Fir"}',
    "{'id': 6, 'subscription': 'Fir'}",
    '  {"id": 8, "subscription": "Fir"}  ',
    '{"id": "9", "subscription": "Fir", "cost": 5}',
    '{"id": 10, "subscription": "Fir", "cost": 5.0}',
    '{"id": 11, "subscription": "Fir", "cost": 9223372036854775808, "active": true}',
    '{"id": 12, "subscription": "Fir", "active": "true", "cost": 7}',
    '{"id": 13, "subscription": "Fir", "active": 1, "end_date": "2025-03-01"}',
    '{"id": 14, "subscription": "Fir", "start_date": "2025-02-30"}',
    '{"id": 15, "subscription": "Fir", "start_date": "2025-2-3", "end_date": 20250203}',
    '{"id": 16, "cost": {"net": [1, {"id": 99}]}, "subscription": "Fir", "active": false}',
    '{"id": 17, "subscription": "Fir", "customer_first_name": 12, "customer_last_name": true}',
    '{"id": 18, "subscription": "F\\u0069r", "Cost": 1, "date": "1999-01-01", "tags": []}',
    '{"ID": 19, "subscription": "Fir", "note": {"text": "} {"}}',
    '{"id": 20, "subscription": ["Fir"], "cost": ""}',
]


def make_tables(seed: int) -> dict[str, list[dict]]:
    """Generate the rows of each table in random order, keyed by table name."""
    rng = random.Random(seed)
    journal = _make_deliveries(rng, 900, _JOURNAL_DAYS, first_seq=7_000_000_000)
    reissue_dates = [
        date(2025, 2, 3),
        date(2025, 3, 1),
        date(2025, 3, 21),
        date(2025, 3, 28),
    ]
    resent_rows = [
        row
        for row in journal
        if row["journal_date"] in reissue_dates and rng.random() < 0.6
    ]
    tables = {
        "registers": journal,
        "register_reissues": resent_rows
        + _make_deliveries(rng, 30, reissue_dates, first_seq=8_000_000_000),
        "register_lines": _make_lines(rng),
        "subscriptions": [_make_plan(name) for name in _PLANS],
        "subscription_editions": _make_editions(),
        "snapshots": _make_history(rng, _VERSIONS),
        "snapshot_leftovers": _make_history(
            rng, [_VERSIONS[-1], date(2025, 3, 20), _JOURNAL_DAYS[-1]]
        ),
        "customer": [
            {
                "c_custkey": key,
                "c_name": rng.choice(_NAMES),
                "c_mktsegment": rng.choice("AB"),
            }
            for key in range(12)
        ],
        "orders": [_make_order(rng, key) for key in range(200)],
    }
    return {name: rng.sample(rows, len(rows)) for name, rows in tables.items()}


def write_tables(tables: dict[str, list[dict]], folder: Path) -> str:
    """Write one Parquet file per table. Omitted tables are written with no rows."""
    folder.mkdir(exist_ok=True)
    for name, schema in SCHEMAS.items():
        arrow_table = pa.Table.from_pylist(
            tables.get(name, []), to_arrow_schema(schema)
        )
        pq.write_table(arrow_table, folder / f"{name}.parquet")
    return str(folder)


def _make_record(rng: random.Random) -> dict:
    field_choices = (
        _IDS,
        [True, True, True, False, None],
        _PLAN_NAMES,
        _NAMES,
        _NAMES,
        _COSTS,
    )
    values = map(rng.choice, (*field_choices, _TERM_DAYS, _TERM_DAYS))
    return dict(zip(RECORD_FIELDS, values, strict=True))


def _make_deliveries(
    rng: random.Random, count: int, days: list[date], first_seq: int
) -> list[dict]:
    """Generate records with out-of-order sequence numbers and arrivals, resends and duplicates."""
    rows = []
    for seq_index in rng.sample(range(count), count):
        day = rng.choice(days)
        delay = timedelta(
            days=rng.choice([0] * 12 + [-1, 1, 2, 5, 30]),
            minutes=rng.randrange(-45, 46, 15),
        )
        new_row = _make_record(rng) | {"journal_date": day}
        new_row["landed_at"] = datetime.combine(day, time()) + delay
        row = rng.choice(rows) if rows and rng.random() < 0.1 else new_row
        rows += [row | {"seq": first_seq + 3 * seq_index}] * rng.choice(
            [1] * 9 + [2, 3]
        )
    return rows


def _make_lines(rng: random.Random) -> list[dict]:
    days = _JOURNAL_DAYS[-16:]
    dated_lines = [
        (
            rng.choice(days),
            json.dumps(_make_record(rng), default=str, ensure_ascii=index % 2 == 0),
        )
        for index in range(300)
    ]
    dated_lines += [(days[-1], line) for line in _MALFORMED_LINES * 2]
    dated_lines += [(date(2025, 4, 1), "{broken"), (date(2025, 4, 2), " ")]
    return [
        {"line_id": 5 * index, "journal_date": day, "raw_line": line}
        for index, (day, line) in enumerate(dated_lines)
    ]


def _make_plan(name: str) -> dict:
    channels, extras = _PLANS.get(name, (1, {"old": "1"}))
    return {"subscription": name, "number_of_channels": channels, "extras": extras}


def _make_editions() -> list[dict]:
    """Build valid plan editions and invalid ones (null name, duplicate plan, null channel count)."""
    entries = [("arts", "1"), (None, "2"), ("zoo", None), ("arts", "3")]
    raw_extras = [{"extra": extra, "amount": amount} for extra, amount in entries]
    editions = {
        date(2025, 1, 1): [("Alder", 9, []), (None, 1, [])],
        date(2025, 1, 28): [
            ("Alder", 9, []),
            ("Birch", 20, None),
            ("Retired", 3, raw_extras),
        ],
        date(2025, 2, 10): [("Alder", 9, []), ("Alder", 9, [])],
        date(2025, 3, 2): [
            ("Alder", 10, None),
            ("Birch", 20, raw_extras),
            ("alder", 2, []),
        ],
        date(2025, 4, 1): [("Alder", None, []), ("Fir", 5, [])],
    }
    rows = [(day, *plan) for day, plans in editions.items() for plan in plans]
    return [
        dict(zip(EDITION_ROW_SCHEMA.names, (index, *row), strict=True))
        for index, row in enumerate(rows)
    ]


def _make_history(rng: random.Random, versions: list[date]) -> list[dict]:
    """Generate snapshots with inserts, updates, deletes, stale plan attributes and reordered maps."""
    accounts, rows = {}, []
    for version in versions:
        for _ in range(35):
            account = _make_record(rng) | _make_plan(rng.choice([*_PLANS, "Retired"]))
            stale_attributes = rng.choice(
                [{}] * 6 + [{"number_of_channels": 77}, {"extras": {}}]
            )
            accounts[account["id"]] = account | stale_attributes
        for account in accounts.values():
            if rng.random() < 0.9:
                extras = account["extras"]
                reordered_extras = extras and dict(
                    rng.sample(list(extras.items()), len(extras))
                )
                rows.append(
                    account | {"extras": reordered_extras, "snapshot_date": version}
                )
    return rows


def _make_order(rng: random.Random, order_key: int) -> dict:
    order_ts = datetime(2000, 12, 28) + timedelta(hours=rng.randrange(0, 130, 7))
    return {
        "o_orderkey": order_key,
        "o_custkey": rng.choice([*range(15), None]),
        "o_orderstatus": rng.choice(["O", "F", None]),
        "o_totalprice": rng.choice([1.25, 99.5, None]),
        "o_orderdate": rng.choice([order_ts, order_ts, None]),
        "o_orderpriority": rng.choice(["HIGH", "high", "LOW", "", None]),
    }
