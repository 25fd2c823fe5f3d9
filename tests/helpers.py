"""Helpers for building small DataFrames and comparing results."""

import json
from collections import Counter
from collections.abc import Iterable, Sequence
from contextlib import redirect_stdout
from datetime import date
from io import StringIO
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from snapfold.catalog import Query, get_reference_sql
from snapfold.sources.literals import from_rows


def may_date(day: int) -> date:
    """Return the given day in May 2025."""
    return date(2025, 5, day)


def table(spark: SparkSession, ddl: str, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame from tuples and a DDL schema such as ``"id long, name string"``."""
    schema = StructType.fromDDL(ddl)
    return from_rows(
        spark, [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def values_by_id(df: DataFrame, column: str) -> dict:
    """Map each id to its value in ``column``, asserting that ids are unique."""
    pairs = df.select("id", column).collect()
    assert len(dict(pairs)) == len(pairs)
    return dict(pairs)


def physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    with redirect_stdout(StringIO()) as buffer:
        df.explain()
    return buffer.getvalue()


def file_mtimes(folder: str | Path) -> dict[str, int]:
    """Map each file under a directory to its modification time, to check that nothing changed."""
    files = (path for path in Path(folder).rglob("*") if path.is_file())
    return {str(path): path.stat().st_mtime_ns for path in files}


def write_day(
    root: str | Path, day: date, lines: Iterable, name: str = "data.json"
) -> None:
    """Write a file to a journal partition like an external producer, serializing dicts as JSON."""
    folder = Path(root) / f"date={day}"
    folder.mkdir(parents=True, exist_ok=True)
    serialized = (
        line if isinstance(line, str) else json.dumps(line, default=str)
        for line in lines
    )
    (folder / name).write_text(
        "".join(f"{text}\n" for text in serialized), encoding="utf-8"
    )


def assert_matches_sql(spark: SparkSession, query: Query, folder: str | Path) -> None:
    """Assert that a query matches its reference SQL, run in DuckDB on the tables in ``folder``."""
    with duckdb.connect() as conn:
        for file in Path(folder).glob("*.parquet"):
            conn.read_parquet(str(file)).create_view(file.stem)
        expected = conn.sql(get_reference_sql(query))
        actual = query(spark, str(folder))
        assert actual.columns == expected.columns
        assert bag(actual) == bag(expected.fetchall())


def bag(rows: DataFrame | Iterable[Sequence]) -> Counter:
    """Convert rows to a multiset, ignoring row and map entry order and rounding floats."""
    collected = rows.collect() if isinstance(rows, DataFrame) else rows
    return Counter(tuple(map(_normalize_value, row)) for row in collected)


def _normalize_value(value):
    if isinstance(value, float):
        return float(f"{value:.10g}")
    if isinstance(value, dict):
        return frozenset(value.items())
    return value
