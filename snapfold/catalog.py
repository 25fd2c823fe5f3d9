"""Discover named queries and load the reference SQL that defines their expected results."""

import inspect
from collections.abc import Callable
from importlib import import_module, resources
from string import Template

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

_AREAS = (
    "plans",
    "sources",
    "maintenance",
    "history",
    "quality",
    "reports",
    "sketches",
    "models",
    "streaming",
)


def discover_queries() -> dict[str, Query]:
    """Return the public functions of each subpackage's ``queries`` module, keyed by name."""
    modules = [import_module(f"snapfold.{area}.queries") for area in _AREAS]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def get_query_parameters(query: Query) -> list[inspect.Parameter]:
    """Return a query's optional parameters, such as a cutoff date or an output path."""
    parameters = inspect.signature(query).parameters.values()
    return [
        parameter
        for parameter in parameters
        if parameter.default is not parameter.empty
    ]


def get_reference_sql(query: Query) -> str | None:
    """Return the equivalent DuckDB SQL for a deterministic query, or None if there is none.

    The statements are written for clarity, not speed, and tests use them to cross-check results.
    """
    package = query.__module__.rpartition(".")[0]
    statement = _read_sql(package, query.__name__) if package else None
    if statement is None:
        return None
    parsed_lines_sql = _read_sql("snapfold.sources", "parsed_lines")
    return Template(statement).substitute(parsed_lines=parsed_lines_sql)


def _read_sql(package: str, name: str) -> str | None:
    sql_file = resources.files(package) / "sql" / f"{name}.sql"
    return sql_file.read_text(encoding="utf-8") if sql_file.is_file() else None
