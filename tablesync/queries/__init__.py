"""Predefined jobs that run on a directory of landed tables.

Each job takes a SparkSession and the directory, runs the library with this project's schemas, tables and dates, and
returns a DataFrame. Output tables are written to a new directory under `spark.checkpoint.dir`. Jobs with a
side output, such as an error table, accept a `side_tables` directory for it.
"""

import inspect
from collections.abc import Callable
from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession

from tablesync.queries import (
    accounts,
    databases,
    mysql,
    postgres,
    reports,
    streams,
    syncs,
)

Query = Callable[[SparkSession, str], DataFrame]


def all_queries() -> dict[str, Query]:
    """Return all jobs (the public functions of this package's job modules), keyed by name."""
    return {
        name: function
        for module in (postgres, mysql, databases, accounts, syncs, streams, reports)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def equivalent_sql(name: str) -> str:
    """Return the independent DuckDB SQL implementation of a query, which tests use to verify its result."""
    return (files(__package__) / "sql" / f"{name}.sql").read_text(encoding="utf-8")
