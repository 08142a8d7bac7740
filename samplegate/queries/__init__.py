"""Predefined queries. Each takes a SparkSession and a collection folder and returns a DataFrame.

A collection is a read-only folder of Parquet tables (see ``sources.tables``). Queries that run a job
use scratch space for both the job's unpacked input files and its output.

Where a query can be expressed in plain SQL, ``sql/{name}.sql`` contains the DuckDB equivalent.
"""

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module
from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession


def all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return this package's functions whose first two parameters are ``spark`` and ``folder``, keyed by name."""
    modules = (
        import_module(f"{__name__}.{module.name}")
        for module in pkgutil.iter_modules(__path__)
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and list(inspect.signature(function).parameters)[:2] == ["spark", "folder"]
    }


def equivalent_sql() -> dict[str, str]:
    """Return the SQL statements keyed by query name. They expect the collection's tables as views."""
    sql_files = sorted((files(__name__) / "sql").iterdir(), key=lambda file: file.name)
    return {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for file in sql_files
    }
