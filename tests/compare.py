"""Helpers for comparing results as multisets of rows and inspecting job output."""

import csv
from collections import Counter
from datetime import UTC, datetime
from functools import cache
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from samplegate.queries import equivalent_sql
from samplegate.sources.tables import SCHEMAS
from tests.bruteforce import EXPECTED, Data

_load_data = cache(Data)


def run_sql(query_name, folder):
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            connection.read_parquet(f"{folder}/{table}.parquet").create_view(table)
        return connection.sql(equivalent_sql()[query_name]).to_arrow_table()


def expected_rows(query_name, folder):
    """Compute a query's expected rows on a collection, using its brute-force reference or its equivalent SQL."""
    if query_name in EXPECTED:
        return list(EXPECTED[query_name](_load_data(folder)))
    return [tuple(row.values()) for row in run_sql(query_name, folder).to_pylist()]


def to_multiset(rows):
    rows = rows.collect() if isinstance(rows, DataFrame) else rows
    return Counter(map(_normalize_value, rows))


def assert_same_rows(actual, expected):
    actual = to_multiset(actual)
    expected = to_multiset(expected)
    unexpected = list(actual - expected)
    missing = list(expected - actual)
    if unexpected or missing:
        raise AssertionError(
            f"{len(unexpected)} unexpected: {unexpected[:3]}; {len(missing)} lacking: {missing[:3]}"
        )


def read_report(folder):
    """Return the header and records of a CSV report, in part file order."""
    headers, records = set(), []
    for part_path in sorted(Path(folder).glob("*.csv")):
        with part_path.open(newline="", encoding="utf-8") as csv_file:
            header, *part_records = csv.reader(csv_file)
        headers.add(tuple(header))
        records += part_records
    (header,) = headers
    return list(header), records


def read_tree(root):
    """Map each relative path under ``root`` to the file's bytes, or to None for a directory."""
    paths = Path(root).rglob("*")
    return {
        str(path.relative_to(root)): path.read_bytes() if path.is_file() else None
        for path in paths
    }


def _normalize_value(value):
    if isinstance(value, list | tuple):
        return tuple(map(_normalize_value, value))
    return value.astimezone(UTC) if isinstance(value, datetime) else value
