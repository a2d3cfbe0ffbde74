"""Helpers for order-independent row comparisons."""

import math
from collections import defaultdict
from datetime import UTC, datetime

from pyspark.sql import DataFrame

from tests.support.dataset import records


def collect_rows(df):
    return records(df.toArrow())


def group_rows(rows, key):
    """Group rows by a key function or a space-separated string of column names."""
    groups = defaultdict(list)
    for row in rows:
        groups[key(row) if callable(key) else row.pick(*key.split())].append(row)
    return groups


def nulls_first_key(*values):
    return tuple((value is not None, value) for value in values)


def drop_nulls(values):
    return [value for value in values if value is not None]


def mean(values):
    values = drop_nulls(values)
    return sum(values) / len(values) if values else None


def assert_schema(df, schema):
    """Assert that the DataFrame's schema matches a DDL string such as ``"a string, b int"``."""
    assert ", ".join(" ".join(column) for column in df.dtypes) == " ".join(
        schema.split()
    )


def assert_rows_equal(actual, expected, schema=None):
    """Assert that rows match in any order, comparing floats with a tolerance of 1e-9."""
    if schema:
        assert_schema(actual, schema)
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    for got, wanted in zip(actual, expected, strict=False):
        assert len(got) == len(wanted) and all(
            map(_values_match, got, wanted)
        ), f"{got} != {wanted}"
    assert len(actual) == len(expected)


def _sort_rows(rows):
    rows = collect_rows(rows) if isinstance(rows, DataFrame) else rows
    tuples = [
        tuple(row.values()) if isinstance(row, dict) else tuple(row) for row in rows
    ]
    return sorted(tuples, key=lambda row: [_sort_key(value) for value in row])


def _sort_key(value):
    if isinstance(value, float):
        return f"{value:.6f}"
    if isinstance(value, datetime):
        return value.astimezone(UTC).isoformat()
    if isinstance(value, dict):
        return repr(sorted((key, _sort_key(entry)) for key, entry in value.items()))
    return repr(value)


def _values_match(got, wanted):
    if isinstance(got, float) and wanted is not None:
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted
