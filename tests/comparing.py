"""Compare Spark results with expected rows, ignoring row order."""

import math

import duckdb

from yearbook.sources.tables import SCHEMAS, table_path


def collect_sorted_rows(df, *columns):
    """Collect rows as tuples in a deterministic order."""
    return sort_rows((df.select(*columns) if columns else df).collect())


def sort_rows(rows):
    def sort_key(row):
        non_float_key = [repr(value) for value in row if not isinstance(value, float)]
        return non_float_key, [value for value in row if isinstance(value, float)]

    return sorted(map(tuple, rows), key=sort_key)


def assert_rows(df, expected, tolerance=0.0):
    """Assert that ``df`` matches ``expected``, given as tuples or as dicts with at least the columns of ``df``."""
    columns = df.columns
    actual = collect_sorted_rows(df)
    expected = sort_rows(
        tuple(row[name] for name in columns) if isinstance(row, dict) else row
        for row in expected
    )
    for actual_row, expected_row in zip(actual, expected):
        assert all(
            _values_match(*pair, tolerance)
            for pair in zip(actual_row, expected_row, strict=True)
        ), f"{actual_row!a} is not {expected_row!a}"
    assert len(actual) == len(expected)


def assert_matches_sql(df, query, tables_dir):
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(table_path(tables_dir, name)).create_view(name)
        result = connection.sql(query)
        assert df.columns == result.columns
        assert_rows(df, result.fetchall(), tolerance=1e-9)


def _values_match(actual, expected, tolerance):
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=tolerance, abs_tol=tolerance)
    return type(actual) is type(expected) and actual == expected
