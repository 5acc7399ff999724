"""Compare results regardless of row order."""

import pytest

from tests.support.tables import run_sql


def sort_rows(rows):
    """Return rows as sorted tuples. The sort key excludes floats since they may differ slightly."""

    def sort_key(row):
        return [
            (value is not None, value) for value in row if not isinstance(value, float)
        ]

    return sorted(map(tuple, rows), key=sort_key)


def collect_arrow_rows(table):
    return sort_rows(zip(*(column.to_pylist() for column in table.columns)))


def collect_sorted_rows(df, *columns):
    """Collect a DataFrame as sorted tuples, optionally selecting a subset of columns."""
    return collect_arrow_rows(df.select(*(columns or df.columns)).toArrow())


def assert_same_rows(actual, expected):
    actual = sort_rows(actual)
    expected = sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        if actual_row != expected_row:
            approx_values = (
                pytest.approx(v, rel=1e-9) if isinstance(v, float) else v
                for v in expected_row
            )
            assert actual_row == tuple(approx_values)
    assert len(actual) == len(expected)


def assert_matches_sql(df, folder, sql):
    """Assert that column names, types and rows match the result of ``sql`` on the tables in ``folder``."""
    actual = df.toArrow()
    expected = run_sql(folder, sql)
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(collect_arrow_rows(actual), collect_arrow_rows(expected))
