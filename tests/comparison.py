"""Order-insensitive row comparison with a floating-point tolerance."""

import math

from tests.brute_force import exports, laws, links, logs, search, text


def rows_of(table):
    """Return the rows of a DataFrame or an Arrow table as tuples."""
    table = table.toArrow() if hasattr(table, "toArrow") else table
    return list(zip(*(column.to_pylist() for column in table.columns)))


def _non_float_sort_key(row):
    return [(value is not None, value) for value in row if not isinstance(value, float)]


def _values_match(one, other):
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-13)
    return one == other


def assert_same_rows(actual, expected):
    actual, expected = (
        sorted(map(tuple, rows), key=_non_float_sort_key) for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected)


def check_plan(name, wiki, rows):
    """Validate a plan's rows against its brute-force reference, or else its invariants."""
    for module in (text, links, search, logs, exports):
        if hasattr(module, name):
            return assert_same_rows(rows, getattr(module, name)(wiki))
    return getattr(laws, name)(wiki, rows)
