"""Compare results as multisets of rows."""

import math
from datetime import datetime

from pyspark.sql import DataFrame


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as a sorted list of tuples of Python values, with timestamps as naive UTC datetimes."""
    table = (df.select(*columns) if columns else df).toArrow()
    return sorted(map(plain, table.to_pylist()), key=_sort_key)


def plain(value):
    if isinstance(value, dict):
        value = list(value.values())
    if isinstance(value, (list, tuple)):
        return tuple(map(plain, value))
    return value.replace(tzinfo=None) if isinstance(value, datetime) else value


def assert_same_rows(actual_df: DataFrame, expected) -> None:
    """Assert that rows match in any order. NaN equals NaN, and floats use a tolerance because summation order affects rounding."""
    actual_rows = collect_sorted_rows(actual_df)
    expected_rows = sorted(map(plain, expected), key=_sort_key)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert _values_match(
            actual_row, expected_row
        ), f"found {actual_row}, expected {expected_row}"
    assert len(actual_rows) == len(expected_rows)


def _values_match(left, right) -> bool:
    if isinstance(left, tuple) and isinstance(right, tuple):
        return len(left) == len(right) and all(map(_values_match, left, right))
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-12, abs_tol=1e-12) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right


def _sort_key(value):
    if isinstance(value, tuple):
        return 1, tuple(map(_sort_key, value))
    if isinstance(value, float):
        return (2, 0.0) if math.isnan(value) else (1, float(f"{value:.9e}"))
    return (0, 0) if value is None else (1, value)
