"""Small general-purpose column expressions."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def once(value: Column) -> Column:
    """Wrap ``value`` for use in ``withColumn`` so that it is evaluated once per row.

    Catalyst pushes a filter below a projection by inlining the projected expression, which would repeat
    a parse for every use of its result. Filters on a generator's output cannot be pushed below the generator.
    """
    return F.explode(F.array(value))


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once regardless of how often ``func`` references it."""
    return F.transform(F.array(value), func)[0]


def look_up(key: Column, mapping: Mapping) -> Column:
    """Look up ``key`` in a small mapping of constants. Return null if the key is missing."""
    return F.try_element_at(
        F.map_from_arrays(F.lit(list(mapping)), F.lit(list(mapping.values()))), key
    )


def is_finite(number: Column) -> Column:
    """Return false for NaN (which Spark orders above infinity) and both infinities, and null for null input."""
    return F.abs(number) < float("inf")


def finite_or_zero(number: Column) -> Column:
    return F.when(is_finite(number), number.cast("double")).otherwise(0.0)


def floor_div(number: Column, divisor: int) -> Column:
    """Divide integers, rounding down. Unlike ``/``, this is exact for all 64-bit values."""
    return F.call_function(
        "div", number - F.pmod(number, F.lit(divisor)), F.lit(divisor)
    )
