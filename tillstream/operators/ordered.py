"""Running aggregates over groups that are too large for one task, such as a high-volume topic partition.

A window over the whole group would sort it in a single task. Instead, the sort range is split into chunks that
are scanned independently, and a second window over the per-chunk totals supplies the aggregate of preceding chunks.
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

OFFSET_CHUNK_BITS = 16


class Ordering(NamedTuple):
    """Window partitioned by non-null ``keys`` and sorted by ``order``, along which ``chunk`` must be non-decreasing."""

    keys: list[str]
    order: list[str]
    chunk: Column


def offset_chunk(offset_column: str = "offset_no") -> Column:
    """Return the chunk id of an offset, with 65,536 consecutive offsets per chunk."""
    return F.shiftright(offset_column, OFFSET_CHUNK_BITS)


def by_offset(*keys: str) -> Ordering:
    return Ordering(list(keys), ["offset_no"], offset_chunk())


def by_time(keys: list[str], time_column: str, *tie_breakers: str) -> Ordering:
    return Ordering(
        keys, [time_column, *tie_breakers], F.date_trunc("minute", time_column)
    )


def with_preceding_max(
    df: DataFrame, output_column: str, value: Column, ordering: Ordering
) -> DataFrame:
    """Add the maximum ``value`` over the preceding rows in the group, or null if there are none."""
    return _with_preceding(df, output_column, value, ordering, F.max, F.greatest)


def with_preceding_count(
    df: DataFrame, output_column: str, ordering: Ordering
) -> DataFrame:
    """Add the number of preceding rows in the group."""
    return with_preceding_sum(df, output_column, F.lit(1), ordering)


def with_preceding_sum(
    df: DataFrame, output_column: str, value: Column, ordering: Ordering
) -> DataFrame:
    """Add the sum of ``value`` over the preceding rows in the group, or zero if there are none."""

    def add_null_safe(in_chunk: Column, before_chunk: Column) -> Column:
        return F.zeroifnull(in_chunk) + F.zeroifnull(before_chunk)

    return _with_preceding(df, output_column, value, ordering, F.sum, add_null_safe)


def _with_preceding(
    df: DataFrame,
    output_column: str,
    value: Column,
    ordering: Ordering,
    aggregate: Callable[[Column], Column],
    combine: Callable[[Column, Column], Column],
) -> DataFrame:
    def build_preceding_window(keys: list[str], order: list[str]):
        return (
            Window.partitionBy(*keys)
            .orderBy(*order)
            .rowsBetween(Window.unboundedPreceding, -1)
        )

    chunk_keys = [*ordering.keys, "_chunk"]
    chunked = df.withColumn("_chunk", ordering.chunk)
    before_chunk = aggregate(F.col("_total")).over(
        build_preceding_window(ordering.keys, ["_chunk"])
    )
    preceding_totals = (
        chunked.groupBy(*chunk_keys)
        .agg(aggregate(value).alias("_total"))
        .select(*chunk_keys, before_chunk.alias("_before_chunk"))
    )
    return (
        chunked.withColumn(
            "_in_chunk",
            aggregate(value).over(build_preceding_window(chunk_keys, ordering.order)),
        )
        .join(preceding_totals, chunk_keys)
        .select(
            *df.columns,
            combine(F.col("_in_chunk"), F.col("_before_chunk")).alias(output_column)
        )
    )
