"""Exact global ranks, quantiles and samples, without a single-partition sort of the whole table."""

import math
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstream.llm.tables import materialize

# monotonically_increasing_id() stores the per-partition row index in this many low bits, and the partition id above.
_ROW_INDEX_BITS = 33

_SAMPLE_MARGIN = 100


def long_array(values) -> Column:
    """Build a literal array of longs from one SQL expression, avoiding a JVM call per element."""
    return F.expr(f"array({', '.join(f'{value}L' for value in values)})")


def with_global_rank(df: DataFrame, *sort_cols: Column | str) -> DataFrame:
    """Add ``rank``, the zero-based global row number by ``sort_cols``. Only per-partition row counts are collected.

    Rows that tie on all of ``sort_cols`` go to the same partition, so end with a unique tiebreaker to avoid skew.
    """
    sorted_df = df.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols)
    indexed_df = materialize(
        sorted_df.withColumn("rank", F.monotonically_increasing_id())
    )
    partition_id = F.shiftright("rank", _ROW_INDEX_BITS).cast("int")
    partition_counts = dict(indexed_df.groupBy(partition_id).count().collect())
    partition_offsets = accumulate(
        (partition_counts.get(i, 0) for i in range(max(partition_counts, default=0))),
        initial=0,
    )
    return indexed_df.withColumn(
        "rank",
        long_array(partition_offsets)[partition_id]
        + F.col("rank") % (1 << _ROW_INDEX_BITS),
    )


def exact_quantile(df: DataFrame, column: str, fraction: float) -> float:
    """Return the largest value with at most ``fraction`` of the rows below it, or infinity if that covers all rows."""
    ranked_df = with_global_rank(
        df.select(column, F.monotonically_increasing_id().alias("_row")), column, "_row"
    )
    quantile_rows = (
        ranked_df.filter(F.col("rank") == math.floor(fraction * ranked_df.count()))
        .select(column)
        .collect()
    )
    return quantile_rows[0][0] if quantile_rows else math.inf


def bounded_sample(df: DataFrame, limit: int) -> DataFrame:
    """Return up to ``limit`` rows with the smallest hashes. The sample is deterministic regardless of partitioning.

    Rows are prefiltered by a hash threshold to avoid every task sending ``limit`` rows to the final task.
    """
    row_hash = F.xxhash64(*df.columns)
    prefilter_fraction = (2 * limit + _SAMPLE_MARGIN) / max(df.count(), 1)
    return (
        df.filter(row_hash / 2.0**64 + 0.5 <= prefilter_fraction)
        .orderBy(row_hash)
        .limit(limit)
    )
