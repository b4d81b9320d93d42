"""Approximate heavy-hitter counts in a single pass with bounded memory.

Each task keeps a Misra-Gries summary. These summaries can be merged while preserving their error bound (Agarwal
et al., "Mergeable Summaries", 2012), so the shuffle size does not grow with the number of distinct values.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def find_frequent_values(df: DataFrame, num_counters: int) -> DataFrame:
    """Return ``value`` and ``count`` for the frequent values in a DataFrame with one non-null string column.

    The row with a null value holds the exact total row count. Every other count underestimates by less than
    that total divided by ``num_counters``, and a value missing from the result has an estimated count of 0.
    """

    def summarize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        schema = pa.schema({"value": pa.string(), "count": pa.int64()})
        summary, row_count = schema.empty_table(), 0
        for batch in batches:
            row_count += batch.num_rows
            batch_counts = pa.table(
                batch.column(0).value_counts().flatten(), schema=schema
            )
            merged = (
                pa.concat_tables([summary, batch_counts])
                .group_by("value")
                .aggregate([("count", "sum")])
            )
            counts = merged["count_sum"].to_numpy()
            if len(counts) > num_counters:
                counts = (
                    counts - np.partition(counts, -num_counters - 1)[-num_counters - 1]
                )
            summary = pa.table([merged["value"], counts], schema=schema).filter(
                counts > 0
            )
        yield from summary.to_batches()
        yield pa.record_batch([[None], [row_count]], schema=schema)

    summaries = df.mapInArrow(summarize_partition, "value string, count bigint")
    return summaries.groupBy("value").agg(F.sum("count").alias("count"))
