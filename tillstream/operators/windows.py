"""Event-time windows over sales. These functions also work in batch mode, where the watermark has no effect.

Spark's watermark starts at the Unix epoch and drops older events, even in the first batch, and a till whose
clock was reset can send such timestamps. Windows therefore use ``WATERMARK_COLUMN``, the event time shifted
forward by 2,000 years, and their bounds are shifted back on output. Query progress reports a 2025 watermark as 4025.
"""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstream.functions.columns import once
from tillstream.functions.times import minute_end, interval_seconds

# Allowed lateness: how far a sale may lag the maximum event time and still be counted.
WATERMARK_DELAY_SECONDS = 5
# How long a source may be idle before windows stop waiting for it.
IDLE_SECONDS = 5

# Per-batch aggregate by store and minute. ``event_time`` is the maximum, so the watermark advances as for raw sales.
MINUTE_SUM_SCHEMA = (
    "store_id string, event_time timestamp, sale_count bigint, total_amount double"
)

WATERMARK_COLUMN = "window_clock"
_WATERMARK_SHIFT_SECONDS = 730_485 * 86_400


def with_watermark(
    sales: DataFrame, delay_seconds: int = WATERMARK_DELAY_SECONDS
) -> DataFrame:
    """Derive ``WATERMARK_COLUMN`` from ``event_time`` and define a watermark on it with the given delay."""
    shifted = sales.withColumn(
        WATERMARK_COLUMN,
        F.col("event_time") + interval_seconds(_WATERMARK_SHIFT_SECONDS),
    )
    return shifted.withWatermark(WATERMARK_COLUMN, f"{delay_seconds} seconds")


def select_sale_amounts(sales: DataFrame) -> DataFrame:
    """Select the columns needed for windowing, with an ``is_sale`` flag to distinguish sales from heartbeats."""
    return sales.select(
        "store_id", "total_amount", "event_time", F.lit(True).alias("is_sale")
    )


def aggregate_by_minute(sales: DataFrame) -> DataFrame:
    """Pre-aggregate to ``MINUTE_SUM_SCHEMA`` rows, which can replace raw sales in minute-aligned windows."""
    aggregates = F.max("event_time"), F.count("*"), F.sum("total_amount")
    by_minute = sales.groupBy(
        "store_id", F.date_trunc("minute", "event_time").alias("minute")
    ).agg(*aggregates)
    return by_minute.drop("minute").toDF(
        "store_id", "event_time", "sale_count", "total_amount"
    )


def is_window_closed(
    max_event_time: Column, delay_seconds: int = WATERMARK_DELAY_SECONDS
) -> Column:
    """Check whether the one-minute window of ``event_time`` is closed at ``max_event_time``; false if that is null."""
    return F.coalesce(
        minute_end(F.col("event_time"))
        <= max_event_time - interval_seconds(delay_seconds),
        F.lit(False),
    )


def drop_heartbeats(df: DataFrame) -> DataFrame:
    """Drop heartbeat rows. Catalyst would push a plain filter down, dropping them before they advance the watermark."""
    return df.withColumn("is_sale", once(F.col("is_sale"))).filter("is_sale")


def aggregate_by_store_window(
    sales: DataFrame, window: Column, **measures: Column
) -> DataFrame:
    """Aggregate by store and window, returning ``store_id``, ``window_end`` and the ``measures``.

    Partial aggregation means that even a hot store shuffles only one row per task and window.
    """
    totals = sales.groupBy("store_id", window).agg(
        *(value.alias(name) for name, value in measures.items())
    )
    window_end = F.col("window.end") - interval_seconds(_WATERMARK_SHIFT_SECONDS)
    return totals.select("store_id", window_end.alias("window_end"), *measures)


def total_revenue() -> Column:
    """Sum the amounts in double precision to minimize order-dependent rounding, then cast to float."""
    return F.sum("total_amount").cast("float")


def tumbling_revenue(sales: DataFrame, duration: str = "1 minute") -> DataFrame:
    """Compute revenue per store and window from ``with_watermark`` output. A stream emits each window when it closes."""
    return aggregate_by_store_window(
        sales, F.window(WATERMARK_COLUMN, duration), total_revenue=total_revenue()
    )


def to_event_seconds(shifted_time: str) -> int:
    """Convert a ``WATERMARK_COLUMN`` time from query progress to event time in epoch seconds. Its year may exceed 9999."""
    return (
        int(np.datetime64(shifted_time.strip("+Z"), "s").astype(np.int64))
        - _WATERMARK_SHIFT_SECONDS
    )
