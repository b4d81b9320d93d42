"""Per-minute revenue with a watermark that tracks the slowest topic partition.

Spark's watermark follows the maximum event time across all partitions, so a lagging partition or a till whose clock
jumps ahead can make sales late. Here each batch also emits a *heartbeat* row with the maximum event time of
the slowest partition. The windowed aggregation has one watermark on the sales and another on the heartbeats,
and Spark uses the minimum of the two. Idle partitions do not hold back the watermark.
"""

from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from tillstream.functions.times import interval_seconds
from tillstream.operators.sales import filter_timestamped_sales
from tillstream.operators.windows import (
    IDLE_SECONDS,
    drop_heartbeats,
    select_sale_amounts,
    tumbling_revenue,
    with_watermark,
)
from tillstream.sinks.files import AppendLog
from tillstream.sources.tables import stream_table
from tillstream.workspace import Workspace

_PROGRESS_SCHEMA = "partition_no bigint, event_time timestamp, appended_at timestamp"


def store_revenue_slowest_partition(
    spark: SparkSession,
    data_dir: str,
    work: Workspace | None = None,
    idle_seconds: int = IDLE_SECONDS,
) -> DataFrame:
    """Compute revenue per store and minute, emitting a window only once every active partition has passed it."""
    work = Workspace.of_job(spark, "store_revenue_slowest_partition", work)
    records = stream_table(spark, data_dir, "purchase_events", whole_backlog=True)
    return run_revenue_with_partition_watermarks(records, work, idle_seconds).read()


def run_revenue_with_partition_watermarks(
    records: DataFrame, work: Workspace, idle_seconds: int = IDLE_SECONDS
) -> AppendLog:
    """Append each window once to the returned log.

    A partition is idle if its latest sale was appended more than ``idle_seconds`` before the topic's latest sale.
    """
    sales = filter_timestamped_sales(records).select(
        "partition_no", "appended_at", "store_id", "total_amount", "event_time"
    )
    staging_log = work.log(
        "marked_sums",
        "store_id string, total_amount double, event_time timestamp, is_sale boolean",
    )
    progress = work.keyed_table(
        "partition_progress",
        _PROGRESS_SCHEMA,
        ["partition_no"],
        _aggregate_max_timestamps,
    )

    def write_sums_and_heartbeat(batch: DataFrame, batch_id: int) -> None:
        by_minute = batch.groupBy(
            "partition_no",
            "store_id",
            F.date_trunc("minute", "event_time").alias("minute"),
        )
        with work.scratch() as scratch:
            sums = scratch.save(
                "sums",
                _aggregate_max_timestamps(
                    by_minute, F.sum("total_amount").alias("total_amount")
                ),
            )
            progress.upsert(sums, batch_id)
            partitions = progress.read()
            is_active = F.col("appended_at") >= partitions.agg(
                F.max("appended_at")
            ).scalar() - interval_seconds(idle_seconds)
            heartbeat = partitions.filter(is_active).agg(
                F.min("event_time").alias("event_time")
            )
            staging_log.append(
                select_sale_amounts(sums).unionByName(
                    heartbeat, allowMissingColumns=True
                ),
                batch_id,
            )

    work.for_each_batch("marked_sums", sales, write_sums_and_heartbeat)
    staged = staging_log.stream(whole_backlog=True)
    is_heartbeat = F.col("is_sale").isNull()
    watermarked = with_watermark(staged.filter(~is_heartbeat)).unionByName(
        with_watermark(staged.filter(is_heartbeat))
    )
    return work.write_stream(
        "minute_revenue", tumbling_revenue(drop_heartbeats(watermarked))
    )


def _aggregate_max_timestamps(rows: GroupedData, *more: Column) -> DataFrame:
    return rows.agg(
        *(F.max(name).alias(name) for name in ("event_time", "appended_at")), *more
    )
