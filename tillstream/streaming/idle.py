"""Per-minute revenue with an idle timeout that closes open windows without waiting for a newer sale.

A watermark only advances when data arrives, so the query also reads a stream of *ticks*: heartbeat rows that carry
only an event time. Once the input has been idle long enough, a tick advances the watermark to the end of the
latest open window, and Spark emits the open windows as usual. All state stays in the JVM, with no per-key
timers. A sale that later arrives for such a window is treated as late, as for any other closed window.
"""

import time
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillstream import schemas
from tillstream.operators.sales import filter_timestamped_sales
from tillstream.operators.windows import (
    WATERMARK_DELAY_SECONDS,
    IDLE_SECONDS,
    to_event_seconds,
    drop_heartbeats,
    select_sale_amounts,
    tumbling_revenue,
    with_watermark,
)
from tillstream.sinks.files import AppendLog
from tillstream.sources.tables import stream_table
from tillstream.workspace import Workspace

_POLL_MS = 100
_QUERY = "idle_revenue"


def store_revenue_idle_close(
    spark: SparkSession, data_dir: str, work: Workspace | None = None
) -> DataFrame:
    """Compute revenue per store and minute, closing any open windows after five seconds without input."""
    work = Workspace.of_job(spark, "store_revenue_idle_close", work)
    sales = stream_table(spark, data_dir, "purchase_events", whole_backlog=True)
    return run_revenue_with_idle_timeout(sales, work).read()


def run_revenue_with_idle_timeout(
    sales: DataFrame, work: Workspace, idle_seconds: float = IDLE_SECONDS
) -> AppendLog:
    """Append each window once to the returned log, with ``closed_by`` set to 'event_time' or 'idle'.

    Blocks until all windows are closed or, in a live workspace, until the query is stopped.
    """
    closed_windows = work.log(
        "minute_revenue", f"{schemas.MINUTE_REVENUE_SCHEMA}, closed_by string"
    )
    ticks = _TickLog(work)

    def append_windows(windows: DataFrame, batch_id: int) -> None:
        is_closed_by_tick = F.unix_seconds("window_end") <= F.lit(ticks.closed_until)
        closed_windows.append(
            windows.withColumn(
                "closed_by", F.when(is_closed_by_tick, "idle").otherwise("event_time")
            ),
            batch_id,
        )

    sales_and_ticks = select_sale_amounts(filter_timestamped_sales(sales)).unionByName(
        ticks.log.stream(whole_backlog=True), allowMissingColumns=True
    )
    revenue = tumbling_revenue(drop_heartbeats(with_watermark(sales_and_ticks)))
    query = work.start_live(
        _QUERY,
        revenue.writeStream.foreachBatch(append_windows),
        work.interval_ms or _POLL_MS,
    )
    try:
        _emit_ticks_when_idle(query, ticks, work, idle_seconds)
    finally:
        query.stop()
    return closed_windows


class _TickLog:
    """Log of heartbeat ticks. ``closed_until`` is the end of the last window closed by a tick, in epoch seconds."""

    def __init__(self, work: Workspace):
        self.log = work.log("idle_ticks", "event_time timestamp")
        self.closed_until: int | None = None
        if work.checkpoint(_QUERY).exists():
            self.closed_until = (
                self.log.read()
                .agg(F.max(F.unix_seconds("event_time")) - WATERMARK_DELAY_SECONDS)
                .first()[0]
            )
            # Resend the last tick, because a restarted query only reports its open windows after running a batch.
            self.close_until(self.closed_until)

    def close_until(self, window_end: int | None) -> None:
        self.closed_until = window_end
        event_time = F.timestamp_seconds(
            F.lit(window_end).cast("bigint") + WATERMARK_DELAY_SECONDS
        )
        tick = self.log.folder.spark.range(1, numPartitions=1).select(
            event_time.alias("event_time")
        )
        self.log.append(tick, self.log.next_batch_id())


def _emit_ticks_when_idle(
    query: StreamingQuery, ticks: _TickLog, work: Workspace, idle_seconds: float
) -> None:
    last_input_time, recent_progress = time.time(), []
    while not query.awaitTermination(_POLL_MS / 1000):
        query.processAllAvailable()
        # An idle query still reports progress periodically, but without a watermark.
        recent_progress = [
            progress
            for progress in query.recentProgress
            if "watermark" in progress.eventTime
        ] or recent_progress
        input_times = [
            datetime.fromisoformat(progress.timestamp).timestamp()
            for progress in recent_progress
            if progress.numInputRows
        ]
        last_input_time = max([last_input_time, *input_times])
        has_open_windows = any(
            state.numRowsTotal
            for progress in recent_progress[-1:]
            for state in progress.stateOperators
        )
        if has_open_windows and time.time() - last_input_time >= idle_seconds:
            max_event_seconds = (
                to_event_seconds(recent_progress[-1].eventTime["watermark"])
                + WATERMARK_DELAY_SECONDS
            )
            ticks.close_until((max_event_seconds // 60 + 1) * 60)
        elif not has_open_windows and not work.is_live:
            return
