"""Correct the window totals that the minute revenue job finalized before late sales arrived."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream import names, schemas
from tillstream.functions.times import minute_end
from tillstream.operators.revenue_messages import to_messages
from tillstream.operators.windows import total_revenue
from tillstream.sources.tables import stream_table
from tillstream.streaming.restart import (
    get_minute_sums_log,
    get_late_sums_log,
    run_minute_revenue,
)
from tillstream.workspace import Workspace

CORRECTION_SCHEMA = (
    f"{schemas.MINUTE_REVENUE_SCHEMA}, timely_revenue float, late_count bigint"
)


def store_revenue_corrections(
    spark: SparkSession, data_dir: str, work: Workspace | None = None
) -> DataFrame:
    """Run the minute revenue job incrementally, and publish the full total of each window that dropped late sales.

    The workspace is shared with ``store_revenue_next_run``, so corrections can follow every run or only some.
    Consumers that keep the latest message per window get the same total that a backfill would produce.
    """
    work = Workspace.of_job(spark, "store_revenue_next_run", work)
    run_minute_revenue(
        stream_table(spark, data_dir, "purchase_events", whole_backlog=True), work
    )
    return publish_corrections(work)


def publish_corrections(work: Workspace) -> DataFrame:
    """Correct the windows with late sales since the last call, and return the latest correction for each window.

    Totals are aggregated from the job's own minute sums, so no sale is reread. As in the backfill, every row is
    included. ``timely_revenue`` is the total the job had emitted, and ``late_count`` the number of sales it dropped.
    """
    corrections_log = work.log("corrections", CORRECTION_SCHEMA)
    topic = work.topic(names.REVENUE_TOPIC, writer="corrections")
    is_late = F.col("is_late")

    def correct_windows(late_sums_df: DataFrame, batch_id: int) -> None:
        sums_df = (
            get_minute_sums_log(work)
            .read()
            .withColumn("window", _null_safe_window_key())
        )
        affected_df = sums_df.join(
            late_sums_df.select(_null_safe_window_key().alias("window")),
            "window",
            "left_semi",
        )
        totals_df = affected_df.groupBy("window.store_id", "window.window_end").agg(
            total_revenue().alias("total_revenue"),
            F.sum(F.when(~is_late, F.col("total_amount")))
            .cast("float")
            .alias("timely_revenue"),
            F.sum(F.when(is_late, F.col("sale_count"))).alias("late_count"),
        )
        corrections_log.append(totals_df, batch_id)
        topic.append(to_messages(corrections_log.read_batch(batch_id)), batch_id)

    work.backlog_only().for_each_batch(
        "corrections",
        get_late_sums_log(work).stream(whole_backlog=True),
        correct_windows,
    )
    latest_correction = F.max_by(F.struct("*"), "late_count").alias("latest")
    return (
        corrections_log.read()
        .groupBy("store_id", "window_end")
        .agg(latest_correction)
        .select("latest.*")
    )


def _null_safe_window_key() -> Column:
    """Build a struct join key that matches even when ``store_id`` is null."""
    return F.struct("store_id", minute_end(F.col("event_time")).alias("window_end"))
