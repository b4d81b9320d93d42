"""Sessionize each user's purchases across all stores, using an inactivity gap."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.functions.columns import finite_or_zero
from tillstream.operators.sales import filter_timestamped_sales
from tillstream.operators.windows import WATERMARK_COLUMN, with_watermark
from tillstream.sources.tables import stream_table
from tillstream.workspace import Workspace


def user_purchase_sessions(
    spark: SparkSession, data_dir: str, work: Workspace | None = None
) -> DataFrame:
    """Append each user's purchase sessions to a log as they close after 30 minutes of inactivity."""
    work = Workspace.of_job(spark, "user_purchase_sessions", work)
    sales = stream_table(spark, data_dir, "purchase_events", whole_backlog=True)
    return work.write_stream("purchase_sessions", sessionize_purchases(sales)).read()


def sessionize_purchases(
    sales: DataFrame, gap_duration: str = "30 minutes"
) -> DataFrame:
    """Return one row per session. A sale exactly ``gap_duration`` after the previous one stays in the same session.

    A SparkSession with the project's settings merges session windows within each task before the shuffle. This limits
    skew from the user ID shared by all walk-in customers: its task receives a few partial sessions instead of every sale.
    """
    user_sales = with_watermark(
        filter_timestamped_sales(sales.filter(F.col("user_id").isNotNull()))
    )
    sessions = user_sales.groupBy(
        "user_id", F.session_window(WATERMARK_COLUMN, gap_duration)
    ).agg(
        F.min("event_time").alias("first_sale"),
        F.max("event_time").alias("last_sale"),
        F.count("*").alias("sale_count"),
        F.sum(finite_or_zero(F.col("total_amount"))).alias("spend"),
    )
    return sessions.drop("session_window")
