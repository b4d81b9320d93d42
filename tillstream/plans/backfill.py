"""Backfill per-minute revenue from the full sales history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream import schemas
from tillstream.operators.sales import filter_timestamped_sales, with_event_time
from tillstream.operators.windows import tumbling_revenue, with_watermark
from tillstream.sources.tables import read_table
from tillstream.workspace import Workspace


def store_revenue_backfill(
    spark: SparkSession, data_dir: str, work: Workspace | None = None
) -> DataFrame:
    """Overwrite the table of revenue per store and minute, including late sales that the streaming job dropped."""
    work = Workspace.of_job(spark, "store_revenue_backfill", work)
    sales = read_table(spark, data_dir, "purchase_events")
    missing_event_time = with_event_time(sales).filter(F.col("event_time").isNull())
    work.table("backfill_untimed_sales", schemas.SALE_RECORD_SCHEMA).replace(
        missing_event_time
    )
    revenue = tumbling_revenue(with_watermark(filter_timestamped_sales(sales)))
    return work.table("backfilled_revenue", schemas.MINUTE_REVENUE_SCHEMA).replace(
        revenue
    )
