"""Additional windowed aggregations of the decoded sales stream. Each window is appended once, when it closes."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream import schemas
from tillstream.operators.sales import (
    filter_reportable_sales,
    sale_fingerprint,
    filter_timestamped_sales,
)
from tillstream.operators.windows import (
    WATERMARK_COLUMN,
    MINUTE_SUM_SCHEMA,
    is_window_closed,
    aggregate_by_minute,
    aggregate_by_store_window,
    select_sale_amounts,
    total_revenue,
    with_watermark,
)
from tillstream.sinks.files import AppendLog
from tillstream.sources.tables import stream_table
from tillstream.workspace import Workspace


def store_revenue_deduplicated(
    spark: SparkSession, data_dir: str, work: Workspace | None = None
) -> DataFrame:
    """Compute revenue per store and minute, deduplicating redelivered and retried sales.

    The first query deduplicates each micro-batch and pre-aggregates it by store and minute. The windowed query
    reads only those sums, so state grows with the number of windows rather than sales. Duplicates share the same
    event time, so only sales in open windows need to be retained between batches.
    """
    work = Workspace.of_job(spark, "store_revenue_deduplicated", work)
    minute_sums_log = work.log("distinct_minute_sums", MINUTE_SUM_SCHEMA)
    open_sales_log = work.log(
        "open_sales",
        "event_time timestamp, store_id string, total_amount float, sale binary",
    )

    def deduplicate_and_aggregate(batch_df: DataFrame, batch_id: int) -> None:
        seen_df = open_sales_log.read_batch(batch_id - 1)
        sales_df = batch_df.withColumn("sale", sale_fingerprint()).select(
            *seen_df.columns
        )
        new_sales_df = (
            sales_df.filter(~is_window_closed(_get_max_event_time(seen_df)))
            .distinct()
            .join(seen_df, "sale", "left_anti")
        )
        minute_sums_log.append(aggregate_by_minute(new_sales_df), batch_id)
        max_event_time = _get_max_event_time(
            seen_df.unionByName(
                minute_sums_log.read_batch(batch_id), allowMissingColumns=True
            )
        )
        open_sales_log.append(
            sales_df.unionByName(seen_df)
            .filter(~is_window_closed(max_event_time))
            .distinct(),
            batch_id,
        )

    records_df = stream_table(
        spark, data_dir, "purchase_events", whole_backlog=True, spread=True
    )
    work.for_each_batch(
        "distinct_minute_sums",
        filter_timestamped_sales(records_df.select(*schemas.SALE_FIELDS)),
        deduplicate_and_aggregate,
    )
    revenue_df = _aggregate_windows(
        minute_sums_log,
        F.window(WATERMARK_COLUMN, "1 minute"),
        total_revenue=total_revenue(),
    )
    return work.write_stream("deduplicated_revenue", revenue_df).read()


def store_hourly_averages(
    spark: SparkSession, data_dir: str, work: Workspace | None = None
) -> DataFrame:
    """Compute the hourly sale count, revenue and average sale amount for each store."""
    work = Workspace.of_job(spark, "store_hourly_averages", work)
    sales_df = with_watermark(
        filter_reportable_sales(
            stream_table(spark, data_dir, "purchase_events", whole_backlog=True)
        )
    )
    hourly_df = aggregate_by_store_window(
        sales_df,
        F.window(WATERMARK_COLUMN, "1 hour"),
        sale_count=F.count("*"),
        revenue=F.sum("total_amount"),
    )
    averages_df = hourly_df.withColumn(
        "average_sale", F.col("revenue") / F.col("sale_count")
    )
    return work.write_stream("hourly_averages", averages_df).read()


def store_revenue_sliding(
    spark: SparkSession, data_dir: str, work: Workspace | None = None
) -> DataFrame:
    """Compute each store's sale count and revenue over a five-minute window that slides every minute.

    Sales are pre-aggregated by minute, so only the sums are replicated across the five overlapping windows.
    """
    work = Workspace.of_job(spark, "store_revenue_sliding", work)
    minute_sums_log = work.log("minute_sums", MINUTE_SUM_SCHEMA)
    sales_df = select_sale_amounts(
        filter_reportable_sales(
            stream_table(spark, data_dir, "purchase_events", whole_backlog=True)
        )
    )
    work.for_each_batch(
        "minute_sums",
        sales_df,
        lambda batch_df, batch_id: minute_sums_log.append(
            aggregate_by_minute(batch_df), batch_id
        ),
    )
    revenue_df = _aggregate_windows(
        minute_sums_log,
        F.window(WATERMARK_COLUMN, "5 minutes", "1 minute"),
        revenue=F.sum("total_amount"),
    )
    return work.write_stream("sliding_revenue", revenue_df).read()


def _aggregate_windows(
    minute_sums_log: AppendLog, window: Column, **aggregations: Column
) -> DataFrame:
    watermarked_df = with_watermark(minute_sums_log.stream(whole_backlog=True))
    return aggregate_by_store_window(
        watermarked_df, window, sale_count=F.sum("sale_count"), **aggregations
    )


def _get_max_event_time(df: DataFrame) -> Column:
    """Return the maximum event time as a literal, so that filters on it can be pushed down."""
    return F.timestamp_seconds(
        F.lit(df.agg(F.max(F.unix_seconds("event_time"))).first()[0]).cast("bigint")
    )
