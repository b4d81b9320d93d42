"""Revenue reports over the full sales history.

All reports use only sales with an event time, a store and a finite amount. Each pre-aggregates by store and
period, so the input to ranking and sorting scales with the number of periods rather than a store's sales volume.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillstream import schemas
from tillstream.functions.times import minute_end, interval_seconds
from tillstream.operators.rollup import roll_up_all_levels
from tillstream.operators.sales import (
    filter_reportable_sales,
    has_transaction_id,
    get_latest_records,
)
from tillstream.sources.tables import read_table

_WEEK_SECONDS = 7 * 86_400


def store_revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales and revenue by store and day, with store totals, daily chain totals and a grand total."""
    daily = _aggregate_store_revenue(
        spark, data_dir, F.to_date("event_time").alias("sale_date")
    )
    return roll_up_all_levels(
        daily, sale_count=F.sum("sale_count"), revenue=F.sum("revenue")
    )


def store_running_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each store's cumulative daily revenue by minute with the same time a week earlier.

    Each minute's row is duplicated and shifted forward a week. One window per store and day then yields both
    running totals, even if that exact minute had no sales the week before.
    """
    per_minute = _aggregate_store_revenue(
        spark, data_dir, F.date_trunc("minute", "event_time").alias("minute_start")
    )
    minute = F.col("minute_start")
    revenue = F.col("revenue")
    is_current_week = F.col("weeks_later") == 0
    both_weeks = F.posexplode(
        F.array(minute, minute + interval_seconds(_WEEK_SECONDS))
    ).alias("weeks_later", "minute_start")
    running_window = Window.partitionBy("store_id", "sale_date").orderBy(minute)
    return (
        per_minute.select("store_id", revenue, both_weeks)
        .withColumn("sale_date", F.to_date(minute))
        .select(
            "*",
            F.sum(F.when(is_current_week, revenue))
            .over(running_window)
            .alias("day_revenue"),
            F.sum(F.when(is_current_week, 0.0).otherwise(revenue))
            .over(running_window)
            .alias("week_ago_revenue"),
        )
        .filter(is_current_week)
        .select("store_id", minute, revenue, "day_revenue", "week_ago_revenue")
    )


def top_stores_hourly(
    spark: SparkSession, data_dir: str, places: int = 10
) -> DataFrame:
    """Return the top ``places`` stores by revenue for each hour, breaking ties by ascending store id."""
    hourly = _aggregate_store_revenue(
        spark, data_dir, F.date_trunc("hour", "event_time").alias("hour_start")
    )
    rank = F.row_number().over(
        Window.partitionBy("hour_start").orderBy(F.desc("revenue"), "store_id")
    )
    return hourly.select(
        "hour_start", rank.alias("place"), "store_id", "revenue"
    ).filter(F.col("place") <= places)


def revenue_spike_alerts(
    spark: SparkSession,
    data_dir: str,
    history: int = 60,
    least_history: int = 10,
    deviations: float = 3.0,
) -> DataFrame:
    """Find minutes in which a store's revenue spikes above the rolling baseline of its recent trading minutes."""
    per_minute = _aggregate_store_revenue(
        spark, data_dir, minute_end(F.col("event_time")).alias("window_end")
    )
    trailing_window = (
        Window.partitionBy("store_id").orderBy("window_end").rowsBetween(-history, -1)
    )
    return (
        per_minute.select(
            "*",
            F.count("*").over(trailing_window).alias("known_minutes"),
            F.avg("revenue").over(trailing_window).alias("baseline"),
            F.stddev_samp("revenue").over(trailing_window).alias("spread"),
        )
        .withColumn("threshold", F.col("baseline") + deviations * F.col("spread"))
        .filter(
            (F.col("known_minutes") >= least_history)
            & (F.col("revenue") > F.col("threshold"))
        )
        .select("store_id", "window_end", "revenue", "baseline", "threshold")
    )


def revenue_overcount_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each store's daily revenue as booked by the streaming job with revenue deduplicated by transaction.

    Each transaction takes its amount, store and day from its latest record. A record without a
    transaction id is treated as a separate transaction.
    """
    ledger_cols = ["store_id", "sale_date", "total_amount"]
    booked = _read_reportable_sales(spark, data_dir).withColumn(
        "sale_date", F.to_date("event_time")
    )
    fallback_key = [
        F.when(~has_transaction_id(), F.col(name)) for name in schemas.RECORD_KEY
    ]
    deduplicated = get_latest_records(
        booked, ["transaction_id", *fallback_key], ledger_cols
    )
    ledger = (
        booked.select(*ledger_cols)
        .withColumnRenamed("total_amount", "booked")
        .unionByName(
            deduplicated.withColumnRenamed("total_amount", "settled"),
            allowMissingColumns=True,
        )
    )
    return ledger.groupBy("store_id", "sale_date").agg(
        F.count("booked").alias("booked_count"),
        F.sum("booked").alias("booked_revenue"),
        F.count("settled").alias("settled_count"),
        F.zeroifnull(F.sum("settled")).alias("settled_revenue"),
    )


def _read_reportable_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_reportable_sales(read_table(spark, data_dir, "purchase_events"))


def _aggregate_store_revenue(
    spark: SparkSession, data_dir: str, period: Column
) -> DataFrame:
    measures = F.count("*").alias("sale_count"), F.sum("total_amount").alias("revenue")
    return (
        _read_reportable_sales(spark, data_dir)
        .groupBy("store_id", period)
        .agg(*measures)
    )
