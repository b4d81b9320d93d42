"""Forecast each store's hourly revenue for the next day.

The model multiplies three factors: the store's mean daily revenue, chain-wide day-of-week seasonality, and the
store's hourly share of sales. The last two are estimated from sale counts, so a single large basket cannot
distort them. Training is a single aggregation.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.operators.sales import filter_reportable_sales
from tillstream.sources.tables import read_table
from tillstream.workspace import Workspace

# Weight of the chain-wide prior on each store's hourly distribution, as a pseudo-count of sales.
PRIOR_SALES = 100


def store_revenue_forecast(
    spark: SparkSession,
    data_dir: str,
    work: Workspace | None = None,
    day: str = "2025-03-16",
    learning_days: int = 13,
) -> DataFrame:
    """Return forecast and actual revenue per store and hour of ``day``, trained on the preceding ``learning_days`` days."""
    work = Workspace.of_job(spark, "store_revenue_forecast", work)
    target_date = date.fromisoformat(day)
    sales = filter_reportable_sales(read_table(spark, data_dir, "purchase_events"))
    hourly_stats = work.save(
        "store_hour_patterns", _aggregate_hourly(sales, target_date, learning_days)
    )
    chain_shares, weekday_factor = _compute_chain_seasonality(
        hourly_stats, learning_days
    )

    store_stats = hourly_stats.groupBy("store_id").agg(
        F.sum("sales").alias("sales"),
        F.greatest(F.sum("revenue") / learning_days, F.lit(0.0)).alias("daily_revenue"),
        F.map_from_entries(
            F.collect_list(F.struct("hour", F.struct("sales", "actual")))
        ).alias("by_hour"),
    )
    hour_entry = F.col("by_hour")[F.col("hour")]
    hourly_share = (
        F.zeroifnull(hour_entry["sales"]) + PRIOR_SALES * F.col("chain_share")
    ) / (F.col("sales") + PRIOR_SALES)
    return (
        store_stats.filter(F.col("sales") > 0)
        .select("*", F.posexplode(F.lit(chain_shares)).alias("hour", "chain_share"))
        .select(
            "store_id",
            F.timestamp_add("HOUR", F.col("hour"), F.lit(day).cast("timestamp")).alias(
                "hour_start"
            ),
            F.zeroifnull(hour_entry["actual"]).alias("actual"),
            (F.col("daily_revenue") * weekday_factor * hourly_share).alias("forecast"),
        )
    )


def _aggregate_hourly(
    sales: DataFrame, target_date: date, learning_days: int
) -> DataFrame:
    """Aggregate training-period sales and the target date's actual revenue by store and hour of day."""
    days_before = F.datediff(F.lit(target_date), F.to_date("event_time"))
    is_training = days_before > 0
    return (
        sales.filter(
            F.to_date("event_time").between(
                target_date - timedelta(learning_days), target_date
            )
        )
        .groupBy("store_id", F.hour("event_time").alias("hour"))
        .agg(
            F.count_if(is_training).alias("sales"),
            F.count_if(is_training & (days_before % 7 == 0)).alias(
                "same_weekday_sales"
            ),
            F.sum(F.when(is_training, F.col("total_amount"))).alias("revenue"),
            F.sum(F.when(~is_training, F.col("total_amount"))).alias("actual"),
        )
    )


def _compute_chain_seasonality(
    hourly_stats: DataFrame, learning_days: int
) -> tuple[list[float], float]:
    """Return the chain's 24 hourly sales shares and the ratio of the target weekday's sales to the daily mean."""
    hourly_sums = (
        F.sum(F.when(F.col("hour") == hour, F.col("sales"))) for hour in range(24)
    )
    weekday_sales, *hourly_sales = (
        count or 0
        for count in hourly_stats.agg(F.sum("same_weekday_sales"), *hourly_sums).first()
    )
    total_sales = max(sum(hourly_sales), 1)
    num_weeks = learning_days // 7
    weekday_factor = (
        (weekday_sales / num_weeks) / (total_sales / learning_days)
        if weekday_sales
        else 1.0
    )
    return [count / total_sales for count in hourly_sales], weekday_factor
