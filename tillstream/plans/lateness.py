"""Reports on late-arriving sales, their impact on the streaming revenue job, and store inactivity."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillstream import schemas
from tillstream.functions.columns import finite_or_zero, floor_div
from tillstream.functions.times import micros_between, millis_between, minute_end
from tillstream.operators.ordered import by_offset, with_preceding_max
from tillstream.operators.sales import filter_timestamped_sales
from tillstream.operators.windows import WATERMARK_DELAY_SECONDS
from tillstream.sources.tables import read_table

CANDIDATE_DELAYS = (0, 5, 30, 60, 300, 3600)
DELAY_QUANTILES = {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}

# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 5000


def late_sales_audit(
    spark: SparkSession, data_dir: str, delay_seconds: int = WATERMARK_DELAY_SECONDS
) -> DataFrame:
    """Find sales that arrive after their window has closed in their partition, which the streaming job drops."""
    seconds_late = (F.col("seconds_overdue") - delay_seconds).alias("seconds_late")
    return (
        with_lateness(
            read_table(spark, data_dir, "purchase_events"), "store_id", "total_amount"
        )
        .filter(F.col("seconds_overdue") >= delay_seconds)
        .select(
            *schemas.RECORD_KEY, "store_id", "window_end", "total_amount", seconds_late
        )
    )


def watermark_delay_tradeoff(
    spark: SparkSession, data_dir: str, delays: Sequence[int] = CANDIDATE_DELAYS
) -> DataFrame:
    """Compute the sale count and revenue that each candidate watermark delay would drop, in a single pass."""

    def build_late_metrics(delay: int) -> Column:
        is_late = F.col("seconds_overdue") >= delay
        return F.struct(
            F.lit(delay).alias("delay_seconds"),
            F.count_if(is_late).alias("late_count"),
            F.try_divide(F.count_if(is_late), F.count("*")).alias("late_share"),
            F.zeroifnull(
                F.sum(F.when(is_late, finite_or_zero(F.col("total_amount"))))
            ).alias("late_revenue"),
        )

    records = with_lateness(
        read_table(spark, data_dir, "purchase_events"), "total_amount"
    )
    return records.agg(
        F.array(*map(build_late_metrics, delays)).alias("losses")
    ).select(F.inline("losses"))


def with_lateness(sales: DataFrame, *columns: str) -> DataFrame:
    """Return deduplicated, timestamped records with their log position, ``columns``, ``window_end`` and ``seconds_overdue``.

    ``seconds_overdue`` is how far the maximum preceding event time in the partition was past ``window_end``.
    A record is late for any watermark delay up to that value. It is null for a partition's first record.
    """
    records = (
        filter_timestamped_sales(sales)
        .select(*schemas.RECORD_KEY, "event_time", *columns)
        .distinct()
    )
    return (
        with_preceding_max(
            records, "newest_before", F.col("event_time"), by_offset("partition_no")
        )
        .withColumn("window_end", minute_end(F.col("event_time")))
        .withColumn(
            "seconds_overdue",
            F.unix_seconds("newest_before") - F.unix_seconds("window_end"),
        )
    )


def arrival_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate per-store quantiles of the delay from sale to arrival, to detect slow links and clock skew.

    The quantiles come from mergeable sketches, so a hot store's delays are never collected in a single task.
    """
    sales = filter_timestamped_sales(
        read_table(spark, data_dir, "purchase_events").filter(
            F.col("store_id").isNotNull()
        )
    )
    delay_ms = millis_between(F.col("event_time"), F.col("appended_at"))
    quantiles = F.percentile_approx(
        delay_ms, list(DELAY_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    per_store = sales.groupBy("store_id").agg(
        F.count("*").alias("sale_count"), quantiles.alias("quantiles")
    )
    quantile_columns = (
        F.col("quantiles")[index].alias(name)
        for index, name in enumerate(DELAY_QUANTILES)
    )
    return per_store.select("store_id", "sale_count", *quantile_columns)


def store_silence_periods(
    spark: SparkSession, data_dir: str, minutes: int = 60
) -> DataFrame:
    """Find each store's inactivity gaps longer than ``minutes``, including ongoing ones.

    Such a gap cannot fit inside a time bucket of ``minutes``, so only each bucket's first and last arrival
    matter. Pre-aggregating to one row per store and bucket keeps hot stores from skewing the sort.
    """
    threshold_micros = minutes * 60_000_000
    arrivals = read_table(spark, data_dir, "purchase_events")
    log_end = arrivals.agg(F.max("appended_at")).scalar()
    gap_micros = micros_between(F.col("silent_from"), F.coalesce("resumed_at", log_end))
    return (
        arrivals.filter(F.col("store_id").isNotNull())
        .groupBy(
            "store_id",
            floor_div(F.unix_micros("appended_at"), threshold_micros).alias("slot"),
        )
        .agg(
            F.min("appended_at").alias("first_arrival"),
            F.max("appended_at").alias("silent_from"),
        )
        .withColumn(
            "resumed_at",
            F.lead("first_arrival").over(
                Window.partitionBy("store_id").orderBy("slot")
            ),
        )
        .filter(gap_micros > threshold_micros)
        .select(
            "store_id",
            "silent_from",
            "resumed_at",
            floor_div(gap_micros, 1_000_000).alias("silent_seconds"),
        )
    )
