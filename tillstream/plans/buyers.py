"""Buyer reports: spend profiles and distinct buyer counts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.functions.columns import finite_or_zero
from tillstream.operators.rollup import roll_up_all_levels
from tillstream.operators.sales import (
    has_transaction_id,
    get_latest_records,
    filter_timestamped_sales,
    with_event_time,
)
from tillstream.sources.tables import read_table
from tillstream.workspace import Workspace

# 2^14 registers: at most 16 KB per sketch, and a standard error of 0.8%.
SKETCH_BITS = 14


def user_spend_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each buyer's transaction count, spend, last purchase and top store from each transaction's latest record."""
    records = read_table(spark, data_dir, "purchase_events").filter(
        has_transaction_id()
    )
    transactions = get_latest_records(
        records,
        ["transaction_id"],
        ["user_id", "store_id", "total_amount", "timestamp"],
    )
    per_store = (
        with_event_time(transactions.filter(F.col("user_id").isNotNull()))
        .groupBy("user_id", "store_id")
        .agg(
            F.count("*").alias("visits"),
            F.sum(finite_or_zero(F.col("total_amount"))).alias("spend"),
            F.max("event_time").alias("last_sale"),
        )
    )
    store_sort_key = F.when(
        F.col("store_id").isNotNull(), F.struct(-F.col("visits"), "store_id")
    )
    return per_store.groupBy("user_id").agg(
        F.sum("visits").alias("transaction_count"),
        F.sum("spend").alias("spend"),
        F.max("last_sale").alias("last_sale"),
        F.min(store_sort_key)["store_id"].alias("usual_store"),
    )


def distinct_buyers_approx(
    spark: SparkSession, data_dir: str, work: Workspace | None = None
) -> DataFrame:
    """Estimate distinct buyers per store and day, per store, per day and chain-wide.

    One HyperLogLog sketch per store and day is saved to the ``buyer_sketches`` table. Rollups merge these
    sketches, so other periods or regions can be computed without rescanning the sales.
    """
    work = Workspace.of_job(spark, "distinct_buyers_approx", work)
    sales = filter_timestamped_sales(
        read_table(spark, data_dir, "purchase_events").dropna(
            subset=["store_id", "user_id"]
        )
    )
    # Hash the IDs first because the sketch ignores empty strings, which are valid IDs.
    sketch = F.hll_sketch_agg(F.xxhash64("user_id"), SKETCH_BITS)
    daily_sketches = sales.groupBy(
        "store_id", F.to_date("event_time").alias("sale_date")
    ).agg(sketch.alias("sketch"))
    return roll_up_all_levels(
        work.save("buyer_sketches", daily_sketches),
        buyers=F.hll_sketch_estimate(F.hll_union_agg("sketch")),
    )
