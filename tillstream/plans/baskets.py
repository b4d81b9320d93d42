"""Market basket analysis reports."""

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream import schemas
from tillstream.functions.columns import is_finite, once
from tillstream.operators.heavy_hitters import find_frequent_values
from tillstream.operators.item_sets import BASKETS_PER_SHARD, find_frequent_itemsets
from tillstream.operators.joins import join_skewed_lookup
from tillstream.operators.sales import has_transaction_id, filter_timestamped_sales
from tillstream.plans.requests import AMOUNT_TOLERANCE
from tillstream.sources.tables import read_table
from tillstream.workspace import Workspace


def item_revenue_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute line count, units, revenue and distinct store count per item and day."""
    line = F.col("line")
    line_items = (
        filter_timestamped_sales(read_table(spark, data_dir, "purchase_events"))
        .select(F.to_date("event_time").alias("sale_date"), "store_id", "items")
        .withColumn("line", F.explode("items"))
        .filter(line["item_id"].isNotNull() & _line_total(line).isNotNull())
    )
    per_store = line_items.groupBy("sale_date", "line.item_id", "store_id").agg(
        F.count("*").alias("line_count"),
        F.sum(line["quantity"]).alias("units"),
        F.sum(_line_total(line)).alias("revenue"),
    )
    totals = (F.sum(name).alias(name) for name in ("line_count", "units", "revenue"))
    return per_store.groupBy("sale_date", "item_id").agg(
        *totals, F.count("store_id").alias("store_count")
    )


def basket_total_mismatch(
    spark: SparkSession, data_dir: str, tolerance: float = AMOUNT_TOLERANCE
) -> DataFrame:
    """Find sales whose stated total differs from the sum of their line items, which ingestion does not check.

    A null line total makes the sum null, which excludes the sale.
    """
    items_total = F.aggregate(
        "items", F.lit(0.0), lambda acc, line: acc + _line_total(line)
    )
    return (
        read_table(spark, data_dir, "purchase_events")
        .filter(is_finite(F.col("total_amount")) & (F.size("items") > 0))
        .withColumn("items_total", once(items_total))
        .select(
            *schemas.RECORD_KEY,
            "transaction_id",
            "store_id",
            "total_amount",
            "items_total"
        )
        .withColumn(
            "difference", F.col("total_amount").cast("double") - F.col("items_total")
        )
        .filter(F.abs("difference") > tolerance)
        .distinct()
    )


def heavy_hitter_items(
    spark: SparkSession,
    data_dir: str,
    work: Workspace | None = None,
    share: float = 0.005,
    counters: int = 2000,
) -> DataFrame:
    """Find items that make up at least ``share`` of all line items, in a single pass with bounded memory.

    Estimates undercount by less than ``total_lines / counters``. The threshold is lowered by the same amount,
    so there are no false negatives.
    """
    work = Workspace.of_job(spark, "heavy_hitter_items", work)
    line_items = (
        read_table(spark, data_dir, "purchase_events")
        .select(_item_ids())
        .select(F.explode("item_ids"))
    )
    counts = work.save("item_line_counts", find_frequent_values(line_items, counters))
    total_lines = counts.filter(F.col("value").isNull()).select("count").scalar()
    return (
        counts.filter(F.col("value").isNotNull())
        .toDF("item_id", "estimated_lines")
        .withColumn("total_lines", total_lines)
        .filter(
            F.col("estimated_lines") >= (share - 1 / counters) * F.col("total_lines")
        )
    )


def frequent_item_sets(
    spark: SparkSession,
    data_dir: str,
    work: Workspace | None = None,
    support: float = 0.001,
    least_baskets: int = 5,
    shard_baskets: int = BASKETS_PER_SHARD,
) -> DataFrame:
    """Find frequent itemsets of two or more items. All records of a transaction form one basket.

    Infrequent items are pruned before baskets are built, so basket size is bounded by the number of frequent
    items no matter how often a transaction is resent.
    """
    work = Workspace.of_job(spark, "frequent_item_sets", work)
    records = read_table(spark, data_dir, "purchase_events")
    sales = records.filter(has_transaction_id()).select("transaction_id", _item_ids())
    line_items = sales.select("transaction_id", F.explode("item_ids").alias("item_id"))
    total_baskets = max(
        sales.filter(F.size("item_ids") > 0)
        .select("transaction_id")
        .distinct()
        .count(),
        1,
    )
    min_count = max(least_baskets, math.ceil(Fraction(str(support)) * total_baskets))
    with work.scratch() as scratch:
        frequent_items = scratch.save(
            "common_items",
            line_items.groupBy("item_id").count().filter(F.col("count") >= min_count),
        )
        baskets = (
            join_skewed_lookup(
                line_items, frequent_items, ["item_id"], F.col("transaction_id")
            )
            .filter(F.col("count").isNotNull())
            .groupBy("transaction_id")
            .agg(F.sort_array(F.collect_set("item_id")).alias("item_ids"))
            .select(F.hash("transaction_id").alias("basket_hash"), "item_ids")
        )
        itemsets = find_frequent_itemsets(
            scratch.save("baskets", baskets),
            min_count,
            max(total_baskets // shard_baskets, 1),
            scratch.save,
        )
        set_size = F.size("item_ids").alias("set_size")
        set_support = (F.col("basket_count") / total_baskets).alias("support")
        return work.save(
            "item_sets",
            itemsets.select("item_ids", set_size, "basket_count", set_support),
        )


def _line_total(line: Column) -> Column:
    """Return price times quantity as a double, or null unless the line has a finite price and a quantity."""
    return F.when(
        is_finite(line["price"]), line["price"].cast("double") * line["quantity"]
    )


def _item_ids() -> Column:
    return F.array_compact("items.item_id").alias("item_ids")
