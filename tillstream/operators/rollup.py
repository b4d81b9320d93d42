"""Aggregates at every grouping level of store and day."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Indexed by Spark's grouping id for (store_id, sale_date).
ROLLUP_LEVELS = ["store_day", "store", "day", "all"]


def roll_up_all_levels(daily_store_totals: DataFrame, **measures: Column) -> DataFrame:
    """Aggregate a DataFrame with one row per ``store_id`` and ``sale_date`` to all four ``ROLLUP_LEVELS``.

    The input is pre-aggregated so that the cube's fourfold expansion applies to daily rows, not individual sales.
    """
    agg_exprs = (expr.alias(name) for name, expr in measures.items())
    cubed = daily_store_totals.cube("store_id", "sale_date").agg(
        F.grouping_id().cast("int").alias("level"), *agg_exprs
    )
    return cubed.select(
        F.lit(ROLLUP_LEVELS)[F.col("level")].alias("level"),
        "store_id",
        "sale_date",
        *measures
    )
