"""Filters and transformations on decoded sale records, shared by revenue jobs and reports."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstream import schemas
from tillstream.functions.columns import is_finite
from tillstream.functions.times import parse_strict_timestamp


def with_event_time(sales: DataFrame) -> DataFrame:
    """Add ``event_time``, which is null where ``timestamp`` fails strict parsing."""
    return sales.withColumn("event_time", parse_strict_timestamp(F.col("timestamp")))


def filter_timestamped_sales(sales: DataFrame) -> DataFrame:
    """Return the sales included in per-minute revenue: those with a valid event time."""
    return with_event_time(sales).filter(F.col("event_time").isNotNull())


def filter_reportable_sales(sales: DataFrame) -> DataFrame:
    """Return the sales included in reports: those with a valid event time, a store id and a finite amount."""
    return filter_timestamped_sales(
        sales.filter(F.col("store_id").isNotNull() & is_finite(F.col("total_amount")))
    )


def has_transaction_id() -> Column:
    """Return whether ``transaction_id`` is neither null nor empty."""
    return F.col("transaction_id").isNotNull() & (F.col("transaction_id") != "")


def get_latest_records(
    records: DataFrame, keys: list[Column | str], columns: list[str]
) -> DataFrame:
    """Return ``columns`` of the latest record per key by arrival order. Older rows are dropped before the shuffle."""
    latest = F.max_by(F.struct(*columns), F.struct(*schemas.ARRIVAL_ORDER))
    return records.groupBy(*keys).agg(latest.alias("_latest")).select("_latest.*")


def sale_fingerprint() -> Column:
    """Return a 32-byte SHA-256 hash that matches exactly when all six sale fields match, including nulls and NaN."""

    def normalize_negative_zero(value: Column) -> Column:
        return value + F.lit(0).cast("float")

    items = F.transform(
        "items",
        lambda item: item.withField("price", normalize_negative_zero(item["price"])),
    )
    sale = (
        F.struct(*schemas.SALE_FIELDS)
        .withField("total_amount", normalize_negative_zero(F.col("total_amount")))
        .withField("items", items)
    )
    return F.unhex(F.sha2(F.to_json(sale), 256))
