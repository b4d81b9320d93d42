"""Data quality reports on incoming sale requests."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.functions import strict_json
from tillstream.functions.columns import once
from tillstream.operators.validation import (
    ITEM_RULES,
    SALE_RULES,
    STATUS_CODES,
    validate_requests,
    is_accepted,
    item_path,
)
from tillstream.sources.tables import read_table

AMOUNT_TOLERANCE = 0.005


def request_validation_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each request's validation errors by field path, so that senders can fix their payloads."""
    return _read_validated_requests(spark, data_dir).select(
        "request_id", F.inline("faults")
    )


def intake_outcome_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count accepted, malformed and rejected requests per sender and day, to identify faulty tills."""
    counts = [
        F.count_if(F.col("outcome") == outcome).alias(f"{outcome}_count")
        for outcome in STATUS_CODES
    ]
    return (
        _read_validated_requests(spark, data_dir)
        .groupBy("sender", F.to_date("received_at").alias("request_date"))
        .agg(
            *counts, (F.count_if(~is_accepted()) / F.count("*")).alias("failure_share")
        )
    )


def narrowing_loss_audit(
    spark: SparkSession, data_dir: str, tolerance: float = AMOUNT_TOLERANCE
) -> DataFrame:
    """Find accepted amounts and prices whose float32 rounding error is at least ``tolerance`` (default: half a cent)."""
    total_and_prices = F.concat(
        F.array("submitted.total_amount"), "submitted.items.price"
    )
    pos = F.col("place")
    submitted = F.col("submitted")
    stored = submitted.cast("float").cast("double")
    return (
        _read_validated_requests(spark, data_dir)
        .filter(is_accepted())
        .select(
            "request_id", F.posexplode(total_and_prices).alias("place", "submitted")
        )
        .filter(F.abs(submitted - stored) >= tolerance)
        .select(
            "request_id",
            F.when(pos == 0, "total_amount")
            .otherwise(item_path(pos - 1, "price"))
            .alias("path"),
            submitted,
            stored.alias("stored"),
            (submitted - stored).alias("loss"),
        )
    )


def request_field_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the keys and JSON types in request payloads, including unknown keys that the intake silently drops."""
    body, name = F.col("json"), F.col("field_name")
    items = F.coalesce(
        strict_json.elements(strict_json.fields(body, ["items"])["items"]), F.array()
    )
    level = F.when(F.col("place") == 0, "sale").otherwise("item")
    is_known = F.when(F.col("level") == "sale", name.isin(*SALE_RULES)).otherwise(
        name.isin(*ITEM_RULES)
    )
    return (
        read_table(spark, data_dir, "sale_requests", spread=True)
        .select("received_at", once(strict_json.parse(F.col("body"))).alias("json"))
        .select(
            "received_at",
            F.posexplode(F.concat(F.array(body), items)).alias("place", "object"),
        )
        .select(
            "received_at",
            level.alias("level"),
            F.inline(strict_json.object_entries(F.col("object"))),
        )
        .groupBy(
            "level",
            F.col("key").alias("field_name"),
            strict_json.json_type_of(F.col("value")).alias("json_type"),
        )
        .agg(*_occurrence_aggregates())
        .select(
            "level",
            name,
            "json_type",
            is_known.alias("is_known"),
            "occurrences",
            "first_seen",
            "last_seen",
        )
    )


def _occurrence_aggregates() -> list[Column]:
    first_seen = F.min("received_at").alias("first_seen")
    last_seen = F.max("received_at").alias("last_seen")
    return [F.count("*").alias("occurrences"), first_seen, last_seen]


def _read_validated_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return validate_requests(read_table(spark, data_dir, "sale_requests", spread=True))
