"""JSON serialization and parsing for the revenue topic, produced by the revenue job and consumed by the dashboard."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstream import schemas
from tillstream.functions import strict_json
from tillstream.functions.columns import once
from tillstream.functions.text import is_invalid_utf8, decode_utf8_strict
from tillstream.functions.times import TIME_FORMAT

MESSAGE_FIELDS = ["store_id", "window_end", "total_revenue"]
_JSON_OPTIONS = {"timestampFormat": TIME_FORMAT, "ignoreNullFields": "false"}


def to_messages(revenue: DataFrame) -> DataFrame:
    """Serialize each row to ``msg_value``. JSON lacks NaN and infinity, so NaN becomes a string and infinity 1e999."""
    message = F.regexp_replace(
        F.to_json(F.struct(*MESSAGE_FIELDS), _JSON_OPTIONS),
        r'"(-?)Infinity"}\z',
        r"$1\1e999}",
    )
    return revenue.select(message.cast("binary").alias("msg_value"))


def from_messages(records: DataFrame) -> DataFrame:
    """Deserialize messages into revenue rows. This is the exact inverse of ``to_messages``."""
    revenue = F.from_json(
        F.col("msg_value").cast("string"), schemas.MINUTE_REVENUE_SCHEMA, _JSON_OPTIONS
    )
    return records.select(revenue.alias("revenue")).select("revenue.*")


def parse_messages(records: DataFrame) -> DataFrame:
    """Parse messages from any producer, adding the three ``MESSAGE_FIELDS`` as sent and an ``error`` column.

    Fields that are missing or have the wrong type are null. ``error`` is null for any JSON object, and holds
    the failure reason for any other payload.
    """
    payload = F.col("msg_value")
    json = F.col("_json")
    message = F.col("_message")
    error = (
        F.when(message.isNotNull(), None)
        .when(payload.isNull(), "null_value")
        .when(is_invalid_utf8(payload), "not_utf8")
        .when(json.isNull(), "not_json")
        .otherwise("not_object")
    )
    return (
        records.withColumn(
            "_json", once(strict_json.parse(decode_utf8_strict(payload)))
        )
        .withColumn("_message", strict_json.fields(json, MESSAGE_FIELDS))
        .select(
            *records.columns,
            strict_json.string(message["store_id"]).alias("store_id"),
            strict_json.string(message["window_end"]).alias("window_end"),
            strict_json.as_double(message["total_revenue"]).alias("total_revenue"),
            error.alias("error"),
        )
    )


def alert_text() -> Column:
    """Format a message as the three-line alert shown on the dashboard."""
    display_values = (
        F.coalesce(F.col(name).cast("string"), F.lit("None")) for name in MESSAGE_FIELDS
    )
    return F.format_string(
        "Store ID: %s\nTime Window: %s\nRevenue: $%s", *display_values
    )
