"""Event time helpers. Tills write UTC timestamps without a zone offset, and the session time zone is also UTC."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillstream.functions.columns import floor_div

TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"

# Spark's cast is lenient about the format, so these patterns enforce it. The cast then validates the calendar values.
_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_TIME_PATTERN = r"\d\d:\d\d:\d\d"
_STRICT_TIMESTAMP_PATTERN = rf"\A{_DATE_PATTERN} {_TIME_PATTERN}\z"
_ISO_TIMESTAMP_PATTERN = (
    rf"\A{_DATE_PATTERN}[T ]{_TIME_PATTERN}(\.\d{{1,9}})?(Z|[+-]\d\d:\d\d)?\z"
)
_EPOCH_PATTERN = r"\A\d{10}(\d{3})?\z"


def parse_strict_timestamp(text: Column) -> Column:
    """Parse a 19-character timestamp that exactly matches ``TIME_FORMAT``. Return null for anything else."""
    return F.when(text.rlike(_STRICT_TIMESTAMP_PATTERN), text.try_cast("timestamp"))


def parse_iso_timestamp(text: Column) -> Column:
    """Parse an ISO 8601 timestamp with optional fractional seconds and zone offset. Return null if invalid."""
    return F.when(text.rlike(_ISO_TIMESTAMP_PATTERN), text.try_cast("timestamp"))


def parse_epoch_timestamp(text: Column) -> Column:
    """Parse epoch seconds (10 digits) or milliseconds (13 digits), truncated to seconds. Return null if invalid."""
    return F.when(
        text.rlike(_EPOCH_PATTERN),
        F.timestamp_seconds(F.left(text, F.lit(10)).try_cast("bigint")),
    )


def format_timestamp(timestamp: Column) -> Column:
    return F.date_format(timestamp, TIME_FORMAT)


def minute_end(timestamp: Column) -> Column:
    """Return the first minute boundary after ``timestamp``."""
    return F.date_trunc("minute", timestamp) + interval_seconds(60)


def interval_seconds(seconds: int) -> Column:
    return F.expr(f"INTERVAL {seconds} SECONDS")


def micros_between(start: Column, end: Column) -> Column:
    return F.unix_micros(end) - F.unix_micros(start)


def millis_between(start: Column, end: Column) -> Column:
    """Return the number of milliseconds from ``start`` to ``end``, rounded down."""
    return floor_div(micros_between(start, end), 1000)
