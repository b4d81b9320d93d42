"""Validate and decode message bytes as UTF-8 text."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_invalid_utf8(value: Column) -> Column:
    """Return whether the bytes are invalid UTF-8. Null and empty values count as valid."""
    return value.isNotNull() & ~F.is_valid_utf8(value.cast("string"))


def decode_utf8_strict(value: Column) -> Column:
    """Decode bytes as UTF-8, returning null if they are invalid."""
    return F.try_validate_utf8(value.cast("string"))


def decode_utf8_lenient(value: Column) -> Column:
    """Decode bytes as UTF-8, replacing each invalid sequence with U+FFFD."""
    return F.make_valid_utf8(value.cast("string"))


def upper_case(text: Column) -> Column:
    """Uppercase with full Unicode case mapping (U+00DF becomes SS). The collation avoids using the JVM locale."""
    return F.collate(F.upper(F.collate(text, "UNICODE")), "UTF8_BINARY")
