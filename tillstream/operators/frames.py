"""Avro frames in the Confluent wire format: a zero magic byte, a 4-byte big-endian writer schema id, then the body."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillstream import schemas
from tillstream.functions.avro_decode import decode
from tillstream.functions.avro_encode import encode
from tillstream.functions.columns import look_up, once
from tillstream.operators.joins import join_narrow_lookup
from tillstream.sources.registry import SchemaRegistry, Subject, SchemaVersion

MAGIC_BYTE = b"\x00"
HEADER_BYTES = 5
DEAD_LETTER_FRAME_SCHEMA = (
    f"{schemas.LOG_POSITION_SCHEMA}, reason string, schema_id bigint, msg_value binary"
)


def header_schema_id(frame: Column) -> Column:
    """Return the unsigned schema id from a frame's header, or null if there is no valid header."""
    has_header = (F.length(frame) >= HEADER_BYTES) & (
        F.substring(frame, 1, 1) == F.lit(MAGIC_BYTE)
    )
    return F.when(
        has_header, F.conv(F.hex(F.substring(frame, 2, 4)), 16, 10).cast("bigint")
    )


def load_sale_subject(frames: DataFrame, registry: SchemaRegistry) -> Subject:
    """Load the sale subject's schema versions needed to decode a batch of frames."""
    return registry.subject(
        frames.select(header_schema_id(F.col("msg_value")).alias("schema_id"))
    )


def encode_sale_frame(version: SchemaVersion) -> Column:
    """Encode a row's six sale fields as a frame, or return null if they do not conform to ``version``."""
    header = F.lit(MAGIC_BYTE + version.schema_id.to_bytes(4, "big"))
    sale = F.struct(*schemas.SALE_FIELDS)
    return F.concat(
        header, encode(sale, StructType.fromDDL(schemas.SALE_SCHEMA), version.schema)
    )


def decode_frames(
    frames: DataFrame, subject: Subject, output_schema: StructType
) -> DataFrame:
    """Decode each ``msg_value`` with the version of ``subject`` its header references. Supports batch and streaming.

    Adds ``schema_id``, ``version_no`` and ``sale``, a struct of type ``output_schema`` that is null if decoding
    fails. The decoder returns only the fields in ``output_schema`` but validates the whole record.
    """
    frame = F.col("msg_value")
    schema_id = F.col("schema_id")
    version_numbers = {
        version.schema_id: version.version_no for version in subject.versions
    }
    sale = decode(
        F.substring(frame, HEADER_BYTES + 1, F.length(frame)),
        schema_id,
        subject.writers,
        output_schema,
    )
    return (
        frames.withColumn("schema_id", header_schema_id(frame))
        .withColumn("version_no", look_up(schema_id, version_numbers).cast("int"))
        .withColumn("sale", once(sale))
    )


def get_valid_frames(decoded: DataFrame) -> DataFrame:
    """Return the successfully decoded frames, with the sale fields flattened into columns."""
    return decoded.filter(F.col("sale").isNotNull()).select(
        *schemas.ARRIVAL_ORDER, "version_no", "sale.*"
    )


def get_invalid_frames(decoded: DataFrame, subject: Subject) -> DataFrame:
    """Return undecodable frames as ``DEAD_LETTER_FRAME_SCHEMA`` rows, each with the first matching failure reason."""
    frame = F.col("msg_value")
    reason = (
        F.when(frame.isNull(), "null_value")
        .when(F.length(frame) < HEADER_BYTES, "too_short")
        .when(F.col("schema_id").isNull(), "bad_magic")
        .when(F.col("is_registered").isNull(), "unknown_schema")
        .when(F.col("version_no").isNull(), "wrong_subject")
        .otherwise("bad_body")
    )
    registered_ids = subject.table.select(
        "schema_id", F.lit(True).alias("is_registered")
    )
    invalid = join_narrow_lookup(
        decoded.filter(F.col("sale").isNull()),
        registered_ids,
        ["schema_id"],
        F.col("offset_no"),
    )
    return invalid.select(
        *schemas.ARRIVAL_ORDER, reason.alias("reason"), "schema_id", "msg_value"
    )
