"""Schema evolution on the sale topic: report version usage and decode all versions into a single table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillstream import schemas
from tillstream.operators.frames import (
    HEADER_BYTES,
    decode_frames,
    header_schema_id,
    get_valid_frames,
    load_sale_subject,
)
from tillstream.sources.tables import read_table
from tillstream.workspace import Workspace


def frame_schema_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records per day and schema ID from frame headers alone, to detect producers on old or unknown schemas."""
    frame = F.col("msg_value")
    counts = (
        read_table(spark, data_dir, "sale_frames")
        .groupBy(
            F.to_date("appended_at").alias("log_date"),
            header_schema_id(frame).alias("schema_id"),
        )
        .agg(
            F.count("*").alias("record_count"),
            F.sum(F.length(frame) - HEADER_BYTES).alias("body_bytes"),
        )
    )
    body_bytes = F.when(F.col("schema_id").isNotNull(), F.col("body_bytes")).otherwise(
        0
    )
    return counts.join(
        read_table(spark, data_dir, "schema_registry"), "schema_id", "left"
    ).select(
        "log_date",
        "schema_id",
        "subject",
        "version_no",
        "record_count",
        body_bytes.alias("body_bytes"),
    )


def frame_decode_evolved(
    spark: SparkSession, data_dir: str, work: Workspace | None = None
) -> DataFrame:
    """Decode frames of all versions into one table with the latest schema, filling in defaults for older records."""
    work = Workspace.of_job(spark, "frame_decode_evolved", work)
    frames = read_table(spark, data_dir, "sale_frames", spread=True)
    subject = load_sale_subject(frames, work.registry(data_dir))
    report_schema = (
        StructType.fromDDL(schemas.SALE_SCHEMA)
        .add("till_no", "integer", True, {"default": 0})
        .add("channel", "string")
    )
    decoded = decode_frames(frames, subject, subject.shape(report_schema))
    return work.save("decoded_sales", get_valid_frames(decoded)).select(
        *schemas.RECORD_KEY, "version_no", *report_schema.names
    )
