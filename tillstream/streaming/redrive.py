"""Redrive sales that producers wrote to the sale topic as plain JSON, bypassing intake."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream import names, schemas
from tillstream.functions.strict_json import JSON_WHITESPACE
from tillstream.functions.text import decode_utf8_strict
from tillstream.operators.frames import encode_sale_frame
from tillstream.operators.validation import (
    VALIDATION_ERRORS_SCHEMA,
    validate_requests,
    conform_to_contract,
    is_accepted,
    reject,
)
from tillstream.sources.topics import build_source_headers
from tillstream.workspace import Workspace

REDRIVE_SCHEMA = f"{schemas.LOG_POSITION_SCHEMA}, outcome string, transaction_id string, {VALIDATION_ERRORS_SCHEMA}, msg_value binary"


def frame_json_redrive(
    spark: SparkSession, data_dir: str, work: Workspace | None = None
) -> DataFrame:
    """Validate the sale topic's JSON values as requests and republish the accepted ones as frames.

    All consumers of the topic quarantine these values, so their revenue would otherwise be lost. Returns the
    outcome for each value that starts like a JSON object, along with its new frame if it was accepted.
    """
    work = Workspace.of_job(spark, "frame_json_redrive", work)
    schema_version = work.registry(data_dir).latest()
    topic = work.topic(names.SALE_TOPIC, writer="redrive")
    redrive_log = work.log("redriven_frames", REDRIVE_SCHEMA)

    def publish_batch(batch: DataFrame, batch_id: int) -> None:
        topic.append(
            batch.filter(is_accepted()).select("msg_value", build_source_headers()),
            batch_id,
        )
        redrive_log.append(batch, batch_id)

    json_bodies = (
        work.subscribe(data_dir, "sale_frames", names.SALE_TOPIC)
        .filter(
            F.ltrim(
                F.col("msg_value").cast("string"), F.lit(JSON_WHITESPACE)
            ).startswith("{")
        )
        .select(
            *schemas.ARRIVAL_ORDER, decode_utf8_strict(F.col("msg_value")).alias("body")
        )
    )
    encoded = conform_to_contract(validate_requests(json_bodies)).withColumn(
        "msg_value", F.when(is_accepted(), encode_sale_frame(schema_version))
    )
    work.fan_out(
        "redrive",
        reject(encoded, F.col("msg_value").isNull(), "encoding"),
        publish_batch,
    )
    return redrive_log.read().select(
        *schemas.RECORD_KEY,
        "outcome",
        "transaction_id",
        F.hex("msg_value").alias("value_hex"),
    )
