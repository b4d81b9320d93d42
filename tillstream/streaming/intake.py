"""Request intake: validate raw requests, store or publish the valid ones, and quarantine the rest."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream import names, schemas
from tillstream.operators.frames import header_schema_id, encode_sale_frame
from tillstream.operators.validation import (
    VALIDATION_ERRORS_SCHEMA,
    MALFORMED,
    REJECTED,
    validate_requests,
    conform_to_contract,
    is_accepted,
    reject,
)
from tillstream.sinks import Sink
from tillstream.sinks.files import AppendLog
from tillstream.sources.registry import SchemaVersion
from tillstream.sources.tables import stream_table
from tillstream.sources.topics import Topic
from tillstream.workspace import Workspace

ACCEPTED_REQUEST_SCHEMA = f"{schemas.REQUEST_ENVELOPE_SCHEMA}, outcome string, status_code int, {schemas.SALE_SCHEMA}"
QUARANTINED_REQUEST_SCHEMA = f"{schemas.REQUEST_SCHEMA}, outcome string, status_code int, {VALIDATION_ERRORS_SCHEMA}"
QUARANTINE_TOPICS = {
    MALFORMED: names.MALFORMED_TEXT_TOPIC,
    REJECTED: names.REJECTED_TEXT_TOPIC,
}


def sale_intake(
    spark: SparkSession, data_dir: str, work: Workspace | None = None
) -> DataFrame:
    """Route each request to the accepted, malformed or rejected log, and return one response per request."""
    work = Workspace.of_job(spark, "sale_intake", work)
    accepted_log = work.log("accepted_requests", ACCEPTED_REQUEST_SCHEMA)
    route_requests(
        conform_to_contract(validate_requests(read_request_stream(spark, data_dir))),
        accepted_log,
        work,
    )
    responses = accepted_log.read()
    for quarantine_log in get_quarantine_logs(work).values():
        responses = responses.unionByName(
            quarantine_log.read(), allowMissingColumns=True
        )
    return responses.select("request_id", "outcome", "status_code", "transaction_id")


def request_conform(
    spark: SparkSession, data_dir: str, work: Workspace | None = None
) -> DataFrame:
    """Convert accepted requests to a typed, nested table with exactly the fields of the record contract."""
    work = Workspace.of_job(spark, "request_conform", work)
    conformed_log = work.log(
        "conformed_sales", f"request_id bigint, {schemas.SALE_SCHEMA}"
    )
    route_requests(
        conform_to_contract(validate_requests(read_request_stream(spark, data_dir))),
        conformed_log,
        work,
    )
    return conformed_log.read()


def sale_publish(
    spark: SparkSession, data_dir: str, work: Workspace | None = None
) -> DataFrame:
    """Publish every accepted sale as a framed Avro record using the latest schema, and return the frames."""
    work = Workspace.of_job(spark, "sale_publish", work)
    schema_version = work.registry(data_dir).latest()
    topic = publish_sales(read_request_stream(spark, data_dir), schema_version, work)
    return topic.read().select(
        F.col("headers")["request_id"].cast("bigint").alias("request_id"),
        header_schema_id(F.col("msg_value")).alias("schema_id"),
        F.hex("msg_value").alias("value_hex"),
    )


def read_request_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_table(spark, data_dir, "sale_requests", spread=True)


def publish_sales(
    requests: DataFrame, schema_version: SchemaVersion, work: Workspace
) -> Topic:
    """Validate, encode and publish a request stream without message keys, and return the sale topic.

    A valid sale that cannot be encoded with ``schema_version`` is rejected with the error 'encoding'. Each
    message carries its request ID in a header for tracing.
    """
    topic = work.topic(names.SALE_TOPIC)
    message_cols = {
        "msg_value": F.when(is_accepted(), encode_sale_frame(schema_version)),
        "headers": F.create_map(
            F.lit("request_id"), F.col("request_id").cast("string")
        ),
    }
    encoded = (
        conform_to_contract(validate_requests(requests))
        .withColumns(message_cols)
        .drop(*schemas.SALE_FIELDS)
    )
    route_requests(
        reject(encoded, F.col("msg_value").isNull(), "encoding"), topic, work
    )
    return topic


def route_requests(validated: DataFrame, accepted_sink: Sink, work: Workspace) -> None:
    """Write accepted requests to ``accepted_sink`` and quarantine the rest with their bodies and validation errors.

    If brokers are configured, invalid bodies are also published to the two quarantine topics for the warehouse to load.
    """
    quarantine_logs = get_quarantine_logs(work)

    def route_batch(batch: DataFrame, batch_id: int) -> None:
        accepted_sink.append(batch.filter(is_accepted()), batch_id)
        for outcome, log in quarantine_logs.items():
            invalid_requests = batch.filter(F.col("outcome") == outcome)
            log.append(invalid_requests, batch_id)
            if work.brokers:
                messages = invalid_requests.select(
                    F.col("body").cast("binary").alias("msg_value")
                )
                work.topic(QUARANTINE_TOPICS[outcome]).append(messages, batch_id)

    work.fan_out(
        "intake",
        validated.withColumn("body", F.when(~is_accepted(), F.col("body"))),
        route_batch,
    )


def get_quarantine_logs(work: Workspace) -> dict[str, AppendLog]:
    """Return the logs of malformed and rejected requests, keyed by outcome."""
    return {
        outcome: work.log(f"{outcome}_requests", QUARANTINED_REQUEST_SCHEMA)
        for outcome in (MALFORMED, REJECTED)
    }
