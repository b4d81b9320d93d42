"""Find sales that the pipeline dropped and queue them for replay. Reruns are idempotent."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream import schemas
from tillstream.functions.times import (
    parse_epoch_timestamp,
    format_timestamp,
    parse_iso_timestamp,
    parse_strict_timestamp,
)
from tillstream.operators.validation import get_accepted_sales
from tillstream.sources.tables import read_table
from tillstream.workspace import Workspace


def event_time_recovery(
    spark: SparkSession, data_dir: str, work: Workspace | None = None
) -> DataFrame:
    """Recover event times for sales whose timestamp the revenue job cannot parse, and queue them for replay.

    ``time_source`` is 'text' for ISO 8601, 'epoch' for an epoch number, or 'log' for the append time fallback.
    """
    work = Workspace.of_job(spark, "event_time_recovery", work)
    replay_table = work.daily_table(
        "retimed_sales",
        f"{schemas.SALE_RECORD_SCHEMA}, time_source string, event_time timestamp",
    )
    timestamp_str = F.trim("timestamp")
    iso = parse_iso_timestamp(timestamp_str)
    epoch = parse_epoch_timestamp(timestamp_str)
    recovered = (
        read_table(spark, data_dir, "purchase_events")
        .filter(parse_strict_timestamp(F.col("timestamp")).isNull())
        .withColumn(
            "time_source",
            F.when(iso.isNotNull(), "text")
            .when(epoch.isNotNull(), "epoch")
            .otherwise("log"),
        )
        .withColumn(
            "event_time", F.date_trunc("second", F.coalesce(iso, epoch, "appended_at"))
        )
        .withColumn("timestamp", format_timestamp(F.col("event_time")))
    )
    replay_table.append(recovered)
    return replay_table.read().select(*schemas.RECORD_KEY, "time_source", "event_time")


def undelivered_sales_replay(
    spark: SparkSession, data_dir: str, work: Workspace | None = None
) -> DataFrame:
    """Queue and return the sales that were accepted at intake but never reached the sale log.

    Each transaction is represented by its first accepted request. Both sides are deduplicated by transaction id
    before the join, so a frequently retried id does not cause skew.
    """
    work = Workspace.of_job(spark, "undelivered_sales_replay", work)
    queue = work.log(
        "replay_queue", f"{schemas.REQUEST_ENVELOPE_SCHEMA}, {schemas.SALE_SCHEMA}"
    )
    request = F.struct(*queue.schema.names).dropFields("transaction_id")
    first_request = F.min_by(request, F.struct("received_at", "request_id"))
    first_requests = (
        get_accepted_sales(read_table(spark, data_dir, "sale_requests", spread=True))
        .groupBy("transaction_id")
        .agg(first_request.alias("first"), F.count("*").alias("request_count"))
        .select("transaction_id", "first.*", "request_count")
    )
    delivered = (
        read_table(spark, data_dir, "purchase_events")
        .select("transaction_id")
        .distinct()
    )
    missing = work.save(
        "undelivered_sales",
        first_requests.join(delivered, "transaction_id", "left_anti"),
    )
    queue.append(
        missing.join(queue.read(), "transaction_id", "left_anti"), queue.next_batch_id()
    )
    return missing.select(
        "transaction_id",
        "request_id",
        "received_at",
        "store_id",
        "total_amount",
        "request_count",
    )
