"""Confirm that accepted requests reach the sale log by joining the two streams.

Rows from both streams are stored in a table partitioned by day, and each micro-batch is joined against only the
time range that can match. Spark's built-in stream-stream join would instead put every row through the state store,
send all rows for a key to a single task, and drop rows that arrive behind the watermark.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream import schemas
from tillstream.functions.columns import floor_div
from tillstream.functions.times import micros_between, millis_between
from tillstream.operators.joins import salted_join, salt_count_by_frequency
from tillstream.operators.sales import has_transaction_id
from tillstream.operators.validation import get_accepted_sales
from tillstream.sinks.files import AppendLog
from tillstream.sources.tables import stream_table
from tillstream.workspace import Workspace, cached

DELIVERY_SCHEMA = "request_id bigint, partition_no bigint, offset_no bigint, transaction_id string, latency_ms bigint"

# Requests are stored alongside sale records under this sentinel partition, with request IDs as offsets.
_REQUEST_PARTITION = -1


def request_delivery_match(
    spark: SparkSession, data_dir: str, work: Workspace | None = None
) -> DataFrame:
    """Match accepted requests to their published records and measure publish latency."""
    work = Workspace.of_job(spark, "request_delivery_match", work)
    requests = get_accepted_sales(
        stream_table(spark, data_dir, "sale_requests", spread=True)
    )
    return confirm_deliveries(
        requests, stream_table(spark, data_dir, "purchase_events"), work
    ).read()


def confirm_deliveries(
    requests: DataFrame, records: DataFrame, work: Workspace, within_seconds: int = 300
) -> AppendLog:
    """Log each request with every record of the same transaction appended at most ``within_seconds`` later.

    Each pair is logged once, in the batch where its second side arrives, regardless of arrival order or lateness.
    """
    deliveries = work.log("deliveries", DELIVERY_SCHEMA)
    state_table = work.daily_table(
        "seen_transactions", f"{schemas.LOG_POSITION_SCHEMA}, transaction_id string"
    )

    def match_batch(batch: DataFrame, batch_id: int) -> None:
        with cached(state_table.unseen(batch)) as new_rows:
            existing_rows = (
                state_table.near(new_rows, within_seconds)
                .select(*new_rows.columns)
                .withColumn("is_new", F.lit(False))
            )
            candidates = new_rows.withColumn("is_new", F.lit(True)).unionByName(
                existing_rows
            )
            deliveries.append(
                _match_new_deliveries(candidates, within_seconds), batch_id
            )
            # Insert last so that a batch replayed after an interruption still treats its rows as new.
            state_table.insert(new_rows)

    request_records = requests.select(
        F.lit(_REQUEST_PARTITION).cast("bigint").alias("partition_no"),
        F.col("request_id").alias("offset_no"),
        F.col("received_at").alias("appended_at"),
        "transaction_id",
    )
    combined = request_records.unionByName(records.select(*request_records.columns))
    work.fan_out("deliveries", combined.filter(has_transaction_id()), match_batch)
    return deliveries


def _match_new_deliveries(candidates: DataFrame, within_seconds: int) -> DataFrame:
    """Return the ``DELIVERY_SCHEMA`` rows for matches where at least one side has ``is_new`` set.

    A matching record falls in the request's time bucket or the next one. Adding the bucket to the join key
    distributes an ID reused by a faulty till across tasks, and limits comparisons to rows close in time. IDs
    that are still skewed within a single bucket are salted.
    """

    def time_bucket(time_col: str) -> Column:
        return floor_div(F.unix_seconds(time_col), within_seconds)

    is_request = F.col("partition_no") == _REQUEST_PARTITION
    requests = (
        candidates.filter(is_request)
        .drop("partition_no")
        .withColumnsRenamed(
            {
                "offset_no": "request_id",
                "appended_at": "received_at",
                "is_new": "is_new_request",
            }
        )
        .withColumn(
            "slot",
            F.explode(
                F.array(time_bucket("received_at"), time_bucket("received_at") + 1)
            ),
        )
    )
    records = candidates.filter(~is_request).withColumn(
        "slot", time_bucket("appended_at")
    )
    time_cols = F.col("received_at"), F.col("appended_at")
    join_keys = ["transaction_id", "slot"]
    salt_counts = salt_count_by_frequency(
        records.groupBy(*join_keys).count(), join_keys, "count"
    )
    return (
        salted_join(
            records, requests, join_keys, F.col("offset_no"), salt_counts, "inner"
        )
        .filter(F.col("is_new") | F.col("is_new_request"))
        .filter(micros_between(*time_cols).between(0, within_seconds * 1_000_000))
        .withColumn("latency_ms", millis_between(*time_cols))
    )
