"""Streaming upserts into serving tables. The queries are stateless, so late data is never dropped."""

from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from tillstream import names, schemas
from tillstream.functions.times import minute_end, parse_strict_timestamp
from tillstream.operators.revenue_messages import parse_messages
from tillstream.operators.sales import has_transaction_id, filter_timestamped_sales
from tillstream.sinks.daily import DailyTable
from tillstream.sources.tables import stream_table
from tillstream.workspace import Workspace

# Revenue per window and arrival date. Stored as a double to avoid losing precision when summing across dates.
REVISION_SCHEMA = (
    "store_id string, window_end timestamp, revised date, total_revenue double"
)
TRANSACTION_SCHEMA = (
    f"{schemas.SALE_RECORD_SCHEMA}, record_count bigint, first_appended_at timestamp"
)
_EMISSION_TYPE = "struct<appended_at:timestamp,partition_no:bigint,offset_no:bigint,total_revenue:double>"
EMITTED_WINDOW_SCHEMA = f"store_id string, window_end timestamp, first {_EMISSION_TYPE}, last {_EMISSION_TYPE}, message_count bigint"

_WINDOW_KEY = ["store_id", "window_end"]


def store_revenue_late_upsert(
    spark: SparkSession, data_dir: str, work: Workspace | None = None
) -> DataFrame:
    """Upsert sales into a per-minute revenue table by arrival date, regardless of how late they arrive.

    Each window stores one sum per arrival date, so a date split across several runs counts as one revision.
    """
    work = Workspace.of_job(spark, "store_revenue_late_upsert", work)
    table = work.keyed_table(
        "revised_revenue", REVISION_SCHEMA, [*_WINDOW_KEY, "revised"], _merge_revisions
    )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        keyed_df = batch_df.withColumns(
            {
                "window_end": minute_end(F.col("event_time")),
                "revised": F.to_date("appended_at"),
            }
        )
        revisions_df = keyed_df.groupBy(*table.keys).agg(
            F.sum("total_amount").alias("total_revenue")
        )
        table.upsert_day_by_day(revisions_df, F.col("revised"), batch_id)

    sales_df = filter_timestamped_sales(
        stream_table(spark, data_dir, "purchase_events", whole_backlog=True)
    )
    amounts_df = sales_df.select(
        "store_id", "event_time", "total_amount", "appended_at"
    )
    work.for_each_batch("revised_revenue", amounts_df, upsert_batch)
    revisions_by_window = table.read().groupBy(*_WINDOW_KEY)
    return revisions_by_window.agg(
        F.sum("total_revenue").cast("float").alias("total_revenue"),
        F.count("*").alias("revision_count"),
        F.max("revised").alias("last_revised"),
    )


def transaction_upsert(
    spark: SparkSession, data_dir: str, work: Workspace | None = None
) -> DataFrame:
    """Upsert the latest document for each transaction, so that replays and corrections do not create duplicates.

    Redeliveries cannot change which record is latest, so documents are upserted without deduplication. Only the
    record count needs correcting: a ledger of merged offsets detects redeliveries within and across batches, and
    adjustment rows with negative counts cancel them out. The result is independent of batch boundaries, so all
    dates in a batch are merged together, with a single shuffle and a single write of its documents.
    """
    work = Workspace.of_job(spark, "transaction_upsert", work)
    table = work.keyed_table(
        "transactions", TRANSACTION_SCHEMA, ["transaction_id"], _merge_transactions
    )
    offset_ledger = work.daily_table("merged_records", schemas.LOG_POSITION_SCHEMA)
    quarantine_log = work.log("sales_without_transaction", schemas.SALE_RECORD_SCHEMA)

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        quarantine_log.append(batch_df.filter(~has_transaction_id()), batch_id)
        valid_df = batch_df.filter(has_transaction_id()).withColumn(
            "first_appended_at", F.col("appended_at")
        )
        with work.scratch() as staging:
            deliveries_df = staging.save(
                "deliveries", _count_deliveries(valid_df, offset_ledger)
            )
            count_adjustment = (F.col("is_new").cast("bigint") - F.col("count")).alias(
                "record_count"
            )
            adjustments_df = deliveries_df.select(
                "transaction_id", count_adjustment
            ).filter(F.col("record_count") < 0)
            changes_df = valid_df.withColumn("record_count", F.lit(1)).unionByName(
                adjustments_df, allowMissingColumns=True
            )
            table.upsert(changes_df, batch_id)
            # Update the ledger last, so a batch replayed after an incomplete upsert still treats its records as new.
            offset_ledger.insert(deliveries_df.filter("is_new"))

    work.for_each_batch(
        "transactions", stream_table(spark, data_dir, "purchase_events"), upsert_batch
    )
    document_columns = [
        "transaction_id",
        "user_id",
        "store_id",
        "timestamp",
        "total_amount",
        "items",
    ]
    last_appended_at = F.col("appended_at").alias("last_appended_at")
    return table.read().select(
        *document_columns, "record_count", "first_appended_at", last_appended_at
    )


def revenue_latest_upsert(
    spark: SparkSession, data_dir: str, work: Workspace | None = None
) -> DataFrame:
    """Upsert the latest total per window from the revenue topic, where a resubmitted job may re-emit windows."""
    work = Workspace.of_job(spark, "revenue_latest_upsert", work)
    table = work.keyed_table(
        "latest_revenue", EMITTED_WINDOW_SCHEMA, _WINDOW_KEY, _merge_emissions
    )
    quarantine_log = work.log(
        "unusable_messages",
        f"{schemas.LOG_POSITION_SCHEMA}, msg_value binary, error string",
    )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        quarantine_log.append(batch_df.filter(F.col("error").isNotNull()), batch_id)
        emission = F.struct(*schemas.ARRIVAL_ORDER, "total_revenue")
        initial_aggregates = {
            "first": emission,
            "last": emission,
            "message_count": F.lit(1).cast("bigint"),
        }
        table.upsert(
            batch_df.filter(F.col("error").isNull()).withColumns(initial_aggregates),
            batch_id,
        )

    missing_key_error = F.when(F.col("store_id").isNull(), "no_store_id").when(
        F.col("window_end").isNull(), "no_window_end"
    )
    messages_df = (
        parse_messages(
            work.subscribe(
                data_dir, "revenue_messages", names.REVENUE_TOPIC, spread=True
            )
        )
        .withColumn("window_end", parse_strict_timestamp(F.col("window_end")))
        .withColumn("error", F.coalesce("error", missing_key_error))
    )
    work.fan_out("latest_revenue", messages_df, upsert_batch)
    first_revenue = F.col("first.total_revenue").alias("first_revenue")
    return table.read().select(
        "store_id", "window_end", "last.total_revenue", first_revenue, "message_count"
    )


def _count_deliveries(records_df: DataFrame, offset_ledger: DailyTable) -> DataFrame:
    """Count deliveries per log position and transaction, flagging records absent from the ledger as ``is_new``."""
    merged_offsets_df = offset_ledger.near(records_df).select(
        *schemas.RECORD_KEY, F.lit(False).alias("is_new")
    )
    counts_df = records_df.groupBy(*schemas.ARRIVAL_ORDER, "transaction_id").count()
    return counts_df.join(merged_offsets_df, schemas.RECORD_KEY, "left").fillna(
        {"is_new": True}
    )


def _merge_revisions(rows: GroupedData) -> DataFrame:
    return rows.agg(F.sum("total_revenue").alias("total_revenue"))


def _merge_transactions(rows: GroupedData) -> DataFrame:
    record = F.struct(*schemas.ARRIVAL_ORDER, *schemas.SALE_FIELDS).dropFields(
        "transaction_id"
    )
    merged_df = rows.agg(
        F.max_by(record, F.struct(*schemas.ARRIVAL_ORDER)).alias("latest"),
        F.sum("record_count").alias("record_count"),
        F.min("first_appended_at").alias("first_appended_at"),
    )
    return merged_df.select(
        "transaction_id", "latest.*", "record_count", "first_appended_at"
    )


def _merge_emissions(rows: GroupedData) -> DataFrame:
    return rows.agg(
        F.min("first").alias("first"),
        F.max("last").alias("last"),
        F.sum("message_count").alias("message_count"),
    )
