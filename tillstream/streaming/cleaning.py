"""Data quality filters upstream of the sale stream's consumers. Invalid records are quarantined, never dropped."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillstream import schemas
from tillstream.functions.times import interval_seconds
from tillstream.operators.contract import null_fields
from tillstream.operators.sales import sale_fingerprint, with_event_time
from tillstream.operators.windows import WATERMARK_DELAY_SECONDS
from tillstream.sources.tables import stream_table
from tillstream.workspace import Workspace


def contract_enforce(
    spark: SparkSession, data_dir: str, work: Workspace | None = None
) -> DataFrame:
    """Quarantine and return the sales that violate the data contract by having a null at any nesting level."""
    work = Workspace.of_job(spark, "contract_enforce", work)
    violations = F.nullif(
        null_fields(StructType.fromDDL(schemas.SALE_SCHEMA)), F.lit("")
    )
    checked_df = stream_table(spark, data_dir, "purchase_events").withColumn(
        "violations", violations
    )
    return _write_and_get_quarantined(
        "contract_checked", checked_df, "violations", work
    ).select(*schemas.RECORD_KEY, "violations")


def event_time_quarantine(
    spark: SparkSession, data_dir: str, work: Workspace | None = None
) -> DataFrame:
    """Quarantine and return the sales whose event time is missing, unparseable or too far ahead of the append time.

    The first two would be silently excluded from every window. An event time that is ahead by more than the
    watermark delay would advance the watermark and close other stores' windows early.
    """
    work = Workspace.of_job(spark, "event_time_quarantine", work)
    reason = (
        F.when(F.col("timestamp").isNull(), "missing")
        .when(F.col("event_time").isNull(), "unreadable")
        .when(
            F.col("event_time")
            > F.col("appended_at") + interval_seconds(WATERMARK_DELAY_SECONDS),
            "ahead",
        )
    )
    checked_df = with_event_time(
        stream_table(spark, data_dir, "purchase_events")
    ).withColumn("reason", reason)
    quarantined_df = _write_and_get_quarantined(
        "time_checked", checked_df, "reason", work
    )
    return quarantined_df.select(
        *schemas.RECORD_KEY, "transaction_id", "store_id", "timestamp", "reason"
    )


def sale_dedup_stream(
    spark: SparkSession, data_dir: str, work: Workspace | None = None
) -> DataFrame:
    """Remove duplicates caused by redelivery and sender retries from the sale stream, and return the clean sales.

    Duplicates match on all six sale fields, so they share an event time however much later they are resent.
    """
    work = Workspace.of_job(spark, "sale_dedup_stream", work)
    clean_schema = f"{schemas.SALE_SCHEMA}, event_time timestamp, fingerprint binary"
    clean_table = work.daily_table(
        "clean_sales", clean_schema, keys=["fingerprint"], time_column="event_time"
    )
    quarantine_log = work.log("untimed_sales", schemas.SALE_RECORD_SCHEMA)
    has_event_time = F.col("event_time").isNotNull()

    def route_batch(sales_df: DataFrame, batch_id: int) -> None:
        clean_table.append(
            sales_df.filter(has_event_time).withColumn(
                "fingerprint", sale_fingerprint()
            ),
            batch_id,
        )
        quarantine_log.append(sales_df.filter(~has_event_time), batch_id)

    records_df = stream_table(spark, data_dir, "purchase_events", spread=True)
    work.for_each_batch("clean_sales", with_event_time(records_df), route_batch)
    return clean_table.read().select(*schemas.SALE_FIELDS)


def _write_and_get_quarantined(
    name: str, checked_df: DataFrame, error_column: str, work: Workspace
) -> DataFrame:
    """Write each full record once, to ``verdict=passed`` or ``verdict=quarantined``, and return the quarantined rows."""
    labeled_df = checked_df.withColumn(
        "verdict",
        F.when(F.col(error_column).isNull(), "passed").otherwise("quarantined"),
    )
    table = work.daily_table(name, labeled_df.schema, split_by="verdict")
    work.for_each_batch(name, labeled_df, table.append)
    return table.read().filter(F.col("verdict") == "quarantined")
