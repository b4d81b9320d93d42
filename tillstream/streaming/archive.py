"""The raw archive of the sale stream on object storage."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream import schemas
from tillstream.sinks.daily import DAY_COLUMN, DailyTable
from tillstream.sources.tables import stream_table
from tillstream.workspace import Workspace


def object_store_archive(
    spark: SparkSession, data_dir: str, work: Workspace | None = None
) -> DataFrame:
    """Archive every sale record once, partitioned by arrival date, and return statistics per date and topic partition."""
    work = Workspace.of_job(spark, "object_store_archive", work)
    archive = get_sale_archive(work)
    work.for_each_batch(
        "archive", stream_table(spark, data_dir, "purchase_events"), archive.append
    )
    return (
        archive.read()
        .groupBy(F.col(DAY_COLUMN).alias("archive_date"), "partition_no")
        .agg(
            F.count("*").alias("record_count"),
            F.min("offset_no").alias("first_offset"),
            F.max("offset_no").alias("last_offset"),
            F.sum(F.zeroifnull(F.array_size("items.quantity"))).alias("item_count"),
        )
    )


def get_sale_archive(work: Workspace) -> DailyTable:
    """Return the table of raw sale records, including invalid ones, with redeliveries deduplicated."""
    return work.daily_table("archive", schemas.SALE_RECORD_SCHEMA)
