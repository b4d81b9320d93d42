"""Batch jobs for the warehouse topics: a fail-fast load, a buffered load, and a queryable content extract."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream import names, schemas
from tillstream.functions import strict_json
from tillstream.functions.columns import once
from tillstream.functions.text import is_invalid_utf8, decode_utf8_strict
from tillstream.operators.flush import with_flush_batch
from tillstream.operators.joins import join_narrow_lookup
from tillstream.operators.warehouse import (
    error_message,
    failed_stage,
    to_warehouse_rows,
)
from tillstream.sources.tables import read_table
from tillstream.streaming.warehouse import get_folder_tables
from tillstream.workspace import Workspace

_PARTITION_KEY = ["topic", "partition_no"]


def warehouse_fail_fast(
    spark: SparkSession, data_dir: str, work: Workspace | None = None
) -> DataFrame:
    """Load the warehouse, stopping each partition at its first bad record, and report the failed offsets.

    Those records are saved to the ``halting_errors`` table with their raw bytes and error messages. They are
    identified before loading starts, so a partition does not have to be read in order or by a single task.
    """
    work = Workspace.of_job(spark, "warehouse_fail_fast", work)
    records = _read_warehouse_records(spark, data_dir)
    error = F.struct(
        F.col("offset_no").alias("failed_offset"),
        error_message(failed_stage()).alias("error_message"),
        "msg_key",
        "msg_value",
    )
    first_errors = (
        records.filter(failed_stage().isNotNull())
        .groupBy(*_PARTITION_KEY)
        .agg(F.min(error).alias("error"))
    )
    errors = work.save(
        "halting_errors", first_errors.select(*_PARTITION_KEY, "error.*")
    )
    failed_offsets = errors.select(*_PARTITION_KEY, "failed_offset")

    has_no_errors = F.col("failed_offset").isNull()
    tables = get_folder_tables(work)
    joined = join_narrow_lookup(
        records, failed_offsets, _PARTITION_KEY, F.col("offset_no")
    )
    tables.append(
        to_warehouse_rows(
            joined.filter(has_no_errors | (F.col("offset_no") < F.col("failed_offset")))
        )
    )

    totals = records.groupBy(*_PARTITION_KEY).agg(
        F.count_distinct("offset_no").alias("total")
    )
    loaded_counts = (
        tables.read().groupBy(*_PARTITION_KEY).agg(F.count("*").alias("loaded"))
    )
    return (
        totals.join(loaded_counts, _PARTITION_KEY, "left")
        .join(failed_offsets, _PARTITION_KEY, "left")
        .select(
            *_PARTITION_KEY,
            F.when(has_no_errors, "complete").otherwise("failed").alias("status"),
            "failed_offset",
            F.zeroifnull("loaded").alias("loaded_count"),
            (F.col("total") - F.zeroifnull("loaded")).alias("pending_count"),
        )
    )


def warehouse_flush_batches(
    spark: SparkSession,
    data_dir: str,
    work: Workspace | None = None,
    max_records: int = 100,
    flush_seconds: float = 10.0,
) -> DataFrame:
    """Assign records to load batches flushed by record count or age, save them, and return one row per batch."""
    work = Workspace.of_job(spark, "warehouse_flush_batches", work)
    batched = with_flush_batch(
        _read_warehouse_records(spark, data_dir), max_records, flush_seconds
    )
    stored = work.save(
        "load_batches",
        batched.withColumn("value_bytes", F.zeroifnull(F.length("msg_value"))),
    )
    return stored.groupBy(*_PARTITION_KEY, "first_offset").agg(
        F.max("offset_no").alias("last_offset"),
        F.count("*").alias("record_count"),
        F.sum("value_bytes").alias("value_bytes"),
    )


def warehouse_content_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify warehouse topic payloads by content type and extract any sale fields.

    Types are not coerced: a field of the wrong type is null. Records are deduplicated after parsing, so only
    the extracted fields are shuffled.
    """
    value = F.col("msg_value")
    json = F.col("json")
    sale = F.col("sale")
    content_kind = (
        F.when(sale.isNotNull(), "object")
        .when(json.isNotNull(), "json")
        .when(value.isNull(), "null")
        .when(is_invalid_utf8(value), "binary")
        .otherwise("text")
    )
    return (
        _read_warehouse_records(spark, data_dir, spread=True)
        .withColumn("json", once(strict_json.parse(decode_utf8_strict(value))))
        .withColumn(
            "sale",
            strict_json.fields(
                json, ["transaction_id", "store_id", "total_amount", "items"]
            ),
        )
        .select(
            *schemas.TOPIC_RECORD_KEY,
            content_kind.alias("content_kind"),
            strict_json.string(sale["transaction_id"]).alias("transaction_id"),
            strict_json.string(sale["store_id"]).alias("store_id"),
            strict_json.as_double(sale["total_amount"]).alias("total_amount"),
            F.array_size(strict_json.elements(sale["items"])).alias("item_count"),
        )
        .distinct()
    )


def _read_warehouse_records(
    spark: SparkSession, data_dir: str, spread: bool = False
) -> DataFrame:
    return read_table(spark, data_dir, "text_messages", spread).filter(
        F.col("topic").isin(*names.WAREHOUSE_TABLES)
    )
