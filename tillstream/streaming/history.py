"""Ingest the framed sale topic into the decoded history table used by the archive, backfill and report jobs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillstream import names, schemas
from tillstream.functions.columns import finite_or_zero
from tillstream.operators.frames import (
    DEAD_LETTER_FRAME_SCHEMA,
    decode_frames,
    get_valid_frames,
    load_sale_subject,
    get_invalid_frames,
)
from tillstream.sinks.daily import DAY_COLUMN, DailyTable
from tillstream.sources.registry import SchemaRegistry
from tillstream.sources.tables import stream_table, get_table_folder
from tillstream.workspace import Workspace, cached


def sale_history_feed(
    spark: SparkSession,
    data_dir: str,
    work: Workspace | None = None,
    publisher: str = "",
) -> DataFrame:
    """Ingest the sale topic into the history table and return its totals by arrival date and store.

    The history is seeded from ``purchase_events`` if that table exists. It is stored under the same name in the
    workspace, so the workspace can serve as the data directory for any sales job. If ``publisher`` is set, the topic
    is read from that workspace instead, such as the one used by ``sales_end_to_end``.
    """
    work = Workspace.of_job(spark, "sale_history_feed", work)
    history = get_sale_history(work)
    if get_table_folder(spark, data_dir, "purchase_events").exists():
        seed_records = stream_table(spark, data_dir, "purchase_events").withColumn(
            "is_fed", F.lit(False)
        )
        work.for_each_batch(
            "recorded_sales",
            seed_records,
            lambda batch, batch_id: _insert_new_records(batch, history),
        )
    if publisher:
        frames = Workspace(spark, publisher).topic(names.SALE_TOPIC).stream()
    else:
        frames = work.subscribe(data_dir, "sale_frames", names.SALE_TOPIC, spread=True)
    ingest_history(frames, work.registry(data_dir), work)
    by_day_and_store = history.read().groupBy(
        F.col(DAY_COLUMN).alias("archive_date"), "store_id"
    )
    return by_day_and_store.agg(
        F.count("*").alias("record_count"),
        F.count_if("is_fed").alias("fed_count"),
        F.sum(F.zeroifnull(F.array_size("items.quantity"))).alias("item_count"),
        F.sum(finite_or_zero(F.col("total_amount"))).alias("revenue"),
    )


def ingest_history(
    frames: DataFrame, registry: SchemaRegistry, work: Workspace
) -> None:
    """Insert each decodable frame in a stream into the history table and quarantine the rest."""
    history = get_sale_history(work)
    quarantine = work.log("unfed_frames", DEAD_LETTER_FRAME_SCHEMA)
    payload_if_invalid = F.when(F.col("sale").isNull(), F.col("msg_value"))

    def ingest_batch(batch: DataFrame, batch_id: int) -> None:
        subject = load_sale_subject(batch, registry)
        decoded = decode_frames(batch, subject, StructType.fromDDL(schemas.SALE_SCHEMA))
        with cached(decoded.withColumn("msg_value", payload_if_invalid)) as decoded:
            _insert_new_records(
                get_valid_frames(decoded).withColumn("is_fed", F.lit(True)), history
            )
            quarantine.append(get_invalid_frames(decoded, subject), batch_id)

    work.for_each_batch("fed_sales", frames, ingest_batch)


def get_sale_history(work: Workspace) -> DailyTable:
    """Return the history table: the ``purchase_events`` columns plus ``is_fed``, true for records decoded from frames."""
    return work.daily_table(
        "purchase_events.parquet", f"{schemas.SALE_RECORD_SCHEMA}, is_fed boolean"
    )


def _insert_new_records(records: DataFrame, history: DailyTable) -> None:
    """Deduplicate and insert new records. Existing ones are looked up by offset, since their timestamps may differ."""
    min_offset, max_offset = records.agg(F.min("offset_no"), F.max("offset_no")).first()
    existing_keys = (
        history.read()
        .filter(F.col("offset_no").between(min_offset, max_offset))
        .select(*schemas.RECORD_KEY)
    )
    history.insert(
        history.without_copies(records).join(
            existing_keys, schemas.RECORD_KEY, "left_anti"
        )
    )
