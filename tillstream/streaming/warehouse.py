"""Load the raw, malformed and rejected text topics into the warehouse, dead-lettering bad records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream import names, schemas
from tillstream.operators.warehouse import (
    WAREHOUSE_ROW_SCHEMA,
    to_dead_letters,
    to_warehouse_rows,
)
from tillstream.sinks import Sink
from tillstream.sinks.daily import DAY_COLUMN, DailyTable
from tillstream.sources.topics import MESSAGE_SCHEMA
from tillstream.workspace import Workspace


class BadRecordError(ValueError):
    """Raised when a record fails conversion and error tolerance is disabled."""


def warehouse_sink(
    spark: SparkSession,
    data_dir: str,
    work: Workspace | None = None,
    tolerate_errors: bool = True,
) -> DataFrame:
    """Load each of the three topics into its own table without duplicates, and return the loaded rows."""
    work = Workspace.of_job(spark, "warehouse_sink", work)
    tables = get_folder_tables(work)
    load_warehouse(read_warehouse_topics(data_dir, work), tables, work, tolerate_errors)
    return tables.read().drop(DAY_COLUMN)


def warehouse_dead_letters(
    spark: SparkSession, data_dir: str, work: Workspace | None = None
) -> DataFrame:
    """Write bad records to the dead-letter log with their raw bytes and error context, and return them."""
    work = Workspace.of_job(spark, "warehouse_dead_letters", work)
    dead_letter_log = get_dead_letter_log(work)
    work.fan_out(
        "warehouse_dead_letters",
        to_dead_letters(read_warehouse_topics(data_dir, work)),
        dead_letter_log.append,
    )
    return dead_letter_log.read().select(
        *schemas.TOPIC_RECORD_KEY,
        F.col("headers")["stage"].alias("stage"),
        F.hex("msg_key").alias("key_hex"),
        F.hex("msg_value").alias("value_hex"),
        F.col("headers")["error"].alias("error_message"),
    )


def load_warehouse(
    records_df: DataFrame, sink: Sink, work: Workspace, tolerate_errors: bool = True
) -> None:
    """Route each record to its ``target_table``, or to the dead-letter log (and topic, if brokers are configured).

    If ``tolerate_errors`` is false, the query fails before loading a batch that contains a bad record, and fails
    on the same batch after a restart.
    """
    dead_letter_log = get_dead_letter_log(work)

    def load_batch(batch_df: DataFrame, batch_id: int) -> None:
        dead_letters_df = to_dead_letters(batch_df)
        if not tolerate_errors:
            raise_on_dead_letter(dead_letters_df)
        elif work.brokers:
            work.topic(names.DEAD_LETTER_TOPIC).append(dead_letters_df, batch_id)
        dead_letter_log.append(dead_letters_df, batch_id)
        sink.append(to_warehouse_rows(batch_df), batch_id)

    work.fan_out("warehouse", records_df, load_batch)


def raise_on_dead_letter(dead_letters_df: DataFrame) -> None:
    """Raise ``BadRecordError`` with the error context of the first dead letter, if any."""
    if first_record := dead_letters_df.orderBy(*schemas.TOPIC_RECORD_KEY).first():
        raise BadRecordError(
            ", ".join(
                f"{name}: {value}"
                for name, value in sorted(first_record.headers.items())
            )
        )


def get_folder_tables(work: Workspace) -> DailyTable:
    """Return Parquet tables that emulate the warehouse, one folder each. See ``snowflake_tables`` for Snowflake."""
    return work.daily_table(
        "warehouse",
        WAREHOUSE_ROW_SCHEMA,
        keys=schemas.TOPIC_RECORD_KEY,
        split_by="target_table",
    )


def get_dead_letter_log(work: Workspace) -> DailyTable:
    return work.daily_table(
        "warehouse_dead_letters", MESSAGE_SCHEMA, keys=schemas.TOPIC_RECORD_KEY
    )


def read_warehouse_topics(data_dir: str, work: Workspace) -> DataFrame:
    """Subscribe to the three warehouse topics as a single stream."""
    return work.subscribe(data_dir, "text_messages", *names.WAREHOUSE_TABLES)
