"""Topics backed by Kafka or a folder. Both return ``schemas.TOPIC_RECORD_SCHEMA`` rows, so jobs work on either."""

import zlib
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream import schemas
from tillstream.folder import Folder
from tillstream.sinks.files import AppendLog

KAFKA_CONNECTOR = "kafka"
HEADERS_TYPE = "map<string,string>"
MESSAGE_SCHEMA = f"{schemas.TOPIC_RECORD_SCHEMA}, headers {HEADERS_TYPE}"

# monotonically_increasing_id() stores a row's index within its Spark partition in this many low bits.
_ROW_INDEX_BITS = 33
# A topic partition number stores the task index in this many low bits, and the writer id in the higher bits.
_TASK_BITS = 24


class FolderTopic:
    """A topic stored as Parquet files, for running without brokers. Every batch is published exactly once.

    Batch ids are scoped to a query, so queries that publish to the same topic need different ``writer`` names.
    """

    def __init__(self, folder: Folder, name: str, writer: str = ""):
        self.name = name
        self.log = AppendLog(folder, MESSAGE_SCHEMA)
        self._writer_no = zlib.crc32(writer.encode())
        self._own_log = (
            AppendLog(folder / f"writer-{self._writer_no}", MESSAGE_SCHEMA)
            if writer
            else self.log
        )

    def append(self, messages_df: DataFrame, batch_id: int) -> None:
        """Publish ``msg_value``, with ``msg_key`` and ``headers`` if present.

        Each task writes its own partition, so nothing is shuffled. Offsets increase from batch to batch but
        are not consecutive.
        """
        row_index = F.monotonically_increasing_id() % (1 << _ROW_INDEX_BITS)
        position_columns = {
            "topic": F.lit(self.name),
            "partition_no": F.spark_partition_id().cast("bigint")
            + (self._writer_no << _TASK_BITS),
            "offset_no": row_index + (batch_id << _ROW_INDEX_BITS),
            "appended_at": F.current_timestamp(),
        }
        self._own_log.append(
            _with_key_and_headers(messages_df).withColumns(position_columns), batch_id
        )

    def read(self) -> DataFrame:
        return self.log.read()

    def stream(self, whole_backlog: bool = False) -> DataFrame:
        return self.log.stream(whole_backlog)


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic, or a comma-separated list of topics. Requires the ``spark-sql-kafka-0-10`` package.

    Delivery is at-least-once: a batch that is replayed after a restart is sent again.
    """

    spark: SparkSession
    brokers: str
    name: str
    start: str = "earliest"
    group: str | None = None
    max_batch_records: int = 100_000_000

    def append(self, messages_df: DataFrame, batch_id: int) -> None:
        options = {"kafka.bootstrap.servers": self.brokers, "topic": self.name}
        to_kafka_rows(messages_df).write.format(KAFKA_CONNECTOR).options(
            **options
        ).mode("append").save()

    def read(self) -> DataFrame:
        return from_kafka_rows(
            self.spark.read.format(KAFKA_CONNECTOR)
            .options(**self._subscription())
            .load()
        )

    def stream(self, whole_backlog: bool = False) -> DataFrame:
        reader = self.spark.readStream.format(KAFKA_CONNECTOR).options(
            **self.stream_options(whole_backlog)
        )
        return from_kafka_rows(reader.load())

    def stream_options(self, whole_backlog: bool = False) -> dict[str, str]:
        options = {**self._subscription(), "startingOffsets": self.start}
        if not whole_backlog:
            options["maxOffsetsPerTrigger"] = str(self.max_batch_records)
        if self.group:
            options["groupIdPrefix"] = self.group
        return options

    def _subscription(self) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.brokers,
            "subscribe": self.name,
            "includeHeaders": "true",
            # Split a skewed partition's offset range across several tasks.
            "minPartitions": str(self.spark.sparkContext.defaultParallelism),
        }


Topic = FolderTopic | KafkaTopic


def build_source_headers(**extra_headers: str) -> Column:
    """Build a message's ``headers`` from its source record's partition and offset, plus any ``extra_headers``."""
    headers = {
        "source_partition": F.col("partition_no"),
        "source_offset": F.col("offset_no"),
        **extra_headers,
    }
    values = F.array(*(F.lit(value).cast("string") for value in headers.values()))
    return F.map_from_arrays(F.lit(list(headers)), values).alias("headers")


def from_kafka_rows(df: DataFrame) -> DataFrame:
    """Rename the Kafka source's columns. For duplicate header keys, keep the last value."""
    headers = F.col("headers")

    def is_last_occurrence(header, index):
        return ~F.array_contains(
            F.slice(headers["key"], index + 2, F.size(headers)), header["key"]
        )

    headers_map = F.map_from_entries(F.filter(headers, is_last_occurrence)).cast(
        HEADERS_TYPE
    )
    return df.select(
        "topic",
        F.col("partition").cast("bigint").alias("partition_no"),
        F.col("offset").alias("offset_no"),
        F.col("timestamp").alias("appended_at"),
        F.col("key").alias("msg_key"),
        F.col("value").alias("msg_value"),
        headers_map.alias("headers"),
    )


def to_kafka_rows(messages_df: DataFrame) -> DataFrame:
    """Convert messages to the columns that the Kafka sink expects."""
    return _with_key_and_headers(messages_df).select(
        F.col("msg_key").alias("key"),
        F.col("msg_value").alias("value"),
        F.map_entries(F.col("headers").cast("map<string,binary>")).alias("headers"),
    )


def _with_key_and_headers(messages_df: DataFrame) -> DataFrame:
    optional_types = {"msg_key": "binary", "headers": HEADERS_TYPE}
    missing = {
        name: F.lit(None).cast(dtype)
        for name, dtype in optional_types.items()
        if name not in messages_df.columns
    }
    return messages_df.withColumns(missing)
