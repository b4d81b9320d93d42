"""The pipeline's Parquet inputs: ``<data_dir>/<table>.parquet`` is one file or a folder of files."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from tillstream import names, schemas
from tillstream.folder import Folder
from tillstream.session import prepare, tune_shuffle_partitions

TABLE_SCHEMAS = {
    "sale_requests": schemas.REQUEST_SCHEMA,
    "sale_frames": f"{schemas.LOG_POSITION_SCHEMA}, msg_value binary",
    "purchase_events": schemas.SALE_RECORD_SCHEMA,
    "text_messages": schemas.TOPIC_RECORD_SCHEMA,
    "revenue_messages": f"{schemas.LOG_POSITION_SCHEMA}, msg_value binary",
    "offset_commits": schemas.OFFSET_COMMIT_SCHEMA,
    "schema_registry": schemas.REGISTRY_VERSION_SCHEMA,
    "schema_deployments": schemas.DEPLOYMENT_SCHEMA,
    "schema_proposals": schemas.DEPLOYMENT_SCHEMA,
}

# Input bytes per core in one micro-batch: large enough to keep the cluster busy, small enough to cache.
BATCH_BYTES_PER_CORE = 256 << 20

# Minimum on-disk bytes that justify a separate parsing task.
_PARSE_TASK_BYTES = 256 << 10


def get_table_folder(spark: SparkSession, data_dir: str, table: str) -> Folder:
    return Folder(spark, data_dir) / f"{table}.parquet"


def read_table(
    spark: SparkSession, data_dir: str, table: str, spread: bool = False
) -> DataFrame:
    """Read the table as a batch. Jobs that parse every row set ``spread`` to repartition a file with few row groups."""
    folder = get_table_folder(prepare(spark), data_dir, table)
    tune_shuffle_partitions(folder)
    df = spark.read.schema(TABLE_SCHEMAS[table]).parquet(
        folder.path, recursiveFileLookup=True
    )
    return _repartition_if_needed(df, folder) if spread else df


def stream_table(
    spark: SparkSession,
    data_dir: str,
    table: str,
    whole_backlog: bool = False,
    spread: bool = False,
) -> DataFrame:
    """Stream the table's existing files, and then every file that is added to it."""
    folder = get_table_folder(prepare(spark), data_dir, table)
    if whole_backlog:
        tune_shuffle_partitions(folder)
    # The file stream source rejects a single-file path, but accepts a glob that matches only that path.
    df = read_parquet_stream(
        spark, f"{folder.path[:-1]}[t]", TABLE_SCHEMAS[table], whole_backlog
    )
    return _repartition_if_needed(df, folder) if spread else df


def read_parquet_stream(
    spark: SparkSession,
    path: str,
    schema: str | StructType,
    whole_backlog: bool = False,
) -> DataFrame:
    """Stream Parquet files in micro-batches of bounded size.

    Jobs with a watermark set ``whole_backlog`` to read the backlog in one batch instead: files are not ordered by
    event time, so splitting a backlog into several batches would make on-time rows appear late.
    """
    return _create_stream_reader(spark, whole_backlog).schema(schema).parquet(path)


def read_text_stream(spark: SparkSession, path: str) -> DataFrame:
    """Stream a folder of UTF-8 text files, one ``line`` per row."""
    return _create_stream_reader(spark, whole_backlog=False).text(path).toDF("line")


def read_topic_records(
    spark: SparkSession, data_dir: str, distinct: bool = True, **metrics: Column
) -> DataFrame:
    """Read the records of all topics, returning ``topic``, the log position and the named ``metrics``.

    Only the text topics contain redeliveries. ``distinct`` deduplicates them after the metrics are computed, so
    that message values are not shuffled.
    """

    def read_records(table: str, topic: Column) -> DataFrame:
        columns = {"topic": topic, **metrics}
        return (
            read_table(spark, data_dir, table)
            .withColumns(columns)
            .select(*schemas.ARRIVAL_ORDER, *columns)
        )

    text_df = read_records("text_messages", F.col("topic"))
    frames_df = read_records("sale_frames", F.lit(names.SALE_TOPIC))
    revenue_df = read_records("revenue_messages", F.lit(names.REVENUE_TOPIC))
    return (
        (text_df.distinct() if distinct else text_df)
        .unionByName(frames_df)
        .unionByName(revenue_df)
    )


def _create_stream_reader(spark: SparkSession, whole_backlog: bool) -> DataStreamReader:
    reader = spark.readStream.option("recursiveFileLookup", True)
    if whole_backlog:
        return reader
    return reader.option(
        "maxBytesPerTrigger",
        BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism,
    )


def _repartition_if_needed(df: DataFrame, source: Folder) -> DataFrame:
    """Repartition a file that has far fewer row groups than there are cores: each row group is read by one task."""
    if not source.is_file():
        return df
    num_partitions = min(
        source.spark.sparkContext.defaultParallelism, source.size() // _PARSE_TASK_BYTES
    )
    return (
        df.repartition(num_partitions)
        if num_partitions > 2 * source.row_groups()
        else df
    )
