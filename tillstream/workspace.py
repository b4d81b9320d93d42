"""Manage a job's output locations, checkpoints and streaming triggers."""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from tillstream import schemas
from tillstream.folder import Folder
from tillstream.progress import log_progress
from tillstream.session import prepare, get_shared_folder
from tillstream.sinks.daily import DailyTable
from tillstream.sinks.files import AppendLog, VersionedTable
from tillstream.sinks.keyed import KeyedTable, MergeFn
from tillstream.sources.registry import SchemaRegistry
from tillstream.sources.tables import stream_table
from tillstream.sources.topics import FolderTopic, KafkaTopic, Topic

BatchHandler = Callable[[DataFrame, int], None]


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of the block. Partitions lost with an executor are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


@dataclass(frozen=True)
class Workspace:
    """A job's folder on shared storage. A job rerun in the same workspace resumes from its checkpoints.

    Starting a query blocks until its backlog is processed, so downstream stages receive the full backlog and
    treat none of it as late data. If ``interval_ms`` is set, the query then stays *live* at that trigger interval.
    If ``brokers`` is set, topics are backed by Kafka instead of the folder. Each job needs its own workspace;
    workspaces with the same ``registry_path`` share their deployed schemas.
    """

    spark: SparkSession
    path: str
    interval_ms: int | None = None
    brokers: str | None = None
    registry_path: str | None = None
    streams: list[StreamingQuery] = field(
        default_factory=list, repr=False, compare=False
    )

    def __post_init__(self) -> None:
        prepare(self.spark)

    @classmethod
    def fresh(cls, spark: SparkSession, job_name: str) -> Workspace:
        """Create an empty workspace in the cluster's shared folder."""
        return cls(
            spark,
            f"{get_shared_folder(spark).rstrip('/')}/tillstream/{job_name}-{uuid.uuid4().hex}",
        )

    @classmethod
    def of_job(
        cls, spark: SparkSession, job_name: str, workspace: Workspace | None
    ) -> Workspace:
        """Return ``workspace`` or a new one. Reject another job's workspace, whose offsets would skip input."""
        if workspace is None:
            return cls.fresh(spark, job_name)
        owner_folder = (workspace.folder / "job").create()
        if other_jobs := set(owner_folder.names()) - {job_name}:
            raise ValueError(
                f"{workspace.path} is the workspace of {other_jobs.pop()}; give {job_name} one of its own"
            )
        (owner_folder / job_name).create()
        return workspace

    @property
    def folder(self) -> Folder:
        return Folder(self.spark, self.path)

    @property
    def is_live(self) -> bool:
        return self.interval_ms is not None

    def backlog_only(self) -> Workspace:
        """Return a copy of this workspace whose queries stop after processing their backlog."""
        return replace(self, interval_ms=None)

    @contextmanager
    def scratch(self) -> Iterator[Workspace]:
        """Yield a temporary workspace for intermediate tables and delete it on exit."""
        with self.folder.scratch() as folder:
            yield Workspace(self.spark, folder.path)

    def checkpoint(self, name: str) -> Folder:
        return self.folder / "checkpoints" / name

    def log(self, name: str, schema: str | StructType) -> AppendLog:
        return AppendLog(self.folder / name, schema)

    def table(self, name: str, schema: str | StructType) -> VersionedTable:
        return VersionedTable(self.folder / name, schema)

    def save(self, name: str, rows: DataFrame) -> DataFrame:
        """Overwrite a table with ``rows`` and read it back, which durably truncates the lineage."""
        return self.table(name, rows.schema).replace(rows)

    def daily_table(
        self, name: str, schema: str | StructType, **table_options
    ) -> DailyTable:
        return DailyTable(self.folder / name, schema, **table_options)

    def keyed_table(
        self, name: str, schema: str | StructType, keys: list[str], merge_fn: MergeFn
    ) -> KeyedTable:
        return KeyedTable(self.folder / name, schema, keys, merge_fn)

    def registry(self, data_dir: str) -> SchemaRegistry:
        folder = (
            Folder(self.spark, self.registry_path)
            if self.registry_path
            else self.folder / "schema_registry"
        )
        return SchemaRegistry(
            data_dir, VersionedTable(folder, schemas.REGISTRY_VERSION_SCHEMA)
        )

    def topic(self, name: str, writer: str = "") -> Topic:
        """Return the named topic. A folder-backed topic is created if it does not exist."""
        if self.brokers:
            return KafkaTopic(self.spark, self.brokers, name)
        return FolderTopic(self.folder / "topics" / name, name, writer)

    def subscribe(
        self,
        data_dir: str,
        table_name: str,
        *topics: str,
        whole_backlog: bool = False,
        spread: bool = False,
    ) -> DataFrame:
        """Stream ``topics`` from the earliest offset, using Kafka if configured and the recorded table otherwise."""
        if self.brokers:
            return self.topic(",".join(topics)).stream(whole_backlog)
        records_df = stream_table(
            self.spark, data_dir, table_name, whole_backlog, spread
        )
        return (
            records_df.filter(records_df["topic"].isin(*topics))
            if "topic" in records_df.columns
            else records_df
        )

    def write_stream(self, name: str, stream_df: DataFrame) -> AppendLog:
        """Append a stream to the log ``name`` through Spark's exactly-once file sink."""
        log = self.log(name, stream_df.schema)
        self._start(
            name,
            stream_df.writeStream.format("parquet").option("path", log.folder.path),
        )
        return log

    def for_each_batch(
        self, name: str, stream_df: DataFrame, handler: BatchHandler
    ) -> StreamingQuery:
        """Call ``handler`` on each micro-batch. An interrupted batch is replayed on restart with the same ID."""
        return self._start(name, stream_df.writeStream.foreachBatch(handler))

    def fan_out(
        self, name: str, stream_df: DataFrame, handler: BatchHandler
    ) -> StreamingQuery:
        """Run ``for_each_batch`` with each batch cached, so a handler with multiple sinks computes it only once."""

        def handle_cached_batch(batch_df: DataFrame, batch_id: int) -> None:
            with cached(batch_df):
                handler(batch_df, batch_id)

        return self.for_each_batch(name, stream_df, handle_cached_batch)

    def start_live(
        self, name: str, writer: DataStreamWriter, interval_ms: int
    ) -> StreamingQuery:
        """Start a query without waiting for its backlog. A non-positive interval runs batches as fast as possible."""
        triggered_writer = self._checkpointed(name, writer).trigger(
            processingTime=f"{max(interval_ms, 0)} milliseconds"
        )
        self.streams.append(triggered_writer.start())
        return self.streams[-1]

    def await_streams(self) -> None:
        """Log the progress of live queries until one terminates, and raise its exception if it failed."""
        last_logged_batch_ids = [-1] * len(self.streams)
        while self.streams and all(query.isActive for query in self.streams):
            time.sleep(1)
            last_logged_batch_ids = list(
                map(log_progress, self.streams, last_logged_batch_ids)
            )
        for query in self.streams:
            if error := query.exception():
                raise error

    def stop_streams(self) -> None:
        while self.streams:
            self.streams.pop().stop()

    def _start(self, name: str, writer: DataStreamWriter) -> StreamingQuery:
        backlog_query = (
            self._checkpointed(name, writer).trigger(availableNow=True).start()
        )
        try:
            backlog_query.awaitTermination()
        finally:
            backlog_query.stop()
        log_progress(backlog_query)
        return (
            self.start_live(name, writer, self.interval_ms)
            if self.is_live
            else backlog_query
        )

    def _checkpointed(self, name: str, writer: DataStreamWriter) -> DataStreamWriter:
        named_writer = writer.queryName(f"{name} in {self.path}").outputMode("append")
        return named_writer.option("checkpointLocation", self.checkpoint(name).path)
