"""The streaming warehouse connector: buffer each partition's records, and flush them by count or on a timeout.

Buffers are stored in a table that is rewritten with each batch and holds less than one flush per partition. A backlog
is never buffered: all its full flushes are numbered and loaded at once. If a buffer times out and no new record
arrives, a tick row triggers a micro-batch.
"""

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream import schemas
from tillstream.functions.columns import floor_div
from tillstream.operators.commits import to_commits
from tillstream.operators.joins import join_narrow_lookup
from tillstream.operators.ordered import by_offset, with_preceding_count
from tillstream.operators.warehouse import (
    WAREHOUSE_ROW_SCHEMA,
    to_dead_letters,
    to_warehouse_rows,
)
from tillstream.sinks import Sink
from tillstream.sinks.daily import DailyTable
from tillstream.streaming.connector_settings import (
    DEFAULT_SETTINGS_FILE,
    ConnectorSettings,
)
from tillstream.streaming.warehouse import raise_on_dead_letter
from tillstream.workspace import Workspace

FLUSHED_ROW_SCHEMA = f"{WAREHOUSE_ROW_SCHEMA}, flush_no bigint, flushed_by string"

_PARTITION_KEY = ["topic", "partition_no"]
_POSITION_SCHEMA = f"topic string, {schemas.LOG_POSITION_SCHEMA}"
_POLL_MS = 100

# A partition's state after a batch, including the number of records that batch flushed and the prior flush count.
_PROGRESS_SCHEMA = (
    "topic string, partition_no bigint, end_offset bigint, flushes bigint, waiting_since double, "
    "flushed_records bigint, earlier_flushes bigint"
)


def warehouse_connector_run(
    spark: SparkSession,
    data_dir: str,
    work: Workspace | None = None,
    settings_file: str = DEFAULT_SETTINGS_FILE,
) -> DataFrame:
    """Run the warehouse connector from its settings file, and return each record's destination and flush."""
    work = Workspace.of_job(spark, "warehouse_connector_run", work)
    settings = ConnectorSettings.from_file(settings_file).deployed_in(work)
    tables = get_flushed_tables(work)
    WarehouseConnector(settings, tables, work).run(data_dir)
    loaded_df = tables.read().select(
        *schemas.TOPIC_RECORD_KEY,
        F.col("target_table").alias("destination"),
        F.octet_length("record_content").cast("bigint").alias("value_bytes"),
        "flush_no",
        "flushed_by",
    )
    headers = F.col("headers")
    published_df = work.topic(settings.dead_letter_topic).read()
    dead_letters_df = published_df.select(
        headers["topic"].alias("topic"),
        headers["partition"].cast("bigint").alias("partition_no"),
        headers["offset"].cast("bigint").alias("offset_no"),
        F.col("topic").alias("destination"),
        F.length("msg_value").cast("bigint").alias("value_bytes"),
    )
    return loaded_df.unionByName(dead_letters_df, allowMissingColumns=True)


def get_flushed_tables(work: Workspace) -> DailyTable:
    """Return the Parquet tables that simulate the warehouse, one folder per target table."""
    return work.daily_table(
        "warehouse",
        FLUSHED_ROW_SCHEMA,
        keys=schemas.TOPIC_RECORD_KEY,
        split_by="target_table",
    )


class WarehouseConnector:
    """Loads topics into ``tables``. ``commits`` holds its offsets, which never advance past a buffered record."""

    def __init__(self, settings: ConnectorSettings, tables: Sink, work: Workspace):
        self.settings = settings
        self.tables = tables
        self.work = work
        state_dir = f"connectors/{settings.name}"
        self.commits = work.log(
            f"{state_dir}/offset_commits", schemas.OFFSET_COMMIT_SCHEMA
        )
        self._letters = work.topic(settings.dead_letter_topic, writer=settings.name)
        self._buffers = work.log(f"{state_dir}/buffers", WAREHOUSE_ROW_SCHEMA)
        self._progress = work.log(f"{state_dir}/progress", _PROGRESS_SCHEMA)
        self._ticks = work.log(f"{state_dir}/ticks", "tick bigint")
        self._seen = work.daily_table(
            f"{state_dir}/seen", _POSITION_SCHEMA, keys=schemas.TOPIC_RECORD_KEY
        )

    def run(self, data_dir: str) -> None:
        """Run until every buffer is flushed or, in a live workspace, until the query is stopped."""
        records_df = self.work.subscribe(
            data_dir, "text_messages", *self.settings.tables, whole_backlog=True
        )
        input_df = records_df.unionByName(
            self._ticks.stream(whole_backlog=True), allowMissingColumns=True
        )
        writer = input_df.writeStream.foreachBatch(self._take)
        query = self.work.start_live(
            self.settings.group, writer, self.work.interval_ms or _POLL_MS
        )
        try:
            while query.isActive:
                query.processAllAvailable()
                progress_df = self._progress.read_batch(
                    self._progress.next_batch_id() - 1
                )
                deadline = progress_df.agg(
                    F.min("waiting_since") + self.settings.flush_seconds
                ).first()[0]
                if deadline is None and not self.work.is_live:
                    return
                # A record that arrives during this wait cannot time out before the wait ends.
                wait_seconds = (
                    self.settings.flush_seconds
                    if deadline is None
                    else deadline - time.time()
                )
                if (
                    not query.awaitTermination(max(wait_seconds, _POLL_MS / 1000))
                    and deadline is not None
                ):
                    tick_df = self.work.spark.range(1, numPartitions=1).toDF("tick")
                    self._ticks.append(tick_df, self._ticks.next_batch_id())
        finally:
            query.stop()

    def _take(self, batch_df: DataFrame, batch_id: int) -> None:
        with self.work.scratch() as scratch:
            records_df = scratch.save(
                "records", self._seen.unseen(batch_df.filter(F.col("tick").isNull()))
            )
            if not self.commits.has_batch(batch_id):
                self._deliver(records_df, batch_id)
            # Mark records as seen last, so that a replayed batch treats them as new until they are delivered.
            self._seen.insert(records_df)

    def _deliver(self, records_df: DataFrame, batch_id: int) -> None:
        if self.settings.tolerate_errors:
            self._letters.append(to_dead_letters(records_df), batch_id)
        else:
            raise_on_dead_letter(to_dead_letters(records_df))
        pending_df = self._buffers.read_batch(batch_id - 1).unionByName(
            to_warehouse_rows(records_df, self.settings.tables)
        )
        self._progress.append(
            self._advance(
                self._progress.read_batch(batch_id - 1), records_df, pending_df
            ),
            batch_id,
        )
        progress_df = self._progress.read_batch(batch_id)
        flush_size = self.settings.flush_records

        indexed_df = with_preceding_count(
            pending_df, "place", by_offset(*_PARTITION_KEY)
        )
        indexed_df = join_narrow_lookup(
            indexed_df, progress_df, _PARTITION_KEY, F.col("offset_no")
        )
        should_flush = F.col("place") < F.col("flushed_records")
        batch_flush_no = floor_div(F.col("place"), flush_size) + 1
        metadata = {
            "flush_no": F.col("earlier_flushes") + batch_flush_no,
            "flushed_by": F.when(
                batch_flush_no * flush_size <= F.col("flushed_records"), "count"
            ).otherwise("time"),
        }
        self.tables.append(
            indexed_df.filter(should_flush)
            .withColumns(metadata)
            .select(*pending_df.columns, *metadata),
            batch_id,
        )
        self._buffers.append(indexed_df.filter(~should_flush), batch_id)

        buffer_start_df = (
            self._buffers.read_batch(batch_id)
            .groupBy(*_PARTITION_KEY)
            .agg(F.min("offset_no").alias("held_from"))
        )
        next_offset = F.coalesce("held_from", "end_offset")
        offsets_df = progress_df.join(
            buffer_start_df, _PARTITION_KEY, "left"
        ).withColumn("next_offset", next_offset)
        self.commits.append(to_commits(offsets_df, self.settings.group), batch_id)

    def _advance(
        self,
        previous_progress_df: DataFrame,
        records_df: DataFrame,
        pending_df: DataFrame,
    ) -> DataFrame:
        """Compute how many pending records to flush for each partition. A full flush resets the partition's timer."""
        now = time.time()
        flush_size = self.settings.flush_records
        count = F.col("count")
        end_offsets_df = records_df.select(
            *_PARTITION_KEY, (F.col("offset_no") + 1).alias("end_offset")
        )
        combined_df = previous_progress_df.unionByName(
            end_offsets_df, allowMissingColumns=True
        )
        combined_df = combined_df.unionByName(
            pending_df.select(*schemas.TOPIC_RECORD_KEY), allowMissingColumns=True
        )
        timer_start = F.coalesce(
            F.when(count < flush_size, F.col("waiting_since")), F.lit(now)
        )
        flushed_records = F.when(
            timer_start + self.settings.flush_seconds <= now, count
        ).otherwise(count - count % flush_size)
        partitions_df = combined_df.groupBy(*_PARTITION_KEY).agg(
            F.max("end_offset").alias("end_offset"),
            F.zeroifnull(F.max("flushes")).alias("earlier_flushes"),
            F.max("waiting_since").alias("waiting_since"),
            F.count("offset_no").alias("count"),
        )
        flushes = F.col("earlier_flushes") + floor_div(
            flushed_records + (flush_size - 1), flush_size
        )
        return partitions_df.withColumns(
            {
                "flushed_records": flushed_records,
                "flushes": flushes,
                "waiting_since": F.when(flushed_records < count, timer_start),
            }
        )
