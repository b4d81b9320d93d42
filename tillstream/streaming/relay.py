"""Relay text from one topic to another, converting it to upper case by default.

Run it as a service with ``python -m tillstream relay``; see ``RelaySettings`` for its environment variables.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from tillstream import names, schemas
from tillstream.functions.text import decode_utf8_lenient, upper_case
from tillstream.sinks.files import AppendLog
from tillstream.sources.tables import stream_table, read_text_stream
from tillstream.sources.topics import KafkaTopic, Topic, build_source_headers
from tillstream.workspace import Workspace

logger = logging.getLogger(__name__)

# Maps each setting to its environment variable.
ENV_VARS = {
    "brokers": "KAFKA_BOOTSTRAP_SERVERS",
    "source_topic": "KAFKA_SOURCE_TOPIC",
    "sink_topic": "KAFKA_SINK_TOPIC",
    "group": "KAFKA_CONSUMER_GROUP",
    "start": "KAFKA_STARTUP_MODE",
    "save_interval_ms": "CHECKPOINT_INTERVAL_MS",
    "parallelism": "RELAY_PARALLELISM",
    "job_name": "RELAY_JOB_NAME",
}


@dataclass(frozen=True)
class RelaySettings:
    """Configuration for the relay job.

    ``group`` identifies the checkpoint. ``start`` applies only when no checkpoint exists: 'latest' (case-insensitive)
    skips the backlog, and any other value means earliest. Offsets are checkpointed after every micro-batch, which
    is triggered every ``save_interval_ms``, or immediately if that is not positive. A ``parallelism`` of 0 keeps the
    source partitioning and avoids a shuffle.
    """

    brokers: str = ""
    source_topic: str = names.RAW_TEXT_TOPIC
    sink_topic: str = names.RELAYED_TEXT_TOPIC
    group: str = names.RELAY_GROUP
    start: str = "earliest"
    save_interval_ms: int = 60_000
    parallelism: int = 0
    job_name: str = "tillstream relay"

    @classmethod
    def from_environment(cls, environment: Mapping[str, str]) -> RelaySettings:
        """Load settings from ``ENV_VARS``, using defaults for unset or empty variables and invalid integers."""
        settings = cls()
        for name, env_var in ENV_VARS.items():
            default = getattr(settings, name)
            raw_value = environment.get(env_var)
            try:
                settings = replace(
                    settings, **{name: type(default)(raw_value or default)}
                )
            except ValueError:
                logger.warning(
                    "%s=%r is not an integer; using %s instead",
                    env_var,
                    raw_value,
                    default,
                )
        return settings

    @property
    def skips_history(self) -> bool:
        return self.start.lower() == "latest"


def uppercase_relay(
    spark: SparkSession,
    data_dir: str,
    work: Workspace | None = None,
    settings: RelaySettings = RelaySettings(),
) -> DataFrame:
    """Relay every line of the raw text topic in upper case, and return each with its source partition and offset."""
    work = Workspace.of_job(spark, "uppercase_relay", work)
    if work.brokers:
        starting_offsets = "latest" if settings.skips_history else "earliest"
        records = KafkaTopic(
            spark, work.brokers, settings.source_topic, starting_offsets, settings.group
        ).stream()
    else:
        records = stream_table(spark, data_dir, "text_messages")
    return relayed_lines(relay(records, work, settings))


def relay(
    records: DataFrame,
    work: Workspace,
    settings: RelaySettings = RelaySettings(),
    transform: Callable[[Column], Column] = upper_case,
    extra_headers: Mapping[str, str] | None = None,
) -> Topic:
    """Apply ``transform`` to each source topic value, publish the results, and return the sink topic.

    Null values are skipped and invalid UTF-8 is replaced. Relayed messages have no key; their headers contain
    the source partition and offset, plus any ``extra_headers``.
    """
    sink_topic = work.topic(settings.sink_topic, writer=settings.group)
    query_name = f"relay-{settings.group}"
    lines = records.filter(
        (F.col("topic") == settings.source_topic) & F.col("msg_value").isNotNull()
    )
    if settings.parallelism > 0:
        lines = lines.repartition(settings.parallelism, *schemas.RECORD_KEY)
    value = (
        transform(decode_utf8_lenient(F.col("msg_value"))).cast("string").cast("binary")
    )
    messages = lines.select(
        value.alias("msg_value"), build_source_headers(**(extra_headers or {}))
    )

    if settings.skips_history and not work.checkpoint(query_name).exists():
        # A file stream cannot start at the latest offset, so checkpoint past its backlog with a no-op sink. This runs
        # at most once: if it is interrupted, the restart relays some old records rather than skipping new ones.
        work.backlog_only().for_each_batch(
            query_name, messages, lambda batch, batch_id: None
        )
    work.for_each_batch(query_name, messages, sink_topic.append)
    return sink_topic


def relay_lines(
    folder: str,
    func: Callable[[str], object],
    result_type: DataType | str,
    work: Workspace,
) -> AppendLog:
    """Apply ``func`` as a Python UDF to each line of the text files in ``folder``.

    Returns a log with columns ``line`` and ``message``, the UDF result as ``result_type``. Lines are sent to Python
    in Arrow batches. ``relay`` is faster when the logic can be written as a column expression.
    """
    transform_udf = F.udf(lambda line: func(line), result_type, useArrow=True)
    lines = read_text_stream(work.spark, folder)
    return work.write_stream(
        "relayed_lines", lines.select("line", transform_udf("line").alias("message"))
    )


def relayed_lines(sink_topic: Topic, *header_cols: Column) -> DataFrame:
    """Return each relayed ``message`` with its source partition and offset, plus any columns derived from headers."""
    headers = F.col("headers")
    return sink_topic.read().select(
        headers["source_partition"].cast("bigint").alias("partition_no"),
        headers["source_offset"].cast("bigint").alias("offset_no"),
        *header_cols,
        F.col("msg_value").cast("string").alias("message"),
    )
