"""Output sinks: idempotent Parquet logs and tables, and connectors to external systems."""

from typing import Protocol

from pyspark.sql import DataFrame


class Sink(Protocol):
    """Output interface for streaming jobs, implemented by logs, daily tables, topics and connectors."""

    def append(self, df: DataFrame, batch_id: int, /) -> None: ...
