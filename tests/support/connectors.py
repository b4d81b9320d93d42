"""Fake Kafka, MongoDB and Snowflake connectors backed by a local directory.

The directory path is passed as the server address. Each task writes its rows and write options to one file.
"""

import pickle
import uuid
from datetime import datetime
from pathlib import Path

from pyspark.sql.datasource import (
    DataSource,
    DataSourceWriter,
    SimpleDataSourceStreamReader,
    WriterCommitMessage,
)

_KAFKA_SCHEMA = (
    "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp, "
    "timestampType int, headers array<struct<key:string,value:binary>>"
)


def read_written_rows(folder: Path) -> list[tuple[dict, dict]]:
    """Return a ``(write options, row)`` pair for every row written."""
    return [
        entry
        for file in sorted(folder.glob("*.rows"))
        for entry in pickle.loads(file.read_bytes())
    ]


class _Writer(DataSourceWriter):
    def __init__(self, folder: str, options):
        self.folder, self.options = folder, dict(options)

    def write(self, iterator):
        rows = [(self.options, row.asDict(recursive=True)) for row in iterator]
        Path(self.folder, f"{uuid.uuid4().hex}.rows").write_bytes(pickle.dumps(rows))
        return WriterCommitMessage()


class _TopicReader(SimpleDataSourceStreamReader):
    """Stream reader that emits one record per line of the file named after the topic."""

    def __init__(self, options):
        self.topic = options["subscribe"]
        self.start = options["startingOffsets"]
        self.file = Path(options["kafka.bootstrap.servers"], self.topic)

    def initialOffset(self):
        return {
            "offset": (
                len(self.file.read_bytes().splitlines())
                if self.start == "latest"
                else 0
            )
        }

    def read(self, start):
        end = {"offset": len(self.file.read_bytes().splitlines())}
        return self.readBetweenOffsets(start, end), end

    def readBetweenOffsets(self, start, end):
        lines = list(enumerate(self.file.read_bytes().splitlines()))[
            start["offset"] : end["offset"]
        ]
        return iter(
            [
                (None, line, self.topic, 2, offset, datetime(2025, 3, 10), 0, None)
                for offset, line in lines
            ]
        )


class Kafka(DataSource):
    @classmethod
    def name(cls):
        """Return an alternative format name, as Spark reserves "kafka" even when the connector is not installed."""
        return "kafka_stand_in"

    def schema(self):
        return _KAFKA_SCHEMA

    def simpleStreamReader(self, schema):
        return _TopicReader(self.options)

    def writer(self, schema, overwrite):
        return _Writer(self.options["kafka.bootstrap.servers"], self.options)


class MongoDb(DataSource):
    def writer(self, schema, overwrite):
        return _Writer(self.options["connection.uri"], self.options)


class Snowflake(DataSource):
    def writer(self, schema, overwrite):
        return _Writer(self.options["sfURL"], self.options)
