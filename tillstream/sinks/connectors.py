"""Sinks for external systems. The corresponding Spark connectors must be on the classpath."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream import names
from tillstream.sinks import Sink


@dataclass(frozen=True)
class ConnectorSink:
    """Appends through a Spark data source. The options may contain credentials and are kept out of logs."""

    connector: str
    options: Mapping[str, str] = field(repr=False)

    def append(self, df: DataFrame, batch_id: int) -> None:
        df.write.format(self.connector).options(**self.options).mode("append").save()


@dataclass(frozen=True)
class RoutingSink:
    """Routes each row to a sink based on the value of ``column``."""

    column: str
    sinks: Mapping[str, Sink]

    def append(self, df: DataFrame, batch_id: int) -> None:
        for name, sink in self.sinks.items():
            sink.append(
                df.filter(F.col(self.column) == name).drop(self.column), batch_id
            )


def mongodb_collection(
    uri: str,
    database: str = names.DOCUMENT_DATABASE,
    collection: str = names.DOCUMENT_COLLECTION,
) -> ConnectorSink:
    """Create a MongoDB sink that upserts on partition and offset, so that replaying a batch is idempotent."""
    location = {"connection.uri": uri, "database": database, "collection": collection}
    return ConnectorSink(
        "mongodb",
        {
            **location,
            "idFieldList": "partition_no,offset_no",
            "operationType": "replace",
        },
    )


def snowflake_tables(
    connection: Mapping[str, str], tables: Mapping[str, str] = names.WAREHOUSE_TABLES
) -> RoutingSink:
    """Create a sink for the topics' Snowflake ``tables`` from connector options such as ``sfURL`` and ``sfDatabase``.

    Delivery is at-least-once; duplicates can be identified by topic, partition and offset.
    """
    sinks = {
        table: ConnectorSink("snowflake", {**connection, "dbtable": table})
        for table in tables.values()
    }
    return RoutingSink("target_table", sinks)
