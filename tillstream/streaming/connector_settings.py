"""Warehouse connector settings, read from a Kafka Connect configuration file."""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass
from pathlib import Path

from pyspark.sql import functions as F

from tillstream import names
from tillstream.workspace import Workspace

DEFAULT_SETTINGS_FILE = str(Path(__file__).with_name("warehouse_connector.json"))


@dataclass(frozen=True)
class ConnectorSettings:
    """Settings for one connector. ``tables`` maps each subscribed topic to its target table."""

    name: str
    tables: dict[str, str]
    flush_records: int
    flush_seconds: float
    tolerate_errors: bool
    dead_letter_topic: str

    @classmethod
    def from_file(cls, path: str | Path) -> ConnectorSettings:
        """Load settings from JSON, ignoring unknown keys. An unmapped topic uses its uppercased name as the table."""
        content = json.loads(Path(path).read_text(encoding="utf-8"))
        config = {
            key: str(value).replace(" ", "") for key, value in content["config"].items()
        }
        topic_to_table = dict(
            pair.split(":")
            for pair in config.get("snowflake.topic2table.map", "").split(",")
            if pair
        )
        settings = cls(
            name=content["name"],
            tables={
                topic: topic_to_table.get(topic, topic.upper())
                for topic in config["topics"].split(",")
            },
            flush_records=int(config.get("buffer.count.records", 100)),
            flush_seconds=float(config.get("buffer.flush.time", 10)),
            tolerate_errors=config.get("errors.tolerance", "none").lower() == "all",
            dead_letter_topic=config.get(
                "errors.deadletterqueue.topic.name", names.DEAD_LETTER_TOPIC
            ),
        )
        if settings.flush_records < 1:
            raise ValueError(f"buffer.count.records in {path} must be at least 1")
        return settings

    @property
    def group(self) -> str:
        """The consumer group under which offsets are committed."""
        return f"connect-{self.name}"

    def deployed_in(self, work: Workspace) -> ConnectorSettings:
        """Return the workspace's stored settings for this connector name, saving these first if there are none."""
        settings_table = work.table(
            f"connectors/{self.name}/settings", "settings string"
        )
        if not settings_table.version():
            settings_json = F.lit(json.dumps(asdict(self))).alias("settings")
            settings_table.replace(
                work.spark.range(1, numPartitions=1).select(settings_json)
            )
        return ConnectorSettings(**json.loads(settings_table.read().first().settings))
