"""Tests for the rows and options that jobs pass to external systems, using fake connectors."""

import json
from dataclasses import replace

import pytest
from pyspark import cloudpickle

from tests.support import avro, connectors
from tests.support.compare import collect_sorted_rows
from tests.support.inputs import NOON, framed, request, sale, make_schema_version_row
from tillstream import names
from tillstream.cli import main
from tillstream.sinks.connectors import snowflake_tables
from tillstream.sources.topics import KafkaTopic, from_kafka_rows
from tillstream.streaming.dashboard import Dashboard, revenue_alerts_resume
from tillstream.streaming.intake import publish_sales, read_request_stream
from tillstream.streaming.relay import uppercase_relay
from tillstream.streaming.warehouse import (
    get_folder_tables,
    load_warehouse,
    read_warehouse_topics,
)


@pytest.fixture(scope="module", autouse=True)
def stand_ins(spark):
    cloudpickle.register_pickle_by_value(connectors)
    for source in (connectors.Kafka, connectors.MongoDb, connectors.Snowflake):
        spark.dataSource.register(source)


def _run_export(
    command: str, connection_options: dict, inputs, work, tmp_path, *extra_args: str
) -> list[tuple[dict, dict]]:
    connection_file = tmp_path / "connection.json"
    connection_file.write_text(json.dumps(connection_options))
    assert (
        main(
            [
                command,
                str(connection_file),
                "--data",
                inputs.dir,
                "--workspace",
                work.path,
                *extra_args,
            ]
        )
        == 0
    )
    return connectors.read_written_rows(tmp_path)


def test_relay_forwards_messages_between_kafka_topics(
    spark, work, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        "tillstream.sources.topics.KAFKA_CONNECTOR", connectors.Kafka.name()
    )
    (tmp_path / names.RAW_TEXT_TOPIC).write_bytes("straße\n".encode())
    live_workspace = replace(work, brokers=str(tmp_path), interval_ms=100)
    uppercase_relay(spark, "", live_workspace)
    live_workspace.streams[0].processAllAvailable()
    [(options, message)] = connectors.read_written_rows(tmp_path)
    assert (options["topic"], message["key"], message["value"]) == (
        names.RELAYED_TEXT_TOPIC,
        None,
        b"STRASSE",
    )
    assert {"key": "source_partition", "value": b"2"} in message["headers"]


def test_intake_publishes_each_outcome_to_its_own_kafka_topic(
    spark, inputs, work, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        "tillstream.sources.topics.KAFKA_CONNECTOR", connectors.Kafka.name()
    )
    inputs.add("schema_registry", make_schema_version_row(1, 11, avro.SALE_SCHEMAS[11]))
    overflow_request = request(sale(amount=1e39))
    inputs.add("sale_requests", request(sale()), {"body": "{"}, overflow_request)
    kafka_workspace = replace(work, brokers=str(tmp_path))
    publish_sales(
        read_request_stream(spark, inputs.dir),
        work.registry(inputs.dir).latest(),
        kafka_workspace,
    )
    assert {
        options["topic"]: message["value"]
        for options, message in connectors.read_written_rows(tmp_path)
    } == {
        names.SALE_TOPIC: framed(sale())["msg_value"],
        names.MALFORMED_TEXT_TOPIC: b"{",
        names.REJECTED_TEXT_TOPIC: overflow_request["body"].encode(),
    }


def test_dashboard_resumes_from_committed_kafka_offsets(
    spark, inputs, work, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        "tillstream.sources.topics.KAFKA_CONNECTOR", connectors.Kafka.name()
    )
    (tmp_path / names.REVENUE_TOPIC).write_bytes(
        b'{"store_id": "read"}\n{"store_id": "unread"}\n'
    )
    consumer = {"group_id": names.DASHBOARD_GROUP, "topic": names.REVENUE_TOPIC}
    inputs.add("offset_commits", {**consumer, "partition_no": 2, "next_offset": 1})
    live_workspace = replace(work, brokers=str(tmp_path), interval_ms=100)
    revenue_alerts_resume(spark, inputs.dir, live_workspace)
    live_workspace.streams[0].processAllAvailable()
    assert collect_sorted_rows(Dashboard.within(work).alerts.read(), "store_id") == [
        ("unread",)
    ]


def test_warehouse_publishes_dead_letters_to_kafka_topic(
    spark, inputs, work, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        "tillstream.sources.topics.KAFKA_CONNECTOR", connectors.Kafka.name()
    )
    inputs.add("text_messages", {"msg_value": b"fine"}, {"msg_value": b"\xff"})
    load_warehouse(
        read_warehouse_topics(inputs.dir, work),
        get_folder_tables(work),
        replace(work, brokers=str(tmp_path)),
    )
    [(options, dead_letter)] = connectors.read_written_rows(tmp_path)
    assert (options["topic"], dead_letter["value"]) == (
        names.DEAD_LETTER_TOPIC,
        b"\xff",
    )
    assert {"key": "offset", "value": b"1"} in dead_letter["headers"]


def test_subscription_limits_offsets_per_trigger_unless_watermark_needs_whole_backlog(
    spark,
):
    topic = KafkaTopic(spark, "broker:9092", "a,b", start="latest", group="readers")
    expected_options = {
        "subscribe": "a,b",
        "startingOffsets": "latest",
        "groupIdPrefix": "readers",
    }
    assert expected_options.items() <= topic.stream_options().items()
    assert topic.stream_options().keys() - topic.stream_options(
        whole_backlog=True
    ).keys() == {"maxOffsetsPerTrigger"}


def test_duplicate_kafka_header_keeps_last_value(spark):
    row = (b"k", b"v", "t", 1, 2, None, 0, [("a", b"1"), ("b", None), ("a", b"2")])
    records_df = from_kafka_rows(
        spark.createDataFrame([row], connectors.Kafka({}).schema())
    )
    assert collect_sorted_rows(records_df) == [
        ("t", 1, 2, None, b"k", b"v", (("b", None), ("a", "2")))
    ]


def test_mongodb_documents_are_nested_and_keyed_by_partition_and_offset(
    inputs, work, tmp_path
):
    inputs.register_sale_schemas()
    inputs.add(
        "sale_frames", framed(sale(channel="app"), schema_id=138), {"msg_value": b""}
    )
    [(options, document)] = _run_export(
        "to-mongodb", {"uri": str(tmp_path)}, inputs, work, tmp_path
    )
    assert (options["database"], options["collection"]) == ("sales_db", "raw_events")
    assert [document[name] for name in options["idfieldlist"].split(",")] == [0, 0]
    assert (document["channel"], document["timestamp"]) == ("app", str(NOON))
    assert document["items"] == [{"item_id": "item_1", "price": 1.0, "quantity": 1}]


def test_each_topic_is_written_to_its_own_snowflake_table(inputs, work, tmp_path):
    topics = [*names.WAREHOUSE_TABLES, "till_heartbeats"]
    inputs.add(
        "text_messages",
        *({"topic": topic, "msg_value": topic.encode()} for topic in topics)
    )
    rows = _run_export("to-snowflake", {"sfURL": str(tmp_path)}, inputs, work, tmp_path)
    assert {
        row["record_content"]: options["dbtable"] for options, row in rows
    } == names.WAREHOUSE_TABLES


def test_connector_config_sets_snowflake_table_and_flush_thresholds(
    inputs, work, tmp_path
):
    inputs.add("text_messages", *[{"topic": "lines", "msg_value": b"fine"}] * 3)
    config = {"topics": "lines", "buffer.count.records": 2, "buffer.flush.time": 0}
    settings_file = tmp_path / "lines.json"
    settings_file.write_text(json.dumps({"name": "lines", "config": config}))
    rows = _run_export(
        "to-snowflake",
        {"sfURL": str(tmp_path)},
        inputs,
        work,
        tmp_path,
        "--settings",
        str(settings_file),
    )
    flushes = sorted(
        (row["offset_no"], options["dbtable"], row["flushed_by"])
        for options, row in rows
    )
    assert flushes == [
        (0, "LINES", "count"),
        (1, "LINES", "count"),
        (2, "LINES", "time"),
    ]


def test_repr_does_not_expose_credentials():
    # Dummy password used only in this test.
    assert "hunter2" not in repr(snowflake_tables({"sfPassword": "hunter2"}))
