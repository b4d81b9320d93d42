"""Test the relay's settings, starting offsets and user-defined functions."""

import pytest
from pyspark.sql import functions as F

from tests.support.compare import collect_sorted_rows
from tests.support.inputs import load
from tillstream import Workspace, names
from tillstream.sources.tables import stream_table
from tillstream.streaming.relay import (
    RelaySettings,
    relay,
    relay_lines,
    uppercase_relay,
)


def test_settings_load_from_environment_and_log_fallback_to_default(caplog):
    environment = {
        "KAFKA_SINK_TOPIC": "loud",
        "RELAY_PARALLELISM": "3",
        "KAFKA_CONSUMER_GROUP": "",
    }
    settings = RelaySettings.from_environment(
        {**environment, "CHECKPOINT_INTERVAL_MS": "a minute"}
    )
    assert settings == RelaySettings(
        sink_topic="loud", parallelism=3, start="earliest", save_interval_ms=60_000
    )
    assert "CHECKPOINT_INTERVAL_MS" in caplog.text and "60000" in caplog.text


@pytest.mark.parametrize(
    "start, relayed",
    [("LaTeSt", ["NEW"]), ("earliest", ["NEW", "OLD"]), ("end", ["NEW", "OLD"])],
)
def test_starting_offset_applies_only_before_first_checkpoint(
    spark, inputs, work, start, relayed
):
    for line in (b"old", b"new"):
        inputs.add("text_messages", {"msg_value": line})
        lines_df = uppercase_relay(spark, inputs.dir, work, RelaySettings(start=start))
    assert collect_sorted_rows(lines_df, "message") == [(line,) for line in relayed]


def test_crash_right_after_skipping_backlog_causes_no_data_loss(spark, inputs, work):
    def skip_backlog_then_crash(
        *args, original_for_each_batch=Workspace.for_each_batch
    ):
        original_for_each_batch(*args)
        raise OSError("made-up crash")

    inputs.add("text_messages", {"msg_value": b"old"})
    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        OSError, match="made-up crash"
    ):
        patch.setattr(Workspace, "for_each_batch", skip_backlog_then_crash)
        uppercase_relay(spark, inputs.dir, work, RelaySettings(start="latest"))
    inputs.add("text_messages", {"msg_value": b"new"})
    assert collect_sorted_rows(
        uppercase_relay(spark, inputs.dir, work, RelaySettings(start="latest")),
        "message",
    ) == [("NEW",)]


def test_relay_preserves_line_order_within_large_file(spark, recorded, work):
    data_dir = str(recorded / "sf0.1")
    uppercase_relay(spark, data_dir, work)
    source_offset = (
        F.col("headers")["source_offset"].cast("bigint").alias("source_offset")
    )
    relayed = collect_sorted_rows(
        work.topic(names.RELAYED_TEXT_TOPIC)
        .read()
        .select("partition_no", "offset_no", source_offset)
    )
    source_rows = (
        row
        for row in load(data_dir, "text_messages")
        if row["topic"] == names.RAW_TEXT_TOPIC
    )
    assert [row[2] for row in relayed] == [
        row["offset_no"] for row in source_rows if row["msg_value"] is not None
    ]


def test_relay_supports_custom_topics_and_transforms_and_drops_keys(
    spark, inputs, work
):
    inputs.add(
        "text_messages",
        {"topic": "in", "msg_key": b"k", "msg_value": b"abc"},
        {"msg_value": b"elsewhere"},
    )
    settings = RelaySettings(source_topic="in", sink_topic="out", parallelism=2)
    output = relay(
        stream_table(spark, inputs.dir, "text_messages"),
        work,
        settings,
        transform=F.reverse,
    )
    assert collect_sorted_rows(output.read(), "topic", "msg_key", "msg_value") == [
        ("out", None, b"cba")
    ]


def test_consumer_groups_track_offsets_independently(spark, inputs, work):
    inputs.add("text_messages", {"msg_value": "straße".encode()})
    for group in ("first", "second", "first"):
        uppercase_relay(spark, inputs.dir, work, RelaySettings(group=group))
    assert (
        collect_sorted_rows(work.topic(names.RELAYED_TEXT_TOPIC).read(), "msg_value")
        == [(b"STRASSE",)] * 2
    )


def test_udf_returns_declared_type_and_processes_each_line_once(work, tmp_path):
    input_dir = tmp_path / "typed"
    input_dir.mkdir()
    for name, text in {
        "first.txt": "tea milk\n \n",
        "second.txt": "tea milk\n",
    }.items():
        (input_dir / name).write_text(text)
        log = relay_lines(str(input_dir), str.split, "array<string>", work)
    assert collect_sorted_rows(log.read()) == [
        (" ", ()),
        ("tea milk", ("tea", "milk")),
        ("tea milk", ("tea", "milk")),
    ]
