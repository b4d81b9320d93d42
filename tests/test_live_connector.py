"""Test the warehouse connector's flushes, offset commits and settings. The invalid bytes are synthetic."""

import json
import time
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace

import pytest
from pyspark import inheritable_thread_target
from pyspark.errors import StreamingQueryException

from tests.support.compare import collect_sorted_rows
from tests.support.crashes import crash_after_writes
from tillstream import names
from tillstream.streaming.connector import (
    WarehouseConnector,
    get_flushed_tables,
    warehouse_connector_run,
)
from tillstream.streaming.connector_settings import ConnectorSettings

GOOD = {"msg_value": b"fine"}
BAD = {"msg_value": b"caf\xe9"}


def _write_settings_file(
    directory, records: int = 3, seconds: float = 1, tolerance: str = "all"
) -> str:
    config = {
        "topics": names.RAW_TEXT_TOPIC,
        "snowflake.topic2table.map": f"{names.RAW_TEXT_TOPIC}:LINES",
        "buffer.count.records": records,
        "buffer.flush.time": seconds,
        "errors.tolerance": tolerance,
        "errors.deadletterqueue.topic.name": "letters",
    }
    (directory / "settings.json").write_text(
        json.dumps({"name": "lines", "config": config})
    )
    return str(directory / "settings.json")


@pytest.mark.parametrize("writes", [3, 4, 6, 7])
def test_crash_between_writes_causes_no_data_loss_or_duplicates(
    spark, inputs, work, tmp_path, writes
):
    inputs.add("text_messages", GOOD, BAD, GOOD, GOOD, GOOD, {**GOOD, "offset_no": 0})
    with crash_after_writes(1 + writes):
        warehouse_connector_run(spark, inputs.dir, work, _write_settings_file(tmp_path))
    # The connector already exists, so the new settings are ignored.
    loaded_df = warehouse_connector_run(
        spark, inputs.dir, work, _write_settings_file(tmp_path, records=2)
    )
    assert collect_sorted_rows(
        loaded_df, "offset_no", "destination", "flush_no", "flushed_by"
    ) == [
        (0, "LINES", 1, "count"),
        (1, "letters", None, None),
        (2, "LINES", 1, "count"),
        (3, "LINES", 1, "count"),
        (4, "LINES", 2, "time"),
    ]
    assert collect_sorted_rows(work.topic("letters").read(), "msg_value") == [
        (BAD["msg_value"],)
    ]


def test_committed_offset_does_not_advance_until_buffer_fills(
    spark, inputs, work, tmp_path
):
    live_workspace = replace(work, interval_ms=100)
    settings = ConnectorSettings.from_file(_write_settings_file(tmp_path, seconds=600))
    connector = WarehouseConnector(settings, get_flushed_tables(work), live_workspace)

    def wait_for_committed_offset(batch_id: int) -> int:
        while not connector.commits.has_batch(batch_id) and not future.done():
            time.sleep(0.1)
        return connector.commits.read_batch(batch_id).first().next_offset

    inputs.add("text_messages", GOOD, GOOD, BAD)
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            inheritable_thread_target(spark)(connector.run), inputs.dir
        )
        try:
            assert (
                wait_for_committed_offset(0) == 0
                and get_flushed_tables(work).read().isEmpty()
            )
            inputs.add("text_messages", GOOD, GOOD, {**GOOD, "offset_no": 1})
            assert wait_for_committed_offset(1) == 4
            live_workspace.streams[0].processAllAvailable()
        finally:
            live_workspace.stop_streams()
    assert collect_sorted_rows(
        get_flushed_tables(work).read(), "offset_no", "flush_no"
    ) == [(0, 1), (1, 1), (3, 1)]


def test_connector_without_error_tolerance_fails_on_invalid_record(
    spark, inputs, work, tmp_path
):
    inputs.add("text_messages", GOOD, BAD)
    with pytest.raises(StreamingQueryException, match="not valid UTF-8, offset: 1"):
        warehouse_connector_run(
            spark, inputs.dir, work, _write_settings_file(tmp_path, tolerance="none")
        )
