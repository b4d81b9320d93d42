"""Test when event-time windows close and how late sales are handled."""

import json
import math
import time
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from tests.support import odd_tables
from tests.support.compare import assert_same_rows, collect_sorted_rows
from tests.support.crashes import crash_after_writes
from tests.support.inputs import at, framed, request, sale
from tillstream import names
from tillstream.operators.frames import DEAD_LETTER_FRAME_SCHEMA
from tillstream.operators.revenue_messages import from_messages
from tillstream.plans.backfill import store_revenue_backfill
from tillstream.sources.tables import stream_table
from tillstream.streaming.corrections import store_revenue_corrections
from tillstream.streaming.dashboard import Dashboard
from tillstream.streaming.end_to_end import sales_end_to_end
from tillstream.streaming.idle import run_revenue_with_idle_timeout
from tillstream.streaming.restart import (
    RunReport,
    get_closed_windows_log,
    run_minute_revenue,
    store_revenue_next_run,
)
from tillstream.streaming.revenue import store_revenue_stream
from tillstream.streaming.sessions import user_purchase_sessions
from tillstream.streaming.slowest_partition import store_revenue_slowest_partition
from tillstream.streaming.store_metrics import store_revenue_deduplicated


def _read_sales_stream(spark, inputs):
    return stream_table(spark, inputs.dir, "purchase_events", whole_backlog=True)


def test_window_closes_five_seconds_after_its_end_and_then_stays_final(
    spark, inputs, work
):
    def add_and_run(*sales):
        inputs.add("purchase_events", *sales)
        return run_minute_revenue(_read_sales_stream(spark, inputs), work)

    assert add_and_run(sale(10, 1.0), sale(64, 2.0)) == RunReport(
        1, sale_rows=2, late_rows=0
    )
    assert get_closed_windows_log(work).read().isEmpty()
    assert add_and_run(sale(59, 4.0), sale(65, 8.0)) == RunReport(
        2, sale_rows=2, late_rows=0
    )
    late_sales = [sale(45, 16.0), sale(46, 16.0), sale(0, 16.0, store_id="B")]
    assert add_and_run(*late_sales, sale(60, 32.0), sale(359, 64.0)) == RunReport(
        3, sale_rows=5, late_rows=3
    )
    assert collect_sorted_rows(get_closed_windows_log(work).read()) == [
        ("A", at(60), 5.0, 2),
        ("A", at(120), 42.0, 3),
    ]


def test_revenue_is_published_once_as_json_and_invalid_frames_are_quarantined(
    spark, inputs, work
):
    inputs.register_sale_schemas()
    sales = [
        sale(1, 0.1),
        sale(2, 1.0),
        sale(3, math.nan, store_id="B"),
        sale(timestamp="soon"),
        sale(65, 7.0),
    ]
    inputs.add("sale_frames", *map(framed, sales), {"msg_value": b"\0\0"})
    store_revenue_stream(spark, inputs.dir, work)
    inputs.add("sale_frames", framed(sale(30, 100.0)), framed(sale(125), schema_id=138))
    store_revenue_stream(spark, inputs.dir, work)

    published = collect_sorted_rows(
        work.topic(names.REVENUE_TOPIC).read(), "msg_key", "msg_value"
    )
    assert [(key, json.loads(value)) for key, value in published] == [
        (
            None,
            {
                "store_id": "A",
                "window_end": "2025-03-10 12:01:00",
                "total_revenue": 1.1,
            },
        ),
        (
            None,
            {
                "store_id": "A",
                "window_end": "2025-03-10 12:02:00",
                "total_revenue": 7.0,
            },
        ),
        (
            None,
            {
                "store_id": "B",
                "window_end": "2025-03-10 12:01:00",
                "total_revenue": "NaN",
            },
        ),
    ]
    quarantined = collect_sorted_rows(
        work.log("uncounted_frames", DEAD_LETTER_FRAME_SCHEMA).read(),
        "reason",
        "msg_value",
    )
    assert quarantined == [
        ("bad_event_time", framed(sales[3])["msg_value"]),
        ("too_short", b"\0\0"),
    ]


def test_idle_timeout_closes_open_windows_and_next_run_resumes(spark, inputs, work):
    inputs.add(
        "purchase_events", sale(10, 1.0), sale(70, 2.0), sale(122, 4.0, store_id=None)
    )
    start_time = time.monotonic()
    run_revenue_with_idle_timeout(
        _read_sales_stream(spark, inputs), work, idle_seconds=3
    )
    assert time.monotonic() - start_time >= 3

    inputs.add("purchase_events", sale(130, 8.0), sale(180, 16.0), sale(300, 32.0))
    closed_windows = run_revenue_with_idle_timeout(
        _read_sales_stream(spark, inputs), work, idle_seconds=0.5
    )
    assert collect_sorted_rows(
        closed_windows.read(), "window_end", "total_revenue", "closed_by"
    ) == [
        (at(60), 1.0, "event_time"),
        (at(120), 2.0, "idle"),
        (at(180), 4.0, "idle"),
        (at(240), 16.0, "event_time"),
        (at(360), 32.0, "idle"),
    ]


def test_lagging_partition_holds_back_watermark_until_idle(spark, inputs, work):
    def add_and_run(*sales):
        inputs.add("purchase_events", *sales)
        return collect_sorted_rows(
            store_revenue_slowest_partition(spark, inputs.dir, work),
            "window_end",
            "total_revenue",
        )

    assert (
        add_and_run(sale(10, 1.0), sale(600, 2.0), sale(20, 4.0, partition_no=1)) == []
    )
    assert add_and_run(
        sale(30, 8.0, partition_no=1), sale(65, 16.0, partition_no=1)
    ) == [(at(60), 13.0)]
    assert add_and_run(sale(601, 32.0, appended_at=at(6))) == [
        (at(60), 13.0),
        (at(120), 16.0),
    ]


def test_window_is_corrected_again_only_on_new_late_sales(spark, inputs, work):
    inputs.add("purchase_events", sale(10, 1.0), sale(70))
    assert store_revenue_corrections(spark, inputs.dir, work).isEmpty()
    inputs.add(
        "purchase_events", sale(20, 2.0, partition_no=1), sale(30, 4.0, store_id=None)
    )
    store_revenue_corrections(spark, inputs.dir, work)
    inputs.add("purchase_events", sale(40, 8.0))
    corrections_df = store_revenue_corrections(spark, inputs.dir, work)
    assert collect_sorted_rows(corrections_df) == [
        (None, at(60), 4.0, None, 1),
        ("A", at(60), 11.0, 1.0, 2),
    ]
    published_df = from_messages(work.topic(names.REVENUE_TOPIC).read())
    assert collect_sorted_rows(published_df, "store_id", "total_revenue") == [
        (None, 4.0),
        ("A", 3.0),
        ("A", 11.0),
    ]


def test_corrected_live_totals_match_backfill(spark, inputs, work):
    odd_tables.populate_tables(inputs, parts=[0, 1])
    store_revenue_next_run(spark, inputs.dir, work)
    odd_tables.populate_tables(inputs, parts=[2])
    assert store_revenue_corrections(spark, inputs.dir, work).count() > 50
    live_df = get_closed_windows_log(work).read()
    corrected_df = from_messages(work.topic(names.REVENUE_TOPIC).read())
    latest = {
        row[:2]: row
        for row in collect_sorted_rows(live_df.drop("run_no"))
        + collect_sorted_rows(corrected_df)
    }
    backfill_df = store_revenue_backfill(spark, inputs.dir)
    assert_same_rows(
        backfill_df.filter(F.col("window_end") <= str(max(end for _, end in latest))),
        latest.values(),
    )


@pytest.mark.parametrize("writes", [1, 4])
def test_late_sale_count_is_preserved_after_crash(spark, inputs, work, writes):
    inputs.add("purchase_events", sale(10), sale(70))
    run_minute_revenue(_read_sales_stream(spark, inputs), work)
    inputs.add("purchase_events", sale(20), sale(200))
    with crash_after_writes(writes):
        run_minute_revenue(_read_sales_stream(spark, inputs), work)
    assert run_minute_revenue(_read_sales_stream(spark, inputs), work) == RunReport(
        2, sale_rows=2, late_rows=1
    )


def test_dashboard_preserves_message_decimal_value_and_infinite_totals(spark, inputs):
    inputs.register_sale_schemas()
    sales = [
        sale(1, 3442.82),
        *[sale(2, 3e38, store_id="B"), sale(2, -3e38, store_id="C")] * 2,
        sale(65),
    ]
    inputs.add("sale_requests", *map(request, sales))
    totals = collect_sorted_rows(
        sales_end_to_end(spark, inputs.dir), "store_id", "total_revenue"
    )
    assert totals == [("A", 3442.82), ("B", math.inf), ("C", -math.inf)]


def test_sales_are_deduplicated_across_runs(spark, inputs, work):
    inputs.add("purchase_events", sale(10, 1.0), sale(20, 2.0))
    store_revenue_deduplicated(spark, inputs.dir, work)
    inputs.add("purchase_events", sale(10, 1.0), sale(65))
    assert collect_sorted_rows(store_revenue_deduplicated(spark, inputs.dir, work)) == [
        ("A", at(60), 2, 3.0)
    ]


def test_session_spans_runs_until_gap_exceeds_thirty_minutes(spark, inputs, work):
    inputs.add("purchase_events", sale(0, 1.0))
    assert user_purchase_sessions(spark, inputs.dir, work).isEmpty()
    inputs.add(
        "purchase_events", sale(1800, 2.0), sale(3601, 4.0), sale(3605, user_id="other")
    )
    assert collect_sorted_rows(user_purchase_sessions(spark, inputs.dir, work)) == [
        ("user_1", at(0), at(1800), 2, 3.0)
    ]


def test_live_pipeline_delivers_new_requests_to_dashboard(spark, inputs, work):
    inputs.register_sale_schemas()
    live_workspace = replace(work, interval_ms=200)
    sales_end_to_end(spark, inputs.dir, live_workspace)
    inputs.add("sale_requests", request(sale(1, 2.5)), {"body": "{"}, request(sale(65)))
    for query in live_workspace.streams:
        query.processAllAvailable()
    alerts_df = Dashboard.within(live_workspace).alerts.read()
    assert collect_sorted_rows(alerts_df, "alert") == [
        ("Store ID: A\nTime Window: 2025-03-10 12:01:00\nRevenue: $2.5",)
    ]
