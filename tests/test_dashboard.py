"""Tests for the dashboard's offset commits and console output."""

from tests.support.compare import collect_sorted_rows
from tests.support.inputs import at
from tillstream import Workspace, names
from tillstream.sinks.console import ConsoleSink
from tillstream.sources.tables import read_table, stream_table
from tillstream.streaming.dashboard import (
    get_commit_log,
    print_alerts,
    resume_alerts,
    revenue_alerts,
    revenue_alerts_resume,
)

DASHBOARD_CONSUMER = {"group_id": names.DASHBOARD_GROUP, "topic": names.REVENUE_TOPIC}


def test_offsets_are_committed_past_bad_messages_and_prevent_redelivery(
    spark, inputs, work
):
    inputs.add(
        "revenue_messages",
        *[{"msg_value": b"{}"}] * 3,
        {"msg_value": b"{"},
        {"partition_no": 1}
    )
    inputs.add(
        "offset_commits",
        {**DASHBOARD_CONSUMER, "next_offset": 3},
        {**DASHBOARD_CONSUMER, "next_offset": 2, "committed_at": at(1)},
    )
    assert collect_sorted_rows(
        revenue_alerts_resume(spark, inputs.dir, work), "offset_no"
    ) == [(2,)]
    commits_df = get_commit_log(work).read()
    assert collect_sorted_rows(commits_df, "partition_no", "next_offset") == [
        (0, 4),
        (1, 5),
    ]

    records_df = stream_table(spark, inputs.dir, "revenue_messages", whole_backlog=True)
    resumed_dashboard = resume_alerts(
        records_df, commits_df, Workspace.fresh(spark, "elsewhere")
    )
    assert (
        resumed_dashboard.alerts.read().isEmpty()
        and resumed_dashboard.bad_messages.read().isEmpty()
    )


def test_alerts_and_bad_messages_are_printed_once(spark, inputs, work, capsys):
    inputs.add(
        "revenue_messages",
        {"msg_value": b'{"store_id": "A", "total_revenue": 1.5}'},
        {"msg_value": b"\xff"},
    )
    revenue_alerts(spark, inputs.dir, work)
    print_alerts(work)
    output = capsys.readouterr().out
    assert "Store ID: A\nTime Window: None\nRevenue: $1.5" in output
    assert "Bad message in partition 0 at offset 1: not_utf8" in output
    print_alerts(work)
    assert capsys.readouterr().out == ""


def test_console_sink_prints_all_records_in_order(spark, inputs, capsys):
    inputs.add("revenue_messages", *[{}] * 250)
    records_df = read_table(spark, inputs.dir, "revenue_messages").repartition(3)
    ConsoleSink(records_df["offset_no"]).append(records_df, 0)
    assert capsys.readouterr().out.splitlines() == list(map(str, range(250)))
