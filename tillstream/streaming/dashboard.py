"""Dashboard consumer for the revenue topic. Emits one alert per valid message and logs bad messages without failing."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream import names, schemas
from tillstream.operators.commits import to_commits, get_latest_offsets
from tillstream.operators.joins import join_narrow_lookup
from tillstream.operators.revenue_messages import (
    MESSAGE_FIELDS,
    alert_text,
    parse_messages,
)
from tillstream.sinks.console import ConsoleSink
from tillstream.sinks.files import AppendLog
from tillstream.sources.tables import read_table
from tillstream.workspace import Workspace

ALERT_SCHEMA = f"{schemas.LOG_POSITION_SCHEMA}, store_id string, window_end string, total_revenue double, alert string"
BAD_MESSAGE_SCHEMA = f"{schemas.LOG_POSITION_SCHEMA}, msg_value binary, error string"


class Dashboard(NamedTuple):
    """The alert and bad-message logs displayed on the dashboard."""

    alerts: AppendLog
    bad_messages: AppendLog

    @classmethod
    def within(cls, work: Workspace) -> "Dashboard":
        return cls(
            work.log("alerts", ALERT_SCHEMA),
            work.log("bad_revenue_messages", BAD_MESSAGE_SCHEMA),
        )

    def deliver(self, messages: DataFrame, batch_id: int) -> None:
        self.alerts.append(
            messages.filter(F.col("error").isNull()).withColumn("alert", alert_text()),
            batch_id,
        )
        self.bad_messages.append(messages.filter(F.col("error").isNotNull()), batch_id)


def revenue_alerts(
    spark: SparkSession, data_dir: str, work: Workspace | None = None
) -> DataFrame:
    """Consume the revenue topic from the earliest offset and return an 'alert' or 'error' row per message."""
    work = Workspace.of_job(spark, "revenue_alerts", work)
    dashboard = deliver_alerts(
        work.subscribe(data_dir, "revenue_messages", names.REVENUE_TOPIC, spread=True),
        work,
    )
    alerts = dashboard.alerts.read().withColumn("status", F.lit("alert"))
    errors = dashboard.bad_messages.read().withColumn("status", F.lit("error"))
    return alerts.unionByName(errors, allowMissingColumns=True).select(
        *schemas.RECORD_KEY, "status", *MESSAGE_FIELDS, "alert"
    )


def revenue_alerts_resume(
    spark: SparkSession, data_dir: str, work: Workspace | None = None
) -> DataFrame:
    """Resume from the dashboard consumer group's committed offsets and return only previously unread alerts."""
    work = Workspace.of_job(spark, "revenue_alerts_resume", work)
    records = work.subscribe(
        data_dir,
        "revenue_messages",
        names.REVENUE_TOPIC,
        whole_backlog=True,
        spread=True,
    )
    dashboard = resume_alerts(
        records, read_table(spark, data_dir, "offset_commits"), work
    )
    return dashboard.alerts.read().select(*schemas.RECORD_KEY, *MESSAGE_FIELDS)


def deliver_alerts(records: DataFrame, work: Workspace) -> Dashboard:
    """Parse a stream of revenue records and write them to the workspace's dashboard logs."""
    dashboard = Dashboard.within(work)
    work.fan_out(names.DASHBOARD_GROUP, parse_messages(records), dashboard.deliver)
    return dashboard


def print_alerts(work: Workspace) -> None:
    """Stream the alert and bad-message logs to the console."""
    dashboard = Dashboard.within(work)
    formatted_alert = F.concat(F.lit("=== Revenue alert ===\n"), "alert", F.lit("\n"))
    formatted_error = F.format_string(
        "Bad message in partition %d at offset %d: %s", *schemas.RECORD_KEY, "error"
    )
    work.for_each_batch(
        "printed_alerts", dashboard.alerts.stream(), ConsoleSink(formatted_alert).append
    )
    work.for_each_batch(
        "printed_bad_messages",
        dashboard.bad_messages.stream(),
        ConsoleSink(formatted_error).append,
    )


def resume_alerts(
    records: DataFrame,
    commits: DataFrame,
    work: Workspace,
    group_id: str = names.DASHBOARD_GROUP,
) -> Dashboard:
    """Deliver records at or after the latest committed offsets for ``group_id``, then commit the new offsets.

    Partitions with no commit are read from the earliest offset. A commit covers all lower offsets, so each
    batch of ``records`` must contain the entire backlog. That may be too large to cache, so the new offsets
    are computed from the written logs. They are appended to the log returned by ``get_commit_log``.
    """
    dashboard = Dashboard.within(work)
    commit_log = get_commit_log(work)
    matches_consumer = (F.col("group_id") == group_id) & (
        F.col("topic") == names.REVENUE_TOPIC
    )
    committed_offsets = get_latest_offsets(
        commits.unionByName(commit_log.read()).filter(matches_consumer)
    )
    start_offsets = work.save(
        "start_positions", committed_offsets.select("partition_no", "next_offset")
    )

    def deliver_and_commit(messages: DataFrame, batch_id: int) -> None:
        dashboard.deliver(messages, batch_id)
        alerts, bad_messages = (
            log.read_batch(batch_id).select(*schemas.RECORD_KEY) for log in dashboard
        )
        next_offsets = (
            alerts.union(bad_messages)
            .groupBy("partition_no")
            .agg((F.max("offset_no") + 1).alias("next_offset"))
        )
        commit_log.append(
            to_commits(
                next_offsets.withColumn("topic", F.lit(names.REVENUE_TOPIC)), group_id
            ),
            batch_id,
        )

    with_start_offsets = join_narrow_lookup(
        records, start_offsets, ["partition_no"], F.col("offset_no")
    )
    unread = with_start_offsets.filter(
        F.col("next_offset").isNull() | (F.col("offset_no") >= F.col("next_offset"))
    )
    work.for_each_batch(group_id, parse_messages(unread), deliver_and_commit)
    return dashboard


def get_commit_log(work: Workspace) -> AppendLog:
    """Return the log of offsets committed in this workspace, with the ``offset_commits`` table schema."""
    return work.log("offset_commits", schemas.OFFSET_COMMIT_SCHEMA)
