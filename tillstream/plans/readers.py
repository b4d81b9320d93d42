"""Consumer group lag, both current and as of each offset commit."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.operators.commits import POSITION_KEY, get_latest_offsets
from tillstream.operators.joins import join_skewed_lookup, join_narrow_lookup
from tillstream.operators.ordered import by_time, with_preceding_max
from tillstream.sources.tables import read_table, read_topic_records
from tillstream.workspace import Workspace

_PARTITION_KEY = ["topic", "partition_no"]


def consumer_lag(
    spark: SparkSession, data_dir: str, work: Workspace | None = None
) -> DataFrame:
    """Count each consumer group's unread records on every partition of the topics it consumes.

    Offsets can have gaps, so lag is a record count rather than an offset difference. Committed offsets split each
    partition into a few segments, aggregated in one pass. Each group then sums the segments from its offset onward.
    """
    work = Workspace.of_job(spark, "consumer_lag", work)
    positions = work.save(
        "positions", get_latest_offsets(read_table(spark, data_dir, "offset_commits"))
    )
    boundaries = positions.groupBy(*_PARTITION_KEY).agg(
        F.collect_set("next_offset").alias("cuts")
    )
    consumer_groups = positions.select("topic", "group_id").distinct()
    segments = (
        join_narrow_lookup(
            read_topic_records(spark, data_dir),
            boundaries,
            _PARTITION_KEY,
            F.col("offset_no"),
        )
        .groupBy(
            *_PARTITION_KEY,
            F.array_max(F.filter("cuts", lambda x: x <= F.col("offset_no"))).alias(
                "start"
            )
        )
        .agg(
            F.count("*").alias("records"),
            F.min("appended_at").alias("oldest"),
            F.max("offset_no").alias("last"),
        )
    )
    is_unread = F.col("next_offset").isNull() | (F.col("start") >= F.col("next_offset"))
    return (
        join_narrow_lookup(segments, consumer_groups, ["topic"], F.col("partition_no"))
        .filter(F.col("group_id").isNotNull())
        .join(positions, POSITION_KEY, "left")
        .groupBy(*POSITION_KEY, "next_offset")
        .agg(
            (F.max("last") + 1).alias("end_offset"),
            F.zeroifnull(F.sum(F.when(is_unread, F.col("records")))).alias(
                "unread_count"
            ),
            F.min(F.when(is_unread, F.col("oldest"))).alias("oldest_unread_at"),
        )
    )


def consumer_lag_history(
    spark: SparkSession, data_dir: str, work: Workspace | None = None
) -> DataFrame:
    """Return the consumer lag at each commit, along with any offset rewind that caused reprocessing."""
    work = Workspace.of_job(spark, "consumer_lag_history", work)
    commits = read_table(spark, data_dir, "offset_commits")
    order_cols = ["committed_at", "commit_id"]
    with_previous = with_preceding_max(
        commits,
        "previous",
        F.struct(*order_cols, "next_offset"),
        by_time(POSITION_KEY, *order_cols),
    )
    log_end_offsets = _get_log_end_at_commits(
        read_topic_records(spark, data_dir, distinct=False), commits, work
    )
    end_offset = F.col("end_offset")
    next_offset = F.col("next_offset")
    return with_previous.join(log_end_offsets, "commit_id").select(
        "commit_id",
        end_offset,
        F.when(end_offset < next_offset, 0)
        .otherwise(end_offset - next_offset)
        .alias("offset_lag"),
        F.greatest(F.col("previous.next_offset") - next_offset, F.lit(0)).alias(
            "rewound_by"
        ),
    )


def _get_log_end_at_commits(
    records: DataFrame, commits: DataFrame, work: Workspace
) -> DataFrame:
    """Return the log end offset at each commit, using a union and a running max as an as-of join.

    Appends in a minute with no commits are pre-aggregated into a single timeline row.
    """
    commit_times = commits.select(
        *_PARTITION_KEY, F.col("committed_at").alias("at"), "commit_id"
    )
    commit_minutes = commit_times.select(
        *_PARTITION_KEY,
        F.date_trunc("minute", "at").alias("minute"),
        F.lit(True).alias("has_commit")
    )
    commit_minutes = work.save("minutes_with_commits", commit_minutes.distinct())
    with_minute = records.withColumn("minute", F.date_trunc("minute", "appended_at"))
    appends = (
        join_skewed_lookup(
            with_minute, commit_minutes, [*_PARTITION_KEY, "minute"], F.col("offset_no")
        )
        .groupBy(
            *_PARTITION_KEY,
            F.when(F.col("has_commit"), F.col("appended_at"))
            .otherwise(F.col("minute"))
            .alias("at")
        )
        .agg(F.max("offset_no").alias("offset_no"))
    )
    timeline = work.save(
        "timeline", appends.unionByName(commit_times, allowMissingColumns=True)
    )
    # Nulls sort first, so an append precedes commits with the same timestamp.
    with_log_end = with_preceding_max(
        timeline,
        "end_offset",
        F.col("offset_no") + 1,
        by_time(_PARTITION_KEY, "at", "commit_id"),
    )
    return with_log_end.filter(F.col("commit_id").isNotNull()).select(
        "commit_id", "end_offset"
    )
