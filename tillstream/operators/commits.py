"""Consumer group offset commits."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

POSITION_KEY = ["group_id", "topic", "partition_no"]


def get_latest_offsets(commits: DataFrame) -> DataFrame:
    """Return the last committed ``next_offset`` per group and partition. After a rewind it may not be the highest."""
    latest_offset = F.max_by("next_offset", F.struct("committed_at", "commit_id"))
    return commits.groupBy(*POSITION_KEY).agg(latest_offset.alias("next_offset"))


def to_commits(offsets: DataFrame, group_id: str) -> DataFrame:
    """Convert each partition's ``next_offset`` to a commit record for ``group_id`` with the current timestamp."""
    commits = offsets.withColumns(
        {"group_id": F.lit(group_id), "committed_at": F.current_timestamp()}
    )
    return commits.withColumn("commit_id", F.xxhash64(*POSITION_KEY, "committed_at"))
