"""Compact the small files in each daily partition of an archive, and deduplicate redelivered rows.

A partition's new files are moved in before its old files are moved out. An interrupted run therefore leaves every
record readable, at worst duplicated until the next run, and files written concurrently are untouched. Nothing is
deleted: old files are kept in the archive's hidden ``_replaced`` folder, from which a partition can be restored.
"""

import hashlib
import math
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.folder import Folder
from tillstream.sinks.daily import DAY_COLUMN, DailyTable
from tillstream.workspace import Workspace

TARGET_FILE_BYTES = 256 << 20

_MAX_CONCURRENT_RENAMES = 16


def compact(
    archive: DailyTable,
    work: Workspace,
    target_file_bytes: int = TARGET_FILE_BYTES,
    days_at_once: int = 8,
) -> DataFrame:
    """Compact partitions changed since their last compaction. Return daily row and file counts before and after.

    Each partition runs as a separate Spark job, so a later failure does not undo completed partitions. Records are
    deduplicated before being repartitioned into output files, so a heavily redelivered record cannot skew a task.
    """

    @inheritable_thread_target(work.spark)
    def compact_day(partition_name: str) -> None:
        _compact_day(archive, partition_name, target_file_bytes)

    with work.scratch() as scratch, ThreadPoolExecutor(days_at_once) as pool:
        counts_before = scratch.save(
            "inventory", _count_rows_and_files(archive, "before")
        )
        list(pool.map(compact_day, archive.folder.names()))
        report = counts_before.join(
            _count_rows_and_files(archive, "after"), "archive_date"
        )
        columns = [
            "archive_date",
            "rows_before",
            "rows_after",
            "files_before",
            "files_after",
        ]
        return work.save("compaction_report", report.select(*columns))


def _count_rows_and_files(archive: DailyTable, suffix: str) -> DataFrame:
    """Count rows and files per day without reading any data columns."""
    rows_per_file = (
        archive.read()
        .groupBy(F.col(DAY_COLUMN).alias("archive_date"), "_metadata.file_name")
        .count()
    )
    return rows_per_file.groupBy("archive_date").agg(
        F.sum("count").alias(f"rows_{suffix}"), F.count("*").alias(f"files_{suffix}")
    )


def _compact_day(
    archive: DailyTable, partition_name: str, target_file_bytes: int
) -> None:
    partition_dir = archive.folder / partition_name
    old_files = partition_dir.names()
    if not old_files or _get_compaction_marker(partition_dir, old_files).exists():
        return
    df = partition_dir.spark.read.schema(archive.schema).parquet(
        *((partition_dir / file).path for file in old_files)
    )
    deduplicated = archive.without_copies(df).repartition(
        math.ceil(partition_dir.size() / target_file_bytes), *archive.keys
    )
    sorted_records = deduplicated.sortWithinPartitions(archive.time_column)
    with archive.folder.scratch() as staging_dir:
        sorted_records.write.mode("append").parquet(staging_dir.path)
        new_files = staging_dir.names()
        _move_files(new_files, staging_dir, partition_dir)
    _move_files(
        old_files,
        partition_dir,
        (archive.folder / "_replaced" / partition_name).create(),
    )
    _get_compaction_marker(partition_dir, new_files).create()


def _get_compaction_marker(partition_dir: Folder, files: list[str]) -> Folder:
    """Return the marker path, which exists if a compaction produced exactly these files."""
    return (
        partition_dir
        / f"_compacted-{hashlib.sha256('/'.join(files).encode()).hexdigest()[:16]}"
    )


def _move_files(files: list[str], source: Folder, target: Folder) -> None:
    with ThreadPoolExecutor(_MAX_CONCURRENT_RENAMES) as pool:
        list(pool.map(lambda name: (source / name).rename_to(target / name), files))
