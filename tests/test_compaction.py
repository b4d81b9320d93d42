"""Tests for archive compaction."""

import shutil
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.support.compare import collect_sorted_rows
from tests.support.crashes import crash_after_writes
from tests.support.inputs import at, sale
from tillstream.folder import Folder
from tillstream.plans.compaction import compact
from tillstream.sinks.daily import DAY_COLUMN
from tillstream.sources.tables import read_table
from tillstream.streaming.archive import get_sale_archive

MONDAY = date(2025, 3, 10)
TUESDAY = date(2025, 3, 11)


@pytest.fixture
def archive(spark, inputs, work):
    """Build an archive with two records on one day and one on the next, each duplicated across three files."""
    inputs.add(
        "purchase_events",
        sale(),
        sale(),
        sale(amount=None, items=[None], appended_at=at(86_400)),
    )
    df = read_table(spark, inputs.dir, "purchase_events").withColumn(
        DAY_COLUMN, F.to_date("appended_at")
    )
    table = get_sale_archive(work)
    df.union(df).union(df).write.mode("append").partitionBy(DAY_COLUMN).parquet(
        table.folder.path
    )
    return table


def test_compacts_each_partition_to_one_deduplicated_file(archive, work):
    expected_rows = collect_sorted_rows(archive.read().distinct())
    assert collect_sorted_rows(compact(archive, work)) == [
        (MONDAY, 6, 2, 3, 1),
        (TUESDAY, 3, 1, 3, 1),
    ]
    assert collect_sorted_rows(archive.read()) == expected_rows

    compacted_files = archive.read().inputFiles()
    assert collect_sorted_rows(compact(archive, work)) == [
        (MONDAY, 2, 2, 1, 1),
        (TUESDAY, 1, 1, 1, 1),
    ]
    assert archive.read().inputFiles() == compacted_files


@pytest.mark.parametrize("writes", [2, 4])
def test_crash_between_renames_loses_no_data_and_rerun_completes(archive, work, writes):
    expected_rows = collect_sorted_rows(archive.read().distinct())
    with crash_after_writes(writes):
        compact(archive, work, days_at_once=1)
    assert collect_sorted_rows(archive.read().distinct()) == expected_rows
    assert collect_sorted_rows(compact(archive, work), "files_after") == [(1,), (1,)]
    assert collect_sorted_rows(archive.read()) == expected_rows


def test_large_partition_is_split_by_target_file_size(spark, inputs, work):
    inputs.add("purchase_events", *(sale(seconds) for seconds in range(3000)))
    table = get_sale_archive(work)
    table.append(read_table(spark, inputs.dir, "purchase_events"))
    target_file_size = table.folder.size() // 14 + 100
    assert collect_sorted_rows(
        compact(table, work, target_file_size), "rows_after", "files_after"
    ) == [(3000, 14)]


def test_file_added_during_compaction_is_not_duplicated(
    archive, inputs, work, monkeypatch
):
    inputs.add("text_messages", {"offset_no": 99})
    pending_files = [
        max(
            Path(inputs.dir, "text_messages.parquet").iterdir(),
            key=lambda file: file.stat().st_size,
        )
    ]

    def list_then_add_file(folder: Folder, list_names=Folder.names) -> list[str]:
        listing = list_names(folder)
        if folder.path.endswith(str(MONDAY)) and pending_files:
            shutil.copy(pending_files.pop(), folder.path)
        return listing

    monkeypatch.setattr(Folder, "names", list_then_add_file)
    compact(archive, work)
    assert collect_sorted_rows(archive.read(), "offset_no") == [(0,), (1,), (2,), (99,)]
