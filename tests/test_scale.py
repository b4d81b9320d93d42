"""Tests for cluster-scale behavior: load balancing under skew, and scans and shuffles in query plans."""

import re
from itertools import accumulate
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.support.compare import collect_sorted_rows
from tests.support.inputs import at, sale
from tillstream import schemas
from tillstream.catalog import JOBS
from tillstream.operators.item_sets import TASKS_PER_SHARD, build_mining_tasks
from tillstream.operators.joins import (
    join_narrow_lookup,
    salted_join,
    salt_count_by_frequency,
)
from tillstream.operators.ordered import (
    Ordering,
    with_preceding_count,
    with_preceding_max,
)
from tillstream.session import (
    MAX_PARTITIONS_PER_CORE,
    PARTITIONS_SETTING,
    prepare,
    get_shared_folder,
)
from tillstream.sources.tables import read_table, stream_table

# Simulate cluster-scale data, where join sides are too large to broadcast and partitions too large to coalesce.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.enabled": "false",
}


def _get_query_plan(df: DataFrame, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


def _largest_task_share(df: DataFrame) -> float:
    sizes = [size for _, size in df.groupBy(F.spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


def test_salted_join_balances_skewed_key(spark, settings):
    settings(LARGE_DATA_CONF)
    df = spark.range(30_000).withColumn(
        "key", F.when(F.col("id") % 3 == 0, -1).otherwise(F.col("id"))
    )
    lookup = df.groupBy("key").count()
    joined = salted_join(
        df,
        lookup,
        ["key"],
        F.col("id"),
        salt_count_by_frequency(lookup, ["key"], "count"),
        "inner",
    )
    assert collect_sorted_rows(joined, "id", "count") == collect_sorted_rows(
        df.join(lookup, "key"), "id", "count"
    )
    assert (
        _largest_task_share(joined) < 0.25 < _largest_task_share(df.join(lookup, "key"))
    )


def test_salt_replication_is_bounded_with_many_hot_keys(spark, settings):
    settings({"spark.sql.shuffle.partitions": "10000"})
    counts = spark.range(600).withColumn(
        "rows", F.when(F.col("id") == 0, 300).otherwise(1)
    )
    salt_counts = [
        count
        for _, count in collect_sorted_rows(
            counts.select("id", salt_count_by_frequency(counts, ["id"], "rows"))
        )
    ]
    assert (
        salt_counts[0] >= 2 * 10_000 / 3
        and min(salt_counts) > 1
        and sum(salt_counts) <= 4 * 10_000
    )


@pytest.mark.parametrize(
    "length, join", [(50, "BroadcastHashJoin"), (51, "SortMergeJoin")]
)
def test_narrow_lookup_is_broadcast_only_within_row_limit(
    spark, monkeypatch, capsys, length, join
):
    monkeypatch.setattr("tillstream.operators.joins.BROADCAST_ROWS", 50)
    joined = join_narrow_lookup(
        spark.range(60),
        spark.range(length).withColumn("found", F.lit(1)),
        ["id"],
        F.col("id"),
    )
    assert join in _get_query_plan(joined, capsys)
    assert collect_sorted_rows(joined) == [
        (i, 1 if i < length else None) for i in range(60)
    ]


def test_single_group_running_aggregates_are_exact_and_balanced(spark, settings):
    settings(LARGE_DATA_CONF)
    values = [i * 7919 % 10_007 for i in range(20_000)]
    df = spark.range(len(values)).withColumn("value", F.col("id") * 7919 % 10_007)
    ordering = Ordering([], ["id"], F.shiftright("id", 6))
    result = with_preceding_count(
        with_preceding_max(df, "highest", F.col("value"), ordering), "earlier", ordering
    )
    expected_maxima = [None, *accumulate(values[:-1], max)]
    assert collect_sorted_rows(result, "id", "earlier", "highest") == [
        (i, i, maximum) for i, maximum in enumerate(expected_maxima)
    ]
    assert _largest_task_share(result) < 0.25


@pytest.mark.parametrize(
    "name, columns, shuffles",
    [
        ("store_revenue_rollup", {"store_id", "timestamp", "total_amount"}, 2),
        ("top_stores_hourly", {"store_id", "timestamp", "total_amount"}, 2),
        ("store_running_revenue", {"store_id", "timestamp", "total_amount"}, 2),
        ("arrival_delay_quantiles", {"store_id", "timestamp", "appended_at"}, 1),
        ("intake_outcome_summary", {"sender", "received_at", "body"}, 1),
        ("request_validation_errors", {"request_id", "body"}, 0),
        ("narrowing_loss_audit", {"request_id", "body"}, 0),
    ],
)
def test_report_uses_single_pruned_scan_and_no_python_udfs(
    spark, recorded, capsys, name, columns, shuffles
):
    plan = _get_query_plan(JOBS[name](spark, str(recorded / "sf0.001")), capsys)
    [read_schema] = re.findall(r"ReadSchema: struct<(.*)>", plan)
    assert set(re.findall(r"(\w+):", read_schema)) == columns
    assert len(re.findall(r"\(\d+\) Exchange", plan)) == shuffles
    assert not re.search("Python|SinglePartition|Cartesian|NestedLoop", plan)
    assert plan.count("from_json(") <= 1


def test_near_prunes_stored_rows_by_time_of_new_rows(spark, inputs, work, capsys):
    inputs.add(
        "purchase_events",
        *(sale(appended_at=at(seconds)) for seconds in (0, 60, 86_400)),
    )
    df = read_table(spark, inputs.dir, "purchase_events")
    table = work.daily_table("sales", schemas.SALE_RECORD_SCHEMA)
    table.append(df)
    pruned = table.near(df.filter(F.col("offset_no") == 1))
    assert collect_sorted_rows(pruned, "offset_no") == [(1,)]
    assert re.search(r"PartitionFilters: .*day", _get_query_plan(pruned, capsys))
    assert collect_sorted_rows(
        table.near(df.filter(F.col("offset_no") != 1)), "offset_no"
    ) == [(0,), (2,)]


def test_stream_writes_small_date_partition_as_one_file_and_splits_large_one(
    spark, inputs, work, settings
):
    settings({"spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k"})
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    for _ in range(4):
        inputs.add(
            "purchase_events",
            *map(sale, range(1500)),
            *[sale(appended_at=at(86_400))] * 20,
        )
    JOBS["object_store_archive"](spark, inputs.dir, work)
    large_day_files, small_day_files = (
        len((work.folder / "archive" / day).names())
        for day in (work.folder / "archive").names()
    )
    assert large_day_files > 1 and small_day_files == 1


def test_item_sets_of_one_shard_are_mined_by_several_tasks(spark, recorded):
    items = F.sort_array(F.array_distinct(F.array_compact("items.item_id"))).alias(
        "item_ids"
    )
    baskets = read_table(spark, str(recorded / "sf0.1"), "purchase_events").select(
        F.lit(0).alias("basket_hash"), items
    )
    sizes = [
        size
        for _, size in build_mining_tasks(baskets.filter("size(item_ids) > 1"), 1)
        .groupBy("part")
        .count()
        .collect()
    ]
    assert len(sizes) == TASKS_PER_SHARD and max(sizes) < 0.3 * sum(sizes)


def test_lag_reads_each_topic_once_and_never_shuffles_by_topic_alone(
    spark, recorded, settings, capsys
):
    settings(LARGE_DATA_CONF)
    plan = _get_query_plan(
        JOBS["consumer_lag"](spark, str(recorded / "sf0.001")), capsys
    )
    assert [
        plan.count(f"{table}.parquet")
        for table in ("sale_frames", "text_messages", "revenue_messages")
    ] == [1] * 3
    assert not re.search(r"hashpartitioning\(topic#\d+, \d+\)", plan)


@pytest.mark.parametrize(
    "name",
    ["revenue_alerts_resume", "store_revenue_slowest_partition", "sale_anomaly_scores"],
)
def test_full_backlog_read_is_not_cached(spark, recorded, monkeypatch, name):
    monkeypatch.setattr(type(spark.range(0)), "persist", None)
    assert not JOBS[name](spark, str(recorded / "sf0.001")).isEmpty()


@pytest.mark.parametrize("row_group_size, is_shuffled", [(30_000, True), (300, False)])
def test_file_is_repartitioned_only_if_unsplittable(
    spark, recorded, tmp_path, capsys, row_group_size, is_shuffled
):
    requests = pq.read_table(recorded / "sf0.1" / "sale_requests.parquet")
    pq.write_table(requests, tmp_path / "sale_requests.parquet", row_group_size)
    df = read_table(spark, str(tmp_path), "sale_requests", spread=True)
    assert ("Exchange" in _get_query_plan(df, capsys)) == (
        is_shuffled and spark.sparkContext.defaultParallelism > 2
    )
    assert df.count() == len(requests)


def test_shuffle_partitions_scale_with_input_unless_explicitly_configured(
    spark, recorded, monkeypatch
):
    session = spark.newSession()
    cores = spark.sparkContext.defaultParallelism
    data_dir = recorded / "sf0.1"
    session.conf.unset(PARTITIONS_SETTING)

    def get_partition_count(read_fn, table: str, **options) -> int:
        read_fn(prepare(session), str(data_dir), table, **options)
        return int(session.conf.get(PARTITIONS_SETTING))

    assert get_partition_count(read_table, "purchase_events") == cores
    size = (data_dir / "purchase_events.parquet").stat().st_size
    monkeypatch.setattr("tillstream.session.PARTITION_BYTES", size // (3 * cores))
    assert get_partition_count(stream_table, "purchase_events") == cores
    assert (
        get_partition_count(stream_table, "purchase_events", whole_backlog=True)
        == 3 * cores
    )
    assert get_partition_count(read_table, "schema_registry") == 3 * cores
    monkeypatch.setattr("tillstream.session.PARTITION_BYTES", 1)
    assert (
        get_partition_count(read_table, "purchase_events")
        == MAX_PARTITIONS_PER_CORE * cores
    )
    session.conf.set(PARTITIONS_SETTING, "5")
    assert get_partition_count(read_table, "purchase_events") == 5


def test_shared_folder_requires_checkpoint_dir_on_cluster(spark):
    assert get_shared_folder(spark) == spark.conf.get("spark.checkpoint.dir")
    cluster = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=cluster))
