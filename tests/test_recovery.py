"""Test that jobs restarted after a crash between writes neither lose nor duplicate data."""

import pytest
from pyspark.sql import functions as F

from tests.support import odd_tables
from tests.support.compare import collect_sorted_rows
from tests.support.crashes import crash_after_writes, fail_first_task_attempts
from tests.support.expected import assert_matches_reference
from tests.support.inputs import at, request, sale
from tillstream import schemas
from tillstream.catalog import JOBS
from tillstream.operators.sales import filter_timestamped_sales
from tillstream.operators.windows import tumbling_revenue, with_watermark
from tillstream.sources.tables import read_table, stream_table


@pytest.mark.parametrize(
    "name, writes",
    [
        ("store_revenue_stream", 3),
        ("sales_end_to_end", 1),
        ("store_revenue_backfill", 2),
        ("revenue_alerts_resume", 4),
        ("warehouse_fail_fast", 2),
        ("event_time_recovery", 1),
        ("store_revenue_deduplicated", 1),
        ("sale_history_feed", 2),
    ],
)
def test_rerun_after_crash_matches_reference_result(spark, inputs, work, name, writes):
    job = JOBS[name]
    inputs.register_sale_schemas()
    odd_tables.populate_tables(inputs)
    with crash_after_writes(writes):
        job(spark, inputs.dir, work)
    assert_matches_reference(job, job(spark, inputs.dir, work), inputs.dir)


def test_undelivered_sale_is_queued_once_with_full_payload(spark, inputs, work):
    lost, delivered, lost_later = (
        sale(transaction_id=name) for name in ("lost", "delivered", "lost later")
    )
    inputs.add("purchase_events", delivered)
    for batch in ([lost, lost, delivered], [lost, lost_later]):
        inputs.add("sale_requests", *map(request, batch))
        JOBS["undelivered_sales_replay"](spark, inputs.dir, work)
    basket = (("item_1", 1.0, 1),)
    queue_df = work.log("replay_queue", schemas.SALE_SCHEMA).read()
    assert collect_sorted_rows(queue_df, "transaction_id", "items") == [
        ("lost", basket),
        ("lost later", basket),
    ]


def test_sinks_commit_output_only_from_successful_task_attempts(spark, inputs, work):
    inputs.add("text_messages", *({"msg_value": bytes([i])} for i in range(40)))
    records_df = read_table(spark, inputs.dir, "text_messages").repartition(3)
    log = work.log("log", schemas.TOPIC_RECORD_SCHEMA)
    topic = work.topic("topic")
    table = work.daily_table("table", schemas.TOPIC_RECORD_SCHEMA)
    log.append(fail_first_task_attempts(records_df), 0)
    topic.append(fail_first_task_attempts(records_df), 0)
    table.insert(fail_first_task_attempts(records_df))
    for sink in (log, topic, table):
        assert collect_sorted_rows(sink.read(), "msg_value") == collect_sorted_rows(
            records_df, "msg_value"
        )
        assert len(set(collect_sorted_rows(sink.read(), *schemas.RECORD_KEY))) == 40


def test_window_state_is_not_double_counted_on_task_retry(
    spark, inputs, work, settings
):
    settings({"spark.sql.shuffle.partitions": "2"})
    sales_df = filter_timestamped_sales(
        stream_table(spark, inputs.dir, "purchase_events", whole_backlog=True)
    )
    for batch in ([sale(10, 1.0), sale(65, 2.0)], [sale(70, 4.0), sale(125)]):
        inputs.add("purchase_events", *batch)
        log = work.write_stream(
            "revenue",
            fail_first_task_attempts(tumbling_revenue(with_watermark(sales_df))),
        )
    assert collect_sorted_rows(log.read()) == [("A", at(60), 1.0), ("A", at(120), 6.0)]


def test_keyed_table_ignores_replayed_batches_and_defers_compaction(
    spark, work, capsys
):
    def sum_totals(grouped):
        return grouped.agg(F.sum("total").alias("total"))

    table = work.keyed_table("totals", "id bigint, total bigint", ["id"], sum_totals)
    for batch_id, num_keys in [(0, 5000), (1, 2), (0, 5000), (2, 1), (2, 1)]:
        table.upsert(spark.range(num_keys).withColumn("total", F.lit(1)), batch_id)
    assert collect_sorted_rows(table.read().filter("id < 3")) == [
        (0, 3),
        (1, 2),
        (2, 1),
    ]
    assert [name.partition(".")[2] for name in table.folder.names()] == [
        "snapshot",
        "changes",
        "changes",
    ]
    table.read().explain()
    plan = capsys.readouterr().out
    assert (
        "LeftAnti, BuildRight" in plan
        and "LeftSemi, BuildRight" in plan
        and plan.count("hashpartitioning") == 1
    )


def test_job_rejects_workspace_owned_by_another_job(spark, inputs, work):
    JOBS["sale_intake"](spark, inputs.dir, work)
    with pytest.raises(ValueError, match="workspace of sale_intake"):
        JOBS["request_conform"](spark, inputs.dir, work)
