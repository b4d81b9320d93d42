"""Tests for warehouse error policies and load batching. The invalid bytes are synthetic."""

import random

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tests.support import brute_force
from tests.support.compare import assert_same_rows, collect_sorted_rows
from tests.support.inputs import at
from tillstream import names
from tillstream.operators.flush import with_flush_batch
from tillstream.plans.warehouse_loads import warehouse_fail_fast
from tillstream.sources.tables import read_table
from tillstream.streaming.warehouse import (
    get_dead_letter_log,
    get_folder_tables,
    warehouse_sink,
)

GOOD = {"msg_value": b"fine"}
BAD = {"msg_key": b"store", "msg_value": b"caf\xe9"}


def test_tables_are_independently_readable_and_dead_letters_include_context(
    spark, inputs, work
):
    inputs.add(
        "text_messages",
        GOOD,
        BAD,
        {"topic": names.REJECTED_TEXT_TOPIC, "msg_value": b"refused"},
    )
    warehouse_sink(spark, inputs.dir, work)
    rejected = spark.read.parquet(
        f"{work.path}/warehouse/target_table=KAFKA_POC_RAW_SALES_REJECTED"
    )
    assert collect_sorted_rows(rejected, "offset_no", "record_content") == [
        (2, "refused")
    ]
    dead_letter = get_dead_letter_log(work).read().first()
    assert (dead_letter.msg_key, dead_letter.msg_value) == (b"store", b"caf\xe9")
    context = {
        "topic": names.RAW_TEXT_TOPIC,
        "partition": "0",
        "offset": "1",
        "stage": "value",
    }
    assert dead_letter.headers == {
        **context,
        "error": "the record's value is not valid UTF-8",
    }


def test_fail_fast_stream_stops_before_bad_batch_and_resumes_with_error_tolerance(
    spark, inputs, work
):
    inputs.add("text_messages", GOOD, BAD)
    with pytest.raises(StreamingQueryException, match="not valid UTF-8, offset: 1"):
        warehouse_sink(spark, inputs.dir, work, tolerate_errors=False)
    assert get_folder_tables(work).read().isEmpty()
    assert collect_sorted_rows(
        warehouse_sink(spark, inputs.dir, work), "offset_no"
    ) == [(0,)]


def test_fail_fast_load_logs_first_bad_record_and_halts_its_partition(
    spark, inputs, work
):
    inputs.add("text_messages", GOOD, BAD, GOOD, BAD, {**GOOD, "partition_no": 1})
    warehouse_fail_fast(spark, inputs.dir, work)
    assert collect_sorted_rows(
        get_folder_tables(work).read(), "partition_no", "offset_no"
    ) == [(0, 0), (1, 4)]
    errors = work.table(
        "halting_errors", "failed_offset bigint, error_message string, msg_value binary"
    ).read()
    assert collect_sorted_rows(errors) == [
        (1, "the record's value is not valid UTF-8", b"caf\xe9")
    ]


@pytest.mark.parametrize(
    "max_records, flush_seconds, chunk_bits",
    [(100, 10, 3), (7, 2.5, 5), (1, 10, 4), (40, 1e6, 4)],
)
def test_flush_batches_are_independent_of_chunk_boundaries(
    spark, inputs, max_records, flush_seconds, chunk_bits
):
    rng = random.Random(max_records)
    timestamps = (at(i / 4 + rng.choice([0, 0, 0, 1, -20])) for i in range(500))
    inputs.add(
        "text_messages",
        *(
            {"appended_at": ts, "partition_no": rng.choice([0, 0, 1])}
            for ts in timestamps
        ),
    )
    batched = with_flush_batch(
        read_table(spark, inputs.dir, "text_messages"),
        max_records,
        flush_seconds,
        chunk_bits,
    )
    batches = batched.groupBy("topic", "partition_no", "first_offset").agg(
        F.max("offset_no"), F.count("*")
    )
    expected = brute_force.warehouse_flush_batches(
        inputs.dir, max_records, flush_seconds
    )
    assert_same_rows(batches, [batch[:5] for batch in expected])
