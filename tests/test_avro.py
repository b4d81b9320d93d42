"""Tests for Avro encoding, decoding and how the jobs handle sale schema evolution."""

import json
import math
import time
from dataclasses import replace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tests.support import avro
from tests.support.compare import assert_same_rows, collect_sorted_rows
from tests.support.inputs import at, framed, request, sale, make_schema_version_row
from tillstream import names, schemas
from tillstream.functions.avro_decode import decode
from tillstream.functions.avro_encode import encode
from tillstream.functions.avro_schema import parse_record_schema, spark_type
from tillstream.operators.frames import DEAD_LETTER_FRAME_SCHEMA
from tillstream.plans.compatibility import schema_compatibility_audit
from tillstream.plans.deployment import deploy_text, schema_deploy
from tillstream.streaming.documents import (
    document_sink,
    get_folder_collection,
    frame_dead_letters,
)
from tillstream.streaming.intake import get_quarantine_logs, sale_publish
from tillstream.streaming.redrive import frame_json_redrive
from tillstream.streaming.revenue import store_revenue_stream


def _record_schema(**fields) -> dict:
    return avro.sale_schema(
        *({"name": name, "type": avro_type} for name, avro_type in fields.items())
    )


def _encode_rows(spark, record_schema: dict, rows: list[tuple]):
    schema = parse_record_schema(json.dumps(record_schema))
    spark_schema = spark_type(schema)
    return (
        spark.createDataFrame(rows, spark_schema).select(
            encode(F.struct("*"), spark_schema, schema).alias("body")
        ),
        schema,
    )


def test_encoding_matches_avro_spec_examples(spark):
    record_schema = _record_schema(
        a="long", b="string", c={"type": "array", "items": "long"}, d=["null", "string"]
    )
    encoded_df, _ = _encode_rows(
        spark,
        record_schema,
        [(27, "foo", [3, 27], "a"), (64, "", [], None), (-64, "", [], None)],
    )
    assert [body.hex(" ") for (body,) in collect_sorted_rows(encoded_df)] == [
        "36 06 66 6f 6f 04 06 36 00 02 02 61",
        "7f 00 00 00",
        "80 01 00 00 00",
    ]


def test_all_types_round_trip_and_truncated_records_decode_to_null(spark):
    record_schema = _record_schema(
        flag="boolean",
        small="int",
        large={"type": "long", "logicalType": "timestamp-millis"},
        narrow="float",
        wide="double",
        raw="bytes",
        kind={"type": "enum", "name": "shop.Kind", "symbols": ["CASH", "CARD"]},
        again=["Kind", "null"],
        tags={"type": "map", "values": {"type": "array", "items": ["null", "string"]}},
        code={"type": "fixed", "name": "Code", "size": 2},
    )
    rows = [
        (
            True,
            2**31 - 1,
            -(2**63),
            math.inf,
            5e-324,
            b"\xff\0",
            "CARD",
            None,
            {"ö": ["x" * 20_000, None]},
            b"\0\x80",
        ),
        (False, -(2**31), 2**63 - 1, math.nan, -1.5, b"", "CASH", "CARD", {}, b"ab"),
        (
            False,
            8192,
            0,
            -0.25,
            0.1,
            b"\xed\xa0\x80",
            "CASH",
            "CASH",
            {"a": [], "b": [""] * 300},
            b"\0\0",
        ),
    ]
    encoded_df, schema = _encode_rows(spark, record_schema, rows)

    def decode_column(body_col):
        return encoded_df.select(
            decode(body_col, F.lit(1), {1: schema}, spark_type(schema)).alias("record")
        )

    expected = [(*row[:8], list(row[8].items()), row[9]) for row in rows]
    assert_same_rows(decode_column(F.col("body")).select("record.*"), expected)
    assert (
        collect_sorted_rows(decode_column(F.substring("body", 1, F.length("body") - 1)))
        == [(None,)] * 3
    )


@pytest.mark.parametrize("shape", ["store_id string", schemas.SALE_SCHEMA])
def test_large_items_array_is_decoded_and_validated_without_stalling_batch(
    spark, shape
):
    schema = parse_record_schema(json.dumps(avro.SALE_SCHEMAS[11]))
    items = [
        {"item_id": f"item_{i}", "price": 1.5, "quantity": i} for i in range(50_000)
    ]
    small_body, large_body = (
        avro.write(avro.SALE_SCHEMAS[11], sale(items=basket))
        for basket in (items[:2], items)
    )

    def time_decode(bodies: list[bytes]) -> tuple[float, list]:
        df = spark.createDataFrame(zip(bodies), "body binary").coalesce(1)
        start_time = time.monotonic()
        arrow_table = df.select(
            decode(F.col("body"), F.lit(1), {1: schema}, StructType.fromDDL(shape))
        ).toArrow()
        return time.monotonic() - start_time, arrow_table[0].to_pylist()

    baseline, _ = time_decode([small_body] * 1000)
    elapsed, records = time_decode(
        [
            *[small_body] * 1000,
            large_body,
            large_body.replace(b"item_40000", b"item_4000\xff"),
            large_body[:-9],
        ]
    )
    assert elapsed < baseline + 3
    assert [record and record["store_id"] for record in records[999:]] == [
        "A",
        "A",
        None,
        None,
    ]
    assert records[1000].get("items", items) == items


def test_record_with_null_required_value_encodes_to_null(spark):
    record_schema = _record_schema(a="int", b={"type": "array", "items": "float"})
    encoded_df, _ = _encode_rows(
        spark, record_schema, [(None, []), (1, None), (1, [1.0, None])]
    )
    assert collect_sorted_rows(encoded_df) == [(None,)] * 3


@pytest.mark.parametrize(
    "schema",
    [
        "string",
        {},
        _record_schema(),
        _record_schema(a=["int", "string"]),
        _record_schema(a="Sale"),
    ],
)
def test_rejects_schema_not_convertible_to_spark_struct(schema):
    with pytest.raises(ValueError):
        parse_record_schema(json.dumps(schema))


def test_registered_schema_is_required_to_publish_but_not_to_read(spark, inputs):
    inputs.add("sale_frames", framed(sale()))
    with pytest.raises(LookupError, match=names.SALE_SUBJECT):
        sale_publish(spark, inputs.dir)
    assert collect_sorted_rows(frame_dead_letters(spark, inputs.dir), "reason") == [
        ("unknown_schema",)
    ]


def test_rejects_sale_that_cannot_be_encoded_with_schema(spark, inputs, work):
    store_enum_schema = _record_schema(
        store_id={"type": "enum", "name": "Store", "symbols": ["A"]}
    )
    inputs.add("schema_registry", make_schema_version_row(1, 5, store_enum_schema))
    inputs.add("sale_requests", request(sale()), request(sale(store_id="B")))
    assert collect_sorted_rows(sale_publish(spark, inputs.dir, work)) == [
        (0, 5, "000000000500")
    ]
    assert collect_sorted_rows(work.topic(names.SALE_TOPIC).read(), "msg_key") == [
        (None,)
    ]
    rejected_df = get_quarantine_logs(work)["rejected"].read()
    assert collect_sorted_rows(rejected_df, "request_id", "status_code", "faults") == [
        (1, 500, (("$", "encoding"),))
    ]


def test_running_stream_picks_up_new_schema_version_and_tolerates_invalid_one(
    spark, inputs, work
):
    inputs.add(
        "schema_registry",
        make_schema_version_row(1, 11, avro.SALE_SCHEMAS[11]),
        make_schema_version_row(2, 12, {"type": "nonsense"}),
    )
    inputs.add("sale_frames", framed(sale()))
    live_workspace = replace(work, interval_ms=200)
    document_sink(spark, inputs.dir, live_workspace)
    live_workspace.streams[0].processAllAvailable()

    evolved_schema = avro.sale_schema(
        {"name": "points", "type": "int", "default": 0},
        *avro.SALE_SCHEMAS[11]["fields"],
    )
    deploy_text(
        names.SALE_SUBJECT, json.dumps(evolved_schema), work.registry(inputs.dir), work
    )
    inputs.add(
        "sale_frames",
        {"msg_value": b"\0\0\0\0\x0d" + avro.write(evolved_schema, sale(points=40))},
    )
    live_workspace.streams[0].processAllAvailable()
    documents_df = get_folder_collection(work).read_all_fields()
    assert collect_sorted_rows(documents_df, "version_no", "store_id", "points") == [
        (1, "A", None),
        (3, "A", 40),
    ]


def test_numeric_amounts_are_summed_and_non_numeric_amounts_are_dead_lettered(
    spark, inputs, work
):
    for schema_id, (avro_type, amount) in enumerate(
        {"float": 1.0, "int": 2, "string": "four"}.items(), 1
    ):
        schema = _record_schema(
            store_id="string", timestamp="string", total_amount=avro_type
        )
        inputs.add(
            "schema_registry", make_schema_version_row(schema_id, schema_id, schema)
        )
        bodies = (avro.write(schema, sale(seconds, amount)) for seconds in (0, 65))
        inputs.add(
            "sale_frames",
            *({"msg_value": schema_id.to_bytes(5, "big") + body} for body in bodies),
        )
    assert collect_sorted_rows(
        store_revenue_stream(spark, inputs.dir, work), "total_revenue"
    ) == [(3.0,)]
    assert (
        collect_sorted_rows(
            work.log("uncounted_frames", DEAD_LETTER_FRAME_SCHEMA).read(),
            "schema_id",
            "reason",
        )
        == [(3, "bad_body")] * 2
    )


def test_deployment_preserves_existing_ids_assigns_new_ids_and_is_idempotent(
    spark, inputs, work
):
    inputs.add(
        "schema_registry",
        {"schema_id": 7, "subject": "a", "version_no": 4, "schema_text": '{"n": 1}'},
    )
    submissions = [("a", '{"n":1}'), ("b", "{}"), ("a", '{"n": 1e400}'), ("a", "{")]
    inputs.add(
        "schema_deployments",
        *({"subject": subject, "schema_text": text} for subject, text in submissions),
    )
    first_run, second_run = (
        collect_sorted_rows(
            schema_deploy(spark, inputs.dir, work), "deployment_id", "action"
        )
        for _ in range(2)
    )
    assert [action for _, action in first_run] == [
        "exists",
        "registered",
        "registered",
        "failed",
    ]
    assert [action for _, action in second_run] == [
        "exists",
        "exists",
        "exists",
        "failed",
    ]
    registry = work.registry(inputs.dir)
    assert collect_sorted_rows(registry.read()) == [
        (7, "a", 4, '{"n": 1}'),
        (8, "b", 1, "{}"),
        (9, "a", 5, '{"n": 1e400}'),
    ]
    assert registry.deployed.version() == 1


def test_schema_ids_are_consecutive_in_submission_order(spark, inputs, work):
    inputs.add(
        "schema_registry",
        {"schema_id": 7, "subject": "a", "version_no": 1, "schema_text": "{}"},
    )
    deployments = (
        {"subject": "a", "schema_text": f'{{"n": {n}}}', "submitted_at": at(-25 * n)}
        for n in range(50)
    )
    inputs.add("schema_deployments", *deployments)
    schema_deploy(spark, inputs.dir, work)
    versions, ids = zip(
        *collect_sorted_rows(
            work.registry(inputs.dir).read(), "version_no", "schema_id"
        )
    )
    assert versions == tuple(range(1, 52)) and ids == tuple(range(7, 58))


def test_json_numbers_in_schemas_are_compared_by_value(spark, inputs):
    equivalent_groups = [
        ["1e10", "10000000000", "100.0E8"],
        ["1e-4", "0.00010"],
        ["0", "-0.0", "0e5"],
        ["-1e10"],
        ['"1e10"'],
    ]
    equivalent_groups += [["9007199254740993"], ["9007199254740992"], ["100"], ["1"]]
    cases = [
        (f'{{"n": [{literal}]}}', version)
        for version, literals in enumerate(equivalent_groups, 1)
        for literal in literals
    ]
    inputs.add(
        "schema_deployments",
        *({"subject": "a", "schema_text": text} for text, _ in cases),
    )
    actual = collect_sorted_rows(
        schema_deploy(spark, inputs.dir), "deployment_id", "version_no"
    )
    assert actual == list(enumerate(version for _, version in cases))


def test_reader_and_publisher_handle_ten_thousand_schema_versions(spark, inputs):
    versions = (
        make_schema_version_row(version_no, version_no, avro.SALE_SCHEMAS[11])
        for version_no in range(1, 10_002)
    )
    inputs.add("schema_registry", *versions)
    inputs.add("sale_frames", framed(sale()))
    inputs.add("sale_requests", request(sale()))
    assert collect_sorted_rows(document_sink(spark, inputs.dir), "store_id") == [("A",)]
    assert collect_sorted_rows(sale_publish(spark, inputs.dir), "schema_id") == [
        (10_001,)
    ]


def test_compatibility_audit_follows_schema_resolution_rules(spark, inputs, work):
    def make_items_schema(**fields) -> dict:
        return {"type": "array", "items": {**_record_schema(**fields), "name": "Item"}}

    schema_v1 = _record_schema(
        till="int", note="string", items=make_items_schema(price="float", code="string")
    )
    card_schema = {**_record_schema(number="string"), "name": "Card"}
    schema_v2 = _record_schema(
        till="long",
        note=["null", "string"],
        items=make_items_schema(price="string"),
        card=card_schema,
    )
    schema_v3 = avro.sale_schema(
        *schema_v2["fields"],
        {"name": "channel", "type": ["null", "string"], "default": None},
    )
    inputs.add(
        "schema_registry",
        make_schema_version_row(1, 1, schema_v1),
        make_schema_version_row(2, 2, schema_v2),
    )
    subjects = [names.SALE_SUBJECT, "first-of-its-subject"]
    inputs.add(
        "schema_deployments",
        *(
            {"subject": subject, "schema_text": json.dumps(schema_v3)}
            for subject in subjects
        ),
    )
    assert collect_sorted_rows(
        schema_compatibility_audit(spark, inputs.dir, work).drop("subject")
    ) == [
        (2, "$.card", "added", None, "record Card", True, False),
        (2, "$.items[].code", "removed", "string", None, False, True),
        (2, "$.items[].price", "retyped", "float", "string", True, True),
        (2, "$.note", "retyped", "string", "null|string", False, True),
        (2, "$.till", "retyped", "int", "long", False, True),
        (3, "$.channel", "added", None, "null|string", False, False),
    ]
    assert work.registry(inputs.dir).read().count() == 2


def test_json_on_sale_topic_is_republished_as_avro_frame_once(spark, inputs, work):
    inputs.add("schema_registry", make_schema_version_row(1, 11, avro.SALE_SCHEMAS[11]))
    padded_json = b"\r\n\t " + json.dumps(sale(2)).encode()
    inputs.add(
        "sale_frames",
        framed(sale(1)),
        {"msg_value": padded_json},
        {"msg_value": b" {\xff"},
    )
    for _ in range(2):
        outcomes_df = frame_json_redrive(spark, inputs.dir, work)
    assert collect_sorted_rows(outcomes_df, "offset_no", "outcome") == [
        (1, "accepted"),
        (2, "malformed"),
    ]
    [message] = work.topic(names.SALE_TOPIC).read().collect()
    assert (message.msg_value, message.headers["source_offset"]) == (
        framed(sale(2))["msg_value"],
        "1",
    )
