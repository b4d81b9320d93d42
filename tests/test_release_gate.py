"""Test Avro schema validation, schema compatibility and how the release gate handles a sequence of proposals."""

import json

import pytest

from tests.support.compare import collect_sorted_rows
from tillstream.functions.avro_resolution import diff_schemas
from tillstream.functions.avro_types import parse_schema
from tillstream.plans.release_gate import release
from tillstream.sources.tables import read_table


def _record(*fields: dict, name: str = "Sale", **attrs) -> dict:
    return {"type": "record", "name": name, "fields": list(fields), **attrs}


def _field(field_type, name: str = "a", **attrs) -> dict:
    return {"name": name, "type": field_type, **attrs}


def _enum(symbols: str, **attrs) -> dict:
    return {"type": "enum", "name": "Kind", "symbols": list(symbols), **attrs}


def _recursive_record(field_type: str) -> dict:
    return _record(
        _field(field_type), _field(["null", "Sale"], "next"), namespace="shop"
    )


# Each case is (old schema, new schema, breaks new readers, breaks old readers).
SCHEMA_EVOLUTION_CASES = {
    "symbol removed": (_enum("AB"), _enum("A"), True, False),
    "symbol removed, with a default": (
        _enum("AB"),
        _enum("A", default="A"),
        False,
        False,
    ),
    "symbol added": (_enum("A"), _enum("BA"), False, True),
    "record renamed": (_record(), _record(name="Order"), True, True),
    "record renamed, with an alias": (
        _record(),
        _record(name="Order", aliases=["Sale"]),
        False,
        True,
    ),
    "namespace changed": (_record(namespace="a"), _record(name="b.Sale"), False, False),
    "field renamed": (_record(_field("int")), _record(_field("int", "b")), True, True),
    "field renamed, with an alias": (
        _record(_field("int")),
        _record(_field("int", "b", aliases=["a"])),
        False,
        True,
    ),
    "branch removed": (["null", "int", "string"], ["null", "long"], True, True),
    "map narrowed": (
        {"type": "map", "values": "long"},
        {"type": "map", "values": "int"},
        True,
        False,
    ),
    "size changed": (
        *({"type": "fixed", "name": "Code", "size": size} for size in (2, 3)),
        True,
        True,
    ),
    "recursive record widened": (
        _recursive_record("int"),
        _recursive_record("double"),
        False,
        True,
    ),
}


@pytest.mark.parametrize("step", SCHEMA_EVOLUTION_CASES)
def test_schema_diff_detects_breaking_changes(step):
    old_schema, new_schema, *expected = SCHEMA_EVOLUTION_CASES[step]
    diffs = list(
        diff_schemas(
            parse_schema(json.dumps(old_schema)), parse_schema(json.dumps(new_schema))
        )
    )
    assert [
        any(diff.breaks_new_readers for diff in diffs),
        any(diff.breaks_old_readers for diff in diffs),
    ] == expected


@pytest.mark.parametrize(
    "schema",
    [
        {},
        {"type": "record", "name": "Sale"},
        {"type": "array"},
        _record(_field("integer")),
        _record(_field("int"), _field("long")),
        _record(_field(["int", "int"])),
        _record(_field([["int"]])),
        _record(_field(_record())),
        _record(name="1st"),
        _enum("AA"),
        _enum("A", default="B"),
    ],
)
def test_invalid_schema_is_rejected(schema):
    with pytest.raises(ValueError):
        parse_schema(json.dumps(schema))


def test_rejected_schema_leaves_registry_unchanged_and_can_be_registered_later(
    spark, inputs, work
):
    initial, optional, required = map(
        json.dumps,
        [_record(), _record(_field("int", default=0)), _record(_field("int"))],
    )
    inputs.add(
        "schema_registry",
        {"schema_id": 7, "subject": "a", "version_no": 3, "schema_text": initial},
    )
    schema_texts = [
        required,
        '{"type": "what"}',
        optional,
        required,
        optional,
        initial,
        None,
    ]
    inputs.add(
        "schema_proposals",
        *({"subject": "a", "schema_text": text} for text in schema_texts),
    )
    registry = work.registry(inputs.dir)
    report_df = release(
        read_table(spark, inputs.dir, "schema_proposals"), registry, work
    )
    assert [row[2:] for row in collect_sorted_rows(report_df)] == [
        ("refused", None, None, "cannot read version 3: $.a is added"),
        ("invalid", None, None, 'unknown or incomplete type: "what"'),
        ("registered", 4, 8, None),
        ("registered", 5, 9, None),
        ("exists", 4, 8, None),
        ("exists", 3, 7, None),
        ("invalid", None, None, "not one JSON object"),
    ]
    assert collect_sorted_rows(registry.read()) == [
        (7, "a", 3, initial),
        (8, "a", 4, optional),
        (9, "a", 5, required),
    ]


def test_large_subject_is_processed_in_bounded_arrow_batches(
    spark, inputs, work, monkeypatch
):
    # Synthetic doc attributes pad the proposals to 12 MB in total.
    schema_texts = [json.dumps(_record(doc=f"{i:04}" * 5_000)) for i in range(300)]
    inputs.add(
        "schema_proposals",
        *({"subject": "a", "schema_text": text} for text in schema_texts * 2),
    )
    proposals_df = read_table(spark, inputs.dir, "schema_proposals")
    map_in_arrow = type(proposals_df).mapInArrow

    def check_batch_size(batch):
        if batch.nbytes > 2 << 20:
            raise ValueError(f"a batch of {batch.nbytes} bytes")
        return batch

    def map_with_size_check(df, func, schema):
        return map_in_arrow(
            df, lambda batches: func(map(check_batch_size, batches)), schema
        )

    monkeypatch.setattr(type(proposals_df), "mapInArrow", map_with_size_check)
    report_df = release(proposals_df, work.registry(inputs.dir), work)
    expected = [
        (i, "registered" if i < 300 else "exists", i % 300 + 1) for i in range(600)
    ]
    assert (
        sorted(collect_sorted_rows(report_df, "deployment_id", "action", "version_no"))
        == expected
    )
    assert spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch", None) is None
