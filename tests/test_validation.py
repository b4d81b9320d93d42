"""Tests for the intake validation rules, with one submission per rule. The invalid bodies are synthetic."""

import json
import random

import pytest

from tests.support import odd_tables
from tests.support.brute_force import validate_submission
from tests.support.compare import plain, collect_sorted_rows
from tests.support.inputs import request, sale
from tillstream.operators.validation import get_accepted_sales, validate_requests
from tillstream.streaming.intake import get_quarantine_logs, sale_intake

VALID_BODY = json.dumps(sale())


def _body_with_raw_value(key: str, raw_value: str) -> str:
    """Return an otherwise valid request body with one sale or item field set to the given raw JSON text."""
    payload = sale()
    (payload["items"][0] if key in payload["items"][0] else payload)[key] = "<here>"
    return json.dumps(payload).replace('"<here>"', raw_value)


DEEPLY_NESTED_BODY = _body_with_raw_value(
    "note", '[1,{"]":' * 950 + "-0.0" + ',"b":[]}]' * 950
)

CASES = {
    "plain": (VALID_BODY, "accepted", []),
    "white space around": (f" \t{VALID_BODY}\r\n", "accepted", []),
    "unknown key": (
        _body_with_raw_value("note", '{"deep": [1, null]}'),
        "accepted",
        [],
    ),
    "empty id": (_body_with_raw_value("user_id", '""'), "accepted", []),
    "id of digits": (_body_with_raw_value("user_id", '"123"'), "accepted", []),
    "unreadable time": (_body_with_raw_value("timestamp", '"soon"'), "accepted", []),
    "amount as text": (_body_with_raw_value("total_amount", '"1e2"'), "accepted", []),
    "amount as boolean": (_body_with_raw_value("total_amount", "true"), "accepted", []),
    "whole quantity with a point": (
        _body_with_raw_value("quantity", "2.0"),
        "accepted",
        [],
    ),
    "least quantity": (_body_with_raw_value("quantity", "-2147483648"), "accepted", []),
    "bad value overruled": (
        _body_with_raw_value("total_amount", '[], "total_amount": 1'),
        "accepted",
        [],
    ),
    "good value overruled": (
        _body_with_raw_value("total_amount", '1, "total_amount": []'),
        "malformed",
        [("total_amount", "type")],
    ),
    "no body": (None, "malformed", [("$", "not_json")]),
    "cut off": (VALID_BODY[:-1], "malformed", [("$", "not_json")]),
    "two objects": (VALID_BODY + VALID_BODY, "malformed", [("$", "not_json")]),
    "bare NaN": (
        _body_with_raw_value("price", "NaN"),
        "malformed",
        [("$", "not_json")],
    ),
    "array": (f"[{VALID_BODY}]", "malformed", [("$", "type")]),
    "number as id": (
        _body_with_raw_value("user_id", "123"),
        "malformed",
        [("user_id", "type")],
    ),
    "huge number as id": (
        _body_with_raw_value("user_id", "1e400"),
        "malformed",
        [("user_id", "type")],
    ),
    "null store": (
        _body_with_raw_value("store_id", "null"),
        "malformed",
        [("store_id", "type")],
    ),
    "key in upper case": (
        VALID_BODY.replace("store_id", "STORE_ID"),
        "malformed",
        [("store_id", "missing")],
    ),
    "empty basket": (
        _body_with_raw_value("items", "[]"),
        "malformed",
        [("items", "too_short")],
    ),
    "null item": (
        _body_with_raw_value("items", "[null]"),
        "malformed",
        [("items[0]", "type")],
    ),
    "item without name": (
        VALID_BODY.replace('"name"', '"label"'),
        "malformed",
        [("items[0].name", "missing")],
    ),
    "padded number": (
        _body_with_raw_value("price", '" 3"'),
        "malformed",
        [("items[0].price", "type")],
    ),
    "fractional quantity": (
        _body_with_raw_value("quantity", "2.5"),
        "malformed",
        [("items[0].quantity", "type")],
    ),
    "quantity beyond 32 bits": (
        _body_with_raw_value("quantity", "2147483648"),
        "rejected",
        [("items[0].quantity", "range")],
    ),
    "amount beyond 32 bits": (
        _body_with_raw_value("total_amount", "3.5e38"),
        "rejected",
        [("total_amount", "range")],
    ),
    "very deep unknown value": (
        _body_with_raw_value("note", '[{"a":' * 1100 + '"]["' + "} ]" * 1100),
        "accepted",
        [],
    ),
    "very deep broken value": (
        _body_with_raw_value("note", "[" * 1100 + "1 2" + "]" * 1100),
        "malformed",
        [("$", "not_json")],
    ),
    "very deep wrong bracket": (
        _body_with_raw_value("note", "[" * 1100 + "{]" + "]" * 1100),
        "malformed",
        [("$", "not_json")],
    ),
    "very deep and unclosed": (
        _body_with_raw_value("note", "[" * 1100 + "]" * 1099),
        "malformed",
        [("$", "not_json")],
    ),
    "very long unknown number": (
        _body_with_raw_value("note", "9" * 1100),
        "accepted",
        [],
    ),
    "very long unknown key": (_body_with_raw_value("k" * 60_000, "1"), "accepted", []),
    "very fine price": (
        _body_with_raw_value("price", "1." + "3" * 1100),
        "accepted",
        [],
    ),
    "very long quantity": (
        _body_with_raw_value("quantity", "9" * 1100),
        "rejected",
        [("items[0].quantity", "range")],
    ),
    "shape before range": (
        _body_with_raw_value("total_amount", '1e39, "user_id": 1'),
        "malformed",
        [("total_amount", "range"), ("user_id", "type")],
    ),
}


def _get_validation_results(spark, bodies) -> dict:
    validated = validate_requests(
        spark.createDataFrame([(body,) for body in bodies], "body string")
    )
    return {
        row.body: (row.outcome, sorted(plain(row.faults)))
        for row in validated.collect()
    }


@pytest.fixture(scope="module")
def verdicts(spark):
    return _get_validation_results(spark, [body for body, *_ in CASES.values()])


@pytest.mark.parametrize("case", CASES)
def test_validation_rule(verdicts, case):
    body, outcome, errors = CASES[case]
    assert verdicts[body] == (outcome, errors)


@pytest.mark.parametrize(
    "sound, count",
    [(VALID_BODY, 5000), (DEEPLY_NESTED_BODY, 300)],
    ids=["flat", "deep"],
)
def test_fuzzed_body_validation_matches_python_reference(spark, sound, count):
    rng = random.Random(3)
    fragments = [
        *'{}[],:"\\ \n0-.e',
        "",
        '"_seal":1',
        ',"_corrupt":null',
        "null",
        *odd_tables.EDGE_CASE_JSON,
    ]
    bodies = set()
    for _ in range(count):
        position = rng.randrange(len(sound) + 1)
        bodies.add(
            sound[:position]
            + rng.choice(fragments)
            + sound[position + rng.choice([0, 0, 1, 5]) :]
        )
    for body, result in _get_validation_results(spark, bodies).items():
        outcome, errors, _ = validate_submission(body)
        assert result == (outcome, sorted(errors)), body


@pytest.mark.parametrize("zero", ["-0.0", "-0.00", "-0e0", "0.0", "-0"])
def test_sign_of_zero_is_independent_of_other_fields(spark, zero):
    base_body = _body_with_raw_value("total_amount", zero).replace('"A"', r'"\"-0.0"')
    bodies = [(base_body,), (base_body.replace('"quantity": 1', '"quantity": "1"'),)]
    sales = get_accepted_sales(spark.createDataFrame(bodies, "body string")).collect()
    assert [(row.store_id, str(row.total_amount)) for row in sales] == [
        ('"-0.0', str(float(json.loads(zero))))
    ] * 2


def test_invalid_requests_are_quarantined_by_outcome_with_body_and_errors(
    spark, inputs, work
):
    overflow_body = _body_with_raw_value("quantity", "3000000000")
    inputs.add(
        "sale_requests",
        request(sale(transaction_id="t")),
        {"body": "[]"},
        {"body": overflow_body},
    )
    responses = collect_sorted_rows(sale_intake(spark, inputs.dir, work))
    assert responses == [
        (0, "accepted", 200, "t"),
        (1, "malformed", 422, None),
        (2, "rejected", 500, None),
    ]
    assert {
        outcome: collect_sorted_rows(log.read(), "body", "faults")
        for outcome, log in get_quarantine_logs(work).items()
    } == {
        "malformed": [("[]", (("$", "type"),))],
        "rejected": [(overflow_body, (("items[0].quantity", "range"),))],
    }
