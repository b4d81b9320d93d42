"""Generate small tables with far more edge cases than real data. All IDs, text and corrupt bytes are synthetic.

The data is skewed: one store, one user and one partition each hold about a third of the rows. Timestamps include
ties, out-of-order values and window boundaries. Offsets have gaps and cross the jobs' chunk boundaries.
"""

import json
import math
import random
from collections.abc import Sequence
from datetime import datetime, timedelta

from tests.support import avro
from tests.support.inputs import InputTables
from tillstream import names

_START = datetime(2025, 3, 3)
_BURST_OFFSETS = [
    timedelta(day, hours=12, minutes=28) for day in (0, 1, 6, 7, 7, 9, 13)
] + [timedelta(7, minutes=-2)]
_EDGE_CASE_IDS = [
    None,
    "",
    " store_1",
    "STORE_1",
    "störe",
    "sto\u0308re",
    "\uff5e",
    "\U0001f9fe",
    "a\0b",
    'say "hi"',
]
_EDGE_CASE_AMOUNTS = [None, math.nan, math.inf, -math.inf, 0.0, -9.5]
EDGE_CASE_TIMESTAMPS = [
    *(
        None,
        "",
        "clock not set",
        "2025-03-10",
        "2025-3-10 12:00:00",
        "2025-02-30 12:00:00",
        "2025-03-10 24:00:00",
    ),
    *(
        "2025-03-10 12:00:60",
        "2025-03-10 12:00:00\n",
        "  2025-03-10 12:00:00 ",
        "\t2025-03-10 12:00:00",
    ),
    *(
        "2025-03-10T12:00:00",
        "2025-03-10t12:00:00",
        "2025-03-10T12:00:00z",
        "2025-03-10 12:00:00.999999999Z",
    ),
    *(
        "2025-03-10T12:00:00.1234567890",
        "2025-03-10T12:00:00+18:00",
        "2025-03-10T12:00:00-18:01",
    ),
    *(
        "2025-03-10T12:00:00+05:60",
        "2025-03-10T00:10:00.5-00:30",
        "1969-12-31T23:59:59.9",
        "0000-01-01 00:00:00",
    ),
    *(
        "1741608000",
        "1741608000999",
        "17416080009",
        "0000000000",
        "-741608000",
        "١٧٤١٦٠٨٠٠٠",
        "٢٠٢٥-03-10 12:00:00",
    ),
    *(
        "2001-01-01 00:00:00",
        "1970-01-01 00:00:00",
        "1969-12-31 19:00:30",
        "1582-10-10 00:00:00",
    ),
]
# Raw JSON literals substituted for a field's value.
_EDGE_CASE_JSON_VALUES = [
    *(
        "null",
        "true",
        "false",
        "0",
        "2.0",
        "2.5",
        "-7",
        "1e2",
        "1E-2",
        "[]",
        "[1]",
        "{}",
        "[null, {}]",
        '""',
        '"x"',
    ),
    *(
        '"3"',
        '"3.0"',
        '"2.5e1"',
        '" 3"',
        '"3\\n"',
        '"+3"',
        '"03"',
        '"3."',
        '"NaN"',
        '"Infinity"',
        '"1d"',
        '"true"',
    ),
    *(
        "2147483647",
        "2147483648",
        "-2147483648",
        "-2147483649",
        '"1e39"',
        "3.4028235e38",
        "3.4028236e38",
        "1e400",
    ),
    *(
        "16777217.25",
        "1" + "0" * 45,
        "1e-46",
        "1.4e-45",
        '"\\u00e9\\ud83e\\uddfe"',
        "NaN",
        "01",
        "'x'",
    ),
]
EDGE_CASE_JSON = [
    *(
        "",
        " ",
        "null",
        "7",
        '"text"',
        "true",
        "[]",
        "[{}]",
        "{}",
        " {}\r\n\t",
        "{} x",
        "{}{}",
        "{},{}",
        "{},",
        "{}]",
    ),
    *(
        "{},0]",
        "{",
        '{"a":1,}',
        "{'a':1}",
        "\ufeff{}",
        "{}\x0b",
        '{"a":"\t"}',
        "/**/{}",
        "a=1&b=2",
        "1 2",
    ),
]
_EDGE_CASE_BYTES = [
    None,
    b"",
    b"\xff",
    b"caf\xe9",
    b"\xed\xa0\x80",
    b"a\xf0\x9f\xa7",
    b"\xc0\xaf",
    b"\0",
]
_LINES = ["straße", "ﬁn ŉ ǰ ΐ", " two\nlines ", "i İ ı", "ǆ ᾳ µ ÿ", "привет 你好"]


def populate_tables(
    tables: InputTables, parts: Sequence[int] = (0, 1, 2), seed: int = 7
) -> None:
    """Split each table into three parts and add the given ``parts``. The split is random, so any row can arrive late."""
    rng = random.Random(seed)
    sales = [
        {**position, **_random_sale(rng, position["appended_at"])}
        for position in _generate_log_positions(rng, 1500)
    ]
    sales += [
        {**rng.choice(sales), **position}
        for position in _generate_log_positions(rng, 90, first_partition=3)
    ]
    frames = [
        {**position, "msg_value": _random_frame(rng, position)}
        for position in _generate_log_positions(rng, 900)
    ]
    revenue_messages = [
        {**position, "msg_value": _random_revenue_message(rng)}
        for position in _generate_log_positions(rng, 400)
    ]
    text_messages = [
        {
            **position,
            "topic": topic,
            "msg_key": _maybe_edge_case(rng, 0.02, _EDGE_CASE_BYTES, b"k"),
            "msg_value": _random_text_message(rng),
        }
        for topic in [
            *names.WAREHOUSE_TABLES,
            "till_heartbeats",
            names.RAW_TEXT_TOPIC.upper(),
        ]
        for position in _generate_log_positions(rng, 300)
    ]
    topic_logs = {
        names.SALE_TOPIC: frames,
        names.REVENUE_TOPIC: revenue_messages,
        "": text_messages,
        "gone": frames,
    }
    rows_by_table = {
        "purchase_events": sales
        + sales[100:130]
        + sales[110:115]
        + [sales[7]] * 300
        + rng.sample(sales, 60),
        "sale_frames": frames,
        "sale_requests": [_random_request(rng, rng.choice(sales)) for _ in range(1500)],
        "text_messages": text_messages + rng.sample(text_messages, 200),
        "revenue_messages": revenue_messages,
        "offset_commits": [
            _commit(rng, {"topic": topic, **rng.choice(log)})
            for topic, log in topic_logs.items()
            for _ in range(40)
        ],
        "schema_deployments": [_random_deployment(rng) for _ in range(200)],
    }
    for table, rows in rows_by_table.items():
        rng.shuffle(rows)
        for part in parts:
            tables.add(table, *rows[part::3])
    for part in parts:
        tables.add("schema_proposals", *rows_by_table["schema_deployments"][part::3])


def _maybe_edge_case(rng: random.Random, probability: float, edge_cases: list, default):
    return rng.choice(edge_cases) if rng.random() < probability else default


def _random_timestamp(rng: random.Random) -> datetime:
    step = rng.choice([1, 1, 5, 5, 60, 1800])
    return (
        _START
        + rng.choice(_BURST_OFFSETS)
        + timedelta(seconds=step * rng.randrange(40 if step > 5 else 150))
    )


def _generate_log_positions(rng: random.Random, count: int, first_partition: int = 0):
    for partition, offset in enumerate(
        [2**16 - 120, 2**18 - 50, 2**31 - 30], first_partition
    ):
        for timestamp in sorted(_random_timestamp(rng) for _ in range(count // 3)):
            offset += _maybe_edge_case(rng, 0.03, [2, 5, 2**18], 1)
            jitter = timedelta(
                microseconds=_maybe_edge_case(
                    rng, 0.2, [1, 999_999, -1500, -30_000_000], 0
                )
            )
            yield {
                "partition_no": partition,
                "offset_no": offset,
                "appended_at": timestamp + jitter,
            }


def _random_id(rng: random.Random, prefix: str, cardinality: int, odd_share: float):
    return _maybe_edge_case(
        rng,
        odd_share,
        _EDGE_CASE_IDS,
        f"{prefix}_{_maybe_edge_case(rng, 0.33, [0], rng.randrange(cardinality))}",
    )


def _random_sale(
    rng: random.Random, appended_at: datetime, odd_share: float = 0.06
) -> dict:
    def random_amount():
        return _maybe_edge_case(
            rng, odd_share, _EDGE_CASE_AMOUNTS, rng.randrange(60) / 10
        )

    def random_item():
        quantity = _maybe_edge_case(rng, odd_share, [None, 0, -1, 2**31 - 1], 2)
        line_item = {
            "item_id": _random_id(rng, "item", 25, odd_share),
            "price": random_amount(),
            "quantity": quantity,
        }
        return _maybe_edge_case(rng, odd_share / 2, [None], line_item)

    delay = timedelta(
        seconds=_maybe_edge_case(rng, 0.3, [-6, -5, 5, 65, 3600, 2 * 86_400], 0)
    )
    return {
        "user_id": _random_id(rng, "user", 120, odd_share),
        "transaction_id": _maybe_edge_case(
            rng, odd_share, [*_EDGE_CASE_IDS, "stuck"], f"sale_{rng.randrange(4000)}"
        ),
        "store_id": _random_id(rng, "store", 12, odd_share),
        "timestamp": _maybe_edge_case(
            rng,
            2 * odd_share,
            EDGE_CASE_TIMESTAMPS,
            str((appended_at - delay).replace(microsecond=0)),
        ),
        "total_amount": random_amount(),
        "items": _maybe_edge_case(
            rng,
            odd_share,
            [None, []],
            [random_item() for _ in range(rng.randint(1, 4))],
        ),
    }


def _random_frame(rng: random.Random, position: dict) -> bytes | None:
    sale = _random_sale(rng, position["appended_at"], odd_share=0)
    sale.update(
        till_no=rng.choice([-(2**31), 0, 300]), channel=rng.choice([None, "", "app"])
    )
    edge_case_fields = [
        {"items": []},
        {"timestamp": "soon"},
        {"total_amount": math.nan},
        {"store_id": "ö" * 200},
    ]
    sale.update(
        _maybe_edge_case(
            rng,
            0.1,
            [*edge_case_fields, {"total_amount": -math.inf}, {"store_id": ""}],
            {},
        )
    )
    layout = rng.choice(["one_block", "many_blocks", "sized_blocks"])
    frame = avro.encode_frame(rng.choice(list(avro.SALE_SCHEMAS)), sale, layout)
    byte_index = rng.randrange(len(frame))
    mutated_frame = (
        frame[:byte_index]
        + bytes([rng.choice([0, 1, 128, 255])])
        + frame[byte_index + 1 :]
    )
    bad_header_frames = [
        b"\0\0\0\0\x14" + frame[5:],
        b"\0\xff\xff\xff\xff" + frame[5:],
        b"\1" + frame[1:],
        b'{"a": 1}',
    ]
    corrupt_frames = [
        None,
        b"",
        frame[:4],
        frame[:5],
        frame[:-1],
        frame + b"more",
        *[frame[:byte_index], mutated_frame] * 4,
    ]
    return _maybe_edge_case(rng, 0.3, bad_header_frames + corrupt_frames, frame)


def _fuzz_json_object(
    rng: random.Random, fields: dict[str, str], mutation_rate: float
) -> str:
    """Build a JSON object from serialized values, randomly dropping, replacing, duplicating or renaming fields."""
    members = []
    for key, value in fields.items():
        original = (key, value)
        fuzzed = (key, rng.choice(_EDGE_CASE_JSON_VALUES))
        mutations = [
            [],
            [(key.upper(), value)],
            [fuzzed, original],
            [original, fuzzed],
            *[[fuzzed]] * 6,
        ]
        members += _maybe_edge_case(rng, mutation_rate, mutations, [original])
    return "{" + ", ".join(f'"{key}": {value}' for key, value in members) + "}"


def _random_request_body(rng: random.Random, sale: dict) -> str:
    item = {"item_id": '"item_1"', "name": '"Tea"', "price": "2.35", "quantity": "2"}
    keys = "user_id", "transaction_id", "timestamp", "store_id", "total_amount"
    fields = {key: json.dumps(sale[key]) for key in keys}
    fields["items"] = (
        "["
        + ",".join(_fuzz_json_object(rng, item, 0.08) for _ in range(rng.randint(1, 3)))
        + "]"
    )
    return _maybe_edge_case(
        rng, 0.08, EDGE_CASE_JSON, _fuzz_json_object(rng, fields, 0.05)
    )


def _random_request(rng: random.Random, sale: dict) -> dict:
    latency = timedelta(
        microseconds=rng.choice([-1, 0, 1999, 20_000_000, 300_000_000, 300_000_001])
    )
    payload = _maybe_edge_case(
        rng, 0.3, [{**sale, "transaction_id": f"lost_{rng.randrange(150)}"}], sale
    )
    body = _maybe_edge_case(rng, 0.01, [None], _random_request_body(rng, payload))
    return {
        "received_at": sale["appended_at"] - latency,
        "sender": _random_id(rng, "till", 4, 0.1),
        "body": body,
    }


def _random_text_message(rng: random.Random) -> bytes | None:
    text = _maybe_edge_case(
        rng, 0.3, _LINES, _random_request_body(rng, _random_sale(rng, _START))
    )
    return _maybe_edge_case(rng, 0.04, _EDGE_CASE_BYTES, text.encode())


def _random_revenue_message(rng: random.Random) -> bytes | None:
    window_end = _maybe_edge_case(
        rng,
        0.1,
        EDGE_CASE_TIMESTAMPS,
        str(_START + timedelta(minutes=rng.randrange(20))),
    )
    fields = {
        "store_id": _random_id(rng, "store", 4, 0.1),
        "window_end": window_end,
        "total_revenue": rng.random(),
    }
    text = _fuzz_json_object(
        rng, {key: json.dumps(value) for key, value in fields.items()}, 0.1
    )
    return _maybe_edge_case(
        rng,
        0.05,
        _EDGE_CASE_BYTES,
        _maybe_edge_case(rng, 0.1, EDGE_CASE_JSON, text).encode(),
    )


def _commit(rng: random.Random, record: dict) -> dict:
    return {
        "group_id": rng.choice([names.DASHBOARD_GROUP, "other"]),
        "topic": record["topic"],
        "partition_no": record["partition_no"] or 9,
        "next_offset": record["offset_no"] + rng.choice([0, 1, 40]),
        "committed_at": _maybe_edge_case(
            rng, 0.3, [_START, _START + timedelta(days=30)], record["appended_at"]
        ),
    }


def _random_deployment(rng: random.Random) -> dict:
    schema = rng.choice(
        [
            *avro.SALE_SCHEMAS.values(),
            *({"type": "fixed", "size": [n, 1]} for n in range(6)),
        ]
    )
    schema_text = json.dumps(
        schema, indent=rng.choice([None, 2]), sort_keys=rng.random() < 0.5
    )
    near_duplicates = [
        '{"n": 1}',
        '{"n": 1.0}',
        '{"n": 1e0}',
        '{"\\u006e": 1}',
        '{"n": 2, "n": 1}',
        '{"n": "1"}',
        '{"n": true}',
    ]
    return {
        "subject": _maybe_edge_case(
            rng,
            0.5,
            ["new-value", "New-value", "", "refunds-value"],
            names.SALE_SUBJECT,
        ),
        "schema_text": _maybe_edge_case(
            rng, 0.4, [None, *EDGE_CASE_JSON, *near_duplicates * 3], schema_text
        ),
        "submitted_at": _START + timedelta(seconds=20 * rng.randrange(30)),
    }
