"""The results of the jobs that SQL cannot state, worked out row by row in plain Python."""

import io
import json
import math
import re
from collections import Counter, defaultdict
from datetime import UTC, datetime, timedelta

import numpy as np

from tests.support import avro, resolution
from tests.support.inputs import load
from tillstream import names

REFERENCE_IMPLEMENTATIONS = {}

_SALE_STRING_FIELDS = dict.fromkeys(
    ["user_id", "transaction_id", "store_id", "timestamp"], str
)
_SALE_FIELD_TYPES = {**_SALE_STRING_FIELDS, "total_amount": float, "items": list}
_ITEM_FIELD_TYPES = {"item_id": str, "name": str, "price": float, "quantity": int}
_JSON_TYPES = {
    str: "string",
    float: "number",
    bool: "boolean",
    type(None): "null",
    list: "array",
    dict: "object",
}
_INVALID_JSON = object()


def answer(function):
    """Register a function of the data folder as the answer to the job of the same name."""
    REFERENCE_IMPLEMENTATIONS[function.__name__] = function
    return function


def parse_json(text: str | bytes | None):
    def refuse(constant):
        raise ValueError(constant)

    try:
        return json.loads(
            text.decode() if isinstance(text, bytes) else text,
            parse_int=float,
            parse_constant=refuse,
        )
    except (TypeError, ValueError):
        return _INVALID_JSON


def event_time(text: str | None) -> datetime | None:
    try:
        return (
            datetime.fromisoformat(text)
            if re.fullmatch(r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d", text or "")
            else None
        )
    except ValueError:
        return None


def to_float32(number: float) -> float:
    with np.errstate(over="ignore"):
        return float(np.float32(number))


def position(row: dict) -> tuple:
    return row["partition_no"], row["offset_no"]


def deduplicate_records(rows: list[dict]) -> list[dict]:
    return list({(row.get("topic"), position(row)): row for row in rows}.values())


def validate_submission(body: str | None) -> tuple[str, list[tuple], dict | None]:
    """A submission's outcome, its faults and, if accepted, its values."""
    faults = []

    def field(sent: dict, key: str, kind: type, path: str):
        value = sent.get(key)
        is_numeral = (
            isinstance(value, str)
            and value == value.strip()
            and type(parse_json(value)) is float
        )
        if kind in (float, int) and (is_numeral or isinstance(value, bool)):
            value = float(value)
        if key not in sent:
            faults.append((path, "missing"))
        elif type(value) is not (float if kind is int else kind):
            faults.append((path, "type"))
        elif kind is int and math.isfinite(value) and not value.is_integer():
            faults.append((path, "type"))
        elif (kind is int and not -(2**31) <= value < 2**31) or (
            kind is float and math.isinf(to_float32(value))
        ):
            faults.append((path, "range"))
        elif value == []:
            faults.append((path, "too_short"))
        elif kind is list:
            return [
                whole(item, _ITEM_FIELD_TYPES, f"items[{place}]")
                for place, item in enumerate(value)
            ]
        return value

    def whole(sent, keys: dict, path: str):
        if not isinstance(sent, dict):
            return faults.append(
                (path, "not_json" if sent is _INVALID_JSON else "type")
            )
        return {
            key: field(sent, key, kind, f"{path}.{key}".removeprefix("$."))
            for key, kind in keys.items()
        }

    values = whole(parse_json(body), _SALE_FIELD_TYPES, "$")
    if not faults:
        return "accepted", faults, values
    return (
        "rejected" if all(error == "range" for _, error in faults) else "malformed",
        faults,
        None,
    )


def _conform_sale(values: dict) -> dict:
    items = [
        {
            "item_id": item["item_id"],
            "price": to_float32(item["price"]),
            "quantity": int(item["quantity"]),
        }
        for item in values["items"]
    ]
    return {
        **values,
        "total_amount": to_float32(values["total_amount"]),
        "items": items,
    }


def _iter_accepted_requests(data_dir: str):
    """Each accepted request with its conformed sale."""
    for request in load(data_dir, "sale_requests"):
        if values := validate_submission(request["body"])[2]:
            yield request, _conform_sale(values)


def _get_latest_schema_version(data_dir: str) -> dict:
    versions = [
        row
        for row in load(data_dir, "schema_registry")
        if row["subject"] == names.SALE_SUBJECT
    ]
    return max(versions, key=lambda row: row["version_no"])


def _encode_frame_hex(version: dict, sale: dict) -> str:
    body = avro.write(json.loads(version["schema_text"]), sale)
    return (b"\0" + version["schema_id"].to_bytes(4, "big") + body).hex().upper()


def _decode_frames(data_dir: str):
    """Each frame with its schema id, its registry row, and its sale or else the reason why it has none."""
    registry = {row["schema_id"]: row for row in load(data_dir, "schema_registry")}
    for row in load(data_dir, "sale_frames"):
        value = row["msg_value"]
        if value is None or len(value) < 5 or value[0]:
            yield row, None, None, (
                "null_value"
                if value is None
                else "too_short" if len(value) < 5 else "bad_magic"
            )
            continue
        schema_id = int.from_bytes(value[1:5], "big")
        version = registry.get(schema_id)
        if not version or version["subject"] != names.SALE_SUBJECT:
            yield row, schema_id, version, (
                "wrong_subject" if version else "unknown_schema"
            )
            continue
        try:
            yield row, schema_id, version, avro.read(
                json.loads(version["schema_text"]), io.BytesIO(value[5:])
            )
        except ValueError:
            yield row, schema_id, version, "bad_body"


def _aggregate_closed_windows(sales) -> list[tuple]:
    timed = [(sale, time) for sale in sales if (time := event_time(sale["timestamp"]))]
    totals = defaultdict(float)
    for sale, time in timed:
        totals[sale["store_id"], time.replace(second=0) + timedelta(minutes=1)] += sale[
            "total_amount"
        ]
    watermark = max((time - timedelta(seconds=5) for _, time in timed), default=None)
    return [
        (store, end, to_float32(total))
        for (store, end), total in totals.items()
        if end <= watermark
    ]


def _extract_typed_fields(message: dict, **kinds: type) -> tuple:
    return tuple(
        message.get(key) if type(message.get(key)) is kind else None
        for key, kind in kinds.items()
    )


def _parse_revenue_messages(data_dir: str):
    """Each record in order of arrival with its three fields, or with None if it is no JSON object."""
    for row in sorted(
        load(data_dir, "revenue_messages"),
        key=lambda row: (row["appended_at"], position(row)),
    ):
        message = parse_json(row["msg_value"])
        is_object = isinstance(message, dict)
        yield row, (
            _extract_typed_fields(
                message, store_id=str, window_end=str, total_revenue=float
            )
            if is_object
            else None
        )


def relayed_lines(data_dir: str):
    for row in load(data_dir, "text_messages"):
        if row["topic"] == names.RAW_TEXT_TOPIC and row["msg_value"] is not None:
            yield row, row["msg_value"].decode(errors="replace").upper()


def _load_warehouse_records(data_dir: str) -> list[dict]:
    return [
        row
        for row in deduplicate_records(load(data_dir, "text_messages"))
        if row["topic"] in names.WAREHOUSE_TABLES
    ]


@answer
def sale_intake(data_dir):
    for request in load(data_dir, "sale_requests"):
        outcome, _, values = validate_submission(request["body"])
        status = {"accepted": 200, "malformed": 422, "rejected": 500}[outcome]
        yield request["request_id"], outcome, status, values and values[
            "transaction_id"
        ]


@answer
def request_conform(data_dir):
    return [
        (request["request_id"], *sale.values())
        for request, sale in _iter_accepted_requests(data_dir)
    ]


@answer
def request_validation_errors(data_dir):
    return [
        (row["request_id"], *fault)
        for row in load(data_dir, "sale_requests")
        for fault in validate_submission(row["body"])[1]
    ]


@answer
def intake_outcome_summary(data_dir):
    outcomes = defaultdict(Counter)
    for request in load(data_dir, "sale_requests"):
        outcomes[request["sender"], request["received_at"].date()][
            validate_submission(request["body"])[0]
        ] += 1
    for key, seen in outcomes.items():
        failures = seen["malformed"] + seen["rejected"]
        yield *key, seen["accepted"], seen["malformed"], seen[
            "rejected"
        ], failures / seen.total()


@answer
def narrowing_loss_audit(data_dir):
    for request in load(data_dir, "sale_requests"):
        if values := validate_submission(request["body"])[2]:
            prices = {
                f"items[{place}].price": item["price"]
                for place, item in enumerate(values["items"])
            }
            for path, value in {
                "total_amount": values["total_amount"],
                **prices,
            }.items():
                if abs(value - to_float32(value)) >= 0.005:
                    yield request["request_id"], path, value, to_float32(
                        value
                    ), value - to_float32(value)


@answer
def request_field_drift(data_dir):
    sightings = defaultdict(list)
    for request in load(data_dir, "sale_requests"):
        if isinstance(body := parse_json(request["body"]), dict):
            items = [
                item
                for item in _extract_typed_fields(body, items=list)[0] or []
                if isinstance(item, dict)
            ]
            for level, known, sent in [
                ("sale", _SALE_FIELD_TYPES, body),
                *(("item", _ITEM_FIELD_TYPES, item) for item in items),
            ]:
                for key, value in sent.items():
                    sightings[
                        level, key, _JSON_TYPES[type(value)], key in known
                    ].append(request["received_at"])
    return [
        (*key, len(times), min(times), max(times)) for key, times in sightings.items()
    ]


@answer
def sale_publish(data_dir):
    latest = _get_latest_schema_version(data_dir)
    return [
        (row["request_id"], latest["schema_id"], _encode_frame_hex(latest, sale))
        for row, sale in _iter_accepted_requests(data_dir)
    ]


@answer
def frame_json_redrive(data_dir):
    latest = _get_latest_schema_version(data_dir)
    for row in load(data_dir, "sale_frames"):
        if (row["msg_value"] or b"").lstrip(b" ").startswith(b"{"):
            outcome, _, values = validate_submission(row["msg_value"])
            frame = values and _encode_frame_hex(latest, _conform_sale(values))
            yield *position(row), outcome, values and values["transaction_id"], frame


@answer
def sales_end_to_end(data_dir):
    minutes = _aggregate_closed_windows(
        sale for _, sale in _iter_accepted_requests(data_dir)
    )
    return [(store, str(end), total) for store, end, total in minutes]


@answer
def undelivered_sales_replay(data_dir):
    delivered = {row["transaction_id"] for row in load(data_dir, "purchase_events")}
    missing = defaultdict(list)
    for request, sale in _iter_accepted_requests(data_dir):
        if sale["transaction_id"] not in delivered:
            missing[sale["transaction_id"]].append(
                (request["received_at"], request["request_id"], sale)
            )
    for transaction, requests in missing.items():
        received_at, request_id, sale = min(requests)
        yield transaction, request_id, received_at, sale["store_id"], sale[
            "total_amount"
        ], len(requests)


@answer
def request_delivery_match(data_dir):
    logged = defaultdict(list)
    for row in deduplicate_records(load(data_dir, "purchase_events")):
        logged[row["transaction_id"]].append(row)
    for request, sale in _iter_accepted_requests(data_dir):
        for row in logged[sale["transaction_id"]] if sale["transaction_id"] else []:
            latency = row["appended_at"] - request["received_at"]
            if timedelta(0) <= latency <= timedelta(minutes=5):
                milliseconds = latency // timedelta(milliseconds=1)
                yield request["request_id"], *position(row), sale[
                    "transaction_id"
                ], milliseconds


@answer
def store_revenue_stream(data_dir):
    return _aggregate_closed_windows(
        sale for *_, sale in _decode_frames(data_dir) if isinstance(sale, dict)
    )


@answer
def frame_decode_evolved(data_dir):
    for row, _, version, sale in _decode_frames(data_dir):
        if isinstance(sale, dict):
            fields = (sale[key] for key in _SALE_FIELD_TYPES)
            yield *position(row), version["version_no"], *fields, sale.get(
                "till_no", 0
            ), sale.get("channel")


@answer
def document_sink(data_dir):
    return [row[:2] + row[3:9] for row in frame_decode_evolved(data_dir)]


@answer
def sale_history_feed(data_dir):
    fed = [
        {**row, **sale, "is_fed": True}
        for row, *_, sale in _decode_frames(data_dir)
        if isinstance(sale, dict)
    ]
    groups = defaultdict(list)
    for row in deduplicate_records(fed + load(data_dir, "purchase_events")):
        amount = (
            row["total_amount"]
            if math.isfinite(row["total_amount"] or math.nan)
            else 0.0
        )
        groups[row["appended_at"].date(), row["store_id"]].append(
            (1, "is_fed" in row, len(row["items"] or []), amount)
        )
    return [(*key, *map(sum, zip(*rows))) for key, rows in groups.items()]


@answer
def frame_dead_letters(data_dir):
    for row, schema_id, _, reason in _decode_frames(data_dir):
        if isinstance(reason, str):
            yield *position(row), reason, schema_id, (
                None if reason == "null_value" else row["msg_value"].hex().upper()
            )


@answer
def uppercase_relay(data_dir):
    return [(*position(row), line) for row, line in relayed_lines(data_dir)]


@answer
def revenue_alerts(data_dir):
    """Without the alert's text."""
    for row, fields in _parse_revenue_messages(data_dir):
        yield *position(row), "alert" if fields else "error", *(fields or [None] * 3)


@answer
def revenue_alerts_resume(data_dir):
    commits = sorted(
        load(data_dir, "offset_commits"),
        key=lambda row: (row["committed_at"], row["commit_id"]),
    )
    own = [
        row
        for row in commits
        if (row["group_id"], row["topic"])
        == (names.DASHBOARD_GROUP, names.REVENUE_TOPIC)
    ]
    start = {row["partition_no"]: row["next_offset"] for row in own}
    for row, fields in _parse_revenue_messages(data_dir):
        if fields and row["offset_no"] >= start.get(row["partition_no"], -math.inf):
            yield *position(row), *fields


@answer
def revenue_latest_upsert(data_dir):
    totals = defaultdict(list)
    for store, window_end, total in filter(
        None, (fields for _, fields in _parse_revenue_messages(data_dir))
    ):
        if store is not None and event_time(window_end):
            totals[store, event_time(window_end)].append(total)
    return [(*window, sent[-1], sent[0], len(sent)) for window, sent in totals.items()]


@answer
def schema_deploy(data_dir):
    def canonical(text):
        return (
            json.dumps(schema, sort_keys=True)
            if isinstance(schema := parse_json(text), dict)
            else None
        )

    versions, latest, outcomes = {}, Counter(), []
    for row in sorted(
        load(data_dir, "schema_registry"), key=lambda row: row["version_no"]
    ):
        versions.setdefault(
            (row["subject"], canonical(row["schema_text"])), row["version_no"]
        )
        latest[row["subject"]] = row["version_no"]
    deployments = load(data_dir, "schema_deployments")
    for row in sorted(
        deployments, key=lambda row: (row["submitted_at"], row["deployment_id"])
    ):
        subject, schema = key = row["subject"], canonical(row["schema_text"])
        action = (
            "failed"
            if schema is None
            else "exists" if key in versions else "registered"
        )
        if action == "registered":
            versions[key] = latest[subject] = latest[subject] + 1
        outcomes.append(
            (row["deployment_id"], subject, action, schema and versions[key])
        )
    return [(*outcome, outcome[3] == latest[outcome[1]]) for outcome in outcomes]


def _diff_schemas(old: tuple | None, new: tuple | None, path: str):
    """Compare two places of a schema recursively. Each is its type and whether it has a default, or None."""

    def branches(place: tuple | None) -> dict:
        specs = (
            []
            if place is None
            else place[0] if isinstance(place[0], list) else [place[0]]
        )
        return {
            spec if isinstance(spec, str) else spec.get("type", "invalid"): spec
            for spec in specs
        }

    def inside(place: tuple | None) -> dict:
        found = branches(place)
        fields = found.get("record", {}).get("fields", [])
        places = {
            f".{field['name']}": (field["type"], "default" in field) for field in fields
        }
        return places | (
            {"[]": (found["array"]["items"], False)} if "array" in found else {}
        )

    def breaks(reader: tuple | None, writer: tuple | None) -> bool:
        if reader is None or writer is None:
            return reader is not None and not reader[1]
        widths = ["int", "long", "float", "double"]
        taken = {
            narrower
            for name in branches(reader)
            if name in widths
            for narrower in widths[: widths.index(name)]
        }
        texts = (
            {"string", "bytes"}
            if {"string", "bytes"} & branches(reader).keys()
            else set()
        )
        return bool(branches(writer).keys() - branches(reader).keys() - taken - texts)

    def described(place: tuple | None) -> str | None:
        kinds = (
            f"record {spec['name']}" if kind == "record" else kind
            for kind, spec in branches(place).items()
        )
        return "|".join(sorted(kinds)) or None

    old_type = described(old)
    new_type = described(new)
    if old_type != new_type:
        change = "added" if old is None else "removed" if new is None else "retyped"
        yield path, change, old_type, new_type, breaks(new, old), breaks(old, new)
    if branches(old).keys() & branches(new).keys():
        for step in inside(old) | inside(new):
            yield from _diff_schemas(
                inside(old).get(step), inside(new).get(step), path + step
            )


@answer
def schema_compatibility_audit(data_dir):
    submitted = {
        row["deployment_id"]: row["schema_text"]
        for row in load(data_dir, "schema_deployments")
    }
    texts = {
        (row["subject"], row["version_no"]): row["schema_text"]
        for row in load(data_dir, "schema_registry")
    }
    for deployment_id, subject, action, version_no, _ in schema_deploy(data_dir):
        if action == "registered":
            texts[subject, version_no] = submitted[deployment_id]
    for (subject, version_no), text in texts.items():
        if before := texts.get((subject, version_no - 1)):
            old, new = json.loads(before), json.loads(text)
            if resolution.expand_schema(old) and resolution.expand_schema(new):
                yield from (
                    (subject, version_no, *row)
                    for row in _diff_schemas((old, False), (new, False), "$")
                )
            else:
                yield subject, version_no, "$", "invalid", None, None, True, True


@answer
def schema_release_gate(data_dir):
    known, latest, last_id = {}, {}, 0
    for row in sorted(
        load(data_dir, "schema_registry"), key=lambda row: row["version_no"]
    ):
        spec = parse_json(row["schema_text"])
        known.setdefault(
            (row["subject"], json.dumps(spec, sort_keys=True)),
            (row["version_no"], row["schema_id"]),
        )
        latest[row["subject"]], last_id = (
            row["version_no"],
            resolution.expand_schema(spec),
        ), max(last_id, row["schema_id"])
    for row in sorted(
        load(data_dir, "schema_proposals"),
        key=lambda row: (row["submitted_at"], row["deployment_id"]),
    ):
        spec = parse_json(row["schema_text"])
        subject = row["subject"]
        version_no, written = latest.get(subject, (0, None))
        schema = resolution.expand_schema(spec) if isinstance(spec, dict) else None
        key = schema and (subject, json.dumps(spec, sort_keys=True))
        action = "invalid" if not schema else "exists" if key in known else "refused"
        if action == "refused" and resolution.can_read(schema, written or []):
            action, last_id = "registered", last_id + 1
            known[key], latest[subject] = (version_no + 1, last_id), (
                version_no + 1,
                schema,
            )
        yield row["deployment_id"], subject, action, *known.get(key, (None, None))


@answer
def warehouse_flush_batches(data_dir, max_records=100, flush_seconds=10):
    batches = defaultdict(list)
    for row in sorted(_load_warehouse_records(data_dir), key=position):
        own = batches[row["topic"], row["partition_no"]]
        waited = own and row["appended_at"] - own[-1][0]["appended_at"]
        if (
            not own
            or len(own[-1]) >= max_records
            or waited >= timedelta(seconds=flush_seconds)
        ):
            own.append([])
        own[-1].append(row)
    for partition, own in batches.items():
        for batch in own:
            size = sum(len(row["msg_value"] or b"") for row in batch)
            yield *partition, batch[0]["offset_no"], batch[-1]["offset_no"], len(
                batch
            ), size


@answer
def warehouse_content_extract(data_dir):
    for row in _load_warehouse_records(data_dir):
        value, fields = row["msg_value"], [None] * 4
        if isinstance(content := parse_json(value), dict):
            *fields, items = _extract_typed_fields(
                content,
                transaction_id=str,
                store_id=str,
                total_amount=float,
                items=list,
            )
            kind = "object"
            fields = [*fields, None if items is None else len(items)]
        elif value is None or value.decode(errors="ignore").encode() != value:
            kind = "null" if value is None else "binary"
        else:
            kind = "text" if content is _INVALID_JSON else "json"
        yield row["topic"], *position(row), kind, *fields


@answer
def event_time_recovery(data_dir):
    def from_text(text):
        zone = r"Z|[+-]((0\d|1[0-7]):[0-5]\d|18:00)"
        if re.fullmatch(
            rf".{{10}}[T ].{{8}}(\.\d{{1,9}})?({zone})?", text
        ) and event_time(text[:19].replace("T", " ")):
            time = datetime.fromisoformat(text)
            return time.astimezone(UTC) if time.tzinfo else time

    for row in deduplicate_records(load(data_dir, "purchase_events")):
        text = (row["timestamp"] or "").strip(" ")
        if event_time(row["timestamp"]):
            continue
        if time := from_text(text):
            yield *position(row), "text", time.replace(microsecond=0)
        elif text.isascii() and text.isdigit() and len(text) in (10, 13):
            yield *position(row), "epoch", datetime.fromtimestamp(int(text[:10]), UTC)
        else:
            yield *position(row), "log", row["appended_at"].replace(microsecond=0)
