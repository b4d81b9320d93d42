"""Build input tables row by row. All sales, IDs and errors are synthetic test data."""

import itertools
import json
import uuid
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.support import avro
from tillstream import names

NOON = datetime(2025, 3, 10, 12)

_TIMESTAMP_TYPE = pa.timestamp("us", "UTC")
_LOG_FIELDS = {
    "partition_no": pa.int64(),
    "offset_no": pa.int64(),
    "appended_at": _TIMESTAMP_TYPE,
}
_ITEMS_TYPE = pa.list_(
    pa.struct({"item_id": pa.string(), "price": pa.float32(), "quantity": pa.int32()})
)
_SALE_STRING_FIELDS = dict.fromkeys(
    ["user_id", "transaction_id", "store_id", "timestamp"], pa.string()
)
_REGISTRY_FIELDS = {"subject": pa.string(), "schema_text": pa.string()}
_CONSUMER_OFFSET_FIELDS = {
    "group_id": pa.string(),
    "topic": pa.string(),
    "partition_no": pa.int64(),
    "next_offset": pa.int64(),
}
_TABLE_SCHEMAS = {
    "purchase_events": {
        **_LOG_FIELDS,
        **_SALE_STRING_FIELDS,
        "total_amount": pa.float32(),
        "items": _ITEMS_TYPE,
    },
    "sale_frames": {**_LOG_FIELDS, "msg_value": pa.binary()},
    "sale_requests": {
        "request_id": pa.int64(),
        "received_at": _TIMESTAMP_TYPE,
        "sender": pa.string(),
        "body": pa.string(),
    },
    "text_messages": {
        **_LOG_FIELDS,
        "topic": pa.string(),
        "msg_key": pa.binary(),
        "msg_value": pa.binary(),
    },
    "revenue_messages": {**_LOG_FIELDS, "msg_value": pa.binary()},
    "offset_commits": {
        "commit_id": pa.int64(),
        "committed_at": _TIMESTAMP_TYPE,
        **_CONSUMER_OFFSET_FIELDS,
    },
    "schema_registry": {
        "schema_id": pa.int64(),
        "version_no": pa.int32(),
        **_REGISTRY_FIELDS,
    },
    "schema_deployments": {
        "deployment_id": pa.int64(),
        "submitted_at": _TIMESTAMP_TYPE,
        **_REGISTRY_FIELDS,
    },
    "schema_proposals": {
        "deployment_id": pa.int64(),
        "submitted_at": _TIMESTAMP_TYPE,
        **_REGISTRY_FIELDS,
    },
}


class InputTables:
    """A directory of Parquet tables. Each ``add`` call writes a new file to simulate a streaming source."""

    def __init__(self, folder: Path):
        self.dir = str(folder)
        self._numbers = {table: itertools.count() for table in _TABLE_SCHEMAS}
        for table in _TABLE_SCHEMAS:
            (folder / f"{table}.parquet").mkdir(parents=True)
            self.add(table)

    def add(self, table: str, *rows: dict) -> None:
        """Append rows. By default, IDs and offsets increment from 0, timestamps are noon and the partition is 0."""
        rows_with_defaults = []
        for row, row_number in zip(rows, self._numbers[table]):
            default_ids = dict.fromkeys(
                ["offset_no", "request_id", "commit_id", "deployment_id"], row_number
            )
            default_times = dict.fromkeys(
                ["appended_at", "received_at", "committed_at", "submitted_at"], NOON
            )
            rows_with_defaults.append(
                {
                    "partition_no": 0,
                    "topic": names.RAW_TEXT_TOPIC,
                    **default_ids,
                    **default_times,
                    **row,
                }
            )
        file = Path(self.dir, f"{table}.parquet", f"{uuid.uuid4().hex}.parquet")
        temp_file = file.with_name(f".{file.name}")
        pq.write_table(
            pa.Table.from_pylist(rows_with_defaults, pa.schema(_TABLE_SCHEMAS[table])),
            temp_file,
        )
        temp_file.rename(file)

    def register_sale_schemas(self) -> None:
        version_rows = (
            make_schema_version_row(version_no, *entry)
            for version_no, entry in enumerate(avro.SALE_SCHEMAS.items(), 1)
        )
        other_subject_row = {
            "schema_id": 20,
            "subject": "refunds-value",
            "version_no": 1,
            "schema_text": '{"type": "string"}',
        }
        self.add("schema_registry", *version_rows, other_subject_row)


def load(data_dir: str, table: str) -> list[dict]:
    """Read a table's rows, converting timestamps to naive UTC."""
    arrow_table = pq.read_table(f"{data_dir}/{table}.parquet")
    naive_fields = [
        field.with_type(pa.timestamp("us")) if field.type == _TIMESTAMP_TYPE else field
        for field in arrow_table.schema
    ]
    return arrow_table.cast(pa.schema(naive_fields)).to_pylist()


def make_schema_version_row(version_no: int, schema_id: int, schema: dict) -> dict:
    """Build a ``schema_registry`` row for a version of the sale schema."""
    schema_text = json.dumps(schema)
    return {
        "schema_id": schema_id,
        "subject": names.SALE_SUBJECT,
        "version_no": version_no,
        "schema_text": schema_text,
    }


def at(seconds: float) -> datetime:
    """Return the timestamp ``seconds`` after noon."""
    return NOON + timedelta(seconds=seconds)


def sale(seconds: float = 0, amount: float | None = 1.0, **fields) -> dict:
    """Build a decoded sale with an event time ``seconds`` after noon."""
    return {
        "user_id": "user_1",
        "transaction_id": f"sale_{seconds}_{amount}",
        "store_id": "A",
        "timestamp": str(at(seconds)),
        "total_amount": amount,
        "items": [{"item_id": "item_1", "name": "Tea", "price": 1.0, "quantity": 1}],
        **fields,
    }


def request(submitted: dict, **envelope) -> dict:
    return {"body": json.dumps(submitted), **envelope}


def framed(decoded: dict, schema_id: int = 11) -> dict:
    return {"msg_value": avro.encode_frame(schema_id, decoded)}
