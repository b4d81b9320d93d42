"""A simple, unoptimized reference Avro writer and reader for the types used in sale records."""

import io
import struct

_ITEM_SCHEMA = {
    "type": "record",
    "name": "Item",
    "fields": [
        {"name": "item_id", "type": "string"},
        {"name": "price", "type": "float"},
        {"name": "quantity", "type": "int"},
    ],
}
_ID_FIELDS = [
    {"name": name, "type": "string"}
    for name in ("user_id", "transaction_id", "store_id")
]
_DETAIL_FIELDS = [
    {"name": "timestamp", "type": "string"},
    {"name": "total_amount", "type": "float"},
    {"name": "items", "type": {"type": "array", "items": _ITEM_SCHEMA}},
]
_CHANNEL_FIELD = {"name": "channel", "type": ["null", "string"], "default": None}
_TILL_FIELD = {"name": "till_no", "type": "int", "default": 0}


def sale_schema(*fields: dict) -> dict:
    return {"type": "record", "name": "Sale", "fields": list(fields)}


# The three schema versions of the sale subject, keyed by schema ID, oldest first.
SALE_SCHEMAS = {
    11: sale_schema(*_ID_FIELDS, *_DETAIL_FIELDS),
    138: sale_schema(*_ID_FIELDS, *_DETAIL_FIELDS, _CHANNEL_FIELD),
    2**31 + 7: sale_schema(*_ID_FIELDS, _TILL_FIELD, *_DETAIL_FIELDS, _CHANNEL_FIELD),
}


def encode_frame(schema_id: int, record: dict, layout: str = "one_block") -> bytes:
    return (
        b"\0"
        + schema_id.to_bytes(4, "big")
        + write(SALE_SCHEMAS[schema_id], record, layout)
    )


def write(schema, value, layout: str = "one_block") -> bytes:
    """Encode a value as Avro. The array ``layout`` is 'one_block', 'many_blocks' or 'sized_blocks' (negative counts)."""
    match schema:
        case "int":
            zigzag = 2 * value if value >= 0 else -2 * value - 1
            varint_bytes = []
            while zigzag > 127:
                zigzag, low_bits = divmod(zigzag, 128)
                varint_bytes.append(low_bits + 128)
            return bytes([*varint_bytes, zigzag])
        case "float":
            return struct.pack("<f", value)
        case "string":
            return write("int", len(value.encode())) + value.encode()
        case ["null", inner_schema]:
            return b"\0" if value is None else b"\2" + write(inner_schema, value)
        case {"type": "record", "fields": fields}:
            return b"".join(
                write(f["type"], value.get(f["name"], f.get("default")), layout)
                for f in fields
            )
    encoded_items = [write(schema["items"], item) for item in value]
    if layout == "one_block" and encoded_items:
        return write("int", len(encoded_items)) + b"".join(encoded_items) + b"\0"
    block_headers = (
        b"\1" + write("int", len(item)) if layout == "sized_blocks" else b"\2"
        for item in encoded_items
    )
    return (
        b"".join(header + item for header, item in zip(block_headers, encoded_items))
        + b"\0"
    )


def read(schema, stream: io.BytesIO):
    """Decode one Avro value, raising ``ValueError`` on invalid or truncated input."""

    def read_exact(size: int) -> bytes:
        data = stream.read(max(size, 0))
        if len(data) != size:
            raise ValueError("cut off")
        return data

    match schema:
        case "int":
            varint_bytes = [read_exact(1)[0]]
            while varint_bytes[-1] > 127:
                varint_bytes.append(read_exact(1)[0])
            zigzag = sum(
                byte % 128 * 128**index for index, byte in enumerate(varint_bytes)
            )
            if zigzag >= 2**32 or len(varint_bytes) > 10:
                raise ValueError("too large")
            return -(zigzag + 1) // 2 if zigzag % 2 else zigzag // 2
        case "null":
            return None
        case "float":
            return struct.unpack("<f", read_exact(4))[0]
        case "string":
            return read_exact(read("int", stream)).decode()
        case list():
            branch_index = read("int", stream)
            if not 0 <= branch_index < len(schema):
                raise ValueError("no such branch")
            return read(schema[branch_index], stream)
        case {"type": "record", "fields": fields}:
            return {field["name"]: read(field["type"], stream) for field in fields}
    items = []
    while count := read("int", stream):
        if count < 0:
            read("int", stream)
        items += [read(schema["items"], stream) for _ in range(abs(count))]
    return items
