"""Avro binary encoding using built-in column expressions, so publishing needs no Python UDFs or extra packages."""

import json

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from tillstream.functions.avro_schema import AvroType, spark_type
from tillstream.functions.columns import evaluate_once

# Floating-point type -> (JVM class, to-bits method, JVM integer class, Spark integer type, size in bytes).
_FLOAT_BITS = {
    "float": ("java.lang.Float", "floatToIntBits", "java.lang.Integer", "int", 4),
    "double": ("java.lang.Double", "doubleToLongBits", "java.lang.Long", "bigint", 8),
}


def encode(value: Column, value_type: DataType, schema: AvroType) -> Column:
    """Encode ``value`` as Avro binary. Return null if a required value is null or does not fit ``schema``.

    Record fields are matched by name. Fields not in the schema are dropped, and fields missing from the value
    use their defaults. Raises ``ValueError`` if a missing field has no default.
    """
    match schema.kind:
        case "record":
            encoded_fields = [
                _encode_field(value, value_type, schema, name) for name in schema.fields
            ]
            return F.when(value.isNotNull(), F.concat(F.lit(b""), *encoded_fields))
        case "array":
            return _encode_array_block(value, value_type.elementType, schema.inner)
        case "map":
            entry_type = (
                StructType()
                .add("key", value_type.keyType)
                .add("value", value_type.valueType)
            )
            return _encode_array_block(F.map_entries(value), entry_type, schema.inner)
        case "optional":
            null_tag, value_tag = (
                F.lit(bytes([2 * index]))
                for index in (schema.null_branch, 1 - schema.null_branch)
            )
            tagged_value = F.concat(value_tag, encode(value, value_type, schema.inner))
            return F.when(value.isNull(), null_tag).otherwise(tagged_value)
        case "string" | "bytes":
            content = value.cast("string").cast("binary")
            return F.concat(_varint(F.length(content)), content)
        case "int":
            return _varint(value.try_cast("int"))
        case "long":
            return _varint(value.try_cast("bigint"))
        case "float" | "double":
            return _to_little_endian(
                value.try_cast(schema.kind), *_FLOAT_BITS[schema.kind]
            )
        case "boolean":
            return to_big_endian(value.cast("int"), 1)
        case "enum":
            position = F.array_position(F.lit(list(schema.symbols)), value)
            return _varint(F.nullif(position, F.lit(0)) - 1)
        case _:
            return F.when(F.length(value) == schema.size, value)


def to_big_endian(number: Column, size: int) -> Column:
    """Return the low ``size`` bytes of an integer in big-endian order."""
    return F.unhex(F.substring(F.lpad(F.hex(number), 16, "0"), -2 * size, 2 * size))


def _encode_field(
    record: Column, record_type: StructType, schema: AvroType, name: str
) -> Column:
    if name in record_type.names:
        return encode(record[name], record_type[name].dataType, schema.fields[name])
    if name not in schema.defaults:
        raise ValueError(
            f"the schema requires the field {name!r}, which has no value and no default"
        )
    field_type = spark_type(schema.fields[name])
    default = F.parse_json(F.lit(json.dumps(schema.defaults[name]))).cast(field_type)
    return encode(default, field_type, schema.fields[name])


def _encode_array_block(
    values: Column, value_type: DataType, schema: AvroType
) -> Column:
    """Encode all values as a single count-prefixed block, followed by the end marker."""

    def build_block(encoded: Column) -> Column:
        # array_join only accepts strings, but it preserves their bytes.
        joined = F.array_join(encoded.cast("array<string>"), "").cast("binary")
        block = F.when(
            F.forall(encoded, F.isnotnull),
            F.concat(_varint(F.array_size(encoded)), joined),
        )
        return F.when(F.array_size(encoded) == 0, F.lit(b"")).otherwise(block)

    encoded_values = F.transform(
        values, lambda value: encode(value, value_type, schema)
    )
    return F.concat(evaluate_once(encoded_values, build_block), F.lit(b"\x00"))


def _varint(number: Column) -> Column:
    """Encode a zigzag varint: 7-bit groups, least significant first, with the high bit as the continuation flag."""
    number = number.cast("bigint")
    zigzag = F.shiftleft(number, 1).bitwiseXOR(F.shiftright(number, 63))

    def encode_byte(shift: Column) -> Column:
        remaining = F.call_function("shiftrightunsigned", zigzag, shift)
        byte = F.when(remaining.between(1, 127), remaining).when(
            remaining != 0, remaining.bitwiseAND(127) + 128
        )
        return F.lpad(F.hex(byte), 2, "0")

    hex_bytes = F.array_join(F.transform(F.expr("sequence(0, 63, 7)"), encode_byte), "")
    return F.unhex(
        F.when(zigzag.bitwiseAND(-128) != 0, hex_bytes).otherwise(F.hex(zigzag))
    )


def _to_little_endian(
    number: Column,
    float_cls: str,
    to_bits: str,
    bits_cls: str,
    bits_type: str,
    size: int,
) -> Column:
    bits = F.reflect(F.lit(float_cls), F.lit(to_bits), number).cast(bits_type)
    swapped = F.reflect(F.lit(bits_cls), F.lit("reverseBytes"), bits).cast(bits_type)
    return F.when(number.isNotNull(), to_big_endian(swapped, size))
