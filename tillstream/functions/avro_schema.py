"""Parse Avro schemas and map them to Spark types."""

from __future__ import annotations

import json
from dataclasses import dataclass, field

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DoubleType,
    FloatType,
    FractionalType,
    IntegerType,
    LongType,
    MapType,
    NumericType,
    StringType,
    StructField,
    StructType,
)

_SCALARS = {
    "boolean": BooleanType(),
    "int": IntegerType(),
    "long": LongType(),
    "float": FloatType(),
    "double": DoubleType(),
    "string": StringType(),
    "bytes": BinaryType(),
}


@dataclass(frozen=True)
class AvroType:
    """A node in an Avro schema. The kind 'optional' represents a union of null and one other type."""

    kind: str
    inner: AvroType | None = None
    fields: dict[str, AvroType] = field(default_factory=dict)
    defaults: dict[str, object] = field(default_factory=dict)
    symbols: tuple[str, ...] = ()
    size: int = 0
    null_branch: int = 0


def parse_record_schema(schema_json: str) -> AvroType:
    """Parse an Avro record schema from JSON. Logical types are treated as their underlying types.

    Raises ``ValueError`` if the input is not a record schema, or if it contains recursive records or unions
    of multiple non-null types, which have no Spark equivalent.
    """
    try:
        schema = _parse_node(json.loads(schema_json), {})
    except (AttributeError, KeyError, TypeError) as error:
        raise ValueError(f"not an Avro schema: {error!r}") from error
    if schema.kind != "record":
        raise ValueError(f"expected the schema of a record, not of a {schema.kind}")
    return schema


def spark_type(schema: AvroType) -> DataType:
    """Convert an Avro schema to a Spark type, storing defaults in the field metadata."""
    if schema.kind == "record":
        metadata = {name: {"default": value} for name, value in schema.defaults.items()}
        return StructType(
            [
                StructField(name, spark_type(node), True, metadata.get(name))
                for name, node in schema.fields.items()
            ]
        )
    if schema.kind == "array":
        return ArrayType(spark_type(schema.inner))
    if schema.kind == "map":
        return MapType(StringType(), spark_type(schema.inner.fields["value"]))
    if schema.kind == "optional":
        return spark_type(schema.inner)
    return {**_SCALARS, "enum": StringType(), "fixed": BinaryType()}[schema.kind]


def can_read(reader_type: DataType, writer_type: DataType) -> bool:
    """Return whether every ``writer_type`` value can be converted to ``reader_type``. Fields are matched by name."""
    match reader_type, writer_type:
        case StructType(), StructType():
            common_names = set(reader_type.names) & set(writer_type.names)
            return all(
                can_read(reader_type[name].dataType, writer_type[name].dataType)
                for name in common_names
            )
        case ArrayType(), ArrayType():
            return can_read(reader_type.elementType, writer_type.elementType)
        case MapType(), MapType():
            return can_read(reader_type.valueType, writer_type.valueType)
        case (
            (FractionalType(), NumericType())
            | (LongType(), IntegerType())
            | (BinaryType(), StringType())
        ):
            return True
    return reader_type == writer_type


def build_record_schema_json(name: str, struct_type: StructType) -> str:
    """Build the Avro schema JSON for a struct of scalars, arrays and nested structs. All fields are required."""

    def to_spec(dtype: DataType, name: str) -> str | dict:
        if isinstance(dtype, StructType):
            fields = [
                {
                    "name": child.name,
                    "type": to_spec(child.dataType, f"{name}_{child.name}"),
                }
                for child in dtype
            ]
            return {"type": "record", "name": name, "fields": fields}
        if isinstance(dtype, ArrayType):
            return {"type": "array", "items": to_spec(dtype.elementType, name)}
        return {scalar: avro_name for avro_name, scalar in _SCALARS.items()}[dtype]

    return json.dumps(to_spec(struct_type, name))


def _parse_node(spec: str | list | dict, registry: dict[str, AvroType]) -> AvroType:
    match spec:
        case str() if spec in _SCALARS:
            return AvroType(spec)
        case str() if _strip_namespace(spec) in registry:
            return registry[_strip_namespace(spec)]
        case ["null", inner] | [inner, "null"]:
            return AvroType(
                "optional", _parse_node(inner, registry), null_branch=spec.index("null")
            )
        case {"type": "array", "items": items}:
            return AvroType("array", _parse_node(items, registry))
        case {"type": "map", "values": values}:
            entry = AvroType(
                "record",
                fields={
                    "key": AvroType("string"),
                    "value": _parse_node(values, registry),
                },
            )
            return AvroType("map", entry)
        case {"type": "record", "name": name, "fields": fields} if fields:
            field_types = {
                child["name"]: _parse_node(child["type"], registry) for child in fields
            }
            defaults = {
                child["name"]: child["default"]
                for child in fields
                if "default" in child
            }
            node = AvroType("record", fields=field_types, defaults=defaults)
        case {"type": "enum", "name": name, "symbols": symbols}:
            node = AvroType("enum", symbols=tuple(symbols))
        case {"type": "fixed", "name": name, "size": size}:
            node = AvroType("fixed", size=size)
        case {"type": base_type}:
            return _parse_node(base_type, registry)
        case _:
            raise ValueError(f"unsupported Avro type: {json.dumps(spec)}")
    registry[_strip_namespace(name)] = node
    return node


def _strip_namespace(name: str) -> str:
    return name.rpartition(".")[2]
