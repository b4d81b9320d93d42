"""Validate Avro schema JSON and extract the information needed for schema resolution.

Unlike ``avro_schema``, which only supports what Spark can decode, this accepts arbitrary unions and recursive records.
"""

from __future__ import annotations

import json
import re
from dataclasses import dataclass, field

_PRIMITIVES = ("null", "boolean", "int", "long", "float", "double", "bytes", "string")
_NAME_PATTERN = r"[A-Za-z_][A-Za-z0-9_]*"


@dataclass(eq=False)
class Type:
    """A non-union Avro type. A schema is represented as a list of one or more of these, one per union branch.

    ``names`` holds a named type's name followed by its aliases, without namespaces. ``detail`` holds the parameters
    that must be equal for two types to match: the size of a fixed type, and the precision and scale of a decimal.
    """

    kind: str
    names: tuple[str, ...] = ()
    detail: dict[str, int] = field(default_factory=dict)
    inner: list[Type] = field(default_factory=list)
    fields: list[Field] = field(default_factory=list)
    symbols: tuple[str, ...] = ()
    has_default: bool = False


@dataclass(eq=False)
class Field:
    names: tuple[str, ...]
    schema: list[Type]
    has_default: bool


def parse_schema(schema_json: str) -> list[Type]:
    """Parse an Avro schema, raising a descriptive ``ValueError`` if it is invalid. Default values are not validated."""
    try:
        return _parse_union(json.loads(schema_json), "", {})
    except RecursionError as error:
        raise ValueError("the schema is nested too deeply") from error


def _parse_union(spec: object, namespace: str, registry: dict[str, Type]) -> list[Type]:
    branches = [
        _parse_type(child, namespace, registry)
        for child in (spec if isinstance(spec, list) else [spec])
    ]
    if len({branch if branch.names else branch.kind for branch in branches}) < len(
        branches
    ):
        raise ValueError("a union has a type twice")
    return branches


def _parse_type(spec: object, namespace: str, registry: dict[str, Type]) -> Type:
    match spec:
        case str() if spec in _PRIMITIVES:
            return Type(spec)
        case str() if named_type := registry.get(
            _full_name(spec, namespace)
        ) or registry.get(f".{spec}"):
            return named_type
        case {"type": "array", "items": inner} | {"type": "map", "values": inner}:
            return Type(spec["type"], inner=_parse_union(inner, namespace, registry))
        case {"type": "record" | "error", "name": str(), "fields": list()}:
            record, record_namespace = _register_named_type(
                Type("record"), spec, namespace, registry
            )
            record.fields = [
                _parse_field(child, record_namespace, registry)
                for child in spec["fields"]
            ]
            _check_names([record_field.names[0] for record_field in record.fields])
            return record
        case {"type": "enum", "name": str(), "symbols": list(symbols)}:
            _check_names(symbols)
            if "default" in spec and spec["default"] not in symbols:
                raise ValueError(
                    f"the default of {spec['name']} is none of its symbols"
                )
            enum = Type("enum", symbols=tuple(symbols), has_default="default" in spec)
            return _register_named_type(enum, spec, namespace, registry)[0]
        case {"type": "fixed", "name": str(), "size": int(size)} if size >= 0:
            return _register_named_type(
                Type("fixed", detail={"size": size, **_parse_decimal_params(spec)}),
                spec,
                namespace,
                registry,
            )[0]
        case {"type": "bytes"}:
            return Type("bytes", detail=_parse_decimal_params(spec))
        case {"type": str(base_type)} if base_type not in (
            "array",
            "map",
            "record",
            "enum",
            "fixed",
        ):
            return _parse_type(base_type, namespace, registry)
    raise ValueError(f"unknown or incomplete type: {json.dumps(spec):.80}")


def _parse_field(spec: object, namespace: str, registry: dict[str, Type]) -> Field:
    match spec:
        case {"name": str(name), "type": type_spec}:
            return Field(
                (name, *_parse_aliases(spec)),
                _parse_union(type_spec, namespace, registry),
                "default" in spec,
            )
    raise ValueError(f"incomplete field: {json.dumps(spec):.80}")


def _register_named_type(
    named_type: Type, spec: dict, namespace: str, registry: dict[str, Type]
) -> tuple[Type, str]:
    """Set a type's names and register it. Return the type and its namespace, which nested types inherit."""
    full_name = _full_name(spec["name"], spec.get("namespace", namespace) or "")
    if (
        not re.fullmatch(rf"({_NAME_PATTERN})?(\.{_NAME_PATTERN})+", full_name)
        or full_name in registry
    ):
        raise ValueError(
            f"the name {spec['name']!r} is not allowed, or is defined twice"
        )
    type_namespace, _, name = full_name.rpartition(".")
    named_type.names, registry[full_name] = (name, *_parse_aliases(spec)), named_type
    return named_type, type_namespace


def _full_name(name: str, namespace: str) -> str:
    return name if "." in name else f"{namespace}.{name}"


def _parse_aliases(spec: dict) -> list[str]:
    aliases = spec.get("aliases", [])
    if not isinstance(aliases, list) or not all(
        isinstance(alias, str) for alias in aliases
    ):
        raise ValueError("aliases must be a list of names")
    return [alias.rpartition(".")[2] for alias in aliases]


def _check_names(names: list) -> None:
    if not all(
        isinstance(name, str) and re.fullmatch(_NAME_PATTERN, name) for name in names
    ) or len(set(names)) < len(names):
        raise ValueError(
            f"a name is not allowed, or comes twice: {json.dumps(names):.80}"
        )


def _parse_decimal_params(spec: dict) -> dict[str, int]:
    is_decimal = spec.get("logicalType") == "decimal"
    return (
        {"precision": spec.get("precision"), "scale": spec.get("scale", 0)}
        if is_decimal
        else {}
    )
