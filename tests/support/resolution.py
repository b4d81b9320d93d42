"""Avro schema resolution rules, applied recursively to JSON schema definitions."""

_NUMERIC_PROMOTION_ORDER = ["int", "long", "float", "double"]
_PRIMITIVES = {"null", "boolean", "bytes", "string", *_NUMERIC_PROMOTION_ORDER}


def expand_schema(schema) -> list[dict] | None:
    """Return the schema as a list of union branches with named types resolved, or None if it is invalid."""
    try:
        return _expand_type(schema, {})
    except (AssertionError, AttributeError, KeyError, TypeError):
        return None


def _strip_namespace(name: str) -> str:
    return name.split(".")[-1]


def _expand_type(schema, named_types: dict) -> list[dict]:
    if isinstance(schema, list):
        branches = [
            branch for member in schema for branch in _expand_type(member, named_types)
        ]
        assert len({branch.get("name", branch["type"]) for branch in branches}) == len(
            schema
        )
        return branches
    node = {"type": schema} if isinstance(schema, str) else dict(schema)
    type_name = node["type"]
    if type_name in ("record", "enum", "fixed"):
        assert {"record": "fields", "enum": "symbols", "fixed": "size"}[
            type_name
        ] in node
        named_types[_strip_namespace(node["name"])] = node
        node["fields"] = [
            {**field, "type": _expand_type(field["type"], named_types)}
            for field in node.get("fields", [])
        ]
        assert len({field["name"] for field in node["fields"]}) == len(node["fields"])
    elif type_name in ("array", "map"):
        node["inner"] = _expand_type(
            node["items" if type_name == "array" else "values"], named_types
        )
    elif type_name not in _PRIMITIVES:
        return [named_types[_strip_namespace(type_name)]]
    return [node]


def can_read(
    reader_branches: list[dict], writer_branches: list[dict], ancestor_pairs: tuple = ()
) -> bool:
    return all(
        any(
            _can_read_branch(reader, writer, ancestor_pairs)
            for reader in reader_branches
        )
        for writer in writer_branches
    )


def _can_read_branch(reader: dict, writer: dict, ancestor_pairs: tuple) -> bool:
    type_names = [writer["type"], reader["type"]]
    pair = (id(reader), id(writer))
    if type_names[0] != type_names[1]:
        return (
            set(type_names) == {"bytes", "string"}
            or [name for name in _NUMERIC_PROMOTION_ORDER if name in type_names]
            == type_names
        )
    if "name" in writer and _strip_namespace(writer["name"]) not in map(
        _strip_namespace, [reader["name"], *reader.get("aliases", [])]
    ):
        return False
    if any(
        reader[key] != writer[key]
        for key in {"size", "precision", "scale"} & reader.keys() & writer.keys()
    ):
        return False
    if reader["type"] == "enum":
        return "default" in reader or set(writer["symbols"]) <= set(reader["symbols"])
    if pair in ancestor_pairs:
        return True
    writer_field_types = {
        field["name"]: field["type"] for field in writer.get("fields", [])
    }
    for field in reader.get("fields", []):
        matches = [
            writer_field_types[name]
            for name in [field["name"], *field.get("aliases", [])]
            if name in writer_field_types
        ]
        if not (
            can_read(field["type"], matches[0], (*ancestor_pairs, pair))
            if matches
            else "default" in field
        ):
            return False
    return can_read(reader.get("inner", []), writer.get("inner", []), ancestor_pairs)
