"""Diff two Avro schemas and check compatibility using the specification's schema resolution rules."""

from collections import deque
from collections.abc import Iterator
from typing import NamedTuple

from tillstream.functions.avro_types import Field, Type

# Writer type -> reader types it can be promoted to.
PROMOTIONS = {
    "int": ["long", "float", "double"],
    "long": ["float", "double"],
    "float": ["double"],
    "string": ["bytes"],
    "bytes": ["string"],
}

ROOT_PATH = "$"


class SchemaChange(NamedTuple):
    """A schema change. ``breaks_new_readers`` means the new schema cannot read all data valid under the old one."""

    path: str
    change: str
    old_type: str | None
    new_type: str | None
    breaks_new_readers: bool
    breaks_old_readers: bool


def diff_schemas(old: list[Type], new: list[Type]) -> Iterator[SchemaChange]:
    """Yield a change for each added, removed, renamed or retyped path. Reused named types are compared only once."""
    queue = deque([(ROOT_PATH, old, new)])
    visited = set()
    while queue:
        path, old, new = queue.popleft()
        if _describe_schema(old) != _describe_schema(new):
            yield SchemaChange(
                path,
                "retyped",
                _describe_schema(old),
                _describe_schema(new),
                _is_incompatible(new, old),
                _is_incompatible(old, new),
            )
        for old_branch in old:
            new_branch = _find_reader_branch(new, old_branch)
            if new_branch is None or (old_branch, new_branch) in visited:
                continue
            visited.add((old_branch, new_branch))
            if old_branch.kind in ("array", "map"):
                queue.append(
                    (
                        path + ("[]" if old_branch.kind == "array" else "{}"),
                        old_branch.inner,
                        new_branch.inner,
                    )
                )
            for old_field, new_field in _match_fields(old_branch, new_branch):
                field_path = f"{path}.{(new_field or old_field).names[0]}"
                yield from _diff_field(field_path, old_field, new_field)
                if old_field and new_field:
                    queue.append((field_path, old_field.schema, new_field.schema))


def _describe_schema(schema: list[Type]) -> str:
    def describe_branch(branch: Type) -> str:
        details = [f"{name} {value}" for name, value in branch.detail.items()] + sorted(
            branch.symbols
        )
        return " ".join([branch.kind, *branch.names[:1]]) + (
            f"({', '.join(details)})" if details else ""
        )

    return "|".join(sorted(map(describe_branch, schema)))


def _find_reader_branch(reader: list[Type], writer_type: Type) -> Type | None:
    """Return the first reader branch matching the writer's kind and name, falling back to the first valid promotion."""

    def matches(branch: Type) -> bool:
        same_name = not writer_type.names or writer_type.names[0] in branch.names
        same_detail = all(
            branch.detail.get(name, value) == value
            for name, value in writer_type.detail.items()
        )
        return branch.kind == writer_type.kind and same_name and same_detail

    promotion_targets = (
        branch
        for branch in reader
        if branch.kind in PROMOTIONS.get(writer_type.kind, ())
    )
    return next(filter(matches, reader), None) or next(promotion_targets, None)


def _is_incompatible(reader: list[Type], writer: list[Type]) -> bool:
    """Return whether the reader fails to resolve a writer branch or symbol. Nested types are checked separately."""
    pairs = ((_find_reader_branch(reader, source), source) for source in writer)
    return not all(
        target and (target.has_default or {*source.symbols} <= {*target.symbols})
        for target, source in pairs
    )


def _match_fields(old: Type, new: Type) -> list[tuple[Field | None, Field | None]]:
    """Return an (old, new) pair for each new field, matched by name or alias, followed by the unmatched old fields."""
    by_name = {field.names[0]: field for field in old.fields}
    pairs = [
        (next((by_name[name] for name in field.names if name in by_name), None), field)
        for field in new.fields
    ]
    matched = {old_field for old_field, _ in pairs}
    return pairs + [(field, None) for field in old.fields if field not in matched]


def _diff_field(
    path: str, old: Field | None, new: Field | None
) -> Iterator[SchemaChange]:
    if old is None:
        yield SchemaChange(
            path,
            "added",
            None,
            _describe_schema(new.schema),
            not new.has_default,
            False,
        )
    elif new is None:
        yield SchemaChange(
            path,
            "removed",
            _describe_schema(old.schema),
            None,
            False,
            not old.has_default,
        )
    elif old.names[0] != new.names[0]:
        breaks_old_readers = not old.has_default and new.names[0] not in old.names
        yield SchemaChange(
            path,
            "renamed",
            _describe_schema(old.schema),
            _describe_schema(new.schema),
            False,
            breaks_old_readers,
        )
