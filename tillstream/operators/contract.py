"""Null checks for records whose data contract requires every field."""

from collections.abc import Callable, Iterator

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType

NullCheck = Callable[[Column], Column]


def null_fields(schema: StructType) -> Column:
    """Return the comma-separated paths of a row's null fields in schema order, or an empty string if there are none.

    For an array ``items``, a null element is reported as ``items.element`` and a null nested field as ``items.price``.
    """
    null_paths = [
        F.when(is_null(F.col(field.name)), path)
        for field in schema
        for path, is_null in _build_null_checks(field.dataType, field.name, field.name)
    ]
    return F.concat_ws(",", *null_paths)


def _build_null_checks(
    data_type: DataType, path: str, prefix: str
) -> Iterator[tuple[str, NullCheck]]:
    yield path, F.isnull
    if isinstance(data_type, ArrayType):
        for nested_path, check in _build_null_checks(
            data_type.elementType, f"{prefix}.element", prefix
        ):
            yield nested_path, _in_any_element(check)
    elif isinstance(data_type, StructType):
        for field in data_type:
            field_path = f"{prefix}.{field.name}"
            for nested_path, check in _build_null_checks(
                field.dataType, field_path, field_path
            ):
                yield nested_path, _in_field(field.name, check)


def _in_any_element(check: NullCheck) -> NullCheck:
    return lambda array: F.exists(array, check)


def _in_field(field_name: str, check: NullCheck) -> NullCheck:
    return lambda struct: struct.isNotNull() & check(struct[field_name])
