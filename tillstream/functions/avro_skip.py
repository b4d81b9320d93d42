"""Find the byte offsets of Avro array elements without decoding them. Malformed input raises ``IndexError``."""

from collections.abc import Callable

from tillstream.functions.avro_schema import AvroType

SkipFn = Callable[[memoryview, int], int]

_FIXED_SIZES = {"boolean": 1, "float": 4, "double": 8}


def scan_value_bounds(
    data: memoryview, at: int, block_remaining: int, skip: SkipFn
) -> tuple[list[tuple[int, int]], int]:
    """Return the (start, end) offsets of each remaining array element, and the end offset of the array."""
    bounds = []
    while True:
        for _ in range(block_remaining):
            bounds.append((at, at := skip(data, at)))
        count, at = _read_long(data, at)
        if count == 0:
            return bounds, at
        if count < 0:
            _, at = _read_long(data, at)
        block_remaining = abs(count)
        if block_remaining > len(data) - at:
            raise IndexError("a block has more values than there are bytes")


def build_skip_fn(schema: AvroType) -> SkipFn:
    """Build a function that skips one ``schema`` value at a given offset and returns the next offset."""
    child_skip_fns = [
        build_skip_fn(child)
        for child in (schema.inner, *schema.fields.values())
        if child
    ]
    size = _FIXED_SIZES.get(schema.kind, schema.size)

    def skip_record(data: memoryview, at: int) -> int:
        for skip in child_skip_fns:
            at = skip(data, at)
        return at

    def skip_optional(data: memoryview, at: int) -> int:
        branch, at = _read_long(data, at)
        return at if branch == schema.null_branch else child_skip_fns[0](data, at)

    match schema.kind:
        case "record":
            return skip_record
        case "optional":
            return skip_optional
        case "array" | "map":
            return lambda data, at: scan_value_bounds(data, at, 0, child_skip_fns[0])[1]
        case "string" | "bytes":
            return _skip_length_prefixed
        case "int" | "long" | "enum":
            return lambda data, at: _read_long(data, at)[1]
        case _:
            return lambda data, at: at + size


def _skip_length_prefixed(data: memoryview, at: int) -> int:
    size, at = _read_long(data, at)
    if not 0 <= size <= len(data) - at:
        raise IndexError("a length does not fit the record")
    return at + size


def _read_long(data: memoryview, at: int) -> tuple[int, int]:
    zigzag, shift = data[at] & 127, 7
    while data[at] > 127:
        at += 1
        zigzag |= (data[at] & 127) << shift
        if shift > 63 or zigzag >> 64:
            raise IndexError("a number has more than 64 bits")
        shift += 7
    return (zigzag >> 1) ^ -(zigzag & 1), at + 1
