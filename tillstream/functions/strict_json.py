"""Strict JSON parsing using Spark's variant type, which preserves whether a value was a string, a number or null.

In all results, SQL null means missing or invalid, while a JSON null is a regular variant value.

Spark's parsers stop after the first value and ignore trailing content. To detect this, the input's hash is
appended as a sentinel before parsing. The parser only reads the sentinel if the entire input was a single value.
"""

from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillstream.functions.columns import evaluate_once, look_up

JSON_WHITESPACE = " \t\r\n"

_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
_NUMBER_PATTERN = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?"

# Stays below all of Spark's parser limits: 1,000 nesting levels, 1,000 digits per number and 50,000 characters per key.
_PARSER_LIMIT = 900

# JSON types, keyed by the first three letters of the variant's Spark type name.
_JSON_TYPES = {
    "STR": "string",
    "BIG": "number",
    "DEC": "number",
    "DOU": "number",
    "BOO": "boolean",
    "VOI": "null",
    "ARR": "array",
    "OBJ": "object",
}

_STRICT_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "_corrupt",
}


def parse(text: Column) -> Column:
    """Parse ``text`` into a variant. Return null unless it is exactly one JSON value.

    Long input that fails to parse is rewritten to fit the parser's limits and retried. The rewritten input is valid
    if and only if the original is: very long numbers are rounded to doubles, very long keys are hashed, and
    values nested hundreds of levels deep are validated but replaced with a placeholder.
    """

    def parse_with_sentinel(sentinel: Column) -> Column:
        wrapped = F.concat(
            F.lit("["),
            _preserve_negative_zero(text),
            F.lit(","),
            sentinel.cast("string"),
            F.lit("]"),
        )

        def parse_with_fallback(wrapped: Column) -> Column:
            rewritten = F.try_parse_json(
                _flatten_deep_nesting(map_tokens(wrapped, _shorten_token), sentinel)
            )
            fallback = F.when(
                F.octet_length(wrapped) > _PARSER_LIMIT,
                F.try_variant_get(rewritten, "$[0]", "variant"),
            )
            return F.coalesce(F.try_parse_json(wrapped), fallback)

        def verify_and_unwrap(array: Column) -> Column:
            is_valid = F.try_variant_get(array, "$[1]", "bigint") == sentinel
            return F.when(is_valid, F.try_variant_get(array, "$[0]", "variant"))

        return evaluate_once(
            evaluate_once(wrapped, parse_with_fallback), verify_and_unwrap
        )

    return evaluate_once(F.xxhash64(text), parse_with_sentinel)


def to_canonical_json(value: Column) -> Column:
    """Serialize to JSON with sorted keys, no whitespace and normalized numbers, so equal values give equal strings."""

    def normalize_number(token: Column) -> Column:
        sign, integer_part, fraction, raw_exponent = (
            F.regexp_extract(token, r"(-?)(\d+)\.?(\d*)E?(-?\d*)", group)
            for group in range(1, 5)
        )
        digits = F.rtrim(F.concat(integer_part, fraction), F.lit("0"))
        exponent = (
            F.zeroifnull(raw_exponent.try_cast("int"))
            + F.length(integer_part)
            - F.length(digits)
        )
        normalized = F.concat(
            sign, F.ltrim(digits, F.lit("0")), F.lit("e"), exponent.cast("string")
        )
        return (
            F.when(~is_number_literal(token), token)
            .when(digits == "", "0")
            .otherwise(normalized)
        )

    def normalize_all_numbers(text: Column) -> Column:
        return F.when(
            text.rlike(r"(?:^|[:,\[])-?\d"), map_tokens(text, normalize_number)
        ).otherwise(text)

    return evaluate_once(F.to_json(value), normalize_all_numbers)


def map_tokens(text: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to each token: keys (including the colon), strings, numbers and the text between them."""
    token = rf'(?s){_STRING_PATTERN}(?:[{JSON_WHITESPACE}]*+:)?|[-\d][-+.\deE]*+|[^-"\d]++|".*'
    return F.array_join(
        F.transform(F.regexp_extract_all(text, F.lit(token), 0), func), ""
    )


def parse_typed(text: Column, schema: str) -> Column:
    """Parse ``text`` directly into a struct, as a fast path that bypasses the variant type.

    Returns null unless the input is exactly one object matching ``schema``. A string field accepts any JSON value
    in serialized form, so the original is only known to be a string if ``spells_no_other_type`` is true for it.
    """
    sentinel = F.xxhash64(text)

    def strip_brace(object_text: Column) -> Column:
        # Slice as binary to avoid counting characters.
        without_brace = F.substring(
            object_text.cast("binary"), 1, F.octet_length(object_text) - 1
        )
        return F.when(object_text.endswith("}"), without_brace.cast("string"))

    trimmed = F.when(text.endswith("}"), text).otherwise(
        F.rtrim(text, F.lit(JSON_WHITESPACE))
    )
    payload = F.concat(
        evaluate_once(trimmed, strip_brace),
        F.lit(',"_seal":'),
        sentinel.cast("string"),
        F.lit("}"),
    )

    def verify_and_unwrap(struct: Column) -> Column:
        is_valid = (struct["_seal"] == sentinel) & struct["_corrupt"].isNull()
        return F.when(is_valid, struct.dropFields("_seal", "_corrupt"))

    return evaluate_once(
        F.from_json(
            payload, f"{schema}, _seal bigint, _corrupt string", _STRICT_OPTIONS
        ),
        verify_and_unwrap,
    )


def spells_no_other_type(text: Column) -> Column:
    return ~text.rlike(rf'\A(?:[\[{{"]|(?:{_NUMBER_PATTERN}|true|false)\z)')


def is_number_literal(text: Column) -> Column:
    return text.rlike(rf"\A{_NUMBER_PATTERN}\z")


def json_type_of(value: Column) -> Column:
    """Return the variant's JSON type: 'string', 'number', 'boolean', 'null', 'array' or 'object'."""
    return look_up(F.substring(F.schema_of_variant(value), 1, 3), _JSON_TYPES)


def fields(value: Column, names: Iterable[str]) -> Column:
    """Extract the given case-sensitive keys as a struct of variants. Return null if the value is not an object."""
    return value.try_cast(
        "struct<" + ",".join(f"`{name}`:variant" for name in names) + ">"
    )


def object_entries(value: Column) -> Column:
    """Return an array of (``key``, ``value``) entries sorted by key, or null if the value is not an object."""
    return F.map_entries(value.try_cast("map<string,variant>"))


def elements(value: Column) -> Column:
    """Return a JSON array's elements as variants, or null if the value is not an array."""
    return value.try_cast("array<variant>")


def string(value: Column) -> Column:
    """Return the text of a JSON string, or null for any other type."""
    return F.when(is_string(value), value.try_cast("string"))


def as_double(value: Column) -> Column:
    """Return a JSON number as the nearest double, or null for any other type."""
    return F.when(json_type_of(value) == "number", value.try_cast("double"))


def is_string(value: Column) -> Column:
    return F.schema_of_variant(value) == "STRING"


def _preserve_negative_zero(text: Column) -> Column:
    """Append an exponent to ``-0.0`` so the variant stores it as a double. As a decimal it would lose its sign."""
    negative_zero = r"-0\.0++(?![\deE])"
    pattern = rf'\G(?:{_STRING_PATTERN}|[^-"]++|(?!(?<![eE]){negative_zero})-)*+{negative_zero}'
    return F.when(
        text.contains("-0.0"), F.regexp_replace(text, pattern, "$0e0")
    ).otherwise(text)


def _shorten_token(token: Column) -> Column:
    rounded = F.replace(
        token.try_cast("double").cast("string"), F.lit("Infinity"), F.lit("1e999")
    )
    key = F.when(
        token.startswith('"') & token.endswith(":"),
        F.try_parse_json(token).try_cast("string"),
    )
    return (
        F.when(F.octet_length(token) <= _PARSER_LIMIT, token)
        .when(is_number_literal(token), rounded)
        .when(F.length(key) > _PARSER_LIMIT, F.format_string('"%s":', F.sha2(key, 256)))
        .otherwise(token)
    )


def _flatten_deep_nesting(array_text: Column, placeholder: Column) -> Column:
    """Return a JSON array of the input truncated at depth ``_PARSER_LIMIT``, followed by the removed subtrees.

    Subtrees are truncated in the same way. The text is split before each bracket, and a bracket's depth is derived
    from its index among all brackets and among the opening or closing ones. Sorting by depth band, then by
    position, moves the deeply nested fragments to the end.
    """

    def fragment(depth: Column, segment: Column, offset: int, text: Column) -> Column:
        band = F.greatest(F.floor(depth / _PARSER_LIMIT), F.lit(0))
        return F.struct(
            band.alias("band"),
            (2 * segment["place"] + offset).alias("place"),
            text.alias("text"),
        )

    def split_opening(segment: Column, open_index: Column) -> Column:
        depth = 2 * open_index - segment["place"]
        starts_band = (depth > 0) & (depth % _PARSER_LIMIT == 0)
        stub = fragment(
            depth - 1,
            segment,
            0,
            F.when(starts_band, F.format_string("[%d]", placeholder)),
        )
        return F.array(
            stub,
            fragment(
                depth,
                segment,
                1,
                F.concat_ws("", F.when(starts_band, ","), segment["text"]),
            ),
        )

    def split_closing(segment: Column, close_index: Column) -> Column:
        depth = segment["place"] - 2 * close_index - 1
        text = segment["text"]
        return F.array(
            fragment(depth, segment, 0, text.substr(1, 1)),
            fragment(depth - 1, segment, 1, F.substr(text, F.lit(2))),
        )

    def reorder(segments: Column) -> Column:
        opening = F.transform(
            F.filter(segments, lambda segment: segment["opens"]), split_opening
        )
        closing = F.transform(
            F.filter(segments, lambda segment: ~segment["opens"]), split_closing
        )
        return F.concat_ws(
            "",
            F.lit("["),
            F.sort_array(F.flatten(F.concat(opening, closing)))["text"],
            F.lit("]"),
        )

    def to_segment(text: Column, index: Column) -> Column:
        return F.struct(
            index.alias("place"),
            text.alias("text"),
            text.substr(1, 1).isin("[", "{").alias("opens"),
        )

    segment_pattern = rf'(?s)[\[\]{{}}](?:{_STRING_PATTERN}|[^"\[\]{{}}]++|".*)*+'
    return evaluate_once(
        F.transform(
            F.regexp_extract_all(array_text, F.lit(segment_pattern), 0), to_segment
        ),
        reorder,
    )
