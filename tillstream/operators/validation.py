"""Validate raw sale submissions, report all errors, and conform valid sales to the record contract.

A submission is *malformed* if it does not match the sale schema, *rejected* if it matches but a number
overflows the contract's 32-bit types, and *accepted* otherwise.

Validation runs as JVM expressions in a single pass. Most bodies take the *fast path*: they parse directly
into the sale schema, with unambiguously valid values. The rest fall back to variant parsing, which is
several times more expensive but distinguishes all JSON types.
"""

import operator
from collections.abc import Callable
from functools import cache, partial, reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstream import schemas
from tillstream.functions import strict_json
from tillstream.functions.columns import is_finite, evaluate_once, look_up, once

ACCEPTED = "accepted"
MALFORMED = "malformed"
REJECTED = "rejected"
STATUS_CODES = {ACCEPTED: 200, MALFORMED: 422, REJECTED: 500}
VALIDATION_ERRORS_SCHEMA = "faults array<struct<path:string,error:string>>"


class FieldRule(NamedTuple):
    """Validation rule for a single field.

    ``read`` converts a variant to a value, or to null on a JSON type mismatch. ``is_plain`` confirms that a
    value parsed directly as ``spark_type`` had a valid JSON type. ``fits`` is an optional constraint, and
    ``misfit`` is the error reported when it fails.
    """

    spark_type: str
    read: Callable[[Column], Column]
    is_plain: Callable[[Column], Column]
    fits: Callable[[Column], Column] | None = None
    misfit: str = "range"


def _parse_numeric(value: Column) -> Column:
    """Parse a variant as a double. Tills may send a JSON number, a strictly numeric string, or a boolean."""
    is_castable = ~strict_json.is_string(value) | strict_json.is_number_literal(
        value.try_cast("string")
    )
    return F.when(is_castable, value.try_cast("double"))


def _is_integer(number: Column) -> Column:
    return F.rint(number) == number


def _build_schema(rules: dict[str, FieldRule]) -> str:
    return ", ".join(f"{key} {rule.spark_type}" for key, rule in rules.items())


def _can_use_fast_path(values: Column, rules: dict[str, FieldRule]) -> Column:
    checks = (
        check(values[key])
        for key, rule in rules.items()
        for check in (rule.is_plain, rule.fits)
        if check
    )
    return reduce(operator.and_, checks)


_TEXT_RULE = FieldRule(
    "string", read=strict_json.string, is_plain=strict_json.spells_no_other_type
)
_MONEY_RULE = FieldRule(
    "double",
    read=_parse_numeric,
    is_plain=F.isnotnull,
    fits=lambda amount: is_finite(amount.cast("float")),
)
_QUANTITY_RULE = FieldRule(
    "double",
    read=lambda value: F.when(
        _is_integer(value.try_cast("double")), _parse_numeric(value)
    ),
    is_plain=_is_integer,
    fits=lambda quantity: quantity.between(-(2**31), 2**31 - 1),
)

# Required fields of a submission and of each of its items. Unknown fields are ignored.
ITEM_RULES = {
    "item_id": _TEXT_RULE,
    "name": _TEXT_RULE,
    "price": _MONEY_RULE,
    "quantity": _QUANTITY_RULE,
}
SALE_RULES = {
    "user_id": _TEXT_RULE,
    "transaction_id": _TEXT_RULE,
    "timestamp": _TEXT_RULE,
    "store_id": _TEXT_RULE,
    "total_amount": _MONEY_RULE,
    "items": FieldRule(
        f"array<struct<{_build_schema(ITEM_RULES)}>>",
        read=strict_json.elements,
        is_plain=lambda items: F.forall(
            items, lambda item: _can_use_fast_path(item, ITEM_RULES)
        ),
        fits=lambda items: F.array_size(items) > 0,
        misfit="too_short",
    ),
}


def validate_requests(requests: DataFrame) -> DataFrame:
    """Validate the JSON in ``body`` of a batch or streaming DataFrame. Adds:

    - ``faults``: every invalid path with its error: not_json, missing, type, too_short or range;
    - ``submitted``: the parsed values, with numbers still 64-bit; null unless accepted;
    - ``outcome`` and ``status_code``: the response to the sender.
    """
    errors = F.col("_verdict.faults")
    outcome = (
        F.when(F.size(errors) == 0, ACCEPTED)
        .when(F.array_distinct(errors["error"]) == F.array(F.lit("range")), REJECTED)
        .otherwise(MALFORMED)
    )
    return requests.withColumn("_verdict", once(_validate_body())).select(
        *requests.columns,
        errors,
        F.when(F.size(errors) == 0, F.col("_verdict.values")).alias("submitted"),
        outcome.alias("outcome"),
        look_up(outcome, STATUS_CODES).alias("status_code"),
    )


def conform_to_contract(validated: DataFrame) -> DataFrame:
    """Replace ``submitted`` with the six record contract fields, downcasting to 32 bits and dropping item names."""

    def conform_item(item: Column) -> Column:
        return F.struct(
            item["item_id"].alias("item_id"),
            item["price"].cast("float").alias("price"),
            item["quantity"].try_cast("int").alias("quantity"),
        )

    sale = {name: F.col("submitted")[name] for name in schemas.SALE_FIELDS}
    sale.update(
        total_amount=sale["total_amount"].cast("float"),
        items=F.transform(sale["items"], conform_item),
    )
    return validated.withColumns(sale).drop("submitted")


def reject(validated: DataFrame, condition: Column, error: str) -> DataFrame:
    """Mark accepted requests matching ``condition`` as rejected, for failures in a downstream step."""
    updates = {
        "outcome": REJECTED,
        "status_code": STATUS_CODES[REJECTED],
        "faults": F.array(_validation_error("$", error)),
    }
    should_reject = is_accepted() & condition
    return validated.withColumns(
        {
            name: F.when(should_reject, value).otherwise(F.col(name))
            for name, value in updates.items()
        }
    )


def get_accepted_sales(requests: DataFrame) -> DataFrame:
    """Return the accepted requests with their sale fields."""
    return conform_to_contract(validate_requests(requests).filter(is_accepted()))


def is_accepted() -> Column:
    return F.col("outcome") == ACCEPTED


def item_path(place: Column, key: str = "") -> Column:
    """Build the path to the item at zero-based index ``place``, or to one of its fields."""
    return F.concat(
        F.lit("items["), place.cast("string"), F.lit(f"].{key}" if key else "]")
    )


@cache
def _validate_body() -> Column:
    """Return a struct of ``faults`` and ``values`` for ``body``. Cached because the expression is large."""
    body = F.col("body")

    def validate(parsed: Column) -> Column:
        return F.when(
            _can_use_fast_path(parsed, SALE_RULES),
            _validation_result(F.array(), parsed),
        ).otherwise(_validate_sale(body))

    return evaluate_once(
        strict_json.parse_typed(body, _build_schema(SALE_RULES)), validate
    )


def _validate_sale(text: Column) -> Column:
    """Validate arbitrary text as a sale: first its top-level fields, then each of its items."""

    def validate_top_level(json: Column) -> Column:
        non_object_error = F.when(json.isNull(), "not_json").otherwise("type")
        return _validate_object(
            json, SALE_RULES, lambda key: key or "$", non_object_error
        )

    def validate_items(sale_result: Column) -> Column:
        def merge_results(item_results: Column) -> Column:
            errors = F.concat(
                sale_result["faults"],
                F.coalesce(F.flatten(item_results["faults"]), F.array()),
            )
            return _validation_result(
                F.array_compact(errors),
                sale_result["values"].withField("items", item_results["values"]),
            )

        def validate_item(item: Column, place: Column) -> Column:
            return _validate_object(item, ITEM_RULES, partial(item_path, place), "type")

        return evaluate_once(
            F.transform(sale_result["values"]["items"], validate_item), merge_results
        )

    return evaluate_once(
        evaluate_once(strict_json.parse(text), validate_top_level), validate_items
    )


def _validate_object(
    json: Column,
    rules: dict[str, FieldRule],
    build_path: Callable[[str], Column | str],
    non_object_error: Column | str,
) -> Column:
    """Validate one JSON object. The resulting ``faults`` array contains a null for each valid field."""

    def validate_fields(raw_fields: Column, values: Column) -> Column:
        field_errors = (
            _validate_field(build_path(key), raw_fields[key], values[key], rule)
            for key, rule in rules.items()
        )
        errors = F.when(
            raw_fields.isNull(),
            F.array(_validation_error(build_path(""), non_object_error)),
        ).otherwise(F.array(*field_errors))
        return _validation_result(errors, values)

    def parse_and_validate(raw_fields: Column) -> Column:
        values = F.struct(
            *(rule.read(raw_fields[key]).alias(key) for key, rule in rules.items())
        )
        return evaluate_once(values, partial(validate_fields, raw_fields))

    return evaluate_once(strict_json.fields(json, rules), parse_and_validate)


def _validate_field(
    path: Column | str, raw_value: Column, value: Column, rule: FieldRule
) -> Column:
    error = F.when(
        value.isNull(),
        _validation_error(
            path, F.when(raw_value.isNull(), "missing").otherwise("type")
        ),
    )
    return (
        error.when(~rule.fits(value), _validation_error(path, rule.misfit))
        if rule.fits
        else error
    )


def _validation_result(errors: Column, values: Column) -> Column:
    return F.struct(errors.alias("faults"), values.alias("values"))


def _validation_error(path: Column | str, error: Column | str) -> Column:
    return F.struct(F.lit(path).alias("path"), F.lit(error).alias("error"))
