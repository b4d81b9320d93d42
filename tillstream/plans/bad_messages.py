"""Group bad messages by error pattern, so that a faulty producer release shows up as a single row."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream import names, schemas
from tillstream.functions import strict_json
from tillstream.functions.text import is_invalid_utf8, decode_utf8_strict
from tillstream.operators.validation import validate_requests
from tillstream.sources.tables import read_table

# Free-text templates keep punctuation and labels (words before '=' or ':'). Runs of other words are masked as '*'.
_LETTER_CHAR = r"[A-Za-z_\P{ASCII}]"
_WORD_CHAR = r"[\w\P{ASCII}]"
_WORD_WITH_DIGIT_PATTERN = rf"(?<!{_WORD_CHAR}){_LETTER_CHAR}*+\d{_WORD_CHAR}*+"
_PLAIN_WORD_PATTERN = rf"(?<!{_WORD_CHAR}){_WORD_CHAR}++(?![=:])"
_MASK_RUN_PATTERN = r"\*[*\s.,:/-]*+"


def bad_message_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize malformed and rejected messages by pattern, with store counts and first and last seen times.

    The earliest message of each pattern is referenced as its example. Patterns are extracted before the
    shuffle, and messages are never compared pairwise.
    """
    topic_filter = F.col("topic").isin(
        names.MALFORMED_TEXT_TOPIC, names.REJECTED_TEXT_TOPIC
    )
    classified = with_pattern(
        read_table(spark, data_dir, "text_messages", spread=True).filter(topic_filter)
    )
    group_keys = ["topic", "kind", "pattern"]
    return (
        classified.select(*group_keys, *schemas.ARRIVAL_ORDER, "msg_key")
        .distinct()
        .groupBy(*group_keys)
        .agg(
            F.count("*").alias("message_count"),
            F.count_distinct("msg_key").alias("store_count"),
            F.min(F.struct(*schemas.ARRIVAL_ORDER)).alias("first"),
            F.max("appended_at").alias("last_seen"),
        )
        .select(
            *group_keys,
            "message_count",
            "store_count",
            F.col("first.appended_at").alias("first_seen"),
            "last_seen",
            *(
                F.col("first")[name].alias(f"example_{name}")
                for name in schemas.RECORD_KEY
            ),
        )
    )


def with_pattern(messages: DataFrame) -> DataFrame:
    """Add the ``kind`` and ``pattern`` of each ``msg_value``. Both are independent of IDs, amounts and basket size.

    JSON objects are described by their validation errors, invalid JSON by its syntax error, and free text by a template.
    """
    value, text = F.col("msg_value"), F.col("body")
    json = strict_json.parse(text)
    is_object = ~F.array_contains("faults.path", "$")

    def pattern_struct(kind: str, pattern: Column | str) -> Column:
        return F.struct(F.lit(kind).alias("kind"), F.lit(pattern).alias("pattern"))

    classification = (
        F.when(value.isNull(), pattern_struct("empty", "no value"))
        .when(is_invalid_utf8(value), pattern_struct("binary", "not UTF-8"))
        .when(
            is_object,
            pattern_struct("object", _format_validation_errors(F.col("faults"))),
        )
        .when(
            json.isNotNull(),
            pattern_struct(
                "json",
                F.concat(
                    strict_json.json_type_of(json), F.lit(" instead of an object")
                ),
            ),
        )
        .when(text.rlike(r"\A\s*\z"), pattern_struct("empty", "blank"))
        .when(
            text.rlike(r"\A\s*[{\[]"),
            pattern_struct("broken_json", _classify_syntax_error(text)),
        )
        .otherwise(pattern_struct("text", _extract_template(text)))
    )
    validated = validate_requests(
        messages.withColumn("body", decode_utf8_strict(value))
    )
    return validated.select(*messages.columns, F.inline(F.array(classification)))


def _format_validation_errors(errors: Column) -> Column:
    def format_error(error: Column) -> Column:
        return F.concat_ws(
            ": ", F.regexp_replace(error["path"], r"\d+", ""), error["error"]
        )

    summary = F.array_join(
        F.array_sort(F.array_distinct(F.transform(errors, format_error))), "; "
    )
    return F.when(F.size(errors) == 0, "valid sale").otherwise(summary)


def _classify_syntax_error(text: Column) -> Column:
    """Classify a JSON syntax error by the first repair that makes the text parse, or else by its quoting."""

    def is_parseable(candidate: Column) -> Column:
        return F.try_parse_json(candidate).isNotNull()

    return (
        F.when(is_parseable(text), "text after the value")
        .when(
            is_parseable(F.regexp_replace(text, r",\s*(?=[}\]])", "")), "trailing comma"
        )
        .when(text.rlike(r"\A[\s{\[]*'"), "single quotes")
        .otherwise("cut off or garbled")
    )


def _extract_template(text: Column) -> Column:
    masked = F.regexp_replace(
        F.regexp_replace(text, _WORD_WITH_DIGIT_PATTERN, "*"), _PLAIN_WORD_PATTERN, "*"
    )
    return F.trim(
        F.regexp_replace(F.regexp_replace(masked, _MASK_RUN_PATTERN, "*"), r"\s+", " ")
    )
