"""Heuristic quality rules, applied as a short-circuit cascade of built-in expressions.

Each rule's cost and rejection rate are profiled on a sample. Rules then run in descending order of rejections per unit
cost, stopping at the first that rejects a document. The order affects performance, but never which documents are kept.
"""

from collections import Counter
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstream.functions.columns import evaluate_once, once
from tillstream.llm.text import split_nonblank_lines, null_to_empty, split_words

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
REPEAT_WINDOW_WORDS = 3

SYMBOL_PATTERN = r"[#*$%&|<>]"

# Each hashed n-gram is packed into one long: its start index in this many low bits, and its hash in the high bits.
_START_BITS = 31


class Rule(NamedTuple):
    """A named predicate. ``rejects(text, words)`` takes non-null text and its words, and is true to drop the document."""

    name: str
    rejects: Callable[[Column, Column], Column]


class RuleEstimate(NamedTuple):
    """A rule's cost in nanoseconds per sampled document, and its rejection rate among the documents that reach it."""

    rule: Rule
    cost: float
    selectivity: float


def word_chars(words: Column) -> Column:
    return F.length(F.concat_ws("", words))


def symbol_count(text: Column) -> Column:
    return F.regexp_count(text, F.lit(SYMBOL_PATTERN))


def duplicate_count(lines: Column) -> Column:
    """Count the lines that duplicate an earlier line."""
    return F.size(lines) - F.size(F.array_distinct(lines))


def repeated_word_count(words: Column) -> Column:
    """Count the words covered by a trigram that occurs more than once in the text.

    Duplicates are found by sorting in two passes. A cheap pass sorts all trigrams by a truncated hash, then an exact
    pass sorts only those that share a hash by their text.
    """

    def ngram_indices(start: Column) -> list[Column]:
        return [start + offset for offset in range(REPEAT_WINDOW_WORDS)]

    def hash_ngram(_: Column, start: Column) -> Column:
        return (
            F.shiftleft(
                F.xxhash64(*(words[index] for index in ngram_indices(start))),
                _START_BITS,
            )
            + start
        )

    def resolve_ngram(hashed_ngram: Column) -> Column:
        start = hashed_ngram.bitwiseAND((1 << _START_BITS) - 1).cast("int")
        phrase = F.concat_ws(" ", *(words[index] for index in ngram_indices(start)))
        return F.struct(phrase.alias("phrase"), start.alias("start"))

    hashed_ngrams = F.transform(
        F.array_repeat(F.lit(0), F.size(words) - (REPEAT_WINDOW_WORDS - 1)), hash_ngram
    )
    candidates = _keep_duplicates_by_key(
        hashed_ngrams, lambda hashed_ngram: F.shiftright(hashed_ngram, _START_BITS)
    )
    duplicates = _keep_duplicates_by_key(
        F.transform(candidates, resolve_ngram), lambda ngram: ngram["phrase"]
    )
    return F.size(
        F.array_distinct(
            F.flatten(
                F.transform(
                    duplicates["start"], lambda start: F.array(*ngram_indices(start))
                )
            )
        )
    )


def _keep_duplicates_by_key(values: Column, key: Callable[[Column], Column]) -> Column:
    """Return the array elements whose key occurs more than once. Elements must sort primarily by their key."""

    def filter_duplicates(sorted_values: Column) -> Column:
        def has_adjacent_duplicate(value: Column, index: Column) -> Column:
            prev_key, next_key = (
                key(F.get(sorted_values, index + offset)) for offset in (-1, 1)
            )
            return (key(value) == prev_key) | (key(value) == next_key)

        return F.filter(sorted_values, has_adjacent_duplicate)

    return evaluate_once(F.sort_array(values), filter_duplicates)


def _is_too_short(n_words: Column) -> Column:
    return n_words < MIN_WORDS


def _is_too_repetitive(n_repeat_words: Column, n_words: Column) -> Column:
    return 100 * n_repeat_words.cast("long") > MAX_REPEATED_PERCENT * n_words.cast(
        "long"
    )


def _exceeds_word_match_ratio(words: Column, pattern: str, max_ratio: float) -> Column:
    return F.size(
        F.filter(words, lambda word: word.rlike(pattern))
    ) > max_ratio * F.size(words)


def _has_mostly_duplicate_lines(text: Column, _: Column) -> Column:
    def exceeds_duplicate_char_ratio(lines: Column) -> Column:
        return word_chars(lines) > 2 * word_chars(F.array_distinct(lines)).cast("long")

    return evaluate_once(split_nonblank_lines(text), exceeds_duplicate_char_ratio)


BASE_RULES = (
    Rule("too_short", lambda text, words: _is_too_short(F.size(words))),
    Rule(
        "repeated_phrases",
        lambda text, words: _is_too_repetitive(
            repeated_word_count(words), F.size(words)
        ),
    ),
)

# These thresholds leave a wide margin for normal prose in any space-delimited language.
STYLE_RULES = (
    Rule("symbols", lambda text, words: symbol_count(text) > 0.1 * F.size(words)),
    Rule(
        "word_length",
        lambda text, words: ~F.try_divide(word_chars(words), F.size(words)).between(
            2, 15
        ),
    ),
    Rule(
        "shouting",
        lambda text, words: _exceeds_word_match_ratio(
            words, r"^\P{L}*+\p{Lu}\P{Ll}++$", 0.5
        ),
    ),
    Rule(
        "few_letters",
        lambda text, words: _exceeds_word_match_ratio(words, r"^\P{L}++$", 0.4),
    ),
    Rule("duplicate_lines", _has_mostly_duplicate_lines),
)

RULES = (*BASE_RULES, *STYLE_RULES)


def with_quality_metrics(docs: DataFrame) -> DataFrame:
    """Add quality metric columns and ``base_failed``, which is true if any of ``BASE_RULES`` rejects the ``text``.

    The metrics are ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` and ``n_repeat_words``. They cover the
    full text and are 0 for null or empty text. Existing columns with these names are overwritten; all rows and other
    columns are preserved.
    """
    text = null_to_empty("text")

    def build_metrics(words: Column) -> dict[str, Column]:
        return {
            "n_words": F.size(words),
            "word_chars": word_chars(words),
            "n_symbols": symbol_count(text),
            "n_dup_lines": evaluate_once(split_nonblank_lines(text), duplicate_count),
            "n_repeat_words": repeated_word_count(words),
        }

    def build_metrics_struct(words: Column) -> Column:
        return F.struct(
            *(
                metric.cast("long").alias(name)
                for name, metric in build_metrics(words).items()
            )
        )

    # Stage the metrics in a column that is overwritten anyway, to avoid a name collision with the caller's columns.
    metrics_df = docs.withColumn(
        "base_failed", once(evaluate_once(split_words(text), build_metrics_struct))
    )
    metric_cols = {
        name: F.col("base_failed")[name]
        for name in metrics_df.schema["base_failed"].dataType.names
    }
    base_failed = _is_too_short(metric_cols["n_words"]) | _is_too_repetitive(
        metric_cols["n_repeat_words"], metric_cols["n_words"]
    )
    return metrics_df.withColumns({**metric_cols, "base_failed": base_failed})


def plan_cascade(
    docs: DataFrame, rules: Sequence[Rule] = RULES, sample_rows: int = 2000
) -> list[RuleEstimate]:
    """Profile every rule on about ``sample_rows`` documents, and order the rules by rejections per unit cost.

    Only one row per distinct combination of rule results is collected to the driver.
    """
    sample_df = docs.select(null_to_empty("text").alias("text")).sample(
        min(1.0, sample_rows / max(docs.count(), 1)), seed=0
    )
    # A projection evaluates its columns from left to right, so the timestamps are taken between the rules.
    profile_cols = [_nano_time().alias("clock_0")]
    for i, rule in enumerate(rules):
        is_rejected = rule.rejects(F.col("text"), F.col("words"))
        profile_cols += [
            is_rejected.alias(f"verdict_{i}"),
            _nano_time().alias(f"clock_{i + 1}"),
        ]
    rule_indices = range(len(rules))
    elapsed_cols = (
        F.sum(F.col(f"clock_{i + 1}") - F.col(f"clock_{i}")) for i in rule_indices
    )
    profile_rows = (
        sample_df.withColumn("words", once(split_words("text")))
        .select(*profile_cols)
        .groupBy(F.array(*(f"verdict_{i}" for i in rule_indices)).alias("verdicts"))
        .agg(F.count("*").alias("documents"), F.array(*elapsed_cols).alias("spent"))
        .collect()
    )
    result_counts = Counter(
        {tuple(row.verdicts): row.documents for row in profile_rows}
    )
    costs = [
        sum(row.spent[i] for row in profile_rows) / max(result_counts.total(), 1)
        for i in rule_indices
    ]
    return order_rules(rules, costs, result_counts)


def order_rules(
    rules: Sequence[Rule], costs: Sequence[float], result_counts: Counter
) -> list[RuleEstimate]:
    """Order rules greedily by rejections per unit cost among the documents that pass the earlier rules.

    ``result_counts`` maps each tuple of per-rule results to a document count. Ties go to the cheaper rule, then to
    the earlier one.
    """
    plan = []
    remaining = sorted(range(len(rules)), key=costs.__getitem__)
    while remaining:
        rejection_counts = {
            i: sum(count for results, count in result_counts.items() if results[i])
            for i in remaining
        }
        best = max(remaining, key=lambda i: rejection_counts[i] / max(costs[i], 1))
        plan.append(
            RuleEstimate(
                rules[best],
                costs[best],
                rejection_counts[best] / max(result_counts.total(), 1),
            )
        )
        result_counts = Counter(
            {
                results: count
                for results, count in result_counts.items()
                if not results[best]
            }
        )
        remaining.remove(best)
    return plan


def first_rejection(text: Column | str, rules: Sequence[Rule]) -> Column:
    """Return the name of the first rule that rejects the text, or null. Later rules are not evaluated."""

    def evaluate_rules(words: Column) -> Column:
        rejections = (
            F.when(rule.rejects(null_to_empty(text), words), rule.name)
            for rule in rules
        )
        return F.coalesce(*rejections, F.lit(None).cast("string"))

    return evaluate_once(split_words(text), evaluate_rules)


def apply_rules(
    docs: DataFrame, rules: Sequence[Rule] = RULES, sample_rows: int = 2000
) -> DataFrame:
    """Add ``kept`` and ``rejected_by`` (the name of the rejecting rule, or null), without shuffling the documents.

    Each ``text`` is evaluated independently and in full, so duplicate rows get the same result. Null text is treated
    as empty, and so as too short. A rule that returns null does not reject. If several rules would reject a document,
    the first in the profiled order is reported. Existing columns with these two names are overwritten, and empty
    input gives empty output.
    """
    ordered_rules = [
        estimate.rule for estimate in plan_cascade(docs, rules, sample_rows)
    ]
    flagged_df = docs.withColumn(
        "rejected_by", once(first_rejection("text", ordered_rules))
    )
    return flagged_df.withColumn("kept", F.col("rejected_by").isNull())


def drop_rejected(
    docs: DataFrame, rules: Sequence[Rule] = RULES, sample_rows: int = 2000
) -> DataFrame:
    """Return the rows that pass ``apply_rules``, with their original columns unchanged."""
    flagged_df = apply_rules(
        docs.select("text", F.struct("*").alias("row")), rules, sample_rows
    )
    return flagged_df.filter("kept").select("row.*")


def _nano_time() -> Column:
    return F.reflect(F.lit("java.lang.System"), F.lit("nanoTime")).cast("long")
