"""Column expressions for words and lines. Words are delimited by ASCII whitespace; null text is treated as empty."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def null_to_empty(text: Column | str) -> Column:
    return F.coalesce(text, F.lit(""))


def split_words(text: Column | str) -> Column:
    return F.regexp_extract_all(null_to_empty(text), F.lit(WORD_PATTERN), 0)


def word_count(text: Column | str) -> Column:
    return F.size(split_words(text)).cast("long")


def split_nonblank_lines(text: Column | str) -> Column:
    """Split text on line feeds only and drop blank lines."""
    return F.filter(
        F.split(null_to_empty(text), "\n"), lambda line: line.rlike(WORD_PATTERN)
    )


def map_ngrams(
    words: Column, n: int, func: Callable[[Column, Column], Column]
) -> Column:
    """Apply ``func(ngram, start)`` to each n-gram. ``words`` is referenced repeatedly, so bind it with ``evaluate_once``."""

    def apply_to_ngram(_: Column, start: Column) -> Column:
        return func(
            F.concat_ws(" ", *(words[start + offset] for offset in range(n))), start
        )

    return F.transform(
        F.array_repeat(F.lit(0), F.size(words) - (n - 1)), apply_to_ngram
    )
