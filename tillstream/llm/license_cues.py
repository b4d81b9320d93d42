"""Find passages and token windows that may be licence notices, using cues derived from the templates."""

import re
from collections.abc import Callable, Iterable
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstream.functions.columns import evaluate_once, once
from tillstream.llm.stop_words import STOP_WORDS
from tillstream.llm.tables import materialize
from tillstream.llm.tfidf import TOKEN_PATTERN, tokenize
from tillstream.operators.joins import join_narrow_lookup

# Number of consecutive template tokens that count as a quote. Shorter templates must match in full.
QUOTE_NGRAM_SIZE = 3

_ABBREVIATION_PATTERN = re.compile("[A-Z]{2,3}")
_VERSION_PATTERN = re.compile("v|version|[0-9.]+")


def build_cue_predicate(templates: DataFrame) -> Callable[[Column], Column]:
    """Build a predicate that checks a text for a cue: a keyword from the ``text`` column of ``templates``.

    Stop words and versions are excluded because they identify no licence, even though "Version 2.0" is similar to
    "the Apache License, Version 2.0". Short abbreviations must be uppercase or followed by a version, which rules out
    the German "mit". All of these still count within a template quote. If a text has no cue, none of its passages do.
    """
    rows = templates.select(
        tokenize("text"), F.regexp_extract_all("text", F.lit(TOKEN_PATTERN), 0)
    ).collect()
    raw_vocabulary = {word for _, raw_tokens in rows for word in raw_tokens}
    non_abbreviations = {
        word.lower()
        for word in raw_vocabulary
        if not _ABBREVIATION_PATTERN.fullmatch(word)
    }
    abbreviations = {word.lower() for word in raw_vocabulary} - non_abbreviations
    keywords = (
        {
            word
            for tokens, _ in rows
            for word in tokens
            if not _VERSION_PATTERN.fullmatch(word)
        }
        - STOP_WORDS
        - abbreviations
    )
    ngrams = set()
    for tokens, _ in rows:
        ngrams.update(
            zip(
                *(tokens[start:] for start in range(min(QUOTE_NGRAM_SIZE, len(tokens))))
            )
        )
        ngrams.update(
            pair
            for pair in pairwise(tokens)
            if pair[0] in abbreviations and _VERSION_PATTERN.fullmatch(pair[1])
        )
    phrase_pattern = f" {_build_alternation_pattern(' '.join(ngram) for ngram in ngrams if keywords.isdisjoint(ngram))} "
    uppercase_pattern = rf"(?=[A-Z])(?<!\p{{L}}){_build_alternation_pattern(map(str.upper, abbreviations))}(?![\p{{L}}0-9])"

    def has_keyword_or_phrase(tokens: Column) -> Column:
        padded = F.concat_ws(" ", F.lit(""), tokens, F.lit(""))
        return F.exists(
            tokens, lambda token: token.isin(sorted(keywords))
        ) | padded.rlike(phrase_pattern)

    return lambda text: evaluate_once(
        tokenize(text), has_keyword_or_phrase
    ) | text.rlike(uppercase_pattern)


def extract_quote_windows(passages: DataFrame, templates: DataFrame) -> DataFrame:
    """Extract a token window wherever a passage (``passage_id``, ``text``) quotes a template (``template_id``, ``text``).

    Each row has both ids and a ``text`` of ``width`` tokens (the template's length), aligned with the quote's first
    occurrence in the template. Windows at a passage boundary are shifted inwards, because a truncated window such as
    "released under the" would be similar to many templates. A passage no longer than the template already fits in one
    window and produces no row.
    """
    words, width = F.col("words"), F.col("width")
    template_tokens = templates.select(
        "template_id", tokenize("text").alias("words")
    ).withColumn("width", F.size(words))
    template_ngrams = materialize(
        template_tokens.filter(width > 0)
        .select(
            "template_id",
            "width",
            F.posexplode(_ngrams(words, F.least(width, F.lit(QUOTE_NGRAM_SIZE)))),
        )
        .groupBy("template_id", "width", F.col("col").alias("run"))
        .agg(F.min("pos").alias("offset"))
    )
    ngram_sizes = [
        row[0]
        for row in template_ngrams.select(F.least(width, F.lit(QUOTE_NGRAM_SIZE)))
        .distinct()
        .collect()
    ]
    passage_tokens = passages.select(
        "passage_id", once(tokenize("text")).alias("words")
    )
    passage_ngrams = (
        passage_tokens.withColumn("total", F.size(words))
        .withColumn("length", F.explode(F.lit(ngram_sizes).cast("array<int>")))
        .select(
            "passage_id",
            "total",
            F.posexplode(_ngrams(words, F.col("length"))).alias("place", "run"),
        )
    )
    start = F.least(
        F.greatest(F.col("place") - F.col("offset"), F.lit(0)), F.col("total") - width
    )
    spans = (
        join_narrow_lookup(
            passage_ngrams, template_ngrams, ["run"], F.col("passage_id")
        )
        .filter(F.col("total") > width)
        .groupBy("passage_id")
        .agg(
            F.collect_set(F.struct("template_id", "width", start.alias("start"))).alias(
                "spans"
            )
        )
    )

    def add_window_text(span: Column) -> Column:
        return span.withField(
            "text", F.concat_ws(" ", F.slice(words, span["start"] + 1, span["width"]))
        )

    return (
        passage_tokens.join(spans, "passage_id")
        .select("passage_id", F.inline(F.transform("spans", add_window_text)))
        .drop("start")
    )


def _ngrams(words: Column, n: Column) -> Column:
    """Return all word n-grams, for ``n`` up to ``QUOTE_NGRAM_SIZE``.

    Avoids ``slice``, which would copy the entire array for each n-gram.
    """

    def build_ngram(_: Column, start: Column) -> Column:
        return F.concat_ws(
            " ",
            *(
                F.when(n > offset, F.get(words, start + offset))
                for offset in range(QUOTE_NGRAM_SIZE)
            ),
        )

    return F.transform(F.array_repeat(F.lit(0), F.size(words) - n + 1), build_ngram)


def _build_alternation_pattern(texts: Iterable[str]) -> str:
    """Build a regex that matches any of ``texts`` literally, or never matches if ``texts`` is empty."""
    return f"(?:{'|'.join(map(re.escape, sorted(texts))) or '(?!)'})"
