"""Detect and redact PII. Regex patterns match fixed formats, and a trained tagger detects free-form PII.

Both run in a single Arrow pass with no shuffle, processing the text in size-limited chunks.
"""

from collections.abc import Iterator
from itertools import repeat

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstream.llm.batches import chunk_by_bytes
from tillstream.llm.pii_examples import create_seed_examples
from tillstream.llm.pii_patterns import (
    PATTERNS,
    PREFILTER_PATTERN,
    Span,
    find_pattern_spans,
)
from tillstream.llm.pii_tagger import Tagger, train_tagger
from tillstream.llm.word_shapes import WordTokenizer

_SPANS_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int64(),
            "end": pa.int64(),
            "by_pattern": pa.bool_(),
        }
    )
)

_TEXT_BYTES_PER_CHUNK = 512 << 10


def detect_pii(docs: DataFrame, tagger: Tagger | None = None) -> DataFrame:
    """Add a ``spans`` column of detected PII, with fields ``kind``, ``start``, ``end`` and ``by_pattern``.

    Offsets are in code points, end exclusive. Spans are sorted by start, with ties ordered as email, ip, card, phone,
    then the tagger's kinds. Every pattern match is included and flagged ``by_pattern``; a tagger span is included
    unless a pattern match contains it. The default tagger is trained on ``create_seed_examples``.

    Texts are not truncated, and null or empty texts have no spans. Rows are processed independently, so duplicates
    are preserved and empty input gives empty output. An existing ``spans`` column is overwritten.
    """
    tagger = tagger or train_tagger(create_seed_examples(docs.sparkSession))

    @F.arrow_udf(
        "array<struct<kind: string, start: long, end: long, by_pattern: boolean>>"
    )
    def detect_spans(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for detections in _scan(batches, tagger):
            yield pa.array(
                [
                    [(*span, by_pattern) for span, by_pattern in spans]
                    for _, spans in detections
                ],
                _SPANS_TYPE,
            )

    return docs.withColumn("spans", detect_spans(_valid_utf8_text()))


def redact_pii(docs: DataFrame, tagger: Tagger | None = None) -> DataFrame:
    """Replace each span that ``detect_pii`` finds in ``text`` with a placeholder for its kind, such as ``[EMAIL]``.

    Overlapping spans are merged into one placeholder, using the first span's kind. Null texts and texts without
    spans are unchanged. All rows and other columns are preserved.
    """
    tagger = tagger or train_tagger(create_seed_examples(docs.sparkSession))

    @F.arrow_udf("string")
    def redact_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for detections in _scan(batches, tagger):
            yield pa.array(
                (
                    text and mask_spans(text, [span for span, _ in spans])
                    for text, spans in detections
                ),
                pa.string(),
            )

    return docs.withColumn("text", redact_texts(_valid_utf8_text()))


def mask_spans(text: str, spans: list[Span]) -> str:
    """Replace spans with ``[KIND]`` placeholders, merging overlaps. ``spans`` must be sorted by start."""
    parts, cursor = [], 0
    for kind, start, end in spans:
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])


def _valid_utf8_text() -> Column:
    return F.make_valid_utf8("text")


def _scan(
    batches: Iterator[pa.Array], tagger: Tagger
) -> Iterator[Iterator[tuple[str | None, list]]]:
    """Yield an iterator of (text, detected spans) pairs for each batch."""
    tokenizer = None
    for texts in batches:
        tokenizer = tokenizer or WordTokenizer()
        yield _iter_detected_spans(texts, tokenizer, tagger)


def _iter_detected_spans(
    texts: pa.Array, tokenizer: WordTokenizer, tagger: Tagger
) -> Iterator[tuple[str | None, list]]:
    for chunk in chunk_by_bytes(texts, _TEXT_BYTES_PER_CHUNK):
        chunk_texts = texts[chunk].to_pylist()
        prefilter_mask = pc.match_substring_regex(
            texts[chunk], PREFILTER_PATTERN
        ).to_pylist()
        tagger_spans = tagger.spans(
            tokenizer.read([text or "" for text in chunk_texts])
        )
        for text, is_candidate, spans in zip(chunk_texts, prefilter_mask, tagger_spans):
            yield text, _merged(find_pattern_spans(text) if is_candidate else [], spans)


def _merged(
    pattern_spans: list[Span], tagger_spans: list[Span]
) -> list[tuple[Span, bool]]:
    """Return ``(span, by_pattern)`` pairs sorted by start, dropping tagger spans contained in a pattern match."""
    kinds = list(PATTERNS)
    pattern_spans = sorted(pattern_spans, key=lambda span: kinds.index(span.kind))
    merged, max_pattern_end = [], 0
    candidates = [*zip(pattern_spans, repeat(True)), *zip(tagger_spans, repeat(False))]
    for span, by_pattern in sorted(
        candidates, key=lambda candidate: candidate[0].start
    ):
        if by_pattern or span.end > max_pattern_end:
            merged.append((span, by_pattern))
        if by_pattern:
            max_pattern_end = max(max_pattern_end, span.end)
    return merged
