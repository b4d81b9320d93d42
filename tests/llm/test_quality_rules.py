"""Tests for quality metrics (against a Python reference), rule ordering and short-circuiting. Low-quality samples are synthetic."""

import re
from collections import Counter

from pyspark.sql import functions as F

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    create_df,
    load,
    get_query_plan,
    generate_text,
    with_conflicting_columns,
    split_words,
)
from tests.support.compare import assert_same_rows, collect_sorted_rows
from tillstream.llm.quality_rules import (
    Rule,
    apply_rules,
    drop_rejected,
    first_rejection,
    order_rules,
    plan_cascade,
    repeated_word_count,
    with_quality_metrics,
)
from tillstream.llm.queries import quality_verdicts

COUNT_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def _expected_counts(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    n_repeat_words = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    base_failed = len(words) < 50 or 100 * n_repeat_words > 50 * len(words)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def test_recorded_documents_match_reference_without_shuffle_or_python_udfs(
    spark, corpus_dir, capsys
):
    verdicts_df = quality_verdicts(spark, corpus_dir)
    assert not re.search("Exchange|Python|Arrow", get_query_plan(verdicts_df, capsys))
    expected = [
        (row["doc_id"], *_expected_counts(row["text"]))
        for row in load(corpus_dir, "documents")
    ]
    assert_same_rows(verdicts_df.select("doc_id", *COUNT_COLUMNS), expected)
    outcomes = {
        doc_id: (base_failed, kept)
        for doc_id, base_failed, kept in collect_sorted_rows(
            verdicts_df, "doc_id", "base_failed", "kept"
        )
    }
    confusion_counts = Counter(
        (row["quality"], *outcomes[row["doc_id"]]) for row in load(corpus_dir, "labels")
    )
    assert confusion_counts[1, False, False] <= 0.01 * confusion_counts[1, False, True]
    assert confusion_counts[0, False, True] <= 0.05 * confusion_counts[0, False, False]
    assert (True, True) not in outcomes.values()


def test_metrics_for_edge_case_long_and_borderline_texts(spark):
    half_repeated = "a b c " * 10 + " ".join(map(str, range(30)))
    texts = [
        *EDGE_CASE_TEXTS,
        "a a a",
        "a a a a",
        "a b c x a b c #<>",
        half_repeated,
        f"a b c {half_repeated}",
        generate_text(1, 49),
        generate_text(1, 50),
    ]
    texts.append(generate_text(2, 60_000))
    metrics_df = with_quality_metrics(
        with_conflicting_columns(documents(spark, texts), "n_words base_failed words")
    )
    assert_same_rows(
        metrics_df.select("doc_id", *COUNT_COLUMNS),
        [(doc_id, *_expected_counts(text)) for doc_id, text in enumerate(texts)],
    )


def test_trigram_hash_collisions_are_not_counted_as_repeats(spark):
    # With this many distinct trigrams, about 15 pairs collide on the 33-bit hash.
    text = " ".join(map(str, [*range(500_000), 7, 8, 9]))
    assert collect_sorted_rows(
        with_quality_metrics(documents(spark, [text])), "n_repeat_words"
    ) == [(6,)]


def test_each_rule_rejects_matching_low_quality_text(spark):
    clean_text = generate_text(3, 200)
    texts_by_rule = {
        None: clean_text,
        "too_short": generate_text(3, 20),
        "repeated_phrases": f"{clean_text} {clean_text}",
        "symbols": clean_text.replace(" ", "# "),
        "word_length": " ".join(word * 6 for word in clean_text.split()),
        "shouting": clean_text.upper(),
        "few_letters": " ".join(
            f"{word} {index}" for index, word in enumerate(clean_text.split())
        ),
        "duplicate_lines": "\nAdvertisement\n".join(f"w{index}" for index in range(60)),
    }
    verdicts_df = apply_rules(documents(spark, texts_by_rule.values()))
    assert collect_sorted_rows(verdicts_df, "doc_id", "rejected_by", "kept") == [
        (doc_id, name, not name) for doc_id, name in enumerate(texts_by_rule)
    ]


def test_rules_are_ordered_by_conditional_rejection_rate_per_cost():
    rules = [Rule(name, None) for name in ("dear", "cheap", "redundant", "idle")]
    verdict_counts = Counter(
        {
            (True, True, True, False): 40,
            (True, False, False, None): 30,
            (False,) * 4: 30,
        }
    )
    plan = order_rules(rules, [100, 10, 11, 5], verdict_counts)
    assert [(step.rule.name, step.selectivity) for step in plan[:2]] == [
        ("cheap", 0.4),
        ("dear", 0.5),
    ]


def test_sampling_orders_equally_selective_rules_by_cost(spark):
    expensive_rule = Rule("dear", lambda text, words: repeated_word_count(words) >= 0)
    cheap_rule = Rule("cheap", lambda text, words: F.size(words) >= 0)
    plan = plan_cascade(
        documents(spark, [generate_text(0, 5000)] * 40), [expensive_rule, cheap_rule]
    )
    assert [step.rule.name for step in plan] == ["cheap", "dear"]


def test_rules_short_circuit_after_first_rejection(spark):
    rules = [
        Rule("all", lambda text, _: text != ""),
        Rule("never", lambda text, _: F.raise_error(text).isNull()),
    ]
    assert collect_sorted_rows(
        documents(spark, ["x"]).select(first_rejection("text", rules))
    ) == [("all",)]


def test_filter_preserves_duplicate_rows_null_ids_and_conflicting_columns(spark):
    clean_text = generate_text(4, 80)
    rows = [(1, clean_text), (1, clean_text), (None, clean_text), (2, None), (3, "")]
    docs = with_conflicting_columns(
        create_df(spark, rows, "doc_id long, text string"), "kept row"
    )
    assert_same_rows(
        drop_rejected(docs), [(*row, "clash", "clash") for row in rows[:3]]
    )
    assert drop_rejected(documents(spark, [])).isEmpty()
