"""Tests for source mixing: targets match exact fractions, and samples match their targets and inclusion probabilities."""

from collections import Counter, defaultdict
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from tests.llm.support import (
    create_df,
    load,
    get_query_plan,
    with_conflicting_columns,
    split_words,
)
from tests.support.compare import collect_sorted_rows
from tillstream.llm.mixing import MixConfig, allocate_copies, mix_corpus
from tillstream.llm.queries import source_mix

SCHEMA = "doc_id long, source string, text string"


def _expected_targets(sizes: dict) -> dict:
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: rank % 3 + 1 for rank, source in enumerate(sorted_sources)}
    targets = {}
    while weights:
        words_per_weight = Fraction(
            sum(sizes.values()) - sum(targets.values()), sum(weights.values())
        )
        capped_sources = [
            source
            for source, weight in weights.items()
            if weight * words_per_weight > 3 * sizes[source]
        ]
        for source in capped_sources or list(weights):
            targets[source] = min(
                weights.pop(source) * words_per_weight, 3 * sizes[source]
            )
    return targets


def _assert_valid_mix(allocations) -> None:
    """Check per-document (source, size, source size, target, sampled words) rows against the expected targets."""
    by_source = defaultdict(list)
    for source, *metrics in allocations:
        by_source[source].append(metrics)
    sizes = {source: sum(row[0] for row in rows) for source, rows in by_source.items()}
    for source, target in _expected_targets(sizes).items():
        doc_sizes, source_sizes, targets, sampled_sizes = zip(*by_source[source])
        assert set(source_sizes) == {sizes[source]} and list(set(targets)) == [
            pytest.approx(float(target))
        ]
        assert abs(sum(sampled_sizes) - target) <= max(doc_sizes) / 2
        base_copies = target // max(sizes[source], 1)
        assert all(
            sampled in (base_copies * size, min(base_copies + 1, 3) * size)
            for size, sampled in zip(doc_sizes, sampled_sizes)
        )


def test_corpus_mix_meets_targets_and_is_deterministic(spark, corpus_dir, settings):
    docs = {row["doc_id"]: row for row in load(corpus_dir, "documents")}
    actual = collect_sorted_rows(source_mix(spark, corpus_dir).drop("copies"))
    assert [row[:2] for row in actual] == sorted(
        (doc_id, len(split_words(doc["text"]))) for doc_id, doc in docs.items()
    )
    _assert_valid_mix((docs[doc_id]["source"], *metrics) for doc_id, *metrics in actual)
    settings({"spark.sql.shuffle.partitions": "5"})
    assert collect_sorted_rows(source_mix(spark, corpus_dir).drop("copies")) == actual


def test_skewed_small_empty_and_null_sources(spark, no_broadcasts):
    doc_counts = {"Z": 900, "a": 3, "": 120, "é": 200, "￿": 100, "😀": 150, None: 60}
    sources = [source for source, count in doc_counts.items() for _ in range(count)]
    rows = [
        (doc_id, source, "w " * (doc_id % 40)) for doc_id, source in enumerate(sources)
    ]
    rows += [(-1, "mute", None), (-2, "mute", " "), (None, "Z", "w " * 30_000)]
    result_df = allocate_copies(
        with_conflicting_columns(
            create_df(spark, rows, SCHEMA), "size target key row rank cut_off"
        )
    )
    sampled_size = (F.col("size") * F.col("copies")).alias("taken")
    _assert_valid_mix(
        collect_sorted_rows(
            result_df.select("source", "size", "source_size", "target", sampled_size)
        )
    )
    assert collect_sorted_rows(result_df, "key", "row") == [("clash", "clash")] * len(
        rows
    )


def test_inclusion_probability_is_proportional_to_priority(spark):
    docs_df = spark.range(20_000).select(
        F.col("id").alias("doc_id"), F.lit("only").alias("source")
    )
    config = MixConfig(volume=0.5, priority=lambda size: size)
    result_df = allocate_copies(docs_df, config, size=F.col("doc_id") % 2 * 2 + 1)
    assert dict(result_df.groupBy("size").avg("copies").collect()) == pytest.approx(
        {1: 0.2, 3: 0.6}, abs=0.015
    )


def test_mix_replicates_and_drops_rows_without_a_shuffle(spark, capsys):
    rows = [(1, "a", "x y"), (1, "a", "x y"), (2, "b", "x y z w"), (3, "c", "x y z w")]
    config = MixConfig(
        weight=lambda source, rank: F.when(source == "a", 2).when(source == "b", 1)
    )
    mixed_df = mix_corpus(
        with_conflicting_columns(create_df(spark, rows, SCHEMA), "original copies"),
        config,
    )
    assert "Exchange hashpartitioning" not in get_query_plan(mixed_df, capsys)
    assert Counter(collect_sorted_rows(mixed_df)) == {
        (*rows[0], "clash", "clash"): 4,
        (*rows[2], "clash", "clash"): 1,
    }


def test_copies_are_capped_regardless_of_volume(spark):
    docs_df = create_df(spark, [(1, "a", "x"), (2, "b", "x y")], SCHEMA)
    assert collect_sorted_rows(
        allocate_copies(docs_df, MixConfig(volume=10)), "copies", "target"
    ) == [(3, 3.0), (3, 6.0)]


@pytest.mark.parametrize("rows", [[], [(1, None, None)]])
def test_allocates_no_copies_when_corpus_has_no_words(spark, rows):
    assert collect_sorted_rows(
        allocate_copies(create_df(spark, rows, SCHEMA)), "target", "copies"
    ) == [(0.0, 0)] * len(rows)
