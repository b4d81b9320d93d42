"""Tests for the pairwise ranking model, evaluated on held-out documents. Low-quality samples are synthetic."""

import zlib

import numpy as np
import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    create_df,
    load,
    generate_text,
    with_conflicting_columns,
)
from tests.support.compare import collect_sorted_rows
from tillstream.llm.quality_model import (
    fit_ranking,
    score_documents,
    train_on_labels,
    train_on_preferences,
)
from tillstream.llm.queries import quality_scores
from tillstream.llm.text_features import FEATURES

LABELS_SCHEMA = "doc_id long, quality int"


def test_held_out_accuracy_on_recorded_labels(spark, corpus_dir):
    rows_by_id = {
        row.doc_id: row for row in quality_scores(spark, corpus_dir).collect()
    }
    assert len(rows_by_id) == len(load(corpus_dir, "documents"))
    assert all(
        row.held_out == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        for doc_id, row in rows_by_id.items()
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3)
        for row in rows_by_id.values()
    )
    labeled_rows = [
        (rows_by_id[row["doc_id"]], row["quality"])
        for row in load(corpus_dir, "labels")
    ]
    assert (
        np.mean([row.predicted == label for row, label in labeled_rows if row.held_out])
        >= 0.97
    )
    assert (
        np.mean([row.kept == label for row, label in labeled_rows if row.held_out])
        >= 0.95
    )


def test_weights_are_recovered_from_noisy_preferences():
    rng = np.random.default_rng(0)
    true_weights, (left, right) = rng.normal(0, 0.3, len(FEATURES)), rng.normal(
        size=(2, 30_000, len(FEATURES))
    )
    left_wins = (rng.random(30_000) < 1 / (1 + np.exp(-(left - right) @ true_weights)))[
        :, None
    ]
    assert fit_ranking(
        np.where(left_wins, left, right), np.where(left_wins, right, left)
    ).weights == pytest.approx(true_weights, abs=0.05)


def test_preference_model_ranks_unseen_documents_and_applies_quantile_cutoff(spark):
    texts = [
        generate_text(doc_id, 100).replace(" ", "## ", 25 * (doc_id % 4))
        for doc_id in range(80)
    ]
    pairs = [(doc_id, doc_id + 1) for doc_id in range(60) if doc_id % 4 < 3] + [
        (None, 1),
        (500, 1),
    ]
    docs = documents(spark, texts)
    model = train_on_preferences(
        docs, create_df(spark, pairs, "winner_id long, loser_id long")
    )
    scored_df = score_documents(docs.filter("doc_id >= 60"), model, drop_share=0.5)
    assert collect_sorted_rows(scored_df, "doc_id", "kept") == [
        (doc_id, doc_id % 4 < 2) for doc_id in range(60, 80)
    ]


def test_scores_edge_case_rows_and_keeps_ties_at_quantile_cutoff(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(0, 50_000),
        *(generate_text(seed, 90) for seed in range(9)),
    ]
    rows = [*enumerate(texts), (None, texts[8]), (8, texts[8])]
    docs = with_conflicting_columns(
        create_df(spark, rows, "doc_id long, text string"),
        "score utility quality features rank",
    )
    labels = [(doc_id, int(doc_id > 5)) for doc_id in range(16)] + [
        (None, 1),
        (3, None),
        (4, 7),
        (8, 1),
        (99, 0),
    ]
    scored_rows = collect_sorted_rows(
        score_documents(
            docs, train_on_labels(docs, create_df(spark, labels, LABELS_SCHEMA))
        ),
        "doc_id",
        "score",
    )
    scores = dict(scored_rows)
    assert (
        len(scored_rows) == len(rows)
        and scores[0] == scores[1]
        and scores[None] == scores[8]
    )
    assert all(
        0 <= scores[doc_id] <= 1 and (scores[doc_id] > 0.5) == (doc_id > 5)
        for doc_id in range(16)
    )
    model = train_on_labels(docs, create_df(spark, [(7, 1), (8, 1)], LABELS_SCHEMA))
    tied_rows = collect_sorted_rows(
        score_documents(docs, model, drop_share=0.9), "score", "kept"
    )
    assert tied_rows == [(pytest.approx(0.75, abs=0.01), True)] * len(rows)


def test_empty_documents_and_labels(spark):
    empty_df = documents(spark, [])
    model = train_on_labels(empty_df, create_df(spark, [], LABELS_SCHEMA))
    assert score_documents(empty_df, model).isEmpty()
    assert collect_sorted_rows(
        score_documents(documents(spark, ["text"]), model), "score"
    ) == [(0.5,)]
