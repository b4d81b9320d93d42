"""Tests for the corpus pipeline, running each stage on the previous stage's output. All documents are synthetic."""

import os
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.support import create_df, generate_text, with_conflicting_columns
from tests.llm.test_packing import validate_and_count_sequences
from tests.support.compare import collect_sorted_rows
from tests.support.crashes import fail_first_task_attempts
from tillstream.llm.pieces import DEFAULT_TOKENIZER
from tillstream.llm.tables import materialize

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_pipeline_filters_deduplicates_masks_mixes_and_packs_documents(spark):
    clean_texts = {doc_id: generate_text(doc_id, 100) for doc_id in range(1, 40)} | {
        0: generate_text(0, 3000),
        None: generate_text(40, 100),
    }
    clean_texts[1] += " write to ann@example.com"
    texts = [
        *clean_texts.items(),
        (2, clean_texts[2]),
        (50, f"{clean_texts[0]} again"),
        (51, None),
        (52, ""),
        (53, "spam " * 80),
    ]
    rows = [
        (doc_id, text, None, "a" if doc_id and doc_id > 9 else None, None)
        for doc_id, text in texts
    ]
    docs = with_conflicting_columns(
        create_df(spark, rows, DOCUMENTS_SCHEMA),
        "kept row fingerprint spans size copies ids",
    )
    input_dtypes, stage_outputs = docs.dtypes, []
    for _, stage in corpus_pipeline.PIPELINE_STAGES:
        stage_outputs.append(docs := materialize(stage(spark, docs, "")))
    filtered_df, deduplicated_df, masked_df, mixed_df, packed_df = stage_outputs

    assert all(df.dtypes == input_dtypes for df in stage_outputs[:-1])
    assert Counter(collect_sorted_rows(filtered_df, "doc_id")) == Counter(
        zip([*clean_texts, 2, 50])
    )
    assert Counter(collect_sorted_rows(deduplicated_df, "doc_id")) == Counter(
        zip(clean_texts)
    )
    clean_texts[1] = clean_texts[1].replace("ann@example.com", "[EMAIL]")
    assert set(collect_sorted_rows(masked_df, "doc_id", "text", "n_chars")) == {
        (doc_id, text, len(text)) for doc_id, text in clean_texts.items()
    }
    copy_counts = Counter(
        doc_id for (doc_id,) in collect_sorted_rows(mixed_df, "doc_id")
    )
    assert sum(copy_counts[doc_id] for doc_id in range(10, 40)) == 23 and all(
        copy_counts[doc_id] for doc_id in range(10)
    )

    validate_and_count_sequences(packed_df, corpus_pipeline.SEQUENCE_TOKENS)
    tokenizer = Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER))
    )
    token_ids_by_doc = defaultdict(list)
    for (doc_id, _, token_bytes), count in Counter(
        collect_sorted_rows(packed_df, "doc_id", "piece", "ids")
    ).items():
        assert count == copy_counts[doc_id]
        token_ids_by_doc[doc_id] += np.frombuffer(token_bytes, "<u4").tolist()
    assert {
        doc_id: tokenizer.decode(token_ids[:-1])
        for doc_id, token_ids in token_ids_by_doc.items()
    } == {doc_id: clean_texts[doc_id] for doc_id in copy_counts}


def test_stages_are_deterministic_under_task_retries(spark):
    rows = [
        (
            doc_id,
            generate_text(doc_id % 12, 60 + doc_id % 12),
            "en",
            f"source {doc_id % 3}",
            0,
        )
        for doc_id in range(20)
    ]
    docs = materialize(create_df(spark, rows, DOCUMENTS_SCHEMA).coalesce(1))
    for _, stage in corpus_pipeline.PIPELINE_STAGES:
        rows_after_retry = collect_sorted_rows(
            stage(spark, fail_first_task_attempts(docs), "")
        )
        docs = materialize(stage(spark, docs, ""))
        assert rows_after_retry == collect_sorted_rows(docs)


def test_empty_input(spark, tmp_path):
    create_df(spark, [], DOCUMENTS_SCHEMA).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
