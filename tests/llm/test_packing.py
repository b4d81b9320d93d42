"""Tests for tokenization, chunking and packing, checked against the reference tokenizer and sequential best-fit."""

import bisect
import os
import random
import zlib
from collections import defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    create_df,
    load,
    generate_text,
    with_conflicting_columns,
)
from tests.support.compare import assert_same_rows, collect_sorted_rows
from tillstream.llm.packing import pack_pieces
from tillstream.llm.pieces import (
    DEFAULT_TOKENIZER,
    assemble_sequences,
    tokenize_into_pieces,
)
from tillstream.llm.queries import packed_pieces
from tillstream.llm.tokens import BatchEncoder


def _read_tokenizer_definition(name: str = DEFAULT_TOKENIZER) -> str:
    return Path(os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


def _pieces(docs, capacity: int):
    tokenizer = Tokenizer.from_str(_read_tokenizer_definition())
    for doc_id, text in docs:
        token_ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        for piece_index, end in enumerate(
            reversed(range(len(token_ids), 0, -capacity))
        ):
            start = max(end - capacity, 0)
            yield doc_id, piece_index, start, end - start, token_ids[
                start:end
            ].tobytes()


def _best_fit_decreasing(lengths, capacity: int) -> int:
    remaining_capacities = []
    for length in sorted(lengths, reverse=True):
        index = bisect.bisect_left(remaining_capacities, length)
        bisect.insort(
            remaining_capacities,
            (
                remaining_capacities.pop(index)
                if index < len(remaining_capacities)
                else capacity
            )
            - length,
        )
    return len(remaining_capacities)


def validate_and_count_sequences(packed_df, capacity: int) -> int:
    """Return the sequence count, asserting that each starts at offset 0, has no gaps or overlaps, and fits ``capacity``."""
    sequence_lengths = defaultdict(int)
    for sequence_id, offset, length in collect_sorted_rows(
        packed_df, "sequence_id", "offset", "length"
    ):
        assert offset == sequence_lengths[sequence_id] and offset + length <= capacity
        sequence_lengths[sequence_id] += length
    return len(sequence_lengths)


@pytest.mark.parametrize("name", [DEFAULT_TOKENIZER, "word_bpe_49k.json"])
def test_batch_encoder_matches_reference_tokenizer(name):
    rng = random.Random(0)
    fragments = [
        *"   \n\t\r\x0b\x1c\x85\xa0 　\0aZ9é漢😀'.<",
        "'s",
        "'ll",
        "the",
        " the",
        "<|endoftext|>",
        "—",
    ]
    texts = [
        "",
        *("".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(4000)),
        generate_text(0, 3000),
        "",
    ]
    tokenizer = Tokenizer.from_str(_read_tokenizer_definition(name))
    encoder = BatchEncoder(_read_tokenizer_definition(name))
    for batch_slice in (slice(None), slice(7, 40), slice(0, 1)):
        token_ids, bounds = encoder.encode(pa.array(texts)[batch_slice])
        actual = [part.tolist() for part in np.split(token_ids, bounds[1:-1])]
        assert actual == [
            tokenizer.encode(text, add_special_tokens=False).ids
            for text in texts[batch_slice]
        ]


def test_corpus_packing_matches_reference(spark, corpus_dir):
    docs = [(row["doc_id"], row["text"]) for row in load(corpus_dir, "documents")]
    expected_pieces = [
        (*piece[:4], zlib.crc32(piece[4])) for piece in _pieces(docs, 2048)
    ]
    packed_df = packed_pieces(spark, corpus_dir)
    assert_same_rows(packed_df.drop("sequence_id", "offset"), expected_pieces)
    assert (
        validate_and_count_sequences(packed_df, 2048)
        <= _best_fit_decreasing([piece[3] for piece in expected_pieces], 2048) + 1
    )


def test_sequences_preserve_all_tokens_of_edge_case_long_and_duplicate_rows(spark):
    docs = [
        *enumerate([*EDGE_CASE_TEXTS, generate_text(1, 20_000), " a" * 63, " a" * 64]),
        (3, "one"),
        (None, "no id"),
    ]
    pieces_df = tokenize_into_pieces(
        with_conflicting_columns(
            create_df(spark, docs, "doc_id long, text string"), "ids piece length"
        ),
        capacity=64,
    )
    actual = [
        (
            piece.doc_id,
            piece.piece,
            sequence.ids[4 * piece.offset : 4 * (piece.offset + piece.length)],
        )
        for sequence in assemble_sequences(pack_pieces(pieces_df, 64)).collect()
        for piece in sequence.pieces
    ]
    assert sorted(actual, key=repr) == sorted(
        (
            (doc_id, piece_index, token_ids)
            for doc_id, piece_index, *_, token_ids in _pieces(docs, 64)
        ),
        key=repr,
    )


@pytest.mark.parametrize(
    "lengths",
    [[1] * 5000, [33] * 900 + [1] * 300, [60, 40, 70, 30, 80, 20, 100] * 50],
    ids=["tiny", "hot", "pairs"],
)
def test_equal_and_complementary_lengths_fill_sequences_exactly(spark, lengths):
    assert (
        validate_and_count_sequences(
            pack_pieces(create_df(spark, zip(lengths), "length long"), 100), 100
        )
        == sum(lengths) / 100
    )


def test_piece_gets_best_fit_and_competing_piece_gets_second_best(spark):
    packed_df = pack_pieces(
        create_df(spark, zip([55, 70, 80, 19, 18]), "length long"), 100
    )
    sequence_by_length = dict(collect_sorted_rows(packed_df, "length", "sequence_id"))
    assert (sequence_by_length[19], sequence_by_length[18]) == (
        sequence_by_length[80],
        sequence_by_length[70],
    )


def test_adjacent_duplicates_rarely_share_a_sequence(spark):
    packed_df = pack_pieces(
        create_df(
            spark, [(i // 3, 20) for i in range(900)], "doc_id long, length long"
        ),
        100,
    )
    assert validate_and_count_sequences(packed_df, 100) == 180
    assert len(set(collect_sorted_rows(packed_df, "doc_id", "sequence_id"))) > 880


def test_invalid_lengths_get_null_offsets_and_extra_columns_are_preserved(spark):
    pieces_df = with_conflicting_columns(
        create_df(spark, zip([None, 0, 11, 4]), "length long"), "id row size offset"
    )
    expected = [
        (None, "clash", None),
        (0, "clash", None),
        (4, "clash", 0),
        (11, "clash", None),
    ]
    assert (
        collect_sorted_rows(pack_pieces(pieces_df, 10), "length", "row", "offset")
        == expected
    )


def test_empty_input(spark):
    assert assemble_sequences(
        pack_pieces(tokenize_into_pieces(documents(spark, [])))
    ).isEmpty()
