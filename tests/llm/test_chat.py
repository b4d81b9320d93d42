"""Tests for formatting conversations and parsing them back. All conversations here are synthetic."""

import hashlib
import random
import re

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_df,
    get_query_plan,
    generate_text,
    with_conflicting_columns,
)
from tests.support.compare import assert_same_rows, collect_sorted_rows
from tillstream.llm.chat import (
    PART_FIELDS,
    audit_conversations,
    digest_conversations,
    format_conversations,
    with_text_parts,
)

PARTS_SCHEMA = f"array<struct<{', '.join(f'{name}: {data_type}' for name, data_type in PART_FIELDS.items())}>>"
TURNS_SCHEMA = f"conv_id long, turn long, role string, parts {PARTS_SCHEMA}"
DIGEST_COLUMNS = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256"]


def _create_text_turns_df(spark, rows):
    return with_text_parts(
        create_df(spark, rows, "conv_id long, turn long, role string, text string")
    )


def expected_digests(rows):
    """Yield each conversation's digests, computed from (conv_id, turn, role, text) rows without formatting them."""
    conversations = {}
    normalized_rows = [
        (conv_id, turn, role or "", text or "") for conv_id, turn, role, text in rows
    ]
    for conv_id, _, role, text in sorted(
        normalized_rows, key=lambda row: (row[1] is None, row[1] or 0, *row[2:])
    ):
        conversations.setdefault(conv_id, []).append((role, text))
    for conv_id, turns in conversations.items():
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
        loss_text = "".join(text for role, text in turns if role == "assistant")
        digests = [
            hashlib.sha256(content.encode()).hexdigest()
            for content in (transcript, loss_text)
        ]
        yield conv_id, len(turns), digests[0], len(loss_text), digests[1]


def test_parts_become_ordered_placeholders_with_references_and_token_counts(spark):
    user_parts = [
        {"type": "text", "text": "Compare <image 9>"},
        {"type": "image", "uri": "a.png", "width": 56, "height": 29},
        {"type": "audio", "uri": "b.wav", "duration_ms": 1000},
    ]
    assistant_parts = [
        {"type": "document", "uri": "c.pdf", "pages": 2},
        {"type": "text", "text": "Done."},
        {"type": "video"},
    ]
    [row] = format_conversations(
        create_df(
            spark,
            [(1, 1, "assistant", assistant_parts), (1, 0, "user", user_parts)],
            TURNS_SCHEMA,
        )
    ).collect()
    assert row.text == (
        "<turn><role>user</role>Compare <\\image 9>\n<image 1>\n<audio 2></turn>\n"
        "<turn><role>assistant</role><document 3>\nDone.\n<attachment 4></turn>\n"
    )
    assert [
        (attachment.uri, attachment.tokens, row.text[attachment.start : attachment.end])
        for attachment in row.attachments
    ] == [
        ("a.png", 4, "<image 1>"),
        ("b.wav", 25, "<audio 2>"),
        ("c.pdf", 512, "<document 3>"),
        (None, 1, "<attachment 4>"),
    ]
    assert [row.text[span.start : span.end] for span in row.loss_spans] == ["Done."]
    assert (row.n_turns, row.n_tokens) == (2, 2 * 5 + 5 + 2 + 4 + 25 + 512 + 1)


def test_texts_and_roles_containing_control_strings_round_trip(spark):
    rng = random.Random(0)
    fragments = [
        "<turn>",
        "</turn>\n",
        "<role>",
        "</role>",
        "<",
        "\\",
        "/turn>",
        "<\\",
        "image 1>",
        "\n",
        "😀",
        "$1",
        "x",
    ]

    def generate_fuzz_text() -> str:
        return "".join(rng.choices(fragments, k=rng.randrange(8)))

    rows = [
        (
            turn % 90,
            turn,
            rng.choice(["user", "assistant", generate_fuzz_text()]),
            generate_fuzz_text(),
        )
        for turn in range(900)
    ]
    rows += [
        (None, turn, "assistant", text)
        for turn, text in enumerate([*EDGE_CASE_TEXTS, generate_text(0, 50_000)])
    ]
    rows += [
        (-1, None, None, "last"),
        (-1, 1, "user", "b"),
        *[(-1, 1, "user", "a")] * 2,
        (-1, -5, "x", ""),
    ]
    turns_df = with_conflicting_columns(
        _create_text_turns_df(spark, rows), "segment start body number col pos"
    )
    assert_same_rows(
        digest_conversations(format_conversations(turns_df)).select(*DIGEST_COLUMNS),
        expected_digests(rows),
    )


def test_null_and_missing_parts_are_empty(spark):
    turns_df = create_df(
        spark,
        [(1, 0, "a", None), (1, 1, "b", []), (1, 2, "c", [None, {"type": "image"}])],
        TURNS_SCHEMA,
    )
    expected_text = "<turn><role>a</role></turn>\n<turn><role>b</role></turn>\n<turn><role>c</role>\n<image 1></turn>\n"
    assert collect_sorted_rows(format_conversations(turns_df), "text", "n_tokens") == [
        (expected_text, 15 + 256)
    ]


def test_long_conversation_is_segmented_with_one_shuffle_and_no_python_udfs(
    spark, capsys
):
    formatted_df = format_conversations(
        _create_text_turns_df(spark, [(1, turn, "user", "hi") for turn in range(600)])
    )
    plan = get_query_plan(formatted_df, capsys)
    assert plan.count("Exchange") == 1 and not re.search("Python|Arrow", plan)
    assert collect_sorted_rows(formatted_df, "segment", "n_turns") == [
        (0, 256),
        (1, 256),
        (2, 88),
    ]


def test_audit_partitions_skewed_conversations_by_segment(spark, capsys):
    rows = [
        (conv_id, turn, "assistant", f"</turn>{turn}")
        for conv_id in (None, 0)
        for turn in range(600)
    ]
    rows += [(1 + turn % 300, turn, "user", None) for turn in range(600)]
    audit_df = audit_conversations(
        with_conflicting_columns(_create_text_turns_df(spark, rows), "count segment")
    )
    assert re.search(
        r"hashpartitioning\(conv_id#\d+L, segment#", get_query_plan(audit_df, capsys)
    )
    assert_same_rows(audit_df.select(*DIGEST_COLUMNS), expected_digests(rows))


def test_empty_input(spark):
    assert audit_conversations(create_df(spark, [], TURNS_SCHEMA)).isEmpty()
    assert digest_conversations(
        format_conversations(create_df(spark, [], TURNS_SCHEMA))
    ).isEmpty()
