"""Tests for chat formatting. All turns and attachments are synthetic."""

from __future__ import annotations

import random
from hashlib import sha256

from duebook.llm.chat import PART_SCHEMA, format_conversations
from duebook.llm.queries import conversation_digests
from tests.comparing import collect_sorted_rows
from tests.llm.texts import EDGE_CASE_TEXTS, get_physical_plan, uses_python_udf

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
MESSAGES_SCHEMA = (
    f"conv_id long, turn long, role string, parts array<{PART_SCHEMA}>, turns string"
)


def make_part(
    kind, text=None, uri=None, width=None, height=None, seconds=None, pages=None
):
    return kind, text, uri, width, height, seconds, pages


def test_formats_attachments_as_numbered_placeholders_with_references_and_token_counts(
    spark,
):
    user_parts = [
        make_part("image", uri="a.png", width=900, height=448),
        make_part("text", "And <image:9>?"),
    ]
    assistant_parts = [
        make_part("text", "A cat."),
        make_part("audio", uri="b.wav", seconds=2.5),
        make_part("document", uri="c.pdf", pages=2),
        make_part("video", uri="d.mp4"),
        make_part("audio", seconds=float("nan")),
        make_part(None, "Done."),
    ]
    messages = [
        (1, 1, "assistant", assistant_parts, "x"),
        (1, 0, "user", user_parts, "x"),
        (1, 2, None, None, "x"),
    ]
    formatted_df = format_conversations(
        spark.createDataFrame(messages, MESSAGES_SCHEMA)
    )
    assert (
        not uses_python_udf(formatted_df)
        and get_physical_plan(formatted_df).count("Exchange") == 1
    )
    (example,) = formatted_df.collect()
    assert example.text == (
        "<turn><role>user</role>\n<image:1>\nAnd <\\image:9>?</turn>\n"
        "<turn><role>assistant</role>\nA cat.\n<audio:2>\n<document:3>\n<attachment:4>\n<audio:5>\n"
        "Done.</turn>\n<turn><role></role>\n</turn>\n"
    )
    assert [example.text[start:end] for start, end in example.loss_spans] == [
        "A cat.",
        "Done.",
    ]
    assert [
        (attachment.uri, attachment.tokens) for attachment in example.attachments
    ] == [
        ("a.png", 768),
        ("b.wav", 75),
        ("c.pdf", 2048),
        ("d.mp4", 0),
        (None, 25),
    ]
    assert example.attachment_tokens == 2916
    for attachment in example.attachments:
        assert example.text.startswith(
            f"<{attachment.kind}:{attachment.number}>", attachment.start
        )


def test_adversarial_and_edge_case_turns_round_trip(spark):
    rng = random.Random(1)
    fragments = [
        "<",
        "\\",
        "/",
        "turn>",
        "role>",
        "</turn>\n",
        "<turn><role>",
        "image:",
        "\n",
        "$1",
        "😀",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(12))) for _ in range(600)]
    roles = ["user", "assistant", "assistant", None, "</role>\n"]
    rows = [
        (
            rng.choice([None, *range(40)]),
            rng.choice([None, *range(9)]),
            rng.choice(roles),
            text,
        )
        for text in [*texts, *EDGE_CASE_TEXTS, "<" + "\\" * 200_000]
    ]
    rows += rows[:20]

    expected = {}
    for conv_id in {row[0] for row in rows}:
        conv_turns = [
            (turn is None, turn or 0, role or "", text or "")
            for row_conv_id, turn, role, text in rows
            if row_conv_id == conv_id
        ]
        expected[conv_id] = [(role, text) for _, _, role, text in sorted(conv_turns)]
    actual = collect_sorted_rows(
        conversation_digests(spark.createDataFrame(rows, TURNS_SCHEMA))
    )
    assert len(actual) == len(expected)
    for (
        conv_id,
        n_turns,
        turns_digest,
        loss_chars,
        loss_digest,
        formatted_chars,
        _,
    ) in actual:
        turns = expected[conv_id]
        plain_text = "".join(f"{role}\n{text}\n" for role, text in turns)
        loss_text = "".join(text for role, text in turns if role == "assistant")
        assert (n_turns, turns_digest) == (
            len(turns),
            sha256(plain_text.encode()).hexdigest(),
        )
        assert (loss_chars, loss_digest) == (
            len(loss_text),
            sha256(loss_text.encode()).hexdigest(),
        )
        assert formatted_chars > len(plain_text)


def test_empty_input_returns_no_examples(spark):
    assert conversation_digests(spark.createDataFrame([], TURNS_SCHEMA)).collect() == []
