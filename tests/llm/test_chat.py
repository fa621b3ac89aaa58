"""Tests for formatting and parsing conversations. All turns are synthetic."""

import math
import random

import pytest
from pyspark.sql.functions import col, lit

from labloom.llm.chat import PART, ChatTemplate, format_conversations, text_parts
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    generate_text,
    uses_python_udf,
)
from tests.support import get_executed_plan, rows_of

TURN_SCHEMA = "conv_id long, turn long, role string"
SPECIAL_TOKEN_INJECTIONS = [
    "[INST]",
    "[/INST]",
    "</s>",
    "<s>",
    "<|image:1|>",
    "[\\INST]",
    "<\\\\/s>",
    "\\",
]
SPECIAL_TOKEN_INJECTIONS += [
    "[",
    "<",
    "INST]",
    "/s>",
    "$1",
    "<|im_end|>",
    "<|im_start|>",
    "\n",
    "é😀",
]


def build_text_turns(frame, rows):
    return frame(f"{TURN_SCHEMA}, text string", rows).withColumn(
        "parts", text_parts(col("text"))
    )


def parse_formatted_chat(formatted_df, template=ChatTemplate()):
    turns = template.read_turns(formatted_df.formatted).alias("turns")
    loss_texts = template.read_spans(
        formatted_df.formatted, formatted_df.loss_spans
    ).alias("loss")
    return formatted_df.select("*", turns, loss_texts)


def test_formats_attachments_as_ordered_placeholders_with_token_counts(frame):
    user_parts = [
        {"type": "text", "text": "Look: "},
        {"type": "image", "uri": "cat.png", "width": 57, "height": 28},
        None,
        {"text": " and "},
        {"type": "audio", "uri": "purr.wav", "seconds": 2.01},
    ]
    assistant_parts = [
        {"type": "document", "uri": "cats.pdf", "pages": 3},
        {"type": "text", "text": "[IN"},
        {"type": "text", "text": "ST]"},
        {"type": "smell", "uri": None},
        {"type": "audio", "uri": "?", "seconds": math.nan},
    ]
    rows = [
        (1, 1, "assistant", assistant_parts),
        (1, 0, "user", user_parts),
        (1, 2, "user", None),
    ]
    formatted_df = format_conversations(
        frame(f"{TURN_SCHEMA}, parts array<{PART}>", rows)
    )
    [row] = parse_formatted_chat(formatted_df).collect()
    answer = "<|document:3|>[\\INST]<|file:4|><|audio:5|>"
    assert row.formatted == (
        "<s>[INST]user[/INST]Look: <|image:1|> and <|audio:2|></s>"
        f"[INST]assistant[/INST]{answer}</s>[INST]user[/INST]</s>"
    )
    assert [tuple(attachment) for attachment in row.attachments] == [
        (1, "image", "cat.png", 3),
        (2, "audio", "purr.wav", 51),
        (3, "document", "cats.pdf", 768),
        (4, "file", None, 256),
        (5, "audio", "?", 256),
    ]
    assert [row.formatted[start : start + size] for start, size in row.loss_spans] == [
        answer
    ]
    text_tokens, template_tokens = 6, 1 + 3 * 4
    assert row.expanded_tokens == 3 + 51 + 768 + 2 * 256 + text_tokens + template_tokens


@pytest.mark.parametrize(
    "template",
    [ChatTemplate(), ChatTemplate("<|im_start|>", "<|im_sep|>", "<|im_end|>")],
)
def test_escapes_injected_special_tokens_in_text_and_role(frame, template):
    rng = random.Random(0)

    def generate_injection() -> str:
        return "".join(rng.choices(SPECIAL_TOKEN_INJECTIONS, k=rng.randrange(7)))

    chats = [
        [
            (role, generate_injection())
            for role in (generate_injection(), "assistant") * 2
        ]
        for _ in range(300)
    ]
    rows = [
        (conv_id, i, *turn)
        for conv_id, turns in enumerate(chats)
        for i, turn in enumerate(turns)
    ]
    formatted_df = format_conversations(
        build_text_turns(frame, rng.sample(rows, len(rows))), template
    )
    for conv_id, row in collect_by_id(
        parse_formatted_chat(formatted_df, template), "conv_id"
    ).items():
        assert [tuple(turn) for turn in row.turns] == chats[conv_id]
        assert row.loss == [
            text for role, text in chats[conv_id] if role == "assistant"
        ]
        assert list(map(row.formatted.count, template.controls)) == [
            1,
            4,
            4,
            4,
            0,
            0,
            0,
            0,
        ]


def test_handles_nulls_ties_duplicates_and_long_texts(frame):
    rows = [
        (None, None, "user", "last"),
        (None, 1, "user", "b"),
        (None, 1, "user", "a"),
    ]
    rows += [(None, 1, "user", "a"), (None, 0, None, None)]
    texts = [*EDGE_CASE_TEXTS, generate_text(1, 200_000), "[" + "\\" * 100_000]
    rows += [(1, i, "assistant", text) for i, text in enumerate(texts)]
    turns_df = build_text_turns(frame, rows).withColumns(
        {"place": lit(0), "formatted": lit(0)}
    )
    parsed = collect_by_id(
        parse_formatted_chat(format_conversations(turns_df)), "conv_id"
    )
    assert [turn.text for turn in parsed[None].turns] == ["", "a", "a", "b", "last"]
    assert (parsed[None].turns[0].role, parsed[None].loss) == ("", [])
    assert parsed[1].loss == [text or "" for text in texts]
    assert rows_of(format_conversations(build_text_turns(frame, []))) == []


def test_splits_long_conversation_into_segments_with_one_shuffle(spark):
    turns_df = spark.range(10_000).selectExpr(
        "1 AS conv_id", "id AS turn", "'user' AS role"
    )
    formatted_df = format_conversations(
        turns_df.withColumn("parts", text_parts(lit("hi")))
    )
    assert rows_of(formatted_df, "segment", "n_turns") == [
        (0, 4096),
        (1, 4096),
        (2, 1808),
    ]
    assert get_executed_plan(formatted_df).count(
        "Exchange"
    ) == 1 and not uses_python_udf(formatted_df)


@pytest.mark.parametrize(
    "markers", [("[A]", "[A]B"), ("[A[", "[B]"), ("\\A", "[B]"), ("#", "[B]")]
)
def test_rejects_template_with_unescapable_markers(markers):
    with pytest.raises(ValueError, match="Control strings"):
        ChatTemplate(*markers)
