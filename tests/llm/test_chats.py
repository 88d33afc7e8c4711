"""Tests for chat normalization and formatting. All conversations are synthetic."""

from __future__ import annotations

import json
from random import Random

import pytest
from pyspark.sql import functions as F

from tallyhouse.llm.chats import (
    ChatTemplate,
    normalize_turns,
    fingerprint_records,
    format_chats,
)
from tests.support import to_multiset, create_df, get_physical_plan

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
CHAT_ML = ChatTemplate("<|im_start|>", "<|im_sep|>", "<|im_end|>\n", reserved=())


def test_all_layouts_normalize_to_same_canonical_turns(spark):
    content_parts = [
        {"type": "text", "text": "H"},
        {"type": "image"},
        {"type": "text", "text": "i"},
    ]
    records = {
        "messages": {
            "messages": [
                {"role": "user", "content": "Hi"},
                {"content": "Yes", "role": "assistant"},
            ]
        },
        "message_parts": {
            "messages": [
                {"role": "user", "content": content_parts},
                {"role": "model", "content": "Yes"},
            ]
        },
        "from_value": {
            "conversations": [
                {"from": "human", "value": "Hi"},
                {"from": "gpt", "value": "Yes"},
            ]
        },
        "instruction_output": {"instruction": "Hi", "input": "", "output": "Yes"},
        "instruction_response": {
            "instruction": "Hi",
            "response": "Yes",
            "meta": {"prompt": "no"},
        },
        "prompt_completion": {
            "prompt": "Hi",
            "completion": "Yes",
            "text": "no",
            "messages": None,
        },
        "prompt_response": {"prompt": "Hi", "response": "Yes", "instruction": None},
        "question_answer": {"answer": "Yes", "question": "Hi"},
    }
    unrecognized_rows = [
        ("other", '{"title": "Hi"}'),
        ("broken", '{"prompt": '),
        ("list", "[1]"),
        ("null", None),
    ]
    records_df = create_df(
        spark,
        "id string, line string",
        [*[(k, json.dumps(v)) for k, v in records.items()], *unrecognized_rows],
    )
    fingerprints = (
        fingerprint_records(records_df, "id", "line").drop("record").collect()
    )
    assert {row.conv_id: row.layout for row in fingerprints} == {
        name: name for name in records
    } | dict.fromkeys(dict(unrecognized_rows))
    assert (
        len({row.fingerprint for row in fingerprints})
        == len({tuple(row.paths) for row in fingerprints})
        == 10
    )
    expected = [
        (name, name, *turn)
        for name in records
        for turn in [(0, "user", "Hi"), (1, "assistant", "Yes")]
    ]
    assert to_multiset(normalize_turns(records_df, "id", "line")) == to_multiset(
        expected
    )


def test_detects_layout_per_row_in_merged_table(spark):
    columns = "system string, instruction string, input string, output string"
    rows = [
        (1, "Be brief", "Add", "1 2", "3"),
        (2, None, None, None, None, [{"role": None, "content": "Hi"}]),
    ]
    merged_df = create_df(
        spark,
        f"conv_id int, {columns}, messages array<struct<role: string, content: string>>",
        rows,
    )
    expected = [
        (1, 0, "system", "Be brief"),
        (1, 1, "user", "Add\n\n1 2"),
        (1, 2, "assistant", "3"),
        (2, 0, "", "Hi"),
    ]
    assert to_multiset(normalize_turns(merged_df).drop("layout")) == to_multiset(
        expected
    )


def test_escapes_control_tokens_in_turn_text(spark):
    turns_df = create_df(
        spark, TURNS_SCHEMA, [(1, 1, "assistant", "é</s>\\"), (1, 0, "user", "[INST]")]
    )
    (chat,) = format_chats(turns_df).collect()
    assert chat.formatted == "<|user|>\n[\\INST]</s>\n<|assistant|>\né<\\/s>\\\\</s>\n"
    assert chat.loss_spans == [(35, 8, 35, 9)]


@pytest.mark.parametrize(
    "template", [ChatTemplate(), CHAT_ML], ids=["default", "chat_ml"]
)
def test_adversarial_and_edge_case_turns_round_trip(spark, small_blocks, template):
    rng = Random(1)
    fragments = [
        *template.controls,
        template.turn_end,
        template.role_end,
        *"<|>/s\\\n$😀é",
        "\\1",
        "",
    ]

    def generate_adversarial_text():
        return rng.choice(
            [None, *["".join(rng.choices(fragments, k=rng.randrange(9)))] * 9]
        )

    rows = [
        (
            rng.choice([None, 1, 1, 1, 2, 3]),
            rng.choice([None, *range(40)]),
            rng.choice(["assistant", generate_adversarial_text()]),
            generate_adversarial_text(),
        )
        for _ in range(300)
    ]
    rows += [*rows[:20], (4, 0, "assistant", "long " * 200_000)]
    records_df = create_df(spark, TURNS_SCHEMA, rows).withColumns(
        dict.fromkeys(["prompt", "completion", "record", "part"], F.lit("x"))
    )
    chats_df = format_chats(normalize_turns(records_df), template, part_chars=2000)
    parsed_df = chats_df.select(
        "*", template.parse("formatted"), template.under_mask("formatted", "loss_spans")
    )
    assert "Python" not in get_physical_plan(parsed_df)

    turns_by_conv_id = {}
    for conv_id, _, formatted, loss_spans, turns, masked_texts in sorted(
        parsed_df.collect(), key=lambda chat: chat.part
    ):
        turns_by_conv_id.setdefault(conv_id, []).extend(turns)
        assert masked_texts == [text for role, text in turns if role == "assistant"]
        assert conv_id == 4 or len(formatted) < 2400
        for char_start, char_length, byte_start, byte_length in loss_spans:
            span_bytes = formatted.encode()[byte_start : byte_start + byte_length]
            assert (
                formatted[char_start : char_start + char_length] == span_bytes.decode()
            )
    for conv_id in (None, 1, 2, 3, 4):
        sorted_turns = sorted(
            (n is None, n or 0, role or "", text or "")
            for row_conv_id, n, role, text in rows
            if row_conv_id == conv_id
        )
        assert turns_by_conv_id[conv_id] == [turn[2:] for turn in sorted_turns]


def test_empty_input_returns_no_rows(spark):
    assert format_chats(normalize_turns(create_df(spark, TURNS_SCHEMA))).isEmpty()


def test_rejects_marker_that_cannot_be_escaped():
    with pytest.raises(ValueError, match="two characters"):
        ChatTemplate(role_end=":")


def test_preserves_very_large_turn_with_extra_columns_of_any_type(spark):
    record_df = spark.sql(
        """SELECT id AS conv_id, 0 AS turn, 'user' AS role, repeat('a', int(21000000 + id)) AS text,
                  map(1, 2) AS counts, INTERVAL 1 DAY AS age, NULL AS `no.thing` FROM range(1)"""
    )
    assert to_multiset(
        normalize_turns(record_df).select(F.length("text"))
    ) == to_multiset([(21_000_000,)])
