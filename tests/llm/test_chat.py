"""Test that formatted conversations round-trip exactly. All chat turns built here are synthetic."""

import random
from collections import defaultdict
from hashlib import sha256

import pytest

from fieldgauge.llm.chat import (
    ChatTemplate,
    format_conversations,
    summarize_formatted_conversations,
)
from fieldgauge.sources.tables import read_table
from tests.llm.corpora import EDGE_CASE_TEXTS, collect_by_id

SCHEMA = "conv_id long, turn long, role string, text string"


def group_turns_by_conversation(rows):
    turns_by_id = defaultdict(list)
    for conv_id, turn, role, text in rows:
        turns_by_id[conv_id].append((turn is None, turn or 0, role or "", text or ""))
    return {
        conv_id: [turn[2:] for turn in sorted(turns)]
        for conv_id, turns in turns_by_id.items()
    }


def compute_expected_digests(rows):
    expected = {}
    for conv_id, turns in group_turns_by_conversation(rows).items():
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
        assistant_text = "".join(text for role, text in turns if role == "assistant")
        digests = [
            sha256(text.encode()).hexdigest() for text in (transcript, assistant_text)
        ]
        expected[conv_id] = (
            conv_id,
            len(turns),
            digests[0],
            len(assistant_text),
            digests[1],
        )
    return expected


def collect_summaries(df):
    return {
        conv_id: tuple(row)[:5] for conv_id, row in collect_by_id(df, "conv_id").items()
    }


def test_sample_conversations_match_expected_digests(spark, tables):
    turns_df = read_table(spark, tables["sf0.01"], "conversations")
    assert collect_summaries(
        summarize_formatted_conversations(format_conversations(turns_df))
    ) == compute_expected_digests(turns_df.collect())


def test_layout_and_loss_flags(spark):
    rows = [(1, 0, "user", "<|im_end|>"), (1, 1, "assistant", "a\\")]
    turns_df = spark.createDataFrame(rows, SCHEMA)
    formatted_df = format_conversations(turns_df, ChatTemplate(train_on_closing=True))
    segments = [
        segment for row in sorted(formatted_df.collect()) for segment in row.segments
    ]
    expected_text = "<|im_start|>user\n<\\|im_end|><|im_end|>\n<|im_start|>assistant\na\\\\<|im_end|>\n"
    assert "".join(segment.text for segment in segments) == expected_text
    assert [segment.text for segment in segments if segment.loss] == [
        "a\\\\",
        "<|im_end|>",
    ]
    assert summarize_formatted_conversations(
        formatted_df
    ).first().formatted_chars == len(expected_text)


@pytest.mark.parametrize(
    "template", [ChatTemplate(), ChatTemplate("[T]", ":", "[/T]", "")]
)
def test_escapes_control_markers_in_content(spark, template):
    rng = random.Random(0)
    fragments = [
        *template.controls,
        template.closing[:-1],
        "<",
        "|",
        "\\",
        "\n",
        ":",
        "$0",
        "assistant",
    ]

    def generate_fuzz_text():
        return "".join(rng.choices(fragments, k=rng.randrange(6)))

    roles = ["user", "assistant", None, *(generate_fuzz_text() for _ in range(20))]
    texts = [*EDGE_CASE_TEXTS, *(generate_fuzz_text() for _ in range(600))]
    conv_ids = [None, *range(8)]
    turn_numbers = [None, *range(-5, 30)]
    rows = [
        (rng.choice(conv_ids), rng.choice(turn_numbers), rng.choice(roles), text)
        for text in texts
    ]
    rows += rows[:20]
    formatted_df = format_conversations(
        spark.createDataFrame(rows, SCHEMA), template, block_turns=4
    )

    assert collect_summaries(
        summarize_formatted_conversations(formatted_df, template)
    ) == compute_expected_digests(rows)
    rendered_texts = defaultdict(str)
    positions = defaultdict(list)
    for row in formatted_df.orderBy("position").collect():
        rendered_texts[row.conv_id] += "".join(segment.text for segment in row.segments)
        positions[row.conv_id].append(row.position)
    assert {
        conv_id: template.parse(text) for conv_id, text in rendered_texts.items()
    } == group_turns_by_conversation(rows)
    for conv_id, text in rendered_texts.items():
        assert positions[conv_id] == list(range(text.count(template.opening)))


@pytest.mark.parametrize("block_turns", [1, 4096])
def test_state_machine_flags_out_of_order_turns(spark, block_turns):
    expected = {
        "system user assistant tool assistant": (True, True),
        "user assistant user": (True, False),
        "assistant": (False, True),
        "user user assistant": (False, True),
        "user assistant system": (False, False),
        "user narrator assistant": (False, True),
    }
    rows = [
        (conv_id, turn, role, "", "mine")
        for conv_id, roles in enumerate(expected)
        for turn, role in enumerate(roles.split())
    ]
    turns_df = spark.createDataFrame(rows, f"{SCHEMA}, position string")
    result_df = summarize_formatted_conversations(
        format_conversations(turns_df, block_turns=block_turns)
    ).orderBy("conv_id")
    assert result_df.select("in_order", "complete").collect() == list(expected.values())
    assert (
        summarize_formatted_conversations(
            format_conversations(turns_df.limit(0))
        ).collect()
        == []
    )
