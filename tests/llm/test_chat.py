"""Tests for chat normalization and formatting. All conversations are synthetic."""

import hashlib
import json
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from quayside.llm.chat import ChatTemplate, digest_conversations, format_conversations
from quayside.llm.chat_layouts import (
    FieldSource,
    ChatLayout,
    normalize_turns,
    count_by_layout,
)
from tests.llm.support import with_conflicting_columns
from tests.support import create_df, max_partition_fraction, collect_rows

CHAT_RECORD_SCHEMA = "conv_id bigint, turn bigint, record string"
SAMPLE_TURNS = [("user", "Hi"), ("assistant", "Yo")]
MESSAGES = [{"role": role, "content": text} for role, text in SAMPLE_TURNS]

SAMPLES = [
    ({"messages": MESSAGES, "id": 7}, "messages", SAMPLE_TURNS),
    (
        {"system": "Be", "messages": MESSAGES},
        "messages",
        [("system", "Be"), *SAMPLE_TURNS],
    ),
    (
        {
            "messages": [
                {"role": "user", "content": [{"text": "a"}, {"text": "b"}]},
                None,
                {},
            ]
        },
        "messages",
        [("user", "a\n\nb"), ("", "")],
    ),
    (MESSAGES, "message_list", SAMPLE_TURNS),
    (
        {
            "conversations": [
                {"from": "human", "value": "Hi"},
                {"from": "gpt", "value": "Yo"},
            ]
        },
        "speakers",
        SAMPLE_TURNS,
    ),
    (
        {"contents": [{"role": "model", "parts": [{"text": "Yo"}]}]},
        "parts",
        SAMPLE_TURNS[1:],
    ),
    ({"instruction": "Hi", "input": "", "output": "Yo"}, "instruction", SAMPLE_TURNS),
    (
        {"instruction": "a", "context": "b", "response": None},
        "instruction",
        [("user", "a\n\nb")],
    ),
    ({"prompt": "Hi", "response": "Yo", "system": None}, "prompt", SAMPLE_TURNS),
    (
        {"question": "\ud800", "answer": 0},
        "question",
        [("user", "?"), ("assistant", "0")],
    ),
    ({"role": None, "text": None}, "single_turn", [("", "")]),
    ({"system": "Be", "dialog": ["Hi"]}, None, None),
    (7, None, None),
]


def records(spark, texts):
    return create_df(
        spark,
        [(conv_id, 0, text) for conv_id, text in enumerate(texts)],
        CHAT_RECORD_SCHEMA,
    )


def create_turns_df(spark, rows):
    json_rows = [
        (*turn_key, json.dumps({"role": role, "text": text}))
        for *turn_key, role, text in rows
    ]
    return normalize_turns(
        with_conflicting_columns(
            create_df(spark, json_rows, CHAT_RECORD_SCHEMA).repartition(3)
        )
    )


def compute_turn_digests(turns):
    full_text = "".join(f"{role}\n{text}\n" for role, text in turns)
    loss_text = "".join(text for role, text in turns if role == "assistant")
    full_digest, loss_digest = (
        hashlib.sha256(t.encode()).hexdigest() for t in (full_text, loss_text)
    )
    return len(turns), full_digest, len(loss_text), loss_digest


def test_normalizes_each_layout_to_canonical_turns(spark):
    texts = [json.dumps(record) for record, _, _ in SAMPLES] + [
        None,
        "",
        "{",
        "[" * 100_000,
    ]
    rows = sorted(
        collect_rows(
            normalize_turns(records(spark, texts)), "conv_id", "layout", "turns"
        )
    )
    actual = [
        (layout, turns and [tuple(turn.values()) for turn in turns])
        for _, layout, turns in rows
    ]
    assert actual == [sample[1:] for sample in SAMPLES] + [(None, None)] * 4


def test_fingerprint_depends_only_on_field_paths_and_can_be_pinned_to_layout(spark):
    records_df = records(
        spark, ['{"q": {"t": ["a"]}, "n": 1}', '{"n": "x", "q": {"t": ["b", "c"]}}']
    )
    [(fingerprint, layout, count)] = collect_rows(
        count_by_layout(normalize_turns(records_df))
    )
    assert (layout, count) == (None, 2)
    pinned_df = normalize_turns(
        records_df,
        pinned={fingerprint: ChatLayout("own", [FieldSource("user", ["q.t[]"])])},
    )
    assert sorted(collect_rows(pinned_df.selectExpr("turns[0].text"))) == [
        ("a",),
        ("b\n\nc",),
    ]


def test_detects_layout_of_merged_schema_structs_from_non_null_fields(spark):
    rows = [({"prompt": "Hi", "answer": None},), ({"prompt": None, "answer": "Yo"},)]
    normalized_df = normalize_turns(
        create_df(spark, rows, "record struct<prompt: string, answer: string>")
    )
    assert sorted(collect_rows(normalized_df, "layout")) == [("prompt",), ("question",)]


ADVERSARIAL_FRAGMENTS_STRATEGY = st.lists(
    st.sampled_from(["<turn>", "</turn>", "\\", "[", "]", "n", "\n", "<", "turn>"])
)


@settings(max_examples=500)
@given(
    st.lists(
        st.tuples(
            ADVERSARIAL_FRAGMENTS_STRATEGY.map("".join),
            ADVERSARIAL_FRAGMENTS_STRATEGY.map("".join),
        )
    )
)
def test_role_and_text_cannot_inject_turn_delimiters(turns):
    template = ChatTemplate()
    formatted = "".join(segment for turn in turns for segment in template.render(*turn))
    assert list(template.parse(formatted)) == turns
    assert formatted.count("<turn>") == formatted.count("</turn>") == len(turns)


def test_loss_mask_covers_exactly_the_assistant_text(spark):
    rows = [(1, 1, "assistant", "🦜 <|im_end|>"), (1, 0, "user", "Hi")]
    template = ChatTemplate("<|im_start|>", "<|im_end|>")
    [(text, spans)] = collect_rows(
        format_conversations(create_turns_df(spark, rows), template),
        "text",
        "loss_spans",
    )
    assert (
        text
        == "<|im_start|>user\nHi<|im_end|>\n<|im_start|>assistant\n🦜 \\]<|im_end|>\n"
    )
    assert [text[span["start"] : span["end"]] for span in spans] == ["🦜 \\]"]


def test_nulls_ties_duplicates_and_long_texts_round_trip(spark):
    long_text = "</turn>\\" * 200_000
    rows = [(1, None, "user", "last"), (1, 0, "user", "b"), *[(1, 0, "user", "a")] * 2]
    rows += [
        (1, -3, None, None),
        (1, 1, "assistant", long_text),
        (None, 0, "assistant", None),
    ]
    digests_df = digest_conversations(
        format_conversations(create_turns_df(spark, rows))
    )
    expected_turns = [
        ("", ""),
        *(("user", text) for text in "aab"),
        ("assistant", long_text),
        ("user", "last"),
    ]
    assert {row[0]: row[1:5] for row in collect_rows(digests_df)} == {
        1: compute_turn_digests(expected_turns),
        None: compute_turn_digests([("assistant", "")]),
    }


def test_large_conversation_is_split_into_bounded_parts_across_partitions(
    spark, many_tasks
):
    turns = [(["user", "assistant"][i % 2], f"turn {i}") for i in range(3000)]
    turns_df = create_turns_df(
        spark, [(1, i - 100, *turn) for i, turn in enumerate(turns)]
    )
    formatted_df = format_conversations(turns_df, section_records=50, part_chars=500)
    assert max_partition_fraction(formatted_df) < 0.3
    assert formatted_df.filter("length(text) > 550").isEmpty()
    assert collect_rows(digest_conversations(formatted_df))[0][
        1:5
    ] == compute_turn_digests(turns)


def test_row_is_complete_only_if_it_contains_entire_conversation(spark, many_tasks):
    turn_ids_by_conv = {
        1: [0, 1],
        2: [0, 25],
        3: [-25, 0],
        4: [25],
        5: [0, 1, 2],
        None: [0, None],
    }
    rows = [
        (conv_id, turn_id, "assistant", "ok")
        for conv_id, turn_ids in turn_ids_by_conv.items()
        for turn_id in turn_ids
    ]
    formatted_df = format_conversations(
        create_turns_df(spark, rows), section_records=10, part_chars=40
    )
    assert collect_rows(formatted_df.filter("complete"), "conv_id") == [(1,)]
    assert formatted_df.filter("text = ''").isEmpty()
    digests = collect_rows(digest_conversations(with_conflicting_columns(formatted_df)))
    assert Counter(row[:5] for row in digests) == Counter(
        (conv_id, *compute_turn_digests([("assistant", "ok")] * len(turn_ids)))
        for conv_id, turn_ids in turn_ids_by_conv.items()
    )


def test_counts_unmapped_records_and_handles_empty_input(spark):
    formatted_df = format_conversations(normalize_turns(records(spark, ["{}"])))
    assert collect_rows(formatted_df, "text", "n_unmapped") == [("", 1)]
    assert (
        collect_rows(
            digest_conversations(format_conversations(create_turns_df(spark, [])))
        )
        == []
    )
