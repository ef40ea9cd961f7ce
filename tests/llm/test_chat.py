"""Exact round-trip tests for chat formatting. All chat turns are synthetic."""

import hashlib

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.errors import PythonException

from tallypoint.llm.chat import format_conversations, render_incrementally
from tallypoint.llm.chat_template import (
    audit_examples,
    escape,
    parse_messages,
    render,
    unescape,
)
from tallypoint.runtime.workspace import create_local_table
from tests.llm.corpus import with_clashing_columns
from tests.support import collect_sorted_rows

CONTROL_TOKENS = ["<s>", "</s>", "[INST]", "[/INST]", "[ROLE]"]
TEXT = st.lists(
    st.sampled_from([*CONTROL_TOKENS, *"<[\\/\n01😀", "s>", "INST]"]), max_size=8
).map("".join)
MESSAGES = st.lists(
    st.fixed_dictionaries(
        {"role": st.sampled_from(["user", "assistant"]) | TEXT, "content": TEXT}
    ),
    min_size=1,
)


def turns(spark, rows):
    return create_local_table(
        spark, rows, "conv_id bigint, turn bigint, role string, text string"
    ).repartition(3)


def expected_audit(conv_id, messages):
    transcript = "".join(f"{role}\n{text}\n" for role, text in messages)
    loss_text = "".join(text for role, text in messages if role == "assistant")
    transcript_digest, loss_digest = (
        hashlib.sha256(text.encode()).hexdigest() for text in (transcript, loss_text)
    )
    formatted = render([{"role": role, "content": text} for role, text in messages])
    return (
        conv_id,
        len(messages),
        transcript_digest,
        len(loss_text),
        loss_digest,
        len(formatted),
        False,
    )


def extract_span_texts(example, span_field):
    return [
        example["text"][span["start"] : span["end"]] for span in example[span_field]
    ]


@given(MESSAGES)
def test_conversation_round_trips_with_exact_loss_mask(messages):
    (example,) = render_incrementally(messages, render, ["assistant"])
    assert not any(
        token in escape(message["content"])
        for token in CONTROL_TOKENS
        for message in messages
    )
    assert list(parse_messages(example["text"])) == messages
    assert extract_span_texts(example, "turns") == [
        render([message]) for message in messages
    ]
    responses = [
        message["content"] for message in messages if message["role"] == "assistant"
    ]
    assert list(map(unescape, extract_span_texts(example, "loss_spans"))) == responses


def test_spans_for_custom_template_with_header_and_trimming():
    def render_with_header(messages):
        return "BEGIN\n" + "".join(
            f"<{message['role']}>\n{message['content'].strip()}\n"
            for message in messages
        )

    messages = [
        {"role": "user", "content": "assistant"},
        {"role": "assistant", "content": " assistant\n"},
    ]
    (example,) = render_incrementally(messages, render_with_header, ["assistant"])
    assert extract_span_texts(example, "turns") == [
        "BEGIN\n<user>\nassistant\n",
        "<assistant>\nassistant\n",
    ]
    assert example["loss_spans"] == [{"start": 35, "end": 44}]


def test_detects_template_that_rewrites_history(spark):
    def render_without_prior_reasoning(messages):
        history = [message["content"].split("|")[-1] for message in messages[:-1]]
        return "".join(
            f"({content})" for content in [*history, messages[-1]["content"]]
        )

    conversation = [
        ("user", "q1"),
        ("assistant", "hmm|a1"),
        ("user", "q2"),
        ("assistant", "well|a2"),
    ]
    turns_df = turns(
        spark, [(1, index, *turn) for index, turn in enumerate(conversation)]
    )
    examples = (
        format_conversations(turns_df, render_without_prior_reasoning)
        .orderBy("part")
        .toArrow()
        .to_pylist()
    )
    actual = [
        (
            example["text"],
            extract_span_texts(example, "loss_spans"),
            example["rewrites_history"],
        )
        for example in examples
    ]
    assert actual == [
        ("(q1)(hmm|a1)", ["hmm|a1"], False),
        ("(q1)(a1)(q2)(well|a2)", ["well|a2"], True),
    ]
    with pytest.raises(
        PythonException, match="rewrites earlier turns of conversation 1"
    ):
        format_conversations(
            turns_df, render_without_prior_reasoning, strict=True
        ).collect()


def test_handles_nulls_ties_duplicate_rows_long_texts_and_clashing_columns(spark):
    rows = [
        (1, None, "user", "last"),
        (1, 5, "user", "b"),
        (1, 5, "user", "a"),
        (1, 5, "user", "a"),
        (1, -3, None, "x"),
    ]
    rows += [
        (1, 7, "assistant", None),
        (None, 0, "assistant", "</s>"),
        (2, 0, "assistant", "long <s>" * 400_000),
    ]
    first_conversation = [
        ("", "x"),
        ("user", "a"),
        ("user", "a"),
        ("user", "b"),
        ("assistant", ""),
        ("user", "last"),
    ]
    expected = [
        expected_audit(None, [rows[-2][2:]]),
        expected_audit(1, first_conversation),
        expected_audit(2, [rows[-1][2:]]),
    ]
    assert (
        collect_sorted_rows(
            audit_examples(
                format_conversations(with_clashing_columns(turns(spark, rows)), render)
            )
        )
        == expected
    )


def test_long_conversation_is_split_by_max_turns(spark, many_partitions):
    conversation = [
        (
            min(index, 300),
            "assistant" if index % 2 or index >= 300 else "user",
            f"{index:03}",
        )
        for index in range(400)
    ]
    examples = format_conversations(
        turns(spark, [(9, *turn) for turn in conversation]), render, max_turns=16
    )
    assert max(len(turn_spans) for turn_spans in examples.toArrow()["turns"]) == 16
    assert collect_sorted_rows(audit_examples(examples)) == [
        expected_audit(9, [turn[1:] for turn in conversation])
    ]


def test_empty_table(spark):
    assert (
        collect_sorted_rows(
            audit_examples(format_conversations(turns(spark, []), render))
        )
        == []
    )
