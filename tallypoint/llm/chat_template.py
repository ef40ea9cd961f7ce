"""A chat template whose output can be parsed losslessly, and a round-trip audit of that output.

A user turn is ``[INST]text[/INST]`` and an assistant turn is ``<s>text</s>``. Any other role is
rendered as ``[ROLE]name[INST]text[/INST]``. To prevent turn injection, control tokens in content and
role names are escaped by adding a backslash after the first character, even if some are already there.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator, Sequence
from itertools import groupby

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last

from tallypoint.errors import BadInput
from tallypoint.llm.chat import Message, map_row_stream

AUDIT_SCHEMA = (
    "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, "
    "formatted_chars bigint, rewrites_history boolean"
)

_ESCAPE_PATTERN = re.compile(r"<(?=\\*/?s>)|\[(?=\\*(?:/?INST|ROLE)\])")
_UNESCAPE_PATTERN = re.compile(r"<\\(?=\\*/?s>)|\[\\(?=\\*(?:/?INST|ROLE)\])")
_TURN_PATTERN = re.compile(
    r"<s>(?P<answer>.*?)</s>|(?:\[ROLE\](?P<role>.*?))?\[INST\](?P<prompt>.*?)\[/INST\]",
    re.DOTALL,
)


def escape(text: str) -> str:
    """Escape all control tokens in ``text``."""
    return _ESCAPE_PATTERN.sub(r"\g<0>\\", text) if "<" in text or "[" in text else text


def unescape(text: str) -> str:
    """Restore escaped control tokens; the inverse of ``escape``."""
    return _UNESCAPE_PATTERN.sub(lambda match: match[0][0], text)


def render(messages: Sequence[Message]) -> str:
    """Render messages with this chat template."""
    return "".join(
        [
            _render_turn(message["role"], escape(message["content"]))
            for message in messages
        ]
    )


def parse_messages(text: str) -> Iterator[Message]:
    """Parse rendered text into messages; the inverse of ``render``."""
    offset = 0
    while offset < len(text):
        if not (turn := _TURN_PATTERN.match(text, offset)):
            raise BadInput(f"no turn begins at character {offset}")
        if turn["answer"] is not None:
            yield {"role": "assistant", "content": unescape(turn["answer"])}
        else:
            role = "user" if turn["role"] is None else unescape(turn["role"])
            yield {"role": role, "content": unescape(turn["prompt"])}
        offset = turn.end()


def audit_examples(examples: DataFrame) -> DataFrame:
    """Parse examples formatted with ``render`` and return one ``AUDIT_SCHEMA`` row per conversation.

    ``turns_sha256`` covers each turn's role and text, each followed by a line feed. ``loss_chars`` and
    ``loss_sha256`` cover the unescaped text in the loss spans. Hashing is sequential, so a single
    task processes all examples of a conversation, streaming them in sorted order.
    """

    def audit_partition(rows: Iterator[dict]) -> Iterator[dict]:
        for conv_id, parts in groupby(rows, lambda row: row["conv_id"]):
            turns_hash = hashlib.sha256()
            loss_hash = hashlib.sha256()
            totals = {
                "n_turns": 0,
                "loss_chars": 0,
                "formatted_chars": 0,
                "rewrites_history": False,
            }
            for part in parts:
                for message in parse_messages(part["text"]):
                    turns_hash.update(
                        f"{message['role']}\n{message['content']}\n".encode()
                    )
                    totals["n_turns"] += 1
                for span in part["loss_spans"]:
                    loss_text = unescape(part["text"][span["start"] : span["end"]])
                    loss_hash.update(loss_text.encode())
                    totals["loss_chars"] += len(loss_text)
                totals["formatted_chars"] += len(part["text"])
                totals["rewrites_history"] |= part["rewrites_history"]
            yield {
                "conv_id": conv_id,
                "turns_sha256": turns_hash.hexdigest(),
                "loss_sha256": loss_hash.hexdigest(),
                **totals,
            }

    partitioned = examples.drop("turns").repartition("conv_id")
    return map_row_stream(
        partitioned.sortWithinPartitions("conv_id", asc_nulls_last("section"), "part"),
        audit_partition,
        AUDIT_SCHEMA,
    )


def _render_turn(role: str, content: str) -> str:
    if role == "assistant":
        return f"<s>{content}</s>"
    return (
        f"[INST]{content}[/INST]"
        if role == "user"
        else f"[ROLE]{escape(role)}[INST]{content}[/INST]"
    )
