"""Format conversations with any chat template, and locate each turn in the output by incremental rendering.

A template is an opaque function from a list of ``{"role", "content"}`` messages to a string. It is
called on each successive prefix of the conversation, and the newly appended text is that turn's
span. If an output does not start with the previous output, the template has rewritten history
(for example, by dropping earlier reasoning) and the earlier spans are no longer valid.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import count, groupby, islice
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallypoint.errors import validate_integer

Message = dict[str, str]
Template = Callable[[Sequence[Message]], str]

EXAMPLE_SCHEMA = (
    "conv_id bigint, section bigint, part int, text string, "
    "turns array<struct<role: string, start: bigint, end: bigint>>, "
    "loss_spans array<struct<start: bigint, end: bigint>>, rewrites_history boolean"
)

_ROWS_PER_BATCH = 256


class HistoryRewrittenError(ValueError):
    """Raised when a template changes the text it rendered for earlier turns."""


def format_conversations(
    turns: DataFrame,
    template: Template,
    loss_roles: Sequence[str] = ("assistant",),
    max_turns: int = 512,
    strict: bool = False,
) -> DataFrame:
    """Build training examples, usually one per conversation, from a table of ``conv_id, turn, role, text``.

    Each example has its ``text``, the spans of its ``turns``, and ``loss_spans`` covering only the
    content of turns in ``loss_roles``. Spans are end-exclusive code point offsets. Every turn is
    listed in exactly one example; ``section`` (nulls last) and ``part`` define the example order.

    When the template rewrites history, the current example ends and a new one, flagged with
    ``rewrites_history``, continues from the rewritten text; with ``strict`` the job fails instead.
    Rendering all prefixes is quadratic, so conversations are split at every multiple of ``max_turns``
    into independent sections that are distributed across tasks.

    Rows are ordered by ``turn`` (nulls last), then role and text. A null role or text is treated as empty,
    duplicate rows count as separate turns, and all rows with a null ``conv_id`` form one conversation.
    """
    max_turns = validate_integer("max_turns", max_turns, 1)

    def generate_examples(rows: Iterator[dict]) -> Iterator[dict]:
        for (conv_id, section), section_rows in groupby(
            rows, lambda row: (row["conv_id"], row["section"])
        ):
            part_counter = count()
            while messages := [
                {"role": row["role"], "content": row["text"]}
                for row in islice(section_rows, max_turns)
            ]:
                for example in render_incrementally(messages, template, loss_roles):
                    if strict and example["rewrites_history"]:
                        raise HistoryRewrittenError(
                            f"the template rewrites earlier turns of conversation {conv_id}"
                        )
                    yield {
                        "conv_id": conv_id,
                        "section": section,
                        "part": next(part_counter),
                        **example,
                    }

    rows = turns.selectExpr(
        "conv_id", f"turn div {max_turns} as section", "turn", "role", "text"
    )
    sorted_turns = (
        rows.fillna("", ["role", "text"])
        .repartition("conv_id", "section")
        .sortWithinPartitions(*rows.columns)
    )
    return map_row_stream(sorted_turns, generate_examples, EXAMPLE_SCHEMA)


def render_incrementally(
    messages: Sequence[Message], template: Template, loss_roles: Sequence[str]
) -> Iterator[dict]:
    """Yield one example for the conversation, plus another each time the template rewrites history."""
    example = {"text": "", "turns": [], "loss_spans": [], "rewrites_history": False}
    for index, message in enumerate(messages):
        previous_text = example["text"]
        current_text = template(messages[: index + 1])
        start = len(previous_text)
        if not current_text.startswith(previous_text):
            yield example
            example = {"turns": [], "loss_spans": [], "rewrites_history": True}
            start = len(commonprefix([previous_text, current_text]))
        example["text"] = current_text
        example["turns"].append(
            {"role": message["role"], "start": start, "end": len(current_text)}
        )
        if message["role"] in loss_roles:
            example["loss_spans"].append(
                _find_content_span(
                    messages[:index], message["role"], template, current_text
                )
            )
    yield example


def map_row_stream(
    df: DataFrame, func: Callable[[Iterator[dict]], Iterable[dict]], schema: str
) -> DataFrame:
    """Stream each partition's rows through ``func`` in small batches to limit memory use."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch[i : i + _ROWS_PER_BATCH]
            for batch in batches
            for i in range(0, len(batch), _ROWS_PER_BATCH)
        )
        results = iter(func(row for chunk in chunks for row in chunk.to_pylist()))
        while output_rows := list(islice(results, _ROWS_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(output_rows, arrow_schema)

    return df.mapInArrow(process_partition, schema)


def _find_content_span(
    history: Sequence[Message], role: str, template: Template, rendered: str
) -> dict:
    """Locate the last turn's content by rendering placeholder contents and excluding the common prefix and suffix."""
    probes = [
        template([*history, {"role": role, "content": content}]) for content in "01"
    ]
    start = len(commonprefix([rendered, *probes]))
    suffix_length = len(
        commonprefix([text[start:][::-1] for text in (rendered, *probes)])
    )
    return {"start": start, "end": len(rendered) - suffix_length}
