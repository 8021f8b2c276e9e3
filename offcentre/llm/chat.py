"""Format conversations with any chat template and locate each turn in the rendered output.

The template is treated as a black box. It is applied to successively longer prefixes of the conversation, and the
text that each output appends to the previous one is that turn's span. If an output does not start with the previous
one, the template rewrites history: the model's training text then differs from what it sees at inference time.
"""

import re
from collections.abc import Callable, Collection, Iterator, Sequence
from functools import partial
from itertools import batched, groupby
from operator import itemgetter
from os.path import commonprefix
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, expr, lit, row_number, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from offcentre.functions.names import column
from offcentre.llm.frames import configure_workers, materialise, sanitise_text
from offcentre.llm.texts import SLICE_BYTES, slice_batches
from offcentre.operators.joins import semi_join, measure_table, anti_join


class Message(NamedTuple):
    role: str
    text: str


class TurnSpan(NamedTuple):
    """Offsets of a turn and its message text in the rendered output, in code points with exclusive ends."""

    role: str
    start: int
    end: int
    text_start: int
    text_end: int


Template = Callable[[Sequence[Message]], str]

_MARKED_TURN = re.compile(r"### (.*?):\n(.*?)</turn>\n", re.DOTALL)
_ESCAPED = re.compile(r"\\(.)", re.DOTALL)

_FORMATTED_FIELDS = (
    "first_turn long, part_no int, text string, "
    "turns array<struct<role: string, start: int, end: int, text_start: int, text_end: int>>, "
    "loss_mask array<struct<start: int, end: int>>, rewrites_history boolean"
)


def marked_turns(messages: Sequence[Message]) -> str:
    """Render messages with the default template, backslash-escaping any delimiter inside a role or text."""
    return "".join(
        "### "
        + _escape(role).replace("\n", "\\\n")
        + ":\n"
        + _escape(text)
        + "</turn>\n"
        for role, text in messages
    )


def parse_marked_turns(output: str) -> list[Message]:
    """Parse the output of ``marked_turns`` back into messages."""
    return [
        Message(unescaped(role), unescaped(text))
        for role, text in _MARKED_TURN.findall(output)
    ]


def unescaped(text: str) -> str:
    """Reverse the escaping applied by ``marked_turns``."""
    return _ESCAPED.sub(r"\1", text)


def format_conversations(
    turns: DataFrame,
    template: Template = marked_turns,
    trained_roles: Collection[str] = ("assistant",),
    max_turns: int = 512,
    columns: Sequence[str] = ("conv_id", "turn", "role", "text"),
) -> DataFrame:
    """Render conversations stored as one row per turn. ``columns`` names the four input columns.

    Returns ``conv_id``, the ``text``, the spans of its ``turns``, a ``loss_mask`` covering only the message text of
    the ``trained_roles``, and ``rewrites_history``. A conversation of up to ``max_turns`` rows is rendered whole,
    regardless of its turn numbering. Longer ones are split every ``max_turns`` rows, so that no single task has to
    hold or render them. Each part is rendered independently as one row, with a zero-based ``part_no``.

    Turns are ordered by number (nulls last), then by role and text; duplicate rows are all rendered. A null role or
    text is treated as empty, and rows with a null id form one conversation. Other columns are ignored.
    """
    if max_turns < 1:
        raise ValueError("A part needs room for at least one turn.")
    configure_workers(turns.sparkSession)
    id_column, turn_column, role_column, text_column = columns
    df = turns.select(
        column(id_column).alias("conv_id"),
        column(turn_column).cast("long").alias("turn"),
        sanitise_text(role_column).alias("role"),
        sanitise_text(text_column).alias("text"),
    )
    partitioned = _with_part_numbers(df, max_turns).repartition("conv_id", "part_no")
    ordered = partitioned.sortWithinPartitions(
        "conv_id", "part_no", asc_nulls_last("turn"), "role", "text"
    )
    schema = StructType([df.schema["conv_id"], *StructType.fromDDL(_FORMATTED_FIELDS)])
    render = partial(_render_parts, template, frozenset(trained_roles))
    return ordered.mapInArrow(
        lambda batches: _to_record_batches(render(batches), to_arrow_schema(schema)),
        schema,
    )


def locate_turns(
    template: Template, messages: Sequence[Message]
) -> tuple[str, list[TurnSpan], bool]:
    """Return the rendered conversation, the span of each turn, and whether the template rewrites history.

    If it does, offsets from earlier outputs do not apply to the final one. Each span then covers only the
    turn's text in the final output, and is empty if the template omitted that text.
    """
    output, spans = "", []
    for turn_idx, message in enumerate(messages):
        prefix = messages[: turn_idx + 1]
        previous, output = output, template(prefix)
        if not output.startswith(previous):
            output = template(messages)
            text_spans = (
                _find_text_span(template, messages, i, output, 0)
                for i in range(len(messages))
            )
            return (
                output,
                [
                    TurnSpan(role, *span, *span)
                    for (role, _), span in zip(messages, text_spans, strict=True)
                ],
                True,
            )
        text_span = _find_text_span(template, prefix, turn_idx, output, len(previous))
        spans.append(TurnSpan(message.role, len(previous), len(output), *text_span))
    return output, spans, False


def _find_text_span(
    template: Template,
    messages: Sequence[Message],
    turn_idx: int,
    output: str,
    offset: int,
) -> tuple[int, int]:
    """Locate a turn's text by rendering it with two placeholders and excluding the common prefix and suffix."""
    before, (role, _), after = (
        messages[:turn_idx],
        messages[turn_idx],
        messages[turn_idx + 1 :],
    )
    output_a, output_b = (
        template([*before, Message(role, placeholder), *after])[offset:]
        for placeholder in "ab"
    )
    if output_a == output_b:
        return len(output), len(output)
    start = min(offset + len(commonprefix([output_a, output_b])), len(output))
    return start, max(
        start, len(output) - len(commonprefix([output_a[::-1], output_b[::-1]]))
    )


def _escape(text: str) -> str:
    return (
        text.replace("\\", "\\\\").replace("##", "#\\#").replace("</turn>", "<\\/turn>")
    )


def _with_part_numbers(df: DataFrame, max_turns: int) -> DataFrame:
    """Append ``part_no``, a row's position in its conversation divided by ``max_turns``.

    Only long conversations need positions. Their rows are ranked within blocks of turn numbers and offset by the
    row count of the preceding blocks, so that no task has to sort the texts of a whole conversation.
    """
    turn_counts = df.groupBy("conv_id").count()
    long_ids = measure_table(
        materialise(
            turn_counts.where(col("count") > max_turns).select("conv_id"),
            "long-conversations",
        )
    )
    short_convs = anti_join(df, long_ids, ["conv_id"]).withColumn("part_no", lit(0))
    if not long_ids.n_rows:
        return short_convs
    block = struct("conv_id", expr(f"turn div {max_turns}").alias("block_no"))
    long_convs = semi_join(df, long_ids, ["conv_id"]).withColumn("block", block)
    running_total = F.sum("count").over(
        Window.partitionBy("block.conv_id").orderBy(asc_nulls_last("block.block_no"))
    )
    offsets = (
        long_convs.groupBy("block")
        .count()
        .select("block", (running_total - col("count")).alias("n_before"))
    )
    rank = row_number().over(
        Window.partitionBy("block").orderBy("turn", "role", "text")
    )
    ranked = long_convs.withColumn("rank", rank).join(
        measure_table(materialise(offsets, "turn-offsets")).for_join(), "block"
    )
    return short_convs.union(
        ranked.select(
            *df.columns, expr(f"(n_before + rank - 1) div {max_turns}").cast("int")
        )
    )


def _render_parts(
    template: Template,
    trained_roles: Collection[str],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[dict]:
    rows = (row for batch in slice_batches(batches) for row in batch.to_pylist())
    for (conv_id, part_no), group in groupby(rows, itemgetter("conv_id", "part_no")):
        part = list(group)
        text, spans, rewrites_history = locate_turns(
            template, [Message(row["role"], row["text"]) for row in part]
        )
        yield {
            "conv_id": conv_id,
            "first_turn": part[0]["turn"],
            "part_no": part_no,
            "text": text,
            "turns": spans,
            "loss_mask": [
                (span.text_start, span.text_end)
                for span in spans
                if span.role in trained_roles
            ],
            "rewrites_history": rewrites_history,
        }


def _to_record_batches(
    parts: Iterator[dict], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    buffer, n_chars = [], 0
    for part in parts:
        buffer.append(part)
        n_chars += len(part["text"]) + 1
        if n_chars >= SLICE_BYTES:
            yield pa.RecordBatch.from_pylist(buffer, schema)
            buffer, n_chars = [], 0
    yield pa.RecordBatch.from_pylist(buffer, schema)
