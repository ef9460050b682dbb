"""Format conversations as training text, with a loss mask over the target responses."""

from __future__ import annotations

import hashlib
import itertools
import re
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from patentloom.llm.batches import SLICE_BYTES, SLICE_ROWS, limit_arrow_batch_size
from patentloom.llm.documents import sanitized_text
from patentloom.llm.template_compiler import ChatTemplate, Rendering

CONTROL_STRINGS = ("<turn>", "</turn>", "<text>")
TAGGED_TEMPLATE = """
{%- for message in messages -%}
    <turn>{{ message.role | escape }}<text>
    {%- if message.role == trained_role -%}
        {% generation %}{{ message.content | escape }}{% endgeneration %}
    {%- else -%}
        {{ message.content | escape }}
    {%- endif -%}
    </turn>{{ '\\n' }}
{%- endfor -%}
"""
_TAGGED_TURN = re.compile(r"<turn>(.*?)<text>(.*?)</turn>\n", re.DOTALL)

_SPAN_TYPE = pa.struct({"start": pa.int32(), "end": pa.int32()})
_SEGMENT_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "first_turn": pa.int64(),
        "formatted": pa.string(),
        "loss_spans": pa.list_(_SPAN_TYPE),
    }
)
_DIGEST_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "n_turns": pa.int64(),
        "turns_sha256": pa.string(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
    }
)


class ControlStringEscaper:
    """Reversibly escapes control strings so that message text cannot open or close a turn.

    Inserts a backslash after the first character of each control string and doubles existing
    backslashes. The output contains no control strings, so a tokenizer cannot match them either.
    """

    def __init__(self, control_strings: Sequence[str]) -> None:
        if any(len(control) < 2 or "\\" in control for control in control_strings):
            raise ValueError(
                "a control string needs two characters or more, and no backslash"
            )
        patterns = (
            f"{re.escape(text[0])}(?={re.escape(text[1:])})" for text in control_strings
        )
        self._needs_backslash = re.compile("|".join([r"\\", *patterns]))

    def escape(self, text: str) -> str:
        """Escape all control strings and backslashes in ``text``."""
        return self._needs_backslash.sub(r"\g<0>\\", text)

    @staticmethod
    def unescape(text: str) -> str:
        """Restore the original text by reversing :meth:`escape`."""
        return re.sub(r"(?s)\\(.)", r"\1", text)


def tagged_template(trained_role: str = "assistant") -> ChatTemplate:
    """Build a template that renders each turn as ``<turn>role<text>text</turn>`` and a newline."""
    escape = ControlStringEscaper(CONTROL_STRINGS).escape
    return ChatTemplate(TAGGED_TEMPLATE, {"trained_role": trained_role}, escape)


def format_conversations(
    turns_df: DataFrame, template: ChatTemplate, turns_per_segment: int = 128
) -> DataFrame:
    """Render rows of ``conv_id``, ``turn``, ``role`` and ``text``, shuffling the text only once.

    Conversations are split into segments at turn numbers that are multiples of
    ``turns_per_segment``, and after a few megabytes, so very long ones are spread across tasks. A
    typical conversation is one segment; order segments by ``first_turn`` to rebuild a longer one.

    Rows are sorted by turn (nulls last), role and text. A null role or text is treated as empty,
    and rows with a null id form one conversation. Duplicate rows produce duplicate turns, and text
    is never truncated. Other columns are ignored, and empty input produces empty output.

    Returns:
        ``conv_id``; ``first_turn``, the number of turns before the segment; the ``formatted`` text;
        and ``loss_spans``, the code point ranges that the template marks for generation.
    """
    limit_arrow_batch_size(turns_df.sparkSession)
    keyed_df = turns_df.select(
        F.struct(F.col("conv_id").cast("long").alias("id")).alias("conversation"),
        F.coalesce(F.expr(f"turn div {turns_per_segment}"), F.lit(2**63 - 1)).alias(
            "segment"
        ),
        "turn",
        F.coalesce(F.make_valid_utf8("role"), F.lit("")).alias("role"),
        sanitized_text().alias("text"),
    )
    conv_window = Window.partitionBy("conversation")
    segment_stats_df = (
        keyed_df.groupBy("conversation", "segment")
        .agg(F.count("*").alias("size"))
        .withColumn(
            "before", F.sum("size").over(conv_window.orderBy("segment")) - F.col("size")
        )
        .withColumn("turns", F.sum("size").over(conv_window))
    )
    sorted_df = (
        keyed_df.repartition("conversation", "segment")
        .join(segment_stats_df, ["conversation", "segment"])
        .sortWithinPartitions(
            "conversation", "segment", F.asc_nulls_last("turn"), "role", "text"
        )
        .select("conversation.id", "before", "turns", "role", "text")
    )
    return sorted_df.mapInArrow(
        partial(_render_segments, template=template), from_arrow_schema(_SEGMENT_SCHEMA)
    )


def audit_tagged_segments(segments_df: DataFrame) -> DataFrame:
    """Parse the output of :func:`tagged_template` and compute digests for each conversation.

    The digests verify that formatting neither lost nor added content. SHA-256 is sequential, so a
    conversation's segments stream through a single task, which holds only one at a time.

    Returns:
        ``conv_id``; ``n_turns`` and ``turns_sha256``, over every role and text, each followed by a
        newline; ``loss_chars`` and ``loss_sha256``, over the unescaped text in the loss spans;
        and ``formatted_chars``.
    """
    sorted_df = segments_df.repartition("conv_id").sortWithinPartitions(
        "conv_id", "first_turn"
    )
    return sorted_df.select("conv_id", "formatted", "loss_spans").mapInArrow(
        _digest_conversations, from_arrow_schema(_DIGEST_SCHEMA)
    )


def _render_segments(
    batches: Iterator[pa.RecordBatch], template: ChatTemplate
) -> Iterator[pa.RecordBatch]:
    def iter_segments() -> Iterator[tuple]:
        for (conv_id, first_turn, n_turns), rows in itertools.groupby(
            _rows(batches), itemgetter(0, 1, 2)
        ):
            rendering = Rendering()
            for index, (*_, role, text) in enumerate(rows, first_turn):
                if rendering.length >= SLICE_BYTES:
                    yield conv_id, first_turn, "".join(rendering.parts), rendering.spans
                    rendering, first_turn = Rendering(), index
                template.render_turn(rendering, role, text, index, n_turns)
            yield conv_id, first_turn, "".join(rendering.parts), rendering.spans

    return _rows_to_batches(iter_segments(), _SEGMENT_SCHEMA)


def _digest_conversations(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    def compute_digest(conv_id: int | None, segments: Iterable[tuple]) -> tuple:
        turns_hash = hashlib.sha256()
        loss_hash = hashlib.sha256()
        n_turns = loss_chars = formatted_chars = 0
        for _, formatted, spans in segments:
            for role, text in _TAGGED_TURN.findall(formatted):
                turns_hash.update(
                    f"{ControlStringEscaper.unescape(role)}\n{ControlStringEscaper.unescape(text)}\n".encode()
                )
                n_turns += 1
            for span in spans:
                loss_text = ControlStringEscaper.unescape(
                    formatted[span["start"] : span["end"]]
                )
                loss_hash.update(loss_text.encode())
                loss_chars += len(loss_text)
            formatted_chars += len(formatted)
        return (
            conv_id,
            n_turns,
            turns_hash.hexdigest(),
            loss_chars,
            loss_hash.hexdigest(),
            formatted_chars,
        )

    conversations = itertools.groupby(_rows(batches), itemgetter(0))
    return _rows_to_batches(
        itertools.starmap(compute_digest, conversations), _DIGEST_SCHEMA
    )


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*batch.to_pydict().values(), strict=True)


def _rows_to_batches(
    rows: Iterator[tuple], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Buffer rows into size-bounded record batches."""
    while True:
        buffer, n_chars = [], 0
        for row in itertools.islice(rows, SLICE_ROWS):
            buffer.append(row)
            n_chars += sum(len(value) for value in row if isinstance(value, str))
            if n_chars >= SLICE_BYTES:
                break
        if not buffer:
            return
        yield pa.RecordBatch.from_struct_array(pa.array(buffer, pa.struct(schema)))
