"""Format conversations as training text with a loss mask, and parse that text back into turns.

Rendering a turn requires only the turn, its position and the conversation length. Spark computes
these numbers in blocks of a few thousand turn numbers, so even a skewed conversation with a third
of all rows is rendered by many tasks, as consecutive *segments*. A typical conversation is a
single segment.
"""

import hashlib
import re
from collections.abc import Iterable, Iterator, Mapping, Sequence
from itertools import groupby
from operator import itemgetter
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from shardwise.llm.batches import map_rows
from shardwise.llm.templates import Output, TemplateError, compile_template
from shardwise.operators.sequences import running_totals

SEGMENT_CHARS = 1 << 22

_TURNS_PER_BLOCK = 1 << 12
_ESCAPE_PATTERN = re.compile(r"\\(.)", re.DOTALL)


class ChatTemplate:
    """A compiled chat template, with escaping to prevent messages from injecting control tokens.

    Roles and content are escaped before rendering: each backslash is doubled, and a backslash is
    inserted after the first character of each control token.
    """

    def __init__(
        self,
        source: str,
        controls: Sequence[str],
        constants: Mapping[str, Any] | None = None,
    ):
        if any(len(control) < 2 or "\\" in control for control in controls):
            raise TemplateError(
                "a control string needs two characters and no backslash"
            )
        self.render = compile_template(source, constants or {})
        patterns = (
            f"{re.escape(control[0])}(?={re.escape(control[1:])})"
            for control in controls
        )
        self._needs_backslash = re.compile("|".join([r"\\", *patterns]))

    def escape(self, text: str) -> str:
        """Escape control tokens and backslashes in ``text``. ``unescape`` reverses this."""
        return self._needs_backslash.sub(r"\g<0>\\", text)


def unescape(text: str) -> str:
    """Reverse ``ChatTemplate.escape``."""
    return _ESCAPE_PATTERN.sub(r"\1", text)


INSTRUCT_TEMPLATE = ChatTemplate(
    """
    {{- bos -}}
    {%- for message in messages -%}
        {%- if message.role == "user" -%}
            [INST]{{ message.content }}[/INST]
        {%- elif message.role == "assistant" -%}
            {% generation %}{{ message.content }}{% endgeneration %}{{ eos }}
        {%- else -%}
            [ROLE]{{ message.role }}[TEXT]{{ message.content }}[/ROLE]
        {%- endif -%}
    {%- endfor -%}
    """,
    controls=("<s>", "</s>", "[INST]", "[/INST]", "[ROLE]", "[TEXT]", "[/ROLE]"),
    constants={"bos": "<s>", "eos": "</s>"},
)
_INSTRUCT_TURN_PATTERN = re.compile(
    r"\[INST\](?P<user>.*?)\[/INST\]"
    r"|\[ROLE\](?P<role>.*?)\[TEXT\](?P<other>.*?)\[/ROLE\]"
    r"|(?P<assistant>.*?)</s>",
    re.DOTALL,
)


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = INSTRUCT_TEMPLATE,
    segment_chars: int = SEGMENT_CHARS,
) -> DataFrame:
    """Render each conversation's ``(conv_id, turn, role, text)`` rows in ascending turn order.

    A null role or text is treated as empty, null turns sort first, and rows with a null ``conv_id``
    form one conversation. Ties on ``turn`` are broken by role and text, and duplicate rows are kept
    as separate turns. Other columns are ignored.

    Returns:
        One row per segment: ``conv_id``, ``first_turn`` (1-based position), ``n_turns``, ``text``
        and ``loss_spans`` (end-exclusive code point offsets into ``text``). A segment ends after
        the turn that brings it to at least ``segment_chars``, so turns are never split.
    """
    normalized = turns.selectExpr(
        "bigint(conv_id) AS conv_id",
        "turn",
        "ifnull(role, '') AS role",
        "ifnull(text, '') AS text",
    )
    numbered = running_totals(
        normalized,
        ["conv_id"],
        ["turn", "role", "text"],
        {"place": lit(1)},
        overall={"length": lit(1)},
        block=expr(f"greatest(turn, 0) div {_TURNS_PER_BLOCK}"),
    )

    def render_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        for (conv_id, _), run in groupby(
            enumerate(rows), lambda x: (x[1][0], x[1][1] - x[0])
        ):
            yield from _render_segments(
                conv_id, (row for _, row in run), template, segment_chars
            )

    return map_rows(
        numbered.select(
            "conv_id", "place", "length", "role", "text"
        ).sortWithinPartitions("conv_id", "place"),
        render_partition,
        "conv_id bigint, first_turn bigint, n_turns bigint, text string, "
        "loss_spans array<struct<start: bigint, end: bigint>>",
    )


def parse_instruct_turns(text: str) -> Iterator[tuple[str, str]]:
    """Yield the role and content of each turn in a segment rendered with ``INSTRUCT_TEMPLATE``."""
    for turn in _INSTRUCT_TURN_PATTERN.finditer(text.removeprefix("<s>")):
        role = unescape(turn["role"]) if turn.lastgroup == "other" else turn.lastgroup
        yield role, unescape(turn[turn.lastgroup])


def audit_conversations(segments: DataFrame) -> DataFrame:
    """Parse each conversation rendered with ``INSTRUCT_TEMPLATE`` and checksum its contents.

    ``turns_sha256`` covers each turn's role and content, each followed by a newline.
    ``loss_sha256`` covers the unescaped text under the loss mask. SHA-256 must be computed
    sequentially, so a conversation's segments are streamed through a single task.
    """

    def audit_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        for conv_id, conversation in groupby(rows, itemgetter(0)):
            turns_hash = hashlib.sha256()
            loss_hash = hashlib.sha256()
            n_turns = loss_chars = formatted_chars = 0
            for _, text, spans in conversation:
                formatted_chars += len(text)
                for role, content in parse_instruct_turns(text):
                    n_turns += 1
                    turns_hash.update(f"{role}\n{content}\n".encode())
                for span in spans:
                    loss_text = unescape(text[span["start"] : span["end"]])
                    loss_chars += len(loss_text)
                    loss_hash.update(loss_text.encode())
            yield conv_id, n_turns, turns_hash.hexdigest(), loss_chars, loss_hash.hexdigest(), formatted_chars

    sorted_segments = segments.repartition("conv_id").sortWithinPartitions(
        "conv_id", "first_turn"
    )
    return map_rows(
        sorted_segments.select("conv_id", "text", "loss_spans"),
        audit_partition,
        "conv_id bigint, n_turns bigint, turns_sha256 string, "
        "loss_chars bigint, loss_sha256 string, formatted_chars bigint",
    )


def _render_segments(
    conv_id: int | None,
    rows: Iterable[tuple],
    template: ChatTemplate,
    segment_chars: int,
) -> Iterator[tuple]:
    """Render consecutive turns of one conversation into segments."""
    output, n_turns = Output(), 0
    for _, position, total_turns, role, text in rows:
        if n_turns and output.length >= segment_chars:
            yield conv_id, position - n_turns, n_turns, "".join(
                output.parts
            ), output.spans
            output, n_turns = Output(), 0
        turn = {
            "role": template.escape(role),
            "content": template.escape(text),
            "index": position,
            "index0": position - 1,
            "length": total_turns,
            "first": position == 1,
            "last": position == total_turns,
        }
        template.render(turn, output)
        n_turns += 1
    yield conv_id, position - n_turns + 1, n_turns, "".join(output.parts), output.spans
