"""Format conversations with any chat template and locate each turn in the output.

A template is treated as a black-box function from messages to text. Rendering successive prefixes
of a conversation shows what each turn appends, and rendering a turn with placeholder text separates
its content from the template markup. If an output does not extend the previous one, the template
has rewritten earlier turns.
"""

import re
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gaugeworks.llm.frames import text_or_empty
from gaugeworks.operators.joins import join_lookup
from gaugeworks.sources.scratch import materialize_to_parquet

_ESCAPE_PATTERN = re.compile(r"\\([0-9a-f]+);")
_FORMATTED_SCHEMA = (
    "struct<formatted: string, first_rewrite: long, spans: array<struct<"
    "role: string, start: long, text_start: long, text_end: long, end: long, in_loss: boolean>>>"
)
_SPAN_ARROW_TYPE = pa.struct(
    [("role", pa.string())]
    + [(name, pa.int64()) for name in ("start", "text_start", "text_end", "end")]
    + [("in_loss", pa.bool_())]
)
_FORMATTED_ARROW_TYPE = pa.struct(
    [
        ("formatted", pa.string()),
        ("first_rewrite", pa.int64()),
        ("spans", pa.list_(_SPAN_ARROW_TYPE)),
    ]
)


class Message(NamedTuple):
    """One turn of a conversation."""

    role: str
    text: str


class Span(NamedTuple):
    """Offsets of a turn and its text in the rendered output, as half-open ranges."""

    start: int
    text_start: int
    text_end: int
    end: int


@dataclass(frozen=True)
class ChatTemplate:
    """A message rendering function and its reserved control strings.

    In roles and texts, backslashes and the first character of each control string are escaped as
    a backslash, the hexadecimal code point and a semicolon. Control strings therefore must not
    start with a backslash, a lowercase hex digit or a semicolon.
    """

    render: Callable[[Sequence[Message]], str]
    control_strings: tuple[str, ...] = ()

    def __post_init__(self):
        if any(
            control[:1] in r"\0123456789abcdef;" for control in self.control_strings
        ):
            raise ValueError(
                "A control string is empty or begins like part of an escape."
            )

    @cached_property
    def _unsafe(self) -> re.Pattern:
        alternatives = "|".join(map(re.escape, ("\\", *self.control_strings)))
        return re.compile(f"(?={alternatives}).", re.DOTALL)

    def escape(self, text: str) -> str:
        """Escape backslashes and control strings in `text`."""
        return self._unsafe.sub(lambda match: f"\\{ord(match[0]):x};", text)


def unescape(text: str) -> str:
    """Reverse `ChatTemplate.escape` for any template."""
    return _ESCAPE_PATTERN.sub(lambda match: chr(int(match[1], 16)), text)


def _render_tagged(messages: Sequence[Message]) -> str:
    return "".join(f"<turn>{role}<text>{text}</turn>\n" for role, text in messages)


TAGGED_TEMPLATE = ChatTemplate(_render_tagged, ("<turn>", "<text>", "</turn>"))


def parse_tagged(formatted: str) -> Iterator[Message]:
    """Parse text rendered with `TAGGED_TEMPLATE` back into messages."""
    for match in re.finditer(r"<turn>(.*?)<text>(.*?)</turn>\n", formatted, re.DOTALL):
        yield Message(unescape(match[1]), unescape(match[2]))


def format_conversations(
    turns_df: DataFrame,
    template: ChatTemplate = TAGGED_TEMPLATE,
    loss_roles: Sequence[str] = ("assistant",),
    turns_per_part: int = 256,
) -> DataFrame:
    """Render rows of `conv_id`, `turn`, `role` and `text` into one row per conversation and `part`.

    Each conversation is split into `n_parts` of up to `turns_per_part` turns. Parts are rendered
    independently, which bounds memory use and the quadratic cost of rendering prefixes.

    `formatted` holds the rendered text. `spans` holds each turn's role, the code point offsets of
    the turn and its text, and the loss mask flag `in_loss`. `first_rewrite` is the index of the
    first turn that changed earlier output, or null. Spans always refer to the final output.

    Turns are sorted by number (nulls last), then by role and text, and duplicates are kept. A null
    role or text is treated as empty, and null ids form one conversation. Other columns are ignored.
    """

    def format_part(messages: list[dict]) -> tuple:
        escaped = [
            Message(*map(template.escape, (m["role"], m["text"]))) for m in messages
        ]
        formatted, first_rewrite, spans = locate_turns(template.render, escaped)
        roles = (message["role"] for message in messages)
        annotated_spans = [
            (role, *span, role in loss_roles) for role, span in zip(roles, spans)
        ]
        return formatted, first_rewrite, annotated_spans

    def format_parts(parts: pa.Array) -> pa.Array:
        return pa.array(
            [format_part(part) for part in parts.to_pylist()], _FORMATTED_ARROW_TYPE
        )

    sorted_turns = F.sort_array(
        F.collect_list(F.struct(F.isnull("turn"), "turn", "role", "text"))
    )
    grouped = _assign_parts(turns_df, turns_per_part).groupBy(
        "conv_id", "part", "n_parts"
    )
    rendered_df = grouped.agg(
        F.arrow_udf(format_parts, _FORMATTED_SCHEMA)(sorted_turns).alias("rendered")
    )
    return rendered_df.select("conv_id", "part", "n_parts", "rendered.*")


def _assign_parts(turns_df: DataFrame, part_size: int) -> DataFrame:
    """Add `part` and `n_parts` to each turn, shuffling only multi-part conversations."""
    keyed_df = turns_df.select(
        "conv_id",
        "turn",
        F.make_valid_utf8(text_or_empty("role")).alias("role"),
        F.make_valid_utf8(text_or_empty("text")).alias("text"),
        F.struct("conv_id").alias("key"),
    )
    part_counts_df = keyed_df.groupBy("key").agg(
        F.ceil(F.count("*") / part_size).alias("n_parts")
    )
    joined_df = join_lookup(
        keyed_df, part_counts_df.filter(F.col("n_parts") > 1), ["key"], "left"
    )
    single_part_df = joined_df.filter(F.isnull("n_parts")).withColumns(
        {"n_parts": F.lit(1), "part": F.lit(0)}
    )
    multi_part_df = _add_turn_positions(joined_df.filter(F.col("n_parts") > 1))
    return single_part_df.union(
        multi_part_df.select(*joined_df.columns, F.floor(F.col("position") / part_size))
    )


def _add_turn_positions(turns_df: DataFrame) -> DataFrame:
    """Add each turn's zero-based `position` in its conversation using a range-partitioned sort.

    A conversation may span partitions, so turns are numbered within each partition and then offset
    by the conversation's turn count in earlier partitions. The input partition id is the final
    tiebreaker, so that even duplicate rows are spread across partitions.
    """
    sorted_df = turns_df.withColumn("reader", F.spark_partition_id()).orderBy(
        "conv_id", F.asc_nulls_last("turn"), "role", "text", "reader"
    )
    id_columns = {
        "range": F.spark_partition_id(),
        "serial": F.monotonically_increasing_id(),
    }
    numbered_df = materialize_to_parquet(
        sorted_df.withColumns(id_columns), "long-conversations"
    )
    partition_stats_df = numbered_df.groupBy("key", "range").agg(
        F.min("serial").alias("first"), F.count("*").alias("n")
    )
    preceding_count = F.sum("n").over(
        Window.partitionBy("key").orderBy("range")
    ) - F.col("n")
    offsets_df = partition_stats_df.select(
        "key", "range", (preceding_count - F.col("first")).alias("shift")
    )
    joined_df = join_lookup(numbered_df, offsets_df, ["key", "range"])
    return joined_df.withColumn("position", F.col("serial") + F.col("shift"))


def locate_turns(
    render: Callable[[Sequence[Message]], str], messages: Sequence[Message]
) -> tuple[str, int | None, list[Span]]:
    """Return the rendered text, the first turn that rewrote earlier output, and each turn's span.

    Changes after the last message text, such as to a closing marker, do not count as rewrites.
    """
    output, starts, text_ranges = "", [], []
    for turn in range(len(messages)):
        previous, output = output, render(messages[: turn + 1])
        prefix_length = _common_prefix_length(previous, output)
        if text_ranges and prefix_length < text_ranges[-1][1]:
            output = render(messages)
            text_ranges = [
                _find_text_range(render, messages, i, output)
                for i in range(len(messages))
            ]
            return (
                output,
                turn,
                _build_spans(
                    [0, *(end for _, end in text_ranges[:-1])], text_ranges, len(output)
                ),
            )
        text_ranges.append(_find_text_range(render, messages[: turn + 1], turn, output))
        starts.append(min(prefix_length, text_ranges[-1][0]))
    return output, None, _build_spans(starts, text_ranges, len(output))


def _find_text_range(
    render: Callable[[Sequence[Message]], str],
    messages: Sequence[Message],
    turn: int,
    output: str,
) -> tuple[int, int]:
    """Return the output range that depends on a turn's text, or (0, 0) if the text is omitted."""
    probe_a, probe_b = (
        render(
            [
                *messages[:turn],
                messages[turn]._replace(text=placeholder),
                *messages[turn + 1 :],
            ]
        )
        for placeholder in "01"
    )
    if probe_a == probe_b:
        return 0, 0
    start = min(
        _common_prefix_length(probe_a, probe_b), _common_prefix_length(probe_a, output)
    )
    probe_a, probe_b, reversed_tail = (
        text[start:][::-1] for text in (probe_a, probe_b, output)
    )
    return start, len(output) - min(
        _common_prefix_length(probe_a, probe_b),
        _common_prefix_length(probe_a, reversed_tail),
    )


def _build_spans(
    starts: list[int], text_ranges: list[tuple[int, int]], output_length: int
) -> list[Span]:
    """Build ordered, contiguous spans over the output. Omitted turns get an empty text range."""
    boundaries = [0]
    for start, text_range in zip(starts, text_ranges):
        for boundary in (start, *text_range):
            boundaries.append(max(boundaries[-1], boundary))
    boundaries.append(output_length)
    return [Span(*boundaries[i : i + 4]) for i in range(1, len(boundaries) - 1, 3)]


def _common_prefix_length(left: str, right: str) -> int:
    """Return the common prefix length, using binary search so comparisons run in native code."""
    low, high = 0, min(len(left), len(right))
    while low < high:
        middle = (low + high + 1) // 2
        low, high = (
            (middle, high)
            if right.startswith(left[low:middle], low)
            else (low, middle - 1)
        )
    return low
