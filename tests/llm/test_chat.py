"""Round-trip tests for chat formatting. All conversations are synthetic."""

import random

import pytest
from hypothesis import given
from hypothesis import strategies as st

from gaugeworks.llm.chat import (
    TAGGED_TEMPLATE,
    ChatTemplate,
    Message,
    format_conversations,
    locate_turns,
    parse_tagged,
    unescape,
)
from gaugeworks.session import overridden

TURN_SCHEMA = "conv_id long, turn long, role string, text string"
FRAGMENTS = [
    "<turn>",
    "</turn>",
    "<text>",
    "<",
    "turn>",
    "\\",
    "3c;",
    "\n",
    "0",
    "1",
    "𝔘",
    " ",
]
adversarial_text = st.lists(st.sampled_from(FRAGMENTS), max_size=6).map("".join)
DIALOGUE = [
    Message("system", "Be brief."),
    Message("user", " Hi "),
    Message("assistant", "hmm|Hello"),
    Message("user", "Bye"),
]


def extract_span_texts(render):
    output, first_rewrite, spans = locate_turns(render, DIALOGUE)
    assert (
        "".join(output[span.start : span.end] for span in spans)
        == output
        == render(DIALOGUE)
    )
    return first_rewrite, [output[span.text_start : span.text_end] for span in spans]


def lines(messages):
    return "".join(f"{role}: {text}\n" for role, text in messages)


@given(st.lists(st.builds(Message, adversarial_text, adversarial_text), max_size=5))
def test_adversarial_messages_round_trip_with_correct_spans(messages):
    escaped = [Message(*map(TAGGED_TEMPLATE.escape, message)) for message in messages]
    output, first_rewrite, spans = locate_turns(TAGGED_TEMPLATE.render, escaped)
    assert list(parse_tagged(output)) == messages and first_rewrite is None
    assert [output[s.start : s.end] for s in spans] == [
        TAGGED_TEMPLATE.render([m]) for m in escaped
    ]
    assert [unescape(output[s.text_start : s.text_end]) for s in spans] == [
        t for _, t in messages
    ]


def test_append_only_templates_are_not_flagged():
    texts = [text for _, text in DIALOGUE]
    assert extract_span_texts(lambda turns: f"<s>{lines(turns)}</s>") == (None, texts)
    assert extract_span_texts(lambda turns: "\n".join(text for _, text in turns)) == (
        None,
        texts,
    )
    stripped_result = extract_span_texts(
        lambda turns: lines((role, text.strip()) for role, text in turns)
    )
    assert stripped_result == (None, [text.strip() for text in texts])
    assert extract_span_texts(lambda turns: lines(turns[1:])) == (
        None,
        ["", *texts[1:]],
    )


def test_history_rewriting_templates_are_flagged_with_correct_spans():
    def render_without_prior_reasoning(turns):
        return lines(
            [*((role, text.split("|")[-1]) for role, text in turns[:-1]), turns[-1]]
        )

    assert extract_span_texts(render_without_prior_reasoning) == (
        3,
        ["Be brief.", " Hi ", "Hello", "Bye"],
    )
    count_header_result = extract_span_texts(
        lambda turns: f"{len(turns)} turns\n{lines(turns)}"
    )
    assert count_header_result == (1, [text for _, text in DIALOGUE])


def test_rejects_control_string_that_escaping_could_produce():
    with pytest.raises(ValueError):
        ChatTemplate(lines, ("assistant:",))


def test_handles_nulls_ties_duplicates_and_column_collisions(spark):
    long_text = "</turn>" * 100_000
    rows = [(1, None, "user", "last"), (1, 2, "user", "b"), (1, 2, "assistant", "a")]
    rows += [
        (1, -1, None, None),
        (1, 2, "user", "b"),
        (None, 0, "assistant", long_text),
    ]
    turns_df = spark.createDataFrame(
        [(*row, 7, 8) for row in rows], f"{TURN_SCHEMA}, part int, block int"
    )
    rows_by_conv_id = {
        row.conv_id: row for row in format_conversations(turns_df).collect()
    }
    expected = [
        ("", ""),
        ("assistant", "a"),
        ("user", "b"),
        ("user", "b"),
        ("user", "last"),
    ]
    assert list(parse_tagged(rows_by_conv_id[1].formatted)) == expected
    assert [span.in_loss for span in rows_by_conv_id[1].spans] == [
        False,
        True,
        False,
        False,
        False,
    ]
    assert list(parse_tagged(rows_by_conv_id[None].formatted)) == [
        ("assistant", long_text)
    ]
    assert format_conversations(turns_df.limit(0)).collect() == []


def test_splits_long_conversation_into_ordered_fixed_size_parts(spark):
    turn_numbers = random.Random(0).sample(range(-3000, 3000), 1010)
    turns_df = spark.createDataFrame(
        [(1, number, "user", str(number)) for number in turn_numbers], TURN_SCHEMA
    )
    parts = format_conversations(turns_df, turns_per_part=100).orderBy("part").collect()
    assert [len(part.spans) for part in parts] == [100] * 10 + [10]
    full_text = "".join(part.formatted for part in parts)
    assert [int(text) for _, text in parse_tagged(full_text)] == sorted(turn_numbers)


def test_long_conversations_preserve_order_with_tied_null_and_duplicate_turns(spark):
    tied_turns = [(5, "user", f"{number:03}") for number in range(300)]
    unnumbered_turns = [(None, "assistant", f"{number:03}") for number in range(250)]
    ordered_turns = [
        (-(2**62), "user", "first"),
        *tied_turns,
        *[(2**62, "user", "again")] * 400,
        *unnumbered_turns,
    ]
    rows = [(conv_id, *turn) for conv_id in (None, 1) for turn in ordered_turns]
    random.Random(0).shuffle(rows)
    with overridden(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        formatted_df = format_conversations(
            spark.createDataFrame(rows, TURN_SCHEMA), turns_per_part=100
        )
    all_parts = formatted_df.orderBy("conv_id", "part").collect()
    for conv_id in (None, 1):
        parts = [part for part in all_parts if part.conv_id == conv_id]
        assert [len(part.spans) for part in parts] == [100] * 9 + [51]
        full_text = "".join(part.formatted for part in parts)
        assert list(parse_tagged(full_text)) == [turn[1:] for turn in ordered_turns]
