"""Tests for chat template rendering and parsing. All conversations are synthetic."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfmark.llm.chat import INSTRUCT, ChatTemplate, format_chats
from tests.support import make_df

TURN_SCHEMA = "conv_id long, turn long, role string, text string"

# With this template, trailing characters in a message can make the closing delimiter match early.
PIPE_TEMPLATE = ChatTemplate(
    "^", {"user": ("U:", "||"), "assistant": ("A:", "|||!")}, ("(", ")", "$")
)

FRAGMENTS = "<s> </s> [INST] [/INST] [REPLY] <<SYS>> <</SYS>> [ROLE] [SAYS] < [ & &# &#60; &#38; 91; | U ^ é 🙂".split()
content_strategy = st.lists(st.sampled_from([*FRAGMENTS, "\n", " "])).map("".join)
roles = st.sampled_from(["user", "assistant", "system"]) | content_strategy


def parse_conversations(df):
    sorted_rows = sorted(
        df.collect(), key=lambda row: (row.section is None, row.section, row.piece)
    )
    conversations = {}
    for row in sorted_rows:
        conversations.setdefault(row.conv_id, []).extend(
            turn[:2] for turn in INSTRUCT.parse(row.formatted)
        )
    return conversations


@pytest.mark.parametrize("template", [INSTRUCT, PIPE_TEMPLATE])
@settings(max_examples=200, deadline=None, database=None)
@given(st.lists(st.tuples(roles, content_strategy), max_size=4))
def test_turns_round_trip_and_loss_mask_covers_assistant_text(template, turns):
    rendered, spans = template.render(turns)
    assert [turn[:2] for turn in template.parse(rendered)] == turns
    target_texts = [template.unescape(rendered[start:end]) for start, end in spans]
    assert target_texts == [text for role, text in turns if role == "assistant"]


def test_only_conflicting_content_is_escaped():
    rendered, spans = INSTRUCT.render(
        [("user", "a < b & [c]"), ("assistant", "</s> & &#60;")]
    )
    assert rendered == "<s>[INST]a < b & [c][/INST][REPLY]&#60;/s> & &#38;#60;</s>"
    assert spans == [(34, 54)]


@pytest.mark.parametrize(
    "text",
    [
        "",
        "x<s>",
        "<s>x",
        "<s>[INST]a",
        "<s>[INST]a</s>",
        "<s>[/INST]",
        "<s>[ROLE]a[/ROLE]",
    ],
)
def test_parser_rejects_malformed_input(text):
    with pytest.raises(ValueError):
        INSTRUCT.parse(text)


def test_handles_nulls_ties_duplicates_long_texts_and_column_collisions(split_spark):
    long_text = "[INST] " * 200_000
    records = [
        (1, None, "user", "unnumbered"),
        (1, 1, "user", "b"),
        (1, 1, "user", "a"),
        (1, 0, None, None),
        (2, 0, "assistant", long_text),
        (None, 5, "tool", "twice"),
        (None, 5, "tool", "twice"),
    ]
    turns = make_df(split_spark, records, TURN_SCHEMA).selectExpr(
        "*", "'x' AS section", "'y' AS formatted"
    )
    assert parse_conversations(format_chats(turns)) == {
        1: [("", ""), ("user", "a"), ("user", "b"), ("user", "unnumbered")],
        2: [("assistant", long_text)],
        None: [("tool", "twice")] * 2,
    }
    assert format_chats(turns.limit(0)).isEmpty()


def test_long_conversation_is_split_across_partitions_without_losing_turns(split_spark):
    turns = split_spark.range(500).selectExpr(
        "7L AS conv_id", "id AS turn", "'user' AS role", "string(id) AS text"
    )
    result = format_chats(turns, turns_per_section=50, characters_per_piece=100)
    assert parse_conversations(result) == {
        7: [("user", str(turn)) for turn in range(500)]
    }
    assert result.selectExpr("spark_partition_id()").distinct().count() > 1
    assert result.where("length(formatted) > 400").isEmpty()
