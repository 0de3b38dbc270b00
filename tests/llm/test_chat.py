"""Tests for chat formatting and lossless round trips. All conversations are synthetic."""

import random

import pytest
from pyspark.sql.functions import col

from adclick.functions.literals import create_literal_df
from adclick.llm.chat import ChatTemplate
from tests.comparing import get_physical_plan
from tests.llm.corpus import with_clashing_columns

TEMPLATE = ChatTemplate()
PIPE_TEMPLATE = ChatTemplate("<|go|>", "<|and|>", {"assistant": ("<|bot|>", "<|end|>")})


def make_turns_df(spark, rows):
    ddl = "conv_id BIGINT, turn BIGINT, role STRING, text STRING"
    return with_clashing_columns(create_literal_df(spark, rows, ddl))


def parse_formatted_chats(template, formatted_df):
    text = col("text")
    loss_texts = template.learned_texts(text, col("loss_spans"))
    return formatted_df.withColumns(
        {"turns": template.parse(text), "learned": loss_texts}
    ).collect()


def test_turns_are_sorted_merged_and_masked(spark):
    rows = [(1, 3, "assistant", "😀"), (1, 0, "user", "Hi"), (1, 1, "user", "a<b </s>")]
    rows += [(1, 4, "assistant", "Yes"), (1, 5, "tool", "42")]
    formatted_df = TEMPLATE.format(make_turns_df(spark, rows))
    plan = get_physical_plan(formatted_df)
    assert plan.count("Exchange") == 1 and "Python" not in plan
    text = r"<s>[INST]Hi[MORE]a<b <\/s>[/INST][REPLY]😀[MORE]Yes</s>[ROLE]tool[SAYS]42[/ROLE]"
    assert formatted_df.collect() == [
        (1, 0, text, [(text.index("😀"), 1), (text.index("Yes"), 3)])
    ]


@pytest.mark.parametrize(
    "template", [TEMPLATE, PIPE_TEMPLATE], ids=["default", "custom"]
)
def test_round_trip_preserves_arbitrary_text_and_roles(spark, template):
    rng = random.Random(4)
    fragments = "< [ \\ ] > / s> /s> INST] [/INST] </s> [MORE] [SAYS] [ROLE] <|end|> |and|> $1 é".split()

    def make_fuzz_text():
        return "".join(rng.choices([*fragments, "\n", " "], k=rng.randrange(6)))

    roles = ["user", "assistant", "assistant", "system"]
    conversations = {
        conv_id: [
            (rng.choice([*roles, make_fuzz_text()]), make_fuzz_text())
            for _ in range(rng.randint(1, 7))
        ]
        for conv_id in range(400)
    }
    rows = [
        (conv_id, *turn)
        for conv_id, turns in conversations.items()
        for turn in enumerate(turns)
    ]
    turns_df = make_turns_df(
        spark,
        [(conv_id, turn_no, *message) for conv_id, turn_no, message in reversed(rows)],
    )
    parsed = parse_formatted_chats(template, template.format(turns_df))
    assert {row.conv_id: row.turns for row in parsed} == conversations
    for row in parsed:
        assert row.learned == [text for role, text in row.turns if role == "assistant"]


def test_nulls_ties_and_duplicates_are_ordered_deterministically(spark):
    rows = [
        (None, None, "user", "last"),
        (None, 1, "user", "b"),
        (None, 1, "user", "a"),
    ]
    rows += [(None, 1, "user", "a"), (None, 1, None, "c"), (None, 0, "assistant", None)]
    (parsed,) = parse_formatted_chats(
        TEMPLATE, TEMPLATE.format(make_turns_df(spark, rows))
    )
    user_turns = [("user", text) for text in ("a", "a", "b", "last")]
    assert (parsed.conv_id, parsed.learned) == (None, [""])
    assert parsed.turns == [("assistant", ""), ("", "c"), *user_turns]


def test_oversized_conversation_is_split_into_segments(spark):
    texts = [str(i) * (5_000 if i == 100 else 1) for i in range(300)]
    rows = [(None, 7 * i, "assistant", text) for i, text in enumerate(texts)]
    turns_df = make_turns_df(spark, [*rows, (2, 10**9, "user", "short")])
    parsed = parse_formatted_chats(
        TEMPLATE, TEMPLATE.format(turns_df, max_chars=10_000, max_turns=50)
    )
    segments = sorted(
        (row for row in parsed if row.conv_id is None), key=lambda row: row.segment
    )
    assert [text for row in segments for text in row.learned] == texts
    assert max(len(row.turns) for row in segments) <= 50
    assert [row.segment for row in parsed if row.conv_id == 2] == [0]


def test_empty_input_returns_no_conversations(spark):
    assert TEMPLATE.format(make_turns_df(spark, [])).collect() == []


@pytest.mark.parametrize("separator", ["---", "<s>", "<<a>>"])
def test_rejects_ambiguous_control_strings(separator):
    with pytest.raises(ValueError, match="control strings"):
        ChatTemplate(separator=separator)
