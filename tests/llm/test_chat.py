"""Tests for chat formatting. All chat turns in this module are synthetic."""

import pytest
from hypothesis import given
from hypothesis import strategies as st

from firstbill.llm.chat import format_conversations, locate_turns
from firstbill.llm.chat_templates import (
    Turn,
    instruction_template,
    parse_instructions,
    unescape,
)
from tests.llm.corpus import generate_text, table

SCHEMA = "conv_id long, turn long, role string, text string"
TEXT_FRAGMENTS = [
    "<s>",
    "</s>",
    "[INST]",
    "[/INST]",
    "[ANS]",
    "[TEXT]",
    "&",
    "&amp;",
    "&lt;",
    "lsqb;",
    "<",
    "[",
    "A",
    "B",
    "😀",
]
adversarial_text = st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=6).map("".join)
conversations = st.lists(
    st.builds(
        Turn,
        st.sampled_from(["system", "user", "assistant"]) | adversarial_text,
        adversarial_text,
    ),
    min_size=1,
)
DIALOGUE = [
    Turn("user", "Hi"),
    Turn("assistant", "(hm) Hello"),
    Turn("user", "Bye"),
    Turn("assistant", "(oh) Bye"),
]


def get_turn_texts(example, loss_only=False):
    return [
        example.text[t["text_start"] : t["text_end"]]
        for t in example.turns
        if t["loss"] or not loss_only
    ]


@given(conversations)
def test_text_cannot_inject_turns_and_all_turns_are_located(turns):
    (example,) = locate_turns(instruction_template, turns)
    assert (
        example.text == instruction_template(turns)
        and parse_instructions(example.text) == turns
    )
    assert list(map(unescape, get_turn_texts(example))) == [turn.text for turn in turns]
    assert (
        "".join(example.text[turn["start"] : turn["end"]] for turn in example.turns)
        == example.text
    )


def test_footer_and_trimmed_text_do_not_split_conversation():
    def template(turns):
        return (
            "\n".join(f"{role}: {text.strip()}" for role, text in turns)
            + "\nassistant:"
        )

    (example,) = locate_turns(
        template, [Turn("user", " Hi "), Turn("assistant", "Hi"), Turn("user", "")]
    )
    assert get_turn_texts(example) == ["Hi", "Hi", ""]
    assert (
        "".join(example.text[turn["start"] : turn["end"]] for turn in example.turns)
        == example.text
    )


def test_dropping_earlier_reasoning_splits_conversation():
    def template(turns):
        texts = [turn.text.partition(") ")[2] or turn.text for turn in turns[:-1]] + [
            turns[-1].text
        ]
        return "".join(f"<{turn.role}>{text}|" for turn, text in zip(turns, texts))

    first, second = locate_turns(template, DIALOGUE)
    assert (first.text, get_turn_texts(first, True)) == (
        "<user>Hi|<assistant>(hm) Hello|",
        ["(hm) Hello"],
    )
    assert (second.text, get_turn_texts(second, True)) == (
        template(DIALOGUE),
        ["(oh) Bye"],
    )


def test_template_that_rewrites_prefix_produces_revisions(spark):
    def template(turns):
        return f"{len(turns)} turns: " + " / ".join(turn.text for turn in turns)

    rows = [(1, index, *turn) for index, turn in enumerate(DIALOGUE)]
    examples = sorted(
        format_conversations(table(spark, SCHEMA, rows), template).collect()
    )
    assert [(row.revision, *get_turn_texts(row)) for row in examples] == [
        (i, turn.text) for i, turn in enumerate(DIALOGUE)
    ]


def test_handles_edge_case_rows_and_long_conversations(spark):
    ordered_turns_by_id = {
        1: [
            (0, "system", "Be brief"),
            (5, "tool", "b"),
            (5, "user", "a"),
            (5, "user", "a"),
            (None, None, None),
        ],
        2: [(-1, "user", generate_text(40_000, 1)), (3, "assistant", "")],
        None: [(0, "assistant", "</s>")],
        3: [
            (3 * turn, ["user", "assistant"][turn % 2], f"turn {turn}")
            for turn in range(203)
        ],
        4: [(0, "assistant", "again")] * 20,
    }
    rows = [
        (conv_id, *turn)
        for conv_id, turns in ordered_turns_by_id.items()
        for turn in turns
    ]
    examples = format_conversations(
        table(spark, SCHEMA, rows[::-1]), part_turns=10
    ).collect()
    assert max(len(example.turns) for example in examples) == 10
    for conv_id, raw_turns in ordered_turns_by_id.items():
        turns = [Turn(role or "", text or "") for _, role, text in raw_turns]
        parts = sorted(
            (row for row in examples if row.conv_id == conv_id),
            key=lambda row: row.part,
        )
        assert "".join(part.text for part in parts) == instruction_template(turns)
        loss_texts = [
            unescape(text)
            for part in parts
            for text in get_turn_texts(part, loss_only=True)
        ]
        assert loss_texts == [turn.text for turn in turns if turn.role == "assistant"]


def numbering(turns):
    return "".join(
        f"{index}. {role}: {text}\n" for index, (role, text) in enumerate(turns)
    )


def moving_system_prompt(turns):
    texts = [turn.text for turn in turns[1:]]
    return "|".join([*texts[:-1], turns[0].text, *texts[-1:]])


def quoting_with_a_footer(turns):
    return (
        "".join(
            f"{role} (after {turns[i // 2].role}): {text}\n"
            for i, (role, text) in enumerate(turns)
        )
        + "next:"
    )


@pytest.mark.parametrize(
    "template", [numbering, moving_system_prompt, quoting_with_a_footer]
)
def test_parts_reconstruct_conversation_regardless_of_template_lookback(
    spark, template
):
    turns = [
        Turn("system", "Be brief"),
        *(Turn(["user", "assistant"][i % 2], f"line {i}") for i in range(1030)),
    ]
    rows = [(1, index, *turn) for index, turn in enumerate(turns)]
    reconstructed = []
    for row in sorted(
        format_conversations(table(spark, SCHEMA, rows), template).collect()
    ):
        text, turn_texts = (
            reconstructed.pop() if row.part and not row.revision else ("", [])
        )
        reconstructed.append((text + row.text, turn_texts + get_turn_texts(row)))
    assert reconstructed == [
        (example.text, get_turn_texts(example))
        for example in locate_turns(template, turns)
    ]


def test_empty_input_returns_no_examples(spark):
    assert format_conversations(table(spark, SCHEMA, [])).collect() == []
