"""Tests for chat formatting. All conversations are synthetic, and many are adversarial inputs for the template."""

import pytest

from starmart.llm.chat import ChatTemplate, format_conversations
from tests.llm.corpus import table
from tests.support import collect_sorted

TURN_SCHEMA = "conv_id long, turn long, role string, text string"


def test_renders_template_and_loss_mask(spark):
    turns_df = table(
        spark, TURN_SCHEMA, [(1, 1, "assistant", "é</s>"), (1, 0, "user", "Hi\\")]
    )
    [formatted] = format_conversations(turns_df).collect()
    assert (
        formatted.text
        == r"<|turn|>user<|text|>Hi\\</s><|turn|>assistant<|text|>é<\/s></s>"
    )
    assert formatted.loss_spans == [(53, 60)]


@pytest.mark.parametrize(
    "template",
    [ChatTemplate(), ChatTemplate("[A]", "[B]", "[/A]", (), ("assistant", "user"))],
)
def test_adversarial_turns_round_trip(spark, rng, tiny_batches, template):
    fragments = [
        *template.controls,
        *"<>[]|/\\\nsé😀",
        "<|turn",
        "text|>",
        "<\\/s>",
        "\\\\",
    ]
    roles = ["user", "assistant", "", f"assistant{template.text_start}"]

    def random_turn():
        return rng.choice(roles), "".join(rng.choices(fragments, k=rng.randint(0, 9)))

    conversations = {
        conv_id: [random_turn() for _ in range(rng.randint(1, 20))]
        for conv_id in range(60)
    }
    rows = [
        (conv_id, turn_index, *turn)
        for conv_id, turns in conversations.items()
        for turn_index, turn in enumerate(turns)
    ]
    formatted = format_conversations(
        table(spark, TURN_SCHEMA, rng.sample(rows, len(rows))), template
    ).collect()
    assert {row.conv_id: template.parse(row.text) for row in formatted} == conversations
    for row in formatted:
        trained_texts = [
            text
            for role, text in conversations[row.conv_id]
            if role in template.trained_roles
        ]
        assert template.masked_texts(row.text, row.loss_spans) == trained_texts


def test_splits_long_conversation_into_parts(spark):
    turns_df = table(
        spark, TURN_SCHEMA, [(1, turn, "user", str(turn)) for turn in range(25)]
    )
    parts = collect_sorted(
        format_conversations(turns_df, turns_per_part=10), "part", "text"
    )
    assert (
        len(parts) == 3
        and "".join(text for _, text in parts)
        == format_conversations(turns_df).first().text
    )


@pytest.mark.parametrize("hot_id", [1, None])
def test_part_size_is_bounded_with_duplicate_turn_numbers(spark, rng, hot_id):
    hot_key_turns = [
        *[(None, "user", "again")] * 45,
        *((0, "assistant", f"{i:02}") for i in range(27)),
    ]
    sparse_rows = [(2, 10**12, "user", "late"), (2, 5, "user", "early")]
    rows = [*((hot_id, *turn) for turn in hot_key_turns), *sparse_rows]
    formatted = format_conversations(
        table(spark, TURN_SCHEMA, rng.sample(rows, len(rows))), turns_per_part=10
    ).collect()
    expected = {
        (hot_id, part): [turn[1:] for turn in hot_key_turns[10 * part :][:10]]
        for part in range(8)
    }
    expected[2, 0] = [("user", "early"), ("user", "late")]
    assert {
        (row.conv_id, row.part): ChatTemplate().parse(row.text) for row in formatted
    } == expected


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    long_text = "x" * 3_000_000
    rows = [
        (1, 0, "user", "b"),
        *[(1, 0, "user", "a")] * 2,
        (1, None, None, None),
        (None, 0, "user", long_text),
    ]
    turns_df = table(
        spark,
        f"{TURN_SCHEMA}, part string, closes int",
        [(*row, "p", 1) for row in rows],
    )
    assert {
        row.conv_id: ChatTemplate().parse(row.text)
        for row in format_conversations(turns_df).collect()
    } == {
        1: [("", ""), ("user", "a"), ("user", "a"), ("user", "b")],
        None: [("user", long_text)],
    }
    assert format_conversations(turns_df.limit(0)).collect() == []


@pytest.mark.parametrize("markers", [{"turn_end": "\n\n"}, {"turn_end": "<|turn|>"}])
def test_rejects_ambiguous_template(markers):
    with pytest.raises(ValueError):
        ChatTemplate(**markers)
