"""Tests for chat formatting: lossless round trips and assistant-only loss masks.

All conversations are synthetic test data.
"""

from hashlib import sha256

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from spendlab.llm.chat import (
    ChatCodec,
    ChatTemplate,
    audit_conversations,
    format_conversations,
)
from spendlab.llm.tables import CONVERSATIONS
from spendlab.llm.tokenizing import read_tokenizer
from spendlab.sources.tables import inline_table
from tests.llm.made_up import prose, with_clashing_columns

FRAGMENTS = [
    *ChatTemplate().markers,
    "<|endoftext|>",
    *"\\\\<>/ \n",
    "turn",
    "assistant",
    "😀",
    "é",
]
ADVERSARIAL_TEXT = (
    st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join) | st.text()
)
TURNS = st.lists(
    st.tuples(
        st.sampled_from(["user", "assistant"]) | ADVERSARIAL_TEXT, ADVERSARIAL_TEXT
    ),
    max_size=5,
)


@pytest.fixture(scope="module")
def codec():
    return ChatCodec(read_tokenizer(), ChatTemplate())


def digest(text):
    return sha256(text.encode()).hexdigest()


def conversations(spark, rows):
    df = inline_table(spark, rows, CONVERSATIONS.schema.toDDL())
    return with_clashing_columns(df.repartition(3))


def test_template_delimits_turns_and_escapes_control_strings(codec):
    formatted, spans = codec.render([("user", "hi"), ("assistant", r"a\b</turn>")])
    assert formatted.splitlines() == [
        "<turn>user<text>hi</turn>",
        r"<turn>assistant<text>a\\b<\/turn></turn>",
    ]
    assert [formatted[start:end] for start, end in spans] == [r"a\\b<\/turn>"]


@given(turns=TURNS)
@settings(deadline=None, max_examples=300)
def test_text_cannot_inject_turns_or_shift_loss_mask(codec, turns):
    _, ids, mask = codec.encode(turns)
    assert codec.decode(ids, mask) == (
        turns,
        "".join(t for r, t in turns if r == "assistant"),
    )
    special_tokens = codec.tokenizer.get_added_tokens_decoder()
    assert sum(token in special_tokens for token in ids) == 3 * len(turns)


@pytest.fixture(scope="module", params=["</turn>", "<a.b,é>", "<end of turn>"])
def any_codec(request):
    return ChatCodec(read_tokenizer(), ChatTemplate(turn_end=request.param))


@given(turns=TURNS)
@example(
    turns=[
        ("user", "a.\n\n"),
        ("assistant", f"\n\n{prose(1, 500)} <a.b,é> <end of turn>  "),
    ]
)
@settings(deadline=None, max_examples=200)
def test_ids_and_mask_match_tokenizer_offsets(any_codec, turns):
    batch = [turns, [], turns[::-1]]
    for conversation, (formatted, ids, mask) in zip(
        batch, any_codec.encode_all(batch), strict=True
    ):
        encoding = any_codec.tokenizer.encode(formatted, add_special_tokens=False)
        _, spans = any_codec.render(conversation)
        assert ids.tolist() == encoding.ids
        assert mask.tolist() == [
            any(token_start < end and start < token_end for start, end in spans)
            for token_start, token_end in encoding.offsets
        ]


def test_custom_template_can_include_turn_end_in_loss_mask():
    template = ChatTemplate(
        "<|a|>", "<|b|>", "<|c|>", learned_roles=("tool",), learn_turn_end=True
    )
    codec = ChatCodec(read_tokenizer(), template)
    turns = [("assistant", "a<|c|>b"), ("tool", "42")]
    _, ids, mask = codec.encode(turns)
    assert codec.decode(ids, mask) == (turns, "42<|c|>")


@pytest.mark.parametrize("marker", ["<turn>", "###", "<a\\b>"])
def test_rejects_unescapable_markers(marker):
    with pytest.raises(ValueError, match="markers"):
        ChatTemplate(turn_end=marker)


def test_edge_case_conversations_round_trip_through_tokens(spark):
    long_text = prose("long", 20_000)
    many_turns = [("assistant" if n % 2 else "user", f"turn {n}") for n in range(500)]
    rows = [
        *((1, 2, "assistant", None), (1, None, "user", "last"), (1, 0, None, "first")),
        *(
            (2, 0, "user", "b"),
            (2, 0, "assistant", "z"),
            (2, 0, "user", "a"),
            (2, 0, "user", "a"),
        ),
        *((None, 5, "assistant", long_text), (None, -1, "user", "")),
        *((3, n, *turn) for n, turn in enumerate(many_turns)),
    ]
    expected = {
        1: [("", "first"), ("assistant", ""), ("user", "last")],
        2: [("assistant", "z"), ("user", "a"), ("user", "a"), ("user", "b")],
        None: [("user", ""), ("assistant", long_text)],
        3: many_turns,
    }

    def compute_audit(turns):
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
        assistant_text = "".join(text for role, text in turns if role == "assistant")
        return (
            len(turns),
            digest(transcript),
            len(assistant_text),
            digest(assistant_text),
        )

    formatted_df = format_conversations(conversations(spark, rows), turns_per_part=100)
    actual = {
        row.conv_id: row[1:5] for row in audit_conversations(formatted_df).collect()
    }
    assert actual == {
        conv_id: compute_audit(turns) for conv_id, turns in expected.items()
    }
    assert formatted_df.filter("conv_id = 3").count() == 5


def test_part_size_is_bounded_regardless_of_turn_numbering(spark, as_if_large):
    rows = [
        *[(1, 0, "user", "again")] * 250,
        *((None, None, "user", f"turn {n:03}") for n in range(101)),
        *((3, n * 10**9, "user", "far apart") for n in range(100)),
    ]
    parts = format_conversations(
        conversations(spark, rows), turns_per_part=100
    ).collect()
    turns = {(row.conv_id, row.part): row.formatted.splitlines() for row in parts}
    assert {key: len(lines) for key, lines in turns.items()} == {
        (1, 0): 100,
        (1, 1): 100,
        (1, 2): 50,
        (None, 0): 100,
        (None, 1): 1,
        (3, 0): 100,
    }
    assert turns[None, 1] == ["<turn>user<text>turn 100</turn>"]


def test_empty_input_returns_no_conversations(spark):
    assert (
        audit_conversations(format_conversations(conversations(spark, []))).collect()
        == []
    )
