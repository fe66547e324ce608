"""Folding, rendering and reading back. All chat turns here are made up for the test."""

import random
import re

import pytest

from tests.llm.support import sha256, with_conflicting_columns
from tests.support import assert_same_rows, create_df, physical_plan, rows
from voltscout.llm import chat, jobs

EVENTS_SCHEMA = "conv_id bigint, turn bigint, message_id bigint, seq bigint, kind string, role string, text string"
TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
FRAGMENTS = [
    "<turn>",
    "</turn>",
    "<text>",
    "<",
    "\\",
    "/turn>",
    "turn>",
    "\n",
    "$1",
    "é😀",
    "<|end|>",
    "|end|>",
    " ",
]


def create_events_df(spark, events):
    return with_conflicting_columns(create_df(spark, EVENTS_SCHEMA, events))


def test_reconstructs_final_messages_from_events(spark):
    events = [
        (1, 0, 0, 1, "message", "user", "helo"),
        (1, 0, 0, 9, "edit", None, "hello"),
        (1, 1, 0, 2, "message", "assistant", None),
        (1, 1, 0, 3, "delta", None, "wrong"),
        (1, 1, 0, 10, "regenerate", None, None),
        *[(1, 1, 0, 11, "delta", None, "ha")] * 2,
        (1, 1, 0, 12, "delta", None, "ha"),
        (1, 1, 0, 13, "typing", None, "..."),
        (1, 1, 0, 14, None, None, "..."),
        (1, 2, 0, 4, "message", "user", "withdrawn"),
        (1, 2, 0, 5, "delete", None, None),
        (1, 2, 0, 6, "delta", None, "too late"),
        (1, 3, 0, 7, "delete", "user", None),
        (1, 3, 0, 8, "edit", None, "back again"),
        (2, 0, 0, 1, "delta", None, "b"),
        (2, 0, 0, 1, "message", "user", "tie: "),
        (2, 0, 0, 1, "delta", None, "a"),
        (None, None, None, None, "delta", None, "no opening"),
    ]
    random.Random(0).shuffle(events)
    assert_same_rows(
        chat.reconstruct_messages(create_events_df(spark, events)).drop("message_id"),
        [
            (1, 0, "user", "hello"),
            (1, 1, "assistant", "haha"),
            (1, 3, "user", "back again"),
            (2, 0, "user", "tie: ab"),
            (None, None, "", "no opening"),
        ],
    )


def test_renders_expected_text_and_loss_mask(spark):
    turns = [
        (1, 1, "assistant", "😀 </turn> a<b"),
        (1, 0, "user", None),
        (1, 2, None, "b"),
        (1, 2, None, "a"),
    ]
    [(_, _, formatted, mask)] = rows(
        chat.render_messages(
            with_conflicting_columns(create_df(spark, TURNS_SCHEMA, turns + turns[-1:]))
        )
    )
    assert formatted.splitlines() == [
        "<turn>user<text></turn>",
        r"<turn>assistant<text>😀 <\/turn> a<b</turn>",
        *(f"<turn><text>{text}</turn>" for text in "aab"),
    ]
    assert [formatted[start : start + length] for start, length in mask] == [
        r"😀 <\/turn> a<b"
    ]


@pytest.mark.parametrize(
    "template",
    [chat.ChatTemplate(), chat.ChatTemplate("<|start|>", "<|message|>", "<|end|>")],
)
def test_render_and_parse_round_trip_arbitrary_text(spark, template):
    rng = random.Random(1)
    roles = ["user", "assistant", "assistant", "a</turn>\n<text><"]
    turns = [
        (
            n % 5,
            n,
            rng.choice(roles),
            "".join(rng.choices(FRAGMENTS, k=rng.randrange(9))),
        )
        for n in range(600)
    ]
    turns.append((4, None, "assistant", "<" + "\\" * 1_000_000 + "turn>"))
    parts = chat.parse_rendered(
        chat.render_messages(
            create_df(spark, TURNS_SCHEMA, turns), template, turns_per_part=100
        ),
        template,
    )
    parts = parts.orderBy("conv_id", "part").collect()
    expected = sorted(turns, key=lambda turn: turn[0])
    assert [tuple(turn) for part in parts for turn in part.turns] == [
        turn[2:] for turn in expected
    ]
    assistant_texts = [text for *_, role, text in expected if role == "assistant"]
    assert "".join(part.loss_text for part in parts) == "".join(assistant_texts)
    assert max(len(part.turns) for part in parts) == 20


def test_digests_cover_all_parts_of_long_conversation(spark):
    turn_counts = {1: 3, 2: 3 * chat.TURNS_PER_PART, None: 1}
    conversations = {
        conv_id: [(["user", "assistant"][turn % 2], f"é {turn}") for turn in range(n)]
        for conv_id, n in turn_counts.items()
    }
    events = [
        (conv_id, turn, 0, 0, "message", *message)
        for conv_id, turns in conversations.items()
        for turn, message in enumerate(turns)
    ]
    expected = []
    for conv_id, turns in conversations.items():
        plain_text = "".join(f"{r}\n{t}\n" for r, t in turns)
        loss_text = "".join(t for r, t in turns if r == "assistant")
        expected.append(
            (
                conv_id,
                len(turns),
                sha256(plain_text),
                len(loss_text),
                sha256(loss_text),
                len(plain_text) + 18 * len(turns),
            )
        )
    assert_same_rows(jobs.chat_digests(create_events_df(spark, events)), expected)
    assert jobs.chat_digests(create_events_df(spark, [])).collect() == []


def test_format_event_log_uses_one_shuffle_and_no_python_udfs(spark):
    plan = physical_plan(
        chat.format_event_log(
            create_events_df(spark, [(1, 0, 0, 0, "message", "user", "hi")])
        )
    )
    assert len(re.findall(r"\(\d+\) Exchange", plan)) == 1 and not re.search(
        "Python|Pandas|InArrow", plan
    )


def test_rejects_ambiguous_templates():
    with pytest.raises(ValueError):
        chat.ChatTemplate("<a>", "<a>", "<b>")
    with pytest.raises(ValueError):
        chat.ChatTemplate("###", "<a>", "<b>")
