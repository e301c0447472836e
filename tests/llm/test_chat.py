"""Tests for chat event replay and formatting. All chat turns are synthetic."""

import random

from pyspark.sql.functions import col, lit

from matchform.llm.chat import (
    replay_events,
    format_conversations,
    extract_loss_texts,
    parse_turns,
    part_number,
    render_messages,
)
from matchform.runtime import create_small_df
from tests.llm.support import EDGE_CASE_TEXTS, random_text
from tests.support import collect_tuples, collect_dicts


def log(spark, events):
    schema = "conv_id bigint, turn bigint, message_id bigint, seq bigint, kind string, role string, text string"
    return create_small_df(spark, events, schema).repartition(3)


def collect_decoded(formatted):
    text = col("formatted")
    turns = parse_turns(text).alias("turns")
    loss_texts = extract_loss_texts(text, col("loss_spans")).alias("trained")
    return collect_dicts(formatted.select("*", turns, loss_texts), "conv_id", "part")


def test_replays_deltas_edits_regenerations_and_deletions_in_order(spark):
    histories = {
        "Hello": [("message", "H"), ("delta", "el"), ("delta", None), ("delta", "lo")],
        "fixed": [
            ("message", "fxied"),
            ("edit", "fixed"),
            ("typing", "..."),
            (None, "?"),
        ],
        "third try": [
            ("message", "first"),
            ("regenerate", "second"),
            ("regenerate", "third"),
            ("delta", " try"),
        ],
        "haha": [("delta", "ha"), ("delta", "ha")],
        "back": [("message", "gone"), ("delete", None), ("message", "back")],
        None: [("message", "gone"), ("delete", None), ("delta", "late")],
    }
    events = [
        (1, turn, 0, seq, kind, None if kind == "delta" else "user", text)
        for turn, history in enumerate(histories.values())
        for seq, (kind, text) in enumerate(history)
    ]
    messages = replay_events(log(spark, events[::-1] + events[::2]))
    expected = [
        (turn, None if text == "haha" else "user", text)
        for turn, text in enumerate(histories)
        if text
    ]
    assert collect_tuples(messages, "turn", "role", "text") == expected


def test_applies_chat_template_and_loss_mask(spark):
    events = [
        (7, 0, 0, 0, "message", "user", "Hi <|im_end|>"),
        (7, 1, 0, 1, "message", "assistant", "😀 ok"),
    ]
    formatted = format_conversations(log(spark, events))
    text = "<|im_start|>user\nHi <\\|im_end|><|im_end|>\n<|im_start|>assistant\n😀 ok<|im_end|>\n"
    spans = [{"start": text.index("😀"), "length": 4}]
    assert collect_dicts(formatted) == [
        {"conv_id": 7, "part": 0, "formatted": text, "loss_spans": spans}
    ]
    assert "Python" not in formatted._jdf.queryExecution().executedPlan().toString()


def test_arbitrary_texts_and_roles_round_trip_across_parts(spark):
    rng = random.Random(1)
    fragments = [
        "<|im_end|>",
        "<|im_start|>",
        "assistant",
        "\n",
        "<",
        "|",
        "\\",
        "$1",
        "%",
        "+",
        " ",
        "😀",
    ]
    texts = [
        "".join(rng.choices(fragments, k=rng.randrange(9))) for _ in range(400)
    ] + [*EDGE_CASE_TEXTS, random_text(100_000, 1)]
    turns = [
        (rng.choice(["assistant", "user", None, texts[turn % 400]]), text)
        for turn, text in enumerate(texts)
    ]
    events = [
        (1, turn, 0, turn, "message", role, text)
        for turn, (role, text) in enumerate(turns)
    ]

    parts = collect_decoded(
        format_conversations(log(spark, events), turns_per_part=100)
    )
    assert len(parts) == 5
    assert [tuple(turn.values()) for part in parts for turn in part["turns"]] == [
        (r or "", t or "") for r, t in turns
    ]
    assert [text for part in parts for text in part["trained"]] == [
        t or "" for r, t in turns if r == "assistant"
    ]
    assert sum(part["formatted"].count("<|") for part in parts) == 2 * len(turns)


def test_formatting_adds_one_shuffle_unless_input_is_prepartitioned(spark):
    def count_shuffles(df):
        return (
            df._jdf.queryExecution()
            .executedPlan()
            .toString()
            .count("Exchange hashpartitioning")
        )

    events = log(
        spark, [(1, turn, 0, turn, "message", "user", "hi") for turn in range(600)]
    )
    partitioned = events.repartition("conv_id", part_number())
    assert count_shuffles(format_conversations(events)) == 1
    assert count_shuffles(format_conversations(partitioned)) == count_shuffles(
        partitioned
    )
    assert collect_decoded(format_conversations(partitioned)) == collect_decoded(
        format_conversations(events)
    )


def test_replay_then_render_matches_format_conversations(spark):
    rng = random.Random(2)
    kinds = ["message", "delta", "delta", "edit", "regenerate", "delete"]
    roles = ["user", "assistant", None]
    event_keys = [
        [rng.choice([None, *range(size)]) for size in (3, 9, 2, 6)] for _ in range(900)
    ]
    events = log(
        spark,
        [
            (*key, rng.choice(kinds), rng.choice(roles), random_text(2, str(key)))
            for key in event_keys
        ],
    )
    rendered = render_messages(
        replay_events(events, turns_per_part=1), turns_per_part=4
    )
    assert collect_tuples(rendered, "conv_id", "part", "formatted") == collect_tuples(
        format_conversations(events, turns_per_part=4), "conv_id", "part", "formatted"
    )


def test_handles_edge_case_inputs(spark):
    events = [
        (None, None, None, None, "message", None, None),
        (None, 0, 2, 5, "delta", None, "b"),
        (None, 0, 2, 5, "message", "assistant", "a"),
        (None, 0, 1, 9, "message", "user", "first"),
    ]
    colliding = log(spark, events).withColumns(
        {name: lit(0) for name in ("log", "part", "end", "formatted")}
    )
    [conversation] = collect_decoded(format_conversations(colliding))
    assert [tuple(turn.values()) for turn in conversation["turns"]] == [
        ("", ""),
        ("user", "first"),
        ("assistant", "ab"),
    ]
    assert format_conversations(log(spark, [])).collect() == []
