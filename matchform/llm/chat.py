"""Convert chat event logs to training text with a loss mask, using only built-in Spark SQL functions.

An event has ``conv_id``, ``turn``, ``message_id``, ``seq``, ``kind``, ``role`` and ``text``. The first three form the
message key and determine message order, and ``seq`` orders the events. The following kinds are supported; any others
are ignored.

- ``message`` creates a message with its initial text, and ``delta`` appends streamed text.
- ``edit`` and ``regenerate`` overwrite the existing text. Further deltas may follow.
- ``delete`` removes the message until it is recreated or overwritten.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_join,
    array_max,
    array_remove,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    explode_outer,
    floor,
    get,
    instr,
    length,
    lit,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring,
    transform,
    try_element_at,
    url_decode,
    url_encode,
    when,
)

from matchform.llm.corpus import sanitize_text

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"
TURNS_PER_PART = 256

_MESSAGE_KEY = ("conv_id", "turn", "message_id")
_EVENT_TYPES = ("message", "delta", "edit", "regenerate", "delete")


def escape(text: Column) -> Column:
    r"""Escape every ``<|`` as ``<\|``. Already escaped sequences get one more backslash; other text is unchanged."""
    return regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    """Reverse ``escape``."""
    return regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def part_number(turns_per_part: int = TURNS_PER_PART) -> Column:
    """Return the part number of a ``turn``. A log partitioned by conversation and part is formatted without a shuffle."""
    return coalesce(floor(col("turn") / turns_per_part), lit(0))


def _replay_events_by_part(events: DataFrame, turns_per_part: int) -> DataFrame:
    """Return the final messages with their ``part``, preserving the partitioning by conversation and part."""
    message_key = struct("turn", "message_id").alias("name")
    is_delta = (col("kind") == "delta").alias("is_delta")
    event = struct(
        message_key, "seq", is_delta, "kind", "role", sanitize_text().alias("text")
    )
    supported_df = events.filter(col("kind").isin(*_EVENT_TYPES))
    keyed_df = supported_df.select(
        "conv_id", part_number(turns_per_part).alias("part"), event.alias("event")
    )
    parts_df = keyed_df.groupBy("conv_id", "part").agg(
        sort_array(collect_set("event")).alias("events")
    )

    def get_message_start(entry: Column, index: Column) -> Column:
        return when(~entry["name"].eqNullSafe(get("events", index - 1)["name"]), index)

    def slice_message_events(start: Column, index: Column) -> Column:
        return F.slice(
            "events",
            start + 1,
            coalesce(get("starts", index + 1), size("events")) - start,
        )

    boundaries_df = parts_df.withColumn(
        "starts", array_compact(transform("events", get_message_start))
    )
    logs_df = boundaries_df.select(
        "conv_id",
        "part",
        explode_outer(transform("starts", slice_message_events)).alias("log"),
    )

    reset_positions = transform(
        "log", lambda entry, index: when(~entry["is_delta"], index + 1)
    )
    current_events = F.slice(
        "log", coalesce(array_max(reset_positions), lit(1)), size("log")
    )
    role = try_element_at(array_compact("log.role"), lit(-1))
    replayed_df = logs_df.withColumns(
        {"name": col("log")[0]["name"], "role": role, "current": current_events}
    )
    active_df = replayed_df.filter(col("current")[0]["kind"] != "delete")
    return active_df.select(
        "conv_id",
        "part",
        "name.*",
        "role",
        array_join("current.text", "").alias("text"),
    )


def replay_events(events: DataFrame, turns_per_part: int = TURNS_PER_PART) -> DataFrame:
    """Replay the event log into final messages: ``conv_id``, ``turn``, ``message_id``, ``role`` and ``text``.

    The log is partitioned by conversation and by ranges of ``turns_per_part`` turns, so that a very large
    conversation is spread across many tasks. Duplicate events count once and are deduplicated map-side, before the
    shuffle. Ties on ``seq`` are broken by sorting deltas last, then by kind, role and text; a null ``seq`` sorts
    first. Null text is treated as empty, the last non-null role is used, and message keys are compared null-safely.
    Other columns are ignored.
    """
    return _replay_events_by_part(events, turns_per_part).drop("part")


def render_messages(
    messages: DataFrame,
    trained_roles: Sequence[str] = ("assistant",),
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Render messages and return ``conv_id``, ``part``, the ``formatted`` text and its ``loss_spans``.

    Each turn consists of ``<|im_start|>``, the role, a newline, the escaped text, ``<|im_end|>`` and a newline. Roles
    are URL-encoded, and a null role is rendered as empty. Each span holds the zero-based ``start`` and the
    ``length``, in code points, of one message body whose role is in ``trained_roles``.

    A conversation produces one row unless its turn numbers reach ``turns_per_part``. In that case it is split into
    parts so that no task holds a very large conversation; concatenate them in ``part`` order. Null turns sort first
    in part 0, and ties on ``turn`` are broken by ``message_id``, role and text.
    """
    return _render_parts(
        messages.withColumn("part", part_number(turns_per_part)), trained_roles
    )


def _render_parts(messages: DataFrame, trained_roles: Sequence[str]) -> DataFrame:
    header = concat(lit(TURN_START), url_encode(sanitize_text("role")), lit("\n"))
    turns_df = messages.select(
        *_MESSAGE_KEY,
        "part",
        header.alias("header"),
        escape(sanitize_text()).alias("body"),
        col("role").isin(*trained_roles).alias("trained"),
    )
    rendered = concat("header", "body", lit(TURN_END))
    turn_window = Window.partitionBy("conv_id", "part").orderBy(
        "turn", "message_id", "header", "body"
    )
    turn_end = F.sum(length(rendered)).over(
        turn_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    body_start = col("end") - len(TURN_END) - length("body")
    span = struct(body_start.cast("int").alias("start"), length("body").alias("length"))
    ordered_texts = sort_array(collect_list(struct("end", rendered.alias("text"))))[
        "text"
    ]
    return (
        turns_df.withColumn("end", turn_end)
        .groupBy("conv_id", "part")
        .agg(
            array_join(ordered_texts, "").alias("formatted"),
            sort_array(collect_list(when(col("trained"), span))).alias("loss_spans"),
        )
    )


def format_conversations(
    events: DataFrame,
    trained_roles: Sequence[str] = ("assistant",),
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Combine ``replay_events`` and ``render_messages`` using a single shuffle.

    Texts are never truncated, and a conversation with no messages produces no row.
    """
    return _render_parts(_replay_events_by_part(events, turns_per_part), trained_roles)


def parse_turns(formatted: Column) -> Column:
    """Parse rendered text back into the ``role`` and ``text`` of each turn."""

    def parse_turn(turn: Column) -> Column:
        header_end = instr(turn, "\n")
        role = url_decode(
            substring(turn, len(TURN_START) + 1, header_end - len(TURN_START) - 1)
        )
        return struct(
            role.alias("role"), unescape(substr(turn, header_end + 1)).alias("text")
        )

    return transform(
        array_remove(split(formatted, re.escape(TURN_END)), ""), parse_turn
    )


def extract_loss_texts(formatted: Column, loss_spans: Column) -> Column:
    """Return the unescaped text covered by each span of the loss mask."""
    return transform(
        loss_spans,
        lambda span: unescape(substring(formatted, span["start"] + 1, span["length"])),
    )
