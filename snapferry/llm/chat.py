"""Chat formatting: reconstruct messages from an event log and render them for training, using only Spark SQL.

The log has one row per event: conv_id, turn, message_id (distinguishes messages within a turn), seq, kind, role
and text. A `delta` appends its text to the message. A `message`, `edit` or `regenerate` overwrites the message
text, and a `delete` removes the message until one of those three restores it.

A turn is rendered as `<turn>role<body>text</turn>` followed by a newline. If a role or text contains one of these
three markers, with any number of backslashes after the `<`, it is escaped with one more. Nothing else is modified.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_max,
    array_remove,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    floor,
    get,
    length,
    lit,
    regexp_replace,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring_index,
    transform,
    try_element_at,
    when,
)

OPEN = "<turn>"
BODY = "<body>"
CLOSE = "</turn>\n"
EVENT_KINDS = ("message", "delta", "edit", "regenerate", "delete")

_MESSAGE_KEY = ["conv_id", "turn", "message_id"]
# A message's events are pre-aggregated in runs of this many sequence numbers, so no task has to hold all of them.
_EVENTS_PER_RUN = 1024


def escape(text: Column) -> Column:
    return regexp_replace(text, r"<(?=\\*+(?:/?turn|body)>)", r"<\\")


def unescape(text: Column) -> Column:
    return regexp_replace(text, r"<\\(?=\\*+(?:/?turn|body)>)", "<")


def format_chats(
    events: DataFrame, loss_role: str = "assistant", turns_per_part: int = 256
) -> DataFrame:
    """Render the final messages of each conversation. Returns conv_id, part, formatted and loss_spans.

    Each part covers `turns_per_part` turn numbers, so very long conversations are split across tasks and rows.
    Concatenating the parts in order, nulls last, gives the full conversation. loss_spans lists the zero-based start
    and length, in code points of `formatted`, of each text whose role is `loss_role`.

    Events may be out of order or duplicated. They are applied in seq order, nulls first, with ties broken by kind,
    text and role; events with an unknown or null kind are ignored. A message takes its last non-null role, and a null
    role or text is treated as empty. Messages are ordered by turn and message_id, nulls last. A null conv_id is treated
    as a regular key, a conversation whose messages are all deleted produces no row, and extra columns are ignored.
    Empty input produces empty output.
    """
    messages = compact_events(events, turns_per_part)
    header = concat(lit(OPEN), escape(col("role")), lit(BODY))
    turns = messages.withColumns({"opening": header, "body": escape(col("text"))})

    turn_window = Window.partitionBy("conv_id", "part").orderBy(
        asc_nulls_last("turn"), asc_nulls_last("message_id")
    )
    end_offset = F.sum(length("opening") + length("body") + len(CLOSE)).over(
        turn_window
    )
    body_length = length("body").cast("bigint")
    turn = struct(
        struct(
            (end_offset - len(CLOSE) - body_length).alias("start"),
            body_length.alias("length"),
        ).alias("span"),
        (col("role") == loss_role).alias("learned"),
        concat("opening", "body", lit(CLOSE)).alias("rendered"),
    )
    parts = turns.select("conv_id", "part", turn.alias("turn")).groupBy(
        "conv_id", "part"
    )
    return parts.agg(sort_array(collect_list("turn")).alias("turns")).select(
        "conv_id",
        "part",
        concat_ws("", "turns.rendered").alias("formatted"),
        F.filter("turns", lambda turn: turn.learned).span.alias("loss_spans"),
    )


def compact_events(events: DataFrame, turns_per_part: int = 256) -> DataFrame:
    """Compact an event log into final messages: conv_id, part, turn, message_id, role, text. See `format_chats`.

    Aggregates in two stages: each run of events is merged into one equivalent event, then each message's runs are merged.
    """
    valid_events = events.filter(col("kind").isin(*EVENT_KINDS)).select(
        *_MESSAGE_KEY,
        struct("seq", "kind", coalesce("text", lit("")).alias("text"), "role").alias(
            "event"
        ),
    )
    runs = valid_events.groupBy(
        *_MESSAGE_KEY, floor(col("event.seq") / _EVENTS_PER_RUN).alias("run")
    )
    runs = runs.agg(sort_array(collect_set("event")).alias("events"))
    runs = runs.select(
        *_MESSAGE_KEY,
        floor(col("turn") / turns_per_part).alias("part"),
        _merge_events(col("events")),
    )
    messages = runs.repartition("conv_id", "part").groupBy("part", *_MESSAGE_KEY)
    messages = messages.agg(sort_array(collect_list("event")).alias("events"))
    messages = messages.select(
        "part", *_MESSAGE_KEY, _merge_events(col("events"))
    ).filter("event.kind != 'delete'")
    role = coalesce("event.role", lit("")).alias("role")
    return messages.select("conv_id", "part", "turn", "message_id", role, "event.text")


def _merge_events(events: Column) -> Column:
    """Merge ordered events into one equivalent event: the last non-delta event with all later deltas appended."""
    base_index = array_max(
        transform(
            events, lambda event, index: when(event.kind != "delta", index).otherwise(0)
        )
    )
    return struct(
        events[0].seq.alias("seq"),
        get(events, base_index).kind.alias("kind"),
        concat_ws("", F.slice(events.text, base_index + 1, size(events))).alias("text"),
        try_element_at(array_compact(events.role), lit(-1)).alias("role"),
    ).alias("event")


def parse_turns(formatted: Column) -> Column:
    """Parse rendered text into an array of (role, text) structs; the inverse of rendering."""

    def parse_turn(rendered: Column) -> Column:
        role = substring_index(substring_index(rendered, BODY, 1), OPEN, -1)
        return struct(
            unescape(role).alias("role"),
            unescape(substring_index(rendered, BODY, -1)).alias("text"),
        )

    return transform(array_remove(split(formatted, CLOSE), ""), parse_turn)


def extract_masked_texts(formatted: Column, loss_spans: Column) -> Column:
    """Return the unescaped text of each span in the loss mask."""
    return transform(
        loss_spans,
        lambda span: unescape(substr(formatted, span.start + 1, span.length)),
    )


def compute_conversation_digests(parts: DataFrame) -> DataFrame:
    """Compute per-conversation digests of `format_chats` output, for comparison with the source or another run.

    Returns conv_id, n_turns, turns_sha256 (of role and text, each followed by a newline), loss_chars, loss_sha256
    (of the unescaped text in the loss mask) and formatted_chars. SHA-256 cannot be computed per part and merged, so
    unlike formatting, this requires each conversation to fit in a single row.
    """
    parsed = parts.withColumn("turns", parse_turns(col("formatted")))
    serialized_turns = transform(
        "turns", lambda turn: concat(turn.role, lit("\n"), turn.text, lit("\n"))
    )
    part_struct = struct(
        col("part").isNull(),
        "part",
        concat_ws("", serialized_turns).alias("listed"),
        concat_ws("", extract_masked_texts(col("formatted"), col("loss_spans"))).alias(
            "masked"
        ),
    )
    conversations = parsed.groupBy("conv_id").agg(
        F.sum(size("turns")).alias("n_turns"),
        sort_array(collect_list(part_struct)).alias("parts"),
        F.sum(length("formatted")).alias("formatted_chars"),
    )
    masked_text = concat_ws("", "parts.masked")
    return conversations.select(
        "conv_id",
        "n_turns",
        sha2(concat_ws("", "parts.listed"), 256).alias("turns_sha256"),
        length(masked_text).cast("bigint").alias("loss_chars"),
        sha2(masked_text, 256).alias("loss_sha256"),
        "formatted_chars",
    )
