"""All conversations in these tests are synthetic."""

import random
from hashlib import sha256

from pyspark.sql.functions import col, lit

from snapferry.llm.chat import (
    EVENT_KINDS,
    compute_conversation_digests,
    format_chats,
    extract_masked_texts,
    parse_turns,
)
from tests.llm.support import EDGE_CASE_TEXTS
from tests.support import to_multiset, table

EVENTS_SCHEMA = "conv_id bigint, turn bigint, message_id int, seq bigint, kind string, role string, text string"


def parse_formatted_parts(parts_df):
    formatted = col("formatted")
    return parts_df.select(
        "conv_id",
        "part",
        parse_turns(formatted),
        extract_masked_texts(formatted, col("loss_spans")),
    )


def test_merges_events_into_final_messages(spark):
    events = [
        (1, 0, 0, 1, "message", "user", "Hi"),
        (1, 1, 0, 2, "delta", "assistant", "Wrong"),
        (1, 0, 0, 3, "edit", None, "Hé </turn>"),
        (1, 1, 0, 4, "regenerate", None, None),
        *[(1, 1, 0, 5000, "delta", None, "lo")] * 2,
        (1, 1, 0, 5, "delta", None, "Hel"),
        (1, 1, 0, 6, "typing", None, "ignored"),
        (1, 2, 0, 7, "message", "user", "Oops"),
        (1, 2, 0, 8, "delete", None, None),
        (None, None, None, None, "message", None, None),
        (2, 0, 0, 1, None, "user", "ignored"),
    ]
    events_df = table(spark, EVENTS_SCHEMA, events[::-1]).withColumns(
        {"part": lit("mine"), "event": lit(0)}
    )
    parts_df = format_chats(events_df)
    assert to_multiset(parts_df) == to_multiset(
        [
            (
                1,
                0,
                "<turn>user<body>Hé <\\/turn></turn>\n<turn>assistant<body>Hello</turn>\n",
                [(56, 5)],
            ),
            (None, None, "<turn><body></turn>\n", []),
        ]
    )
    digests = [
        sha256(text.encode()).hexdigest()
        for text in ("user\nHé </turn>\nassistant\nHello\n", "Hello")
    ]
    assert to_multiset(
        compute_conversation_digests(parts_df).filter("conv_id = 1")
    ) == to_multiset([(1, 2, digests[0], 5, digests[1], 69)])
    assert "Python" not in parts_df._jdf.queryExecution().executedPlan().toString()
    assert format_chats(events_df.limit(0)).isEmpty()


def test_random_event_logs_match_reference_replay(uncoalesced):
    rng = random.Random(11)
    fragments = [
        "<turn>",
        "</turn>\n",
        "<body>",
        "<",
        "\\",
        "/turn>",
        "\n",
        "😀",
        "$1",
        " ok",
    ]
    events, messages = [], {}
    for seq in range(0, 9000, 9):
        key, kind = (rng.randrange(4), rng.randrange(25)), rng.choices(
            EVENT_KINDS, [1, 9, 1, 1, 1]
        )[0]
        role = rng.choice(["user", "assistant", "<body>\n"])
        text = (
            EDGE_CASE_TEXTS[seq % 7]
            if seq > 8900
            else "".join(rng.choices(fragments, k=4))
        )
        events.append((*key, 0, seq, kind, role, text))
        _, previous_text, deleted = (
            messages.get(key, (None, "", False))
            if kind == "delta"
            else (None, "", kind == "delete")
        )
        messages[key] = role, previous_text + (text or ""), deleted
    rng.shuffle(events)

    parts = {}
    for (conv_id, turn), (role, text, deleted) in sorted(messages.items()):
        if not deleted:
            parts.setdefault((conv_id, turn // 10), []).append((role, text))
    expected = [
        (*key, turns, [text for role, text in turns if role == "assistant"])
        for key, turns in parts.items()
    ]
    assert to_multiset(
        parse_formatted_parts(
            format_chats(table(uncoalesced, EVENTS_SCHEMA, events), turns_per_part=10)
        )
    ) == to_multiset(expected)
