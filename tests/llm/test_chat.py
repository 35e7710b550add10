"""Round-trip tests for chat formatting. All conversation turns in this file are synthetic."""

import random
import re
from collections import defaultdict

from pyspark.sql import functions as F

from tests.llm import plain
from tests.llm.corpus import EDGE_CASE_TEXTS, records, with_conflicting_columns
from tests.support.tables import (
    assert_same_rows,
    create_df,
    get_query_plan,
    read_rows,
    to_tuples,
)
from tillhouse.llm import chat, queries

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
PARTS_SCHEMA = f"array<struct<{', '.join(f'{name}: {dtype}' for name, dtype in chat.PART_FIELDS.items())}>>"


def _expected_rows(rows) -> list[tuple]:
    conversations = defaultdict(list)
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append((turn is None, turn or 0, role or "", text or ""))
    expected = []
    for conv_id, turns in conversations.items():
        transcript = "".join(f"{role}\n{text}\n" for *_, role, text in sorted(turns))
        loss_text = "".join(
            text for *_, role, text in sorted(turns) if role == "assistant"
        )
        expected.append(
            (
                conv_id,
                len(turns),
                plain.sha256(transcript),
                len(loss_text),
                plain.sha256(loss_text),
            )
        )
    return expected


def _generate_adversarial_text(seed: int) -> str:
    fragments = [
        *chat.CONTROL_STRINGS,
        chat.START,
        chat.MESSAGE,
        chat.END,
        *"<>[&#;|/s\n😀%\\$",
    ]
    return "".join(
        random.Random(seed).choices([*fragments, "&#60;", "&#38;", "91;"], k=seed % 12)
    )


def test_sample_conversations_round_trip_without_python_udfs(spark, sample_dir):
    result_df = queries.chat_examples(spark, sample_dir)
    plan = get_query_plan(result_df, "simple")
    assert not re.search("Python|Arrow|Pandas", plan) and plan.count("Exchange") == 1
    rows = [tuple(row.values()) for row in read_rows(sample_dir, "conversations")]
    assert_same_rows(result_df.select(result_df.columns[:5]), _expected_rows(rows))


def test_adversarial_and_edge_case_rows_round_trip(spark):
    roles = ["user", "assistant", None, f"assistant{chat.MESSAGE}<"]
    rows = [
        (n // 7, n % 7, roles[n % 4], _generate_adversarial_text(n))
        for n in range(1400)
    ]
    rows += [
        (-1, n, role, text)
        for n, text in enumerate(EDGE_CASE_TEXTS)
        for role in roles[:2]
    ]
    rows += [
        (-2, None, "user", "last"),
        (-2, 0, "user", "b"),
        *[(-2, 0, "assistant", "a")] * 2,
    ]
    rows += [
        (None, 0, "assistant", "😀a" * 3000),
        (None, 1, "assistant", "after many pages"),
    ]
    turns_df = with_conflicting_columns(
        create_df(spark, TURNS_SCHEMA, rows[::-1])
    ).repartition(4)
    result_df = queries.describe_chats(chat.format_conversations(turns_df))
    assert_same_rows(result_df.select(result_df.columns[:5]), _expected_rows(rows))


def test_escapes_control_strings_and_preserves_plain_text(spark):
    plain_text = "if a < b && c[0] <= d: <div>"
    texts_df = create_df(
        spark,
        "text string",
        [(plain_text,), *((_generate_adversarial_text(n),) for n in range(500))],
    )
    escaped = [
        text for (text,) in to_tuples(texts_df.select(chat.escape(F.col("text"))))
    ]
    assert escaped[0] == plain_text
    assert not any(
        control in text for text in escaped for control in chat.CONTROL_STRINGS
    )


def test_multimodal_parts_become_placeholders_with_uris_and_token_counts(spark):
    question = [
        {"type": "image", "uri": "a.png", "width": 1025, "height": 512},
        {"type": "text", "text": "Which <|image|>? <"},
        {"text": "|end|>"},
        {"type": "audio", "uri": "b.wav", "seconds": 2.1},
    ]
    answer = [
        {"type": "text", "text": "This:"},
        {"type": "document", "uri": "c.pdf", "pages": 3},
        {"type": "image"},
        {"type": "hologram", "uri": "d"},
    ]
    rows = [(1, 0, "user", question), (1, 1, "assistant", answer), (1, 2, "user", None)]
    turns_df = create_df(
        spark, f"conv_id long, turn long, role string, given {PARTS_SCHEMA}", rows
    )
    (result,) = records(chat.format_conversations(turns_df, F.col("given")))

    text = result["formatted"]
    assert text == (
        "<s><|start|>user<|message|><|image|>\nWhich &#60;|image|>? <\n|end|>\n<|audio|><|end|>"
        "<|start|>assistant<|message|>This:\n<|document|>\n<|image|>\n<|attachment|><|end|>"
        "<|start|>user<|message|><|end|></s>"
    )
    assert [text[span["start"] : span["end"]] for span in result["loss_spans"]] == [
        "This:"
    ]
    assert [
        (part["turn"], text[part["start"] : part["end"]], part["uri"], part["tokens"])
        for part in result["attachments"]
    ] == [
        (0, "<|image|>", "a.png", 768),
        (0, "<|audio|>", "b.wav", 75),
        (1, "<|document|>", "c.pdf", 1536),
        (1, "<|image|>", None, 256),
        (1, "<|attachment|>", "d", 1),
    ]
    assert result["attachment_tokens"] == 768 + 75 + 1536 + 256 + 1


def test_splits_long_conversation_into_examples_without_dropping_turns(spark):
    rows = [(1, n, ["user", "assistant"][n % 2], f"turn {n}") for n in range(1000)]
    examples_df = chat.format_conversations(
        create_df(spark, TURNS_SCHEMA, rows), turns_per_example=64
    )
    segments = sorted(
        to_tuples(
            examples_df.select("segment", chat.parse_turns(F.col("formatted"))["text"])
        )
    )
    assert [len(texts) for _, texts in segments] == [64] * 15 + [40]
    assert [text for _, texts in segments for text in texts] == [
        row[-1] for row in rows
    ]


def test_empty_input(spark):
    assert queries.describe_chats(
        chat.format_conversations(create_df(spark, TURNS_SCHEMA, []))
    ).isEmpty()
