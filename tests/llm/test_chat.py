"""Tests for chat deduplication and formatting. All conversations are synthetic."""

import random

from shoptrail.llm.chat import ChatTemplate, count_duplicates, format_chats
from tests.llm.texts import LONG_TEXT, with_clashing_columns
from tests.support import assert_rows_equal

PLAIN_TEMPLATE = ChatTemplate(before_role="", before_text=":", after_text=";")


def turns(spark, rows):
    return spark.createDataFrame(
        rows, "conv_id bigint, turn bigint, role string, text string"
    )


def make_conversation_rows(conv_id, texts):
    return [
        (conv_id, n, ("user", "assistant")[n % 2], text) for n, text in enumerate(texts)
    ]


def test_removes_duplicate_and_prefix_conversations(spark, at_any_size):
    rng = random.Random(0)
    conversations = [
        "".join(rng.choices("ab", k=rng.randint(1, 7))) for _ in range(150)
    ]
    conversations += ["a" * 300, "a" * 299, "a" * 300]
    rows = [
        row
        for conv_id, texts in enumerate(conversations)
        for row in make_conversation_rows(conv_id, texts)
    ]
    non_prefixes = {
        a
        for a in conversations
        if not any(b != a and b.startswith(a) for b in conversations)
    }
    copy_counts = {
        conversations.index(conv): conversations.count(conv) for conv in non_prefixes
    }
    expected = [
        (conv_id, copy_counts.get(conv_id, 0)) for conv_id in range(len(conversations))
    ]
    assert_rows_equal(count_duplicates(turns(spark, rows)), expected)
    texts = {
        n: "".join(
            f"{role}:{text};"
            for *_, role, text in make_conversation_rows(n, conversations[n])
        )
        for n in copy_counts
    }
    chats = format_chats(turns(spark, rows), PLAIN_TEMPLATE).select(
        "conv_id", "n_copies", "text"
    )
    assert_rows_equal(
        chats,
        [(conv_id, copy_counts[conv_id], text) for conv_id, text in texts.items()],
    )


def test_trained_spans_cover_assistant_responses(spark):
    rows = [
        *make_conversation_rows(1, ["Hi 😀", "Hello"]),
        *make_conversation_rows(2, ["Hi 😀", "Hello", "Bye", ""]),
    ]
    (chat,) = format_chats(turns(spark, rows)).collect()
    assert chat.text == (
        "<|im_start|>user\nHi 😀<|im_end|>\n<|im_start|>assistant\nHello<|im_end|>\n"
        "<|im_start|>user\nBye<|im_end|>\n<|im_start|>assistant\n<|im_end|>\n"
    )
    span_texts = [chat.text[start:stop] for start, stop in chat.trained_spans]
    assert (chat.conv_id, span_texts) == (2, ["Hello<|im_end|>\n", "<|im_end|>\n"])


def test_splits_long_conversation_into_parts(spark):
    df = turns(spark, make_conversation_rows(1, [LONG_TEXT, *"abcdef"]))
    parts = format_chats(df, turns_per_part=3).orderBy("part").collect()
    assert [part.n_turns for part in parts] == [3, 3, 1]
    assert "".join(part.text for part in parts) == format_chats(df).first().text


def test_handles_nulls_ties_and_duplicate_rows(spark, at_any_size):
    rows = [
        *[
            (1, 5, "user", "b"),
            (1, 5, "user", "a"),
            (1, 5, "user", "a"),
            (1, None, None, None),
        ],
        *[(2, 0, None, ""), (2, 1, "user", "a")],
        *[(3, 0, "system", "x"), (None, 0, "user", "x")],
    ]
    chats = format_chats(with_clashing_columns(turns(spark, rows)), PLAIN_TEMPLATE)
    expected = [
        (1, 1, "unknown:;user:a;user:b;"),
        (3, 1, "system:x;"),
        (None, 1, "user:x;"),
    ]
    assert_rows_equal(chats.select("conv_id", "n_copies", "text"), expected)
