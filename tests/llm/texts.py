"""Test documents and helpers. All texts are synthetic."""

import random
import re

from hypothesis import strategies as st
from pyspark.sql.functions import lit

LONG_TEXT = " ".join(f"long{n * n % 7919}" for n in range(60_000))

# Null, empty, blank and very long texts, a duplicate row, a duplicate ID and a null ID.
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\n\r "),
    (4, LONG_TEXT),
    (5, "The same row twice."),
    (5, "The same row twice."),
    (6, "One id,"),
    (6, "two texts: ÉΣ 😀 <|endoftext|> it's"),
    (None, "No id at all"),
    (-(2**63), "a" * 3001),
    (2**63 - 1, "\x00"),
]

# Column names that the operators use internally, for testing name collisions.
CLASHING_NAMES = [
    *(
        "row_key",
        "_KEY_",
        "_key",
        "_key0",
        "_salt",
        "_lost_lines",
        "fingerprint",
        "count",
    ),
    *("kept", "words", "size", "ids", "lines", "position", "license", "with.dot"),
]

# Fragments whose boundaries tend to expose tokenizer bugs.
_FRAGMENTS = [
    *"abst AÉß019.,'!=\n\t\r\x0b\x1c\x85\xa0  　́ͅΣσİЖ中한가😀½٣�",
    *(
        "  ",
        " the",
        "ing",
        "'s",
        "'re",
        "'ll",
        "'S",
        "é",
        "aaaa",
        "====",
        "\U00016ea0",
    ),
    *("<|endoftext|>", "<|startoftext|>", "<|ENDOFTEXT|>", "<|endof"),
]
tricky_texts = st.lists(
    st.sampled_from(_FRAGMENTS) | st.text(max_size=3), max_size=30
).map("".join)


def documents(spark, rows):
    return spark.createDataFrame(rows, "doc_id bigint, text string")


def with_clashing_columns(df):
    return df.select("*", *(lit(f"own {name}").alias(name) for name in CLASHING_NAMES))


def assert_clashing_columns_preserved(df):
    assert df.columns == ["doc_id", "text", *CLASHING_NAMES]
    assert {row[2:] for row in df.collect()} == {
        tuple(f"own {n}" for n in CLASHING_NAMES)
    }


def ascii_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text):
    return re.sub("[A-Z]", lambda match: match[0].lower(), text or "")


def generate_prose(seed, n_words=80):
    """Generate prose-like text from random words, stop words and sentence punctuation."""
    rng = random.Random(seed)
    words = []
    for position in range(1, n_words + 1):
        random_word = "".join(rng.choices("bdfgklmnprstaeiou", k=rng.randint(4, 8)))
        word = (
            rng.choice(["the", "of", "and", "in", "to"])
            if position % 3 == 0
            else random_word
        )
        words.append(word + "." * (position % 8 == 0))
    return " ".join(words)


def reference_token_ids(tokenizer, texts):
    encodings = tokenizer.encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [encoding.ids for encoding in encodings]
