import json
import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shoptrail.llm.queries import document_token_counts
from shoptrail.llm.token_counts import TokenCounter, count_tokens
from shoptrail.llm.tokenizer_file import TokenizerFile
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    documents,
    reference_token_ids,
    tricky_texts,
    with_clashing_columns,
)
from tests.support import assert_rows_equal


def reference_token_counts(reference_tokenizer, texts):
    return list(map(len, reference_token_ids(reference_tokenizer, texts)))


def expected_rows(tokenizer_file, rows):
    counts = reference_token_counts(
        tokenizer_file.tokenizer(), [text for _, text in rows]
    )
    return [
        (doc_id, len((text or "").encode()), n)
        for (doc_id, text), n in zip(rows, counts, strict=True)
    ]


@pytest.mark.parametrize("chunk_bytes", [1, 7, 250])
def test_counts_match_reference_for_any_chunk_size(byte_tokenizer, chunk_bytes):
    counter = TokenCounter(byte_tokenizer, chunk_bytes)
    reference_tokenizer = byte_tokenizer.tokenizer()

    @settings(max_examples=300, deadline=None, database=None, derandomize=True)
    @given(st.lists(tricky_texts, min_size=1, max_size=4))
    def assert_counts_match(texts):
        assert counter.count(pa.array(texts)).tolist() == reference_token_counts(
            reference_tokenizer, texts
        )

    assert_counts_match()


def test_counts_repetitive_words_spanning_many_chunks(byte_tokenizer):
    units = ["a", "=", "-", "0", "ab", "the", "\n", "é", "😀", "ÃÂ"]
    texts = [unit * count for unit in units for count in (63, 64, 65, 999, 4097)]
    counts = TokenCounter(byte_tokenizer, chunk_bytes=37).count(pa.array(texts))
    assert counts.tolist() == reference_token_counts(byte_tokenizer.tokenizer(), texts)


def test_counts_random_vocabulary_tokens_with_frequent_transducer_resets(
    byte_tokenizer,
):
    reference_tokenizer = byte_tokenizer.tokenizer()
    rng = random.Random(0)
    counter = TokenCounter(byte_tokenizer, max_entries=1000)
    for _ in range(3):
        texts = [
            reference_tokenizer.decode(rng.choices(range(50_256), k=6))
            for _ in range(300)
        ]
        texts += [text.replace(" ", "") for text in texts]
        assert counter.count(pa.array(texts)).tolist() == reference_token_counts(
            reference_tokenizer, texts
        )


def test_ignores_token_unreachable_by_bpe_merges(byte_tokenizer):
    config = byte_tokenizer.settings()
    byte_tokens = [token for token in config["model"]["vocab"] if len(token) == 1]
    config["model"]["vocab"] = {
        token: n for n, token in enumerate([*byte_tokens, "bc", "ab", "abc"])
    }
    config["model"]["merges"] = [["b", "c"], ["a", "b"], ["ab", "c"]]
    tokenizer_file = TokenizerFile(json.dumps(config | {"added_tokens": []}))
    assert TokenCounter(tokenizer_file).count(
        pa.array(["abc", "ab", "abcabc"])
    ).tolist() == [2, 1, 4]


def test_rejects_tokenizer_that_does_not_preserve_bytes(word_tokenizer):
    with pytest.raises(ValueError, match="keeps its texts' bytes"):
        TokenCounter(word_tokenizer)


def test_counts_tokens_for_all_edge_case_rows(spark, byte_tokenizer):
    counts_df = count_tokens(
        with_clashing_columns(documents(spark, EDGE_CASE_ROWS)), byte_tokenizer
    )
    assert_rows_equal(counts_df, expected_rows(byte_tokenizer, EDGE_CASE_ROWS))


def test_sample_corpus_counts_match_reference(
    spark, sample_data, sample_rows, byte_tokenizer
):
    expected = [
        (*row, row[2] > 1024) for row in expected_rows(byte_tokenizer, sample_rows)
    ]
    assert_rows_equal(document_token_counts(spark, sample_data), expected)
