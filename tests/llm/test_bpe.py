import hashlib
import json

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shoptrail.llm.bpe import Decoder, PairIndexEncoder, decode, encode
from shoptrail.llm.encoders import LibraryEncoder
from shoptrail.llm.queries import bpe_round_trip
from shoptrail.llm.tokenizer_file import TokenizerFile
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    documents,
    reference_token_ids,
    tricky_texts,
    with_clashing_columns,
)
from tests.support import assert_rows_equal


@pytest.mark.parametrize("kind", [PairIndexEncoder, LibraryEncoder])
def test_encode_and_decode_match_reference_tokenizer(tokenizer, kind):
    encoder = kind(tokenizer)
    decoder = Decoder(tokenizer)
    reference = tokenizer.tokenizer()

    @settings(max_examples=300, deadline=None, database=None, derandomize=True)
    @given(st.lists(tricky_texts, min_size=1, max_size=4))
    def assert_matches_reference(texts):
        token_lists = encoder.encode(pa.array(texts))
        expected = reference_token_ids(reference, texts)
        assert token_lists.column(as_bytes=False).to_pylist() == expected
        expected_texts = reference.decode_batch(expected, skip_special_tokens=False)
        assert decoder.decode(token_lists).to_pylist() == expected_texts

    assert_matches_reference()


def test_repeated_symbols_merge_left_to_right(tokenizer):
    texts = [unit * count for unit in ("a", "=", "ha", " ", ".") for count in range(70)]
    token_lists = PairIndexEncoder(tokenizer).encode(pa.array(texts))
    assert token_lists.column(as_bytes=False).to_pylist() == reference_token_ids(
        tokenizer.tokenizer(), texts
    )


@pytest.mark.parametrize("kind", [PairIndexEncoder, LibraryEncoder])
def test_texts_are_not_split_when_tokenizer_adds_prefix_space(byte_tokenizer, kind):
    config = byte_tokenizer.settings()
    config["pre_tokenizer"]["add_prefix_space"] = True
    tokenizer_file = TokenizerFile(json.dumps(config))
    texts = ["one\ntwo, three", "", "four"]
    token_lists = kind(tokenizer_file).encode(pa.array(texts))
    assert token_lists.column(as_bytes=False).to_pylist() == reference_token_ids(
        tokenizer_file.tokenizer(), texts
    )


def test_rejects_out_of_order_merges(byte_tokenizer):
    config = byte_tokenizer.settings()
    config["model"]["merges"].reverse()
    with pytest.raises(ValueError, match="after those of its parts"):
        PairIndexEncoder(TokenizerFile(json.dumps(config)))


def test_edge_case_rows_round_trip_through_token_ids(spark, byte_tokenizer):
    encoded_df = encode(
        with_clashing_columns(documents(spark, EDGE_CASE_ROWS)), byte_tokenizer
    )
    assert_rows_equal(
        decode(encoded_df, byte_tokenizer),
        [(i, text or "") for i, text in EDGE_CASE_ROWS],
    )


def test_decode_skips_unknown_ids_and_replaces_incomplete_utf8(spark, byte_tokenizer):
    rows = [(1, None), (2, [64, None, -5, 999_999, 65]), (3, [47249])]
    encoded_df = spark.createDataFrame(rows, "doc_id bigint, ids array<int>")
    assert_rows_equal(
        decode(encoded_df, byte_tokenizer), [(1, ""), (2, "ab"), (3, "�")]
    )


def test_sample_digests_match_reference_tokenizer(
    spark, sample_data, sample_rows, word_tokenizer
):
    reference = word_tokenizer.tokenizer()
    doc_ids, texts = zip(*sample_rows, strict=True)
    expected = [
        (
            doc_id,
            len(ids),
            hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest(),
            hashlib.sha256(
                reference.decode(ids, skip_special_tokens=False).encode()
            ).hexdigest(),
        )
        for doc_id, ids in zip(
            doc_ids, reference_token_ids(reference, texts), strict=True
        )
    ]
    assert_rows_equal(bpe_round_trip(spark, sample_data), expected)
