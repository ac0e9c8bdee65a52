import io
import zlib
from itertools import accumulate

import numpy as np
import pytest

from shoptrail.llm import packed_format
from shoptrail.llm.packed_format import (
    PackedReader,
    PackedWriter,
    bits_per_token,
    pack,
    unpack,
)
from shoptrail.llm.queries import packed_token_files
from shoptrail.llm.token_files import read_token_files, write_token_files
from shoptrail.settings import overridden
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    documents,
    reference_token_ids,
    generate_prose,
    with_clashing_columns,
)
from tests.support import assert_rows_equal


@pytest.mark.parametrize(
    "size, bits", [(1, 1), (2, 1), (3, 2), (65_536, 16), (65_537, 17)]
)
def test_bits_per_token_returns_minimum_width(size, bits):
    assert bits_per_token(size) == bits


@pytest.mark.parametrize("width", range(1, 33))
def test_pack_concatenates_bits_and_round_trips(width):
    ids = np.append(
        np.random.default_rng(width).integers(0, 2**width, 42), [0, 2**width - 1]
    )
    packed = pack(ids, width)
    bits = sum(int(token_id) << width * n for n, token_id in enumerate(ids))
    assert packed == bits.to_bytes(6 * width, "little")
    assert unpack(packed, width)[: len(ids)].tolist() == ids.tolist()


@pytest.mark.parametrize("wrong", [-1, 8])
def test_pack_rejects_out_of_range_id(wrong):
    with pytest.raises(ValueError, match="does not fit"):
        pack(np.array([wrong]), 3)


def test_reads_ranges_across_blocks_and_rejects_truncated_file(monkeypatch):
    monkeypatch.setattr(packed_format, "BLOCK_IDS", 12)
    ids, stream = np.arange(40) * 51, io.BytesIO()
    writer = PackedWriter(stream, 11)
    writer.append(np.array([7]), ids[:27], np.array([0, 5, 27]))
    writer.append(np.array([9]), ids[27:], np.array([0, 13]))
    writer.finish()
    reader = PackedReader(stream)
    for start in range(41):
        for stop in range(start, 41):
            assert reader.ids(start, stop).tolist() == ids[start:stop].tolist()
    assert reader.document(7).tolist() == ids[5:27].tolist()
    with pytest.raises(KeyError):
        reader.document(8)
    with pytest.raises(IndexError):
        reader.ids(0, 41)
    with pytest.raises(ValueError, match="not a complete file"):
        PackedReader(io.BytesIO(stream.getvalue()[:-1]))


def test_sample_corpus_token_files_match_reference_encoding(
    spark, sample_data, sample_rows, word_tokenizer
):
    doc_ids, texts = zip(*sorted(sample_rows), strict=True)
    sequences = [
        [*ids, 1] for ids in reference_token_ids(word_tokenizer.tokenizer(), texts)
    ]
    expected = [
        (doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        for doc_id, start, ids in zip(
            doc_ids, accumulate(map(len, sequences), initial=0), sequences
        )
    ]
    assert_rows_equal(packed_token_files(spark, sample_data), expected)


def test_writes_all_edge_case_rows_in_doc_id_order(
    spark, word_tokenizer, tmp_path, as_if_huge
):
    output_dir = f"{tmp_path}/with space and %41"
    write_token_files(
        with_clashing_columns(documents(spark, EDGE_CASE_ROWS)),
        output_dir,
        word_tokenizer,
        1,
    )
    stored_rows = read_token_files(spark, output_dir).orderBy("start").collect()
    sequences = reference_token_ids(
        word_tokenizer.tokenizer(), [text for _, text in EDGE_CASE_ROWS]
    )
    expected = [
        (doc_id, [*ids, 1])
        for (doc_id, _), ids in zip(EDGE_CASE_ROWS, sequences, strict=True)
    ]
    assert_rows_equal([(row.doc_id, row.ids) for row in stored_rows], expected)
    assert [row.doc_id for row in stored_rows] == [
        None,
        -(2**63),
        1,
        2,
        3,
        4,
        5,
        5,
        6,
        6,
        2**63 - 1,
    ]
    assert [row.start for row in stored_rows[1:]] == list(
        accumulate(r.n_tokens for r in stored_rows[:-1])
    )


def test_files_roll_over_and_only_files_in_manifest_are_read(
    spark, word_tokenizer, tmp_path
):
    docs_df = documents(
        spark, [(doc_id, generate_prose(doc_id, 5)) for doc_id in range(30)]
    )
    with overridden(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 2}):
        manifest_df = write_token_files(
            docs_df, str(tmp_path), word_tokenizer, 70_000, ids_per_file=1
        )
    assert manifest_df.count() >= 15
    first_file = tmp_path / manifest_df.orderBy("start").first().file
    assert PackedReader(io.BytesIO(first_file.read_bytes())).width == 17
    # Simulate a partial file orphaned by a lost executor.
    (tmp_path / "ids-0000000-00000-stray.bin").write_bytes(first_file.read_bytes()[:9])
    all_docs_df = read_token_files(spark, str(tmp_path))
    assert [row.doc_id for row in all_docs_df.orderBy("start").collect()] == list(
        range(30)
    )
    filtered_df = read_token_files(spark, str(tmp_path), doc_ids=[3, 28, 99])
    assert_rows_equal(filtered_df, all_docs_df.filter("doc_id IN (3, 28)"))
    with pytest.raises(FileExistsError):
        write_token_files(docs_df, str(tmp_path), word_tokenizer, 1)
