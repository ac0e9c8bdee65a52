import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import length, lit

from shoptrail.llm.line_dedup import (
    remove_common_lines,
    remove_common_lines_incremental,
)
from shoptrail.llm.line_runs import LineHashStore
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    assert_clashing_columns_preserved,
    documents,
    with_clashing_columns,
)
from tests.support import assert_rows_equal, list_parquet_files

FOOTER = "Thé footer of exactly forty code points."


def make_docs_with_line(line, doc_ids):
    return [(doc_id, line) for doc_id in doc_ids]


@pytest.mark.parametrize("batches", [1, 5])
def test_threshold_boundaries_are_independent_of_batch_count(spark, batches):
    footer_variant = f"\t {FOOTER.replace('footer', 'FOOTER')}\r"
    unaffected_rows = [
        *make_docs_with_line(f"  {FOOTER[1:]}  ", range(10, 15)),
        *make_docs_with_line(f"{FOOTER}!\n{FOOTER}!", range(20, 24)),
        (30, FOOTER.replace("é", "É")),
        (31, f"\xa0{FOOTER}"),
        (99, f"{FOOTER}\n{footer_variant}"),
    ]
    affected_rows = [
        (1, FOOTER),
        (2, f"a\n{footer_variant}\n\nb"),
        (3, f"{FOOTER}\n{FOOTER}"),
        (50, f"{FOOTER}\n"),
    ]
    report_df = remove_common_lines(
        documents(spark, unaffected_rows + affected_rows), batches=batches
    ).report()
    expected = [(1, 1, 1, ""), (2, 4, 1, "a\n\nb"), (3, 2, 2, ""), (50, 2, 1, "")]
    expected += [
        (doc_id, text.count("\n") + 1, 0, text) for doc_id, text in unaffected_rows
    ]
    assert_rows_equal(report_df, expected)


def test_edge_case_rows_are_kept_and_cleaned_independently(spark, at_any_size):
    footer_rows = make_docs_with_line(f"x\n{FOOTER}", [5, 5, 11, 12, 13, None])
    footer_rows += [(13, f"{FOOTER}\ny"), (14, FOOTER)]
    below_threshold_rows = make_docs_with_line(FOOTER * 2, [1, 2, 3, 4, 4, None])
    docs_df = with_clashing_columns(
        documents(spark, EDGE_CASE_ROWS + footer_rows + below_threshold_rows)
    )
    cleaned_df = remove_common_lines(docs_df).documents()
    expected = [
        *make_docs_with_line("x", [5, 5, 11, 12, 13, None]),
        (13, "y"),
        (14, FOOTER),
    ]
    assert_rows_equal(
        cleaned_df.select("doc_id", "text"),
        EDGE_CASE_ROWS + expected + below_threshold_rows,
    )
    assert_clashing_columns_preserved(cleaned_df)


def test_incremental_batches_are_deduplicated_against_persisted_runs(spark, tmp_path):
    def process_batch(batch_name, doc_ids):
        batch_df = documents(spark, make_docs_with_line(f"{FOOTER}\nown", doc_ids))
        store = LineHashStore(spark, f"{tmp_path}/it's here", buckets=2)
        result = remove_common_lines_incremental(
            batch_df.withColumn("n_chars", length("text")), batch_name, store
        )
        return result.documents().select("doc_id", "n_chars")

    assert_rows_equal(process_batch("monday", [1, 2, 3]), [(1, 44), (2, 44), (3, 44)])
    assert_rows_equal(process_batch("monday", [1, 2, 3]), [(1, 44), (2, 44), (3, 44)])
    assert_rows_equal(process_batch("tuesday", [4, 5]), [(4, 3), (5, 3)])


def test_runs_are_sorted_and_compacted_by_level(spark, tmp_path):
    store = LineHashStore(spark, str(tmp_path), buckets=2, fanout=2)
    levels = []
    for batch_id in range(5):
        hashes = spark.range(10 * batch_id + 10).selectExpr(
            "-id AS hash_high", "id AS hash_low"
        )
        store.add(
            str(batch_id), hashes.withColumn("doc_id", lit(batch_id).cast("bigint"))
        )
        levels.append(store.levels)
    assert levels == [[0], [1], [1, 0], [2], [2, 0]]
    assert_rows_equal(
        store.totals(), [(-n, n, 5 - n // 10, n // 10) for n in range(50)]
    )
    assert len(files := list_parquet_files(tmp_path)) == 4
    for file in files:
        hashes = pq.read_table(file)["hash_high"].to_pylist()
        assert hashes == sorted(hashes)
